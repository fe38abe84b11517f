"""Operators that turn a text corpus into training data: filtering, deduplication, packing and sharding.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that the library doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
