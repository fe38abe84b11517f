"""Limit driver JVM memory growth over a long chain of steps.

Every stage leaves plans, task results and broadcast buffers on the driver. The JVM tends to grow its heap instead of
running a full GC, Spark only releases a step's broadcasts after that GC, and neither heap nor native memory is
returned to the OS automatically. A container with little off-heap headroom can then be OOM-killed over unused memory.
"""

import gc
import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Minimum interval between memory releases, as a multiple of the previous release's duration.
_WORK_TO_PAUSE_RATIO = 25

logger = logging.getLogger(__name__)


class MemoryReclaimer:
    """Releases unused driver memory between steps, throttled to keep overhead low. Does not change JVM settings."""

    def __init__(self) -> None:
        self._due = time.monotonic()

    def release_memory(self, spark: SparkSession) -> None:
        """Run GC and trim native memory if a release is due and the heap has grown past half of its maximum."""
        jvm, start_time = spark._jvm, time.monotonic()
        runtime = jvm.Runtime.getRuntime()
        if start_time < self._due or 2 * runtime.totalMemory() <= runtime.maxMemory():
            return
        # Run Python GC first, because unreachable DataFrames keep their plans alive in the JVM.
        gc.collect()
        runtime.gc()
        _trim_native_heap(spark)
        end_time = time.monotonic()
        self._due = end_time + _WORK_TO_PAUSE_RATIO * (end_time - start_time)


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``, which not every JVM and platform supports."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J must call the method through its interface, because the implementing class isn't exported.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        logger.debug("%s", invoke_method.invoke(mbean_server, arguments))
    except Py4JJavaError:
        logger.debug("this JVM can't trim its native heap")
