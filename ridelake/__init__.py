"""A layered (bronze, silver, gold) ride-hailing warehouse, built as Spark jobs."""

__version__ = "0.1.0"
