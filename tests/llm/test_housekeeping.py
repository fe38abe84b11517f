"""Tests that unused JVM heap is released between materialized steps."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import MagicMock, Mock, patch

from py4j.protocol import Py4JJavaError

from ridelake.llm.housekeeping import MemoryReclaimer

# Needs a separate JVM with a small heap and no G1 marking cycle that could shrink the heap by chance.
GROWN_HEAP_SCRIPT = """
import sys

from pyspark.sql import SparkSession

from ridelake.llm.steps import store

settings = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.dir": sys.argv[1],
    "spark.driver.memory": "1g",
    "spark.driver.extraJavaOptions": "-XX:+UseG1GC -Xms64m -XX:InitiatingHeapOccupancyPercent=100 -XX:MetaspaceSize=1g",
}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
runtime, garbage = spark._jvm.Runtime.getRuntime(), spark._jvm.StringBuilder(600 << 20)
grown = runtime.totalMemory()
garbage.trimToSize()
step = store(spark.range(3))
print(grown >> 20, runtime.totalMemory() >> 20, step.count())
"""


def mock_session_with_heap(size: int, limit: int) -> tuple[Mock, Mock]:
    spark = MagicMock()
    spark._jvm.Class.forName().getMethods.return_value = [
        Mock(getName=lambda: "invoke")
    ]
    runtime = spark._jvm.Runtime.getRuntime()
    runtime.totalMemory.return_value, runtime.maxMemory.return_value = size, limit
    return spark, runtime


def test_store_releases_unused_heap(tmp_path):
    command = [sys.executable, "-c", GROWN_HEAP_SCRIPT, str(tmp_path)]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[2], text=True, timeout=300
    )
    heap_before_mb, heap_after_mb, n_rows = map(int, output.split()[-3:])
    assert heap_before_mb > 600 and heap_after_mb < 400 and n_rows == 3


def test_skips_gc_when_heap_has_headroom():
    spark, runtime = mock_session_with_heap(size=500, limit=1000)
    MemoryReclaimer().release_memory(spark)
    runtime.gc.assert_not_called()


def test_throttles_gc_to_limit_pause_overhead():
    spark, runtime = mock_session_with_heap(size=900, limit=1000)
    with patch("ridelake.llm.housekeeping.time") as mock_time:
        mock_time.monotonic.side_effect = [0, 0, 2, 51, 52, 54]
        reclaimer, gc_counts = MemoryReclaimer(), []
        for _ in range(3):
            reclaimer.release_memory(spark)
            gc_counts.append(runtime.gc.call_count)
    assert gc_counts == [1, 1, 2]


def test_runs_gc_when_heap_trim_is_unsupported():
    spark, runtime = mock_session_with_heap(size=900, limit=1000)
    [method] = spark._jvm.Class.forName().getMethods()
    method.invoke.side_effect = Py4JJavaError("no such command", Mock(_target_id="o1"))
    MemoryReclaimer().release_memory(spark)
    runtime.gc.assert_called_once()
