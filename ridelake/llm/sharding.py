"""Size-balanced sharding by range partitioning with sampled splitters.

Records are sampled with probability proportional to size, and the sample's quantiles partition the keys
into ranges. Exact range sizes are then computed, and each oversized range is resampled and split again. A shard
is a run of adjacent ranges. No task sorts more than one range, regardless of shard size or key skew.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.steps import store
from ridelake.operators.ordered import with_running_total

_MAX_SPLITTERS = 1024
_SAMPLES_PER_SPLITTER = 32


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tie_breaker: Column,
    tolerance: float = 0.02,
    max_range_size: int = 1 << 30,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within a shard), ordered by ``key``, then ``tie_breaker``.

    A shard's total ``size`` deviates from the mean by at most ``tolerance`` times the mean, or by the size of the
    largest record if that is greater. Records with the same key stay in one shard unless their total size exceeds
    that fraction of the mean or ``max_range_size``. Use a hash as the key to randomise the record order.

    Nulls sort first, and a size that is null or below 1 counts as 1. Tied and duplicate rows get distinct slots
    in arbitrary order. Records are never split, so shards may be empty if records are very large or few.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty DataFrame.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    rows = store(
        records.select(
            F.struct("*").alias("row"),
            key.alias("key"),
            F.struct(
                tie_breaker.alias("given"),
                F.monotonically_increasing_id().alias("row_id"),
            ).alias("tie"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.array().cast("array<int>").alias("range"),
        )
    )
    ranges = _compute_range_sizes(rows)
    total_size = ranges.agg(F.sum("total")).first()[0] or 1
    size_limit = min(tolerance * total_size / n_shards, max_range_size)
    for depth in count():
        oversized = ranges.where((F.col("total") > size_limit) & (F.col("records") > 1))
        if oversized.isEmpty():
            break
        rows = _split_ranges(
            rows, _sample_splitters(rows, oversized, size_limit, seed=depth)
        )
        ranges = _compute_range_sizes(rows)

    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
        - 1
    )
    assigned = rows.join(
        _assign_ranges_to_shards(ranges, n_shards, total_size), "range"
    ).withColumn("slot", slot)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_range_sizes(rows: DataFrame) -> DataFrame:
    """Compute the exact size of each range. A range's id is its path of child indices, which sorts in key order."""
    has_single_key = F.min(F.xxhash64("key")) == F.max(F.xxhash64("key"))
    aggregations = [
        F.sum("size").alias("total"),
        F.count("*").alias("records"),
        has_single_key.alias("one_key"),
    ]
    return store(rows.groupBy("range").agg(*aggregations))


def _position() -> Column:
    """Return the sort key used to split a range. It includes the tie-breaker only for single-key ranges."""
    return F.struct("key", F.when(F.col("one_key"), F.col("tie")).alias("tie"))


def _sample_splitters(
    rows: DataFrame, oversized: DataFrame, size_limit: float, seed: int
) -> DataFrame:
    """Return sorted ``splitters`` for each oversized range. The sample size is bounded regardless of range size."""
    spacing = F.greatest(F.lit(size_limit / 2), F.col("total") / _MAX_SPLITTERS)
    size_per_sample = spacing / _SAMPLES_PER_SPLITTER
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit(seed)), 11) / 2.0**53
    )
    sample = rows.join(oversized, "range").where(
        uniform_hash * size_per_sample < F.col("size")
    )

    weight = F.greatest("size", size_per_sample)
    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_weight = F.col("passed")
    quantiles = sample.withColumn("passed", F.sum(weight).over(running_window)).where(
        F.floor(cumulative_weight / spacing)
        > F.floor((cumulative_weight - weight) / spacing)
    )
    return store(
        quantiles.groupBy("range", "one_key").agg(
            F.sort_array(F.collect_set(_position())).alias("splitters")
        )
    )


def _split_ranges(rows: DataFrame, splitters: DataFrame) -> DataFrame:
    """Assign records to child ranges by binary search. Each splitter gets its own child, which isolates hot keys."""

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("splitters", index + stride - 1) < _position(), index + stride
        ).otherwise(index)

    def to_child_index(index: Column) -> Column:
        return 2 * index + F.get("splitters", index).eqNullSafe(_position()).cast("int")

    strides = [1 << power for power in reversed(range(_MAX_SPLITTERS.bit_length()))]
    child_index = F.aggregate(F.lit(strides), F.lit(0), search_step, to_child_index)
    reassigned = rows.join(splitters, "range", "left").withColumn(
        "range", F.concat("range", F.array(child_index))
    )
    return reassigned.select(rows.columns)


def _assign_ranges_to_shards(
    ranges: DataFrame, n_shards: int, total_size: int
) -> DataFrame:
    """Assign each range to the ``shard`` containing its midpoint, and compute its ``first_slot`` in that shard."""
    midpoint = F.col("reached") - F.col("total") / 2
    shard = F.least(
        F.floor(midpoint * n_shards / total_size), F.lit(n_shards - 1)
    ).cast("int")
    sharded = with_running_total(ranges, [], ["range"], "total", "reached").withColumn(
        "shard", shard
    )
    with_counts = with_running_total(
        store(sharded), ["shard"], ["range"], "records", "filled"
    )
    return store(
        with_counts.select(
            "range", "shard", (F.col("filled") - F.col("records")).alias("first_slot")
        )
    )
