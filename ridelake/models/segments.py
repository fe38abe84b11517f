"""City segmentation by usage, using k-means on three standardised features.

MLlib's k-means initialises centroids randomly. This implementation initialises them from equal-sized buckets
of cities ordered by trip distance, so the result is deterministic and never worse than that initial split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.trips import NEW, falls_on_weekend, passenger_class
from ridelake.operators.bags import drop_null_rows
from ridelake.operators.ordered import with_running_total
from ridelake.sources.scratch import materialize

FEATURES = ("weekend_share", "new_share", "avg_distance_km")
MIN_TRIPS = 30

# K-means has converged once at most this fraction of cities would be reassigned.
_SETTLED = 0.002
# Guards against floating-point ties making assignments oscillate indefinitely.
_MOST_PASSES = 500

Centroids = dict[int, list[float]]


def build_usage_profiles(trips: DataFrame) -> DataFrame:
    """Compute the clustering features for each city with at least 30 trips of positive distance."""
    return (
        drop_null_rows(trips, "city_id", "date")
        .where(F.col("distance_travelled_km") > 0)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("trips"),
            F.avg(falls_on_weekend("date").cast("int")).alias("weekend_share"),
            F.avg((passenger_class(F.col("passenger_type")) == NEW).cast("int")).alias(
                "new_share"
            ),
            F.avg("distance_travelled_km").alias("avg_distance_km"),
        )
        .where(F.col("trips") >= MIN_TRIPS)
        .drop("trips")
    )


def segment_cities(trips: DataFrame, num_segments: int = 3) -> DataFrame:
    """Add a 1-based ``segment`` to :func:`build_usage_profiles`. Lower segments tend to have shorter trips."""
    profiles_df = materialize(build_usage_profiles(trips))
    city_count, *stddevs = profiles_df.agg(
        F.count("*"), *map(_nonzero_stddev, FEATURES)
    ).first()
    if city_count == 0:
        return profiles_df.withColumn("segment", F.lit(1))
    # Distances are translation-invariant, so features only need scaling by their standard deviation, not centring.
    scaled_features = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    cities_df = materialize(
        with_running_total(
            profiles_df, [], ["avg_distance_km", "city_id"], F.lit(1), "position"
        )
    )

    segment = _ntile(F.col("position"), city_count, num_segments)
    centroids, _ = _update_centroids(cities_df, scaled_features, segment, segment)
    for _ in range(_MOST_PASSES):
        nearest_segment = _nearest_centroid(scaled_features, centroids)
        centroids, reassigned_count = _update_centroids(
            cities_df, scaled_features, nearest_segment, segment
        )
        if reassigned_count <= _SETTLED * city_count:
            return cities_df.select("city_id", *FEATURES, segment.alias("segment"))
        segment = nearest_segment
    raise RuntimeError(f"the segments haven't settled after {_MOST_PASSES} passes")


def _nonzero_stddev(feature: str) -> Column:
    return F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))


def _ntile(position: Column, count: int, num_buckets: int) -> Column:
    """Return the 1-based bucket of a position among ``count`` rows. Any remainder goes to the first buckets."""
    bucket_size, remainder = divmod(count, num_buckets)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))


def _nearest_centroid(features: list[Column], centroids: Centroids) -> Column:
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids.values()
        )
    )
    return F.element_at(
        F.lit(list(centroids)),
        F.array_position(distances, F.array_min(distances)).cast("int"),
    )


def _update_centroids(
    cities_df: DataFrame,
    features: list[Column],
    segment: Column,
    previous_segment: Column,
) -> tuple[Centroids, int]:
    """Compute the centroid of each non-empty segment and the number of reassigned cities in one pass."""
    centroids_df = cities_df.groupBy(segment.alias("segment")).agg(
        F.array(*map(F.avg, features)).alias("centre"),
        F.count_if(segment != previous_segment).alias("moved"),
    )
    rows = sorted(centroids_df.collect())
    return {row.segment: row.centre for row in rows}, sum(row.moved for row in rows)
