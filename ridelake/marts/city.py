"""City mart: the executive mart broken down by repeat passengers' trip frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import sum_or_zero
from ridelake.functions.months import month_key
from ridelake.marts.monthly_feeds import parse_buckets
from ridelake.operators.bags import union_all
from ridelake.operators.joins import skew_aware_join
from ridelake.schemas import CITY_SCHEMA
from ridelake.sources.location import Location
from ridelake.sources.scratch import materialize

_CITY_MONTH_KEY = ["city_id", "month"]


def city_view(
    executive: DataFrame, buckets: DataFrame, scratch: Location | None = None
) -> DataFrame:
    """Left join the executive mart to the trip-frequency buckets on city and month.

    ``bucket_share`` is the bucket's share of the repeat passengers in its city and month. The executive measures
    repeat on every bucket row, so don't sum them. The buckets are parsed once and materialized in ``scratch``.
    """
    label = F.col("trip_count").alias("trips_bucket")
    month = month_key("date").alias("month")
    parsed = parse_buckets(buckets).select(
        "city_id", month, label, "repeat_passenger_count", "passengers"
    )
    parsed = materialize(parsed, scratch)
    with_totals = skew_aware_join(
        executive,
        parsed.groupBy(_CITY_MONTH_KEY).agg(sum_or_zero("passengers").alias("total")),
        _CITY_MONTH_KEY,
        "left",
    )
    # Spark can split skewed partitions on either side of an inner join, but never on the right of a left join.
    matched = skew_aware_join(parsed, with_totals, _CITY_MONTH_KEY).withColumn(
        "bucket_share", F.try_divide("passengers", "total")
    )
    return union_all([matched, with_totals.where(F.isnull("total"))]).select(
        CITY_SCHEMA.names
    )
