"""Passenger summaries: the current record per city and month, and its restatement history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.months import month_key, month_partition
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY, parse_summary
from ridelake.operators.bags import drop_null_rows
from ridelake.operators.joins import skew_aware_join
from ridelake.operators.latest import get_top_row_per_key
from ridelake.operators.month_filters import collect_distinct_months
from ridelake.operators.ordered import find_value_changes
from ridelake.schemas import CURRENT_SUMMARIES, SILVER
from ridelake.sources.warehouse import Warehouse

# Sort columns that determine the latest summary row, in order of precedence.
_RECENCY_ORDER = [
    "load_timestamp",
    "file_row_num",
    "source_file",
    "total_passengers",
    "new_passengers",
    "repeat_passengers",
]


def merge_summaries(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert bronze summary rows into a typed silver table with one row per city and month.

    The latest row is kept in full. Existing and incoming rows are ranked together, so the upsert is
    idempotent and independent of batch order. Only the month partitions in the batch are read and rewritten.
    """
    incoming_df = drop_null_rows(parse_summary(batch_df), *CITY_MONTH_KEY).drop("date")
    target_table = warehouse.table(SILVER, CURRENT_SUMMARIES)
    target_table.reserve()
    if months := collect_distinct_months(
        incoming_df, month_partition("start_of_month")
    ):
        target_table.rewrite(
            lambda: get_top_row_per_key(
                target_table.read_months(months).unionByName(incoming_df),
                CITY_MONTH_KEY,
                _RECENCY_ORDER,
            ),
            by_month_of="start_of_month",
        )


def find_restatements(summary_df: DataFrame) -> DataFrame:
    """Return one row for each later record that changed a city's monthly passenger total."""
    order_cols = ["load_timestamp", "file_row_num", "total_passengers"]
    reports_df = drop_null_rows(
        parse_summary(summary_df), *CITY_MONTH_KEY, "total_passengers", "load_timestamp"
    )
    reports_df = reports_df.select(*CITY_MONTH_KEY, *order_cols)
    changes_df = find_value_changes(
        reports_df.distinct(), CITY_MONTH_KEY, order_cols, "total_passengers"
    ).where(F.col("run") > 1)
    first_reports_df = reports_df.groupBy(CITY_MONTH_KEY).agg(
        F.min("load_timestamp").cast("date").alias("first_day")
    )
    return skew_aware_join(changes_df, first_reports_df, CITY_MONTH_KEY).select(
        "city_id",
        month_key("start_of_month").alias("month"),
        (F.col("run") - 1).cast("int").alias("revision"),
        F.col("previous_value").alias("previous_total"),
        F.col("total_passengers").alias("new_total"),
        (F.col("total_passengers") - F.col("previous_value")).alias("total_change"),
        F.col("load_timestamp").alias("restated_at"),
        F.datediff(F.col("load_timestamp").cast("date"), "first_day").alias(
            "days_after_first"
        ),
    )
