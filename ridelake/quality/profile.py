"""Data profiling: column statistics, duplicate keys and unparseable values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField

from ridelake.functions.measures import or_zero, sum_or_zero
from ridelake.functions.text import decimal_number, iso_date, whole_number
from ridelake.operators.bags import count_row_occurrences, union_all
from ridelake.operators.task_sizes import aggregate_in_bounded_tasks
from ridelake.schemas import (
    BUCKETS,
    BUSINESS_KEYS,
    LINEAGE_SCHEMA,
    PASSENGER_TARGETS,
    RATING_TARGETS,
    SUMMARY,
)

# Parsers for the string columns that the marts convert to dates or numbers.
TEXT_PARSERS = {
    SUMMARY: {
        "month": iso_date,
        "new_passengers": whole_number,
        "repeat_passenger": whole_number,
        "total_passengers": whole_number,
    },
    BUCKETS: {"month": iso_date, "repeat_passenger_count": whole_number},
    PASSENGER_TARGETS: {"month": iso_date, "target_new_passengers": whole_number},
    RATING_TARGETS: {"target_avg_passenger_rating": decimal_number},
}

_KEY_COLUMNS = ("key_1", "key_2", "key_3")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of every table, including empty tables.

    Each table is scanned once and unpivoted, and value counts are pre-aggregated before the single large
    shuffle. Integers and dates are compared numerically and all other types as strings; ties for the most
    frequent value resolve to the smallest. Large tables are profiled eagerly, in tasks of bounded size.
    """
    columns = [
        (name, ordinal, field)
        for name, df in tables.items()
        for ordinal, field in enumerate(df.schema, 1)
    ]
    unpivoted_df = union_all(
        df.select(
            F.inline(
                F.array(
                    *(
                        _build_unpivot_struct(i, field)
                        for i, (table, _, field) in enumerate(columns)
                        if table == name
                    )
                )
            )
        )
        for name, df in tables.items()
    )
    frequency = F.col("copies")
    is_null = F.isnull("number") & F.isnull("text")
    stats_df = (
        count_row_occurrences(unpivoted_df)
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.struct(
                F.min("number").alias("number"), F.min("text").alias("text")
            ).alias("low"),
            F.struct(
                F.max("number").alias("number"), F.max("text").alias("text")
            ).alias("high"),
            F.min(
                F.when(
                    ~is_null, F.struct((-frequency).alias("rarity"), "number", "text")
                )
            ).alias("top"),
            F.max(F.length("text")).alias("text_length"),
        )
    )

    def format_value(struct_name: str) -> Column:
        number = F.col(f"{struct_name}.number")
        date_string = F.when(
            F.col("is_date"), F.date_from_unix_date(number.cast("int")).cast("string")
        )
        return F.coalesce(date_string, number.cast("string"), f"{struct_name}.text")

    metadata_df = unpivoted_df.sparkSession.createDataFrame(
        [
            (i, name, f.name, ordinal, f.dataType == DateType())
            for i, (name, ordinal, f) in enumerate(columns)
        ],
        "column_id int, table_name string, column_name string, ordinal int, is_date boolean",
    )
    return metadata_df.join(
        aggregate_in_bounded_tasks(stats_df, *tables.values()), "column_id", "left"
    ).select(
        "table_name",
        "column_name",
        "ordinal",
        *(
            or_zero(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ),
        format_value("low").alias("min_value"),
        format_value("high").alias("max_value"),
        format_value("top").alias("top_value"),
        or_zero(-F.col("top.rarity")).alias("top_count"),
        F.greatest(
            "text_length", F.length(format_value("low")), F.length(format_value("high"))
        ).alias("max_length"),
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``versions``, skipping keys that contain nulls.

    ``versions`` counts the distinct rows ignoring lineage columns, so 1 means exact duplicates.
    """
    versions_df = count_row_occurrences(
        df.drop(*LINEAGE_SCHEMA.names).dropna(subset=list(key_columns))
    )
    counts_df = versions_df.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("versions")
    )
    return counts_df.where(F.col("row_count") > 1)


def find_duplicate_business_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`find_duplicate_keys` on each bronze table's business key, casting the key columns to strings."""

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        keys_by_alias = dict(zip(_KEY_COLUMNS, map(F.col, BUSINESS_KEYS[name])))
        key_strings = [
            keys_by_alias.get(alias, F.lit(None)).cast("string").alias(alias)
            for alias in _KEY_COLUMNS
        ]
        duplicates_df = find_duplicate_keys(df, BUSINESS_KEYS[name])
        return duplicates_df.select(
            F.lit(name).alias("table_name"), *key_strings, "row_count", "versions"
        )

    return union_all(find_table_duplicates(name, df) for name, df in tables.items())


def find_unparseable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-null string that the marts would parse as null, with row and file counts and first load time."""

    def unpivot_parse_failures(name: str, df: DataFrame) -> DataFrame:
        failures = {
            column: F.when(parser(column).isNull(), F.col(column))
            for column, parser in TEXT_PARSERS[name].items()
        }
        failures_df = df.withColumns({"table_name": F.lit(name), **failures})
        return failures_df.unpivot(
            ["table_name", "source_file", "load_timestamp"],
            list(failures),
            "column_name",
            "raw_value",
        )

    return (
        union_all(unpivot_parse_failures(name, df) for name, df in tables.items())
        .where(F.col("raw_value").isNotNull())
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
            F.min("load_timestamp").alias("first_loaded"),
        )
    )


def _build_unpivot_struct(column_id: int, field: StructField) -> Column:
    value = F.col(field.name)
    number = F.lit(None)
    text = F.lit(None)
    if isinstance(field.dataType, DateType):
        number = F.unix_date(value)
    elif isinstance(field.dataType, IntegralType):
        number = value
    else:
        text = value
    return F.struct(
        F.lit(column_id).alias("column_id"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )
