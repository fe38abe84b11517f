"""City name history as a type 2 slowly changing dimension (SCD2), with one validity period per version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.bags import drop_null_rows
from ridelake.operators.joins import skew_aware_join
from ridelake.operators.latest import get_top_row_per_key
from ridelake.operators.ordered import find_value_changes
from ridelake.schemas import NAME_HISTORY, NAME_SIGHTINGS, SILVER
from ridelake.sources.warehouse import Warehouse

_CITY_LOAD_KEY = ["city_id", "load_timestamp"]


def build_name_versions(cities_df: DataFrame) -> DataFrame:
    """Build one SCD2 version per city for each run of consecutive loads with the same name."""
    versions_df = find_value_changes(
        _get_name_per_load(cities_df), ["city_id"], ["load_timestamp"], "city_name"
    ).select(
        "city_id",
        F.col("run").cast("int").alias("version"),
        "city_name",
        F.col("load_timestamp").alias("valid_from"),
    )
    valid_to_df = versions_df.selectExpr(
        "city_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions_df.join(valid_to_df, ["city_id", "version"], "left").withColumn(
        "is_current", F.isnull("valid_to")
    )


def merge_city_loads(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Merge bronze city rows into the silver history, rebuilding the versions of the affected cities.

    A second table records the name from every load, even if unchanged, because a late-arriving older
    load with a different name can turn an unchanged load into the start of a version. This makes the
    merge idempotent and independent of load order.
    """
    history_table = warehouse.table(SILVER, NAME_HISTORY)
    observations_table = warehouse.table(SILVER, NAME_SIGHTINGS)
    history_table.reserve()
    observations_table.reserve()
    incoming_df = _get_name_per_load(batch_df)
    observations_table.append(incoming_df.exceptAll(observations_table.read()))
    affected_ids_df = incoming_df.select("city_id").distinct()
    versions_df = build_name_versions(
        skew_aware_join(
            observations_table.read(), affected_ids_df, "city_id", "left_semi"
        )
    )
    history_table.rewrite(
        lambda: skew_aware_join(
            history_table.read(), affected_ids_df, "city_id", "left_anti"
        ).unionByName(versions_df)
    )


def _get_name_per_load(cities_df: DataFrame) -> DataFrame:
    names_df = drop_null_rows(cities_df, *_CITY_LOAD_KEY).select(
        *_CITY_LOAD_KEY, "file_row_num", "city_name"
    )
    return get_top_row_per_key(names_df, _CITY_LOAD_KEY, ["file_row_num", "city_name"])
