"""Gold table definitions: inputs, sensitive columns and storage."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ridelake.concurrency import run_concurrently
from ridelake.governance.tags import NUMERIC_INFO, PII_INFO, tag_columns, tag_schema
from ridelake.marts.city import city_view
from ridelake.marts.executive import executive_view
from ridelake.marts.passenger import passenger_view
from ridelake.schemas import (
    BUCKETS,
    CALENDAR,
    CITIES,
    CITY_SCHEMA,
    EXECUTIVE_SCHEMA,
    GOLD,
    PASSENGER_SCHEMA,
    PASSENGER_TARGETS,
    RATING_TARGETS,
    SUMMARY,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.sources.table import Table
from ridelake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A gold table definition. ``compute`` takes the stored ``gold_inputs``, then the silver mirrors of ``inputs``."""

    name: str
    schema: StructType
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    sensitive_columns: tuple[str, ...]
    gold_inputs: tuple[str, ...] = ()

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(GOLD, self.name)

    @property
    def tags(self) -> dict[str, str]:
        return dict.fromkeys(self.sensitive_columns, NUMERIC_INFO)

    @property
    def tagged_schema(self) -> StructType:
        return tag_schema(self.schema, PII_INFO, self.tags)

    def tagged(self, df: DataFrame) -> DataFrame:
        return tag_columns(df, PII_INFO, self.tags)


# Columns that expose revenue in the executive and city marts.
_REVENUE_COLUMNS = (
    "total_revenue",
    "revenue_new",
    "revenue_repeated",
    "revenue_weekday",
    "revenue_weekend",
    "avg_fare_per_km_new",
    "avg_fare_per_km_repeat",
)

EXECUTIVE_MART = Mart(
    name="executive_view",
    schema=EXECUTIVE_SCHEMA,
    compute=executive_view,
    inputs=(TRIPS, CALENDAR, CITIES, SUMMARY, TRIP_TARGETS, PASSENGER_TARGETS),
    sensitive_columns=(*_REVENUE_COLUMNS, "total_distance_km"),
)
CITY_MART = Mart(
    name="city_view",
    schema=CITY_SCHEMA,
    compute=city_view,
    gold_inputs=(EXECUTIVE_MART.name,),
    inputs=(BUCKETS,),
    sensitive_columns=_REVENUE_COLUMNS,
)
PASSENGER_MART = Mart(
    name="passenger_view",
    schema=PASSENGER_SCHEMA,
    compute=passenger_view,
    inputs=(*EXECUTIVE_MART.inputs, RATING_TARGETS),
    sensitive_columns=(
        "total_passengers",
        "avg_passenger_rating",
        "avg_driver_rating",
        "target_avg_passenger_rating",
        "target_new_passengers",
        "new_pax_target_delta",
        "new_pax_target_attainment",
    ),
)
CORRECTED_PASSENGER_MART = replace(
    PASSENGER_MART,
    name="passenger_view_corrected",
    compute=partial(passenger_view, corrected=True),
)

# Marts that exist in every environment.
STANDARD_MARTS = (EXECUTIVE_MART, CITY_MART, PASSENGER_MART)


def build_mart(warehouse: Warehouse, mart: Mart) -> Table:
    """Fully rebuild a mart in a staging table, tagged, unmasked and partitioned by month, then swap it in."""
    inputs = [warehouse.read(GOLD, name) for name in mart.gold_inputs]
    inputs += [warehouse.mirror(name).read() for name in mart.inputs]
    table = mart.table(warehouse)
    staging_table = table.draft(uuid4().hex)
    staging_table.overwrite(
        mart.tagged(mart.compute(*inputs)), by_month_of="start_of_month"
    )
    table.swap_in(staging_table)
    return table


def build_gold(warehouse: Warehouse) -> None:
    """Fully rebuild the standard marts. The city mart depends on the executive mart, so it is built after it."""

    def build_executive_then_city() -> None:
        build_mart(warehouse, EXECUTIVE_MART)
        build_mart(warehouse, CITY_MART)

    run_concurrently(
        warehouse.spark,
        build_executive_then_city,
        lambda: build_mart(warehouse, PASSENGER_MART),
    )
