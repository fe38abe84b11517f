"""Incremental refresh of the gold marts, with the same results as a full rebuild from silver.

Every mart row belongs to one month, so a refresh overwrites only the months affected by new rows. New
cities and rating targets affect all months. If an input was replaced, the mart is rebuilt in a staging
table, which is the only way a month can become empty. Mounted (read-only) inputs are assumed to be complete.
"""

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.concurrency import run_concurrently
from ridelake.functions.months import month_partition
from ridelake.marts.city import city_view
from ridelake.marts.executive import (
    build_executive_view_from_subtotals,
    aggregate_trip_subtotals,
    join_calendar,
)
from ridelake.marts.gold import CITY_MART, EXECUTIVE_MART, PASSENGER_MART, Mart
from ridelake.marts.monthly_feeds import parse_feed_month
from ridelake.marts.passenger import filter_month_start_trips, passenger_view
from ridelake.operators.bags import union_all
from ridelake.operators.month_filters import collect_distinct_months, filter_by_months
from ridelake.schemas import (
    BUCKETS,
    CALENDAR,
    CITIES,
    MONTHLY_TABLES,
    PASSENGER_TARGETS,
    SUMMARY,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.sources.location import Location
from ridelake.sources.scratch import create_scratch_folder
from ridelake.sources.table import Table
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.incremental import for_each_delivery, maintained

_ALL_MONTHS = "all"
_DATED_INPUTS = (CALENDAR, *MONTHLY_TABLES)


def refresh_gold(warehouse: Warehouse) -> None:
    """Refresh the three standard marts."""
    run_concurrently(
        warehouse.spark,
        lambda: refresh_executive_and_city(warehouse),
        lambda: refresh_passenger_view(warehouse),
    )


def refresh_executive_and_city(warehouse: Warehouse) -> None:
    """Refresh the executive mart, then the city mart that reads it."""
    refresh_executive_view(warehouse)
    refresh_city_view(warehouse)


def refresh_executive_view(warehouse: Warehouse) -> None:
    """Refresh the executive mart from trip subtotals per city, month and day type.

    Each trip is read once, on arrival. Only a new calendar row triggers a re-read, limited to that month's trips.
    """
    inputs = _get_input_tables(warehouse, EXECUTIVE_MART)
    with _maintain_mart(warehouse, EXECUTIVE_MART, inputs.values()) as (
        mart,
        state_dir,
    ):
        _ExecutiveRefresh(inputs, mart, state_dir).run()


def refresh_city_view(warehouse: Warehouse) -> None:
    """Refresh the city mart by streaming the executive mart's files, so any change to that mart is picked up."""
    inputs = _get_input_tables(warehouse, CITY_MART)
    executive = replace(EXECUTIVE_MART.table(warehouse), schema=EXECUTIVE_MART.schema)
    with _maintain_mart(warehouse, CITY_MART, [executive, *inputs.values()]) as (
        mart,
        state_dir,
    ):

        def process_batch(batch_df: DataFrame, _: int) -> None:
            if months := _collect_affected_months(batch_df):
                with create_scratch_folder(warehouse.spark) as scratch_dir:
                    mart_df = city_view(
                        executive.read_months(months),
                        _read_input_for_months(inputs, BUCKETS, months),
                        scratch_dir,
                    )
                    mart.overwrite_months(CITY_MART.tagged(mart_df), "start_of_month")

        # A missing file was replaced by a newer file for the same month, which a later batch will pick up.
        changed_months = executive.stream(ignoreMissingFiles=True).select(
            "start_of_month"
        )
        for_each_delivery(
            _union_input_changes(changed_months, inputs, CITY_MART.inputs),
            state_dir,
            process_batch,
        )


def refresh_passenger_view(warehouse: Warehouse) -> None:
    """Refresh the passenger mart.

    It uses only trips on the first day of a month, so other trips are not re-read and trigger no rewrite.
    """
    inputs = _get_input_tables(warehouse, PASSENGER_MART)
    with _maintain_mart(warehouse, PASSENGER_MART, inputs.values()) as (
        mart,
        state_dir,
    ):

        def process_batch(batch_df: DataFrame, _: int) -> None:
            if months := _collect_affected_months(batch_df):
                mart_df = passenger_view(
                    *(
                        _read_input_for_months(inputs, name, months)
                        for name in PASSENGER_MART.inputs
                    )
                )
                mart.overwrite_months(PASSENGER_MART.tagged(mart_df), "start_of_month")

        trip_months = filter_month_start_trips(
            inputs[TRIPS].stream(), inputs[CALENDAR].read()
        ).selectExpr("date AS start_of_month")
        for_each_delivery(
            _union_input_changes(
                trip_months, inputs, [name for name in inputs if name != TRIPS]
            ),
            state_dir,
            process_batch,
        )


class _ExecutiveRefresh:
    """One incremental refresh of the executive mart.

    The subtotals cover all trips processed so far, joined to the committed calendar rows (``counted``). Those
    rows are copied into the ``days`` state table: the initial calendar, then each batch of new rows. A calendar
    batch is committed once the subtotals of its trips have been appended under the same batch name.
    """

    _OTHERS = (CITIES, SUMMARY, TRIP_TARGETS, PASSENGER_TARGETS)

    def __init__(self, inputs: Mapping[str, Table], mart: Table, state_dir: Location):
        self.inputs = inputs
        self.mart = mart
        self.state = state_dir
        self.trips = inputs[TRIPS]
        self.calendar = inputs[CALENDAR].read()
        self.days = Table(state_dir / "days", inputs[CALENDAR].schema)
        subtotals = Table(
            state_dir / "subtotals", appended_by_month_of="start_of_month"
        )
        committed_batches = [
            self.days.append(self.calendar, "first"),
            *subtotals.batches("days-*"),
        ]
        self.counted = union_all(map(self.days.read_batch, committed_batches))
        dated_trips = join_calendar(self.trips.stream(), self.counted).drop(
            "trip_id", "date"
        )
        self.arrivals = _union_input_changes(dated_trips, inputs, self._OTHERS)
        self.subtotals = replace(
            subtotals,
            schema=aggregate_trip_subtotals(self.arrivals, "touches_all").schema,
        )

    def run(self) -> None:
        new_days = self.calendar.exceptAll(self.counted)
        if self.inputs[CALENDAR].read_only or not (
            months := collect_distinct_months(new_days, month_partition("date"))
        ):
            self._take_arrivals()
        else:
            trips = self._trips_taken(months)
            batch_name = self.days.append(new_days, f"days-{uuid4().hex}")
            dated_trips = join_calendar(
                trips, self.days.read_batch(batch_name)
            ).withColumn("touches_all", F.lit(False))
            self.subtotals.append(
                aggregate_trip_subtotals(dated_trips, "touches_all"), batch_name
            )
        for batch_name in self.subtotals.batches("days-*") - set(
            (self.state / "shown").names()
        ):
            self._show(batch_name)
            (self.state / "shown" / batch_name).make_folder()

    def _take_arrivals(self) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Rows from the other inputs are aggregated with a null city and only mark their months as affected.
            self._show(
                self.subtotals.append(
                    aggregate_trip_subtotals(batch_df, "touches_all"), str(batch_id)
                )
            )

        for_each_delivery(self.arrivals, self.state, process_batch)

    def _trips_taken(self, months: Collection[str]) -> DataFrame:
        """Process all pending rows, then return exactly the trips processed so far for the given months."""
        while True:
            batches_before = self.trips.batches()
            trips = self.trips.read_months(months)
            self._take_arrivals()
            if self.trips.batches() == batches_before:
                return trips

    def _show(self, batch_name: str) -> None:
        """Overwrite the months of the mart affected by a batch of subtotals."""
        if months := _collect_affected_months(self.subtotals.read_batch(batch_name)):
            subtotals = (
                self.subtotals.read()
                if _ALL_MONTHS in months
                else self.subtotals.read_months(months)
            )
            other_inputs = (
                _read_input_for_months(self.inputs, name, months)
                for name in self._OTHERS
            )
            mart_df = build_executive_view_from_subtotals(subtotals, *other_inputs)
            self.mart.overwrite_months(EXECUTIVE_MART.tagged(mart_df), "start_of_month")


def _get_input_tables(warehouse: Warehouse, mart: Mart) -> dict[str, Table]:
    return {name: warehouse.mirror(name) for name in mart.inputs}


def _maintain_mart(
    warehouse: Warehouse, mart: Mart, sources: Collection[Table]
) -> AbstractContextManager:
    return maintained(
        mart.table(warehouse), mart.tagged_schema, sources, *mart.sensitive_columns
    )


def _union_input_changes(
    stream: DataFrame, inputs: Mapping[str, Table], names: Collection[str]
) -> DataFrame:
    """Union the stream with one marker row per new row of the named inputs, identifying the affected months."""
    changes = [stream.withColumn("touches_all", F.lit(False))]
    for name in names:
        if not inputs[name].read_only:
            input_df = inputs[name].stream()
            if name in _DATED_INPUTS:
                changes.append(
                    input_df.select(
                        _input_month_column(name, input_df).alias("start_of_month")
                    ).dropna()
                )
            else:
                changes.append(input_df.select(F.lit(True).alias("touches_all")))
    return union_all(changes)


def _collect_affected_months(changes: DataFrame) -> list[str]:
    month = F.when(F.col("touches_all"), _ALL_MONTHS).otherwise(
        month_partition("start_of_month")
    )
    return collect_distinct_months(changes, month)


def _read_input_for_months(
    inputs: Mapping[str, Table], name: str, months: Collection[str]
) -> DataFrame:
    """Read the rows of an input that are needed to rebuild the given months."""
    if name == TRIPS and _ALL_MONTHS not in months:
        return inputs[name].read_months(months)
    df = inputs[name].read()
    if _ALL_MONTHS in months or name not in _DATED_INPUTS:
        return df
    return filter_by_months(df, _input_month_column(name, df), months)


def _input_month_column(name: str, df: DataFrame) -> Column:
    return F.col("start_of_month") if name == CALENDAR else parse_feed_month(df)
