"""Update the column tags of stored tables.

Each change is a row in ``audit.tag_history``. In :func:`read_tagged`, the latest change per table, column and tag
overrides the tag in the table's files. Changes therefore rewrite no data, persist across appends, refreshes and
rebuilds, and apply to every export. Downstream tables must be tagged separately.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridelake.governance.masking import MASKS
from ridelake.governance.tags import PII_INFO, SENSITIVITY, get_tag_value, tag_schema
from ridelake.operators.bags import union_all
from ridelake.operators.latest import get_top_row_per_key
from ridelake.schemas import AUDIT, TAG_HISTORY
from ridelake.sources.warehouse import Warehouse


class TagChange(NamedTuple):
    """A request to set ``tag`` on a column to ``value``, or to remove it if ``value`` is ``None``."""

    layer: str
    table: str
    column: str
    tag: str
    value: str | None


def apply_tag_change(warehouse: Warehouse, change: TagChange) -> None:
    """Append a change to the tag history. Raise ``ValueError`` for an unknown column or tag, or an invalid value."""
    table = warehouse.table(change.layer, change.table)
    schema = table.read().schema
    columns_by_lower_name = {name.lower(): name for name in schema.names}
    if (column := columns_by_lower_name.get(change.column.lower())) is None:
        raise ValueError(
            f"{change.layer}.{change.table} has no column {change.column!r}"
        )
    tagged_schema = tag_schema(
        schema, change.tag, {} if change.value is None else {column: change.value}
    )
    table.begin_write()
    history_table = warehouse.table(AUDIT, TAG_HISTORY)
    history_table.reserve()
    entry = (
        change.layer.lower(),
        change.table.lower(),
        column.lower(),
        change.tag,
        get_tag_value(tagged_schema[column], change.tag),
    )
    next_id = F.coalesce(F.max("change_id"), F.lit(0)) + 1
    entry_df = history_table.read().agg(
        next_id, *(F.lit(value).cast("string") for value in entry)
    )
    history_table.append(entry_df.toDF(*history_table.schema.names))


def apply_tag_changes(
    warehouse: Warehouse, changes: Iterable[TagChange]
) -> dict[TagChange, str]:
    """Apply the valid changes in order, and return the rejected ones mapped to their error messages."""
    rejected_changes = {}
    for change in changes:
        try:
            apply_tag_change(warehouse, change)
        except ValueError as error:
            rejected_changes[change] = str(error)
    return rejected_changes


def read_tagged(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    """Read all rows of a stored table with its current tags. Changes to dropped columns are ignored."""
    table = warehouse.table(layer, name)
    df = table.read_as_stored()
    if not (changes := _get_latest_tag_changes(warehouse, layer, name)):
        return df
    schema = StructType(
        [
            _retag_field(field, changes.get(field.name.lower(), {}))
            for field in df.schema
        ]
    )
    return replace(table, schema=schema).read()


def _get_latest_tag_changes(
    warehouse: Warehouse, layer: str, name: str
) -> dict[str, dict[str, str | None]]:
    """Return the latest value of each changed tag in a table, keyed by lowercase column name."""
    history_table = warehouse.table(AUDIT, TAG_HISTORY)
    changes = {}
    if history_table.exists():
        changes_df = history_table.read().where(
            (F.col("layer") == layer.lower()) & (F.col("table_name") == name.lower())
        )
        for row in get_top_row_per_key(
            changes_df, ["column_name", "tag"], ["change_id"]
        ).collect():
            changes.setdefault(row.column_name, {})[row.tag] = row.value
    return changes


def _retag_field(field: StructField, changes: Mapping[str, str | None]) -> StructField:
    metadata = {
        tag: value
        for tag, value in {**field.metadata, **changes}.items()
        if value is not None
    }
    return StructField(field.name, field.dataType, metadata=metadata)


def describe_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Report the tags, non-null count and count of values equal to a mask for each column of exports read back."""
    return union_all(
        df.agg(F.array(*map(_describe_column, df.schema)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in exports.items()
    )


def _describe_column(field: StructField) -> Column:
    mask_values = [
        mask_value
        for supported_type, mask_value in MASKS.values()
        if isinstance(field.dataType, supported_type)
    ]
    return F.struct(
        F.lit(field.name).alias("column_name"),
        *(
            F.lit(get_tag_value(field, tag)).cast("string").alias(tag.lower())
            for tag in (PII_INFO, SENSITIVITY)
        ),
        F.count(field.name).alias("filled_values"),
        F.count_if(F.col(field.name).isin(mask_values)).alias("mask_values"),
    )
