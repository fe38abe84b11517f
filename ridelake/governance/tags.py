"""Column tags, stored as column metadata.

Tags are preserved by projections and Parquet storage, but lost in arithmetic and aggregations, so apply
them as the last step before writing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

PII_INFO, SENSITIVITY = "PII_INFO", "SENSITIVITY"
NUMERIC_INFO = "NUMERIC_INFO"
STRING_INFO = "STRING_INFO"

# Supported tags and their allowed values. SENSITIVITY accepts any value and is used only for classification.
ALLOWED_TAG_VALUES = {PII_INFO: (NUMERIC_INFO, STRING_INFO), SENSITIVITY: None}


def tag_schema(
    schema: StructType, tag: str, values_by_column: Mapping[str, str]
) -> StructType:
    """Set ``tag`` on the columns in ``values_by_column`` and remove it from the rest. Other tags are preserved."""
    if tag not in ALLOWED_TAG_VALUES:
        raise ValueError(
            f"unknown tag {tag!r}; known are {', '.join(ALLOWED_TAG_VALUES)}"
        )
    allowed_values = ALLOWED_TAG_VALUES[tag]
    if allowed_values and (
        invalid_values := [
            value for value in values_by_column.values() if value not in allowed_values
        ]
    ):
        raise ValueError(
            f"{tag} accepts only {' and '.join(allowed_values)}, not {invalid_values}"
        )
    values_by_column = {name.lower(): value for name, value in values_by_column.items()}
    if unknown_columns := values_by_column.keys() - {
        name.lower() for name in schema.names
    }:
        raise ValueError(f"can't tag unknown columns {sorted(unknown_columns)}")

    def retag_field(field: StructField) -> StructField:
        metadata = {key: value for key, value in field.metadata.items() if key != tag}
        if field.name.lower() in values_by_column:
            metadata[tag] = values_by_column[field.name.lower()]
        return StructField(field.name, field.dataType, field.nullable, metadata)

    return StructType([retag_field(field) for field in schema])


def tag_columns(
    df: DataFrame, tag: str, values_by_column: Mapping[str, str]
) -> DataFrame:
    """Return ``df`` with its columns tagged as described in :func:`tag_schema`."""

    def project_column(old_field: StructField, new_field: StructField) -> Column | str:
        # The cast prevents a column whose only tag was removed from inheriting the original metadata.
        return (
            new_field.name
            if old_field == new_field
            else F.col(new_field.name)
            .cast(new_field.dataType)
            .alias(new_field.name, metadata=new_field.metadata)
        )

    return df.select(
        list(
            map(project_column, df.schema, tag_schema(df.schema, tag, values_by_column))
        )
    )


def get_tag_value(field: StructField, tag: str = PII_INFO) -> str | None:
    """Return the column's value for ``tag``, or ``None`` if it isn't set."""
    return field.metadata.get(tag)
