"""Dynamic data masking by tag and role. Tables store unmasked values, and masks are applied on read.

A mask is a projection, not an access control: anyone with access to the files can read the unmasked values.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from ridelake.governance.tags import (
    NUMERIC_INFO,
    PII_INFO,
    STRING_INFO,
    tag_columns,
    get_tag_value,
)
from ridelake.operators.bags import union_all

# Roles that see unmasked values. The role must be active; being granted it isn't enough.
EXEMPT_ROLES = ("MASKING_ADMIN", "ACCOUNTADMIN")

# Maps each PII_INFO tag value to the data type its mask supports and the replacement value.
MASKS = {NUMERIC_INFO: (NumericType, -1), STRING_INFO: (StringType, "**MASKED**")}


class TagMismatchWarning(UserWarning):
    """A tagged column is left unmasked because no mask matches both its tag and its data type."""


def is_masked(field: StructField) -> bool:
    """Return whether the column has a tag whose mask supports its data type."""
    return get_tag_value(field) in MASKS and isinstance(
        field.dataType, MASKS[get_tag_value(field)][0]
    )


def has_tag_mismatch(field: StructField) -> bool:
    """Return whether the column is tagged as sensitive but has no matching mask."""
    return get_tag_value(field) is not None and not is_masked(field)


def build_mask_sql(field: StructField) -> str:
    """Build the SQL expression for a column as seen by a non-exempt reader."""
    if not is_masked(field):
        return f"`{field.name}`"
    return (
        f"CAST({MASKS[get_tag_value(field)][1]!r} AS {field.dataType.simpleString()})"
    )


def apply_masking(df: DataFrame, role: str | None) -> DataFrame:
    """Mask tagged columns unless the active role is exempt. A role of ``None`` isn't exempt.

    Every value in a masked column, including null, becomes a constant, so Spark prunes the column from the scan.
    """
    if role in EXEMPT_ROLES:
        return df
    if mismatched_columns := [
        field.name for field in df.schema if has_tag_mismatch(field)
    ]:
        message = f"no mask fits the tag and type of {', '.join(mismatched_columns)}; the values stay visible"
        warnings.warn(message, TagMismatchWarning, stacklevel=2)
    return df.select(
        [
            (
                F.expr(build_mask_sql(f)).alias(f.name, metadata=f.metadata)
                if is_masked(f)
                else f.name
            )
            for f in df.schema
        ]
    )


def register_sql_masks(spark: SparkSession) -> None:
    """Register the masks as temporary SQL functions that take ``(value, tag, role)``.

    ``mask_numeric`` accepts any number as a decimal with scale 18. ``mask_double``, ``mask_bigint`` and
    ``mask_string`` preserve their type. ``mask_bigint`` fails on an unmasked fractional value instead of truncating it.
    """
    exempt_roles_sql = ", ".join(map(repr, EXEMPT_ROLES))
    decimal_type = "DECIMAL(38, 18)"
    strict_bigint_sql = "CAST(if(clear % 1 <> 0, raise_error('mask_bigint takes no fractions'), clear) AS BIGINT)"
    for name, tag, input_type, return_type, unmasked_sql in (
        ("mask_numeric", NUMERIC_INFO, decimal_type, decimal_type, "clear"),
        ("mask_double", NUMERIC_INFO, "DOUBLE", "DOUBLE", "clear"),
        ("mask_bigint", NUMERIC_INFO, decimal_type, "BIGINT", strict_bigint_sql),
        ("mask_string", STRING_INFO, "STRING", "STRING", "clear"),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(clear {input_type}, tag STRING, active_role STRING) "
            f"RETURNS {return_type} "
            f"RETURN if(tag = {tag!r} AND coalesce(active_role, '') NOT IN ({exempt_roles_sql}), {MASKS[tag][1]!r}, {unmasked_sql})"
        )


def apply_masking_per_role(df: DataFrame, *roles: str) -> DataFrame:
    """Apply masking for each role and union the results, recording the role in ``reader_role``."""
    return union_all(
        apply_masking(df, role).select(F.lit(role).alias("reader_role"), "*")
        for role in roles
    )


def export_masked(
    df: DataFrame,
    role: str | None,
    output_path: str,
    tags: Mapping[str, str] | None = None,
) -> None:
    """Write ``df``, masked for ``role``, to a new Parquet directory. ``tags`` replaces its PII_INFO tags."""
    tagged_df = df if tags is None else tag_columns(df, PII_INFO, tags)
    apply_masking(tagged_df, role).write.parquet(output_path)


def build_tag_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's PII_INFO tag, masking status and count of values visible to a non-exempt reader."""
    return union_all(_build_table_tag_report(name, df) for name, df in tables.items())


def _build_table_tag_report(name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    counts_df = df.agg(
        F.array(*(F.lit(0) if is_masked(f) else F.count(f.name) for f in fields)).alias(
            "counts"
        )
    )
    column_stats = F.arrays_zip(
        F.lit([field.name for field in fields]).alias("column_name"),
        F.lit([get_tag_value(field) for field in fields])
        .cast("array<string>")
        .alias("pii_info"),
        F.lit([is_masked(field) for field in fields]).alias("is_masked"),
        F.lit([has_tag_mismatch(field) for field in fields]).alias("type_mismatch"),
        F.col("counts").cast("array<bigint>").alias("clear_values"),
    )
    return counts_df.select(F.lit(name).alias("table_name"), F.inline(column_stats))
