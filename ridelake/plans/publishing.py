"""Registration of an environment's tables and views in the Spark catalog for SQL users."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from ridelake.environment import Environment
from ridelake.governance.masking import EXEMPT_ROLES, build_mask_sql
from ridelake.operators.bags import union_all
from ridelake.plans.deployment import read_layer_tables
from ridelake.schemas import GOLD, LAYERS
from ridelake.sources.location import escape_glob

# Catalog names are case-insensitive but masking exemptions aren't, so only uppercase roles can have their own views.
_ROLE_NAME_PATTERN = re.compile(r"[A-Z][A-Z0-9_]*")


def publish_tables(environment: Environment) -> None:
    """Register each table, unmasked, as external table ``<database>_<layer>.<table>``. Dropping it keeps the data."""
    warehouse = environment.warehouse
    catalog = environment.warehouse.spark.catalog
    for layer in LAYERS:
        _create_database(environment, database := f"{environment.database}_{layer}")
        for name, df in read_layer_tables(warehouse, layer).items():
            if catalog.tableExists(qualified_name := f"{database}.{name}"):
                catalog.refreshTable(qualified_name)
            else:
                path = warehouse.table(layer, name).location.path
                catalog.createTable(
                    qualified_name,
                    path,
                    "parquet",
                    df.schema,
                    recursiveFileLookup="true",
                )


def publish_views(environment: Environment, roles: Iterable[str | None]) -> None:
    """Create a view of each gold table, masked by its stored tags, in each role's :func:`role_database_name`.

    Grant readers access to that database, not to the files. The views query the table paths directly, so they
    store no data and always show the current rows. Republish after tags change.
    """
    warehouse = environment.warehouse
    databases = {role: role_database_name(environment, role) for role in roles}
    gold_tables = read_layer_tables(warehouse, GOLD)
    for role, database in databases.items():
        _create_database(environment, database)
        for name, df in gold_tables.items():
            select_exprs = [
                (
                    f"`{f.name}`"
                    if role in EXEMPT_ROLES
                    else f"{build_mask_sql(f)} AS `{f.name}`"
                )
                for f in df.schema
            ]
            escaped_path = escape_glob(
                warehouse.table(GOLD, name).location.qualified
            ).replace("`", "``")
            query = f"SELECT {', '.join(select_exprs)} FROM parquet.`{escaped_path}`"
            warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def role_database_name(environment: Environment, role: str | None) -> str:
    """Return ``<database>_as_<role>``, or ``<database>_masked`` for readers without a dedicated role."""
    if role is None:
        return f"{environment.database}_masked"
    if not _ROLE_NAME_PATTERN.fullmatch(role):
        raise ValueError(
            f"{role!r} isn't a role name of capitals, digits and underscores"
        )
    return f"{environment.database}_as_{role.lower()}"


def describe_views(environment: Environment, roles: Iterable[str]) -> DataFrame:
    """Query each role's published views and return each column's data type, row count, null count and sum."""
    warehouse = environment.warehouse

    def describe_view(role: str, name: str) -> DataFrame:
        view_df = warehouse.spark.table(
            f"{role_database_name(environment, role)}.{name}"
        )
        stats_df = view_df.agg(
            F.array(*map(_describe_column, view_df.schema)).alias("columns")
        )
        return stats_df.select(
            F.lit(role).alias("reader_role"),
            F.lit(name).alias("table_name"),
            F.inline("columns"),
        )

    return union_all(
        describe_view(role, name)
        for role in roles
        for name in warehouse.table_names(GOLD)
    )


def _describe_column(field: StructField) -> Column:
    numeric_value = (
        F.col(field.name) if isinstance(field.dataType, NumericType) else F.lit(None)
    )
    value_sum = F.sum(
        numeric_value.cast(
            "decimal(38, 0)" if isinstance(field.dataType, IntegralType) else "double"
        )
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(field.name)).alias("null_values"),
        value_sum.cast("double").alias("value_sum"),
    )


def _create_database(environment: Environment, name: str) -> None:
    escaped_path = re.sub(
        r"(['\\])", r"\\\1", (environment.warehouse.root / "catalog" / name).qualified
    )
    environment.warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{escaped_path}'"
    )
