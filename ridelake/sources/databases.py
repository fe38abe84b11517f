"""External source databases from which tables are replicated into the warehouse."""

import logging
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.location import Location
from ridelake.sources.table import Table

CATALOG, FILES, DATABASE = SOURCE_TYPES = ("CATALOG", "FILES", "DATABASE")

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
# Spark error conditions and database SQLSTATE codes for a missing path, table or schema.
_NOT_FOUND_ERROR_CONDITIONS = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "SCHEMA_NOT_FOUND",
)
_NOT_FOUND_SQL_STATES = (
    "3F000",
    "42102",
    "42704",
    "42P01",
    "42S02",
    "42X05",
    "42Y07",
    "S0002",
)

logger = logging.getLogger(__name__)


class Database(Protocol):
    """Interface for reading tables by schema and name. ``Warehouse`` implements it, with layers as schemas."""

    def read(self, schema: str, table: str, /) -> DataFrame: ...


# Source type -> database name -> database.
Sources = Mapping[str, Mapping[str, Database]]


@dataclass(frozen=True)
class CatalogDatabase:
    """A source backed by a Spark catalog."""

    spark: SparkSession
    catalog: str = "spark_catalog"

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.table(qualified_name(self.catalog, schema, table))


@dataclass(frozen=True)
class FolderDatabase:
    """Parquet tables at ``<folder>/<schema>/<table>`` (lowercase names), the layout that environments use."""

    folder: Location

    def read(self, schema: str, table: str) -> DataFrame:
        return Table(
            self.folder / qualified_name(schema, table).lower().replace(".", "/")
        ).read()


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source configured with Spark's JDBC ``options``, of which ``url`` is required.

    ``split_columns`` maps each large table to a numeric or date partition column. These tables are read
    in parallel as ``connections`` range partitions; all others are read through a single connection.
    ``password_variable`` names the environment variable that holds the password.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    password_variable: str | None = None

    def read(self, schema: str, table: str) -> DataFrame:
        name = qualified_name(schema, table)
        if column := {
            key.lower(): column for key, column in self.split_columns.items()
        }.get(table.lower()):
            column = qualified_name(column)
            low, high = self._load(
                query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
            ).first()
            if low is not None:
                partitioning = {
                    "lowerBound": str(low),
                    "upperBound": str(high),
                    "numPartitions": str(self.connections),
                }
                return self._load(dbtable=name, partitionColumn=column, **partitioning)
        else:
            logger.warning(
                "%s has no split column and is read through one connection", name
            )
        return self._load(dbtable=name)

    def _load(self, **options: str) -> DataFrame:
        credentials = (
            {"password": os.environ[self.password_variable]}
            if self.password_variable
            else {}
        )
        return self.spark.read.load(
            format="jdbc",
            **{"fetchsize": "10000", **self.options, **credentials, **options},
        )


def build_sources_from_config(
    config: Mapping[str, Mapping[str, Mapping]], root: Location
) -> Sources:
    """Build the configured databases, keyed by source type and name. Relative folders resolve against ``root``."""
    factories = {
        CATALOG: lambda **settings: CatalogDatabase(root.spark, **settings),
        FILES: lambda folder: FolderDatabase(root.resolve(folder)),
        DATABASE: lambda **settings: JdbcDatabase(root.spark, **settings),
    }
    if unknown_types := config.keys() - factories.keys():
        raise ValueError(
            f"unknown source types {sorted(unknown_types)}; known are {', '.join(SOURCE_TYPES)}"
        )
    return {
        source_type: {
            name: factories[source_type](**(settings or {}))
            for name, settings in (databases or {}).items()
        }
        for source_type, databases in config.items()
    }


def is_missing_table_error(error: Exception) -> bool:
    """Return whether a source read failed because the table does not exist."""
    if (
        isinstance(error, PySparkException)
        and error.getCondition() in _NOT_FOUND_ERROR_CONDITIONS
    ):
        return True
    # A JDBC exception reaches Python either directly or wrapped in a Spark exception, so walk the cause chain.
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if "getSQLState" in dir(cause) and cause.getSQLState() in _NOT_FOUND_SQL_STATES:
            return True
        cause = cause.getCause()
    return False


def qualified_name(*parts: str) -> str:
    """Join identifiers with dots. They come from control rows, so they are validated to prevent SQL injection."""
    for part in parts:
        if not _IDENTIFIER_PATTERN.fullmatch(part or ""):
            raise ValueError(f"{part!r} isn't a plain name")
    return ".".join(parts)
