"""Access to an environment's tables by layer and name."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.schemas import (
    AUDIT,
    AUDIT_SCHEMAS,
    BRONZE,
    BRONZE_SCHEMAS,
    CURATED_SCHEMAS,
    GOVERNANCE_SCHEMAS,
    LAYERS,
    LOADER_SCHEMAS,
    SILVER,
    TRIPS,
    mirror_table_name,
)
from ridelake.sources.location import Location
from ridelake.sources.table import Table

_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
# Tables whose appends are partitioned by month, mapped to the date column the partition is derived from.
_MONTH_PARTITION_SOURCE_COLUMNS = {(SILVER, mirror_table_name(TRIPS)): "date"}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>``.

    ``mounts`` maps a (layer, name) to external Parquet data, which is read in place and never
    written. Table lookups are case-insensitive.
    """

    root: Location
    mounts: Mapping[tuple[str, str], str] = field(default_factory=dict)
    bronze_schemas: Mapping[str, StructType] = field(
        default_factory=BRONZE_SCHEMAS.copy
    )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, layer: str, name: str) -> Table:
        layer, name = layer.lower(), name.lower()
        if layer not in LAYERS or not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{layer}.{name} isn't a valid table name")
        schema = self._declared_schemas(layer).get(name)
        mount_path = self.mounts.get((layer, name))
        location = (
            Location(self.spark, mount_path) if mount_path else self.root / layer / name
        )
        return Table(
            location,
            schema,
            bool(mount_path),
            _MONTH_PARTITION_SOURCE_COLUMNS.get((layer, name)),
        )

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def mirror(self, bronze_table: str) -> Table:
        """Return the silver mirror of a bronze table."""
        return self.table(SILVER, mirror_table_name(bronze_table))

    def table_names(self, layer: str) -> list[str]:
        """Return the sorted names of the tables stored or mounted in a layer."""
        stored_names = filter(
            _TABLE_NAME_PATTERN.fullmatch, (self.root / layer).names()
        )
        return sorted(
            {
                *stored_names,
                *(name for mount_layer, name in self.mounts if mount_layer == layer),
            }
        )

    def create_layers(self) -> None:
        for layer in LAYERS:
            (self.root / layer).make_folder()

    def _declared_schemas(self, layer: str) -> Mapping[str, StructType]:
        if layer == SILVER:
            return CURATED_SCHEMAS | {
                mirror_table_name(name): schema
                for name, schema in self.bronze_schemas.items()
            }
        return {
            BRONZE: self.bronze_schemas,
            AUDIT: AUDIT_SCHEMAS | LOADER_SCHEMAS | GOVERNANCE_SCHEMAS,
        }.get(layer, {})
