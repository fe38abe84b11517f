"""Environment deployment and table summaries."""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.concurrency import map_concurrently
from ridelake.environment import DEFAULT_CONFIG_DIR, Environment, open_environment
from ridelake.functions.measures import or_zero
from ridelake.governance.stored_tags import read_tagged
from ridelake.governance.tags import get_tag_value
from ridelake.operators.bags import count_row_occurrences, union_all
from ridelake.plans.promotion import promote
from ridelake.schemas import (
    AUDIT,
    AUDIT_SCHEMAS,
    BRONZE,
    BRONZE_SCHEMAS,
    LAYERS,
    LOADER_SCHEMAS,
)
from ridelake.sources.location import Location
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.gold import refresh_gold
from ridelake.streaming.silver import refresh_silver


def deploy(
    name: str,
    root: Location,
    replace: bool = False,
    source: Warehouse | None = None,
    config_dir: str | Path = DEFAULT_CONFIG_DIR,
) -> Environment:
    """Deploy the named environment layer by layer, stopping at the first step that fails.

    Bronze is seeded from ``source``, which defaults to the configured seed environment.
    Without ``replace``, existing tables are kept and seeding is idempotent, so redeploying
    resumes an interrupted deployment. With ``replace``, audit and bronze tables start empty.

    Silver and gold are populated by an initial refresh, so later refreshes are incremental.
    """
    environment = open_environment(name, root, config_dir)
    warehouse = environment.warehouse
    if source is None and environment.seed_from:
        source = open_environment(environment.seed_from, root, config_dir).warehouse
    if source is not None:
        _validate_seed_source(source, warehouse)

    create_tables(warehouse, replace)
    if source is not None:
        promote(source, warehouse, batch="seed")
    refresh_silver(warehouse)
    refresh_gold(warehouse)
    return environment


def create_tables(warehouse: Warehouse, replace: bool = False) -> None:
    """Create the four layers and the audit and bronze tables, with their declared schemas."""
    warehouse.create_layers()
    tables = [warehouse.table(AUDIT, name) for name in AUDIT_SCHEMAS]
    tables += [
        table
        for name in LOADER_SCHEMAS
        if (table := warehouse.table(AUDIT, name)).exists()
    ]
    tables += [warehouse.table(BRONZE, name) for name in BRONZE_SCHEMAS]
    map_concurrently(
        warehouse.spark, lambda table: table.create(replace=replace), tables
    )


def build_silver(warehouse: Warehouse) -> None:
    """Overwrite each silver mirror with a full, unmodified copy of its bronze table."""

    def copy_table(name: str) -> None:
        warehouse.mirror(name).overwrite(warehouse.read(BRONZE, name))

    map_concurrently(warehouse.spark, copy_table, BRONZE_SCHEMAS)


def read_layer_tables(warehouse: Warehouse, layer: str) -> dict[str, DataFrame]:
    """Read all tables in a layer, with their stored columns and current tags."""
    table_names = warehouse.table_names(layer)
    return dict(
        zip(
            table_names,
            map_concurrently(
                warehouse.spark,
                lambda name: read_tagged(warehouse, layer, name),
                table_names,
            ),
        )
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Read each stored table and return its row count, column count and number of columns tagged as sensitive."""
    tables = [
        (layer, *table)
        for layer in LAYERS
        for table in read_layer_tables(warehouse, layer).items()
    ]
    metadata_df = warehouse.spark.createDataFrame(
        [
            (
                table_id,
                layer,
                name,
                len(df.schema),
                sum(get_tag_value(field) is not None for field in df.schema),
            )
            for table_id, (layer, name, df) in enumerate(tables)
        ],
        "table_id int, layer string, table_name string, column_count int, tagged_columns int",
    )
    table_ids_df = union_all(
        df.select(F.lit(table_id).alias("table_id"))
        for table_id, (_, _, df) in enumerate(tables)
    )
    return metadata_df.join(
        count_row_occurrences(table_ids_df), "table_id", "left"
    ).select(
        "layer",
        "table_name",
        or_zero("copies").alias("row_count"),
        "column_count",
        "tagged_columns",
    )


def _validate_seed_source(source: Warehouse, target: Warehouse) -> None:
    """Reject an invalid seed source before ``replace`` truncates tables that couldn't be repopulated."""
    if source.root.uri == target.root.uri:
        raise ValueError("an environment can't be seeded from itself")
    if missing_tables := BRONZE_SCHEMAS.keys() - set(source.table_names(BRONZE)):
        raise FileNotFoundError(
            f"the source environment lacks the bronze tables {sorted(missing_tables)}"
        )
