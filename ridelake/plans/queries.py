"""Environment-wide jobs run against a snapshot, whose tables serve as the development environment's bronze layer."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.environment import Environment, open_environment
from ridelake.ingest.queries import LOADER_RUN
from ridelake.marts.gold import CITY_MART, EXECUTIVE_MART, build_gold
from ridelake.operators.bags import union_all
from ridelake.plans.deployment import (
    build_silver,
    deploy,
    describe_tables,
    read_layer_tables,
)
from ridelake.plans.monthly_cycle import run_monthly_cycle
from ridelake.plans.promotion import count_bronze_rows, promote, build_promotion_report
from ridelake.plans.publishing import describe_views, publish_views, role_database_name
from ridelake.plans.rollback import roll_back
from ridelake.quality.profile import profile_columns
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    BRONZE_SCHEMAS,
    FEED_CONTROL,
    SILVER,
    STAGED_FILES,
)
from ridelake.sources.scratch import create_scratch_folder
from ridelake.sources.snapshot import read_table, create_sandbox

FAULTY_LOAD_DAY = date(2024, 11, 15)


def deploy_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a production environment and return the row, column and tagged column counts of its tables."""
    return describe_tables(_deploy_production(spark, data_dir).warehouse)


def monthly_load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly cycle on the snapshot's staged files and return the executive mart."""
    production = _deploy_production(spark, data_dir)
    production.warehouse.table(AUDIT, FEED_CONTROL).append(
        read_table(spark, data_dir, FEED_CONTROL)
    )
    production.stage.unpack(read_table(spark, data_dir, STAGED_FILES))
    run_monthly_cycle(production, LOADER_RUN)
    return EXECUTIVE_MART.table(production.warehouse).read()


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the ``FAULTY_LOAD_DAY`` load in a newly deployed environment and return the city mart."""
    production = _deploy_production(spark, data_dir)
    roll_back(production, FAULTY_LOAD_DAY)
    return CITY_MART.table(production.warehouse).read()


def publish_role_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mart views for the analyst and account administrator roles and return their column statistics."""
    warehouse = create_sandbox(spark, data_dir, silver=BRONZE_SCHEMAS)
    roles = ("ANALYST", "ACCOUNTADMIN")
    build_gold(warehouse)
    production = open_environment("prod", warehouse.root)
    environment = replace(
        production, database=f"sandbox_{uuid4().hex}", warehouse=warehouse
    )
    try:
        publish_views(environment, roles)
        return describe_views(environment, roles)
    finally:
        # Drop the views because the catalog may outlive the sandbox paths they reference.
        for role in roles:
            spark.sql(
                f"DROP DATABASE IF EXISTS {role_database_name(environment, role)} CASCADE"
            )


def promote_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote twice into initially empty tables and return row counts showing that promotion is append-only."""
    source = create_sandbox(spark, data_dir, bronze=BRONZE_SCHEMAS)
    target = create_sandbox(spark, data_dir)
    for name in BRONZE_SCHEMAS:
        target.table(BRONZE, name).reserve()
    reports, before_df = [], count_bronze_rows(target)
    for promotion_number in (1, 2):
        promote(source, target)
        after_df = count_bronze_rows(target)
        report_df = build_promotion_report(before_df, after_df)
        reports.append(
            report_df.select(
                "table_name",
                F.lit(promotion_number).alias("promotion"),
                *report_df.columns[1:],
            )
        )
        before_df = after_df
    return union_all(reports)


def build_silver_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver mirrors and return the row, null and distinct counts of every column."""
    warehouse = create_sandbox(spark, data_dir, bronze=BRONZE_SCHEMAS)
    build_silver(warehouse)
    return profile_columns(read_layer_tables(warehouse, SILVER)).select(
        "table_name",
        "column_name",
        "ordinal",
        "row_count",
        "null_count",
        "distinct_count",
    )


def _deploy_production(spark: SparkSession, data_dir: str) -> Environment:
    return deploy(
        "prod",
        create_scratch_folder(spark),
        replace=True,
        source=create_sandbox(spark, data_dir, bronze=BRONZE_SCHEMAS),
    )
