"""The monthly pipeline, from staged files to the gold layer."""

import logging
from collections.abc import Sequence

from ridelake.environment import Environment
from ridelake.ingest.loader import FileLoader
from ridelake.quality.checks import QualityError, enforce_checks, validate
from ridelake.quality.rules import Check, load_checks
from ridelake.run import Run
from ridelake.schemas import AUDIT, QUALITY_REPORT
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.gold import refresh_gold
from ridelake.streaming.silver import refresh_silver

logger = logging.getLogger(__name__)


def run_monthly_cycle(environment: Environment, run: Run) -> None:
    """Load, log and archive the staged files, refresh silver and gold, and write a data quality report.

    Failed checks are reported but don't block the pipeline. Neither does a failed feed: its error
    is raised after the other feeds' rows have reached gold. Every step resumes where it was
    interrupted, so the cycle is safe to rerun at any time.
    """
    warehouse = environment.warehouse
    checks = load_checks(environment.quality_rules)
    try:
        FileLoader(warehouse, environment.stage, run).load()
    finally:
        # If run concurrently with the checks, the refresh would inherit their small task sizes and write small files.
        try:
            refresh(warehouse)
        finally:
            _report_quality(warehouse, checks, run)


def refresh(warehouse: Warehouse) -> None:
    """Refresh silver from bronze, then refresh gold."""
    refresh_silver(warehouse)
    refresh_gold(warehouse)


def _report_quality(warehouse: Warehouse, checks: Sequence[Check], run: Run) -> None:
    report_table = warehouse.table(AUDIT, QUALITY_REPORT)
    batch = report_table.append(
        validate(warehouse, checks).withColumn("checked_at", run.local_time)
    )
    try:
        enforce_checks(report_table.read_batch(batch))
    except QualityError as error:
        logger.warning("%s", error)
