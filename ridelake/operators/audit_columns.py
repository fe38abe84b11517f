"""Column defaults, NOT NULL constraints and surrogate IDs for control tables, since Parquet doesn't provide them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.run import Run


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add any missing created/updated audit columns, defaulting to the run's user and time.

    As in SQL, a supplied column keeps its values, and a null in it fails the job.
    """
    user, timestamp = F.lit(run.user), run.local_time
    audit_columns = {
        "created_by": user,
        "created_at": timestamp,
        "updated_by": user,
        "updated_at": timestamp,
    }
    for name in audit_columns.keys() & set(df.columns):
        audit_columns[name] = F.coalesce(
            F.col(name), F.raise_error(f"{name} must not be null")
        )
    return df.withColumns(audit_columns)


def with_surrogate_id(df: DataFrame, existing_df: DataFrame, name: str) -> DataFrame:
    """Add unique positive IDs greater than any in ``existing_df``. They are only stable once the rows are written.

    Each partition has its own ID range, so small inputs get consecutive IDs and large inputs have gaps.
    """
    max_id = existing_df.agg(F.greatest(F.max(name), F.lit(0))).scalar()
    return df.hint("rebalance").withColumn(
        name, max_id + 1 + F.monotonically_increasing_id()
    )
