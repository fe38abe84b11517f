"""Job run metadata: the user and timestamp written to lineage, log and control rows."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """Metadata for a single job run. A timezone-naive ``time`` is treated as UTC."""

    user: str
    time: datetime

    @classmethod
    def of(
        cls, spark: SparkSession, user: str | None = None, time: datetime | None = None
    ) -> "Run":
        """Create a run, defaulting to the session user and the current time."""
        return cls(
            user or spark.range(1).select(F.current_user()).first()[0],
            time or datetime.now(UTC),
        )

    @property
    def local_time(self) -> Column:
        """The run's UTC wall-clock time as TIMESTAMP_NTZ, independent of the session time zone."""
        return F.lit(self._utc_text).cast("timestamp_ntz")

    @property
    def instant(self) -> Column:
        """The run's time as TIMESTAMP, independent of the session time zone."""
        return F.lit(f"{self._utc_text}Z").cast("timestamp_ltz")

    @property
    def _utc_text(self) -> str:
        utc_time = self.time.astimezone(UTC) if self.time.tzinfo else self.time
        return utc_time.replace(tzinfo=None).isoformat()
