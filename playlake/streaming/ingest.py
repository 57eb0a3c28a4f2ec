"""Ingest landed log files into a typed event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlake.functions import utc
from playlake.schemas import LOG_FEED
from playlake.star.tables import BY_MONTH
from playlake.storage import scratch
from playlake.storage.table import Table
from playlake.streaming.job import StreamingJob


class EventIngest(StreamingJob):
    """Appends all records, including malformed and duplicate ones, partitioned by month and tagged by `batch` ID."""

    def __init__(self, spark: SparkSession, root: str):
        ddl = f"{LOG_FEED.schema.toDDL()}, batch bigint, month int, year int"
        super().__init__(Table(spark, f"{root}/events", ddl, BY_MONTH))
        self._last_begun: int | None = None

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.withColumns(
            {"batch": lit(batch_id), **utc.month_and_year("ts")}
        ).to(self.table.schema)
        # A batch that directly follows the last one this instance started cannot be a retry.
        if self._last_begun != batch_id - 1:
            events = self._still_missing(scratch.materialize(events), batch_id)
        self._last_begun = batch_id
        self.table.append(events)

    def _still_missing(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Exclude rows already written by an interrupted attempt, which may be any subset of the batch."""
        existing_df = self.table.read(self.table.partitions_of(events)).filter(
            col("batch") == batch_id
        )
        return events if existing_df.isEmpty() else events.exceptAll(existing_df)
