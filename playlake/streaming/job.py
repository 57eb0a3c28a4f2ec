"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.storage import scratch
from playlake.storage.table import Table


class StreamingJob(ABC):
    """Merges micro-batches of log events into `table`. The checkpoint is stored next to the table."""

    def __init__(self, table: Table):
        self.table = table
        self.checkpoint = table.beside("_checkpoints")

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. It stops once caught up unless given a `trigger_interval` such as '5 minutes'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.prepare(events).writeStream.foreachBatch(self._merge_in_scope)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def prepare(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns that `merge` needs, using only stateless row-level transformations."""
        return events

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, because an interrupted batch is retried on restart."""

    def _merge_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            self.merge(batch_df, batch_id)
