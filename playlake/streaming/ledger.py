"""Incremental file discovery for streaming jobs that scales to any number of log files.

Spark's file source tracks every path it has seen on the driver. Here the paths are stored in a ledger table, and
new files are found with an anti join. Spark streams the ledger, so it only tracks one path per batch.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from playlake.operators.joins import without
from playlake.schemas import LOG_FEED
from playlake.sources import feeds
from playlake.storage import scratch
from playlake.storage.location import Location, escape_glob
from playlake.streaming.job import StreamingJob

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FileLedger:
    """Passes each log file under `input_root` to `job` exactly once, in batches of at most `files_per_batch`."""

    def __init__(
        self, job: StreamingJob, input_root: str, files_per_batch: int = 10_000
    ):
        self._job = job
        self._input_root = input_root
        self._spark = job.table.spark
        self._paths = replace(
            job.table.state("path string", suffix="_files"),
            max_file_rows=files_per_batch,
        )

    def catch_up(self) -> None:
        """Register the files that have landed since the last call and run the job until all are processed."""
        self._enter_new_files()
        if not Location(self._spark, self._paths.path).exists():
            return
        reader = self._spark.readStream.schema(self._paths.schema).option(
            "maxFilesPerTrigger", 1
        )
        writer = reader.parquet(escape_glob(self._paths.path)).writeStream.foreachBatch(
            self._hand_over
        )
        writer.option("checkpointLocation", self._job.checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _enter_new_files(self) -> None:
        with scratch.scope():
            input_files = feeds.list_feed_files(self._spark, self._input_root, LOG_FEED)
            new_files = scratch.materialize_with_stats(
                without(input_files, self._paths.read(), ["path"])
            )
            if new_files.count:
                self._paths.append(new_files.rows.hint("rebalance"))

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch is one ledger file, so it has at most `files_per_batch` rows.
        paths = [row.path for row in batch_df.collect()]
        # Cap listing parallelism, or Spark starts a task per file just to get its size. Only the stream's
        # cloned session is affected.
        spark = batch_df.sparkSession
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        with scratch.scope():
            events = feeds.read_files(spark, self._input_root, paths, LOG_FEED)
            self._job.merge(self._job.prepare(events), batch_id)
