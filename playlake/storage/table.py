"""Fixed-schema Parquet tables with crash-safe write operations.

Assumes a single writer. Any write can be interrupted at any point and safely retried.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, struct, xxhash64
from pyspark.sql.types import StructType, TimestampType

from playlake.operators.frames import empty_frame
from playlake.operators.joins import not_yet_stored, sparse_anti_join
from playlake.session import estimate_task_count, get_shuffle_partitions
from playlake.storage import scratch, splits
from playlake.storage.location import Location, TempFolder, escape_glob
from playlake.storage.pruning import collect_days, build_day_filter

logger = logging.getLogger(__name__)

CODEC = "gzip"
MAX_FILE_ROWS = 1_000_000

# Codec for intermediate data: compresses about as well as gzip and is much faster.
WORKING_CODEC = "zstd"

# By default, Parquet falls back to plain encoding once a column's dictionary exceeds 1 MB, as large song catalogs do.
_DICTIONARY_BYTES = 16 * 1024 * 1024

# Enough shuffle buckets that table partitions rarely collide. Empty buckets get no task.
_MIN_BUCKETS = 256

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Journal marker files: the first means an entry is fully staged, the second that it has been applied.
_EMPTIED_PARTITIONS = "emptied_partitions.json"
_DONE = "done"

# The integer values of a table's partition columns. An unpartitioned table is treated as a single partition.
Partition = tuple[int | None, ...]
WHOLE_TABLE: Partition = ()

# Distributes rows across write tasks, given a DataFrame and the partition columns.
Layout = Callable[[DataFrame, Sequence[str]], DataFrame]


def by_size(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by actual size, splitting large partitions and coalescing small ones. Suits a few large partitions."""
    num_buckets = max(get_shuffle_partitions(rows.sparkSession), _MIN_BUCKETS)
    return rows.hint("rebalance", num_buckets, *partition_by) if partition_by else rows


def by_range(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition rows across cores. Suits many small partitions, where opening files dominates the cost.

    Appending a row hash to the range key lets a skewed partition span several tasks.
    """
    num_tasks = min(
        estimate_task_count(rows), get_shuffle_partitions(rows.sparkSession)
    )
    return rows.repartitionByRange(num_tasks, *partition_by, xxhash64(*rows.columns))


def as_given(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Skip the shuffle for rows that are already clustered, such as those from an identically partitioned table."""
    return rows


@dataclass(frozen=True)
class Table:
    """A Parquet table. `ddl` defines column order and types, which partition folders alone would not preserve.

    Files are sorted by the timestamp `time_column`, if set, so that a filter on it skips most of a partition.
    """

    spark: SparkSession
    path: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    layout: Layout = by_size
    max_file_rows: int = MAX_FILE_ROWS
    codec: str = CODEC
    time_column: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The table schema in read order, including partition columns."""
        return StructType.fromDDL(self.ddl)

    def beside(self, folder: str) -> str:
        """Return this table's path within a sibling metadata folder, which survives a table overwrite."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}{folder}/{name}"

    def state(
        self, ddl: str, partition_by: tuple[str, ...] = (), suffix: str = ""
    ) -> "Table":
        """Return a state table for the job that maintains this table. State is read often, so it uses a fast codec."""
        return Table(
            self.spark,
            self.beside("_state") + suffix,
            ddl,
            partition_by,
            codec=WORKING_CODEC,
        )

    def unshuffled(self) -> "Table":
        """Return this table configured to write without a shuffle. Each task writes a file per partition it holds."""
        return replace(self, layout=as_given)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, no other folders are opened or listed."""
        return self.scan(partitions)

    def scan(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read with Spark's native file source, whose `_metadata` column identifies each row's source file."""
        requested_folders = (
            [self.path] if partitions is None else map(self._folder, partitions)
        )
        folders = [
            folder
            for folder in requested_folders
            if Location(self.spark, folder).exists()
        ]
        schema = self.schema
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(escape_glob, folders)).select(*schema.names)

    def read_by_file(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read one file per task, so that a shuffle-free rewrite produces one output file per input file."""
        return splits.read_whole_files(
            self.spark, lambda spark: replace(self, spark=spark).read(partitions)
        )

    def read_for_update(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Run `recover`, then read the table, so that updates are based on consistent data."""
        self.recover()
        return self.read(partitions)

    def recover(self) -> None:
        """Complete any partition replacement left unfinished by an earlier run."""
        for entry in self._unfinished_entries():
            self._publish(entry)

    def empty_journal(self) -> None:
        """Run `recover`, then clear the staged rows that interrupted runs left in their journal entries."""
        self.recover()
        for name in Location(self.spark, self._journal).children():
            empty_frame(self.spark, self.schema).write.parquet(
                f"{self._journal}/{name}/rows", mode="overwrite"
            )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions present in `rows`."""
        return [
            tuple(values)
            for values in rows.agg(self._partition_values()).collect()[0][0]
        ]

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table, including partitions for which there are no new rows."""
        start_time = time.monotonic()
        for entry in self._unfinished_entries():
            self._close(entry)
        self._write_whole(rows)
        logger.info("wrote %s in %.1f s", self.path, time.monotonic() - start_time)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must not be derived from this table."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(
            self.path, mode="overwrite"
        )

    def append_new(
        self, rows: DataFrame, key_columns: Sequence[str] | None = None
    ) -> list[Partition]:
        """Append the rows whose key (all columns by default) is not in the table yet, without rewriting any files.

        `rows` must be unique by key, and the key must determine the partition. Returns the partitions present in
        `rows`, which are the only ones read. If the key includes `time_column`, the read is pruned to matching days.
        """
        key_columns = key_columns or self.schema.names
        day_aggs = (
            {"days": collect_days(self.time_column)}
            if self.time_column in key_columns
            else {}
        )
        incoming = scratch.materialize_with_stats(
            rows.to(self.schema), partitions=self._partition_values(), **day_aggs
        )
        partitions = [tuple(values) for values in incoming.totals["partitions"]]
        existing_df = self.read_for_update(partitions)
        if day_aggs:
            existing_df = existing_df.filter(
                build_day_filter(self.time_column, incoming.totals["days"])
            )
        self.append(not_yet_stored(incoming, existing_df, key_columns))
        return partitions

    def append(self, rows: DataFrame) -> None:
        """Append the rows as new files."""
        # Use a unique attempt ID, or the commit would also pick up the task output of a killed run.
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.save(self.path, mode="append")

    def apply_changes(
        self, inserts: DataFrame, deletes: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Delete the rows whose key is in `deletes` and add `inserts`, in a single partition replacement.

        Only partitions present in either DataFrame are rewritten, so `deletes` must include the existing
        rows' partition columns as well as their key. Retained rows are copied without a shuffle.
        """
        affected_df = inserts.select(*self.partition_by).union(
            deletes.select(*self.partition_by)
        )
        partitions = self.partitions_of(affected_df)
        retained_df = sparse_anti_join(
            self.read_for_update(partitions), deletes, key_columns
        )
        repartitioned_inserts = self.layout(
            inserts.select(*retained_df.columns), self.partition_by
        )
        self.unshuffled().replace_partitions(
            retained_df.unionByName(repartitioned_inserts), partitions
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Replace the contents of `partitions` with `rows`, which may be derived from `read_for_update`.

        An overwrite deletes a folder before its replacement is in place, so a crash in between would lose
        the only copy. The rows are therefore staged in a journal entry next to the table, from which the next
        update can recover if this one fails. Each staged file is published by its own task,
        so no task sorts more than `max_file_rows` rows.
        """
        if not partitions:
            return
        entry = TempFolder(self.spark, self._journal, "replacement")
        observation = Observation()
        observed_df = rows.to(self.schema).observe(
            observation, self._partition_values().alias("filled")
        )
        observed_df.write.options(**self._file_options()).parquet(
            f"{entry.path}/rows", compression=WORKING_CODEC
        )
        emptied_partitions = set(partitions) - set(
            map(tuple, observation.get["filled"])
        )
        Location(self.spark, f"{entry.path}/{_EMPTIED_PARTITIONS}").write_text(
            json.dumps(list(emptied_partitions))
        )
        self._publish(entry.path)
        entry.remove(first=_EMPTIED_PARTITIONS)

    def _write_whole(self, rows: DataFrame) -> None:
        self._writer(rows).option("partitionOverwriteMode", "static").save(
            self.path, mode="overwrite"
        )

    def _publish(self, entry_path: str) -> None:
        folder = escape_glob(f"{entry_path}/rows")
        staged_df = splits.read_whole_files(
            self.spark, lambda spark: spark.read.schema(self.schema).parquet(folder)
        )
        self.overwrite_partitions(staged_df)
        for partition in json.loads(
            Location(self.spark, f"{entry_path}/{_EMPTIED_PARTITIONS}").read_text()
        ):
            empty_df = staged_df.drop(*self.partition_by).limit(0)
            empty_df.write.parquet(
                self._folder(partition), mode="overwrite", compression=self.codec
            )
        self._close(entry_path)

    def _close(self, entry_path: str) -> None:
        Location(self.spark, f"{entry_path}/{_DONE}").write_text("")

    def _unfinished_entries(self) -> list[str]:
        entries = [
            f"{self._journal}/{name}"
            for name in Location(self.spark, self._journal).children()
        ]
        files_by_entry = {
            entry: Location(self.spark, entry).children() for entry in entries
        }
        return [
            entry
            for entry, names in files_by_entry.items()
            if _EMPTIED_PARTITIONS in names and _DONE not in names
        ]

    @property
    def _journal(self) -> str:
        return self.beside("_journal")

    def _folder(self, partition: Partition) -> str:
        values = (
            NULL_PARTITION_VALUE if value is None else int(value) for value in partition
        )
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def _partition_values(self) -> Column:
        return collect_set(struct(*self.partition_by))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        output_df = self.layout(rows.to(self.schema), self.partition_by)
        if self.time_column:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, self.time_column
            )
        writer = output_df.write.format("parquet").partitionBy(*self.partition_by)
        return writer.options(compression=self.codec, **self._file_options())

    def _file_options(self) -> dict[str, int]:
        # Timestamps rarely repeat, so dictionary encoding only increases their size.
        timestamp_columns = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, TimestampType)
        )
        return {
            "maxRecordsPerFile": self.max_file_rows,
            "parquet.dictionary.page.size": _DICTIONARY_BYTES,
            **{
                f"parquet.enable.dictionary#{name}": False for name in timestamp_columns
            },
        }
