"""Tables with roughly as many partitions as rows, such as songs partitioned by year and artist.

Spark commits and lists partition folders serially in a single process, which for these tables takes far longer than
processing the data. Here Spark only distributes the partitions, and each task writes, lists and reads its own
folders. The layout is standard Hive-style `name=value`, so any Parquet reader can open the table.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from playlake.operators.frames import empty_frame, literal_frame
from playlake.session import get_shuffle_partitions
from playlake.storage.location import Location
from playlake.storage.table import NULL_PARTITION_VALUE, Partition, Table

# Characters that are percent-encoded in partition folder names.
_RESERVED_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Number of rows to buffer from small files before passing them to Spark.
_BATCH_ROWS = 4096


class SmallPartitionsTable(Table):
    """A table whose full reads and writes use PyArrow in the tasks. Falls back to Spark for Hadoop-only paths."""

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        root = Location(self.spark, self.path)
        if partitions is not None or not root.tasks_can_reach():
            return self.scan(partitions)
        files, base_path = root.for_tasks()
        folders = literal_frame(self.spark, struct(lit(base_path).alias("folder")))
        keys = self.partition_by
        for key in keys:
            folders = _list_subfolders(folders, files, key).repartition(
                get_shuffle_partitions(self.spark), "folder"
            )
        data_fields = [field for field in self.schema if field.name not in keys]
        schema = StructType(
            [*data_fields, *(StructField(key, StringType()) for key in keys)]
        )
        arrow_schema = to_arrow_schema(schema)
        df = folders.mapInArrow(
            lambda batches: _read_folders(files, batches, arrow_schema, len(keys)),
            schema,
        )
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _write_whole(self, rows: DataFrame) -> None:
        keys = self.partition_by
        codec = self.codec
        max_rows = self.max_file_rows
        truncate_writer = empty_frame(self.spark, self.schema).write.option(
            "partitionOverwriteMode", "static"
        )
        truncate_writer = truncate_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        truncate_writer.parquet(self.path, mode="overwrite", partitionBy=list(keys))
        root = Location(self.spark, self.path)
        if not root.tasks_can_reach():
            super()._write_whole(rows)
            return
        files, base_path = root.for_tasks()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A retried task gets the same rows and file names, so it overwrites its own files.
            partition_id = TaskContext.get().partitionId()
            for values, slices in groupby(
                _split_batches_by_key(batches, keys), itemgetter(0)
            ):
                folder = "/".join(
                    [base_path, *map(_format_partition_folder, keys, values)]
                )
                files.create_dir(folder)
                for file_index, table in enumerate(
                    _chunk_into_files(map(itemgetter(1), slices), max_rows)
                ):
                    _write_file(
                        files,
                        folder,
                        f"part-{partition_id:05}-{file_index}",
                        table,
                        codec,
                    )
            yield pa.record_batch({"task": [partition_id]})

        df = rows.to(self.schema).withColumns(
            {key: nullif(col(key).cast("string"), lit("")) for key in keys}
        )
        sorted_df = self.layout(df, keys).sortWithinPartitions(
            *keys, *df.drop(*keys).columns
        )
        sorted_df.mapInArrow(write_files, "task bigint").write.format("noop").mode(
            "append"
        ).save()
        Location(self.spark, f"{self.path}/_SUCCESS").write_text("")


def _format_partition_folder(key: str, value: str | None) -> str:
    return f"{key}={NULL_PARTITION_VALUE if value is None else _RESERVED_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value)}"


def _parse_partition_value(name: str) -> str | None:
    encoded = name.partition("=")[2]
    return None if encoded == NULL_PARTITION_VALUE else unquote(encoded)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the key values and non-key columns for each run of consecutive rows with equal keys in a batch."""
    for batch in batches:
        data_batch = batch.drop_columns(list(keys))
        offset = 0
        for values, rows in groupby(zip(*(batch[key].to_pylist() for key in keys))):
            num_rows = sum(1 for _ in rows)
            yield values, data_batch.slice(offset, num_rows)
            offset += num_rows


def _chunk_into_files(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= max_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, max_rows)
            buffer = table.slice(max_rows).to_batches()
            num_rows = num_rows - max_rows
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _write_file(
    files: fs.FileSystem, folder: str, name: str, table: pa.Table, codec: str
) -> None:
    """Write a Parquet file to a temporary path and rename it, so readers never see a partial file."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        pq.write_table(
            table, stream, compression=codec, use_dictionary=False, store_schema=False
        )
    files.move(
        temp_path, f"{folder}/{name}.{'gz' if codec == 'gzip' else codec}.parquet"
    )


def _list_subfolders(folders: DataFrame, files: fs.FileSystem, key: str) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, entries in _list_folder_entries(files, batches):
            paths = [
                entry.path
                for entry in entries
                if not entry.is_file and entry.base_name.startswith(f"{key}=")
            ]
            yield pa.record_batch({"folder": pa.array(paths, pa.string())})

    return folders.mapInArrow(list_folders, "folder string")


def _list_folder_entries(
    files: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, list[fs.FileInfo]]]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            yield folder, files.get_file_info(fs.FileSelector(folder))


def _read_folders(
    files: fs.FileSystem,
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Read rows from partition folders. The last `depth` columns of `schema` are parsed from the folder names."""
    buffer, partition_values = [], []

    def build_output_batches() -> list[pa.RecordBatch]:
        data_columns = pa.Table.from_batches(buffer).combine_chunks().columns
        partition_columns = [
            pa.array(column, pa.string()) for column in zip(*partition_values)
        ]
        return pa.table([*data_columns, *partition_columns], schema=schema).to_batches()

    data_schema = pa.schema(list(schema)[:-depth])
    for folder, entries in _list_folder_entries(files, batches):
        partition = tuple(map(_parse_partition_value, folder.split("/")[-depth:]))
        for batch in _read_files(files, entries, data_schema):
            buffer.append(batch)
            partition_values += [partition] * len(batch)
            if len(partition_values) >= _BATCH_ROWS:
                yield from build_output_batches()
                buffer, partition_values = [], []
    if partition_values:
        yield from build_output_batches()


def _read_files(
    files: fs.FileSystem, entries: list[fs.FileInfo], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for entry in entries:
        if entry.is_file and not entry.base_name.startswith((".", "_")):
            with files.open_input_file(entry.path) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _BATCH_ROWS, columns=schema.names, use_threads=False
                ):
                    yield batch if batch.schema == schema else batch.cast(schema)
