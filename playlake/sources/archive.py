"""Archive tables that store landed files as rows of `path`, `landed_at` and `content`."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from playlake.session import get_shuffle_partitions
from playlake.storage import scratch
from playlake.storage.location import Location


def unpack(archive_df: DataFrame, root: str | None = None) -> str:
    """Extract the archived files to `root` (a new temporary directory by default) and return that path.

    Files are written on the executors. Each is renamed into place only once complete, so a stream
    can watch the directory and task retries are safe.
    """
    spark = archive_df.sparkSession
    root = root or scratch.create_temp_folder(spark, "landed").path
    fs, base_path = Location(spark, root).for_tasks()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = posixpath.normpath(posixpath.join(base_path, path))
                if not target_path.startswith(f"{base_path}/"):
                    raise ValueError(f"archived path {path!r} leads out of its root")
                parent_dir = posixpath.dirname(target_path)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["path"])

    written_paths = archive_df.select("path", "content").mapInArrow(
        write_files, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return root


def with_content(paths: DataFrame, root: str) -> DataFrame:
    """Add a `content` column by reading each `path` under `root` on the executors. The inverse of `unpack`."""
    fs, base_path = Location(paths.sparkSession, root).for_tasks()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                with fs.open_input_file(f"{base_path}/{path}") as file:
                    yield batch.slice(row_index, 1).append_column(
                        "content", pa.array([file.read()], pa.string())
                    )

    schema = StructType([*paths.schema, StructField("content", StringType())])
    return paths.repartition(
        get_shuffle_partitions(paths.sparkSession), "path"
    ).mapInArrow(read_files, schema)
