"""Remove erased listeners' lines from the raw log files so that no copy of their events remains.

All files are scrubbed, including those the loader ignores. Lines are parsed with the loader's parser, and
executors rewrite the files that contain matches. Files are replaced atomically, so the job is safe to rerun.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, collect_list, zeroifnull
from pyspark.sql.types import StructType

from playlake.functions.events import is_listener
from playlake.operators.joins import lookup_join
from playlake.schemas import LOG_FEED
from playlake.session import get_shuffle_partitions
from playlake.sources import feeds
from playlake.sources.listing import list_files
from playlake.storage import scratch
from playlake.storage.location import Location

_BATCH_BYTES = 4 << 20


def scrub_logs(root: str, listeners: DataFrame) -> DataFrame:
    """Remove log lines under `root` for each `user_id` in `listeners`; return every `path` and its `removed_lines`.

    Other lines are preserved byte for byte. Files without matches are not rewritten, and emptied files are kept.
    """
    spark = listeners.sparkSession
    filesystem, base_path = Location(spark, root).for_tasks()

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(
                filesystem.open_input_file(f"{base_path}/{path}")
            ) as file:
                line_offset = 0
                while lines := file.readlines(_BATCH_BYTES):
                    line_numbers, line_offset = range(
                        line_offset, line_offset + len(lines)
                    ), line_offset + len(lines)
                    yield pa.record_batch(
                        [pa.repeat(path, len(lines)), line_numbers, lines],
                        ["path", "number", "line"],
                    )

    def rewrite_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                target_path, lines_to_remove = f"{base_path}/{row['path']}", set(
                    row["numbers"]
                )
                temp_path = (
                    f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
                )
                with io.BufferedReader(
                    filesystem.open_input_file(target_path)
                ) as reader:
                    # Skip files that another task attempt already rewrote, since the line numbers are now stale.
                    if reader.raw.size() < row["size_bytes"]:
                        continue
                    with filesystem.open_output_stream(
                        temp_path, compression=None, buffer_size=_BATCH_BYTES
                    ) as writer:
                        writer.writelines(
                            line
                            for number, line in enumerate(reader)
                            if number not in lines_to_remove
                        )
                filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    log_files = scratch.materialize(list_files(spark, root))
    num_partitions = get_shuffle_partitions(spark)
    lines = log_files.repartition(num_partitions, "path").mapInArrow(
        read_lines, "path string, number long, line binary"
    )
    decoded = lines.withColumn("line", col("line").cast("string"))
    parsed = feeds.with_parsed_json(
        decoded, "line", StructType([LOG_FEED.schema["userId"]]), "record"
    )
    user_ids = (
        listeners.filter(is_listener("user_id"))
        .selectExpr("user_id AS userId")
        .distinct()
    )
    matched_lines = lookup_join(
        parsed.select("path", "number", "record.userId"),
        user_ids,
        ["userId"],
        "left_semi",
    )
    affected_files = scratch.materialize(
        matched_lines.groupBy("path").agg(collect_list("number").alias("numbers"))
    )
    rewritten = (
        affected_files.join(log_files, "path")
        .repartition(num_partitions, "path")
        .mapInArrow(rewrite_files, "path string")
    )
    rewritten.write.format("noop").mode("append").save()
    removed_count = (
        zeroifnull(array_size("numbers")).cast("long").alias("removed_lines")
    )
    return log_files.join(affected_files, "path", "left").select("path", removed_count)
