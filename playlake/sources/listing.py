"""Recursive file listing that includes what Spark's readers skip: hidden paths, empty files and other formats.

The driver lists the top levels until it reaches a folder or entry limit, and the executors list the rest.
If the root's scheme or credentials are only available to Hadoop, the driver lists the whole tree through Hadoop.
In both cases the listing either completes or fails; it never returns partial results.
"""

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlake.session import get_shuffle_partitions
from playlake.storage.location import Location

# Matches paths whose basename starts with a dot or an underscore.
HIDDEN_NAME_PATTERN = r"/[._][^/]*$"

# Folder and entry limits for serial listing on the driver.
_SERIAL_FOLDERS, _SERIAL_ENTRIES = 128, 5000


def list_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Return `path` (relative to `root`) and `size_bytes` for each file under `folder`; empty if it is missing."""
    if not Location(spark, root).tasks_can_reach():
        files = [
            (path, size)
            for path, size, is_file in _walk(spark, root, folder)
            if is_file
        ]
        return spark.createDataFrame(files, "path string, size_bytes bigint")
    visited, pending = _expand_top_folders(spark, root, folder)
    return (
        _list_entries(spark, root, visited, pending).filter("is_file").drop("is_file")
    )


def list_hidden_folders(spark: SparkSession, root: str, folder: str) -> list[str]:
    """Recursively list the hidden folders under `folder`, relative to `root`."""
    if not Location(spark, root).tasks_can_reach():
        return [
            path
            for path, _, is_file in _walk(spark, root, folder)
            if not is_file and re.search(HIDDEN_NAME_PATTERN, path)
        ]
    visited, pending = _expand_top_folders(spark, root, folder)
    hidden = [
        path for path in visited + pending if re.search(HIDDEN_NAME_PATTERN, path)
    ]
    if pending:
        nested_df = _list_entries(spark, root, [], pending).filter(
            ~col("is_file") & col("path").rlike(HIDDEN_NAME_PATTERN)
        )
        hidden += [entry.path for entry in nested_df.collect()]
    return hidden


def _walk(
    spark: SparkSession, root: str, folder: str
) -> Iterator[tuple[str, int, bool]]:
    for path, size, is_file in Location(spark, f"{root}/{folder}").walk():
        yield posixpath.join(folder, path), size, is_file


def _expand_top_folders(
    spark: SparkSession, root: str, folder: str
) -> tuple[list[str], list[str]]:
    """List the top levels breadth-first on the driver. Return the visited folders and those left for the executors."""
    filesystem, base_path = Location(spark, root).for_tasks()
    visited, pending, entry_count = [], [folder], 0
    while (
        pending
        and len(visited) + len(pending) <= _SERIAL_FOLDERS
        and entry_count < _SERIAL_ENTRIES
    ):
        visited.append(pending.pop(0))
        file_infos = filesystem.get_file_info(
            fs.FileSelector(
                f"{base_path}/{visited[-1]}".rstrip("/"), allow_not_found=True
            )
        )
        pending += [
            entry.path.removeprefix(f"{base_path}/")
            for entry in file_infos
            if entry.type == fs.FileType.Directory
        ]
        entry_count += len(file_infos)
    return visited, pending


def _list_entries(
    spark: SparkSession, root: str, shallow: list[str], deep: list[str]
) -> DataFrame:
    """List the `shallow` folders non-recursively and the `deep` folders recursively, on the executors."""
    filesystem, base_path = Location(spark, root).for_tasks()

    def list_folder_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            folder_path = f"{base_path}/{folder['path']}".rstrip("/")
            file_infos = filesystem.get_file_info(
                fs.FileSelector(
                    folder_path, allow_not_found=True, recursive=folder["deep"]
                )
            )
            entries = [
                {
                    "path": entry.path.removeprefix(f"{base_path}/"),
                    "size_bytes": entry.size or 0,
                    "is_file": entry.is_file,
                }
                for entry in file_infos
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    folders = pa.table(
        {"path": shallow + deep, "deep": [False] * len(shallow) + [True] * len(deep)}
    )
    folders_df = spark.createDataFrame(folders).repartition(
        min(len(folders), get_shuffle_partitions(spark)), "path"
    )
    return folders_df.mapInArrow(
        list_folder_contents, "path string, size_bytes bigint, is_file boolean"
    )
