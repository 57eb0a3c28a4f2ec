"""Intermediate results, written to the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor, and gives the optimizer a real size.
Every folder handed out here is new and has a random name; nothing else is ever removed.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from playlake.storage import splits
from playlake.storage.location import TempFolder, escape_glob

# Per-field overhead in a row and in a hash table, excluding variable-length data.
_FIELD_BYTES = 16

_current_scope: ContextVar[list[TempFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="playlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_temp_folder(spark: SparkSession, label: str) -> TempFolder:
    """Create a folder that is deleted when the enclosing `scope` exits, or at application exit if there is none."""
    folder = TempFolder(spark, shared_root(spark), label)
    folder.remove_at_exit()
    if (scope_folders := _current_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scope() -> Iterator[Callable[..., None]]:
    """Delete the scratch folders created inside the block when it exits.

    To use a DataFrame materialized in the block after it exits, pass it to the yielded callback.
    It then has the same lifetime as one materialized outside the block.
    """
    outer_scope_folders = _current_scope.get()
    scope_folders: list[TempFolder] = []

    def retain(*dfs: DataFrame) -> None:
        for df in dfs:
            scope_folders.remove(_materialized_folders[df])
            if outer_scope_folders is not None:
                outer_scope_folders.append(_materialized_folders[df])

    token = _current_scope.set(scope_folders)
    try:
        yield retain
    finally:
        _current_scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize(rows: DataFrame, sortable: bool = False) -> DataFrame:
    """Write `rows` to scratch storage and read it back. If `sortable`, use input splits that fit in memory."""
    spark = rows.sparkSession
    folder = create_temp_folder(spark, "rows")
    # Skip the _SUCCESS marker: nothing reads it, and it costs a round trip to the file system.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder.path, mode="append", compression="snappy")

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(rows.schema).parquet(escape_glob(folder.path))

    materialized_df = (
        splits.read_sortable_splits(spark, read) if sortable else read(spark)
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, uncompressed column sizes and any additional aggregates."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    totals: dict[str, Any]

    @property
    def size_bytes(self) -> int:
        """The uncompressed size of all rows."""
        return sum(self.column_bytes.values())

    def select(self, *columns: str, **aliases: str) -> "Measured":
        """Select `columns` unchanged, plus renamed columns given as `new="old"`."""
        source_columns = {**{name: name for name in columns}, **aliases}
        selected_df = self.rows.selectExpr(
            *(f"`{old}` AS `{new}`" for new, old in source_columns.items())
        )
        return replace(
            self,
            rows=selected_df,
            column_bytes={
                new: self.column_bytes[old] for new, old in source_columns.items()
            },
        )

    def union(self, other: "Measured") -> "Measured":
        """Union with `other`, which must have the same columns. The aggregates in `totals` are dropped."""
        column_bytes = {
            name: size + other.column_bytes[name]
            for name, size in self.column_bytes.items()
        }
        return Measured(
            self.rows.unionByName(other.rows),
            self.count + other.count,
            column_bytes,
            {},
        )


def materialize_with_stats(rows: DataFrame, **aggregates: Column) -> Measured:
    """Materialize `rows`, collecting the row count, column sizes and `aggregates` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        expr("count(*) AS _count"),
        expr(
            f"array({', '.join(f'sum({_field_size_expr(field)})' for field in rows.schema)}) AS _bytes"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    materialized_df = materialize(observed_df)
    metrics = dict(observation.get)
    column_bytes = {
        name: size or 0 for name, size in zip(rows.columns, metrics.pop("_bytes"))
    }
    return Measured(materialized_df, metrics.pop("_count"), column_bytes, metrics)


def _field_size_expr(field: StructField, parent: str = "") -> str:
    """Build a SQL expression that estimates the byte size of a column, or of a nested field under `parent`."""
    name = f"{parent}`{field.name}`"
    terms = [f"{_FIELD_BYTES}L"]
    if isinstance(field.dataType, StructType):
        terms += [
            _field_size_expr(nested_field, f"{name}.")
            for nested_field in field.dataType
        ]
    elif isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType)):
        terms.append(f"coalesce(octet_length(string({name})), 0)")
    return " + ".join(terms)
