"""Post-load audit metrics, computed from the output files."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count,
    count_distinct,
    lit,
    regexp_extract,
    sort_array,
    struct,
)

from playlake.operators.frames import literal_frame
from playlake.plans.run_log import RunLog
from playlake.schemas import LOG_FEED, SONG_FEED
from playlake.star.tables import Star
from playlake.storage.table import Table

logger = logging.getLogger(__name__)

_TABLES_BY_FEED = {
    SONG_FEED.folder: ("songs", "artists"),
    LOG_FEED.folder: ("users", "songplays", "time"),
}

_TABLE_PARTITION_COLUMNS = ("table_name", "year", "month")

# Each table's ID as a string. Timestamps use their epoch value to avoid time zone ambiguity.
_ID_EXPRESSIONS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "userId",
    "songplays": "song_id",
    "time": "CAST(unix_micros(time_stamp) AS string)",
}


def partition_counts(star: Star) -> DataFrame:
    """Count rows and distinct IDs per table and non-empty partition."""
    return _count_rows_and_ids(star, *_TABLE_PARTITION_COLUMNS)


def table_counts(star: Star) -> DataFrame:
    """Count rows and distinct IDs per table, with zeros for empty tables."""
    table_names = literal_frame(
        star.spark, *(struct(lit(name).alias("table_name")) for name in _ID_EXPRESSIONS)
    )
    return table_names.join(
        _count_rows_and_ids(star, "table_name"), "table_name", "left"
    ).fillna(0)


def stage_report(star: Star, run_log: RunLog) -> DataFrame:
    """Report a load's `seconds` and `items` (files listed, records read or rows written) per `feed` and `stage`."""
    row_counts = dict(
        _union_all_tables(star, lambda name: []).groupBy("table_name").count().collect()
    )
    rows = []
    for (feed, name), stage in run_log.stages.items():
        items = (
            sum(row_counts.get(table, 0) for table in _TABLES_BY_FEED[feed])
            if stage.items is None
            else stage.items
        )
        logger.info("%s, %s: %d items in %.1f s", feed, name, items, stage.seconds)
        fields = {
            "feed": feed,
            "stage": name,
            "items": lit(items).cast("long"),
            "seconds": stage.seconds,
        }
        rows.append(
            struct(*(lit(value).alias(field) for field, value in fields.items()))
        )
    return literal_frame(star.spark, *rows)


def file_layout(star: Star) -> DataFrame:
    """Report rows, files, bytes and compression codecs per table and partition, to identify compaction candidates."""
    file_metadata = _union_all_tables(
        star, lambda name: ["_metadata.file_path", "_metadata.file_size"]
    )
    codec = regexp_extract("file_path", r"\.(\w+)\.parquet$", 1)
    return (
        file_metadata.groupBy(*file_metadata.columns)
        .count()
        .groupBy(*_TABLE_PARTITION_COLUMNS)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("files"),
            F.sum("file_size").alias("size_bytes"),
            F.min("file_size").alias("smallest_file_bytes"),
            array_join(sort_array(collect_set(codec)), ",").alias("codecs"),
        )
    )


def _count_rows_and_ids(star: Star, *keys: str) -> DataFrame:
    ids = _union_all_tables(star, lambda name: [f"{_ID_EXPRESSIONS[name]} AS id"])
    return ids.groupBy(*keys).agg(
        count("*").alias("row_count"), count_distinct("id").alias("distinct_ids")
    )


def _union_all_tables(star: Star, get_exprs: Callable[[str], list[str]]) -> DataFrame:
    """Union all tables, selecting the table name, partition columns and the SQL expressions from `get_exprs`."""
    tables = [
        table.scan().selectExpr(*_build_partition_exprs(name, table), *get_exprs(name))
        for name, table in star.by_name().items()
    ]
    return reduce(DataFrame.unionByName, tables)


def _build_partition_exprs(name: str, table: Table) -> list[str]:
    year, month = (
        column if column in table.partition_by else "NULL"
        for column in ("year", "month")
    )
    return [
        f"'{name}' AS table_name",
        f"bigint({year}) AS year",
        f"int({month}) AS month",
    ]
