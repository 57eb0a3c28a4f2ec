"""Strict feed validation that quarantines the lines the permissive load would parse as nulls."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from playlake.functions.nulls import all_not_null
from playlake.schemas import FEEDS, TEXT, Feed
from playlake.session import run_concurrently
from playlake.sources import feeds
from playlake.storage import scratch
from playlake.storage.table import Table

logger = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "feed string, path string, line_no bigint, reason string, bad_fields string, raw_line string"


def quarantine_table(spark: SparkSession, output_root: str) -> Table:
    """Return the table of invalid lines from both feeds. `reason` is 'malformed' or 'mistyped'."""
    return Table(spark, f"{output_root}/quarantine", _QUARANTINE_SCHEMA)


def accepted_table(spark: SparkSession, output_root: str, feed: Feed) -> Table:
    """Return the table that stores a feed's valid lines as typed records."""
    return Table(spark, f"{output_root}/accepted/{feed.folder}", feed.schema.toDDL())


def validate_feeds(spark: SparkSession, input_root: str, output_root: str) -> Table:
    """Write each record to its feed's accepted table or to quarantine, and return the quarantine table."""
    quarantine = quarantine_table(spark, output_root)
    with scratch.scope():
        rejected = run_concurrently(
            spark,
            *(
                partial(_validate_feed, spark, input_root, output_root, feed)
                for feed in FEEDS
            ),
        )
        quarantine.overwrite(reduce(DataFrame.unionByName, rejected))
    return quarantine


def _validate_feed(
    spark: SparkSession, input_root: str, output_root: str, feed: Feed
) -> DataFrame:
    """Write a feed's valid records and return its invalid lines."""
    is_invalid = all_not_null("reason")
    validated = scratch.materialize_with_stats(
        _validate_lines(feeds.read_lines(spark, input_root, feed), feed),
        records=count_if("is_record"),
        bad=count_if(is_invalid),
    )
    valid_df = validated.rows.filter(col("is_record") & ~is_invalid)
    accepted_table(spark, output_root, feed).overwrite(valid_df.select("record.*"))
    num_records = validated.totals["records"]
    num_invalid = validated.totals["bad"]
    logger.info(
        "%s: %d records, %d accepted, %d quarantined",
        feed.folder,
        num_records,
        num_records - num_invalid,
        num_invalid,
    )

    invalid_df = validated.rows.filter(is_invalid).join(
        _compute_line_offsets(validated.rows), ["path", "block_start"]
    )
    line_no = (col("read_order") + col("offset")).alias("line_no")
    return invalid_df.select(
        lit(feed.folder).alias("feed"),
        "path",
        line_no,
        "reason",
        "bad_fields",
        "raw_line",
    )


def _validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    numeric_fields = sorted(
        field.name for field in feed.schema if field.dataType != TEXT
    )
    indexed = lines.withColumns(
        {
            "read_order": monotonically_increasing_id(),
            "is_record": feeds.is_record("line"),
        }
    )
    raw_schema = StructType([StructField(name, TEXT) for name in numeric_fields])
    parsed = feeds.with_parsed_json(
        feeds.with_parsed_json(indexed, "line", feed.schema, "record"),
        "line",
        raw_schema,
        "written",
    )
    mistyped = (
        when(col("written")[name].isNotNull() & col("record")[name].isNull(), name)
        for name in numeric_fields
    )
    checked = parsed.withColumn(
        "bad_fields", when(all_not_null("written"), concat_ws(",", *mistyped))
    )
    error_type = when(col("bad_fields").isNull(), "malformed").when(
        col("bad_fields") != "", "mistyped"
    )
    reason = when(col("is_record"), error_type)
    error_cols = {"reason": reason, "raw_line": when(reason.isNotNull(), col("line"))}
    return checked.withColumns(error_cols).drop("line", "written")


def _compute_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute each file block's offset from `read_order` to line number, without sorting or reading a whole file."""
    blocks = lines.groupBy("path", "block_start").agg(
        count("*").alias("lines"), F.min("read_order").alias("first")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block_start")
    ) - col("lines")
    return blocks.select(
        "path", "block_start", (lines_before + 1 - col("first")).alias("offset")
    )
