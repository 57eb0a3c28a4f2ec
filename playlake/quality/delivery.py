"""Audits of a feed's landed files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    json_object_keys,
    lit,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    unix_millis,
    when,
    zeroifnull,
)

from playlake.functions import utc
from playlake.functions.nulls import all_not_null
from playlake.operators.frames import literal_frame
from playlake.operators.joins import lookup_join
from playlake.operators.sequences import with_running_total
from playlake.schemas import Feed
from playlake.sources import feeds
from playlake.sources.listing import list_files
from playlake.storage import scratch

logger = logging.getLogger(__name__)


def file_counts(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """List every file under `root` with its size, its record count and whether it is read as part of the feed."""
    lines = feeds.read_lines(spark, root, feed).filter(feeds.is_record("line"))
    files_with_counts = list_files(spark, root).join(
        lines.groupBy("path").count(), "path", "left"
    )
    files = files_with_counts.select(
        "path",
        feeds.is_feed_file("path", feed).alias("is_read"),
        "size_bytes",
        zeroifnull("count").alias("records"),
    )
    audit = scratch.materialize_with_stats(
        files, read=count_if("is_read"), records=F.sum("records")
    )
    files_read = audit.totals["read"]
    record_count = audit.totals["records"] or 0
    logger.info(
        "%s: %d of %d files are read, holding %d records",
        feed.folder,
        files_read,
        audit.count,
        record_count,
    )
    return audit.rows


def profile_partitions(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Report files, bytes, records and skew (`load`, records relative to the mean) per non-empty input partition."""
    records = (
        feeds.read_lines(spark, root, feed)
        .filter(feeds.is_record("line"))
        .select(
            spark_partition_id().alias("partition_id"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_block_length",
        )
    )
    blocks = records.groupBy(*records.columns).count()
    per_partition = blocks.groupBy("partition_id").agg(
        count_distinct("file_path").alias("files"),
        F.sum("file_block_length").alias("size_bytes"),
        F.sum("count").alias("records"),
    )
    partition_stats = scratch.materialize_with_stats(per_partition, mean=avg("records"))
    return partition_stats.rows.withColumn(
        "load", col("records") / partition_stats.totals["mean"]
    )


def field_usage(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Count the records and files containing each field found in the schema or the data.

    The load drops unknown fields and fills missing ones with nulls, so schema drift such as a renamed
    field is only visible here.
    """
    lines = feeds.read_lines(spark, root, feed).select(
        "path", json_object_keys("line").alias("fields")
    )
    per_field_set = lines.groupBy(
        "path", sort_array(array_distinct("fields")).alias("fields")
    ).count()
    field_sets = scratch.materialize_with_stats(
        per_field_set, objects=F.sum(when(all_not_null("fields"), col("count")))
    )

    observed_fields = field_sets.rows.select(
        explode("fields").alias("field"), "path", "count"
    )
    expected_fields = literal_frame(
        spark, *(struct(lit(name).alias("field")) for name in feed.schema.names)
    )
    record_count = zeroifnull(F.sum("count"))
    return (
        observed_fields.unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            col("field").isin(feed.schema.names).alias("in_schema"),
            record_count.alias("records"),
            ((field_sets.totals["objects"] or 0) - record_count).alias(
                "records_without"
            ),
            count_distinct("path").alias("files"),
            F.min("path").alias("first_path"),
        )
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find non-empty archive files that duplicate an earlier file, with the original's path and the delay between them.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests = archive.filter(col("content") != "").select(
        "path",
        unix_millis("landed_at").alias("landed_ms"),
        octet_length("content").cast("long").alias("size_bytes"),
        unhex(sha2("content", 256)).alias("digest"),
    )
    files = scratch.materialize(digests)
    per_digest = files.groupBy("digest").agg(
        F.min(struct("landed_ms", "path")).alias("first"), count("*").alias("n")
    )
    duplicates = lookup_join(
        files, per_digest.filter(col("n") > 1), ["digest"], "inner"
    )
    return duplicates.filter("path != first.path").selectExpr(
        "path",
        "first.path AS original_path",
        "size_bytes",
        "landed_ms - first.landed_ms AS delay_ms",
    )


def profile_late_arrivals(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute the distribution of log record arrival delays in days, to size the refresh lookback window.

    `records` has each record's `path` and `ts`; `arrivals` has each file's `path` and `landed_at`.
    """
    per_file = (
        records.filter(utc.is_valid_epoch_ms("ts"))
        .groupBy("path", utc.date("ts").alias("happened"))
        .count()
    )
    arrival_dates = arrivals.select(
        "path", utc.date(unix_millis("landed_at")).alias("landed")
    )
    # Each file has one row per event date, so it is counted at most once per delay.
    per_delay = (
        per_file.join(arrival_dates, "path")
        .groupBy(datediff("landed", "happened").alias("days_late"))
        .agg(F.sum("count").alias("records"), count("*").alias("files"))
    )
    delays = scratch.materialize_with_stats(per_delay, records=F.sum("records"))
    cumulative = with_running_total(
        delays.rows, [], "days_late", col("records"), "so_far", slice_width=4096
    )
    return cumulative.withColumn(
        "cumulative_share", col("so_far") / delays.totals["records"]
    ).drop("so_far")
