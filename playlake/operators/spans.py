"""Operations on time spans defined by the columns `start_ms` and `end_ms`.

Spans are split at hour boundaries and aggregated to one row per millisecond before sorting, so no
window partition exceeds 3.6 million rows, regardless of how many spans a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from playlake.functions.utc import HOUR_MS


def compute_hourly_coverage(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `covered_ms`, the time covered by at least one span, per key and `hour_ms`. End times are exclusive."""
    segments = (
        _split_spans_by_hour(spans, keys)
        .groupBy(*keys, "hour_ms", "start_ms")
        .agg(F.max("end_ms").alias("end_ms"))
    )
    preceding_window = (
        Window.partitionBy(*keys, "hour_ms")
        .orderBy("start_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start_ms", F.max("end_ms").over(preceding_window))
    added_coverage = segments.withColumn(
        "gained", greatest(col("end_ms") - uncovered_start, lit(0))
    )
    return added_coverage.groupBy(*keys, "hour_ms").agg(
        F.sum("gained").alias("covered_ms")
    )


def count_concurrent_at_starts(spans: DataFrame) -> DataFrame:
    """Count the spans `started` and `running` at each distinct start time `at_ms`.

    A span emits a start event in every hour it overlaps, so each hour can be summed independently.
    """
    start_event = struct(
        col("start_ms").alias("at_ms"), lit(1).alias("change"), col("is_first")
    )
    end_event = struct(
        col("end_ms").alias("at_ms"),
        lit(-1).alias("change"),
        lit(False).alias("is_first"),
    )
    deltas = (
        _split_spans_by_hour(spans, [])
        .select("hour_ms", inline(array(start_event, end_event)))
        .groupBy("hour_ms", "at_ms")
        .agg(F.sum("change").alias("change"), count_if("is_first").alias("started"))
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour_ms").orderBy("at_ms"))
    return deltas.select("at_ms", "started", concurrency.alias("running")).filter(
        col("started") > 0
    )


def with_run_number(
    spans: DataFrame, keys: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Sessionize each key's spans, adding a `run` number that increments after a gap longer than `max_gap_ms`.

    All spans of a key are sorted in one task, so callers should pre-aggregate them to a few per `max_gap_ms`.
    """
    window = Window.partitionBy(*keys).orderBy("start_ms")
    previous_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("run", col("start_ms") - previous_max_end > max_gap_ms)
    return flagged.withColumn("run", count_if("run").over(window))


def _split_spans_by_hour(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    start = col("start_ms")
    end = col("end_ms")
    hour = col("hour_ms")
    hours = sequence(start - pmod(start, lit(HOUR_MS)), end - 1, lit(HOUR_MS))
    return (
        spans.filter(end > start)
        .withColumn("hour_ms", explode(hours))
        .select(
            *keys,
            hour,
            greatest(start, hour).alias("start_ms"),
            least(end, hour + HOUR_MS).alias("end_ms"),
            (start >= hour).alias("is_first"),
        )
    )
