"""Churn and upgrade propensity models with a four-week prediction horizon.

A snapshot holds each listener's point-in-time features, computed from earlier activity, and a label derived from
later activity. A logistic regression is trained on snapshots whose label window ended by the cutoff, then scores
the snapshot at the cutoff. Features use a listener's full history. The `snapshots` parameter bounds the training
set: each listener contributes up to that many rows, one per snapshot date, spaced two weeks apart.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    when,
)

from playlake.functions import utc
from playlake.functions.events import is_error, is_listener, is_play
from playlake.models.result import ModelResult
from playlake.storage import scratch

HORIZON_DAYS = 28

# Lookback windows for summing activity before a snapshot; the last covers all history, back to the year 1.
_LOOKBACK_DAYS = (7, HORIZON_DAYS, 84, (utc.LAST_MS - utc.FIRST_MS) // utc.DAY_MS + 1)

SNAPSHOT_SPACING_DAYS = 14

_SIGNALS = (
    "plays",
    "play_days",
    "free",
    "paid",
    "upgrade_views",
    "upgrades",
    "downgrade_views",
    "errors",
)


def predict_churn(log: DataFrame, cutoff: datetime, snapshots: int = 5) -> ModelResult:
    """Return the `churned` label and predicted `risk` for listeners with a play in the four weeks before `cutoff`."""
    is_active = col(f"plays_{HORIZON_DAYS}") > 0
    result = _train_and_evaluate(
        _build_snapshots(log, cutoff, snapshots).filter(is_active),
        col("later_plays") == 0,
    )
    return ModelResult(result.rows.toDF("user_id", "churned", "risk"), result.metrics)


def predict_upgrade(
    log: DataFrame, cutoff: datetime, snapshots: int = 5
) -> ModelResult:
    """Return the `upgraded` label and `propensity` for free-only listeners in the four weeks before `cutoff`."""
    is_free = (col(f"free_{HORIZON_DAYS}") > 0) & (col(f"paid_{HORIZON_DAYS}") == 0)
    result = _train_and_evaluate(
        _build_snapshots(log, cutoff, snapshots).filter(is_free),
        col("later_upgrades") > 0,
    )
    return ModelResult(
        result.rows.toDF("user_id", "upgraded", "propensity"), result.metrics
    )


def _aggregate_daily_activity(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate activity signals per listener and `day`, where day 0 starts at the cutoff."""
    cutoff_ms = utc.epoch_ms(cutoff)
    events_df = log.filter(
        is_listener()
        & utc.is_valid_epoch_ms("ts")
        & (col("ts") < cutoff_ms + HORIZON_DAYS * utc.DAY_MS)
    )
    page, level = col("page"), col("level")
    day = floor((col("ts") - cutoff_ms) / utc.DAY_MS)
    return events_df.groupBy(col("userId").alias("user_id"), day.alias("day")).agg(
        count_if(is_play()).alias("plays"),
        least(count_if(is_play()), lit(1)).alias("play_days"),
        count_if(level == "free").alias("free"),
        count_if(level == "paid").alias("paid"),
        count_if(page == "Upgrade").alias("upgrade_views"),
        count_if(page == "Submit Upgrade").alias("upgrades"),
        count_if(page == "Downgrade").alias("downgrade_views"),
        count_if(is_error()).alias("errors"),
    )


def _build_snapshots(
    log: DataFrame, cutoff: datetime, num_train_snapshots: int
) -> DataFrame:
    """Compute lookback window features and label window outcomes per listener and `snapshot` day."""
    snapshot_days = [
        0,
        *(
            -HORIZON_DAYS - SNAPSHOT_SPACING_DAYS * step
            for step in range(num_train_snapshots)
        ),
    ]
    daily_df = _aggregate_daily_activity(log, cutoff).withColumn(
        "snapshot", explode(lit(snapshot_days))
    )
    with_age_df = daily_df.withColumn("age", col("snapshot") - col("day"))
    in_range_df = with_age_df.filter(col("age") > -HORIZON_DAYS)
    return in_range_df.groupBy("user_id", "snapshot").agg(
        *(
            expr(f"sum(if(age BETWEEN 1 AND {days}, {signal}, 0)) AS {signal}_{days}")
            for signal in _SIGNALS
            for days in _LOOKBACK_DAYS
        ),
        expr("min(age) FILTER (WHERE age > 0) AS days_away"),
        expr("max(age) FILTER (WHERE age > 0) AS days_known"),
        expr("sum(if(age <= 0, plays, 0)) AS later_plays"),
        expr("sum(if(age <= 0, upgrades, 0)) AS later_upgrades"),
    )


def _train_and_evaluate(snapshots_df: DataFrame, label: Column) -> ModelResult:
    # Log-transform the features so that an outlier, such as a listener with a third of all events, cannot dominate.
    feature_cols = [
        "days_away",
        "days_known",
        *(f"{signal}_{days}" for signal in _SIGNALS for days in _LOOKBACK_DAYS),
    ]
    features = array(*map(log1p, feature_cols))
    is_training = col("snapshot") < 0
    examples = scratch.materialize_with_stats(
        snapshots_df.select(
            "user_id",
            "snapshot",
            features.alias("features"),
            label.cast("double").alias("label"),
        ),
        base_rate=avg(when(is_training, col("label"))),
        held_out_rate=avg(when(~is_training, col("label"))),
    )
    probability = _fit(examples.rows.filter(is_training), examples.totals["base_rate"])
    scored_df = examples.rows.filter(~is_training).withColumn("chance", probability)

    auc = None
    if _has_both_outcomes(examples.totals["held_out_rate"]):
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="chance", numBins=0
        ).evaluate(scored_df)
    return ModelResult(
        scored_df.select("user_id", col("label").cast("boolean"), "chance"),
        {"area_under_roc": auc},
    )


def _fit(train_df: DataFrame, base_rate: float | None) -> Column:
    """Fit the model and return its probability expression over `features`, or a constant if a class is missing."""
    if not _has_both_outcomes(base_rate):
        return lit(0.5 if base_rate is None else base_rate)
    vectors_df = train_df.withColumn("features", array_to_vector(col("features")))
    model = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4).fit(vectors_df)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _has_both_outcomes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1
