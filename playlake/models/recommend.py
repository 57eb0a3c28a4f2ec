"""Artist recommendations based on communities in the artist transition graph.

Artists are clustered into communities using every artist-to-artist transition. A listener's score for an artist
is the number of artists they play in that community times the artist's share of its audience. The ranking within
a community is therefore the same for all listeners, so the exact top candidates come from its most popular
artists, without a cross join of listeners and artists.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from playlake.functions import utc
from playlake.functions.events import is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.graphs.artists import detect_communities
from playlake.models.result import ModelResult
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import number_rows, top_k
from playlake.session import get_shuffle_partitions
from playlake.storage import scratch

# Bucket rank ranges so that a listener who has played much of the catalog is spread across many tasks.
_RANK_BUCKET_SIZE = 1024


def recommend_artists(log: DataFrame, cutoff: datetime, size: int = 10) -> ModelResult:
    """Recommend to each listener `size` artists they did not play before `cutoff`, or all of them if fewer exist.

    Falls back to popular artists when the model scores too few candidates. The metrics count hits (recommended
    artists that the listener plays from `cutoff` onward) for the model and for a popularity baseline.
    """
    plays_df = log.filter(is_play() & is_listener() & all_not_null("ts", "artist"))
    is_training = col("ts") < utc.epoch_ms(cutoff)
    interactions_df = scratch.materialize(
        plays_df.groupBy(col("userId").alias("user_id"), "artist").agg(
            count_if(is_training).alias("plays"), bool_or(~is_training).alias("is_hit")
        )
    )
    history_df = interactions_df.filter(col("plays") > 0).drop("is_hit")

    communities_df = detect_communities(plays_df.filter(is_training)).select(
        "artist", "community"
    )
    community_history_df = scratch.materialize(
        lookup_join(history_df, communities_df, ["artist"], "inner")
    )
    personalized_df = _get_top_chart_candidates(community_history_df, size).drop(
        "chart_place"
    )
    # Materialize, or the optimizer would constant-fold the join key and use a nested loop join.
    global_history_df = scratch.materialize(
        history_df.withColumn("community", lit("all"))
    )
    popular_df = _get_top_chart_candidates(global_history_df, size).drop("score")
    combined_df = interactions_df.unionByName(personalized_df, True).unionByName(
        popular_df, True
    )
    scores_df = combined_df.groupBy("user_id", "artist").agg(
        zeroifnull(F.sum("score")).alias("score"),
        F.min("chart_place").alias("chart_place"),
        zeroifnull(F.sum("plays")).alias("plays"),
        bool_or("is_hit").alias("is_hit"),
    )
    is_candidate = (col("score") > 0) | all_not_null("chart_place")
    unplayed_df = scratch.materialize(
        scores_df.filter(is_candidate & (col("plays") == 0))
    )

    popularity_order = [asc_nulls_last("chart_place"), "artist"]
    top_k_df = top_k(
        unplayed_df, ["user_id"], [desc("score"), *popularity_order], size, "rec_rank"
    )
    recommendations = scratch.materialize_with_stats(top_k_df, hits=count_if("is_hit"))
    baseline_hits = (
        top_k(unplayed_df, ["user_id"], popularity_order, size).filter("is_hit").count()
    )
    return ModelResult(
        recommendations.rows.select("user_id", "rec_rank", "artist", "score"),
        {"hits": recommendations.totals["hits"], "baseline_hits": baseline_hits},
    )


def _get_top_chart_candidates(history_df: DataFrame, size: int) -> DataFrame:
    """Return enough top-ranked artists to include `size` unplayed ones, per listener and `community` they play in."""
    listener_counts_df = history_df.groupBy("community", "artist").count()
    ranked_df = number_rows(
        listener_counts_df, ["community", desc("count"), "artist"], "chart_place"
    )
    community_stats_df = ranked_df.groupBy("community").agg(
        F.min("chart_place").alias("top"),
        F.max("chart_place").alias("bottom"),
        F.sum("count").alias("audience"),
    )
    artist_counts_df = history_df.groupBy("user_id", "community").agg(
        count("*").alias("heard")
    )
    affinity_df = lookup_join(
        artist_counts_df, community_stats_df, ["community"], "inner"
    ).selectExpr(
        "user_id",
        "top",
        f"least(bottom, top + heard + {size} - 1) AS depth",
        "heard / audience AS affinity",
    )
    buckets_df = affinity_df.withColumn(
        "first", explode(sequence("top", "depth", lit(_RANK_BUCKET_SIZE)))
    )
    ranks = explode(
        sequence("first", least("depth", col("first") + _RANK_BUCKET_SIZE - 1))
    )
    shuffled_df = buckets_df.repartition(
        get_shuffle_partitions(history_df.sparkSession), "user_id", "first"
    )
    candidates_df = lookup_join(
        shuffled_df.select("user_id", "affinity", ranks.alias("chart_place")),
        ranked_df,
        ["chart_place"],
    )
    return candidates_df.selectExpr(
        "user_id", "artist", "chart_place", "affinity * count AS score"
    )
