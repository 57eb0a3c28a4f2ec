"""Artist co-occurrence within sessions and listener similarity by shared artists. All results are exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, lit, stack

from playlake.functions.events import in_session, is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.cooccurrence import Baskets
from playlake.operators.ranking import top_k
from playlake.operators.similarity import find_similar_sets


def compute_related_artists(
    log: DataFrame, k: int = 5, min_sessions: int = 3
) -> DataFrame:
    """Return the top `k` related artists for each artist, ranked by Jaccard similarity of their sessions."""
    pairs = _build_session_baskets(log, min_sessions).pairs()
    support = col("support")
    symmetric_pairs = stack(lit(2), "item_1", "item_2", "item_2", "item_1").alias(
        "artist", "related_artist"
    )
    similarity = support / (col("support_1") + col("support_2") - support)
    scored_pairs = pairs.select(
        symmetric_pairs,
        support.alias("shared_sessions"),
        similarity.alias("similarity"),
    )
    top_pairs = top_k(
        scored_pairs,
        ["artist"],
        [desc("similarity"), "related_artist"],
        k,
        "related_rank",
    )
    return top_pairs.select(
        "artist", "related_artist", "related_rank", "shared_sessions", "similarity"
    )


def find_frequent_artist_sets(log: DataFrame, min_sessions: int = 20) -> DataFrame:
    """Return the artist pairs and triples that co-occur in at least `min_sessions` sessions."""
    itemsets = _build_session_baskets(log, min_sessions).pairs_and_triples()
    return itemsets.toDF("artist_1", "artist_2", "artist_3", "sessions")


def find_similar_listeners(
    log: DataFrame, min_similarity: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Return listener pairs whose artist sets have a Jaccard similarity of at least `min_similarity`."""
    plays = log.filter(is_play() & is_listener() & all_not_null("artist"))
    user_artists = plays.select(
        col("userId").alias("owner"), col("artist").alias("item")
    ).distinct()
    return find_similar_sets(user_artists, min_similarity, min_artists).toDF(
        "user_a", "user_b", "shared_artists", "similarity"
    )


def _build_session_baskets(log: DataFrame, min_sessions: int) -> Baskets:
    plays = log.filter(is_play() & in_session() & all_not_null("artist"))
    session_key = concat_ws(":", "sessionId", "userId")
    return Baskets(
        plays.select(
            session_key.alias("basket"), col("artist").alias("item")
        ).distinct(),
        min_sessions,
    )
