"""Song embeddings trained on the co-occurrence of songs in consecutive plays."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    stack,
    transform,
)

from playlake.behaviour import sessions
from playlake.functions.events import SESSION_KEY, is_play
from playlake.functions.nulls import all_not_null
from playlake.functions.text import match_key
from playlake.operators.joins import lookup_join, hot_key_join
from playlake.operators.ranking import number_rows
from playlake.star.index import TRACK_COLUMNS, SongIndex
from playlake.storage import scratch

# Each ALS iteration shuffles a song's vector to every block containing a neighbour, so keep the block count low. It
# exceeds `_BASE_BLOCK_COUNT` only if a block would not fit in task memory (about 50 bytes per pair while being built).
_BASE_BLOCK_COUNT = 4
_MIN_BLOCK_PAIRS = 50_000
_MAX_BLOCK_PAIRS = 20_000_000


def train_song_embeddings(
    log: DataFrame, index: SongIndex, dimensions: int = 16, iterations: int = 8
) -> DataFrame:
    """Return an L2-normalized `vector` and transition count (`moves`) for every song played adjacent to another.

    Songs with the same neighbours have a high dot product. The co-occurrence matrix is factorized with
    alternating least squares (ALS), which, unlike Spark's Word2Vec, keeps the vectors distributed across the cluster.
    A recording with multiple song ids uses the smallest.
    """
    songs, plays = _index_song_plays(log, index)
    pairs = scratch.materialize_with_stats(_count_adjacent_pairs(plays))
    symmetric_pairs = pairs.rows.select(
        stack(lit(2), "low", "high", "high", "low").alias("item", "user"), "moves"
    )
    song_totals = songs.join(
        symmetric_pairs.groupBy(col("item").alias("id")).agg(
            F.sum("moves").alias("moves")
        ),
        "id",
    )
    if not pairs.count:
        return song_totals.select(
            "song_id", "moves", lit(None).cast("array<float>").alias("vector")
        )

    num_blocks = _block_count(2 * pairs.count)
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20.0,
        regParam=0.1,
        seed=0,
    )
    model = als.setNumBlocks(num_blocks).fit(
        symmetric_pairs.select("user", "item", log1p("moves").alias("rating"))
    )

    l2_norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    factors = model.itemFactors.withColumn("length", greatest(l2_norm, lit(1e-30)))
    unit_vector = transform("features", lambda x: (x / col("length")).cast("float"))
    return song_totals.join(factors, "id").select(
        "song_id", "moves", unit_vector.alias("vector")
    )


def _block_count(num_pairs: int) -> int:
    return max(
        min(_BASE_BLOCK_COUNT, num_pairs // _MIN_BLOCK_PAIRS + 1),
        num_pairs // _MAX_BLOCK_PAIRS + 1,
    )


def _index_song_plays(log: DataFrame, index: SongIndex) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from `song_id` to a compact, order-preserving `id`, and the matched plays with that `id`."""
    keyed_plays = log.filter(is_play()).select(
        *SESSION_KEY, "page", "ts", match_key(*TRACK_COLUMNS).alias("match_key")
    )
    candidates = index.by_key(keyed_plays).rows.filter(
        all_not_null("match_key", "song_id")
    )
    recordings = scratch.materialize(
        candidates.groupBy("match_key").agg(F.min("song_id").alias("song_id"))
    )
    songs = number_rows(recordings.select("song_id").distinct(), ["song_id"], "id")
    id_lookup = scratch.materialize_with_stats(
        lookup_join(recordings, songs, ["song_id"], "inner").drop("song_id")
    )
    return songs, hot_key_join(keyed_plays, id_lookup, ["match_key"], "inner")


def _count_adjacent_pairs(plays: DataFrame) -> DataFrame:
    """Count the transitions (`moves`) between each pair of songs (`low`, `high`), in either direction."""
    pair_cols = least("id", "next_id").alias("low"), greatest("id", "next_id").alias(
        "high"
    )
    return (
        sessions.moves(plays, "id")
        .groupBy(*pair_cols)
        .agg(F.sum("moves").alias("moves"))
    )
