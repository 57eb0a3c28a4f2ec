"""Join strategies that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from playlake.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from playlake.storage import scratch

BROADCAST_SETTING = "spark.playlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Number of hash buckets used to count keys, which bounds the histogram size regardless of key cardinality.
_SLOTS = 65_536

# Memory footprint of a 64-bit hash in a broadcast hash table.
_HASH_BYTES = 32

# Leave headroom below the broadcast limit, since hot keys may have more or larger lookup rows than average.
_HOT_KEY_FILL_RATIO = 0.8


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a measured size fits the broadcast limit. Always False if the session disables broadcasts."""
    return size_bytes <= _broadcast_limit(spark)


def _broadcast_limit(spark: SparkSession) -> int:
    limit = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return limit if get_broadcast_threshold(spark) >= 0 else -1


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | scratch.Measured,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts, whose keys may be heavily skewed, to a lookup table with few rows per key.

    The lookup grows with the data, so it is measured first and broadcast only if it is small. Otherwise,
    the facts' hot keys, including null, are salted across tasks in proportion to their frequency.
    `how` is "inner", "left", "left_semi" or "left_anti".

    Pass a `scratch.Measured` lookup to reuse it across joins. Measuring is skipped if Spark's own estimate
    from file sizes already allows a broadcast.
    """
    spark = facts.sparkSession
    if isinstance(lookup, DataFrame):
        estimated_bytes = estimate_size_bytes(lookup)
        if estimated_bytes <= get_broadcast_threshold(spark) and can_broadcast(
            spark, estimated_bytes
        ):
            return facts.join(lookup, list(on), how)
        lookup = scratch.materialize_with_stats(lookup)
    if can_broadcast(spark, lookup.size_bytes):
        return facts.join(broadcast(lookup.rows), list(on), how)
    return _salted_join(facts, lookup.rows, on, how)


@dataclass(frozen=True)
class HotLookup:
    """Lookup `rows` for the most frequent fact keys. If the facts have other keys, `keys` holds each hot `_hash`."""

    rows: scratch.Measured
    keys: DataFrame | None = None


def select_hot_lookup(
    facts: DataFrame, lookup: scratch.Measured, on: Sequence[str]
) -> HotLookup:
    """Select the most frequent keys that fit in a broadcast, or the whole lookup if it need not or cannot be split."""
    spark = facts.sparkSession
    row_bytes = max(lookup.size_bytes / max(lookup.count, 1), _HASH_BYTES)
    max_keys = _HOT_KEY_FILL_RATIO * _broadcast_limit(spark) / row_bytes
    if can_broadcast(spark, lookup.size_bytes) or max_keys < 4 * get_shuffle_partitions(
        spark
    ):
        return HotLookup(lookup)

    key_hash = _key_hash(facts, on)
    key_counts_df = scratch.materialize(
        facts.groupBy(key_hash.alias("_hash")).agg(count("*").alias("uses"))
    )
    # Safe to collect: n fact rows have fewer than sqrt(2 n) distinct key frequencies.
    histogram = sorted(key_counts_df.groupBy("uses").count().collect(), reverse=True)
    cumulative_keys = accumulate(num_keys for _, num_keys in histogram)
    max_tail_freq = next(
        (
            freq
            for (freq, _), num_keys in zip(histogram, cumulative_keys)
            if num_keys > max_keys
        ),
        0,
    )
    hot_keys_df = broadcast(
        key_counts_df.filter(col("uses") > max_tail_freq).select("_hash")
    )
    hot_rows = scratch.materialize_with_stats(
        lookup.rows.join(hot_keys_df, key_hash == col("_hash"), "left_semi")
    )
    return HotLookup(hot_rows, hot_keys_df if max_tail_freq else None)


def hot_key_join(
    facts: DataFrame,
    lookup: scratch.Measured,
    on: Sequence[str],
    how: str = "left",
    popular: HotLookup | None = None,
) -> DataFrame:
    """Run a `lookup_join` where most facts reference a small subset of the lookup, such as plays against a catalog.

    If the lookup is too large to broadcast, only its hot keys are broadcast and their facts join without a shuffle.
    Only the long tail, which has no hot keys, is shuffled. The facts are read three times, including one pass to
    find the hot keys that is skipped if `popular` is provided.
    """
    popular = popular or select_hot_lookup(facts, lookup, on)
    if popular.keys is None:
        return lookup_join(facts, popular.rows, on, how)

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(popular.keys, _key_hash(facts, on) == col("_hash"), join_type)

    tail_df = join_hot_keys(facts, "left_anti").join(
        join_hot_keys(lookup.rows, "left_anti").hint("merge"), list(on), how
    )
    return lookup_join(
        join_hot_keys(facts, "left_semi"), popular.rows, on, how
    ).unionByName(tail_df)


def sparse_join(
    facts: DataFrame, lookup: scratch.Measured, on: Sequence[str], how: str
) -> DataFrame:
    """Run a "left_semi" or "left_anti" `lookup_join` where few facts have a match.

    If the lookup is too large to broadcast, a Bloom filter prefilters the facts so only possible matches are shuffled.
    """
    spark = facts.sparkSession
    if can_broadcast(spark, lookup.size_bytes) or not can_broadcast(spark, _HASH_BYTES):
        return lookup_join(facts, lookup, on, how)
    key_hash = _key_hash(facts, on)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        facts, key_hash, _build_bloom_filter(lookup.rows, key_hash, lookup.count)
    )
    joined_df = lookup_join(candidates_df, lookup, on, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to the column types of `df` so that both sides of a join hash consistently."""
    return xxhash64(*(col(name).cast(df.schema[name].dataType) for name in on))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_bucket = pmod(_key_hash(facts, on), lit(_SLOTS))
    hot_buckets_df, has_duplicate_skew = _detect_skew(facts, key_bucket)
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: at most one row per bucket, regardless of data size.
        joined_df = df.join(
            broadcast(hot_buckets_df), key_bucket == col("_slot"), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_facts_df = add_salt(
        facts, _row_salt(facts, num_salts, spread_copies=has_duplicate_skew)
    )
    replicated_lookup_df = add_salt(lookup, _explode_salts(num_salts))
    return salted_facts_df.join(
        replicated_lookup_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _detect_skew(facts: DataFrame, key_bucket: Column) -> tuple[DataFrame, bool]:
    """Return the skewed key buckets with their `_salts`, and whether duplicates of a single row also cause skew.

    A bucket is skewed if it exceeds a quarter of a task's rows. Full-row hashes are counted in the same pass as
    keys, using negative bucket IDs.
    """
    row_bucket = -1 - pmod(xxhash64(*facts.columns), lit(_SLOTS))
    is_key_bucket = col("_slot") >= 0
    histogram = scratch.materialize_with_stats(
        facts.select(explode(array(key_bucket, row_bucket)).alias("_slot"))
        .groupBy("_slot")
        .count(),
        facts=F.sum(when(is_key_bucket, col("count"))),
        copies=F.max(when(~is_key_bucket, col("count"))),
    )
    num_splits = min(4 * get_shuffle_partitions(facts.sparkSession), _SLOTS // 4)
    rows_per_split = max(1.0, (histogram.totals["facts"] or 0) / num_splits)
    num_salts = ceil(col("count") / rows_per_split).cast("int")
    hot_buckets_df = histogram.rows.filter(is_key_bucket & (num_salts > 1)).select(
        "_slot", num_salts.alias("_salts")
    )
    return hot_buckets_df, (histogram.totals["copies"] or 0) > rows_per_split


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 512
) -> DataFrame:
    """Run a many-to-many inner join on keys that are skewed on both sides. Both sides are read twice.

    A hot key's rows are salted into blocks of about `tile_rows` on each side. Each pair of blocks (a tile) gets
    its own join key, so no task ever buffers or expands all the rows of a key.
    """
    keys_df = left.select(*on, lit(True).alias("_left")).unionByName(
        right.select(*on, lit(False).alias("_left"))
    )
    salt_counts_df = keys_df.groupBy(*on).agg(
        ceil(count_if("_left") / tile_rows).cast("int").alias("_across"),
        ceil(count_if(~col("_left")) / tile_rows).cast("int").alias("_down"),
    )
    hot_keys = scratch.materialize_with_stats(
        salt_counts_df.filter((col("_across") > 1) | (col("_down") > 1))
    )
    join_keys = list(on)
    if hot_keys.count:
        num_left_salts = greatest("_across", lit(1))
        num_right_salts = greatest("_down", lit(1))
        left = lookup_join(left, hot_keys, on).select(
            *left.columns,
            _row_salt(left, num_left_salts).alias("_x"),
            _explode_salts(num_right_salts).alias("_y"),
        )
        right = lookup_join(right, hot_keys, on).select(
            *right.columns,
            _explode_salts(num_left_salts).alias("_x"),
            _row_salt(right, num_right_salts).alias("_y"),
        )
        join_keys += ["_x", "_y"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("_x", "_y")


def _row_salt(df: DataFrame, num_salts: Column, spread_copies: bool = True) -> Column:
    """Compute a salt from the row's values and, if exact duplicates must be spread too, its input partition ID.

    Unlike a random salt, both are stable across task retries. However, Spark does not push filters below
    `spark_partition_id`, so downstream predicates are only pushed down to the scan when it is omitted.
    """
    partition_id_cols = [spark_partition_id()] if spread_copies else []
    return pmod(xxhash64(*df.columns, *partition_id_cols), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


@dataclass(frozen=True)
class _BloomFilter:
    """A sparse Bloom filter of `size` 64-bit words. Only nonzero words are stored, as `_word` and `_bits`."""

    words: DataFrame
    size: int


def _build_bloom_filter(df: DataFrame, key_hash: Column, num_keys: int) -> _BloomFilter:
    """Build a Bloom filter of `num_keys` hashes that always fits in a broadcast, with a word per hash if they fit."""
    max_words = _broadcast_limit(df.sparkSession) // _HASH_BYTES
    num_words = 2**52 if num_keys <= max_words else max_words
    word_index, bitmask = _bloom_position(key_hash, num_words)
    return _BloomFilter(
        df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits")),
        num_words,
    )


def _bloom_position(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the word index and two-bit mask for a hash."""
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return pmod(shiftright(key_hash, 12), lit(num_words)), first_bit.bitwiseOR(
        second_bit
    )


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: _BloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, without a shuffle."""
    word_index, bitmask = _bloom_position(key_hash, bloom_filter.size)
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    words_df = broadcast(bloom_filter.words)
    return df.join(words_df, might_contain, "left_semi"), df.join(
        words_df, might_contain, "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left-sided join in which null keys match each other. The keys must not be skewed."""
    right_aliases = {name: f"_other_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*on), on, "left_semi")


def without(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`, using a null-safe anti join."""
    return null_safe_join(left, right.select(*on), on, "left_anti")


def sparse_anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Null-safe anti join where few rows match. Only possible matches are shuffled. `right` is read several times."""
    if not can_broadcast(left.sparkSession, _HASH_BYTES):
        return without(left, right, on)
    key_hash = _key_hash(left, on)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        left, key_hash, _build_bloom_filter(right, key_hash, right.count())
    )
    return unmatched_df.unionByName(without(candidates_df, right, on))


def not_yet_stored(
    batch: scratch.Measured, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Null-safe anti join of an incoming batch against a much larger table whose key columns have the same types.

    A plain anti join would shuffle both sides in full. This joins only the key hashes, using a broadcast if the
    batch is small. Only possible duplicates are then shuffled and compared.
    """
    spark = existing_df.sparkSession
    key_hash = _key_hash(existing_df, on)
    if not can_broadcast(spark, _HASH_BYTES):
        return without(batch.rows, existing_df, on)
    hashes_df = batch.rows.select(key_hash.alias("_hash"))
    if can_broadcast(spark, batch.count * _HASH_BYTES):
        hashes_df = broadcast(hashes_df)
    matched_hashes = scratch.materialize_with_stats(
        existing_df.select(key_hash.alias("_hash")).join(
            hashes_df, "_hash", "left_semi"
        )
    )
    if not matched_hashes.count:
        return batch.rows
    bloom_filter = _build_bloom_filter(
        matched_hashes.rows, col("_hash"), matched_hashes.count
    )
    batch_candidates_df, new_df = _split_by_bloom_filter(
        batch.rows, key_hash, bloom_filter
    )
    existing_candidates_df, _ = _split_by_bloom_filter(
        existing_df, key_hash, bloom_filter
    )
    return new_df.unionByName(without(batch_candidates_df, existing_candidates_df, on))
