"""Detect benchmark passages in training text, tolerating a few word substitutions, using only DataFrame functions.

A spaced seed is the hash of the words selected by a mask that skips some positions. Training and benchmark
seeds are joined, and the context around each hit is then verified word by word.

A hot seed, shared by many items (e.g. a boilerplate question), would join each of them to every text containing it.
Hot seeds are replaced on both sides by more selective refined seeds, which bounds the comparisons per hit.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from playlake.llm.frames import (
    bind,
    document_key,
    bitmap_prefilter,
    unique_column_name,
    materialize_step,
    text_or_empty,
)
from playlake.storage import scratch

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is `window` consecutive words with at most `substitutions` mismatches.

    Masks must have equal length; `#` marks a hashed word and `-` an ignored one. They are rejected unless every
    possible placement of the substitutions is avoided by some mask, which guarantees no false negatives.
    """

    masks: tuple[str, ...] = ("####--##", "##-#-###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if len({len(mask) for mask in self.masks}) != 1:
            raise ValueError("the masks must be equally long")
        placements = [
            {shift + pos for pos in hashed}
            for hashed in self.hashed
            for shift in range(self.slack + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(f"no mask avoids substitutions at {substituted}")

    @property
    def span(self) -> int:
        """The length of a mask."""
        return len(self.masks[0])

    @property
    def slack(self) -> int:
        """The maximum offset of a seed within a window."""
        return self.window - self.span

    @property
    def hashed(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [
            [pos for pos, symbol in enumerate(mask) if symbol == "#"]
            for mask in self.masks
        ]

    @property
    def whole_masks(self) -> list[str]:
        """One context mask for each overlap that can contain a seed, left-padded with spaces to the overlap's start.

        A match under any of these masks guarantees an overlap. There are too many to hash at every position.
        """
        substitution_sets = combinations(range(self.window), self.substitutions)
        patterns = [
            "".join("-" if pos in substituted else "#" for pos in range(self.window))
            for substituted in substitution_sets
        ]
        patterns += ["#" * length for length in range(self.span, self.window)]
        return [
            " " * shift + pattern
            for pattern in patterns
            for shift in range(self.window - len(pattern), self.slack + 1)
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the overlapping `item_ids` and `n_overlap_words` for each input row.

    `benchmark` has `item_id` and `text` columns. Words are lowercased runs of letters and digits. An item shorter
    than the window must match exactly and in full, and an item shorter than a mask never matches.

    Null and empty texts never match, on either side. An item with a null id flags a document but is omitted from
    `item_ids`. Null document ids and duplicate rows are preserved. Long texts are scanned in full, in linear time.
    """
    overlaps = _find_overlaps(docs, benchmark, seeds)
    joined = docs.select("doc_id", document_key().alias("key")).join(
        overlaps, "key", "left"
    )
    return joined.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_overlap_words", lit(0)).cast("long").alias("n_overlap_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    benchmark_without_ids = benchmark.select(
        lit(None).cast("long").alias("item_id"), "text"
    )
    contaminated = _find_overlaps(docs, benchmark_without_ids, seeds).select(
        col("key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated, key_col, "left_anti")
        .drop(key_col)
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    benchmark_index = _build_benchmark_index(benchmark, seeds)
    hits = _find_seed_hits(docs, benchmark_index, seeds).select(
        "id", "item_ids", explode(_verify_hit(seeds)).alias("span")
    )
    overlaps = hits.groupBy(col("id").alias("key")).agg(
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        _count_covered_words(sort_array(collect_set("span"))).alias("n_overlap_words"),
    )
    overlaps = materialize_step(overlaps)
    scratch.release(benchmark_index)
    return overlaps


def _build_benchmark_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Index each `seed` with its distinct contexts (`theirs`), their `item_ids` and the match length (`needed`).

    A hot seed is reduced to one marker row with nulls in those columns, and its refined seeds get one row each.
    """
    match_length = least(size("words"), lit(seeds.window))
    benchmark_seeds = _extract_seeds(benchmark, col("item_id"), seeds).select(
        "seed",
        col("id").alias("item_id"),
        _seed_context(seeds).alias("theirs"),
        match_length.alias("needed"),
    )
    benchmark_seeds = materialize_step(benchmark_seeds)
    context_counts = benchmark_seeds.groupBy("seed").agg(
        count_distinct("theirs", "needed").alias("n")
    )
    hot_seeds = materialize_step(
        context_counts.filter(col("n") > len(seeds.whole_masks)).select("seed")
    )
    refined = benchmark_seeds.join(hot_seeds, "seed", "left_semi").select(
        "item_id", "needed", inline(_refine_seeds("theirs", seeds))
    )
    refined = refined.filter(
        "length = needed AND size(array_compact(theirs)) = needed"
    ).drop("length")
    grouped = (
        benchmark_seeds.join(hot_seeds, "seed", "left_anti")
        .unionByName(refined)
        .groupBy("seed", "theirs", "needed")
    )
    index = materialize_step(
        grouped.agg(collect_set("item_id").alias("item_ids")).unionByName(
            hot_seeds, True
        )
    )
    scratch.release(benchmark_seeds, hot_seeds)
    return index


def _find_seed_hits(
    docs: DataFrame, benchmark_index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on `seed` to pair each document context (`ours`) with each distinct benchmark context (`theirs`)."""
    doc_seeds = bitmap_prefilter(
        _extract_seeds(docs, document_key(), seeds), benchmark_index, "seed"
    )
    doc_seeds = doc_seeds.select("id", "at", "seed", _seed_context(seeds).alias("ours"))
    hot_seeds = benchmark_index.filter(isnull("needed")).select(
        "seed", lit(True).alias("crowded")
    )
    if not hot_seeds.isEmpty():
        join_keys = when(col("crowded"), _refine_seeds("ours", seeds).seed).otherwise(
            array("seed")
        )
        doc_seeds = doc_seeds.join(hot_seeds, "seed", "left").select(
            "id", "at", explode(join_keys).alias("seed"), "ours"
        )
    return doc_seeds.join(benchmark_index, "seed")


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the words of all windows containing the seed at position `at`, null-padded past the text boundaries."""
    return array(
        *(
            get("words", col("at") + offset)
            for offset in range(-seeds.slack, seeds.window)
        )
    )


def _refine_seeds(context_col: str, seeds: SpacedSeeds) -> Column:
    """For each of `whole_masks`, return its `length`, the context with ignored words zeroed, and the refined `seed`."""

    def apply_mask(mask: Column) -> Column:
        def mask_word(word: Column, pos: Column) -> Column:
            symbol = substring(mask, pos + 1, 1)
            return word * when(symbol == "#", 1).when(symbol == "-", 0)

        words = transform(context_col, mask_word)
        length = F.length(trim(mask))
        return struct(
            length.alias("length"),
            words.alias(context_col),
            xxhash64(mask, words).alias("seed"),
        )

    return transform(split(lit(",".join(seeds.whole_masks)), ","), apply_mask)


def _extract_seeds(df: DataFrame, row_id: Column, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per `seed` of each text, with the text's `id`, its hashed `words` and the start position `at`."""
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)
    tokenized = df.select(
        row_id.alias("id"), transform(words, lambda word: xxhash64(word)).alias("words")
    )
    last_start = size("words") - seeds.span
    positions = tokenized.select(
        "*", explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("at")
    )
    hashes = [
        xxhash64(
            lit(mask_idx), *(get("words", col("at") + offset) for offset in offsets)
        )
        for mask_idx, offsets in enumerate(seeds.hashed)
    ]
    return positions.select("*", explode(array(*hashes)).alias("seed"))


def _verify_hit(seeds: SpacedSeeds) -> Column:
    """Return the word span covered by a hit's matching windows as a single-element array, or null if none match."""
    seed_pos = col("at")
    match_length = col("needed")
    max_mismatches = when(match_length == seeds.window, seeds.substitutions).otherwise(
        0
    )

    def find_matching_shifts(flags: Column) -> Column:
        # Positions outside either text are null, so a window that includes one sums to null and never matches.
        def is_match(shift: Column) -> Column:
            return (
                aggregate(
                    F.slice(flags, shift + 1, match_length),
                    lit(0),
                    lambda acc, x: acc + x,
                )
                <= max_mismatches
            )

        return F.filter(sequence(lit(0), lit(seeds.slack)), is_match)

    def build_span(shifts: Column) -> Column:
        start = seed_pos - seeds.slack + array_min(shifts)
        end = seed_pos - seeds.slack + array_max(shifts) + match_length
        return when(
            size(shifts) > 0, array(struct(start.alias("start"), end.alias("end")))
        )

    mismatch_flags = zip_with(
        "ours",
        "theirs",
        lambda doc_word, benchmark_word: (doc_word != benchmark_word).cast("int"),
    )
    return bind(bind(mismatch_flags, find_matching_shifts), build_span)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of `spans`, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        return struct(
            (acc.words + end - greatest(acc.end, span.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        spans, struct(lit(0).alias("words"), lit(0).alias("end")), merge_span
    ).words
