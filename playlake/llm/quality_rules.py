"""Quality filters for short or repetitive documents, using a word-level suffix array to detect repeats."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from playlake.llm.batches import byte_lengths, slice_by_size
from playlake.llm.frames import unique_column_name, text_or_empty
from playlake.llm.suffixes import lcp_array, suffix_array

# Characters that indicate markup or spam rather than prose.
SYMBOLS = b"#*$%&|<>"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "n_repeats",
    "longest_repeat",
)

# Documents share a suffix array in blocks of up to this many bytes, so that it fits in the CPU cache.
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat is a sequence of at least `min_repeat` words that recurs within a document."""

    min_words: int = 10
    min_repeat: int = 5
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 30
    max_longest_repeat: int = 200

    def base_failed(self, metrics: Column) -> Column:
        """Return whether the document has too few words or too high a percentage of words in repeats."""
        is_repetitive = (
            100 * metrics.n_repeat_words
            > self.max_repeat_word_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def kept(self, metrics: Column) -> Column:
        """Return whether the document passes the base rules and the repeated-character and repeat-length limits."""
        within_char_limit = (
            100 * metrics.repeat_chars
            <= self.max_repeat_char_percent * metrics.word_chars
        )
        return (
            ~self.base_failed(metrics)
            & within_char_limit
            & (metrics.longest_repeat <= self.max_longest_repeat)
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `QUALITY_METRICS`, `base_failed` and `kept` for each input row, without a shuffle.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeats` counts occurrences of maximal repeats not contained in a longer one, `n_repeat_words` and
    `repeat_chars` measure their union, and `longest_repeat` is in words. Characters are code points.

    Null or empty text scores 0 on every metric and fails. Rows are evaluated independently, so null ids and
    duplicate rows are preserved. Long texts are not chunked; memory use is proportional to the word count.
    """
    metrics = col("measures")
    return docs.select("doc_id", _metrics_column(rules).alias("measures")).select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their original columns."""
    metrics_col = unique_column_name(docs, "measures")
    # Mark the UDF nondeterministic so the optimizer does not inline it into each filter predicate.
    return (
        docs.withColumn(metrics_col, _metrics_column(rules, once=True))
        .filter(rules.kept(col(metrics_col)))
        .drop(metrics_col)
    )


def _metrics_column(rules: QualityRules, once: bool = False) -> Column:
    min_repeat = rules.min_repeat

    @arrow_udf(", ".join(f"{name} long" for name in QUALITY_METRICS))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        blocks = slice_by_size(byte_lengths(texts), _BLOCK_BYTES)
        return pa.concat_arrays(
            [compute_block_metrics(texts[block], min_repeat) for block in blocks]
        )

    return (measure_repetition.asNondeterministic() if once else measure_repetition)(
        text_or_empty()
    )


def compute_block_metrics(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    """Compute the `QUALITY_METRICS` for a block of texts, using one suffix array with disjoint symbols per text."""
    tokens = pc.ascii_split_whitespace(texts)
    word_lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    is_word = word_lengths > 0
    word_lengths = word_lengths[is_word]
    text_indices = tokens.value_parent_indices().to_numpy()[is_word].astype(np.int64)
    symbols = (
        text_indices << 32
        | tokens.flatten().dictionary_encode().indices.to_numpy()[is_word]
    )
    starts, lengths = find_maximal_repeats(symbols, min_repeat)
    ends = np.zeros(len(symbols), np.int64)
    ends[starts] = starts + lengths
    in_repeat = np.maximum.accumulate(ends) > np.arange(len(symbols))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    columns = [
        sum_by_text(text_indices),
        sum_by_text(text_indices, word_lengths),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        sum_by_text(text_indices[in_repeat]),
        sum_by_text(text_indices[in_repeat], word_lengths[in_repeat]),
        sum_by_text(text_indices[starts]),
        longest_repeat,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], QUALITY_METRICS
    )


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of repeats that cannot be extended in either direction.

    The depth of a suffix's innermost LCP interval equals the length of the longest repeat starting there.
    That repeat is maximal unless the one starting a symbol earlier is longer and therefore contains it.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    depth = np.zeros(len(symbols) + 1, np.int64)
    depth[order + 1] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth[1:] >= min_length) & (depth[1:] >= depth[:-1]))
    return starts, depth[starts + 1]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
