"""Corpus-wide deduplication of multi-line chunks, using only built-in DataFrame functions.

Uses content-defined chunking: a text is split after each line where a rolling hash of the last few lines is a
local minimum. Boundaries depend only on nearby content, so a passage is chunked the same way wherever it appears.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playlake.llm.frames import (
    bind,
    document_key,
    unique_column_name,
    materialize_step,
    text_or_empty,
)
from playlake.storage import scratch

# Matches a newline followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![^\S\n]*+(?:\n|\z))"
_TWO_LINES = r"\A\s*+[^\n]*+\n\s*+\S"


@dataclass(frozen=True)
class ChunkingConfig:
    """Split where the rolling hash of `window` lines is a strict minimum within `radius` lines on each side.

    Chunks have more than `radius` lines, provided the text does, and average about `2 * radius + 1` lines.
    """

    window: int = 2
    radius: int = 1

    def chunks(self, text: Column) -> Column:
        """Split a text into chunks. Joining them with newlines restores the original text."""

        def join_lines(lines: Column, bounds: Column) -> Column:
            starts = F.slice(bounds, 1, size(bounds) - 1)
            return transform(
                starts,
                lambda pos, i: array_join(
                    F.slice(lines, pos + 1, bounds[i + 1] - pos), "\n"
                ),
            )

        def chunk_lines(lines: Column) -> Column:
            rolling_hashes = bind(
                transform(lines, lambda line: xxhash64(line)), self._rolling
            )
            return bind(
                bind(rolling_hashes, self._cuts),
                lambda bounds: join_lines(lines, bounds),
            )

        return bind(split(text, _LINE_BREAK), chunk_lines)

    def _rolling(self, hashes: Column) -> Column:
        """Compute a cyclic polynomial hash (Buzhash), rotating each line hash by its distance from the window end."""

        def rotated_hash(index: Column, bits: int) -> Column:
            value = coalesce(get(hashes, index - bits), lit(0))
            return shiftleft(value, bits).bitwiseOR(
                shiftrightunsigned(value, 64 - bits)
            )

        return transform(
            hashes,
            lambda h, i: reduce(
                Column.bitwiseXOR,
                (rotated_hash(i, lag) for lag in range(1, self.window)),
                h,
            ),
        )

    def _cuts(self, hashes: Column) -> Column:
        n_lines = size(hashes)
        offsets = [offset for offset in range(-self.radius, self.radius + 1) if offset]

        def is_boundary(pos: Column) -> Column:
            neighbor_min = least(*(get(hashes, pos - 1 + offset) for offset in offsets))
            is_interior = (pos > self.radius) & (n_lines - pos > self.radius)
            return (
                (pos == 0)
                | (pos == n_lines)
                | (is_interior & (get(hashes, pos - 1) < neighbor_min))
            )

        return F.filter(sequence(lit(0), n_lines), is_boundary)


def deduplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove chunks of two or more non-blank lines that are byte-identical to an earlier chunk.

    Chunks are ordered by document id, then by position in the document. Returns one row per input row with
    `doc_id`, `n_removed_chunks`, `n_removed_chars` and the remaining `text`.

    Null and empty texts are returned unchanged. Null ids sort last, and ties on id are broken by a hash of the
    text. Rows with the same id and text are treated as one document and all get the same result. Time and
    memory are linear in the text length.
    """
    deduplicated = _with_deduplicated_text(
        docs.select("doc_id", "text"), chunking, "cleaned"
    )
    return deduplicated.select(
        "doc_id",
        col("cleaned.removed").cast("long").alias("n_removed_chunks"),
        coalesce(length("text") - length("cleaned.text"), lit(0))
        .cast("long")
        .alias("n_removed_chars"),
        col("cleaned.text"),
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate `text` like `deduplicate_chunks`, keeping all columns and dropping documents that become empty."""
    name = unique_column_name(docs, "cleaned")
    cleaned = col(name)
    # Drop rows with explode: a DataFrame filter would make the optimizer deduplicate each text twice.
    retained = F.filter(
        array(cleaned), lambda result: (result.removed == 0) | (result.text != "")
    )
    return (
        _with_deduplicated_text(docs, chunking, name)
        .withColumn("text", explode(retained.getField("text")))
        .drop(name)
    )


def _with_deduplicated_text(
    docs: DataFrame, chunking: ChunkingConfig, name: str
) -> DataFrame:
    """Add a struct column `name` with the remaining `text` and the number of chunks `removed`."""
    key = unique_column_name(docs, "key")
    candidates = _find_duplicate_candidates(docs, chunking).toDF(key, name)

    def drop_duplicates(chunks: Column) -> Column:
        indices = sequence(lit(0), size(chunks) - 1)
        duplicates = F.filter(
            col(name),
            lambda candidate: get(chunks, candidate.number) == candidate.original,
        )
        retained = transform(
            array_except(indices, duplicates.number), lambda i: chunks[i]
        )
        return struct(
            array_join(retained, "\n").alias("text"), size(duplicates).alias("removed")
        )

    unchanged = struct(
        col("text").cast("string").alias("text"), lit(0).alias("removed")
    )
    cleaned = when(col(name).isNull(), unchanged).otherwise(
        bind(chunking.chunks(text_or_empty()), drop_duplicates)
    )
    return (
        docs.withColumn(key, document_key())
        .join(candidates, key, "left")
        .drop(key)
        .withColumn(name, cleaned)
    )


def _find_duplicate_candidates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Per document, return the `number` of each chunk with an earlier fingerprint match, and the `original` chunk."""
    chunks = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode(chunking.chunks(text_or_empty())).alias("number", "body")
    )
    chunks = chunks.filter(col("body").rlike(_TWO_LINES)).select(
        _fingerprint("body").alias("fingerprint"),
        "body",
        struct("key", "number").alias("place"),
    )
    counts = chunks.groupBy("fingerprint", "body").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    originals = materialize_step(
        counts.filter("copies > 1").select(
            "fingerprint", "first", col("body").alias("original")
        )
    )
    later_matches = (
        chunks.drop("body")
        .join(originals, "fingerprint")
        .filter(col("place") > col("first"))
    )
    candidate_set = collect_set(struct("place.number", "original")).alias("found")
    candidates = materialize_step(
        later_matches.groupBy(col("place.key").alias("key")).agg(candidate_set)
    )
    scratch.release(originals)
    return candidates


def _fingerprint(chunk_col: str) -> Column:
    return xxhash64(chunk_col)
