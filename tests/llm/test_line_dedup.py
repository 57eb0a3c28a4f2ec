"""Test content-defined chunking of lines and chunk-level deduplication."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from playlake.llm import line_dedup, queries
from playlake.llm.frames import document_key, text_or_empty
from playlake.llm.line_dedup import (
    ChunkingConfig,
    drop_repeated_chunks,
    deduplicate_chunks,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

PASSAGE = generate_text(1, 240, 4)


def count_nonblank_lines(chunk):
    return sum(bool(line.encode().strip()) for line in chunk.split("\n"))


def deduplicate_sequentially(docs):
    """Compute the expected result by scanning chunks in document order and tracking those already seen."""
    chunked = docs.select(
        document_key(), "doc_id", "text", ChunkingConfig().chunks(text_or_empty())
    ).collect()
    seen, results, row_counts = set(), {}, Counter()
    for key, doc_id, text, chunks in sorted(chunked, key=lambda row: row[0]):
        assert "\n".join(chunks) == (text or "")
        if key not in results:
            retained_chunks = []
            for chunk in chunks:
                if chunk not in seen or count_nonblank_lines(chunk) < 2:
                    retained_chunks.append(chunk)
                seen.add(chunk)
            deduped_text = text and "\n".join(retained_chunks)
            results[key] = (
                doc_id,
                len(chunks) - len(retained_chunks),
                len(text or "") - len(deduped_text or ""),
                deduped_text,
            )
        row_counts[results[key]] += 1
    return row_counts


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=2)]
)
def test_chunk_boundaries_are_shift_resistant(spark, chunking):
    docs = documents(
        spark,
        [
            (0, PASSAGE),
            (1, f"{generate_text(2, 20, 4)}\n{PASSAGE}\n{generate_text(3, 8, 4)}"),
        ],
    )
    chunks = dict(docs.select("doc_id", chunking.chunks(col("text"))).collect())
    assert len(chunks[0]) > 8 and set(chunks[0][2:-1]) <= set(chunks[1])
    assert all(
        count_nonblank_lines(chunk) > chunking.radius for chunk in chunks[0] + chunks[1]
    )


def test_removes_later_duplicates_and_keeps_single_lines(spark):
    unique_text = generate_text(2, 12)
    boilerplate = "All rights reserved."
    clean_rows = [
        (4, f"{boilerplate}\n\n{generate_text(4, 30, 5)}"),
        (5, f"{boilerplate}\n\n{generate_text(5, 30, 5)}"),
        (6, boilerplate),
        (7, boilerplate),
    ]
    docs = documents(
        spark,
        [
            (3, f"{unique_text}\n{PASSAGE}"),
            (1, PASSAGE),
            (2, PASSAGE),
            (8, None),
            (9, ""),
            *clean_rows,
        ],
    )
    deduped_df = drop_repeated_chunks(docs)
    texts = dict(deduped_df.select("doc_id", "text").collect())
    assert texts.pop(3).startswith(unique_text) and texts == {
        1: PASSAGE,
        8: None,
        9: "",
        **dict(clean_rows),
    }
    assert deduped_df.dtypes == docs.dtypes and collect_multiset(
        deduped_df, "key", "cleaned"
    ).keys() == {("key", "cleaned")}


def test_edge_case_rows(spark):
    spaced_text = PASSAGE.replace("\n", "\r\n\n \n")
    rows = [
        *make_edge_case_rows(),
        (1, f"{PASSAGE}\n{PASSAGE}"),
        (2, spaced_text),
        (3, f"\n{spaced_text}\n"),
        (4, "same\n" * 5000),
    ]
    docs = documents(spark, rows)
    assert collect_multiset(deduplicate_chunks(docs)) == deduplicate_sequentially(docs)


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", length)
    docs = documents(spark, [(1, PASSAGE), (2, generate_text(2, 400, 4)), (3, PASSAGE)])
    assert collect_multiset(deduplicate_chunks(docs)) == deduplicate_sequentially(docs)


def test_empty_input(spark):
    assert deduplicate_chunks(documents(spark, [])).isEmpty()


def test_line_chunk_dedup_query(spark, small_dir):
    expected = deduplicate_sequentially(
        queries.read_table(spark, small_dir, "documents")
    )
    assert collect_multiset(
        queries.line_chunk_dedup(spark, small_dir)
    ) == expected and any(row[1] for row in expected)
