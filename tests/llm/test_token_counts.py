"""Tests for chunked and word-by-word encoding, checked against full-text encoding."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from playlake.llm import queries
from playlake.llm.token_counts import ChunkedEncoder, count_tokens
from playlake.llm.vocabulary import Encoder, Vocabulary
from tests.compare import physical_plan
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

VOCABULARY_NAMES = [queries.COUNTING_VOCABULARY, queries.TRAINING_VOCABULARY]

# Fragments whose tokenization depends on the adjacent characters.
EDGE_CASE_FRAGMENTS = [
    *"   \n\t  \u0085.,'!1éİΣ中😀̣́가\0",
    "the",
    "e",
    "'re",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=60, max_size=300).map(
    "".join
)


def expected_token_counts(name, rows):
    return Counter(
        (doc_id, len((text or "").encode()), len(token_ids(name, text)))
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def encoders():
    return {
        name: Encoder(tokenizer(name).to_str(), word_by_word=True)
        for name in VOCABULARY_NAMES
    }


@pytest.mark.parametrize("name", VOCABULARY_NAMES)
@settings(deadline=None, database=None)
@given(text=TEXTS, chunk_chars=st.integers(8, 60), overlap=st.integers(1, 8))
def test_chunked_encoding_matches_full_text_encoding(name, text, chunk_chars, overlap):
    chunks = ChunkedEncoder(tokenizer(name), chunk_chars, overlap).encode(text)
    assert [token for chunk in chunks for token in chunk] == token_ids(name, text)


@pytest.mark.parametrize("name", VOCABULARY_NAMES)
@settings(deadline=None, database=None)
@given(text=TEXTS)
def test_word_by_word_encoding_matches_full_text_encoding(encoders, name, text):
    texts = [text[:20], "", text[20:]]
    assert encoders[name].encode(pa.array(texts)).to_pylist() == [
        token_ids(name, part) for part in texts
    ]


@pytest.mark.parametrize("name", VOCABULARY_NAMES)
def test_overlap_expands_for_word_longer_than_chunk(name):
    text = f"{generate_text(1, 40)} {'ab' * 2000} {' ' * 900}{generate_text(2, 400)}"
    chunks = list(ChunkedEncoder(tokenizer(name), 200, 100).encode(text))
    assert len(chunks) > 5 and [
        token for chunk in chunks for token in chunk
    ] == token_ids(name, text)


def test_word_by_word_mode_rejects_context_dependent_tokenizer(spark, tmp_path):
    prefix_tokenizer = Tokenizer.from_str(tokenizer(VOCABULARY_NAMES[1]).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(spark, "prefixed.json", str(tmp_path), word_by_word=True)


@pytest.mark.parametrize(
    "name, word_by_word", [(VOCABULARY_NAMES[0], True), (VOCABULARY_NAMES[1], False)]
)
def test_count_tokens_handles_edge_cases_and_empty_input(spark, name, word_by_word):
    vocabulary = Vocabulary(spark, name, word_by_word=word_by_word)
    result = count_tokens(documents(spark, make_edge_case_rows()), vocabulary).collect()
    assert Counter(row[:3] for row in result) == expected_token_counts(
        name, make_edge_case_rows()
    )
    assert max(row.n_chunks for row in result) > 5
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_token_counts_query(spark, small_dir):
    result = queries.token_counts(spark, small_dir)
    assert physical_plan(result).count("count_spliced") == 1
    expected = Counter(
        (*row, row[2] > 2048)
        for row in expected_token_counts(
            VOCABULARY_NAMES[0], read_stored_rows(small_dir)
        )
    )
    assert (
        collect_multiset(result, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
