"""Exact token counting, with very long documents encoded in overlapping chunks and then merged.

A tokenizer splits text into words from left to right with limited lookahead and encodes each word independently.
A chunk's words therefore match those of the full text except near its end, and a chunk starting at an arbitrary
offset realigns at the first word boundary it shares with the previous chunk. The two are merged at that boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Encoding, Tokenizer

from playlake.llm.batches import byte_lengths, slice_by_size
from playlake.llm.frames import text_or_empty
from playlake.llm.vocabulary import BLOCK_BYTES, Vocabulary

# Number of trailing words in a chunk whose tokenization may depend on the text that follows.
_UNSTABLE_BOUNDARY_WORDS = 3


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_chunks` (chunks merged) for each input row.

    The count matches encoding the whole text at once, but the tokenizer processes only about `chunk_chars`
    characters at a time, or one word if that is longer. No shuffle is required.

    Null text is treated as empty and has no tokens. Null ids and duplicate rows are preserved.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")

    @arrow_udf("n_tokens long, n_chunks long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder()
        chunked_encoder = ChunkedEncoder(encoder.tokenizer, chunk_chars, overlap)
        n_tokens = np.zeros(len(texts), np.int64)
        n_chunks = np.ones(len(texts), np.int64)
        fits_in_chunk = pc.utf8_length(texts).to_numpy() <= chunk_chars + overlap
        short_rows = np.flatnonzero(fits_in_chunk)
        for block in slice_by_size(byte_lengths(texts)[short_rows], BLOCK_BYTES):
            n_tokens[short_rows[block]] = encoder.encode(
                texts.take(short_rows[block])
            ).value_lengths()
        for row in np.flatnonzero(~fits_in_chunk):
            lengths = [len(ids) for ids in chunked_encoder.encode(texts[row].as_py())]
            n_tokens[row], n_chunks[row] = sum(lengths), len(lengths)
        return pa.StructArray.from_arrays(
            [n_tokens, n_chunks], ["n_tokens", "n_chunks"]
        )

    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    counts = docs.select(
        "doc_id", n_bytes, count_tokens_udf(text_or_empty()).alias("counts")
    )
    return counts.select("doc_id", "n_bytes", "counts.*")


@dataclass(frozen=True)
class _Word:
    """A word's character span in the full text and its token range within a chunk."""

    chars: tuple[int, int]
    tokens: slice


class _Chunk:
    """The encoding of `text[start:end]`."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, end
        self._encoding: Encoding = tokenizer.encode(
            text[start:end], add_special_tokens=False
        )
        self.ids = self._encoding.ids

    def word_at(self, token_index: int) -> _Word:
        """Return the word containing the token at `token_index`."""
        token_to_word = self._encoding.token_to_word
        first = token_index
        last = token_index
        while first > 0 and token_to_word(first - 1) == token_to_word(token_index):
            first -= 1
        while last + 1 < len(self.ids) and token_to_word(last + 1) == token_to_word(
            token_index
        ):
            last += 1
        char_start = self._encoding.token_to_chars(first)[0]
        char_end = self._encoding.token_to_chars(last)[1]
        return _Word(
            (self.start + char_start, self.start + char_end), slice(first, last + 1)
        )

    def words_before(self, position: int) -> list[_Word]:
        """Return the words that end at or before `position`, in text order."""
        words, token_index = [], 0
        while (
            token_index < len(self.ids)
            and (word := self.word_at(token_index)).chars[1] <= position
        ):
            words.append(word)
            token_index = word.tokens.stop
        return words

    def words_after(self, position: int) -> list[_Word]:
        """Return the words that start after `position`, in text order."""
        words, token_index = [], len(self.ids) - 1
        while (
            token_index >= 0 and (word := self.word_at(token_index)).chars[0] > position
        ):
            words.append(word)
            token_index = word.tokens.start - 1
        return words[::-1]


class ChunkedEncoder:
    """Encodes a long text in chunks that overlap by `overlap` characters, widening the overlap when needed."""

    def __init__(self, tokenizer: Tokenizer, chunk_chars: int, overlap: int):
        self._tokenizer = tokenizer
        self._chunk_chars = chunk_chars
        self._overlap = overlap
        # Leave a margin because a truncated special token is tokenized as ordinary words.
        self._margin = max(
            (
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def encode(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of the full text, one non-overlapping list per chunk."""
        left = _Chunk(self._tokenizer, text, 0, self._chunk_chars + self._overlap)
        token_offset = 0
        next_start = self._chunk_chars
        while left.end < len(text):
            right = _Chunk(
                self._tokenizer, text, next_start, left.end + self._chunk_chars
            )
            if boundary := self._stable_boundary(left, right):
                yield left.ids[token_offset : boundary[0]]
                left = right
                token_offset = boundary[1]
                next_start = right.end - self._overlap
            else:
                left = _Chunk(
                    self._tokenizer,
                    text,
                    left.start,
                    next_start + 2 * (left.end - next_start),
                )
        yield left.ids[token_offset:]

    def _stable_boundary(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return each chunk's token index at a boundary between two stable words encoded identically in both, or None."""
        left_words = [
            word
            for word in left.words_after(right.start)
            if word.chars[1] <= left.end - self._margin
        ]
        right_words_by_span = {
            word.chars: word for word in right.words_before(left.end)
        }
        prev_match = None
        for word in left_words[:-_UNSTABLE_BOUNDARY_WORDS]:
            match = right_words_by_span.get(word.chars)
            if match and left.ids[word.tokens] != right.ids[match.tokens]:
                match = None
            if (
                match
                and prev_match
                and prev_match.tokens.stop == match.tokens.start
                and prev_match.chars[1] <= match.chars[0]
            ):
                return word.tokens.start, match.tokens.start
            prev_match = match
        return None
