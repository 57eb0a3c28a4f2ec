"""A `tokenizers` vocabulary, loaded once on the driver and broadcast to executors."""

import gc
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playlake.llm.batches import byte_lengths, binary_to_buffer, slice_by_size

# Recommended input size per `Encoder.encode` call.
BLOCK_BYTES = 1_600_000

# Maximum bytes of text per `tokenizers` call, and in each worker's word cache.
_CALL_BYTES, _REMEMBERED_BYTES = 4 << 10, 14 << 20

_EMPTY_TOKEN_IDS = pa.array([], pa.large_list(pa.uint32()))

_PROBE_TEXT = "It's 10,000.5 km, e.g.  to the  café.\n\n Of the \tend... x. y, "


class Vocabulary:
    """A tokenizer loaded from a `.json` file, used without truncation, padding or added special tokens.

    A relative `path` is resolved against `folder`, which defaults to the TOKENIZER_DIR environment variable.
    Executors do not need a copy of the file.

    Set `word_by_word` if a word's encoding does not depend on the text after the next space, comma or period,
    as with byte-level and word-level BPE. Each distinct word is then encoded only once per worker, which is
    several times faster. This assumption is validated on a sample text, raising `ValueError` if it fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str | None = None,
        word_by_word: bool = False,
    ):
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), path
        ).read_text(encoding="utf-8")
        if word_by_word:
            encoder = Encoder(definition, word_by_word)
            expected_ids = encoder.tokenizer.encode(
                _PROBE_TEXT, add_special_tokens=False
            ).ids
            if encoder.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
                raise ValueError(f"{path} cannot be applied word by word")
        self._word_by_word = word_by_word
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, cached in the broadcast value so it is reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            # A reference cycle may keep an earlier job's encoder alive, and Python does not track its native memory.
            gc.collect()
            worker_state["encoder"] = Encoder(
                worker_state["definition"], self._word_by_word
            )
        return worker_state["encoder"]


class Encoder:
    """Encodes texts as token ids within a task."""

    def __init__(self, definition: str, word_by_word: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._word_by_word = word_by_word
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], _EMPTY_TOKEN_IDS.type)
        # Disable the library's word cache: it duplicates ours and is not freed with the tokenizer.
        if word_by_word and (
            resize_cache := getattr(self.tokenizer.model, "_resize_cache", None)
        ):
            resize_cache(0)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if not self._word_by_word:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], self._ids.type)
        data, text_offsets = binary_to_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words. The cache never evicts, since frequent words appear early."""
        matches = pc.index_in(self._words, words)
        rows = np.full(len(words), -1)
        cached_ids = self._ids.filter(matches.is_valid())
        rows[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(rows < 0)
        rows[rows < 0] = len(cached_ids) + np.arange(len(new_words))
        batch_slices = slice_by_size(byte_lengths(new_words), _CALL_BYTES)
        new_ids = pa.concat_arrays(
            [
                _EMPTY_TOKEN_IDS,
                *(
                    self._encode_words(new_words[batch_slice])
                    for batch_slice in batch_slices
                ),
            ]
        )
        if (
            len(new_words)
            and self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES
        ):
            # Append as new chunks to avoid copying the cache.
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(rows)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_list) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return safe UTF-8 split offsets: at a space after a visible character, and at `,` or `.` after an ASCII letter."""
    previous, current = data[:-1], data[1:]
    follows_visible = (previous > 0x20) & (previous < 0x7F)
    # U+00C0 to U+07FF, which covers the European alphabets, contains no whitespace.
    follows_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (follows_visible & (current == ord(" "))) | (
        follows_letter & ((current == ord(",")) | (current == ord(".")))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
