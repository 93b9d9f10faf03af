"""Encode texts with a ``tokenizers`` file, calling the library only for uncached words.

Token ids are packed into a binary value of little-endian unsigned 32-bit integers, which Spark can
slice and concatenate cheaply and ``numpy.frombuffer`` can read directly.
"""

import json
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    apply_in_slices,
    iter_bounded_slices,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    cache_per_worker,
    get_row_sizes,
)

PACKED_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 12 << 20

_REMEMBERED_WORDS = 1_500_000
_BYTES_PER_CALL = 1 << 13
_PUNCTUATION = string.punctuation.replace("_", "").replace("'", "")
_PROBE_TEXT = (
    " Made-up  text, isn't it?\n\nIt has 1,024.5 wörds.  And\ttabs ... \n é ́ "
)
_PROBE_TEXT += (
    " ".join(f"QUICK Brown{char * 2}" for char in _PUNCTUATION) + string.ascii_uppercase
)

Encoder = Callable[[pa.Array], pa.Array]


def load_encoder(spark: SparkSession, tokenizer_file: str, end_id: int) -> Encoder:
    """Return an executor-side function that encodes texts to packed ids, each ending in ``end_id``.

    No other special tokens are added, and special token strings in a text are encoded as plain text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(spark, CachingWordEncoder, tokenizer_json)
    return lambda texts: _append_end_id(get_encoder().encode(texts), end_id)


def tokenize(docs: DataFrame, encoder: Encoder, text: str = "text") -> DataFrame:
    """Add ``packed_ids`` for the full text. A null or empty text yields only the EOS token."""
    packed_ids = apply_in_slices(encoder, col(text), pa.binary(), SLICE_BYTES)
    return docs.withColumn("packed_ids", packed_ids)


def load_whole_words(tokenizer_file: str) -> list[str]:
    """Return the ASCII alphabetic whole words from a vocabulary with an end-of-word suffix."""
    model = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    return [word for word in words if word.isascii() and word.isalpha()]


class CachingWordEncoder:
    """Splits texts at guaranteed token boundaries and keeps each word's ids in a bounded cache.

    Falls back to encoding full texts if the tokenizer has non-special added tokens, or if splitting
    changes the encoding of a probe text (e.g. the tokenizer adds a prefix space). If lowercasing and
    replacing newlines leave the probe's encoding unchanged, words are normalized that way first.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT], pa.binary())
        expected_ids = self._by_library(probe)
        data, offsets = to_bytes_and_offsets(probe)
        self.folds_words = self._by_library(
            from_bytes_and_offsets(_normalize_bytes(data), offsets)
        ).equals(expected_ids)
        all_added_are_special = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.cuts_words = all_added_are_special and self._by_words(probe).equals(
            expected_ids
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"")
        return self._by_words(texts) if self.cuts_words else self._by_library(texts)

    def _by_words(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(texts)
        data = _normalize_bytes(data) if self.folds_words else data
        word_offsets = _find_word_boundaries(data, text_offsets)
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 16 * _REMEMBERED_WORDS
        ):
            # Evict the newer half of the cache, since frequent words tend to appear early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        num_cached = len(self._words)
        dict_encoded = pa.chunked_array(
            [self._words, from_bytes_and_offsets(data, word_offsets)]
        ).dictionary_encode()
        dict_encoded = dict_encoded.combine_chunks()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._by_library(self._words[num_cached:])]
        )
        ids, id_offsets = to_bytes_and_offsets(
            self._ids.take(dict_encoded.indices[num_cached:])
        )
        return from_bytes_and_offsets(
            ids, id_offsets[word_offsets.searchsorted(text_offsets)]
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        ids = [np.zeros(0, PACKED_ID_DTYPE)]
        token_counts = [[0]]
        for row_slice in iter_bounded_slices(get_row_sizes(texts), _BYTES_PER_CALL):
            inputs = texts[row_slice].cast(pa.string()).to_pylist()
            encoded = self._tokenizer.encode(
                inputs, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, PACKED_ID_DTYPE))
            token_counts.append(
                np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(inputs))
            )
        return from_bytes_and_offsets(
            np.concatenate(ids),
            np.concatenate(token_counts).cumsum() * PACKED_ID_DTYPE.itemsize,
        )


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters and replace newlines with spaces.

    A byte followed by a non-ASCII byte is left unchanged, since it may compose differently with a
    combining accent once lowercased.
    """
    normalized = np.frombuffer(data.tobytes().lower().replace(b"\n", b" "), np.uint8)
    return np.where(np.roll(data, -1) < 128, normalized, data)


def _is_in(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(byte in characters.encode() for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: where a whitespace run starts, and between a letter and punctuation."""
    # The last two bytes of a character determine whether it can be whitespace.
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for space in (chr(code).encode() for code in range(0x3001) if chr(code).isspace()):
        is_whitespace_suffix[
            space[-2] if len(space) > 1 else slice(None), space[-1]
        ] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(_is_in(data, " \n"))
    is_boundary[space_offsets] = ~is_whitespace_suffix[
        data.take(space_offsets - 2, mode="clip"), data[space_offsets - 1]
    ]
    punct_offsets = np.flatnonzero(_is_in(data, _PUNCTUATION))
    is_boundary[punct_offsets] = _is_in(data[punct_offsets - 1], string.ascii_letters)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _append_end_id(packed_ids: pa.Array, end_id: int) -> pa.Array:
    data, offsets = to_bytes_and_offsets(packed_ids)
    ids = np.insert(
        data.view(PACKED_ID_DTYPE), offsets[1:] // PACKED_ID_DTYPE.itemsize, end_id
    )
    return from_bytes_and_offsets(
        ids, offsets + PACKED_ID_DTYPE.itemsize * np.arange(len(offsets))
    )
