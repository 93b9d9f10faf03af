"""Byte-level BPE that applies merges to the distinct words of a corpus.

Instead of encoding each text separately, a task collects the distinct words in a shard of the
corpus and indexes every position where two tokens can merge. It then applies each merge once, in
rank order, at all its positions, and reindexes only the affected neighbors. No shuffle is needed.
"""

import base64
import heapq
from collections import defaultdict
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    apply_in_slices,
    to_bytes_and_offsets,
    cache_per_worker,
    get_row_sizes,
)
from tallyhouse.workspace import make_unique_name

# Pre-tokenization pattern: splits text into words that are encoded independently.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 12 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IDS_PER_SLICE = 1 << 20
_POSITIONS_PER_STEP = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank (also its token id) per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    *,
    pattern: str = WORD_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column by encoding the full text with a trained vocabulary's ranks.

    There are no special tokens. When merges of equal rank overlap, the leftmost is applied.
    A larger ``shard_bytes`` uses more memory for fewer merge passes and does not change the ids.
    Null or empty text yields no ids. Duplicate rows are preserved; empty input gives empty output.
    """
    get_vocabulary = cache_per_worker(docs.sparkSession, Vocabulary, ranks)
    token_ids = apply_in_slices(
        lambda texts: _encode(texts, pattern, get_vocabulary()),
        col(text_col),
        _TOKEN_IDS_TYPE,
        shard_bytes,
    )
    return docs.withColumn("token_ids", token_ids)


def decode(
    docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the token ids decoded to bytes.

    The result is null if the id array is null or contains a null or out-of-vocabulary id.
    """
    get_vocabulary = cache_per_worker(docs.sparkSession, Vocabulary, ranks)
    decoded = apply_in_slices(
        lambda id_lists: _decode(id_lists, get_vocabulary()),
        col(ids_col),
        pa.binary(),
        _IDS_PER_SLICE,
    )
    return docs.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    *,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two."""
    get_vocabulary = cache_per_worker(docs.sparkSession, Vocabulary, ranks)
    result_type = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()})
    result_col = make_unique_name("result")

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = _encode(texts, pattern, get_vocabulary())
        return pa.StructArray.from_arrays(
            [token_ids, _decode(token_ids, get_vocabulary())], fields=list(result_type)
        )

    result_df = docs.withColumn(
        result_col,
        apply_in_slices(encode_and_decode, col(text_col), result_type, SHARD_BYTES),
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


class Vocabulary:
    """Lookup tables from id to token and from token pair to merged token id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.no_token = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_id.get, range(self.no_token)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        sentinel = (np.iinfo(np.int64).max, self.no_token)
        self._pairs, self._merged = np.array([*sorted(merges), sentinel]).T.copy()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``no_token`` if it cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self.no_token
        )


class _MergeState:
    """Words stored as linked lists of tokens, with an index from merge rank to positions.

    A position is a byte offset into the concatenated words. One extra sentinel position holds no
    token and is linked before and after every word.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, self.bounds = to_bytes_and_offsets(words)
        self.vocabulary, sentinel = vocabulary, len(data)
        self.token = np.append(vocabulary.byte_ids[data], np.int32(vocabulary.no_token))
        self.merge = np.full_like(self.token, vocabulary.no_token)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.previous[self.bounds] = self.next[self.bounds - 1] = sentinel
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []

        whole_word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        self.token[:-1][
            np.repeat(whole_word_ids >= 0, np.diff(self.bounds))
        ] = vocabulary.no_token
        self.token[self.bounds[:-1][whole_word_ids >= 0]] = whole_word_ids[
            whole_word_ids >= 0
        ]
        for start in range(0, sentinel, _POSITIONS_PER_STEP):
            self._index(positions[start : start + _POSITIONS_PER_STEP])

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.merge[positions] == rank]
            if len(positions):
                self._apply(rank, self._without_overlaps(np.sort(positions)))
        token_positions = np.flatnonzero(self.token != self.vocabulary.no_token)
        return pa.ListArray.from_arrays(
            token_positions.searchsorted(self.bounds), self.token[token_positions]
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of overlapping pairs, starting from the left."""
        overlaps_next = self.next[positions[:-1]] == positions[1:]
        if not overlaps_next.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.r_[False, overlaps_next], 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.next[positions]
        self.token[positions] = rank
        self.token[right_positions] = self.merge[right_positions] = (
            self.vocabulary.no_token
        )
        self.next[positions] = successors = self.next[right_positions]
        self.previous[successors] = positions
        predecessors = self.previous[positions]
        self._index(
            np.concatenate([predecessors[self.merge[predecessors] != rank], positions])
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the merge of each position with its successor, invalidating its older entries."""
        self.merge[positions] = merges = self.vocabulary.merged(
            self.token[positions], self.token[self.next[positions]]
        )
        order = merges.argsort()
        positions = positions[order]
        merges = merges[order]
        group_starts = [0, *((merges[1:] != merges[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            merges[group_starts].tolist(), group_starts, [*group_starts[1:], None]
        ):
            if rank == self.vocabulary.no_token:
                break
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.pending, rank)
            self.index[rank].append(positions[start:end])


def _encode(texts: pa.Array, pattern: str, vocabulary: Vocabulary) -> pa.Array:
    words, word_indices, text_offsets = _dictionary_encode_words(texts, pattern)
    token_ids = _MergeState(words, vocabulary).run().take(word_indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(text_offsets), token_ids.values
    )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens = vocabulary.tokens
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    offsets = np.r_[0, np.cumsum(get_row_sizes(id_lists))]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _dictionary_encode_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, a flat array of word indices, and each text's offset into it."""
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices = [
        np.fromiter(
            map(word_to_index.__getitem__, find_words(text.as_py() or "")), np.int32
        )
        for text in texts
    ]
    words = pa.array(list(word_to_index), pa.binary())
    return words, np.concatenate(word_indices), np.cumsum([0, *map(len, word_indices)])
