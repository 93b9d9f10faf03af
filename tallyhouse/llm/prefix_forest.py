"""Approximate nearest neighbor search by inner product, using an LSH forest.

Each tree hashes every vector with random hyperplanes and stores the hashes in a sorted array. A
query finds its longest matching prefix, then shortens the prefix in all trees in lockstep until it
has enough candidates, which are scored exactly (Bawa et al., 2005).

The corpus is hash-partitioned into shards with one forest each, so clusters of similar vectors do
not cause skew. Every query block searches every shard, and the per-shard top-k results are merged.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from tallyhouse.operators.ordering import top_k_per_group
from tallyhouse.workspace import materialize_and_aggregate

HASH_BITS = 32

_HASH_BATCH_ROWS = 1024


class ForestSettings(NamedTuple):
    """LSH forest settings. ``shard_rows`` and ``block_queries`` bound per-task memory.

    A shard is shuffled once per block and a block once per shard, so equal sizes minimize shuffle.

    The number of candidates a query needs depends on the data. Each task increases it until a
    sample of at most ``probes`` queries reaches the target ``recall`` against brute-force search.
    """

    trees: int = 96
    recall: float = 0.95
    probes: int = 32
    shard_rows: int = 20_000
    block_queries: int = 20_000
    seed: int = 0


def find_nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``neighbor_id``, ``score``.

    Both inputs need an integer ``key`` and a ``vector`` column; other columns are ignored. The
    score is the double-precision inner product, with ties broken by the smaller key. A query never
    matches its own key, and returns all candidates if there are fewer than ``k``.

    Rows are dropped if the key is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite value. Only vectors of the same dimension are compared. Duplicate keys are
    deduplicated, keeping the highest score. An empty input produces an empty result.
    """
    corpus_df, corpus_count = materialize_and_aggregate(
        _filter_valid_vectors(corpus, key, vector), count("*")
    )
    queries_df, query_count = materialize_and_aggregate(
        _filter_valid_vectors(queries, key, vector), count("*")
    )
    max_bucket_ids = {
        "shard": corpus_count // settings.shard_rows,
        "block": query_count // settings.block_queries,
    }

    def replicate_and_group(df: DataFrame, hash_col: str, replica_col: str):
        return df.select(
            "*",
            size("vector").alias("dimensions"),
            pmod(F.hash("id", "vector"), lit(max_bucket_ids[hash_col] + 1)).alias(
                hash_col
            ),
            explode(sequence(lit(0), lit(max_bucket_ids[replica_col]))).alias(
                replica_col
            ),
        ).groupBy("dimensions", "shard", "block")

    cogrouped = replicate_and_group(corpus_df, "shard", "block").cogroup(
        replicate_and_group(queries_df, "block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, settings),
        "query_id bigint, neighbors array<struct<neighbor_id bigint, score double>>",
    )
    pairs = shard_results.repartition("query_id").select(
        "query_id", inline("neighbors")
    )
    deduplicated = pairs.groupBy("query_id", "neighbor_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k_per_group(
        deduplicated, ["query_id"], [desc("score"), "neighbor_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "neighbor_id", "score")


class PrefixForest:
    """An LSH forest stored as one sorted array of hashes, each prefixed with its tree index.

    An extra coordinate gives all vectors the same norm, which reduces maximum inner product search
    to angular nearest neighbor search (Neyshabur and Srebro, 2015).
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (vectors.shape[1] + 1, trees * HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._size = len(vectors)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        hashes = self._hash(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        ).T
        order = hashes.argsort(axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def strings_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash in each tree."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(np.pad(scaled, ((0, 0), (0, 1))))

    def candidates(self, query_hashes: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return row indices matching the longest query prefix that yields ``min_candidates``."""
        positions = self._strings.searchsorted(query_hashes)
        adjacent_hashes = self._strings.take([positions - 1, positions], mode="clip")
        unmatched_bits = min(
            int((adjacent_hashes ^ query_hashes).min()).bit_length(), HASH_BITS
        )
        is_candidate = np.zeros(self._size, bool)
        for shift in range(unmatched_bits, HASH_BITS):
            prefixes = query_hashes >> shift
            starts, ends = self._strings.searchsorted(
                [prefixes << shift, prefixes + 1 << shift]
            )
            sizes = ends - starts
            if (total := sizes.sum()) >= min_candidates:
                entries = np.repeat(ends - sizes.cumsum(), sizes) + np.arange(total)
                is_candidate[self._rows[entries]] = True
                if np.count_nonzero(is_candidate) >= min(min_candidates, self._size):
                    return np.flatnonzero(is_candidate)
        return np.arange(self._size)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            vectors.astype(np.float32), len(vectors) // _HASH_BATCH_ROWS + 1
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        hashes = bits.view(">u4").astype(np.int64)
        return hashes | np.arange(hashes.shape[1]) << HASH_BITS


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return distinct valid rows. Floats are upcast to double in the task, after the shuffle."""
    vectors = df.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    has_no_nulls = forall("vector", isnotnull)
    return vectors.filter(
        isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < np.inf)
    ).distinct()


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    neighbor_type = pa.struct([("neighbor_id", pa.int64()), ("score", pa.float64())])
    if not len(shard) or not len(block):
        return pa.schema(
            {"query_id": pa.int64(), "neighbors": pa.list_(neighbor_type)}
        ).empty_table()
    (ids, vectors), (query_ids, queries) = _to_sorted_arrays(shard), _to_sorted_arrays(
        block
    )
    forest = PrefixForest(vectors, settings.trees, settings.seed)
    query_hashes = forest.strings_of(queries)
    # Keep enough rows to get k distinct keys after dropping duplicates and the query's own key.
    row_limit = k + 1 + len(ids) - len(set(ids.tolist()))

    def get_top_k(query_idx: int, rows: np.ndarray) -> dict[int, float]:
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), queries[query_idx])
        if len(rows) > row_limit:
            top_mask = scores >= np.partition(scores, -row_limit)[-row_limit]
            rows, scores = rows[top_mask], scores[top_mask]
        top_k = {}
        for idx in np.argsort(-scores, kind="stable")[:row_limit]:
            if len(top_k) < k and ids[rows[idx]] != query_ids[query_idx]:
                top_k.setdefault(int(ids[rows[idx]]), float(scores[idx]))
        return top_k

    def search(min_candidates: int, query_idx: int) -> dict[int, float]:
        return get_top_k(
            query_idx, forest.candidates(query_hashes[query_idx], min_candidates)
        )

    sample_indices = np.random.default_rng(settings.seed).permutation(len(queries))[
        : settings.probes
    ]
    ground_truth = {
        idx: get_top_k(idx, np.arange(len(ids))).keys() for idx in sample_indices
    }

    def count_hits(min_candidates: int) -> int:
        return sum(
            len(expected & search(min_candidates, idx).keys())
            for idx, expected in ground_truth.items()
        )

    min_candidates = 4 * row_limit
    while min_candidates < len(ids) and count_hits(
        min_candidates
    ) < settings.recall * sum(map(len, ground_truth.values())):
        min_candidates += min_candidates // 2
    neighbors = [
        list(result.items())
        for result in map(partial(search, min_candidates), range(len(queries)))
    ]
    return pa.table(
        {
            "query_id": query_ids,
            "neighbors": pa.array(neighbors, pa.list_(neighbor_type)),
        }
    )


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and vectors sorted by key, regardless of row order after the shuffle."""
    table = table.sort_by("id")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return table["id"].to_numpy(), vectors.astype(np.float64, copy=False)
