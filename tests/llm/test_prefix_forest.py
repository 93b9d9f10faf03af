import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.prefix_forest import (
    ForestSettings,
    PrefixForest,
    find_nearest_neighbors,
)
from tests.llm.brute_force import nearest
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, score string, shard string"


def recall(rows, vectors, query_ids, k):
    """Return recall@k, asserting that all returned ranks and scores are correct."""
    neighbors_by_query = {query_id: [] for query_id in query_ids}
    for query_id, rank, neighbor_id, score in sorted(map(tuple, rows)):
        assert rank == len(neighbors_by_query[query_id]) + 1
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbor_id]), rel=1e-12
        )
        neighbors_by_query[query_id].append((-score, neighbor_id))
    assert all(
        len(neighbors) == k and neighbors == sorted(neighbors)
        for neighbors in neighbors_by_query.values()
    )
    true_pairs = {
        (query_id, key)
        for query_id in query_ids
        for key, _ in nearest(vectors, query_id, k)
    }
    return len(true_pairs & {(row[0], row[2]) for row in rows}) / len(true_pairs)


def make_clustered_vectors(rng, count):
    return rng.normal(size=(50, 32))[np.arange(count) % 50] + rng.normal(
        0, 0.2, (count, 32)
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "unequal lengths"])
def test_meets_recall_target_across_shards_and_blocks(frame, shape):
    rng = np.random.default_rng(1)
    points = (
        make_clustered_vectors(rng, 6000)
        if shape == "clustered"
        else rng.normal(size=(6000, 32))
    )
    if shape == "unequal lengths":
        points *= rng.lognormal(size=(6000, 1))
    vectors = dict(enumerate(points))
    corpus_df = frame(VECTORS_SCHEMA, enumerate(points.tolist()))
    settings = ForestSettings(shard_rows=2500, block_queries=40)
    rows = find_nearest_neighbors(
        corpus_df, corpus_df.filter("vec_id % 60 = 0"), 10, settings=settings
    ).collect()
    assert recall(rows, vectors, range(0, 6000, 60), 10) >= 0.9


def test_candidate_search_stops_within_query_cluster():
    points = make_clustered_vectors(np.random.default_rng(2), 5000)
    forest = PrefixForest(
        points / np.linalg.norm(points, axis=1, keepdims=True), 16, seed=0
    )
    query_hashes = forest.strings_of(points[:1])[0]
    small_set, large_set = (
        set(forest.candidates(query_hashes, min_candidates).tolist())
        for min_candidates in (50, 500)
    )
    assert 50 <= len(small_set) <= 100 and all(row % 50 == 0 for row in small_set)
    assert small_set < large_set and 500 <= len(large_set) < 2500
    assert len(forest.candidates(query_hashes, 10**6)) == 5000


def test_breaks_ties_by_smallest_key_among_many_duplicate_vectors(frame):
    corpus_df = frame(VECTORS_SCHEMA, [(key, [0.1, 0.7, -0.3]) for key in range(3000)])
    settings = ForestSettings(trees=4, shard_rows=500)
    neighbors_df = find_nearest_neighbors(
        corpus_df, corpus_df.filter("vec_id = 2"), 3, settings=settings
    )
    assert_rows_equal(neighbors_df.drop("score"), [(2, 1, 0), (2, 2, 1), (2, 3, 3)])


def test_scores_float_vectors_in_double_precision(frame):
    corpus_df = frame(
        "vec_id int, embedding array<float>", [(1, [4096.0, 1.0]), (2, [4096.0, 0.5])]
    )
    queries_df = frame("vec_id bigint, embedding array<int>", [(3, [4096, 1])])
    assert {
        row.score for row in find_nearest_neighbors(corpus_df, corpus_df, 1).collect()
    } == {2**24 + 0.5}
    assert_rows_equal(
        find_nearest_neighbors(corpus_df, queries_df, 1), [(3, 1, 1, 2**24 + 1.0)]
    )


def test_handles_invalid_vectors_duplicate_keys_column_collisions_and_empty_input(
    frame,
):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), (20, [1.0, 1.0, 1.0])]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 1.0]),
    ]
    corpus_df = frame(VECTORS_SCHEMA, rows)
    empty_df = frame(VECTORS_SCHEMA, [])
    expected = [(1, 1, 2, 3.0), (1, 2, 3, -1.0), (2, 1, 1, 3.0), (2, 2, 3, 3.0)]
    assert_rows_equal(
        find_nearest_neighbors(corpus_df, corpus_df, 5),
        [*expected, (3, 1, 2, 3.0), (3, 2, 1, -1.0)],
    )
    assert find_nearest_neighbors(empty_df, corpus_df, 5).isEmpty()
    assert find_nearest_neighbors(corpus_df, empty_df, 5).isEmpty()


def test_embedding_neighbors_query_meets_recall_target(spark, sample_dir):
    table = pq.read_table(sample_dir / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    rows = queries.embedding_neighbors(spark, str(sample_dir)).collect()
    assert recall(rows, vectors, [key for key in vectors if key % 20 == 0], 20) >= 0.9
