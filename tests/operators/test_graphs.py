import heapq
import random

import pytest

from tallyhouse.operators import graphs, joins
from tallyhouse.operators.graphs import connected_components, page_rank, shortest_paths
from tallyhouse.workspace import checkpoint
from tests.support import assert_rows_equal, exact_page_rank

EDGES_SCHEMA = "source bigint, target bigint"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, settings, monkeypatch):
    if request.param == "shuffled":
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEYS", 3)
        monkeypatch.setattr(graphs, "_EDGES_PER_SALT", 2)


@pytest.fixture(
    params=[joins.BROADCAST_LIMIT_BYTES, 0], ids=["fits once", "never fits"]
)
def broadcasts_in_steps(request, monkeypatch):
    """Record whether the executed plan at each iteration checkpoint contains a broadcast."""
    broadcast_flags = []

    def checkpoint_spy(state_df):
        checkpointed_df = checkpoint(state_df)
        broadcast_flags.append(
            "BroadcastExchange"
            in state_df._jdf.queryExecution().executedPlan().toString()
        )
        return checkpointed_df

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", request.param)
    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    return broadcast_flags


def test_shortest_paths_match_dijkstra(frame, either_join):
    rng = random.Random(2)
    edges = [
        (rng.randrange(30), rng.randrange(30), rng.randint(1, 3)) for _ in range(70)
    ]
    long_path_edges = [
        (0, 100, 1),
        *((n, n + 1, 1) for n in range(100, 114)),
        (0, 114, 16),
        (0, 105, 6),
    ]
    edges += [*long_path_edges, (200, 0, 1)]

    expected, queue = {}, [(0, 0, 0)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if expected.setdefault(node, (node, distance, hops)) == (node, distance, hops):
            for _, target, weight in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (distance + weight, hops + 1, target))

    assert_rows_equal(
        shortest_paths(frame(f"{EDGES_SCHEMA}, length int", edges), 0),
        expected.values(),
    )


def test_page_rank_is_within_tolerance_of_exact_solution(frame, either_join):
    rng, node_count = random.Random(3), 40
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    ]
    edges += [(n, n + 1) for n in range(node_count - 3)] + [(38, 39), (39, 38), (5, 38)]

    scores = dict(page_rank(frame(EDGES_SCHEMA, edges)).collect())

    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_iterations_do_not_broadcast_edges_or_scores(
    spark, broadcasts_in_steps
):
    edges_df = spark.range(90_000).selectExpr(
        "id % 300 AS source", "300 + id DIV 300 AS target"
    )
    expected = [
        (node, (1 if node < 300 else 1.85) / (300 * 2.85)) for node in range(600)
    ]
    assert_rows_equal(page_rank(edges_df), expected)
    assert broadcasts_in_steps == [False]


def test_shortest_path_iterations_do_not_broadcast_edges(spark, broadcasts_in_steps):
    edges_df = spark.range(90_000).selectExpr(
        "id % 300 AS source", "id DIV 300 AS target", "2 length"
    )
    assert_rows_equal(
        shortest_paths(edges_df, 0),
        [(0, 0, 0), *((node, 2, 1) for node in range(1, 300))],
    )
    assert broadcasts_in_steps == [False]


def test_connected_components_handles_long_chains_and_isolated_nodes(
    frame, either_join
):
    chain = random.Random(4).sample(range(-50, 250), 300)
    edges = [*zip(chain, chain[1:]), (900, 900), (901, None), (None, 902), (None, None)]
    edges += [(2**63 - 1, 2**63 - 2), (2**63 - 2, 2**63 - 1)]
    expected = [(node, -50) for node in chain] + [
        (node, node) for node in (900, 901, 902, 2**63 - 2)
    ]
    assert_rows_equal(
        connected_components(frame(EDGES_SCHEMA, edges)),
        [*expected, (2**63 - 1, 2**63 - 2)],
    )
