"""Graph algorithms implemented as iterative joins. Edges have ``source`` and ``target`` columns.

Each algorithm runs to convergence with no iteration limit and periodically writes its state to
shared storage, so losing an executor costs at most a few iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.joins import (
    fits_broadcast,
    join_skewed_keys,
    join_lookup,
    materialize_for_repeated_joins,
)
from tallyhouse.workspace import checkpoint, materialize, materialize_and_aggregate

_STEPS_PER_CHECKPOINT = 6
_BYTES_PER_NODE = 24
_EDGES_PER_SALT = 100_000


def shortest_paths(edges: DataFrame, start: str | int) -> DataFrame:
    """Return ``node``, ``length`` and ``hops`` for the shortest path to each reachable node.

    Edges are directed and have a positive ``length``. Ties are broken by the fewest hops. Uses
    Bellman-Ford: each iteration extends the paths that improved in the previous one.
    """
    shortest_edges = edges.groupBy("source", "target").agg(
        F.min("length").alias("step")
    )
    shortest_edges = materialize_for_repeated_joins(shortest_edges, ["source"])
    length = col("length")
    hops = col("hops")
    improved = col("improved")

    def build_path(node: Column, length: Column, hops: Column, is_new: bool) -> Column:
        return struct(
            node.alias("node"),
            length.cast("bigint").alias("length"),
            hops.alias("hops"),
            lit(is_new).alias("improved"),
        )

    current = build_path(col("node"), length, hops, False)
    extended = build_path(col("target"), length + col("step"), hops + 1, True)
    join_condition = improved & (col("node") == col("source"))
    # False sorts first, so the current path wins a tie and is not extended again.
    best_path = F.min(struct(length, hops, improved)).alias("best")

    def relax_edges(paths: DataFrame) -> DataFrame:
        candidates = paths.join(shortest_edges, join_condition, "left")
        candidates = candidates.select(inline(array(current, extended))).filter(
            "node IS NOT NULL"
        )
        return candidates.groupBy("node").agg(best_path).select("node", "best.*")

    origin = lit(start).cast(edges.schema["source"].dataType)
    paths = edges.sparkSession.tvf.inline(
        array(build_path(origin, lit(0), lit(0), True))
    )
    return _iterate_until_converged(paths, relax_edges, as_long_as=improved).drop(
        "improved"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``. Duplicate edges add weight; scores sum to 1.

    A dangling node distributes its score evenly across all nodes. That only scales the solution,
    so the iterations drop this mass and the result is normalized at the end. Once no score changes
    by more than a fraction e of ``1 - damping``, each is within that fraction of its limit.
    Normalizing can double the error, so e is slightly under half the relative ``tolerance``.
    """
    weighted_edges = materialize(count_by(edges, "source", "target", name="weight"))
    # Salt the edges of high-degree nodes and replicate their scores for each salt value.
    out_degrees = weighted_edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"),
        ceil(count("*") / _EDGES_PER_SALT).alias("salts"),
    )
    transitions = join_lookup(
        weighted_edges, out_degrees, ["source"], weight="salts"
    ).select(
        "source",
        pmod(xxhash64("target"), "salts").alias("salt"),
        "target",
        (col("weight") / col("outgoing")).alias("share"),
    )
    # Zero-weight self-loops carry every node and its previous state into the next iteration.
    nodes = _extract_nodes(weighted_edges).toDF("source")
    self_loops = nodes.select("source", lit(0), "source", lit(0.0))
    links = materialize_for_repeated_joins(
        transitions.union(self_loops), ["source", "salt"]
    )

    score = col("score")
    is_self_loop = col("source") == col("target")
    new_score = (1 - damping + damping * F.sum(score * col("share"))).alias("score")
    old_score = F.max(when(is_self_loop, score)).alias("previous")
    salts = F.max(when(is_self_loop, col("salts"))).alias("salts")
    salt_values = explode(sequence(lit(0).cast("bigint"), col("salts") - 1))

    def propagate(scores: DataFrame) -> DataFrame:
        contribs = scores.withColumn("salt", salt_values).join(
            links, ["source", "salt"]
        )
        return contribs.groupBy(col("target").alias("source")).agg(
            new_score, old_score, salts
        )

    initial = nodes.withColumn("score", lit(1.0))
    initial = initial.join(out_degrees.hint("merge"), "source", "left").fillna(1)
    unconverged = F.abs(score - col("previous")) > (1 - damping) * tolerance / (
        2 + tolerance
    )
    scores = _iterate_until_converged(
        initial, propagate, as_long_as=unconverged
    ).withColumnRenamed("source", "node")
    return scores.select(
        "node", (score / scores.agg(F.sum(score)).scalar()).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, labelled by the component's smallest node ID.

    Node IDs are integers; an edge with one null endpoint only declares a node. The large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), turn
    each component into a star. They halve long paths and never increase the edge count.
    """
    oriented_edges = edges.select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    )
    distinct_edges, edge_count = materialize_and_aggregate(
        oriented_edges.distinct(), count("*")
    )
    broadcast_nodes = fits_broadcast(2 * edge_count * _BYTES_PER_NODE)
    current_edges = distinct_edges.filter(col("source") > col("target"))
    changed = True
    while changed:
        next_edges = _small_star(
            _large_star(current_edges, broadcast_nodes), broadcast_nodes
        )
        current_edges, changed = materialize_and_aggregate(next_edges, bool_or("moved"))
    labels = current_edges.select(
        col("source").alias("node"), col("target").alias("component")
    )
    labelled_nodes = _extract_nodes(distinct_edges).join(labels, "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def _large_star(edges: DataFrame, broadcast_nodes: bool) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor. Edges point to smaller IDs."""
    return _with_min_neighbor(edges, "target", broadcast_nodes).select(
        "source",
        coalesce("least", "target").alias("target"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, broadcast_nodes: bool) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source = col("source")
    target = col("target")
    min_neighbor = col("least")
    new_source = when(target == min_neighbor, source).otherwise(target)
    return (
        _with_min_neighbor(edges, "source", broadcast_nodes)
        .groupBy(new_source.alias("source"), min_neighbor.alias("target"))
        .agg(bool_or(col("moved") | (target != min_neighbor)).alias("moved"))
    )


def _with_min_neighbor(edges: DataFrame, end: str, broadcast_nodes: bool) -> DataFrame:
    """Add ``least``, the minimum smaller neighbor of endpoint ``end``, using a skew-safe join."""
    endpoints = edges.select(
        explode(create_map("source", "target", "target", lit(None)))
    )
    nodes = endpoints.groupBy(col("key").alias(end)).agg(
        F.min("value").alias("least"), count("*").alias("degree")
    )
    if broadcast_nodes:
        return edges.join(broadcast(nodes), end)
    return join_skewed_keys(edges, materialize(nodes), [end], "degree")


def _extract_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(explode(array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], as_long_as: Column
) -> DataFrame:
    """Apply ``step`` until no row matches ``as_long_as``, checked while writing each checkpoint."""
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = step(state)
        state, unconverged = materialize_and_aggregate(
            state, bool_or(as_long_as), checkpoint
        )
        if not unconverged:
            return state
