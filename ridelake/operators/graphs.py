"""Graph algorithms implemented as iterative joins and aggregations.

Edges have the columns ``source`` and ``target``. Messages to a node are always combined by an aggregate,
so high-degree nodes benefit from map-side aggregation. State is checkpointed to scratch space every few
iterations to truncate lineage and survive executor loss, and the previous checkpoint is released. Each
algorithm runs until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import alias_columns, aggregate_by, union_all
from ridelake.storage.scratch import advance_state, materialize, release

RANK_CHECKPOINT_INTERVAL = 12
PATH_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node``. Scores sum to 1.

    Edges have a ``weight`` and both endpoints must be in ``nodes``. Teleportation and the rank of dangling
    nodes pass through a virtual null node that redistributes them uniformly. Each iteration is then a single
    join and sum, with no global aggregate. The virtual node does not change the other nodes' relative scores.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping factor must be at least 0 and below 1")
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))
    edges = materialize(edges)
    transitions = advance_state(
        edges, _compute_transition_probabilities(nodes, edges, node_count, damping)
    )
    ranks = checkpoint = nodes.withColumn("share", F.lit(1 / node_count))
    error = 1.0
    while error > tolerance:
        for _ in range(RANK_CHECKPOINT_INTERVAL):
            ranks = aggregate_by(
                transitions.join(ranks, F.expr("source <=> node")),
                F.col("target").alias("node"),
                share=F.expr("sum(share * chance)"),
                previous=F.expr("max(share) FILTER (WHERE source <=> target)"),
            )
        ranks = checkpoint = advance_state(checkpoint, ranks)
        # The delta shrinks by at least the damping factor per iteration, which bounds the remaining error.
        error = ranks.selectExpr("sum(abs(share - previous))").first()[0] / (
            1 - max(damping, 0.5)
        )
    release(transitions)
    node_ranks = ranks.dropna(subset="node")
    return node_ranks.select(
        "node",
        (F.col("share") / node_ranks.select(F.sum("share")).scalar()).alias("score"),
    )


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to each reachable ``node``, breaking ties by fewest ``hops``.

    Edges have a positive integer ``cost``. Runs Bellman-Ford for all origins at once; a zero-cost
    self-loop on each node carries the best known path into the next iteration.
    """
    edges = materialize(edges)
    nodes = edges.select("target").union(origins.select("origin")).distinct()
    loops = nodes.selectExpr("target AS source", "target", "0L", "0")
    steps = advance_state(
        edges,
        edges.selectExpr(
            "source", "target", "cost AS step_cost", "1 AS step_hops"
        ).union(loops),
    )
    paths = checkpoint = origins.selectExpr(
        "origin", "origin AS node", "0L AS cost", "0 AS hops"
    )
    iterations = max_hops = 0
    # A path improved in iteration n has exactly n hops, so the absence of such a path means convergence.
    while max_hops == iterations:
        for _ in range(PATH_CHECKPOINT_INTERVAL):
            candidates = steps.join(paths, F.col("source") == F.col("node"))
            best_path = F.expr(
                "min(struct(cost + step_cost AS cost, hops + step_hops AS hops))"
            )
            paths = aggregate_by(
                candidates, "origin", F.col("target").alias("node"), best=best_path
            )
            paths = paths.select("origin", "node", "best.*")
        paths = checkpoint = advance_state(checkpoint, paths)
        iterations += PATH_CHECKPOINT_INTERVAL
        max_hops = paths.select(F.max("hops")).first()[0]
    release(steps)
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. An edge with a null endpoint only adds a node.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) flatten each component to a star. They halve long chains rather than traversing them,
    and never increase the number of edges.
    """
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    edges = materialize(oriented_edges.distinct()).dropna()
    star_edges = edges.filter("high > low")
    while not _is_star_forest(star_edges):
        star_edges = advance_state(star_edges, _small_star(_large_star(star_edges)))
    loops = edges.selectExpr("stack(2, high, high, low, low) AS (high, low)")
    return aggregate_by(
        star_edges.union(loops), F.col("high").alias("node"), component=F.min("low")
    )


def _compute_transition_probabilities(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute the random walk's transition probabilities as ``chance``, with null as the virtual node."""
    sources = nodes.selectExpr("node AS source")
    out_weights = aggregate_by(edges, "source", total=F.sum("weight"))
    edge_prob = damping * F.col("weight") / F.col("total")
    teleport_prob = F.when(F.isnull("total"), 1.0).otherwise(1 - damping)
    return union_all(
        [
            edges.join(out_weights, "source").select(
                "source", "target", edge_prob.alias("chance")
            ),
            sources.join(out_weights, "source", "left").select(
                "source", teleport_prob.alias("chance")
            ),
            # Zero-probability self-loops expose each node's previous rank for the convergence check.
            sources.selectExpr("source", "source AS target", "0d AS chance"),
            nodes.select(
                *alias_columns(target=F.col("node"), chance=F.lit(0.5 / node_count))
            ),
            # The virtual node retains half its rank to prevent oscillation on sparse graphs.
            nodes.sparkSession.range(0, 1, 1, 1).select(F.lit(0.5).alias("chance")),
        ]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by(
        edges, F.col("high").alias("node"), smallest=F.min("low")
    )
    joined = edges.join(min_neighbours, F.col("low") == F.col("node"), "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(aggregate_by(edges, "high", smallest=F.min("low")), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or a leaf with one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = aggregate_by(
        endpoints, "node", ends=F.count("*"), is_leaf=F.bool_or("is_high")
    )
    return degrees.filter("is_leaf AND ends > 1").isEmpty()
