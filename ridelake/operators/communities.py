"""Community detection in a weighted graph by modularity optimization."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import alias_columns, aggregate_by
from ridelake.storage.scratch import materialize, release


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's ``community``, ``best_move`` and that move's modularity ``gain``, plus summary metrics."""

    nodes: DataFrame
    modularity: float
    best_gain: float
    best_node: int


def optimize_modularity(
    edges: DataFrame, initial_communities: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Move nodes between communities until no single move increases modularity by more than ``min_gain``.

    ``edges`` has ``source``, ``target`` and ``weight``, and is treated as undirected. ``initial_communities``
    maps each ``node`` to an integer ``community``. Returns the nodes that have edges, with their ``degree``,
    their ``community`` (labelled by its smallest node), and the overall ``modularity``.

    All nodes move at once, as in the parallel Louvain method. Simultaneous moves can cancel out, so a
    step is accepted only if it improves modularity enough; otherwise it is retried with half as many nodes.
    The best single move is always included, so the result is never worse than ``initial_communities``.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
    )
    adjacency = materialize(
        aggregate_by(symmetric_edges, "node", "neighbour", weight=F.sum("weight"))
    )
    total_degree = adjacency.select(F.sum("weight")).first()[0]
    members = aggregate_by(adjacency, "node", degree=F.sum("weight")).join(
        initial_communities, "node"
    )
    if total_degree is None:
        return members.withColumn("modularity", F.lit(0.0))

    members = materialize(members)
    current = _evaluate_assignment(adjacency, members, total_degree)
    move_fraction = 1.0
    attempts = count()
    while current.best_gain > min_gain:
        rand = F.pmod(F.xxhash64("node", F.lit(next(attempts))), 2**30) / 2**30
        should_move = (F.col("gain") > min_gain) & (
            (rand < move_fraction) | (F.col("node") == current.best_node)
        )
        community = (
            F.when(should_move, F.col("best_move"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        candidate = _evaluate_assignment(
            adjacency, current.nodes.select("node", "degree", community), total_degree
        )
        if candidate.modularity > current.modularity + min_gain / 2:
            release(current.nodes)
            current = candidate
        else:
            release(candidate.nodes)
            move_fraction /= 2
    release(adjacency, members)

    labels = aggregate_by(current.nodes, "community", smallest=F.min("node"))
    return current.nodes.join(labels, "community").select(
        "node",
        "degree",
        *alias_columns(
            community=F.col("smallest"), modularity=F.lit(current.modularity)
        ),
    )


def _evaluate_assignment(
    adjacency: DataFrame, members: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Compute modularity and each node's best move. Only its own or a neighbour's community can be optimal."""
    neighbours = members.selectExpr("node AS neighbour", "community AS other")
    own_community = members.selectExpr("node", "community AS other", "0L AS weight")
    weights = (
        adjacency.join(neighbours, "neighbour")
        .select("node", "other", "weight")
        .union(own_community)
    )
    volumes = aggregate_by(
        members, F.col("community").alias("other"), volume=F.sum("degree")
    )
    moves = (
        aggregate_by(weights, "node", "other", tie=F.sum("weight"))
        .join(members, "node")
        .join(volumes, "other")
    )

    # Observed minus expected edge weight from a node to the rest of a community, in units of modularity.
    moves = moves.selectExpr(
        "*",
        f"(tie - degree / {total_degree} * (volume - if(other = community, degree, 0))) / {total_degree} AS surplus",
    )
    current_surplus = F.expr("max(surplus) FILTER (WHERE other = community)")
    nodes = materialize(
        aggregate_by(
            moves,
            "node",
            "degree",
            "community",
            contribution=current_surplus - (F.col("degree") / total_degree) ** 2,
            best_move=F.max_by("other", F.struct("surplus", "other")),
            gain=2 * (F.max("surplus") - current_surplus),
        )
    )
    summary = nodes.select(
        F.sum("contribution"), F.max("gain"), F.max_by("node", F.struct("gain", "node"))
    )
    return _CommunityAssignment(nodes, *summary.first())
