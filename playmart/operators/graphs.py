"""Graph algorithms built on joins and aggregations, checkpointed to shared scratch storage.

No step collects all of a node's neighbours in one place, so high-degree nodes are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, count_if, expr, lit

from playmart.operators.grouping import with_group_aggregates
from playmart.operators.joins import null_safe_join, hint_shuffle_join
from playmart.operators.ordering import with_global_row_index
from playmart.operators.rows import union_all
from playmart.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Random walk steps planned as a single job. The edges are shuffled only once per job.
_STEPS_PER_JOB = 5

# One in this many nodes is inactive in each pass, so neighbours cannot swap labels forever.
_INACTIVE_NODE_MODULUS = 5

# Stop early after this many passes without improvement. Nodes are updated simultaneously, so
# modularity can drop temporarily.
_PATIENCE = 2

# Approximate number of edges per adjacency list row.
_EDGES_PER_ROW = 1024


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge within the allowed passes."""


def build_edges_by_tag(
    df: DataFrame, node_col: str, tag_cols: Sequence[str]
) -> DataFrame:
    """Build an edge from each node (``a``) to the minimum node with the same tag (``b``)."""
    return with_group_aggregates(df, tag_cols, F.min(node_col).alias("b")).selectExpr(
        f"{node_col} AS a", "b"
    )


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (minimum reachable node) and component ``size``.

    Alternates large-star and small-star steps until every component is a star centred on its
    minimum node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
    count never grows, and a path converges in a number of passes logarithmic in its length.
    """
    checkpoint = IterationCheckpoint("components")
    moved_count = count_if("moved")
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges, metrics = checkpoint.save(
        edges.distinct().withColumn("moved", lit(True)), moved=moved_count
    )
    while metrics["moved"]:
        edges, metrics = checkpoint.save(
            _small_star(_large_star(edges)), moved=moved_count
        )
    members = nodes.join(edges, expr("node = high"), "left").selectExpr(
        "node", "coalesce(low, node) AS component"
    )
    sizes = edges.groupBy(col("low").alias("component")).agg(
        expr("count(*) + 1 AS size")
    )
    return null_safe_join(members, sizes, ["component"], "left").fillna(1, "size")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``source``, ``target``, ``weight`` edges.

    Scores start uniform, and any mass that does not follow an edge in an iteration teleports
    uniformly. The result is therefore a weighted sum of the states of a single random walk after
    0, 1, 2, ... steps from a uniform start. This avoids a global sum between steps; the weights are
    computed afterwards from each step's total mass.
    """
    out_edges = with_group_aggregates(edges, ["source"], F.sum("weight").alias("total"))
    transitions = materialize(
        out_edges.selectExpr(
            "source AS node", "target", f"{damping}D * weight / total AS share"
        ),
        "rank-links",
    )
    batches = [nodes.selectExpr("0 AS step", "node", "1D AS mass")]
    for start_step in range(0, iterations, _STEPS_PER_JOB):
        walk = batches[-1].filter(f"step = {start_step}")
        step_dfs = []
        for step in range(
            start_step + 1, min(start_step + _STEPS_PER_JOB, iterations) + 1
        ):
            walk = (
                null_safe_join(transitions, walk, ["node"])
                .groupBy(col("target").alias("node"))
                .agg(expr("sum(mass * share) AS mass"))
            )
            step_dfs.append(walk.selectExpr(f"{step} AS step", "node", "mass"))
        batches.append(materialize(union_all(step_dfs), "rank-walk"))
    all_steps = union_all(batches)
    totals = dict(all_steps.groupBy("step").sum("mass").collect())
    weights = lit(
        _compute_teleport_weights(
            [totals.get(step, 0.0) for step in range(iterations + 1)]
        )
    )
    return all_steps.groupBy("node").agg(
        F.sum(col("mass") * weights[col("step")]).alias("score")
    )


def communities(nodes: DataFrame, edges: DataFrame, max_passes: int = 500) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community`` label. Edges must be symmetric.

    Uses modularity-based label propagation (Barber and Clark, 2009): each node starts in its own
    community and repeatedly moves to the neighbouring one with the highest modularity gain. Stops
    when labels converge or modularity stops improving, and returns the labels with the highest
    modularity. Raises ``ConvergenceError`` if this takes more than ``max_passes``. ``inside`` is
    the node's intra-community edge weight.

    Passes use order-preserving integer node IDs, which are cheap to shuffle. They avoid broadcast
    joins, which would send every label through the driver on each pass.
    """
    degrees = edges.groupBy(col("source").alias("name")).agg(
        F.sum("weight").alias("degree")
    )
    indexed_nodes = with_global_row_index(degrees, ["name"], "node")
    indexed_nodes, graph_metrics = materialize_with_metrics(
        indexed_nodes, "nodes", volume=expr("coalesce(sum(degree), 1)")
    )
    adjacency = materialize(
        _build_adjacency_lists(edges, indexed_nodes), "community-links"
    )
    labels = indexed_nodes.selectExpr(
        "*", "node AS community", "node AS kept", "0 AS kept_inside"
    )
    checkpoint = IterationCheckpoint("communities")
    best_modularity = float("-inf")
    stalled_passes = 0
    for iteration in range(max_passes):
        next_labels = _reassign_communities(
            adjacency, labels, graph_metrics["volume"], iteration
        )
        modularity = expr("double(coalesce(sum(modularity), 0))")
        labels, metrics = checkpoint.save(
            next_labels, restless=count_if("restless"), modularity=modularity
        )
        stalled_passes += 1
        if metrics["modularity"] > best_modularity:
            labels = labels.withColumns(
                {"kept": col("current"), "kept_inside": col("inside")}
            )
            best_modularity = metrics["modularity"]
            stalled_passes = 0
        if stalled_passes >= _PATIENCE or not metrics["restless"]:
            label_names = hint_shuffle_join(
                indexed_nodes.selectExpr("node AS kept", "name AS label")
            )
            assignments = null_safe_join(labels, label_names, ["kept"]).selectExpr(
                "name AS node", "degree", "label", "kept_inside"
            )
            return nodes.join(
                hint_shuffle_join(assignments), "node", "left"
            ).selectExpr(
                "node",
                "coalesce(degree, 0) AS degree",
                "coalesce(label, node) AS community",
                "coalesce(kept_inside, 0) AS inside",
            )
    raise ConvergenceError(f"modularity was still rising after {max_passes} passes")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    parents = (
        edges.groupBy("high").agg(F.min("low").alias("parent")).toDF("low", "parent")
    )
    return null_safe_join(edges, parents, ["low"], "left").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its minimum lower neighbour."""
    return (
        with_group_aggregates(edges, ["high"], F.min("low").alias("parent"))
        .selectExpr(
            "if(low = parent, high, low) AS high",
            "parent AS low",
            "moved OR low != parent AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def _compute_teleport_weights(step_totals: Sequence[float]) -> list[float]:
    """Return, for each step, the per-node score that teleported that many iterations ago."""
    node_count = step_totals[0] or 1.0
    weights = [1 / node_count]
    for _ in step_totals[1:]:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, step_totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / node_count)
    return weights


def _build_adjacency_lists(edges: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    """Group edges by ``target`` ID into chunked ``node``, ``degree`` and ``weight`` arrays."""
    targets = indexed_nodes.selectExpr("name AS target", "node AS number")
    sources = indexed_nodes.selectExpr("name AS source", "node", "degree")
    chunk_counts = edges.groupBy("target").agg(
        ceil(count("*") / _EDGES_PER_ROW).alias("rows")
    )
    targets = null_safe_join(targets, hint_shuffle_join(chunk_counts), ["target"])
    in_edges = null_safe_join(edges, hint_shuffle_join(targets), ["target"])
    return (
        null_safe_join(in_edges, hint_shuffle_join(sources), ["source"])
        .groupBy("number", expr("pmod(xxhash64(node), rows)"))
        .agg(expr("collect_list(struct(node, degree, weight)) AS links"))
        .selectExpr("number AS target", "links.node", "links.degree", "links.weight")
    )


def _reassign_communities(
    adjacency: DataFrame, labels: DataFrame, volume: int, iteration: int
) -> DataFrame:
    """Compute each node's next ``community`` and ``modularity`` term under the ``current`` labels.

    The term is scaled by the volume squared so that it is an integer and sums exactly.
    """
    sizes = labels.groupBy("community").agg(F.sum("degree").alias("size"))
    labels_with_size = null_safe_join(labels, hint_shuffle_join(sizes), ["community"])
    targets = hint_shuffle_join(
        labels_with_size.selectExpr("node AS target", "community", "size")
    )
    candidates = (
        null_safe_join(adjacency, targets, ["target"])
        .selectExpr(
            "inline(arrays_zip(node, degree, weight))",
            "community",
            "size",
            "false AS own",
        )
        .union(
            labels_with_size.selectExpr(
                "node", "degree", "0", "community", "size", "true"
            )
        )
        .groupBy("node", "degree", "community", "size")
        .agg(F.sum("weight").alias("weight"), bool_or("own").alias("own"))
    )
    gain = f"weight - degree / {volume} * (size - if(own, degree, 0))"
    modularity_term = (
        f"weight::decimal(18) * {volume} - degree::decimal(18) * size::decimal(18)"
    )
    is_inactive = f"pmod(xxhash64(name, {iteration}), {_INACTIVE_NODE_MODULUS}) = 0"
    state_columns = (
        "node",
        "name",
        "degree",
        "community AS current",
        "kept",
        "kept_inside",
    )
    return (
        candidates.groupBy("node")
        .agg(
            expr(f"max(struct({gain}, own, community)).community AS best"),
            expr(f"sum(if(own, {modularity_term}, 0)) AS modularity"),
            expr("sum(if(own, weight, 0)) AS inside"),
        )
        .join(hint_shuffle_join(labels.selectExpr(*state_columns)), "node")
        .selectExpr(
            "*",
            f"if({is_inactive}, current, best) AS community",
            "best != current AS restless",
        )
    )
