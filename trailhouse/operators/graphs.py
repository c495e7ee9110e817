"""Connected components and PageRank over an edge table with ``source`` and ``target``."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.operators.joins import salted_left_join
from trailhouse.session import cut_lineage

DAMPING = 0.85
STEPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's smallest node, ``root``. Roots get no row.

    This is the large-star, small-star method of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shorten geometrically and the edge count never grows.
    It uses sort-merge joins, so no iteration collects a row per node for a broadcast.
    """
    source, target = F.col("source"), F.col("target")
    links = edges.filter(source != target).select(
        F.greatest(source, target).alias("node"), F.least(source, target).alias("root")
    )
    links = cut_lineage(links.distinct())
    while not _is_star_forest(links):
        links = cut_lineage(_small_star(_large_star(links)))
    return links


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: a random walk's stationary probability.

    With probability ``damping`` the walk follows an edge, chosen by ``weight``. Otherwise, and
    always from a dangling node, it teleports to a random node. Since teleportation is uniform, the
    scores are proportional to the solution of ``score = 1 + damping * inflow``.

    Each step is a join and an aggregation, and the steps of a pass share one checkpoint. The next
    pass starts from the combination of those steps that minimises the residual (reduced rank
    extrapolation), as long as that beats the guaranteed convergence rate of plain iteration. The
    L1 error of the result is below ``tolerance``.
    """
    outflows = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    # A self-loop with a null share carries each node's earlier scores through the steps of a pass.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    weighted_edges = salted_left_join(edges, outflows, ["source"], "target").select(
        *self_loops.columns, damped_weight
    )
    transitions = cut_lineage(
        weighted_edges.unionByName(self_loops, allowMissingColumns=True)
    )

    score_cols = [f"score_{step}" for step in range(STEPS_PER_PASS + 1)]
    residuals = [
        F.col(curr) - F.col(prev) for prev, curr in zip(score_cols, score_cols[1:])
    ]
    scores = nodes.select("node", F.lit(1.0).alias(score_cols[0]))
    extrapolate = True
    delta_bound = np.inf
    while True:
        steps = cut_lineage(
            reduce(partial(_add_page_rank_step, transitions), score_cols[1:], scores)
        )
        total, delta = steps.agg(
            F.sum(score_cols[-1]), F.sum(F.abs(residuals[-1]))
        ).first()
        if not total or delta * damping / (1 - damping) <= tolerance * total / 2:
            return steps.select(
                "node", (F.col(score_cols[-1]) / F.lit(total)).alias("score")
            )
        extrapolate = extrapolate and delta <= delta_bound
        delta_bound = delta * damping**STEPS_PER_PASS
        start = (
            F.col(score_cols[0]) + _extrapolate_scores(steps, residuals)
            if extrapolate
            else F.col(score_cols[-1])
        )
        scores = steps.select("node", start.alias(score_cols[0]))


def _add_page_rank_step(
    transitions: DataFrame, scores: DataFrame, name: str
) -> DataFrame:
    """Run one PageRank step from the last column of ``scores`` and append it as ``name``."""
    score_cols = scores.columns[1:]
    previous_scores = [
        F.max(F.when(F.isnull("share"), F.col(col))).alias(col) for col in score_cols
    ]
    inflow = F.zeroifnull(F.sum(F.col("share") * F.col(score_cols[-1])))
    contributions = transitions.join(
        scores.withColumnRenamed("node", "source").hint("merge"), "source"
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        *previous_scores, (1 + inflow).alias(name)
    )


def _extrapolate_scores(steps: DataFrame, residuals: list[Column]) -> Column:
    """Return the least-squares correction to the initial scores, a weighted sum of residuals."""
    diffs = [prev - curr for prev, curr in zip(residuals, residuals[1:])]
    dot_products = [F.sum(a * b) for a in diffs for b in (*diffs, residuals[0])]
    normal_equations = np.reshape(steps.agg(*dot_products).first(), (len(diffs), -1))
    weights, *_ = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-14
    )
    return sum(
        weight * residual for weight, residual in zip(weights.tolist(), residuals)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node at the smallest neighbour of its smaller neighbour."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = salted_left_join(links, min_neighbours, ["root"], "node", merge=True)
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and all its smaller neighbours at the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    member = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = links.join(min_neighbours.hint("merge"), "node")
    return joined.select(member.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has one link, and no node with a link is another's root."""
    endpoints = links.select("node", F.lit(True).alias("is_node")).union(
        links.select("root", F.lit(False))
    )
    violation_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_node") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
