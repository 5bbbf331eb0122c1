"""Connected components and PageRank over edge DataFrames.

Both algorithms are iterative and materialize every pass, so losing an executor costs at most one pass.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from farelane.operators.filters import filter_not_null
from farelane.workspace import materialize

EDGES_PER_BLOCK = 500_000

STEPS_PER_PASS = 8


def group_linked_members(
    links: DataFrame, member_col: str, via: str, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Group members that share a `via` value, directly or transitively.

    Returns the distinct links with `group_id`, the smallest member of their group. Both columns must be
    strings, and a null `via` creates no edge. Members are connected only to the smallest member of each
    `via` rather than pairwise, so the edge count never exceeds the link count.
    """
    links = materialize(
        filter_not_null(links, member_col).select(member_col, via).distinct()
    )
    non_null_links = filter_not_null(links, via)
    min_members = materialize(
        non_null_links.groupBy(via).agg(F.min(member_col).alias("b"))
    )
    edges = non_null_links.join(min_members, via).select(
        col(member_col).alias("a"), "b"
    )
    components = connected_components(edges, edges_per_block).toDF(
        member_col, "group_id"
    )
    return links.join(components, member_col, "left").withColumn(
        "group_id", coalesce("group_id", member_col)
    )


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with `component`, the smallest node in its connected component.

    Nodes that only have self-loops are omitted. Each pass contracts nodes into a leader chosen by hash and
    drops the resulting self-loops, so the graph shrinks geometrically regardless of its diameter
    (randomised contraction; Bögeholz et al., 2020).
    """
    contractions = []
    while True:
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            edges.where(col("a") != col("b")).select(*endpoints).distinct()
        )
        num_blocks = max(math.ceil(edges.count() / edges_per_block), 1)
        leaders = materialize(
            _choose_leaders(edges, num_blocks, seed=len(contractions))
        )
        if num_blocks == 1:
            break
        contractions.append(leaders)
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders), "b", leaders
        )
    for contraction in reversed(contractions):
        leaders = materialize(_replace_with_leaders(contraction, "leader", leaders))
    component_ids = materialize(
        leaders.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return leaders.join(component_ids, "leader").select("node", "component")


def _choose_leaders(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single block of edges."""

    def find_local_leaders(block_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([block_pdf["a"], block_pdf["b"]], ignore_index=True)
        hash_order = np.argsort(
            np.concatenate([block_pdf["hash_a"], block_pdf["hash_b"]])
        )
        nodes = pd.Index(endpoints.iloc[hash_order].unique())
        a, b = np.split(nodes.get_indexer(endpoints), 2)
        leader = np.arange(len(nodes))
        while (leader[a] != leader[b]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[a], leader[b]),
                np.minimum(leader[a], leader[b]),
            )
            while (leader != leader[leader]).any():
                leader = leader[leader]
        return pd.DataFrame({"node": nodes, "leader": nodes[leader]})

    salt = lit(seed)
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {"hash_a": xxhash64(salt, "a"), "hash_b": xxhash64(salt, "b")}
        )
        .groupBy(pmod(xxhash64("a", "b"), lit(num_blocks)).alias("block"))
        .applyInPandas(find_local_leaders, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(min_by("leader", xxhash64(salt, "leader")).alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    joined = df.join(
        leaders.select("node", "leader").toDF(column, "_next"), column, "left"
    )
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from edges with `source`, `target` and `weight`.

    Dangling nodes teleport uniformly, so the scores are proportional to the solution of
    `visits = 1 + damping * inflow(visits)`. This is iterated, with one join and one sum per step, until the
    L1 residual falls below `tolerance` times the total. Each pass starts from the combination of the previous
    pass's iterates that minimizes the residual (reduced rank extrapolation), while that speeds up convergence.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping factor must lie between 0 and 1")
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    )
    share = (damping * col("weight") / col("leaving")).alias("share")
    # A self-loop with a null share carries each node's earlier iterates through the join.
    self_loops = nodes.select("node", "node", lit(None))
    transitions = materialize(
        edges.join(out_weights, "source")
        .select("source", "target", share)
        .union(self_loops)
    )
    iterates = [col(f"visits_{step}") for step in range(STEPS_PER_PASS + 1)]
    deltas = [curr - prev for prev, curr in pairwise(iterates)]
    inner_product_expr = array(
        *(F.sum(left * right) for left in deltas for right in deltas)
    )

    state = nodes
    initial = lit(1.0)
    extrapolating = True
    prev_residual = math.inf
    while True:
        state = materialize(
            _run_power_iterations(
                state.select("node", initial.alias("visits_0")), transitions
            )
        )
        stats = state.agg(
            F.sum(iterates[-1]), F.sum(F.abs(deltas[-1])), inner_product_expr
        )
        total, residual, inner_products = stats.first()
        if total is None or residual < tolerance * total:
            return state.select("node", (iterates[-1] / lit(total)).alias("score"))
        # Plain iteration is guaranteed to shrink the residual by the damping factor per step, so fall back
        # to it if extrapolation does worse.
        extrapolating &= residual <= prev_residual * damping**STEPS_PER_PASS
        initial = (
            _extrapolate_iterates(iterates[1:], inner_products)
            if extrapolating
            else iterates[-1]
        )
        prev_residual = residual


def _run_power_iterations(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of iterations from `visits_0`, adding a `visits_<step>` column for each step."""
    for step in range(STEPS_PER_PASS):
        prev_iterates = (
            F.max(when(col("share").isNull(), col(name))).alias(name)
            for name in state.columns[1:]
        )
        inflow = coalesce(F.sum(col("share") * col(f"visits_{step}")), lit(0.0))
        contribs = state.withColumnRenamed("node", "source").join(transitions, "source")
        state = contribs.groupBy(col("target").alias("node")).agg(
            *prev_iterates, (1 + inflow).alias(f"visits_{step + 1}")
        )
    return state


def _extrapolate_iterates(
    iterates: list[Column], inner_products: list[float]
) -> Column:
    """Return the weighted mean of `iterates` that minimizes the residual, given their deltas' `inner_products`."""
    gram = np.reshape(inner_products, (len(iterates), -1))
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(gram.diagonal()), np.ones(len(iterates))
    )
    return sum(
        iterate * weight
        for iterate, weight in zip(
            iterates, (weights / weights.sum()).tolist(), strict=True
        )
    )
