"""Rollup aggregations over the network hierarchy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, get, grouping_id, lit


def roll_up(
    df: DataFrame,
    group_cols: Sequence[str],
    levels: Mapping[str, str],
    *measures: Column,
) -> DataFrame:
    """Aggregate by `group_cols` for the whole network and for each hierarchy level.

    `levels` maps each level's `scope` to the grouping column it adds, from coarsest to finest. The `scope`
    column distinguishes a null in a rolled-up column from a null in the data.
    """
    level_cols = list(levels.values())
    scopes = ["network", *levels]
    grouping_sets = [[*group_cols, *level_cols[:depth]] for depth in range(len(scopes))]
    scope = get(lit(scopes), len(level_cols) - bit_count(grouping_id()))
    return df.groupingSets(grouping_sets, *group_cols, *level_cols).agg(
        scope.alias("scope"), *measures
    )
