"""Null-safe equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    try_element_at,
)

from farelane.functions.codes import unique_column_name

BROADCAST_LIMIT_SETTING = "spark.farelane.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20

# Number of 64-bit words per Bloom filter block. Each block is stored as one row.
_BLOCK_WORDS = 64


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of `df` is within `spark.farelane.broadcastLimitBytes`.

    Size is measured as uncompressed JSON. This triggers an action, so materialize an expensive `df` first.
    """
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return (df.agg(F.sum(octet_length(row_json))).first()[0] or 0) <= _broadcast_limit(
        df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared column names."""
    right_keys = {key: unique_column_name(left, f"right_{key}") for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join a large, skewed DataFrame to a materialized lookup with few rows per key, using null-safe equality.

    `on` lists shared column names, or maps columns of `df` to differently named columns of `lookup`,
    which are then also kept. The lookup is broadcast if it fits the broadcast limit. Otherwise this is a
    regular join that relies on adaptive query execution to split skewed partitions.
    """
    keys = list(on)
    if isinstance(on, Mapping):
        lookup = lookup.withColumns({key: col(on[key]) for key in keys})
    return join_null_safe(
        df, broadcast(lookup) if fits_broadcast(lookup) else lookup, keys, how
    )


def filter_by_hashes(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """Keep rows whose 64-bit `hash` is in the materialized `hashes` table. Intended for when few rows match.

    If `hashes` is too large to broadcast, a join shuffles and sorts every row. To avoid that, a Bloom filter of
    at most about half the broadcast limit drops most non-matching rows before the shuffle. A semi join then
    removes the false positives.
    """
    if (num_blocks := _broadcast_limit(df) // (2 * 8 * _BLOCK_WORDS)) > 0:
        block_index = pmod(shiftright("hash", 32), lit(num_blocks))
        word_index = pmod(shiftright("hash", 24), lit(_BLOCK_WORDS)).cast("int")
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in range(0, 24, 6)
            )
        )
        word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
        bloom_filter = (
            hashes.groupBy(block_index.alias("_block"), word_index.alias("word"))
            .agg(bit_or(bitmask).alias("bits"))
            .groupBy("_block")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("used"))
            .select(
                "_block",
                transform(word_indices, lambda i: try_element_at("used", i)).alias(
                    "_words"
                ),
            )
        )
        might_contain = (block_index == col("_block")) & (
            get("_words", word_index).bitwiseAND(bitmask) == bitmask
        )
        df = df.join(broadcast(bloom_filter), might_contain, "left_semi")
    return df.join(hashes, "hash", "left_semi")
