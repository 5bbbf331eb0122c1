"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Given a global ordering of shingles, the *prefix* of a set of size `n` is its first
`n - ceil(t * n) + 1` shingles. Two sets with similarity of at least `t` must have overlapping
prefixes. This holds for any ordering, so a candidate pair is verified only if its prefixes overlap
under each of several orderings (Rong et al., 2013). Every ordering starts with the shingles unique
to one set. The first continues by ascending frequency and determines how sets are partitioned; the
others continue by seeded hashes.

Identical sets are deduplicated before the join. To limit shuffle volume, sets are replicated per
*hub*, a representative set for many prefix shingles, rather than per prefix shingle. Large hubs are
split into tiles of bounded size, and candidate pairs are verified within their tile without being
shuffled. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from farelane.llm.batches import lengths_to_offsets, splitmix64
from farelane.llm.shingles import find_shared_shingles
from farelane.operators.graphs import connected_components
from farelane.operators.lookups import join_lookup
from farelane.workspace import materialize, get_task_count

# Fixed per-set overhead added to the shingle count when sizing blocks. Limits the number of tiny sets per block.
_SET_WEIGHT = 200

_PAIR_SCHEMA = pa.schema(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `words`-word shingles have a Jaccard similarity of at least `percent`%.

    `orders` is the number of prefix filters, and each tile holds two blocks of about `block_shingles`
    shingles. Both are tuning parameters and do not affect the result.

    Null or blank texts have an empty set and never match. A text with fewer than `words` words forms a
    single shingle. Each row counts as a document regardless of `doc_id`, so duplicate rows match each
    other. Null ids are ignored when picking the smallest id. Other columns are ignored, and empty input
    produces empty output.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3
    block_shingles: int = 300_000

    def __post_init__(self) -> None:
        if (
            min(self.words, self.orders, self.block_shingles) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "The sizes must be positive, and the percentage from 1 to 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

        `component_id` is the smallest id in the document's connected component. `n_links` is the number
        of other documents it matches directly, including exact duplicates.
        """
        shingles_df = find_shared_shingles(docs, self.words)
        sets = _deduplicate_sets(shingles_df)
        tiles = self._tiles(shingles_df, sets)
        edges = materialize(
            tiles.applyInArrow(
                lambda tile: self._summary(tile), "a bigint, b bigint, links bigint"
            )
        )
        components = connected_components(edges.select("a", "b")).toDF(
            "set_id", "component"
        )
        degrees = edges.groupBy(col("a").alias("set_id")).agg(
            F.sum("links").alias("links")
        )
        labels = materialize(
            sets.join(components, "set_id")
            .groupBy("component")
            .agg(F.min("first_id").alias("name"))
        )
        assignments = sets.join(
            components.join(labels, "component").join(degrees, "set_id"),
            "set_id",
            "left",
        ).select(
            "digest",
            coalesce("name", "first_id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        documents = shingles_df.where(col("n_shingles").isNotNull())
        return documents.join(
            materialize(assignments.where("n_links > 0")), "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each matching pair of distinct sets as their smallest ids (`doc_a`, `doc_b`) and `similarity`.

        The output is quadratic in the size of a near-duplicate cluster; `groups` avoids listing the pairs.
        """
        shingles_df = find_shared_shingles(docs, self.words)
        tiles = self._tiles(shingles_df, _deduplicate_sets(shingles_df))
        pairs_df = tiles.applyInArrow(
            lambda tile: self._listing(tile),
            "doc_a bigint, doc_b bigint, similarity double",
        )
        sorted_ids = array_sort(array("doc_a", "doc_b"))
        return pairs_df.withColumns({"doc_a": sorted_ids[0], "doc_b": sorted_ids[1]})

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, preserving all columns.

        Rows that share an id (including null) are kept, once per distinct text, if any of them is the
        representative of a group.
        """
        is_representative = F.max(col("doc_id").eqNullSafe(col("component_id"))).alias(
            "leads"
        )
        id_stats = (
            self.groups(docs)
            .groupBy("doc_id")
            .agg(is_representative, count("*").alias("rows"))
        )
        duplicate_ids = materialize(id_stats.where(~col("leads") | (col("rows") > 1)))
        repeated_id_docs = join_lookup(
            docs, duplicate_ids.where("leads").select("doc_id"), ["doc_id"], "left_semi"
        )
        unique_id_docs = join_lookup(
            docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
        )
        return unique_id_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))

    def _tiles(self, shingles_df: DataFrame, sets: DataFrame) -> GroupedData:
        """Group sets into tiles of bounded size.

        Every pair whose prefixes overlap under the first ordering appears in `low` x `high` of some tile.
        """
        ordered_sets = materialize(self._rarest_first(shingles_df, sets))
        weights = ordered_sets.select(
            "set_id", (size("shingles") + _SET_WEIGHT).alias("weight")
        )
        hubs = materialize(_assign_hubs(ordered_sets).join(weights, "set_id"))
        by_hub = hubs.select(explode("hubs").alias("hub"), "weight").groupBy("hub")
        blocks = by_hub.agg(
            count("*").alias("sets"),
            ceil(F.sum("weight") / self.block_shingles).alias("blocks"),
        )
        blocks = materialize(
            blocks.where("sets > 1").select(
                "hub", least("sets", "blocks").alias("blocks")
            )
        )
        return (
            ordered_sets.join(hubs, "set_id")
            .withColumn("hub", explode("hubs"))
            .join(blocks, "hub")
            .withColumn("block", pmod(xxhash64("set_id"), "blocks"))
            .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .withColumn("earlier_hubs", F.filter("hubs", lambda hub: hub < col("hub")))
            .drop("hubs", "weight", "blocks", "other")
            .repartition(get_task_count(shingles_df.sparkSession), "hub", "low", "high")
            .groupBy("hub", "low", "high")
        )

    def _rarest_first(self, shingles_df: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the sets with enough shared `shingles` to match, sorting those by ascending frequency.

        `prefix` is the number of shared shingles in the set's prefix, where they follow its unique shingles.
        """
        min_overlap = floor((col("size") * self.percent + 99) / 100)
        candidates = sets.where(col("shared_at_most") >= min_overlap)
        set_shingles = shingles_df.where(size("shingles") > 0).select(
            "digest", "shingles"
        )
        set_shingles = set_shingles.join(candidates, "digest").select(
            "set_id", explode("shingles").alias("shingle")
        )
        frequencies = materialize(
            set_shingles.groupBy("shingle").count().where("count > 1")
        )
        sorted_shingles = sort_array(collect_set(struct("count", "shingle")))[
            "shingle"
        ].alias("shingles")
        return (
            set_shingles.join(frequencies, "shingle")
            .groupBy("set_id")
            .agg(sorted_shingles)
            .join(candidates.select("set_id", "first_id", "copies", "size"), "set_id")
            .withColumn("prefix", (size("shingles") - min_overlap + 1).cast("int"))
            .where("prefix > 0")
        )

    def _links(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched row of the tile's low block with its high-block matches and their similarities."""
        shingles = tile["shingles"].combine_chunks()
        codes, hashes = pd.factorize(shingles.flatten().to_numpy())
        num_shared = shingles.value_lengths().to_numpy().astype(np.int64)
        sizes = tile["size"].to_numpy()
        sets = np.split(codes, np.cumsum(num_shared)[:-1])
        membership = np.zeros(len(hashes), np.int32)

        def meets_threshold(
            row: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[row] + sizes[candidates] - overlap
            )

        for row, candidates in self._candidates(tile, sets, hashes.view(np.uint64)):
            candidates = candidates[
                meets_threshold(
                    row, candidates, np.minimum(num_shared[row], num_shared[candidates])
                )
            ]
            if len(candidates):
                membership[sets[row]] = 1
                hits = membership[
                    np.concatenate(
                        [sets[candidate] for candidate in candidates.tolist()]
                    )
                ]
                membership[sets[row]] = 0
                overlap = np.add.reduceat(
                    hits, lengths_to_offsets(num_shared[candidates])[:-1]
                )
                if (is_match := meets_threshold(row, candidates, overlap)).any():
                    yield row, candidates[is_match], (
                        overlap / (sizes[row] + sizes[candidates] - overlap)
                    )[is_match]

    def _candidates(
        self, tile: pa.Table, sets: list[np.ndarray], hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the candidate pairs that pass every prefix filter, skipping those covered by an earlier hub."""
        block = tile["block"].to_numpy()
        prefix_lengths = tile["prefix"].to_pylist()
        low, high = (
            np.flatnonzero(block == tile[side][0].as_py()).tolist()
            for side in ("low", "high")
        )
        masks = [
            ~seen
            for seen in _token_overlap_bitmasks(
                tile["earlier_hubs"].to_pylist(), low, high
            )
        ]
        for order in range(self.orders):
            if order:
                hashes = splitmix64(hashes)
                sets = [codes[np.argsort(hashes[codes])] for codes in sets]
            prefixes = [
                codes[:length].tolist()
                for codes, length in zip(sets, prefix_lengths, strict=True)
            ]
            masks = [
                mask & overlap
                for mask, overlap in zip(
                    masks, _token_overlap_bitmasks(prefixes, low, high), strict=True
                )
            ]
        for row, mask in zip(low, masks, strict=True):
            mask_bytes = np.frombuffer(
                mask.to_bytes(len(sets) // 8 + 1, "little"), np.uint8
            )
            candidates = np.flatnonzero(np.unpackbits(mask_bytes, bitorder="little"))
            yield row, candidates[
                (candidates > row) | (block[candidates] != block[row])
            ]

    def _summary(self, tile: pa.Table) -> pa.Table:
        """Return one row per matched set `a`, with its component root `b` and match count `links` in this tile."""
        set_id = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        root = np.arange(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for row, matches, _ in self._links(tile):
            degrees[row] += copies[matches].sum()
            degrees[matches] += copies[row]
            should_merge = np.zeros(len(tile), bool)
            should_merge[root[matches]] = True
            root[should_merge[root]] = root[row]
        return pa.table({"a": set_id, "b": set_id[root], "links": degrees}).filter(
            degrees > 0
        )

    def _listing(self, tile: pa.Table) -> pa.Table:
        ids = tile["first_id"].combine_chunks()
        batches = [
            pa.record_batch(
                [pa.repeat(ids[row], len(matches)), ids.take(matches), similarity],
                schema=_PAIR_SCHEMA,
            )
            for row, matches, similarity in self._links(tile)
        ]
        return pa.Table.from_batches(batches, _PAIR_SCHEMA)


def _deduplicate_sets(shingles_df: DataFrame) -> DataFrame:
    """Materialize each distinct non-empty set with a compact `set_id`, its `size`, document count and smallest id."""
    by_digest = shingles_df.where(col("digest").isNotNull()).groupBy("digest")
    return materialize(
        by_digest.agg(
            F.min("doc_id").alias("first_id"),
            count("n_shingles").alias("copies"),
            F.max("n_shingles").alias("size"),
            F.sum(size("shingles")).alias("shared_at_most"),
        ).withColumn("set_id", monotonically_increasing_id())
    )


def _assign_hubs(ordered_sets: DataFrame) -> DataFrame:
    """Assign `hubs` to each set so that sets with overlapping prefixes share at least one hub.

    A shingle's holder is the smallest `set_id` with that shingle in its prefix. Its hub is the smallest
    holder among that set's own prefix shingles. This second hop concentrates a near-duplicate cluster
    on a few hubs.
    """
    prefixes = ordered_sets.select(
        "set_id", explode(F.slice("shingles", 1, "prefix")).alias("shingle")
    )
    holders = materialize(
        prefixes.groupBy("shingle").agg(F.min("set_id").alias("holder"))
    )
    set_to_holder = materialize(
        prefixes.join(holders, "shingle").select("set_id", "holder").distinct()
    )
    holder_to_hub = materialize(
        set_to_holder.groupBy("set_id").agg(F.min("holder")).toDF("holder", "hub")
    )
    return (
        set_to_holder.join(holder_to_hub, "holder")
        .groupBy("set_id")
        .agg(collect_set("hub").alias("hubs"))
    )


def _token_overlap_bitmasks(
    tokens: Sequence[list[int]], probe_rows: list[int], build_rows: list[int]
) -> list[int]:
    """Return, for each of `probe_rows`, a bitmask of the `build_rows` that share a token with it."""
    inverted_index: defaultdict[int, int] = defaultdict(int)
    for row in build_rows:
        bit = 1 << row
        for token in tokens[row]:
            inverted_index[token] |= bit
    return [
        reduce(or_, map(inverted_index.__getitem__, tokens[row]), 0)
        for row in probe_rows
    ]
