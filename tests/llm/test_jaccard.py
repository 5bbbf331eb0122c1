"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm.jaccard import JaccardJoin
from farelane.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from farelane.llm.shingles import _map_slice, find_shared_shingles, shingle_sets
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.frames import assert_matches_sql, collect_multiset


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_similar_pairs(sets, percent=80):
    pairs = (
        ((i, j), len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return {
        pair: overlap / union
        for pair, overlap, union in pairs
        if overlap and 100 * overlap >= percent * union
    }


def expected_groups(texts, size=5, percent=80):
    sets = [shingles(text, size) for text in texts]
    component, degree = list(range(len(sets))), Counter()
    for pair in brute_force_similar_pairs(sets, percent):
        low, high = sorted(component[node] for node in pair)
        component = [low if label == high else label for label in component]
        degree.update(pair)
    return Counter(
        (n, len(shingle_set), component[n], degree[n])
        for n, shingle_set in enumerate(sets)
    )


def make_near_duplicates(seed, count):
    """Generate texts by editing up to two words of an earlier text, so similar pairs form long chains."""
    rng = random.Random(seed)
    texts = [prose(seed, 70)]
    for _ in range(count):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["the"], [f"new{rng.random()}"]]
            )
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def texts():
    passage = prose("passage", 55)
    overlapping = [f"{passage} {prose(n, n % 12)}" for n in range(60)]
    all_texts = [
        *make_near_duplicates(1, 120),
        *make_near_duplicates(2, 30),
        *overlapping,
        *[prose("copy")] * 70,
    ]
    all_texts += [None, "", " ", "a b", "A\tB"]
    random.Random(0).shuffle(all_texts)
    return all_texts


def test_normalises_only_ascii_letters_and_whitespace():
    variants = [
        "É a b c d e",
        " É\tA\nB\x0bC\x0cD\rE ",
        "é a b c d e",
        "É a b c d e",
        "a",
        "a a a a a a a",
        "",
    ]
    sets = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(variants), 5)]
    assert [len(shingle_set) for shingle_set in sets] == [2, 2, 2, 1, 1, 1, 0]
    assert sets[0] == sets[1] != sets[2] and sets[4] != sets[5]


@pytest.mark.parametrize("slice_rows", [2, 1_000])
def test_shingles_count_as_shared_only_across_distinct_sets(
    spark, texts, slice_rows, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(slice_rows))
    sets = [
        frozenset(hashes.tolist())
        for hashes in shingle_sets(pa.array([text or "" for text in texts]), 5)
    ]
    frequency = Counter(shingle for shingle_set in set(sets) for shingle in shingle_set)
    rows = find_shared_shingles(documents(spark, texts).repartition(5), 5).collect()
    shared = defaultdict(set)
    for row in rows:
        shared[row.digest].update(row.shingles)
    assert {
        row.doc_id: shared[row.digest] for row in rows if row.n_shingles is not None
    } == {
        doc_id: {shingle for shingle in shingle_set if frequency[shingle] > 1}
        for doc_id, shingle_set in enumerate(sets)
    }


def test_handles_arrow_batch_larger_than_slice_capacity(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "0")
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "concat(id, ' x', id % 69999) AS text"
    )
    assert sorted(
        collect_multiset(
            find_shared_shingles(docs, 1).selectExpr("explode(shingles)")
        ).values()
    ) == [2]


@pytest.mark.parametrize("buckets", [8, 1_000])
def test_shuffle_bytes_per_shingle_are_bounded_regardless_of_bucket_count(buckets):
    sets = list(np.random.default_rng(0).integers(-(2**63), 2**63, (1_000, 300)))
    batches = _map_slice(0, pa.array(range(len(sets))), sets, buckets, set())
    assert sum(batch.nbytes for batch in batches) < 11 * 300 * len(sets)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(block_shingles=5_000), JaccardJoin(words=2, percent=55, orders=1)],
    ids=["tiled", "loose"],
)
def test_groups_and_degrees_match_brute_force(spark, texts, join, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert collect_multiset(join.groups(documents(spark, texts))) == expected_groups(
        texts, join.words, join.percent
    )


def test_pairs_are_unique_and_threshold_is_inclusive(spark, texts):
    # Sets of 8 and 10 shingles have a similarity of exactly 0.8; sets of 79 and 100 fall just below it.
    sizes = [("x", 8), ("x", 10), ("y", 79), ("y", 100)]
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4)) for prefix, size in sizes
    ]
    distinct = list(
        {frozenset(shingles(text)): text for text in boundary_texts + texts}.values()
    )
    actual = collect_multiset(
        JaccardJoin(block_shingles=5_000).pairs(documents(spark, distinct * 2))
    )
    assert actual == {
        (*pair, similarity): 1
        for pair, similarity in brute_force_similar_pairs(
            [*map(shingles, distinct)]
        ).items()
    }
    assert [pair for pair in actual if pair[0] < 4] == [(0, 1, 0.8)]


def test_additional_orderings_prune_candidates():
    # Forty sets that have only their first shingle in common.
    sets = [np.append(0, np.arange(1, 50) + 49 * row) for row in range(40)]
    zeros = dict.fromkeys(("block", "low", "high"), [0] * 40)
    tile = pa.table(zeros | {"prefix": [11] * 40, "earlier_hubs": [[]] * 40})

    def count_candidates(orders):
        candidates = JaccardJoin(orders=orders)._candidates(
            tile, sets, np.arange(2_000, dtype=np.uint64)
        )
        return sum(len(others) for _, others in candidates)

    assert count_candidates(1) == 40 * 39 / 2 and count_candidates(3) < 40


def test_assigns_group_to_every_edge_case_row(odd):
    sizes = {doc_id: len(shingles(text)) for doc_id, text, *_ in make_edge_case_rows()}
    singletons = Counter((doc_id, size, doc_id, 0) for doc_id, size in sizes.items())
    assert collect_multiset(JaccardJoin().groups(odd)) == singletons + Counter(
        {(7, 56, 7, 1): 2}
    )


def test_deduplicate_keeps_one_document_per_group_and_preserves_columns(spark):
    extra_rows = [
        (11, prose("x") + " more"),
        (10, prose("x")),
        (12, prose("x").upper()),
        (13, ""),
        (14, None),
    ]
    deduped_df = JaccardJoin().deduplicate(
        with_conflicting_columns(documents(spark, make_edge_case_rows() + extra_rows))
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == dict.fromkeys(
        (row[:2] for row in [*make_edge_case_rows(), extra_rows[1], *extra_rows[3:]]), 1
    )
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_groups(empty):
    assert JaccardJoin().groups(empty).collect() == []


def test_sample_corpus_matches_sql(spark, corpus_dir, corpus_duck):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus_dir), corpus_duck, NEAR_DUPLICATE_GROUPS_SQL
    )
