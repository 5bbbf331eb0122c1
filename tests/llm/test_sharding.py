import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from farelane.llm.queries import SHARDS, mixture_shards
from farelane.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import assert_columns_preserved, documents, make_edge_case_rows
from tests.support.frames import collect_multiset

SOURCE_SIZES = {"hot": 1_000, "web": 700, None: 250, "rare": 52, "single": 1}


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(SOURCE_SIZES).elements()
    return documents(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        sizes.keys() <= set(range(num_shards))
        and max(sizes.values()) - min(sizes[n] for n in range(num_shards)) <= 1
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]


def test_shards_are_stratified_by_source(docs):
    rows = assign_shards(docs, 24).collect()
    assert_balanced_and_contiguous(rows, 24)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - size / 24) < 2
        for shard in range(24)
        for source, size in SOURCE_SIZES.items()
    )


@pytest.mark.parametrize("key", [["doc_id"], ["doc_id", "text"]])
def test_order_matches_global_sort_by_fractional_rank(docs, key):
    hashed_rows = docs.select(
        "source", xxhash64(lit(7), *key), "doc_id", xxhash64(lit(7), "source")
    ).collect()
    fractional_ranks = []
    for source, size in SOURCE_SIZES.items():
        ranked = sorted(row[1:] for row in hashed_rows if row.source == source)
        fractional_ranks += [
            ((rank + (phase >> 32) / 2**32 + 0.5) / size, n)
            for rank, (_, n, phase) in enumerate(ranked)
        ]
    for input_df in (docs, docs.repartition(5)):
        actual = sorted(
            assign_shards(input_df, 7, seed=7, key=key)
            .select("shard", "slot", "doc_id")
            .collect()
        )
        assert [row.doc_id for row in actual] == [
            doc_id for _, doc_id in sorted(fractional_ranks)
        ]


def test_null_ids_are_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_id_df = documents(
        spark, [(None, f"text {n}", "en", "web") for n in range(900)]
    )
    rows = (
        assign_shards(null_id_df, 3).withColumn("task", spark_partition_id()).collect()
    )
    assert_balanced_and_contiguous(rows, 3)
    assert max(Counter(row.task for row in rows).values()) < len(rows)


def test_plan_shuffles_text_once_and_has_no_python_udfs(docs, capsys):
    assign_shards(docs, 24).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"\) Exchange\nInput.*text#", plan)) == 1
        and "Python" not in plan
    )


@pytest.mark.parametrize(("shards", "key"), [(5, ["doc_id"]), (24, ["doc_id", "text"])])
def test_writes_every_edge_case_row(odd, shards, key, tmp_path):
    written_df = write_shards(odd, tmp_path / "shards", shards, key=key)
    assert collect_multiset(written_df, "doc_id", "text", "lang", "source") == Counter(
        make_edge_case_rows()
    )
    assert_balanced_and_contiguous(written_df.collect(), shards)
    assert_columns_preserved(written_df, "shard", "slot")


def test_empty_input_writes_empty_shards(empty, tmp_path):
    assert write_shards(empty, tmp_path / "shards", 3).collect() == []


def test_shard_listing_matches_sample_corpus(spark, corpus_dir, corpus_duck):
    rows = mixture_shards(spark, corpus_dir).collect()
    assert_balanced_and_contiguous(rows, SHARDS)
    texts = corpus_duck.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    assert sorted(row[:4] for row in rows) == sorted(
        (n, len(text) + 8, zlib.crc32(text), "rows") for n, text in texts
    )
