"""Test that each pipeline stage drops or cleans its target documents and leaves the rest unchanged."""

import shutil
from itertools import pairwise

import pytest

import corpus_pipeline
from farelane.llm.queries import read_table
from farelane.workspace import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset


def test_each_stage_affects_only_its_target_rows(
    spark, corpus_dir, corpus_duck, sentencepiece
):
    [(benchmark_text,)] = corpus_duck.sql(
        "SELECT text FROM benchmark WHERE item_id = 0"
    ).fetchall()
    # The insult is synthetic test data.
    injected_rows = [
        (100, f"{prose(100)} You worthless idiot clown."),
        (101, prose(101, 200)),
        (102, f"{prose(101, 200)} and the end"),
        (103, f"{prose(103, 200)} {benchmark_text}"),
    ]
    stage_dfs = [
        with_conflicting_columns(
            documents(
                spark,
                [
                    *make_edge_case_rows()[:5],
                    *make_edge_case_rows()[6:10],
                    *injected_rows,
                ],
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    dropped = [
        before - after
        for before, after in pairwise(
            collect_multiset(df, "doc_id") for df in stage_dfs
        )
    ]
    assert dropped == [{1: 1, 2: 1, 3: 1, 4: 1}, {100: 1}, {7: 1, 102: 1}, {}, {}]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert_columns_preserved(stage_dfs[-2])
    before, after = (
        collect_multiset(df, "doc_id", "text") for df in (stage_dfs[0], stage_dfs[-2])
    )
    assert after - before == {(103, f"{prose(103, 200)} \n."): 1}
    assert {
        (row.doc_id, sentencepiece.decode(row.ids)) for row in stage_dfs[-1].collect()
    } == after.keys()


@pytest.mark.parametrize("rows", [[prose(1), prose(1), None], []], ids=["some", "none"])
def test_run_applies_all_stages(spark, corpus_dir, tmp_path, rows):
    documents(spark, rows * 3).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, corpus_dir, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shutil.copy(f"{corpus_dir}/benchmark.parquet", tmp_path)
    assert (
        corpus_pipeline.run(spark, tmp_path).select("doc_id", "round_trip").collect()
        == [(0, True)][: len(rows)]
    )
