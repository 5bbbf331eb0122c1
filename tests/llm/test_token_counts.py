"""Test that totals maintained from signed deltas match a full recount, even after replays and failures."""

from collections import defaultdict

import numpy as np
import pytest

from farelane.llm.pieces import PieceModel
from farelane.llm.queries import SENTENCEPIECE_FILE
from farelane.llm.token_counts import (
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.llm.corpus import assert_columns_preserved, make_edge_case_rows
from tests.support.frames import collect_multiset, with_failing_task, make_df


def counts(spark, *rows):
    schema = "source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"
    return make_df(spark, schema, list(rows))


def test_aggregates_edge_case_rows_per_tokenizer(
    spark, odd, encoder, library_ids, sentencepiece, tmp_path
):
    byte_bpe_df = count_tokens(odd, encoder, "bytes")
    sentencepiece_df = count_tokens(
        odd, PieceModel.from_file(SENTENCEPIECE_FILE), "pieces"
    )
    TokenTotals(spark, tmp_path).commit(
        0, insert_deltas(byte_bpe_df), insert_deltas(sentencepiece_df)
    )
    expected = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in make_edge_case_rows():
        for version, encode in (
            ("bytes", library_ids),
            ("pieces", sentencepiece.encode),
        ):
            expected[source, lang, version] += (
                1,
                len(encode(text or "")),
                len((text or "").encode()),
            )
    assert collect_multiset(TokenTotals(spark, tmp_path).read()) == {
        (*key, *sums.tolist()): 1 for key, sums in expected.items()
    }
    assert_columns_preserved(byte_bpe_df, "n_tokens")


def test_deltas_update_totals_and_replays_are_idempotent(spark, tmp_path):
    first = ("web", "en", "v1", 10, 40)
    second = ("web", "en", "v1", 5, 20)
    null_row = (None, None, "v1", None, None)
    batches = [
        insert_deltas(counts(spark, first, second, null_row)),
        update_deltas(counts(spark, second), counts(spark, ("web", "es", "v1", 7, 21))),
        delete_deltas(counts(spark, null_row)),
        insert_deltas(counts(spark)),
    ]
    applied = [
        TokenTotals(spark, tmp_path).commit(batch_id, batches[batch_id])
        for batch_id in (0, 0, 1, 2, 1, 3, 2)
    ]
    assert applied == [True, False, True, True, False, True, False]
    totals = TokenTotals(spark, tmp_path)
    assert collect_multiset(totals.read()) == {
        ("web", "en", "v1", 1, 10, 40): 1,
        ("web", "es", "v1", 1, 7, 21): 1,
    }
    assert totals.commit(
        0, insert_deltas(counts(spark, (None, "en", "v1", 1, 1))), feed="another"
    )
    subtotals = totals.rollup().filter("all_langs")
    assert collect_multiset(subtotals, "source", "all_sources", "n_tokens") == {
        ("web", False, 17): 1,
        (None, False, 1): 1,
        (None, True, 18): 1,
    }


def test_failed_or_rejected_batch_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path
):
    totals = TokenTotals(spark, tmp_path)
    counts_df = counts(spark, ("web", "en", "v1", 10, 40))
    totals.commit(0, insert_deltas(counts_df))
    with pytest.raises(Exception, match="broken on purpose"):
        totals.commit(1, with_failing_task(insert_deltas(counts_df)))
    with pytest.raises(Exception, match="never added"):
        totals.commit(1, delete_deltas(counts(spark, ("web", "en", "v1", 9, 40))))
    with pytest.raises(ValueError, match="before batch 1"):
        totals.commit(2, insert_deltas(counts_df))
    assert totals.commit(1, insert_deltas(counts_df))
    assert collect_multiset(totals.read()) == {("web", "en", "v1", 2, 20, 80): 1}


def test_empty_input_produces_no_totals(spark, empty, encoder, tmp_path):
    totals = TokenTotals(spark, tmp_path)
    assert (
        totals.commit(0, insert_deltas(count_tokens(empty, encoder, "v1")))
        and totals.read().collect() == []
    )
