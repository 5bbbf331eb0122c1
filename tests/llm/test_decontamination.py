import random
import re
from collections import Counter
from difflib import SequenceMatcher
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelane.llm.decontamination import MatchConfig, decontaminate, find_contamination
from farelane.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from farelane.sources.storage import resolve_filesystem
from farelane.workspace import get_shared_folder
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support.frames import assert_matches_sql, collect_multiset, make_df

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, *items):
    return make_df(spark, "item_id bigint, text string", list(items))


def reference_contamination(text, items, limits):
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in ((item_id, item.split()) for item_id, item in items):
        size = limits.window(len(item))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hit_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
        longest_match = max(
            longest_match,
            SequenceMatcher(None, words, item, autojunk=False)
            .find_longest_match()
            .size,
        )
    return (
        len(words),
        len(hit_positions),
        longest_match,
        sorted(matched_ids),
        hit_positions,
    )


@pytest.mark.parametrize(
    "limits",
    [MatchConfig(), MatchConfig(7, 0.8), MatchConfig(block_bytes=250)],
    ids=repr,
)
def test_find_contamination_matches_brute_force_search(spark, limits):
    # A two-word vocabulary produces many overlapping repeats, which force the automaton to split states.
    rng = random.Random(4)
    items = [
        (i, " ".join(rng.choices("ab", k=size)))
        for i, size in enumerate([0, 6, 7, 9, 10, 11, *[25] * 8])
    ]
    texts = [" ".join(rng.choices("aaabbbc", k=rng.randrange(80))) for _ in range(150)]
    rows = find_contamination(
        documents(spark, texts), benchmark(spark, *items), limits
    ).collect()
    for row in rows:
        hit_positions = {
            i for span in row.spans for i in range(span.first_word, span.stop_word)
        }
        assert (
            row.n_words,
            row.n_hit,
            row.longest_match,
            row.item_ids,
            hit_positions,
        ) == reference_contamination(row.text, items, limits)
    assert 20 < sum(row.n_hit > 0 for row in rows) < 145


def test_spans_ignore_ascii_case_and_punctuation_and_use_character_offsets(spark):
    quoted = BENCHMARK_ITEM.upper().replace(" ", ",_ ")
    texts = [
        f"é🚌 «x» {quoted}! Añejo",
        " ".join(BENCHMARK_ITEM.split()[:9]),
        BENCHMARK_ITEM.replace("six", "sixé"),
    ]
    result = find_contamination(
        documents(spark, texts),
        benchmark(spark, (9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)),
    ).orderBy("doc_id")
    matched, *unmatched = result.collect()
    assert (matched.item_ids, matched.spans) == (
        ["10", "9"],
        [(2, 14, 7, 7 + len(quoted))],
    )
    assert matched.clean_text == "é🚌 «x» \n! Añejo"
    assert [(row.n_hit, row.longest_match, row.clean_text) for row in unmatched] == [
        (0, 9, None),
        (0, 6, None),
    ]


@pytest.mark.parametrize(
    "limits", [MatchConfig(), MatchConfig(block_bytes=25)], ids=["usual", "blocks"]
)
def test_removes_matched_spans_and_drops_unrecoverable_documents(spark, limits):
    clean = prose(1)
    nested = BENCHMARK_ITEM.replace("six", f"six {BENCHMARK_ITEM}")
    texts = [
        clean,
        f"{clean} {BENCHMARK_ITEM}. {clean}",
        f"{BENCHMARK_ITEM} and little else",
        f"{clean} {nested}",
    ]
    result = decontaminate(
        documents(spark, texts), benchmark(spark, (1, BENCHMARK_ITEM)), limits
    )
    redacted = f"{clean} \n. {clean}"
    assert collect_multiset(result, "doc_id", "text", "n_chars") == {
        (0, clean, len(clean)): 1,
        (1, redacted, len(redacted)): 1,
    }


def test_multiple_blocks_leave_one_scratch_table_each_for_corpus_and_cleaned_texts(
    spark,
):
    shared_folder = Path(resolve_filesystem(get_shared_folder(spark))[1])
    existing_folders = set(shared_folder.glob("scratch-*"))
    docs = documents(spark, [BENCHMARK_ITEM, *map(prose, range(9))])
    assert collect_multiset(
        find_contamination(
            docs, benchmark(spark, (1, BENCHMARK_ITEM)), MatchConfig(block_bytes=16)
        ),
        "n_hit",
    ) == {0: 9, 12: 1}
    assert sorted(
        pq.read_table(folder).num_rows
        for folder in set(shared_folder.glob("scratch-*")) - existing_folders
    ) == [1, 10]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd, empty, capsys):
    items = benchmark(
        spark, (1, None), (2, "..."), (None, "12"), *[(3, prose("twice"))] * 2
    )
    result = find_contamination(odd, items)
    hits = Counter(
        (row.doc_id, row.n_hit, *row.item_ids)
        for row in result.filter("n_hit > 0").collect()
    )
    assert hits == {(4, 1): 1, (7, 60, "3"): 2}
    assert collect_multiset(result.filter("n_words = 0"), "doc_id") == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert_columns_preserved(result, "n_hit", "spans")
    unchanged = decontaminate(odd, benchmark(spark))
    assert unchanged.dtypes == odd.dtypes and collect_multiset(
        unchanged, "doc_id", "text", "lang", "source"
    ) == Counter(make_edge_case_rows())
    assert decontaminate(empty, items).collect() == []
    unchanged.explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)


def test_benchmark_overlap_matches_sql_on_sample_corpus(spark, corpus_dir, corpus_duck):
    result = benchmark_overlap(spark, corpus_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, corpus_duck, BENCHMARK_OVERLAP_SQL)
