import zlib

import pytest

from farelane.llm.language import (
    DICTIONARY_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from farelane.llm.queries import document_languages, read_table
from tests.llm.corpus import SYLLABLES, assert_columns_preserved, documents, prose
from tests.support.frames import collect_multiset


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark,
        [(n, prose(n, 300, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, rows_per_language=20)


def predict_languages(docs, model):
    return [
        (row.lang_pred, row.rejected)
        for row in identify_languages(docs, model).orderBy("doc_id").collect()
    ]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = (
        document_languages(spark, corpus_dir)
        .join(read_table(spark, corpus_dir), "doc_id")
        .toPandas()
    )
    assert rows["held_out"].tolist() == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows["doc_id"]
    ]
    held_out = rows[rows["held_out"]]
    assert (
        len(held_out) > 150
        and (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    )
    assert rows["rejected"].mean() < 0.01 and rows["score"].between(0, 1).all()


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled, model):
    assert fit_language_model(labelled.repartition(5), rows_per_language=20) == model
    assert model.dictionaries.keys() == SYLLABLES.keys()
    assert all(
        len(content) <= DICTIONARY_BYTES + 1 for content in model.dictionaries.values()
    )


def test_training_sample_respects_row_and_character_limits(labelled):
    english = fit_language_model(
        labelled, rows_per_language=2, passage_chars=50
    ).dictionaries["en"]
    assert 0 < len(english.replace(b" ", b"")) <= 2 * 50


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    texts = [
        prose(1, 400, "es") + " " + prose(2, 4_000, "en"),
        prose(3, lang="ru").upper(),
        "ciónmente " * 500,
    ]
    assert predict_languages(documents(spark, texts), model) == [
        ("en", False),
        ("ru", False),
        ("es", False),
    ]


def test_rejects_unknown_languages_and_ties(spark, model):
    assert predict_languages(
        documents(spark, ["αυτό είναι ένα κείμενο σε άλλη γλώσσα"]), model
    )[0][1]
    tied_model = LanguageModel(dict.fromkeys(("b", "a"), model.dictionaries["en"]))
    tied_df = identify_languages(documents(spark, [prose(1)]), tied_model)
    assert collect_multiset(tied_df, "lang_pred", "score", "rejected") == {
        ("a", 0.5, True): 1
    }


def test_classifies_every_edge_case_row(odd, model):
    result_df = identify_languages(odd, model)
    undetermined_df = result_df.where("lang_pred = 'und'")
    assert collect_multiset(undetermined_df, "doc_id", "score", "rejected") == {
        (n, 0.0, True): 1 for n in (1, 2, 3, 4)
    }
    assert collect_multiset(
        result_df.where("doc_id = 7 OR doc_id IS NULL"), "lang_pred"
    ) == {"en": 3, "es": 1}
    assert_columns_preserved(result_df, "score", "margin", "rejected")
    assert fit_language_model(odd).dictionaries.keys() == SYLLABLES.keys()


def test_handles_empty_and_single_language_input(spark, empty, model):
    docs = documents(spark, [prose(1)])
    assert predict_languages(docs, fit_language_model(empty)) == [("und", True)]
    assert predict_languages(docs, fit_language_model(docs)) == [("en", False)]
    assert predict_languages(empty, model) == []
