"""Test that a model trained on document-level labels locates toxic sentences. All insults are synthetic."""

import zlib

import pytest

from farelane.llm.queries import document_toxicity, read_table
from farelane.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import assert_columns_preserved, documents, prose
from tests.support.frames import collect_multiset, make_df


def labels(spark, *rows):
    return make_df(spark, "doc_id bigint, toxic int", list(rows))


@pytest.fixture(scope="module")
def training(spark):
    insults = [
        "zorblat",
        *(f"quux{suffix}" for suffix in ("er", "ing", "on", "ed", "th", "an")),
    ]
    texts = [
        f"{prose(n, 35)} {insults[n % 7] * (n % 4 == 0)} {prose(-n, 35)}"
        for n in range(240)
    ]
    return documents(spark, texts), labels(
        spark, *((n, int(n % 4 == 0)) for n in range(240))
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training, rows_per_class=100)


def score_texts(spark, texts, model):
    return score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    rows = (
        document_toxicity(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert rows["held_out"].tolist() == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in rows["doc_id"]
    ]
    assert (
        rows["score"].between(0, 1).all()
        and (rows["predicted"] == (rows["score"] >= 0.7)).all()
    )
    positive_rate = rows[rows["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rate[1] >= 0.85 and positive_rate[0] <= 0.01


def test_locates_toxic_sentence_regardless_of_text_length(spark, model):
    sentence = "Él İ 🚌 ZORBLAT ends"
    texts = [
        f"Ñandú. {sentence}!\n{prose('a')}",
        f"{prose('b', 50_000)} {sentence}",
        prose("b", 50_000),
        "a quuxish",
    ]
    short, long, clean, inflected = score_texts(spark, texts, model)
    for row in (short, long):
        assert row.predicted == 1 and [
            row.text[span.start : span.stop] for span in row.offending
        ] == [sentence]
    assert (clean.predicted, clean.offending, inflected.predicted) == (0, [], 1)


def test_combines_sentence_scores_with_noisy_or(spark, model):
    weak_model = ToxicityModel(
        {feature: weight / 1.6 for feature, weight in model.weights.items()}, leak=0.1
    )
    baseline, single, triple = (
        row.score
        for row in score_texts(
            spark, ["", "zorblat.", "zorblat. zorblat? zorblat"], weak_model
        )
    )
    assert baseline == pytest.approx(0.1) and 0.11 < single < 0.99
    assert (1 - triple) / 0.9 == pytest.approx(((1 - single) / 0.9) ** 3)


def test_fit_is_independent_of_partitioning_and_duplicate_rows(training, model):
    docs, labels_df = (df.union(df).repartition(3) for df in training)
    assert fit_toxicity_model(docs, labels_df, rows_per_class=100) == model


def test_scores_every_edge_case_row(odd, empty, model):
    scored_df = score_toxicity(odd, model)
    assert collect_multiset(scored_df, "predicted") == {0: 12}
    assert [
        row.score for row in scored_df.where("doc_id IN (1, 2, 3)").collect()
    ] == pytest.approx([model.leak] * 3)
    assert_columns_preserved(scored_df, "score", "predicted")
    assert score_toxicity(empty, model).collect() == []


def test_fit_handles_degenerate_training_data(spark, odd, empty):
    assert fit_toxicity_model(empty, labels(spark, (1, 1))) == ToxicityModel({}, 0.0)
    assert fit_toxicity_model(
        odd, labels(spark, (7, 1), (7, 0), (5, None), (None, 0))
    ) == ToxicityModel({}, 1.0)
    featureless_model = fit_toxicity_model(odd, labels(spark, (1, 1), (2, 0), (3, 0)))
    assert featureless_model.weights == {} and 0.2 < featureless_model.leak < 0.6
