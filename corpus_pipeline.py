"""Turn raw documents into token ids: language ID, toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir`
contains the training tables for the two classifiers and the benchmark table. Every stage except the
last preserves its input columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from farelane.llm.decontamination import decontaminate
from farelane.llm.jaccard import JaccardJoin
from farelane.llm.language import identify_languages
from farelane.llm.pieces import PieceModel, encode_pieces
from farelane.llm.queries import (
    SENTENCEPIECE_FILE,
    train_language_model,
    read_table,
    train_toxicity_model,
)
from farelane.llm.toxicity import score_toxicity
from farelane.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language prediction."""
    model = train_language_model(spark, sf_dir)
    return _filter_docs(
        docs, lambda df: identify_languages(df, model), ~col("rejected")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts have no sentences to score and are kept."""
    model = train_toxicity_model(spark, sf_dir)
    return _filter_docs(
        docs, lambda df: score_toxicity(df, model), col("predicted") == 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each group of exact or near duplicates. Blank texts are not deduplicated."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Updates `n_chars` for modified texts."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `ids`, `n_pieces` and `round_trip` (whether the ids decode to the text)."""
    return encode_pieces(docs, PieceModel.from_file(SENTENCEPIECE_FILE)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_docs(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return rows matching `condition`, unchanged. A struct shields their columns from classifier name collisions."""
    return (
        classify(docs.select("text", struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )


def main() -> None:
    """Run the pipeline on the tables in a directory and write the output to a new path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="where the encoded documents go, as Parquet")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(), args.folder
    ).write.parquet(args.target)


if __name__ == "__main__":
    main()
