"""Corpus operators configured with production parameters, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet`, `benchmark.parquet` and `pages.parquet`.
Vocabularies are loaded from the directory set by `TOKENIZER_DIR`. Queries that can be expressed in SQL
are followed by their DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    struct,
    transform,
)

from farelane.llm.archiving import write_warc
from farelane.llm.decontamination import find_contamination
from farelane.llm.encoders import JsonEncoder
from farelane.llm.jaccard import JaccardJoin
from farelane.llm.language import LanguageModel, fit_language_model, identify_languages
from farelane.llm.pieces import PieceModel, encode_pieces
from farelane.llm.sharding import write_shards
from farelane.llm.token_files import read_token_files, write_token_files
from farelane.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from farelane.llm.warc import read_warc
from farelane.workspace import materialize, scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SHARDS = 24


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents whose `doc_id` hashes to `fold`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates, using five-word shingles and a Jaccard similarity of at least 0.8."""
    return JaccardJoin().groups(read_table(spark, data_dir))


_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents),
places AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS s
    FROM places QUALIFY i <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a <> b AND 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reach(a, b) AS (SELECT doc_id, doc_id FROM documents UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT doc_id, n AS n_shingles,
       (SELECT min(b) FROM reach WHERE a = doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes"""


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model, holding out one fifth of the documents."""
    return fit_language_model(read_table(spark, data_dir).filter(~_in_fold(0, 5)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Use the `held_out` rows to evaluate accuracy."""
    predictions = identify_languages(
        read_table(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir), output_dir, JsonEncoder.from_file(BYTE_BPE_FILE)
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir), PieceModel.from_file(SENTENCEPIECE_FILE)
    )
    return encoded.select("doc_id", "n_pieces", "ids", "round_trip")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by row count and stratified by source, and return a manifest of their contents."""
    path = f"{scratch_folder(spark, 'shards')}/documents"
    stored = write_shards(read_table(spark, data_dir), path, SHARDS, key=["doc_id"])
    text = coalesce("text", lit(""))
    return stored.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH
texts AS (SELECT true AS item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
words AS (SELECT item, id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM texts),
places AS (SELECT item, id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY item, id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
),
windows AS (SELECT CAST(id AS VARCHAR) AS item_id, run FROM runs WHERE item AND i <= greatest(n - 9, 1)),
tried AS (SELECT id, i, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM windows) WHERE NOT item),
hits AS (SELECT id, item_id, unnest(range(i, i + len(run))) AS i FROM tried JOIN windows USING (run))
SELECT id AS doc_id, len(w) AS n_words, count(DISTINCT i) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT item GROUP BY id, len(w)"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out one third of the labelled documents."""
    return fit_toxicity_model(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3)),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its most toxic sentence. Use the `held_out` rows to evaluate accuracy."""
    scored = score_toxicity(
        read_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    worst_span = array_max(
        transform("offending", lambda span: struct(span["score"], span.alias("span")))
    )["span"]
    return scored.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        "predicted",
        size("offending").alias("n_offending"),
        worst_span["start"].alias("worst_start"),
        worst_span["stop"].alias("worst_stop"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC and read back their payload stats. Revisits use the stats of the referenced response."""
    output_dir = scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)

    def read_records(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark,
            output_dir,
            ["page_id", "record_type", *columns],
            col("record_type") == record_type,
        )
        return records.withColumn("page_id", col("page_id").cast("bigint"))

    payload_stats = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    responses = materialize(
        read_records("response", "record_id", "payload")
        .withColumns(payload_stats)
        .drop("payload")
    )
    originals = responses.select(
        "record_id", *payload_stats, col("page_id").alias("refers_to")
    ).distinct()
    revisits = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    combined = revisits.join(materialize(originals), "record_id", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return combined.select("page_id", *payload_stats, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM described"""
