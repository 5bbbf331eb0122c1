"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The totals are additive, so corpus changes do not need a full recompute: an insert adds a document's
counts, a delete subtracts them, and an update does both. Each batch of deltas is aggregated on the
executors, merged into the stored totals and committed atomically with its batch id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    grouping,
    least,
    lit,
    octet_length,
    raise_error,
    struct,
    to_json,
    when,
)

from farelane.llm.batches import sanitize_text, with_arrow_columns
from farelane.llm.encoders import Encoder
from farelane.sources.merging import merge_into
from farelane.sources.parquet import Load, ParquetTable

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")


def count_tokens(docs: DataFrame, encoder: Encoder, version: str) -> DataFrame:
    """Add `n_tokens` and UTF-8 `n_bytes` for each full text (both 0 for null text), plus `tokenizer_version`."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    with_bytes = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("bigint")
    )
    counts = with_arrow_columns(
        with_bytes,
        lambda texts: [broadcast_encoder.value.encode(texts).value_lengths()],
        "n_tokens bigint",
        sanitize_text(),
    )
    return counts.withColumn("tokenizer_version", lit(version))


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents from their `count_tokens` rows. Rows are not deduplicated."""
    return _signed_counts(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from the counts they were inserted with."""
    return _signed_counts(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace documents' counts. The source, language or tokenizer version may also change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenTotals:
    """Aggregate table of token totals stored at `path`. Supports one writer at a time.

    A null source or language forms its own group, null counts are treated as 0, and a group is
    removed when its last document is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path)

    def commit(
        self,
        batch_id: int,
        deltas: DataFrame,
        *extra_deltas: DataFrame,
        feed: str = "default",
    ) -> bool:
        """Atomically apply batch `batch_id` of `feed`. Return False if it was already committed.

        Batch ids start at 0 for each feed, as in `foreachBatch`. Commits are idempotent, so any run can
        be retried safely, and empty batches are recorded too. A batch is rejected if it skips an id or
        subtracts counts that a group does not have.
        """
        if self._table.includes(Load(feed, batch_id)):
            return False
        if batch_id and not self._table.includes(Load(feed, batch_id - 1)):
            raise ValueError(
                f"Batch {batch_id} of {feed} comes before batch {batch_id - 1} has been committed"
            )
        merge_into(
            self._table,
            reduce(DataFrame.unionByName, extra_deltas, deltas),
            _sum_deltas,
            Load(feed, batch_id),
        )
        return True

    def read(self) -> DataFrame:
        """Return `n_docs`, `n_tokens` and `n_bytes` for each source, language and tokenizer version."""
        return self._table.read()

    def rollup(self) -> DataFrame:
        """Return the totals plus subtotals within each tokenizer version, flagged by `all_sources` and `all_langs`."""
        source, lang, version = KEYS
        grouping_sets = [KEYS, (source, version), (lang, version), (version,)]
        flags = (grouping(source) == 1).alias("all_sources"), (
            grouping(lang) == 1
        ).alias("all_langs")
        return (
            self.read()
            .groupingSets(grouping_sets, *KEYS)
            .agg(*flags, *(F.sum(name).alias(name) for name in MEASURES))
        )


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = (
        sign * coalesce(col(name), lit(0)).cast("bigint") for name in MEASURES
    )
    deltas = counts.withColumn("n_docs", lit(1)).select(
        *(col(key).cast("string") for key in KEYS), *signed_measures
    )
    return deltas.toDF(*KEYS, *MEASURES)


def _sum_deltas(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    is_invalid = (least(*MEASURES) < 0) | (
        (col("n_docs") == 0) & (greatest(*MEASURES) > 0)
    )
    group_json = to_json(struct(*KEYS, *MEASURES))
    error = raise_error(
        concat(lit("The batch takes away counts that were never added: "), group_json)
    )
    return totals.filter(when(is_invalid, error).otherwise(col("n_docs") > 0))
