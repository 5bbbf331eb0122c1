"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.frames import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "es": "ción ñ ez ll rr os ja ue mente í".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Names that the operators use for output or temporary columns.
CONFLICTING_NAMES = (
    "score margin rejected predicted ids decoded n_hit spans shard slot fingerprint n_tokens count digest bucket"
    " document rows _computed _findings _remains _bucket _turn _places _right_doc_id"
).split()


def prose(seed: object, words: int = 60, lang: str = "en") -> str:
    """Generate deterministic text made of synthetic words, ten per sentence."""
    rng = random.Random(str(seed))
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + "." * (i % 10 == 0) for i, word in enumerate(random_words, 1)
    )


def documents(spark: SparkSession, rows: list[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (with IDs from 0) or `(id, text[, lang[, source]])` tuples."""
    padded_rows = [
        (*row, None, None)[:4] if isinstance(row, tuple) else (i, row, "en", "web")
        for i, row in enumerate(rows)
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n", "en", None),
        (4, "12 + 3 = 15 ...", None, "web"),
        (5, prose("long", 60_000), "en", "web"),
        (6, "er" * 40_000, "en", "books"),
        (7, prose("twice"), "en", "web"),
        (7, prose("twice"), "en", "web"),
        (7, prose("same id", lang="es"), "es", "web"),
        (None, prose("no id"), "en", "web"),
        (-(2**63), "Ünï\x00cödé 🚌 İ 漢字かな end  <|endoftext|> ", "ru", ""),
        (2**63 - 1, prose("last", lang="ru"), "ru", "books"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_NAMES`, plus a map column with a dot in its name."""
    extra_columns = dict.fromkeys(CONFLICTING_NAMES, lit("mine")) | {
        "a.b": create_map(lit("k"), lit(1))
    }
    return docs.withColumns(extra_columns)


def assert_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert that the conflicting columns, except the operator's `output_columns`, are unchanged."""
    preserved_columns = [
        name for name in CONFLICTING_NAMES if name not in output_columns
    ]
    assert result.select(*preserved_columns).distinct().collect() == [
        ("mine",) * len(preserved_columns)
    ]
    assert "a.b" in result.columns and len(set(result.columns)) == len(result.columns)
