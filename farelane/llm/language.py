"""Compression-based language identification.

Each language is modelled as a zstandard raw-content dictionary of its most frequent words. A text
compresses best with the dictionary that contains the most of its words and subwords. To keep the
compressor from matching a text against itself, its words are deduplicated and compressed in small chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from farelane.llm.batches import sanitize_text, with_arrow_columns
from farelane.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PASSAGE_CHARS = 1024
DICTIONARY_BYTES = 32 << 10

_CHUNK_BYTES = 1024

# Appended to every chunk: zstd skips matching in the final bytes and stores input raw if it barely compresses.
_PADDING = b" " + bytes(40)

# The odds of one language against another are exp(_SOFTMAX_SCALE * margin).
_SOFTMAX_SCALE = 20.0

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def _distinct_words(texts: pa.Array) -> list[bytes]:
    """Return each text's distinct lowercase words joined by spaces. Non-letter ASCII characters are delimiters."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join(dict.fromkeys(text.translate(_LETTERS_ONLY_TABLE).split()))
        for text in lowered
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier backed by one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # With target_length set, the fast strategy leaves literals uncompressed, so savings come from the dictionary.
        parameters = zstandard.ZstdCompressionParameters(
            window_log=18,
            hash_log=16,
            chain_log=15,
            search_log=1,
            min_match=5,
            target_length=1,
            strategy=zstandard.STRATEGY_FAST,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        compressors = []
        for _, content in sorted(self.dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per text and one column per language in sorted order."""
        chunks, row_indices = [], []
        for row, text in enumerate(_distinct_words(texts)):
            for start in range(0, len(text), _CHUNK_BYTES):
                chunks.append(b" " + text[start : start + _CHUNK_BYTES] + _PADDING)
                row_indices.append(row)
        sizes = np.zeros((len(self.dictionaries), len(texts)))
        for lang_sizes, compressor in zip(sizes, self._compressors, strict=True):
            np.add.at(
                lang_sizes,
                np.array(row_indices, int),
                [len(compressor.compress(chunk)) for chunk in chunks],
            )
        return sizes.T

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, confidence score and margin over the runner-up."""
        if not self.dictionaries:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        sizes = self.compressed_sizes(texts)
        sorted_sizes = np.sort(np.maximum(sizes, 1), axis=1)
        margins = 1 - sorted_sizes[:, :1] / sorted_sizes
        score = 1 / np.exp(-_SOFTMAX_SCALE * margins).sum(axis=1)
        margin = margins[:, 1] if len(self.dictionaries) > 1 else 1.0
        predictions = np.array(sorted(self.dictionaries), object)[sizes.argmin(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            score * has_letters,
            margin * has_letters,
        )


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 900,
    seed: int = 0,
    passage_chars: int = PASSAGE_CHARS,
) -> LanguageModel:
    """Build a dictionary for each `lang` from a seeded sample of at most `rows_per_language` texts.

    Each text contributes up to `passage_chars` characters from a seeded offset, so long texts do not
    dominate. A dictionary holds the language's most frequent words, up to `DICTIONARY_BYTES`. Words that
    are more than twice as frequent in another language, such as those from quoted licences, are excluded.
    Rows with a null `lang` or no letters are ignored; if none remain, the model is empty. To bound the
    model size, more than `MAX_LANGUAGES` languages raises `ValueError`.
    """
    sample = _sample_passages(labelled_df, rows_per_language, passage_chars, seed)
    words_df = with_arrow_columns(
        sample, lambda texts: [_distinct_words(texts)], "words string", col("passage")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        lang_window.orderBy(desc("count"), xxhash64("word"))
    )
    # Shorter match offsets are cheaper to encode, so put the most frequent words last.
    content = array_join(
        sort_array(collect_list(struct("room", "word")), asc=False)["word"], " "
    )
    dictionary_rows = (
        words_df.select("lang", explode(split("words", " ")).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(lang_window))
        .withColumn("top_share", F.max("share").over(Window.partitionBy("word")))
        .filter(2 * col("share") >= col("top_share"))
        .withColumn("room", cumulative_bytes)
        .filter(col("room") <= DICTIONARY_BYTES)
        .groupBy("lang")
        .agg(content)
        .collect()
    )
    return LanguageModel(
        {lang: f" {words} ".encode() for lang, words in dictionary_rows}
    )


def _sample_passages(
    labelled_df: DataFrame, rows_per_language: int, passage_chars: int, seed: int
) -> DataFrame:
    """Sample texts per language and extract a `passage` of up to `passage_chars` characters at a seeded offset.

    Each language is first downsampled to about twice `rows_per_language`, which bounds the rows per task.
    """
    labelled_df = labelled_df.select(
        "doc_id", "text", col("lang").cast("string")
    ).filter(col("lang").isNotNull())
    lang_counts = materialize(labelled_df.groupBy("lang").count())
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    text = sanitize_text()
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    start = (
        pmod(
            xxhash64(row_hash), greatest(length(text) - passage_chars + 1, lit(1))
        ).cast("int")
        + 1
    )
    return (
        labelled_df.join(broadcast(lang_counts), "lang")
        .filter(
            when(
                pmod(row_hash, "count") < 2 * rows_per_language,
                col("text").rlike(r"\p{L}"),
            )
        )
        .select(
            "lang",
            row_hash.alias("draw"),
            substring(text, start, passage_chars).alias("passage"),
        )
        .withColumn(
            "turn",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")),
        )
        .filter(col("turn") <= rows_per_language)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, `score`, `margin` and `rejected` columns, based only on each row's full `text`.

    `margin` is the best language's relative reduction in compressed size over the runner-up. A text is
    `rejected` if its margin is below `min_margin`. `score` ranges from 0 to 1 and increases with the
    margins over all other languages. Ties resolve to the first language in sorted order and are rejected.
    Texts that are null or have no letters, and all texts if the model is empty, are labelled `und` with
    a score of 0 and rejected.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        LanguageModel(model.dictionaries)
    )
    schema = "lang_pred string, score double, margin double"
    predictions = with_arrow_columns(
        docs,
        lambda texts: broadcast_model.value.classify(texts),
        schema,
        sanitize_text(),
    )
    return predictions.withColumn(
        "rejected", (col("margin") < min_margin) | (col("margin") == 0)
    )
