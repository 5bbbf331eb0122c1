import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from farelane.llm import batches
from tests.support.frames import collect_multiset


def test_slice_batches_limits_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 4)
    batch = pa.record_batch({"text": ["skipped", "ab", "", "cd", "far too long", "e"]})[
        1:
    ]
    slices = [
        part["text"].to_pylist()
        for part in batches.slice_batches([batch, batch[:0]], "text")
    ]
    assert slices == [["ab", "", "cd"], ["far too long"], ["e"]]


def test_words_respect_text_boundaries_and_hashes_use_all_bytes():
    long_prefix = "x" * 16
    texts = [
        "a a",
        "a\0",
        "",
        f"{long_prefix}1 {long_prefix}2",
        "1" * 8 + "2" * 8 + "3" * 8,
        "1" * 8 + "3" * 8 + "2" * 8,
    ]
    data, offsets = batches.get_utf8_buffer(pa.array(texts, pa.large_string()))
    words = batches.find_words(data != ord(" "), offsets)
    assert np.diff(words.bounds).tolist() == [2, 1, 0, 2, 1, 1]
    first_hash, duplicate_hash, *other_hashes = batches.hash_words(data, words).tolist()
    assert first_hash == duplicate_hash and len({first_hash, *other_hashes}) == 6


def test_filter_does_not_reevaluate_udf_and_invalid_utf8_is_replaced(spark, capsys):
    # Synthetic input that is deliberately invalid UTF-8.
    df = spark.range(2).withColumn("text", lit(b"a\xff").cast("string"))
    copied = batches.with_arrow_columns(
        df, lambda texts: [texts.to_pylist()], "copy string", batches.sanitize_text()
    )
    filtered = copied.filter("copy != ''")
    filtered.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_multiset(filtered, "copy") == {"a\N{REPLACEMENT CHARACTER}": 2}
