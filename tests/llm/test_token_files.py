"""Test that token ids read back from token files match the tokenizer output exactly."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm import encoders, simple8b
from farelane.llm.queries import BYTE_BPE_FILE, packed_token_ids
from farelane.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, prose

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.1é€漢🚌",
    "  ",
    "word",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
RUNS = st.lists(
    st.tuples(st.integers(0, 32).map(lambda bits: 2**bits - 1), st.integers(1, 300)),
    max_size=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_full_cache_does_not_change_results(monkeypatch, library_ids):
    monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 50)
    encoder = encoders.JsonEncoder.from_file(BYTE_BPE_FILE)
    for text in map(prose, range(3)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = encoders.read_vocabulary("word_bpe_49k.json")
    texts = ["Two  WORDS\nand more", ""]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_buffer(definition).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encoders.JsonEncoder(definition).encode(pa.array(texts)).to_pylist() == expected
    )


def test_each_simple8b_selector_fills_exactly_one_word():
    for selector, (count, width) in enumerate(
        zip(simple8b.COUNTS, simple8b.WIDTHS, strict=True)
    ):
        words = simple8b.pack(np.full(count, 2 ** min(width, 32) - 1, np.uint32))
        assert (words >> np.uint64(60)).tolist() == [selector]
    assert simple8b.pack(np.array([1, 2, 2**20 - 1], np.uint32)).tolist() == [
        0xD_FFFFF_00002_00001
    ]


@settings(deadline=None, database=None)
@given(RUNS, st.lists(st.integers(0, 2**32 - 1), max_size=20))
def test_simple8b_words_and_blocks_round_trip(runs, rare_ids):
    ids = np.array(
        [value for value, count in runs for _ in range(count)] + rare_ids, np.uint32
    )
    assert simple8b.unpack(simple8b.pack(ids)).tolist() == ids.tolist()
    assert simple8b.decode_block(simple8b.encode_block(ids)).tolist() == ids.tolist()


def test_escapes_rare_ids_and_palette_overflow():
    skewed_ids = np.where(
        np.arange(6_000) % 100 == 0, np.arange(6_000) + 10**6, 50_000
    ).astype(np.uint32)
    assert len(simple8b.encode_block(skewed_ids)) == 8 + 100 * 8 + 4 + 60 * 4
    high_cardinality_ids = np.tile(np.arange(40_000, dtype=np.uint32), 2)
    assert (
        simple8b.decode_block(simple8b.encode_block(high_cardinality_ids))
        == high_cardinality_ids
    ).all()


def test_edge_case_rows_round_trip_in_order_across_blocks_and_files(
    spark, odd, encoder, library_ids, tmp_path
):
    manifest = write_token_files(
        odd, tmp_path / "año 1", encoder, end_id=50_256, block_ids=1_000
    )
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    ids = [[*library_ids(row[1]), 50_256] for row in rows]
    starts = [0, *accumulate(map(len, ids))]
    assert manifest.count() > 1 and manifest.groupBy().sum(
        "n_docs", "n_tokens"
    ).first() == (len(rows), starts[-1])
    actual = read_token_files(spark, tmp_path / "año 1").orderBy("start").collect()
    assert actual == [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids, strict=False)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd, tmp_path / "año 1", encoder)


def test_range_read_uses_only_overlapping_blocks_and_detects_corruption(
    spark, encoder, library_ids, tmp_path
):
    text = prose(1, 500)
    entry = write_token_files(
        documents(spark, [text]), tmp_path, encoder, block_ids=100
    ).first()
    # The first block is deliberately corrupted.
    content = b"?" + (tmp_path / entry.file).read_bytes()[1:]
    assert (
        TokenFile(pa.BufferReader(content)).ids(150, 420).tolist()
        == library_ids(text)[150:420]
    )
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(pa.BufferReader(content)).ids(99, 101)
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_file_count_depends_on_corpus_size_not_parallelism(spark, encoder, tmp_path):
    num_files = 2 * spark.sparkContext.defaultParallelism
    manifest = write_token_files(
        documents(spark, ["a"] * 5 * num_files), tmp_path, encoder, docs_per_file=5
    )
    assert [entry.n_docs for entry in manifest.collect()] == [5] * num_files
    assert (
        read_token_files(spark, tmp_path).filter("start = 2 * doc_id").count()
        == 5 * num_files
    )


def test_empty_input_writes_no_files(spark, empty, encoder, tmp_path):
    assert (
        write_token_files(empty, tmp_path, encoder).count()
        == read_token_files(spark, tmp_path).count()
        == 0
    )


def test_sample_corpus_checksums_match_reference_tokenizer(
    spark, corpus_dir, corpus_duck, library_ids
):
    expected, start = [], 0
    for doc_id, text in corpus_duck.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall():
        ids = [*library_ids(text), 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sorted(packed_token_ids(spark, corpus_dir).collect()) == expected
