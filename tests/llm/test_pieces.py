"""Test that streaming Viterbi encoding and decoding match the `sentencepiece` library."""

import random
import struct
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelane.llm.pieces import (
    PieceModel,
    ViterbiSegmenter,
    decode_pieces,
    encode_pieces,
)
from farelane.llm.queries import SENTENCEPIECE_FILE, sentencepiece_ids
from tests.llm.corpus import assert_columns_preserved, prose
from tests.support.frames import make_df

FRAGMENTS = [
    *" \n\r\t.=-a1é漢🚌𐍈▁\0",
    " " * 7,
    "=" * 9,
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x0A>",
    ");",
    "inter",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(SENTENCEPIECE_FILE)


def build_random_model(seed, model_type, extra_pieces=()):
    """Serialize a model with random pieces and scores and no byte fallback. Type 1 is unigram, 2 is BPE."""

    def encode_field(number, content):
        return bytes([number << 3 | 2, len(content)]) + content

    rng = random.Random(seed)
    vocab = sorted(
        {
            *"abc▁",
            *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(60)),
        }
    )
    scores = (
        -rng.randrange(1, 20) if model_type == 2 else -rng.uniform(1, 9) for _ in vocab
    )
    scored_pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", next(scores))
        for piece in vocab
    ]
    entries = b"".join(
        encode_field(1, entry)
        for entry in [
            encode_field(1, b"<unk>") + b"\x18\x02",
            *scored_pieces,
            *extra_pieces,
        ]
    )
    return (
        entries
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
def test_bpe_encoding_and_decoding_match_sentencepiece(model, sentencepiece, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [sentencepiece.encode(text) for text in texts]
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_random_models_match_sentencepiece(seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aabbcc  ?", k=rng.randrange(120))) for _ in range(200)
    ]
    bpe = build_random_model(seed, 2)
    unigram = build_random_model(seed, 1)
    assert PieceModel(bpe).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(model_proto=bpe).encode(texts)
    # Permutations of the same pieces have equal scores, and rounding error decides such ties in the library.
    actual = PieceModel(unigram).encode(pa.array(texts))
    reference = SentencePieceProcessor(model_proto=unigram)
    assert [*map(sorted, actual.to_pylist())] == [*map(sorted, reference.encode(texts))]
    assert reference.decode(actual.to_pylist()) == reference.decode(
        reference.encode(texts)
    )


def test_viterbi_prefers_best_path_over_longest_match():
    segmenter = ViterbiSegmenter(
        {"a": -1, "b": -5, "c": -5, "ab": -1, "bc": -1}, merging=False
    )
    assert [piece for pieces in segmenter.pieces("abcabc") for piece in pieces] == [
        "a",
        "bc",
        "a",
        "bc",
    ]


def test_emits_pieces_incrementally_from_unbounded_stream(model):
    consumed, emitted = [], ""
    characters = (
        consumed.append(character) or character
        for character in cycle(prose(1, 500).replace(" ", ""))
    )
    for pieces in islice(model.viterbi.pieces(characters), 500):
        emitted += "".join(pieces)
        assert len(consumed) - len(emitted) <= 32
    assert len(emitted) > 5_000 and "".join(consumed).startswith(emitted)


def test_rejects_unsupported_models():
    for serialized in (
        build_random_model(0, 3),
        build_random_model(0, 2, [b"\x0a\x03<x>\x18\x04"]),
    ):
        with pytest.raises(ValueError, match="supported"):
            PieceModel(serialized)


def test_edge_case_rows_round_trip(odd, empty, model, sentencepiece):
    decoded_df = decode_pieces(encode_pieces(odd, model), model)
    for row in decoded_df.collect():
        ids = sentencepiece.encode(row.text or "")
        assert (row.ids, row.n_pieces, row.decoded, row.round_trip) == (
            ids,
            len(ids),
            row.text or "",
            True,
        )
    assert_columns_preserved(decoded_df, "ids", "decoded")
    assert decode_pieces(encode_pieces(empty, model), model).collect() == []


def test_flags_text_that_does_not_round_trip(spark, model):
    assert (
        not encode_pieces(make_df(spark, "text string", [("a▁b",)]), model)
        .first()
        .round_trip
    )


def test_decodes_null_special_and_invalid_ids(spark, model, sentencepiece):
    hello_ids = sentencepiece.encode("Hello")
    lead_byte_id = sentencepiece.piece_to_id("<0xC3>")
    ids_df = make_df(
        spark,
        "ids array<int>",
        [
            (None,),
            ([1, *hello_ids, 2],),
            ([*hello_ids, None, -1, 32_000],),
            ([lead_byte_id],),
        ],
    )
    texts = [row.decoded for row in decode_pieces(ids_df, model).collect()]
    assert texts == [
        "",
        "Hello",
        sentencepiece.decode([*hello_ids, 0, 0, 0]),
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_sample_corpus_ids_match_sentencepiece(
    spark, corpus_dir, corpus_duck, sentencepiece
):
    texts = dict(corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall())
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in sentencepiece_ids(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: (sentencepiece.encode(text), True) for doc_id, text in texts.items()
    }
