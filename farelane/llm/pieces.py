"""SentencePiece encoding with a streaming Viterbi search, and decoding.

After each character, the search stores the best path to that boundary as a backpointer over its last
piece. Only boundaries within one piece length of the end can still be extended. Whenever the paths
to all of those converge on one boundary, the pieces before it are final and are evicted from the window.

A unigram model scores a path by the sum of its piece scores. BPE scores are merge priorities, which
cannot be summed, so a BPE path is valid only if applying the merges to each pair of adjacent pieces
reproduces that pair. Each boundary has exactly one valid path, which is the standard BPE tokenization
(Berglund and van der Merwe, 2023). In both cases the ids match those of the original model.
"""

from __future__ import annotations

import io
import os
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, size
from sentencepiece import SentencePieceProcessor

from farelane.llm.batches import (
    to_list_array,
    get_offsets,
    get_utf8_buffer,
    sanitize_text,
    with_arrow_columns,
)
from farelane.llm.encoders import CachedWordEncoder, read_vocabulary

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# A unigram model scores an out-of-vocabulary character this far below its lowest piece score.
_UNKNOWN_PENALTY = 10.0

_STEP_CACHE_SIZE = 1 << 17
_PAIR_CACHE_SIZE = 1 << 20

# The score and last piece of the best path to a boundary.
_Boundary = tuple[float, str]


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `text` without truncation, adding `ids`, their count `n_pieces`, and a `round_trip` flag.

    `round_trip` is true if the ids decode back to the text. Null or empty text has no ids and passes this check.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_model.value.encode(texts)
        return [
            ids,
            pc.equal(pa.array(broadcast_model.value.decode(ids), texts.type), texts),
        ]

    encoded = with_arrow_columns(
        docs, encode_and_verify, "ids array<int>, round_trip boolean", sanitize_text()
    )
    return encoded.withColumn("n_pieces", size("ids").cast("bigint"))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column. A null list decodes to an empty string.

    Control ids produce no text, null and out-of-range ids are treated as unknown, and invalid UTF-8
    becomes U+FFFD. As in the SentencePiece decoder, a literal U+2581 in the original text becomes a space.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    ids = coalesce("ids", array())
    return with_arrow_columns(
        df, lambda batch: [broadcast_model.value.decode(batch)], "decoded string", ids
    )


class ViterbiSegmenter:
    """Segments a character stream into the pieces in `scores`, using BPE if `merging` is true and unigram otherwise."""

    def __init__(self, scores: dict[str, float], merging: bool):
        self._scores = scores
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._longest = max(map(len, scores))
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._extend = self._by_merges if merging else self._by_scores
        self._advance = lru_cache(_STEP_CACHE_SIZE)(self._advance)
        self._may_follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_judged = 0

    def pieces(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """Yield pieces as they become final. An out-of-vocabulary character becomes its own piece.

        Convergence is checked after the window has grown by at least the maximum piece length. If the paths
        have not converged, as can happen with unigram paths over a repeated letter, the window keeps growing.
        """
        window: list[_Boundary] = [(0.0, "")]
        suffix = ""
        limit = self._longest
        advance = self._advance
        extend = self._extend
        for character in characters:
            suffix, candidates = advance(suffix + character)
            window.append(extend(window, candidates))
            if len(window) > limit:
                convergence_point = _find_convergence_point(window, len(suffix))
                yield _backtrack(window, convergence_point)
                del window[:convergence_point]
                limit = len(window) + max(self._longest, len(window))
        yield _backtrack(window, len(window) - 1)

    def _advance(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix of `text` that is a piece prefix, and all suffixes that are pieces, longest first."""
        suffixes = (text[start:] for start in range(len(text)))
        matches = [
            sys.intern(suffix)
            for suffix in suffixes
            if suffix in self._prefixes or len(suffix) == 1
        ]
        return matches[0], tuple(
            suffix for suffix in matches if suffix in self._scores or len(suffix) == 1
        )

    def _by_scores(
        self, window: list[_Boundary], candidates: tuple[str, ...]
    ) -> _Boundary:
        paths = (
            (window[-len(piece)][0] + self._scores.get(piece, self._unknown), piece)
            for piece in candidates
        )
        return max(paths, key=lambda path: path[0])

    def _by_merges(
        self, window: list[_Boundary], candidates: tuple[str, ...]
    ) -> _Boundary:
        for piece in candidates:
            left = window[-len(piece)][1]
            cached = self._may_follow[piece].get(left)
            if cached or (cached is None and self._judge(left, piece)):
                break
        return 0.0, piece

    def _judge(self, left: str, right: str) -> bool:
        self._pairs_judged += 1
        if self._pairs_judged % _PAIR_CACHE_SIZE == 0:
            self._may_follow.clear()
        return self._may_follow[right].setdefault(left, self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` in priority order reproduces the two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        no_merge = -np.inf
        scores = [
            get_score(first + second, no_merge) for first, second in pairwise(symbols)
        ]
        while scores and (best := max(scores)) > no_merge:
            index = scores.index(best)
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            for neighbour in range(max(index - 1, 0), min(index + 1, len(scores))):
                scores[neighbour] = get_score(
                    symbols[neighbour] + symbols[neighbour + 1], no_merge
                )
        return symbols[-1] == right


def _find_convergence_point(window: list[_Boundary], lookback: int) -> int:
    """Return the last boundary common to the paths to all boundaries within `lookback` of the window's end."""
    active = set(range(len(window) - 1 - lookback, len(window)))
    while len(active) > 1:
        active.remove(latest := max(active))
        active.add(latest - len(window[latest][1]))
    return active.pop()


def _backtrack(window: list[_Boundary], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := window[boundary][1])
        boundary -= len(piece)
    return pieces[::-1]


class PieceModel:
    """A unigram or BPE SentencePiece model without user-defined symbols.

    The `sentencepiece` library is used to load the vocabulary and apply the normalisation rules.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._model = model = SentencePieceProcessor(model_proto=serialized)
        self._merging = _is_bpe(serialized)
        self._id_of: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                self._id_of[piece.replace(_SPACE_MARK, " ")] = piece_id
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._leading = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> PieceModel:
        return cls(read_vocabulary(path))

    def __reduce__(self) -> tuple:
        return type(self), (self._serialized,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids, without truncation."""
        normalized = (
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        )
        texts = pa.array(list(normalized), pa.string())
        return (
            self._memo.encode(texts, self._search)
            if self._memo
            else self._search(texts)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids into text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(ids)
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        data, byte_offsets = get_utf8_buffer(self._surfaces.take(valid_ids))
        texts = (
            data[start:stop].tobytes()
            for start, stop in pairwise(byte_offsets[offsets - offsets[0]])
        )
        return [
            text.removeprefix(self._leading).decode(errors="replace") for text in texts
        ]

    @cached_property
    def viterbi(self) -> ViterbiSegmenter:
        return ViterbiSegmenter(
            {
                piece: self._model.get_score(piece_id)
                for piece, piece_id in self._id_of.items()
            },
            self._merging,
        )

    @cached_property
    def _memo(self) -> CachedWordEncoder | None:
        """Per-word cache, or None if a piece crosses a word boundary, as paths may then not converge at every word."""
        return (
            None
            if any(" " in piece.lstrip(" ") for piece in self._id_of)
            else CachedWordEncoder()
        )

    def _search(self, texts: pa.StringArray) -> pa.ListArray:
        ids = []
        offsets = [0]
        piece_to_id = self._id_of
        segment = self.viterbi.pieces
        for text in texts.to_pylist():
            for pieces in segment(text):
                for piece in pieces:
                    if piece in piece_to_id:
                        ids.append(piece_to_id[piece])
                    elif self._byte_ids:
                        ids.extend(self._byte_ids[byte] for byte in piece.encode())
                    elif len(ids) == offsets[-1] or ids[-1] != self._model.unk_id():
                        ids.append(self._model.unk_id())
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))


def _is_bpe(serialized: bytes) -> bool:
    """Return True for BPE and False for unigram. Raise on other model types and on user-defined or unused pieces."""
    # Field numbers and enum values from the SentencePiece model protobuf.
    pieces_field, trainer_field, type_field = 1, 2, 3
    unigram, bpe, user_defined, unused = 1, 2, 4, 5
    types: dict[int, set] = {pieces_field: set(), trainer_field: set()}
    for field_number, message in _fields(serialized):
        if field_number in types:
            types[field_number].update(
                value for field, value in _fields(message) if field == type_field
            )
    if types[trainer_field] - {unigram, bpe} or types[pieces_field] & {
        user_defined,
        unused,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported"
        )
    return bpe in types[trainer_field]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
