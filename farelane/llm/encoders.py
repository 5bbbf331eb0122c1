"""Encode batches of text into token ids, tokenizing each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from farelane.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    get_offsets,
    get_utf8_buffer,
)

MAX_VOCABULARY_BYTES = 64 << 20

# Size limit of the per-worker word cache. It keeps the first words seen, which include the frequent ones.
_REMEMBERED_BYTES = 12 << 20

_WORDS_PER_RUN = 256


class Encoder(Protocol):
    """A tokenizer that can be broadcast."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each full text, without adding special tokens."""


def read_vocabulary(path: str | os.PathLike) -> bytes:
    """Read a tokenizer file, resolving relative paths against `TOKENIZER_DIR` if it is set.

    The content is broadcast to tasks, so files larger than `MAX_VOCABULARY_BYTES` are rejected.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


def split_at_spaces(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before spaces not preceded by whitespace. Return the parts and each text's offsets into them."""
    data, offsets = get_utf8_buffer(texts)
    split_mask = _safe_split_mask(data)
    split_mask[offsets] = True
    split_points = np.flatnonzero(split_mask)
    return _strings(data, split_points), np.searchsorted(split_points, offsets)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, that marks spaces not preceded by whitespace."""
    spaces = np.flatnonzero(data[3:] == 0x20) + 3
    # Non-ASCII whitespace is either two bytes with lead byte C2 or three bytes with lead byte E1 to E3.
    lead = data[spaces - 3]
    mask = np.zeros(len(data) + 1, bool)
    mask[spaces] = (
        (data[spaces - 1] > 0x20)
        & (data[spaces - 2] != 0xC2)
        & ((lead < 0xE1) | (lead > 0xE3))
    )
    return mask


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class CachedWordEncoder:
    """Encodes texts word by word with a cache. Tokens must never cross a `split_at_spaces` boundary."""

    def __init__(self) -> None:
        self._known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )
        self._room = _REMEMBERED_BYTES

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        words, text_offsets = split_at_spaces(texts)
        dict_array = words.dictionary_encode()
        positions = pc.index_in(self._known["word"], dict_array.dictionary)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        new_words = dict_array.dictionary.take(misses)
        new_ids = encode_words(new_words)
        self._remember(new_words, new_ids)
        ids_by_unique_word = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )
        ids_by_word = ids_by_unique_word.take(dict_array.indices)
        return to_list_array(ids_by_word.values, get_offsets(ids_by_word)[text_offsets])

    def _remember(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        offsets = get_offsets(words)
        if num_to_cache := int(np.searchsorted(offsets, self._room, "right")) - 1:
            self._room -= offsets[num_to_cache]
            new_entries = pa.table([words, ids], schema=self._known.schema).take(
                np.arange(num_to_cache)
            )
            self._known = pa.concat_tables([self._known, new_entries])


class JsonEncoder:
    """Wraps a Hugging Face `tokenizers` JSON definition, with truncation and padding disabled."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> JsonEncoder:
        return cls(read_vocabulary(path))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memo is not None:
            return self._memo.encode(texts, self._encode_words)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> CachedWordEncoder | None:
        """A word cache for plain byte-level BPE, whose tokens never cross a split point; None otherwise."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_cacheable = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None
            not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
            and all(
                t.content.isascii()
                and " " not in t.content
                and not (t.lstrip or t.rstrip)
                for t in added_tokens
            )
        )
        return CachedWordEncoder() if is_cacheable else None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids back into words using token byte lengths."""
        data, offsets = get_utf8_buffer(words)
        is_chunk_boundary = ~_safe_split_mask(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_RUN] = True
        batches = batched(_strings(data, offsets[is_chunk_boundary]).to_pylist(), 16)
        encodings = chain.from_iterable(
            map(
                partial(self._tokenizer.encode_batch_fast, add_special_tokens=False),
                batches,
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
