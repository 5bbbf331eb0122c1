"""Vectorised Simple-8b word-aligned encoding and decoding (Anh and Moffat, 2010).

The top four bits of each 64-bit word are a selector for how many equal-width values fill the other 60.
This works best for small values, so token ids are dictionary-encoded first: each id is stored as its rank
in a *palette* of the block's repeated ids, most frequent first. Rank 0 is an escape code meaning that the
id is stored uncompressed in a separate list, so a rare id does not increase the bit width of its neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)
_MAX_PALETTE = (1 << 15) - 1


def pack(values: np.ndarray) -> np.ndarray:
    """Greedily pack unsigned 32-bit `values` into 64-bit words."""
    selectors = _best_selectors(np.frexp(values)[1].astype(np.uint8))
    steps = COUNTS.astype(np.uint8).take(selectors).tobytes()
    starts = []
    position = 0
    end = len(values)
    while position < end:
        starts.append(position)
        position += steps[position]
    starts = np.array(starts, np.int64)
    selectors = selectors[starts]
    values = values.astype(np.uint64)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        shifted = values[starts[word_indices] + slots] << (
            slots * WIDTHS[selector]
        ).astype(np.uint64)
        words[word_indices] |= np.bitwise_or.reduce(shifted)
    return words


def _best_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without overrunning the input."""
    best = np.full(len(bit_widths), len(COUNTS) - 1, np.uint8)
    max_widths = bit_widths
    window_size = 1
    for count, width in zip(
        COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist(), strict=True
    ):
        max_widths = np.maximum(
            max_widths[: window_size - count], max_widths[count - window_size :]
        )
        best[: len(max_widths)] -= max_widths <= width
        window_size = count
    return best


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack the output of `pack`. Words with the same selector are decoded in one vectorised step."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        shifted = words[word_indices] >> (slots * WIDTHS[selector]).astype(np.uint64)
        values[starts[word_indices] + slots] = shifted & np.uint64(
            (1 << WIDTHS[selector]) - 1
        )
    return values


def encode_block(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as a block: word count, palette size, packed words, palette, then escaped ids."""
    codes, unique_ids = pd.factorize(ids)
    frequencies = np.bincount(codes)
    palette = np.argsort(-frequencies, kind="stable")[
        : min(np.count_nonzero(frequencies > 1), _MAX_PALETTE)
    ]
    code_to_rank = np.zeros(len(unique_ids), np.uint16)
    code_to_rank[palette] = np.arange(1, len(palette) + 1)
    ranks = code_to_rank[codes]
    words = pack(ranks).astype("<u8")
    raw_ids = np.concatenate([unique_ids[palette], ids[ranks == 0]]).astype("<u4")
    return (
        np.array([len(words), len(palette)], "<u4").tobytes()
        + words.tobytes()
        + raw_ids.tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block produced by `encode_block` into the original ids."""
    n_words, n_palette = np.frombuffer(block, "<u4", 2).tolist()
    ranks = unpack(np.frombuffer(block, "<u8", n_words, offset=8))
    raw_ids = np.frombuffer(block, "<u4", offset=8 + 8 * n_words)
    ids = np.insert(raw_ids[:n_palette], 0, 0)[ranks]
    ids[ranks == 0] = raw_ids[n_palette:]
    return ids
