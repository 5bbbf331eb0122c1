"""Detect and remove benchmark contamination using a generalised suffix automaton.

The automaton (Blumer et al., 1987) accepts every word n-gram of every benchmark item. Each document
is scanned once, tracking the longest match that ends at each word. A match counts as contamination
when it reaches a minimum length or, for shorter items, covers a large enough fraction of the item.
An item's n-grams of exactly that threshold length are its *windows*.

Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters. The corpus
is never shuffled: benchmark items are broadcast in blocks of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from farelane.functions.codes import unique_column_name
from farelane.llm.batches import sanitize_text, with_arrow_columns
from farelane.workspace import materialize, scratch_table

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_MATCH_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,"
    " spans array<struct<first_word: int, stop_word: int, start: int, stop: int>>, clean_text string, rejoined boolean"
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and block size for contamination detection.

    A match needs at least `min_words` words, or `item_coverage` of the item's words if that is fewer.

    Each automaton is built from about `block_bytes` of items and uses over 100 times that much memory
    per Python worker. Larger benchmarks take one corpus pass per block, with identical results.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "A match needs at least one word, and a coverage above 0 and up to 1"
            )

    def window(self, item_length: int) -> int:
        return min(self.min_words, math.ceil(self.item_coverage * item_length))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match each full `text` against the `benchmark` items (`item_id`, `text`) and add these columns.

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matched window.
    - `longest_match`: the longest word sequence shared with a single item, even if below the threshold.
    - `item_ids`: the sorted, distinct ids (as strings) of items with a matched window.
    - `spans`: the contaminated spans, as zero-based, half-open word and character ranges.
    - `clean_text`: the text with each span replaced by a newline, or null if there are no spans.
    - `rejoined`: whether removing the spans creates a new match from the surrounding text.

    Null texts have zero words, and items without words never match. Items with a null id are matched
    but omitted from `item_ids`. Duplicate items have no effect, and an empty benchmark yields no matches.
    """
    match_col = unique_column_name(docs, "findings")
    df = _scan_for_matches(docs, match_col, benchmark, config)
    return df.withColumns(
        {key: col(match_col)[key] for key in df.schema[match_col].dataType.names}
    ).drop(match_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove the spans detected by `find_contamination` from `text`, updating `n_chars` if present.

    A document is dropped if more than `max_coverage` of its words are contaminated, or if it is `rejoined`.
    Uncontaminated documents, including those with null text, are returned unchanged.
    """
    match_col = unique_column_name(docs, "findings")
    matches = col(match_col)
    should_keep = (matches["n_hit"] <= max_coverage * matches["n_words"]) & ~matches[
        "rejoined"
    ]
    cleaned = {
        "text": matches["clean_text"],
        "n_chars": F.length(matches["clean_text"]),
    }
    updates = {
        key: coalesce(cleaned[key].cast(dtype), key)
        for key, dtype in docs.dtypes
        if key in cleaned
    }
    return (
        _scan_for_matches(docs, match_col, benchmark, config)
        .filter(should_keep)
        .withColumns(updates)
        .drop(match_col)
    )


def _scan_for_matches(
    docs: DataFrame, match_col: str, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add the struct column `match_col`, accumulating match results across blocks of benchmark items.

    Spans are only final after the last block, so the cleaned texts of contaminated documents are then
    rechecked against the earlier blocks.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)

    def scan_block(df: DataFrame, block: int, recheck: bool = False) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        return _BlockScanner(
            [tuple(item) for item in block_items.collect()], config, recheck
        ).apply(df, match_col)

    docs = docs.withColumn(match_col, lit(None).cast(f"struct<{_MATCH_SCHEMA}>"))
    if num_blocks == 1:
        return scan_block(docs, 0)
    scanned_df = _run_passes(docs, scan_block, num_blocks)
    is_contaminated = col(match_col)["n_hit"] > 0
    rechecked_df = _run_passes(
        scanned_df.filter(is_contaminated),
        partial(scan_block, recheck=True),
        num_blocks - 1,
    )
    return scanned_df.filter(~is_contaminated).union(rechecked_df)


def _run_passes(
    df: DataFrame, step: Callable[[DataFrame, int], DataFrame], num_passes: int
) -> DataFrame:
    """Apply `step` repeatedly, materializing each result and releasing the previous one so at most two exist."""
    with ExitStack() as stack:
        for pass_index in range(num_passes - 1):
            with stack.pop_all():
                df = stack.enter_context(scratch_table(step(df, pass_index)))
        return materialize(step(df, num_passes - 1))


class SuffixAutomaton:
    """Word-level generalised suffix automaton over benchmark items, with the windows ending at each state."""

    def __init__(
        self, items: Sequence[tuple[str | None, list[bytes]]], config: MatchConfig
    ):
        self._edges: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items_of: defaultdict[tuple[int, int], set[str | None]] = defaultdict(set)
        for item_id, words in items:
            for window in self._windows(words, config.window(len(words))):
                self.items_of[window].add(item_id)
        self._ending: list[tuple[tuple[int, int], ...]] = [()] * len(self._edges)
        for state, size in self.items_of:
            self._ending[state] += ((state, size),)
        for state in sorted(range(1, len(self._edges)), key=self._length.__getitem__):
            self._ending[state] += self._ending[self._link[state]]
        self._shortest = min((size for _, size in self.items_of), default=1)

    def stream(
        self, words: Iterable[bytes]
    ) -> tuple[int, list[tuple[int, tuple[int, int]]]]:
        """Return the longest match length and an (exclusive end index, window) pair for each window occurrence."""
        edges = self._edges
        link = self._link
        length = self._length
        min_window_size = self._shortest
        vocabulary, state, match_length, longest_match, occurrences = (
            edges[0],
            0,
            0,
            0,
            [],
        )
        for stop, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state][word]
            match_length += 1
            if match_length > longest_match:
                longest_match = match_length
            if match_length >= min_window_size:
                occurrences += [
                    (stop, window)
                    for window in self._ending[state]
                    if window[1] <= match_length
                ]
        return longest_match, occurrences

    def _windows(self, words: list[bytes], size: int) -> Iterator[tuple[int, int]]:
        """Yield the (state, size) key of each `size`-word n-gram in an item."""
        state = 0
        for stop, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._length[self._link[state]] >= size:
                state = self._link[state]
            if stop >= size:
                yield state, size

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the automaton and return the state whose longest sequence is that of `last` plus `word`."""
        if word in self._edges[last]:
            return self._exactly_after(last, word)
        state = self._add_state({}, 0, self._length[last] + 1)
        while last >= 0 and word not in self._edges[last]:
            self._edges[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exactly_after(last, word)
        return state

    def _exactly_after(self, source: int, word: bytes) -> int:
        """Follow a transition, cloning the target state if it also represents longer sequences."""
        target = self._edges[source][word]
        if self._length[target] == self._length[source] + 1:
            return target
        clone = self._add_state(
            dict(self._edges[target]), self._link[target], self._length[source] + 1
        )
        self._link[target] = clone
        while source >= 0 and self._edges[source][word] == target:
            self._edges[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._edges) - 1


@dataclass(frozen=True)
class _BlockScanner:
    """Scans documents against one block of benchmark items. The automaton is built once per Python worker."""

    items: list[tuple[str | None, str]]
    limits: MatchConfig
    second_look: bool

    def apply(self, docs: DataFrame, match_col: str) -> DataFrame:
        broadcast = docs.sparkSession.sparkContext.broadcast(self)
        schema = f"{match_col} struct<{_MATCH_SCHEMA}>"

        def scan(texts: pa.Array, previous: pa.Array) -> list[list[dict]]:
            return [
                list(
                    map(
                        broadcast.value.findings,
                        texts.cast(pa.binary()).to_pylist(),
                        previous.to_pylist(),
                    )
                )
            ]

        return with_arrow_columns(
            docs,
            scan,
            schema,
            lit("") if self.second_look else sanitize_text(),
            col(match_col),
        )

    @cached_property
    def _automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton(
            [(item_id, _words(text.encode())) for item_id, text in self.items],
            self.limits,
        )

    def findings(self, text: bytes, previous: dict | None) -> dict:
        result = previous if self.second_look else self._search(text, previous)
        _, remaining_matches = self._automaton.stream(
            _words((result["clean_text"] or "").encode())
        )
        return result | {"rejoined": result.get("rejoined") or bool(remaining_matches)}

    def _search(self, text: bytes, previous: dict | None) -> dict:
        previous, words = previous or {
            "longest_match": 0,
            "item_ids": [],
            "spans": [],
        }, _words(text)
        longest_match, occurrences = self._automaton.stream(words)
        word_spans = _merge_spans(
            [(stop - size, stop) for stop, (_, size) in occurrences]
            + [(span["first_word"], span["stop_word"]) for span in previous["spans"]]
        )
        windows = {window for _, window in occurrences}
        item_ids = set(previous["item_ids"]).union(
            *(self._automaton.items_of[window] for window in windows)
        )
        spans, clean_text = (
            _remove_spans(text.decode(), word_spans) if word_spans else ([], None)
        )
        return {
            "n_words": len(words),
            "n_hit": sum(stop - start for start, stop in word_spans),
            "longest_match": max(longest_match, previous["longest_match"]),
            "item_ids": sorted(item_ids - {None}),
            "spans": spans,
            "clean_text": clean_text,
        }


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _remove_spans(
    text: str, word_spans: list[list[int]]
) -> tuple[list[tuple[int, int, int, int]], str]:
    """Return the word spans with their character offsets, and the text with each span replaced by a newline."""
    char_offsets = [word.span() for word in _WORD.finditer(text)]
    spans = [
        (start, stop, char_offsets[start][0], char_offsets[stop - 1][1])
        for start, stop in word_spans
    ]
    bounds = [0, *(offset for span in spans for offset in span[2:]), len(text)]
    return spans, "\n".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )
