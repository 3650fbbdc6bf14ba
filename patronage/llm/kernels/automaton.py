"""An array-backed Aho-Corasick automaton over the word n-grams of benchmark items.

The alphabet is the items' word ids. Every trie path is a contiguous word sequence from the items,
so nodes are implicit: a state is the ``position`` of the sequence's first occurrence and its
length, or ``depth``. One outgoing edge continues from that position, so only branching edges are
stored. The failure link drops the first word. Memory use is therefore about 40 bytes per benchmark
word, regardless of n-gram width.

State depth never exceeds the n-gram width, so texts are split into lanes that overlap by one
n-gram, and all lanes advance through the automaton in lockstep.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from patronage.llm.kernels.arrays import (
    slice_by_bytes,
    counted,
    each_value,
    merge_intervals,
    lengths_to_offsets,
    ranges,
    slices_by_key,
)
from patronage.llm.kernels.words import NORMALIZATION_TABLE, map_words

HIT_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
MATCH_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "hits": pa.list_(HIT_TYPE), "items": pa.list_(pa.string())}
)

BYTES_AT_ONCE = 2 << 20
WORDS_AT_ONCE = 1 << 19
LANE = 128
# Word id for end-of-text markers and out-of-vocabulary words. It has no transitions.
SEPARATOR_ID = 0


class Matcher:
    """Match the ``width``-word n-grams of benchmark items. Shorter items are matched whole."""

    def __init__(self, items: pa.Table, width: int) -> None:
        vocabulary = defaultdict(itertools.count(SEPARATOR_ID + 1).__next__)
        self._words, starts = _numbered(
            each_value(items["text"]), vocabulary.__getitem__
        )
        self._numbers = dict(vocabulary)
        self._width = width
        self._ids = items["item_id"].to_pylist()
        lengths = np.diff(starts) - 1
        positions = np.arange(len(self._words), dtype=np.int32)
        item_indices = np.arange(len(lengths), dtype=np.int32).repeat(lengths + 1)
        max_depths = np.minimum(
            starts[1:].astype(np.int32)[item_indices] - 1 - positions, width
        ).astype(np.int16)

        self._earlier, self._shared = self._earlier_occurrences(max_depths)
        targets = positions[self._shared < max_depths]
        branches = (
            self._earlier[targets],
            self._shared[targets],
            self._words[targets + self._shared[targets]],
        )
        self._edges, self._targets = _sort_with_sentinel(self._edge(*branches), targets)

        is_ngram = max_depths == width
        is_ngram[starts[:-1][lengths > 0]] = True
        accept_states = self._state(
            self._first(positions[is_ngram], max_depths[is_ngram]), max_depths[is_ngram]
        )
        self._windows, self._owners = _sort_with_sentinel(
            accept_states, item_indices[is_ngram]
        )

        # Minimum depth at which a state ending at each position emits a match.
        self._reports_from = np.full(len(positions) + 1, width + 1, np.int16)
        self._reports_from[positions[max_depths == width] + width] = width
        self._sizes = np.unique(max_depths[is_ngram])[::-1].tolist()
        for size in filter(width.__gt__, self._sizes):
            candidates = positions[max_depths >= size]
            _, is_item = _look_up(
                self._windows, self._state(self._first(candidates, size), size)
            )
            self._reports_from[candidates[is_item] + size] = size

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``MATCH_RESULT_TYPE`` struct for each text."""
        batches = (
            texts[chunk].to_pylist() for chunk in slice_by_bytes(texts, BYTES_AT_ONCE)
        )
        return pa.array(
            [result for batch in batches for result in self._findings(batch)],
            MATCH_RESULT_TYPE,
        )

    def _findings(self, texts: Sequence[bytes]) -> Iterator[tuple]:
        words, starts = _numbered(
            texts, self._numbers.get, itertools.repeat(SEPARATOR_ID)
        )
        hits, items = defaultdict(list), defaultdict(set)
        for match_starts, size, lows, highs in self._matches(words):
            for text, text_slice in slices_by_key(
                np.searchsorted(starts, match_starts, "right") - 1
            ):
                local_starts = match_starts[text_slice] - starts[text]
                hits[text].append(merge_intervals(local_starts, local_starts + size))
                low, high = merge_intervals(lows[text_slice], highs[text_slice])
                items[text].update(
                    counted(self._owners[ranges(low, high - low)])[0].tolist()
                )
        for index, (text, n_words) in enumerate(
            zip(texts, (np.diff(starts) - 1).tolist())
        ):
            item_ids = {self._ids[item] for item in items.get(index, ())} - {None}
            yield n_words, (
                _locate_hits(text, hits[index]) if index in hits else []
            ), sorted(item_ids)

    def _matches(self, words: np.ndarray) -> Iterator[tuple]:
        """Yield matches per n-gram size: sorted starts, the size, and bounds into ``_owners``."""
        for start in range(0, len(words) if self._sizes else 0, WORDS_AT_ONCE):
            positions, depths = self._run(words, start)
            match_ends = np.flatnonzero(
                self._reports_from[positions + depths] <= depths
            )
            for size in self._sizes:
                candidates = match_ends[depths[match_ends] >= size]
                states = self._state(
                    self._first(
                        positions[candidates] + depths[candidates] - size, size
                    ),
                    size,
                )
                lows, is_match = _look_up(self._windows, states)
                highs = np.searchsorted(self._windows, states[is_match], "right")
                yield start + candidates[is_match] + 1 - size, size, lows[
                    is_match
                ], highs

    def _run(self, words: np.ndarray, start: int) -> np.ndarray:
        """Return the state (position and depth) after each word of the chunk at ``start``."""
        end = min(start + WORDS_AT_ONCE, len(words))
        lane_starts = np.arange(start, end, LANE)
        positions, depths = state = np.zeros((2, len(lane_starts)), np.int64)
        history = np.empty((LANE, 2, len(lane_starts)), np.int64)
        for step in range(1 - self._width, LANE):
            # Out-of-range indices on either side read the last word, which is always a separator.
            self._step(
                positions, depths, words[(lane_starts + step).clip(-1, len(words) - 1)]
            )
            history[max(step, 0)] = state
        return history.transpose(1, 2, 0).reshape(2, -1)[:, : end - start]

    def _step(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane one word in place, following failure links to an edge or the root."""
        positions[words == SEPARATOR_ID] = depths[words == SEPARATOR_ID] = 0
        lanes = np.flatnonzero(words)
        while len(lanes):
            position = positions[lanes]
            depth = depths[lanes]
            word = words[lanes]
            edges, has_branch = _look_up(self._edges, self._edge(position, depth, word))
            positions[lanes[has_branch]] = self._targets[edges[has_branch]]
            has_transition = has_branch | (self._words[position + depth] == word) & (
                depth < self._width
            )
            depths[lanes[has_transition]] += 1
            lanes = lanes[~has_transition & (depth > 0)]
            depths[lanes] -= 1
            positions[lanes] = self._first(positions[lanes] + 1, depths[lanes])

    def _first(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return the first occurrence of the ``depths``-word sequence at each position."""
        positions, depths = positions * (depths > 0), np.broadcast_to(
            depths, len(positions)
        )
        active = np.flatnonzero(depths)
        while len(active := active[self._shared[positions[active]] >= depths[active]]):
            positions[active] = self._earlier[positions[active]]
        return positions

    def _earlier_occurrences(
        self, max_depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest earlier match (first on ties)."""
        earlier = np.zeros(len(max_depths), np.int32)
        prefix_lengths = np.zeros(len(max_depths), np.int16)
        active = np.arange(len(max_depths), dtype=np.int32)
        for depth in range(self._width):
            active = active[max_depths[active] > depth]
            prefix_ids = np.where(
                prefix_lengths[active] == depth, earlier[active], active
            )
            keys, active = _sort_with_sentinel(
                self._edge(prefix_ids, depth, self._words[active + depth]), active
            )
            first = active[np.searchsorted(keys, keys[:-1])]
            is_repeat = first != active
            earlier[active[is_repeat]], prefix_lengths[active[is_repeat]] = (
                first[is_repeat],
                depth + 1,
            )
            active = active[is_repeat | np.roll(is_repeat, -1)]
        return earlier, prefix_lengths

    def _state(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return positions.astype(np.int64) * (self._width + 1) + depths

    def _edge(
        self, positions: np.ndarray, depths: np.ndarray | int, words: np.ndarray
    ) -> np.ndarray:
        return self._state(positions, depths) * (len(self._numbers) + 1) + words


def _numbered(texts, word_to_id, *lookup_args) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one word-id array with a separator after each, plus the text offsets."""
    separator = np.full(1, SEPARATOR_ID, np.int32)
    encoded_texts = [
        map_words(
            text.translate(NORMALIZATION_TABLE),
            lambda tokens: map(word_to_id, tokens, *lookup_args),
            np.int32,
        )
        for text in texts
    ]
    words = np.concatenate(
        [separator[:0], *(part for ids in encoded_texts for part in (ids, separator))]
    )
    return words, lengths_to_offsets([len(ids) + 1 for ids in encoded_texts])


def _sort_with_sentinel(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key, and append a max-int64 sentinel to the keys."""
    order = np.argsort(keys, kind="stable")
    return np.append(keys[order], np.iinfo(np.int64).max), values[order]


def _look_up(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries)
    return indices, keys[indices] == queries


def _locate_hits(text: bytes, hits: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    """Merge hits into maximal word spans and add their character offsets in the original text."""
    starts, ends = merge_intervals(*map(np.concatenate, zip(*hits, strict=True)))
    is_word_byte = (
        np.frombuffer(b" %b " % text.translate(NORMALIZATION_TABLE), np.uint8) != 32
    )
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    bounds = np.stack([word_bounds[2 * starts], word_bounds[2 * ends - 1]])
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    bounds -= np.searchsorted(continuation_offsets, bounds)
    return list(map(tuple, np.vstack([starts, ends, bounds]).T.tolist()))
