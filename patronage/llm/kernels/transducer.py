"""A deterministic transducer that reads characters and emits counts of completed BPE tokens.

A text has exactly one tokenization in which every adjacent token pair is stable under merging
(Berglund, Martens and van der Merwe 2024). A *thread* is a hypothesis about the current token: a
prefix, plus the tokens with that prefix that may follow the previous token. A transducer state is
the set of active threads, each with its lead in tokens over the others. Transitions emit the number
of tokens that all threads have completed, and are compiled lazily on first use.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from patronage.llm.kernels.arrays import GOLDEN_RATIO_64, lengths_to_offsets, ranges

# Symbol 0 ends a text. Symbols 1 to 4 are unknown characters, which cost one token per byte.
END, FIRST_KNOWN, START = 0, 5, 0
SYMBOL_BITS = 14
STATE_BITS = 21
COUNT_BITS = 7
TABLE_BITS = 20
CHUNK, RUN_UP = 128, 12
MAX_REMEMBERED = 1 << 20
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
PAD = "\ud800"


class Transducer:
    """BPE token counter built from the output of ``merge_rules.compile_rules``."""

    def __init__(
        self, tokens: list[str], merges: np.ndarray, edges: Sequence[np.ndarray]
    ) -> None:
        self._tokens, self._merges, (self._left_edges, self._right_edges) = (
            tokens,
            merges,
            edges,
        )
        self._bounds = [
            np.searchsorted(table[key], np.arange(len(tokens) + 1))
            for table, key in zip(
                (merges, *edges), ("left", "symbol", "token"), strict=True
            )
        ]
        self._alphabet = [""] * FIRST_KNOWN + [
            token for token in tokens if len(token) == 1
        ]
        symbols = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(0x110000), "right"
        )
        for symbol in range(FIRST_KNOWN, len(self._alphabet)):
            symbols[ord(self._alphabet[symbol])] = symbol
        symbols[[ord(" "), ord(PAD)]] = symbols[ord(SPACE_MARKER)], END
        self._symbols = symbols.astype(np.uint16)
        self._forget()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Non-empty texts are prefixed with a space.

        Texts are split into chunks that are processed in lockstep. Each chunk maps its possible
        entry states to an exit state and a count. The likely entry state is predicted from a short
        warm-up, and others are added when the previous chunk turns out to exit in them. A scan then
        composes the maps.
        """
        chunk_counts = [(len(text) + 1) // CHUNK + 1 for text in texts]
        prefixed = (text and " " + text for text in texts)
        padded = (
            text.ljust(n * CHUNK, PAD)
            for text, n in zip(prefixed, chunk_counts, strict=True)
        )
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        columns = np.ascontiguousarray(self._symbols[code_points].reshape(-1, CHUNK).T)
        if len(self._transitions) + len(self._moves) > MAX_REMEMBERED:
            self._forget()
        entry_states = np.roll(
            self._run(columns[-RUN_UP:], np.full(columns.shape[1], START))[0], 1
        )
        exit_states, counts = self._run(columns, entry_states)

        next_nodes = np.where(
            columns[-1] == END, -1, np.arange(1, len(entry_states) + 1)
        ).tolist()
        counts, extra_nodes = counts.tolist(), {}
        mismatches = np.flatnonzero(exit_states != np.roll(entry_states, -1)).tolist()
        pending = [(chunk, chunk + 1, int(exit_states[chunk])) for chunk in mismatches]
        while pending:
            prev_node, chunk, state = pending.pop()
            next_nodes[prev_node] = node = extra_nodes.setdefault(
                (chunk, state), len(counts)
            )
            if node == len(counts):
                state, count = self._walk(columns[:, chunk].tolist(), state)
                counts.append(count)
                next_nodes.append(-1 if columns[-1, chunk] == END else chunk + 1)
                if next_nodes[node] > 0 and state != entry_states[chunk + 1]:
                    pending.append((node, chunk + 1, state))
        return _compute_suffix_counts(next_nodes, counts)[
            lengths_to_offsets(chunk_counts)[:-1]
        ]

    def _run(
        self, columns: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance many chunks at once, using a hash table that caches the compiled transitions."""
        counts = np.zeros(len(states), np.int64)
        value_bits = STATE_BITS + COUNT_BITS
        for symbols in columns:
            keys = states << SYMBOL_BITS | symbols
            slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - TABLE_BITS).view(
                np.int64
            )
            entries = self._table[slots]
            if len(misses := np.flatnonzero(entries >> value_bits != keys)):
                values = list(map(self._transition, keys[misses].tolist()))
                entries[misses] = self._table[slots[misses]] = (
                    keys[misses] << value_bits | values
                )
            counts += entries & (1 << COUNT_BITS) - 1
            states = entries >> COUNT_BITS & (1 << STATE_BITS) - 1
        return states, counts

    def _walk(self, symbols: list[int], state: int) -> tuple[int, int]:
        total = 0
        for symbol in symbols:
            state, count = divmod(
                self._transition(state << SYMBOL_BITS | symbol), 1 << COUNT_BITS
            )
            total += count
        return state, total

    def _forget(self) -> None:
        self._table, self._transitions = np.full(1 << TABLE_BITS, -1), {}
        self._threads, self._states = _IdAllocator(), _IdAllocator()
        self._moves, self._successors = {}, {}
        start_thread = self._threads["", 0, (1 << len(self._tokens)) - 1]
        self._states.add(((start_thread, 0),))

    def _transition(self, key: int) -> int:
        if (transition := self._transitions.get(key)) is None:
            state, symbol = divmod(key, 1 << SYMBOL_BITS)
            threads = self._states.items_in_order[state]
            if symbol < FIRST_KNOWN:
                transition = START << COUNT_BITS | threads[-1][1] + symbol
            else:
                moves = [(self._move(thread, symbol), lead) for thread, lead in threads]
                active = [
                    (extended, lead)
                    for (extended, _), lead in moves
                    if extended is not None
                ]
                active += [
                    (spawned, lead + 1)
                    for (_, spawned), lead in moves
                    if spawned is not None
                ]
                emitted = min(lead for _, lead in active)
                state = self._states[
                    tuple((thread, lead - emitted) for thread, lead in active)
                ]
                transition = state << COUNT_BITS | emitted
            self._transitions[key] = transition
        return transition

    def _move(self, thread: int, symbol: int) -> tuple[int | None, int | None]:
        """Return the thread extended by ``symbol``, and the one spawned if a token ends there."""
        if (move := self._moves.get(key := thread << SYMBOL_BITS | symbol)) is None:
            prefix, start, allowed = self._threads.items_in_order[thread]
            prefix = prefix + self._alphabet[symbol]
            end = start + allowed.bit_length()
            low = bisect_left(self._tokens, prefix, start, end)
            high = bisect_left(self._tokens, prefix + "\U0010ffff", low, end)
            allowed = allowed >> low - start & (1 << high - low) - 1
            spawned = None
            if allowed & 1 and self._tokens[low] == prefix:
                allowed = allowed - 1
                spawned = self._successor(low)
            extended = self._threads[prefix, low, allowed] if allowed else None
            move = self._moves[key] = extended, spawned
        return move

    def _successor(self, token: int) -> int:
        """Return the thread of all tokens that may follow ``token``.

        A candidate is excluded if a symbol at its left edge coexists with a symbol at the right
        edge of ``token`` and merges with it before either is merged within its own token. Rank ties
        go to the leftmost merge.
        """
        if token not in self._successors:
            by_left, by_symbol, by_token = self._bounds
            allowed = np.zeros(len(self._tokens), bool)
            allowed[by_token[1:] > by_token[:-1]] = True
            for edge in self._right_edges[by_token[token] : by_token[token + 1]]:
                merges = self._merges[
                    by_left[edge["symbol"]] : by_left[edge["symbol"] + 1]
                ]
                merges = merges[merges["rank"] < edge["next"]]
                edge_counts = (
                    by_symbol[merges["right"] + 1] - by_symbol[merges["right"]]
                )
                left_edges = self._left_edges[
                    ranges(by_symbol[merges["right"]], edge_counts)
                ]
                overlaps = (edge["since"] <= left_edges["until"]) & (
                    left_edges["since"] < edge["until"]
                )
                has_priority = merges["rank"].repeat(edge_counts) <= left_edges["next"]
                allowed[left_edges["token"][overlaps & has_priority]] = False
            mask = int.from_bytes(np.packbits(allowed, bitorder="little"), "little")
            self._successors[token] = self._threads["", 0, mask]
        return self._successors[token]


class _IdAllocator(dict):
    """A dict that assigns sequential ids to new keys."""

    def __init__(self) -> None:
        self.items_in_order = []

    def __missing__(self, key: tuple) -> int:
        return self.add(key)

    def add(self, key: tuple) -> int:
        """Assign the next id to a new key and return the id."""
        self[key] = len(self)
        self.items_in_order.append(key)
        return len(self) - 1


def _compute_suffix_counts(next_nodes: list[int], counts: list[int]) -> np.ndarray:
    """Sum the counts from each node to the end of its text, using pointer jumping."""
    next_nodes = np.array([*next_nodes, -1])
    counts = np.array([*counts, 0])
    while (next_nodes >= 0).any():
        counts = counts + counts[next_nodes]
        next_nodes = next_nodes[next_nodes]
    return counts
