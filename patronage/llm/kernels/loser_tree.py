"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

from patronage.llm.kernels.arrays import slices_by_key


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs, using one comparison per item per tree level.

    Each internal node stores the run that lost its comparison, so advancing the winning run only
    replays the path from its leaf to the root.
    """
    iterators = list(map(iter, runs))
    n_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if n_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), winner + n_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def merge_table(
    table: pa.Table, run_column: str, sort_columns: Sequence[str]
) -> pa.Table:
    """Merge the sorted runs stored consecutively in a table and identified by ``run_column``."""

    def iter_sort_keys(run_slice: slice) -> Iterator[tuple]:
        for start in range(run_slice.start, run_slice.stop, 256):
            row_indices = range(start, min(start + 256, run_slice.stop))
            columns = (
                table[name][start : row_indices.stop].to_pylist()
                for name in sort_columns
            )
            yield from zip(*columns, row_indices, strict=True)

    runs = [
        iter_sort_keys(run_slice)
        for _, run_slice in slices_by_key(table[run_column].to_numpy())
    ]
    return table.take([item[-1] for item in merge_runs(runs)])
