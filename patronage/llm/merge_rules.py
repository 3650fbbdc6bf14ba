"""Compiles a SentencePiece BPE vocabulary into the tables used to build its transducer."""

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
from sentencepiece import SentencePieceProcessor

MERGE_DTYPE = np.dtype([("left", "i4"), ("right", "i4"), ("rank", "f4")])

# One step in a token's merge sequence: the symbol at one of its edges, the rank of the next merge,
# and the maximum rank reached before and after that merge.
EDGE_DTYPE = np.dtype(
    [
        ("token", "i4"),
        ("symbol", "i4"),
        ("next", "f4"),
        ("since", "f4"),
        ("until", "f4"),
    ]
)


def compile_rules(
    model: SentencePieceProcessor,
) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Return the sorted tokens, merges sorted by left symbol, and left and right edge tables."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
    token_ids = {token: token_id for token_id, token in enumerate(sorted(ranks))}
    merges, left_edges, right_edges = [], [], []
    for token, token_id in token_ids.items():
        splits = ((token[:i], token[i:]) for i in range(1, len(token)))
        valid_splits = ((a, b) for a, b in splits if a in ranks and b in ranks)
        merges += ((token_ids[a], token_ids[b], ranks[token]) for a, b in valid_splits)
        steps = list(_iter_merge_steps(token, ranks))
        if steps[-1][0] == token:
            left_edges += (
                (token_id, token_ids[first], *step_ranks)
                for first, _, *step_ranks in steps
            )
            right_edges += (
                (token_id, token_ids[last], *step_ranks)
                for _, last, *step_ranks in steps
            )
    left_edges.sort(key=lambda edge: edge[1])
    edges = [np.array(side, EDGE_DTYPE) for side in (left_edges, right_edges)]
    return list(token_ids), np.array(sorted(merges), MERGE_DTYPE), edges


def _iter_merge_steps(text: str, ranks: Mapping[str, float]) -> Iterator[tuple]:
    """Yield the edge symbols and ranks at each step, merging the leftmost lowest-rank pair."""
    symbols, max_rank = list(text), -np.inf
    while True:
        pair_ranks = [ranks.get(a + b, np.inf) for a, b in itertools.pairwise(symbols)]
        best_rank = min(pair_ranks, default=np.inf)
        yield symbols[0], symbols[-1], best_rank, max_rank, (
            max_rank := max(max_rank, best_rank)
        )
        if best_rank == np.inf:
            return
        index = pair_ranks.index(best_rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
