"""Token count estimates for budgeting, as Spark SQL expressions that need no Python workers."""

from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

TokenEstimator = Callable[[Column], Column]


def byte_bound(text: Column) -> Column:
    """Return an upper bound on tokens, assuming at most one per byte plus a leading space."""
    return F.octet_length(text) + 1


def build_vocabulary_estimator(
    model_path: str, headroom: float = 0.15
) -> TokenEstimator:
    """Build a token estimator using greedy longest-match against a SentencePiece vocabulary.

    The model's actual merges usually produce a few percent more tokens, so the count is scaled up
    by ``headroom`` and capped at ``byte_bound``. ``model_path`` must be a local file.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = (
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    )
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in piece_ids
    }
    pattern = f"(?s){_build_longest_match_pattern(pieces)}|."

    def estimate_tokens(text: Column) -> Column:
        latin1_text = F.decode(F.concat(F.lit(" "), text).cast("binary"), "ISO-8859-1")
        match_count = F.octet_length(F.regexp_replace(latin1_text, pattern, "x"))
        return F.least(F.ceil(match_count * (1 + headroom)), byte_bound(text))

    return estimate_tokens


def _build_longest_match_pattern(pieces: Collection[bytes]) -> str:
    """Build a trie-structured regex for ``pieces``, with the largest branches first."""
    suffixes = defaultdict(list)
    for piece in filter(None, pieces):
        suffixes[piece[:1]].append(piece[1:])
    branches = [
        (prefix.decode() if prefix.isalnum() else f"\\x{prefix.hex()}")
        + _build_longest_match_pattern(suffixes[prefix])
        for prefix in sorted(
            suffixes, key=lambda prefix: (-len(suffixes[prefix]), prefix)
        )
    ]
    if b"" in pieces:
        return f"(?:{'|'.join(branches)}|)" if branches else ""
    return f"(?:{'|'.join(branches)})" if branches[1:] else branches[0]
