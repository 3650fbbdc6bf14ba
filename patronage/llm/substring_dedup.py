"""Exact substring deduplication: removes every span that occurs earlier in the corpus.

See Lee et al. (2022), "Deduplicating training data makes language models better". The steps are:

1. Count the anchors of all windows. A window with a unique anchor cannot be a duplicate.
2. In each shard, build a suffix array and LCP array over the remaining spans. This finds the
   duplicates within the shard and produces a sorted run of its distinct windows.
3. Partition the runs by anchor and merge them across shards using binary search. Shards are merged
   ``fan_in`` at a time, which bounds the copies sent to one task even if a span is in every shard.
   Hot anchors with many distinct contexts are further partitioned by window content.
4. Shuffle the duplicates back to their shards and remove them.

Long texts are split across shards into parts that overlap by the window length minus one byte, so
each window belongs to exactly one part. Parts are only reassembled for the final span removal.

Hashes are only used to find candidates. Every removal is verified by a byte comparison.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.errors import SettingsError
from patronage.llm.kernels.anchors import Anchors
from patronage.llm.kernels.repeats import (
    DEDUPLICATED_SCHEMA,
    PART_SCHEMA,
    RUN_SCHEMA,
    MergeLevel,
    remove_long_text_spans,
    remove_shard_spans,
    merge_cell,
    search_shard,
)
from patronage.llm.shards import SHARD_BYTES, Shards


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    fan_in: int = 1024,
    hot_contexts: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Matches may overlap, never cross documents, and are evaluated on the original input.
    The remaining parameters only affect performance, not the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` as half-open byte
    ranges, and the ``kept`` bytes. These are binary because a removal may split a character.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by a hash of the
    text; among identical rows, one is treated as the original. In the final step, a very long text
    needs about five times its size in memory in a single task. Other columns are ignored, and empty
    input returns no rows.
    """
    if length < 8 or fan_in < 2:
        raise SettingsError("length must be at least 8 bytes, and fan_in at least 2")
    shards = Shards(docs, shard_bytes, overlap=length - 1)
    levels = [MergeLevel(min(fan_in, shards.count))]
    while levels[-1].span < shards.count:
        levels.append(MergeLevel(min(levels[-1].span * fan_in, shards.count)))

    anchor_counts = shards.counts_of(
        lambda texts: Anchors(texts, length).fingerprints(), most_shards=2
    )
    runs = shards.visit(
        anchor_counts,
        lambda rows, counts: search_shard(
            rows, counts, length, hot_contexts, levels[0]
        ),
        RUN_SCHEMA,
    )
    for next_level in [*levels[1:], None]:
        runs = _merge_runs(shards, runs, length, next_level)
    duplicates = runs.selectExpr("cell AS shard", "repeats")
    shard_results = shards.visit(
        duplicates,
        lambda rows, matches: remove_shard_spans(rows, matches, length),
        PART_SCHEMA,
    )
    return (
        _reassemble_documents(shard_results, shards.part_bytes)
        if shards.has_parts
        else shard_results.select(DEDUPLICATED_SCHEMA.names)
    )


def _reassemble_documents(shard_results: DataFrame, part_bytes: int) -> DataFrame:
    def merge_parts(parts: pa.Table) -> pa.Table:
        return remove_long_text_spans(parts, part_bytes)

    parts_by_doc = shard_results.where("part IS NOT NULL").groupBy("doc", "tie", "copy")
    unsplit_docs = shard_results.where("part IS NULL").select(DEDUPLICATED_SCHEMA.names)
    return unsplit_docs.union(
        parts_by_doc.applyInArrow(merge_parts, from_arrow_schema(DEDUPLICATED_SCHEMA))
    )


def _merge_runs(
    shards: Shards, runs: DataFrame, length: int, next_level: MergeLevel | None
) -> DataFrame:
    def merge(rows: pa.Table) -> pa.Table:
        return merge_cell(rows.select(RUN_SCHEMA.names), length, next_level)

    return shards.grouped(runs, "cell").applyInArrow(
        merge, from_arrow_schema(RUN_SCHEMA)
    )
