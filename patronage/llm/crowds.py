"""Avoid pairwise block products in a similarity join when many blocks share common columns.

These hot groups arise when pages are generated from one template with little variation. Their rows
are assigned signatures by ``kernels.templates`` and regrouped into one bucket per signature. Any
two matching rows with signatures then share a bucket, so they need not be compared elsewhere. Rows
that the signatures do not cover move to separate blocks and are compared as usual.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from patronage.llm.components import connected_components
from patronage.llm.corpus import store
from patronage.llm.kernels.arrays import rows_to_table
from patronage.llm.kernels.templates import (
    TEMPLATE_TYPE,
    select_template,
    compute_signatures,
)
from patronage.operators.skew import (
    prefilter_by_join_keys,
    join_lookup_table,
    salted_join,
)
from patronage.runtime import materialise, repartition_for_compute

# Below this many blocks, pairwise multiplication is cheaper than regrouping.
MIN_HOT_BLOCKS = 8
SAMPLE_ROWS, SAMPLE_ENTRIES = 1024, 1 << 21
# Groups that fill less than this fraction of a block are pooled with others.
POOLED_SHARE = 0.5
GROUP_TEMPLATE_SCHEMA = pa.schema({"crowd": "int64", "template": TEMPLATE_TYPE})


@dataclass(frozen=True)
class RegroupedBlocks:
    """The result of regrouping the rows of hot blocks by signature.

    ``kept`` holds the original blocks, minus the rows moved to ``strays`` for lack of signatures.
    ``buckets`` holds additional blocks of rows with signatures, with ``group`` set if a signature
    spans several blocks. ``signed`` maps each ``node`` with signatures to its hot group (``crowd``).
    """

    kept: DataFrame
    strays: DataFrame
    buckets: DataFrame
    signed: DataFrame


def regroup_hot_blocks(
    blocks: DataFrame, sides: DataFrame, threshold: Fraction, fill_fraction: Column
) -> RegroupedBlocks | None:
    """Regroup the hot blocks in ``sides`` by signature, or return None if that would save no work.

    ``fill_fraction`` is the fraction of a block's capacity that a ``member`` occupies.
    """
    if not (hot_groups := _find_hot_groups(sides)):
        return None
    hot_blocks = materialise(
        prefilter_by_join_keys(blocks, hot_groups, ["block"]).join(hot_groups, "block")
    )
    if (templates := _learn_templates(hot_blocks, threshold, fill_fraction)).isEmpty():
        return None

    @F.arrow_udf(from_arrow_type(signature_lists := pa.list_(pa.list_(pa.int64()))))
    def signatures_udf(members: pa.Array, template: pa.Array) -> pa.Array:
        pairs = zip(members, template.to_pylist(), strict=True)
        return pa.array(
            [compute_signatures(rows.values, spec, threshold) for rows, spec in pairs],
            signature_lists,
        )

    rows = salted_join(hot_blocks, templates, ["crowd"], "inner")
    rows = rows.withColumnRenamed("members", "member")
    rows = rows.withColumn("signatures", signatures_udf("member", "template"))
    rows = store(
        rows.select("block", "crowd", F.inline(F.arrays_zip("member", "signatures")))
    )
    covered = rows.where("signatures IS NOT NULL")
    uncovered = rows.where("signatures IS NULL")
    covered_blocks = _aggregate_blocks(covered)
    unchanged_blocks = blocks.join(
        rows.select("block").distinct(), "block", "left_anti"
    )
    fallback_rows = uncovered.select(
        F.array_min("member.columns").alias("group"), "member"
    )
    buckets = covered.select("*", F.explode("signatures").alias("signature"))
    buckets = buckets.select(F.xxhash64("crowd", "signature").alias("group"), "member")
    return RegroupedBlocks(
        store(unchanged_blocks.unionByName(covered_blocks)),
        _pack_blocks(fallback_rows, fill_fraction, "stray", least_rows=1).drop("group"),
        _pack_blocks(buckets, fill_fraction, "bucket", least_rows=2),
        covered.select("member.node", "crowd"),
    )


def _find_hot_groups(sides: DataFrame) -> DataFrame | None:
    """Assign a hot group (``crowd``) to each block with a column shared by many unresolved blocks."""
    hot_entries = sides.where(F.col("n_outside") >= MIN_HOT_BLOCKS).select(
        "column", "rank.block"
    )
    if hot_entries.isEmpty():
        return None
    min_blocks = hot_entries.groupBy("column").agg(F.min("block").alias("leader"))
    components = connected_components(
        salted_join(hot_entries, min_blocks, ["column"], "inner").drop("column")
    )
    endpoints = F.explode(F.array("node", "root")).alias("block")
    return materialise(
        components.select(endpoints, F.col("root").alias("crowd")).distinct()
    )


def _learn_templates(
    hot_blocks: DataFrame, threshold: Fraction, fill_fraction: Column
) -> DataFrame:
    def learn_template(sample: pa.Table) -> pa.Table:
        group_id = sample["crowd"][0].as_py()
        num_blocks = sample["blocks"][0].as_py()
        members = sample.sort_by("draw")["member"].combine_chunks()
        template = select_template(members, num_blocks, threshold)
        return rows_to_table(
            [(group_id, template)] if template else [], GROUP_TEMPLATE_SCHEMA
        )

    rows = hot_blocks.select("crowd", F.explode("members").alias("member"))
    entry_interval = F.sum(F.size("member.columns")) / SAMPLE_ENTRIES
    sample_interval = F.ceil(
        F.greatest(F.count("*") / SAMPLE_ROWS, entry_interval)
    ).alias("every")
    sizes = materialise(
        rows.groupBy("crowd").agg(
            sample_interval, F.ceil(F.sum(fill_fraction)).alias("blocks")
        )
    )
    rows = join_lookup_table(rows, sizes, ["crowd"]).withColumn(
        "draw", F.xxhash64("member.set_id")
    )
    sample = rows.where(f"blocks >= {MIN_HOT_BLOCKS} AND draw % every = 0")
    return materialise(
        sample.groupBy("crowd").applyInArrow(
            learn_template, from_arrow_schema(GROUP_TEMPLATE_SCHEMA)
        )
    )


def _pack_blocks(
    rows: DataFrame, fill_fraction: Column, kind: str, least_rows: int
) -> DataFrame:
    """Pack rows into size-bounded blocks, each holding either whole groups or part of one ``group``."""
    sizes = rows.groupBy("group").agg(
        F.sum(fill_fraction).alias("fill"), F.count("*").alias("n")
    )
    sizes = materialise(sizes.where(F.col("n") >= least_rows))
    is_pooled = F.col("fill") < POOLED_SHARE
    (num_pools,) = sizes.where(is_pooled).agg(F.ceil(F.sum("fill"))).first()
    pool_id = F.xxhash64(
        F.lit(kind), F.pmod(F.xxhash64("group"), F.lit(num_pools or 1))
    )
    shard_id = F.xxhash64(
        F.lit(kind), "group", F.pmod(F.xxhash64("member.set_id"), F.ceil("fill"))
    )
    assigned_rows = join_lookup_table(rows, sizes, ["group"]).where("fill IS NOT NULL")
    assigned_rows = assigned_rows.withColumn(
        "block", F.when(is_pooled, pool_id).otherwise(shard_id)
    )
    return store(
        _aggregate_blocks(
            assigned_rows, F.expr("max(if(fill > 1, group, NULL))").alias("group")
        )
    )


def _aggregate_blocks(assigned_rows: DataFrame, *agg_exprs: Column) -> DataFrame:
    members = F.collect_list("member").alias("members")
    return (
        repartition_for_compute(assigned_rows, "block")
        .groupBy("block")
        .agg(members, *agg_exprs)
    )
