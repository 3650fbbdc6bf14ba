"""Builds a corpus mixture from target weights over a hierarchy of domain, language and source.

The token budget is allocated top-down. Siblings split their parent's quota by weight, and any
shortfall is redistributed among them; it reaches the level above only when all are at capacity.
Each leaf then samples its documents in a seeded order, over multiple epochs if needed, until its
quota is met. Texts are never sorted, and are not shuffled as long as the leaves can be broadcast.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import SettingsError
from patronage.llm.corpus import or_empty
from patronage.operators.skew import join_lookup_table
from patronage.runtime import materialise

LEVELS = ("domain", "lang", "source")
LEAF_KEYS = ["lang", "source"]
SAMPLING_HASH_RANGE = 2**62


@dataclass(frozen=True)
class MixtureConfig:
    """Weights, token budget and sampling settings for a mixture.

    ``domains`` maps sources to domains; unmapped sources belong to 'other'. ``weights`` gives, for
    each level, each name's weight relative to its siblings. Weights default to 1, and 0 excludes a
    name. The budget is ``tokens`` if set, otherwise the fraction ``share`` of the corpus's tokens.
    No leaf is read more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values += [self.tokens or 0, self.share, self.max_epochs]
        if not all(0 <= value < math.inf for value in values):
            raise SettingsError(
                "weights, budget and epochs must be finite and not negative"
            )
        if set(self.weights) - set(LEVELS):
            raise SettingsError(f"weights can only be given for {', '.join(LEVELS)}")


class Mixture:
    """Samples ``docs`` (doc_id, text, lang, source) according to a ``MixtureConfig``.

    ``tokens`` is each row's token count, such as ``token_files.token_id_count``. It is computed
    once and materialised for all later steps. A null or negative count is treated as 0; such a row
    uses no budget and is sampled and repeated like its neighbours in the sampling order. Null,
    empty and very long texts pass through unchanged. A null language or source is treated as an
    empty string. Rows with the same id and text are sampled together. Other columns are preserved,
    and an input with no rows or no tokens gives an empty mixture.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig, tokens: Column) -> None:
        keys = [
            *map(or_empty, LEAF_KEYS),
            F.xxhash64("doc_id", "text").alias("identity"),
        ]
        self._recipe = config
        self._rows = docs.select(*keys, F.struct("*").alias("row"))
        token_count = F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens")
        self._lengths = materialise(docs.select(*keys, token_count))
        self._leaves = materialise(_allocate_quotas(self._lengths, config))

    def budget(self) -> DataFrame:
        """Return each leaf's path, ``n_docs``, available tokens (``supply``) and ``quota``."""
        return self._leaves

    def outcome(self) -> DataFrame:
        """Return the ``budget`` with the tokens actually sampled per leaf (``supplied``)."""
        sampled_tokens = F.sum(F.col("reads") * F.col("tokens")).alias("supplied")
        totals = self._with_reads(self._lengths).groupBy(*LEAF_KEYS).agg(sampled_tokens)
        return self._leaves.join(totals, LEAF_KEYS).select(
            *self._leaves.columns, "supplied"
        )

    def documents(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the sampled rows with all their columns, once per epoch in which they appear.

        A row is included if it starts within the quota, so a leaf exceeds its quota by less than
        the size of its last sample. ``epoch_column`` holds the zero-based epoch and overwrites any
        column of that name; pass None to omit it.
        """
        epoch = F.explode(F.sequence(F.lit(0), F.col("reads").cast("int") - 1)).alias(
            "epoch"
        )
        sampled = self._with_reads(self._rows).filter("reads > 0").select("row", epoch)
        if epoch_column:
            sampled = sampled.withColumn(
                "row", F.col("row").withField(epoch_column, F.col("epoch"))
            )
        return sampled.select("row.*")

    def _with_reads(self, df: DataFrame) -> DataFrame:
        is_in_last_epoch = F.coalesce(self._draw() <= F.col("last_draw"), F.lit(False))
        read_count = F.zeroifnull("epochs") + is_in_last_epoch.cast("int")
        return join_lookup_table(df, self._cuts, LEAF_KEYS).withColumn(
            "reads", read_count
        )

    def _draw(self) -> Column:
        """Return the seeded hash that orders rows in the final, partial epoch."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self._recipe.seed), "epochs", "identity"), 2
        )

    @cached_property
    def _cuts(self) -> DataFrame:
        """Each leaf's full ``epochs`` and the hash cutoff (``last_draw``) of its partial epoch.

        For a leaf of n rows, tokens are summed over sqrt(n) hash ranges, and only the range in
        which the quota is reached is sorted.
        """
        leaves = self._leaves.filter("quota > 0").selectExpr(
            *LEAF_KEYS,
            "quota DIV supply AS epochs",
            "quota % supply AS wanted",
            f"{SAMPLING_HASH_RANGE} DIV ceil(sqrt(n_docs)) AS width",
        )
        candidates = join_lookup_table(self._lengths, leaves, LEAF_KEYS).filter(
            "wanted > 0"
        )
        candidates = candidates.withColumn("draw", self._draw()).withColumn(
            "slice", F.expr("draw DIV width")
        )
        cutoff_ranges = materialise(_find_quota_cutoff(candidates, "slice"))
        boundary_rows = join_lookup_table(
            candidates.drop("wanted"), cutoff_ranges, [*LEAF_KEYS, "slice"]
        ).filter("wanted > 0")
        cutoffs = _find_quota_cutoff(boundary_rows, "draw").select(
            *LEAF_KEYS, F.col("draw").alias("last_draw")
        )
        return materialise(
            leaves.join(cutoffs, LEAF_KEYS, "left").select(
                *LEAF_KEYS, "epochs", "last_draw"
            )
        )


def _find_quota_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find each leaf's ``order_column`` value that reaches ``wanted``, and the tokens needed from it."""
    totals = df.groupBy(*LEAF_KEYS, "wanted", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEAF_KEYS).orderBy(order_column)
    ) - F.col("tokens")
    totals = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return totals.filter("wanted BETWEEN 1 AND tokens").select(
        *LEAF_KEYS, order_column, "wanted"
    )


def _allocate_quotas(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves = token_counts.groupBy(*LEAF_KEYS).agg(
        F.count("*").alias("n_docs"), F.sum("tokens").alias("supply")
    )
    leaves = leaves.withColumn(
        "domain", _lookup_setting(config.domains, "source", "other")
    )
    weights = {
        level: _lookup_setting(config.weights.get(level, {}), level, 1.0)
        for level in LEVELS
    }
    capacity = F.when(
        F.least(*weights.values()) > 0, F.floor(F.col("supply") * config.max_epochs)
    )
    leaves = materialise(leaves.withColumn("capacity", capacity))
    budget = config.tokens
    if budget is None:
        budget = round(config.share * (leaves.agg(F.sum("supply")).first()[0] or 0))

    parent_quotas = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes = leaves.filter("capacity > 0").groupBy(*parent_keys, level)
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", weights[level]
        )
        nodes = (
            nodes.join(parent_quotas, parent_keys)
            if parent_keys
            else nodes.withColumn("quota", F.lit(budget))
        )
        parent_quotas = _allocate_child_quotas(nodes, parent_keys, level)
    allocated = leaves.join(parent_quotas, list(LEVELS), "left").fillna(0, ["quota"])
    return allocated.select(*LEVELS, "n_docs", "supply", "quota")


def _allocate_child_quotas(
    nodes: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Split each parent's ``quota`` among its children by weight, capped at their capacities.

    Children saturate in order of capacity per unit of weight. Each prefix of that order implies an
    allocation rate for the remaining children, and the highest rate is the correct one. Quotas are
    then rounded by the largest remainder method, so they sum exactly to the parent's.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_order = F.struct(F.col("capacity") / F.col("weight"), level)
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(saturation_order)
    ) - F.col("capacity")
    rate = (F.col("quota") - preceding_capacity) / F.sum("weight").over(
        sibling_window.orderBy(saturation_order.desc())
    )
    exact_quota = F.least(
        "capacity", F.max("rate").over(sibling_window) * F.col("weight")
    )
    allocations = nodes.withColumn("rate", rate).withColumn("exact", exact_quota)
    allocations = allocations.withColumn("whole", F.floor("exact"))
    unallocated = F.least("quota", F.sum("capacity").over(sibling_window)) - F.sum(
        "whole"
    ).over(sibling_window)
    remainder_order = F.expr("whole = capacity"), F.expr("whole - exact"), level
    extra_token = (
        F.row_number().over(sibling_window.orderBy(*remainder_order)) <= unallocated
    ).cast("long")
    return allocations.select(
        *parent_keys, level, (F.col("whole") + extra_token).alias("quota")
    )


def _lookup_setting(values: Mapping, key_column: str, default: str | float) -> Column:
    value_type = "string" if isinstance(default, str) else "double"
    lookup_map = F.from_json(
        F.lit(json.dumps(dict(values))), f"map<string, {value_type}>"
    )
    return F.coalesce(F.try_element_at(lookup_map, F.col(key_column)), F.lit(default))
