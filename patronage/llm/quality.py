"""Quality rules whose thresholds adapt to each language and source.

Each rule is a ratio of two counts, with a quantile sketch per language and source. A document
passes if its ratios lie within Tukey's outer fences for its group, on a log scale. The fences
reject outliers rather than a fixed fraction, so a clean source loses almost no documents.

Most texts have no symbols or repeats, and quartiles of 0 give no scale, so 0.5 is added to both
counts (the Haldane correction, 1956). A text without symbols then gets a rate below the smallest
one observable at its length, and text lengths set a group's scale until nonzero counts dominate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patronage.llm import quantile_sketch
from patronage.llm.corpus import or_empty, store, text_bytes
from patronage.llm.kernels.text_counts import COUNTS_TYPE, compute_text_counts
from patronage.operators.skew import join_lookup_table
from patronage.runtime import materialise

GROUP_KEYS = ["lang", "source"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """The ratio ``count`` / ``per``, both SQL over a text's counts. A zero count is never too high."""

    name: str
    count: str
    per: str
    is_two_sided: bool = False

    def ratio(self) -> Column:
        """Return the smoothed ratio used for sketching and evaluation. It is always positive."""
        return F.expr(f"({self.count} + 0.5D) / ({self.per} + 0.5D)")


@dataclass(frozen=True)
class QualityConfig:
    """Quality filter settings. Fences lie ``spreads`` interquartile ranges beyond the quartiles.

    The quartiles of a group of n texts are shrunk towards those of its language, with weights n and
    ``prior_texts``, and a language's are likewise shrunk towards the corpus's. Larger groups
    therefore rely more on their own statistics.

    In any group, a text fails if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. Such texts do not affect the fences.
    """

    rules: Sequence[QualityRule] = (
        QualityRule("word_length", "word_chars", "n_words", is_two_sided=True),
        QualityRule("symbols", "n_symbols", "n_words"),
        QualityRule("duplicate_lines", "n_dup_lines", "n_lines - n_dup_lines"),
        QualityRule("repeated_words", "n_repeat_words", "n_words - n_repeat_words"),
    )
    spreads: float = 3.0
    prior_texts: float = 100
    min_words: int = 50
    max_repeat_percent: int = 50


DEFAULT_QUALITY_CONFIG = QualityConfig()


def evaluate_quality(
    docs: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Return the id, counts and quality result of each row of ``docs`` (doc_id, text, lang, source).

    The result columns are ``base_failed``, ``broken`` (the names of the violated adaptive rules)
    and ``kept``. Words are split on ASCII whitespace. A null or empty text has no words and fails.
    A very long text needs about five times its size in memory. A null language or source is grouped
    under the empty string. Bounds are inclusive. Duplicate rows are all counted, other columns are
    ignored, and an empty input gives no rows.
    """
    counts_df = store(_with_text_counts(docs, config, F.col("doc_id")))
    evaluated = _judged(
        counts_df, fences(_build_rule_sketches(counts_df, config), config), config
    )
    return evaluated.select(
        "doc_id", *COUNTS_TYPE.names, "base_failed", "broken", "kept"
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Text counts are computed twice to avoid storing the texts.
    """
    thresholds = fences(sketch_quality_metrics(docs, config), config)
    evaluated = _judged(
        _with_text_counts(docs, config, F.struct("*").alias("row")), thresholds, config
    )
    return evaluated.where("kept").select("row.*")


def sketch_quality_metrics(
    docs: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Sketch each ``rule``'s ratio per group. Sketches from several tables can be unioned."""
    return _build_rule_sketches(_with_text_counts(docs, config), config)


def fences(
    sketches: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Return one row per group, with ``fences`` mapping each rule to ``low`` and ``high`` bounds."""
    blended = None
    for depth in range(len(GROUP_KEYS) + 1):
        keys = ["rule", *GROUP_KEYS[:depth]]
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, QUARTILES
        )
        if blended:
            parents = blended.select(*keys[:-1], F.struct(*QUARTILES).alias("parent"))
            quartiles = join_lookup_table(quartiles, parents, keys[:-1]).withColumns(
                _blend_quartiles(config.prior_texts)
            )
        blended = materialise(quartiles)

    # Widen the quartiles by the sketch's relative error so that no text between them can fail.
    q1 = F.col("q1") / (1 + quantile_sketch.RELATIVE_ACCURACY)
    q3 = F.col("q3") / (1 - quantile_sketch.RELATIVE_ACCURACY)
    fence_factor = (q3 / q1) ** config.spreads
    entry = F.struct(
        "rule",
        F.struct((q1 / fence_factor).alias("low"), (q3 * fence_factor).alias("high")),
    )
    bounds_by_rule = F.map_from_entries(F.collect_list(entry)).alias("fences")
    return materialise(blended.groupBy(*GROUP_KEYS).agg(bounds_by_rule))


def _blend_quartiles(prior_texts: float) -> dict[str, Column]:
    """Return the weighted geometric means of a group's quartiles and its ``parent``'s.

    As in a mixture distribution, the spread grows with the distance between the medians. Otherwise
    a group that differs from its parent could fall entirely outside fences halfway between the two.
    """
    weight = F.col("n") / (F.col("n") + prior_texts)
    parent = F.col("parent")
    q1, median, q3 = (
        F.col(name) ** weight * parent[name] ** (1 - weight) for name in QUARTILES
    )
    widening_factor = F.exp(
        weight * (1 - weight) * F.abs(F.ln(F.col("median") / parent["median"])) / 2
    )
    return {"q1": q1 / widening_factor, "median": median, "q3": q3 * widening_factor}


def _with_text_counts(
    docs: DataFrame, config: QualityConfig, *passthrough_columns: Column
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(COUNTS_TYPE))
    def text_counts_udf(texts: pa.Array) -> pa.Array:
        return compute_text_counts(texts)

    # Marked nondeterministic so that Spark does not inline the UDF into a later filter and run it twice.
    counts = text_counts_udf.asNondeterministic()(text_bytes()).alias("counts")
    counts_df = docs.select(*passthrough_columns, *map(or_empty, GROUP_KEYS), counts)
    too_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < config.min_words) | too_repetitive
    return (
        counts_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", base_failed)
    )


def _build_rule_sketches(counts_df: DataFrame, config: QualityConfig) -> DataFrame:
    ratios = F.explode(_build_rule_map(config, QualityRule.ratio)).alias(
        "rule", "value"
    )
    ratios_df = counts_df.where("NOT base_failed").select(*GROUP_KEYS, ratios)
    return materialise(
        quantile_sketch.build_sketch(ratios_df, [*GROUP_KEYS, "rule"], "value")
    )


def _judged(
    counts_df: DataFrame, thresholds: DataFrame, config: QualityConfig
) -> DataFrame:
    def is_violated(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        is_too_high = (rule.ratio() > bounds.high) & (F.expr(rule.count) > 0)
        return is_too_high | (F.lit(rule.is_two_sided) & (rule.ratio() < bounds.low))

    violations = F.array(
        *(F.when(is_violated(rule), rule.name) for rule in config.rules)
    )
    evaluated = join_lookup_table(counts_df, thresholds, GROUP_KEYS).withColumn(
        "broken", F.array_compact(violations)
    )
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND size(broken) = 0"))


def _build_rule_map(
    config: QualityConfig, value_fn: Callable[[QualityRule], Column]
) -> Column:
    names = F.array(*(F.lit(rule.name) for rule in config.rules))
    return F.map_from_arrays(names, F.array(*map(value_fn, config.rules)))
