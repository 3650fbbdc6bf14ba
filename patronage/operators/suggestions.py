"""Item-to-item similarity, product recommendations and their evaluation on the holdout period."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from patronage.functions.basics import total
from patronage.kernels.suggestions import select_top_candidates, tally_pairs
from patronage.operators.periods import Periods
from patronage.operators.skew import (
    MAX_BROADCAST_KEYS,
    prefilter_by_join_keys,
    join_lookup_table,
    salted_join,
)
from patronage.runtime import materialise, repartition_for_compute

NUM_RECOMMENDATIONS = 5
AFFINITIES_PER_BLOCK = 1_000_000
OWNED_PER_BLOCK = 1_000_000
TILE_ARTICLES = 512
BASKET_KEYS = ["customer_id", "invoice_no"]


def build_basket_tiles(items: DataFrame) -> DataFrame:
    """Split baskets into ``articles`` by ``candidates`` tiles that cover each ordered pair once.

    A typical basket fits in one tile. A large one, such as an order of the whole catalogue, is split
    into chunks of ``TILE_ARTICLES``, and each pair of chunks is distributed as a separate tile.
    """
    # Sort so that the slices are deterministic across task retries.
    basket_products = F.sort_array(F.collect_set("stock_code")).alias("held")
    baskets = (
        items.dropna(subset="stock_code").groupBy(*BASKET_KEYS).agg(basket_products)
    )
    offsets = F.sequence(F.lit(1), F.size("held"), F.lit(TILE_ARTICLES))
    tiles = baskets.withColumn("row", F.explode(offsets)).withColumn(
        "column", F.explode(offsets)
    )
    tiles = tiles.select(
        F.xxhash64(*BASKET_KEYS, "row", "column").alias("tile"),
        F.slice("held", "row", TILE_ARTICLES).alias("articles"),
        F.slice("held", "column", TILE_ARTICLES).alias("candidates"),
    )
    return repartition_for_compute(tiles, "tile").drop("tile")


def compute_item_similarities(items: DataFrame) -> DataFrame:
    """Compute the cosine similarity over baskets of each ``stock_code`` and ``candidate`` pair.

    Products are deduplicated within each basket. Co-occurrences are counted in the task that
    processes the tile, and only arrays of those counts are shuffled, for one direction of each pair.
    """
    partial_counts = build_basket_tiles(items).mapInArrow(
        tally_pairs,
        "stock_code string, lot int, candidates array<string>, counts array<int>",
    )
    pairs = repartition_for_compute(partial_counts, "stock_code", "lot").selectExpr(
        "stock_code", "lot", "counts", "posexplode(candidates) AS (place, candidate)"
    )
    pair_counts = pairs.groupBy("stock_code", "lot", "candidate").agg(
        F.expr("sum(counts[place]) count")
    )
    forward_pairs = materialise(pair_counts.drop("lot"))
    reverse_pairs = forward_pairs.filter("stock_code != candidate").toDF(
        "candidate", "stock_code", "count"
    )
    cooccurrences = forward_pairs.unionByName(reverse_pairs)
    item_counts = materialise(
        forward_pairs.filter("stock_code = candidate").drop("candidate")
    )
    for join_key in ("stock_code", "candidate"):
        cooccurrences = join_lookup_table(
            cooccurrences, item_counts.toDF(join_key, f"with_{join_key}"), [join_key]
        )
    cosine_expr = "count / sqrt(double(with_stock_code) * with_candidate) AS affinity"
    return cooccurrences.selectExpr("stock_code", "candidate", cosine_expr)


def recommend_products(
    customers: DataFrame, clean_df: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products by similarity to their purchases.

    Scores are the sparse product of the customer-product matrix and the similarity matrix.
    Customers are hash-partitioned by ``band`` and candidates by ``strip``, with partition counts
    based on actual row counts. An entry is replicated only to blocks where its product has a match
    on the other side, and each block emits only its top candidates per customer.
    """
    items = clean_df.select(*BASKET_KEYS, "stock_code").dropna()
    purchases = (
        prefilter_by_join_keys(items, customers, ["customer_id"])
        .drop("invoice_no")
        .distinct()
    )
    purchases = materialise(purchases.join(customers, "customer_id", "left_semi"))
    similarities = materialise(compute_item_similarities(items))
    purchases, num_bands = _assign_hash_partitions(
        purchases, "customer_id", OWNED_PER_BLOCK, "band"
    )
    similarities, num_strips = _assign_hash_partitions(
        similarities, "candidate", AFFINITIES_PER_BLOCK, "strip"
    )

    def score_block(
        block_purchases: pa.Table, block_similarities: pa.Table
    ) -> pa.Table:
        return select_top_candidates(block_purchases, block_similarities, count)

    # Self-similarity routes a purchased product to the partition that must exclude it as a candidate.
    left = _replicate_to_blocks(purchases, similarities, "strip", num_strips)
    right = _replicate_to_blocks(similarities, purchases, "band", num_bands)
    candidates = left.cogroup(right).applyInArrow(
        score_block, "customer_id string, stock_code string, score double"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "stock_code"
    )
    rank = F.row_number().over(rank_window)
    ranked = candidates.select(
        "customer_id", rank.alias("suggestion_rank"), "stock_code", "score"
    )
    return ranked.filter(F.col("suggestion_rank") <= count)


def compute_holdout_uptake(
    recommendations: DataFrame, clean_df: DataFrame, periods: Periods
) -> DataFrame:
    """Count, per rank, the ``recommendations`` made at the split that were bought in the holdout.

    A recommendation is ``testable`` if the customer bought anything in the holdout, and ``taken`` if
    they bought that product. ``usually_taken`` is the baseline expected from the products' purchase
    rates among all returning customers who had not bought them before. ``lift`` over this baseline
    controls for product popularity, but not for some customers trying more products than others.
    """
    lines = clean_df.dropna(subset=[*BASKET_KEYS, "stock_code", "invoice_date"])
    holdout_revenue = F.sum(F.when(periods.in_holdout(), F.col("order_revenue"))).alias(
        "revenue"
    )
    bought_in_training = F.bool_or(periods.in_training()).alias("owned")
    is_returning = F.expr("owned AND revenue IS NOT NULL AS came_back")
    buyers = (
        lines.groupBy("customer_id")
        .agg(bought_in_training, holdout_revenue)
        .select("customer_id", is_returning)
    )
    returning_buyers = materialise(buyers.filter("came_back"))

    # Any product counts towards a customer returning, but only recommended ones need buyers and rates.
    recommendations = materialise(recommendations)
    products = materialise(recommendations.select("stock_code").distinct())
    product_lines = prefilter_by_join_keys(lines, products, ["stock_code"])
    purchases = materialise(
        product_lines.groupBy("customer_id", "stock_code").agg(
            bought_in_training, holdout_revenue
        )
    )
    rate = F.expr(
        f"try_divide(count_if(NOT owned), {returning_buyers.count()} - count_if(owned)) AS rate"
    )
    baseline_rates = (
        purchases.join(returning_buyers, "customer_id").groupBy("stock_code").agg(rate)
    )

    # Best sellers are hot keys, so aggregate the outcomes before joining the rates.
    count_cols = {"suggestions": "*", "testable": "came_back", "taken": "revenue"}
    count_exprs = (F.count(column).alias(name) for name, column in count_cols.items())
    outcomes = (
        recommendations.join(returning_buyers, "customer_id", "left")
        .join(
            purchases.filter("revenue IS NOT NULL"),
            ["customer_id", "stock_code"],
            "left",
        )
        .groupBy("suggestion_rank", "stock_code")
        .agg(*count_exprs, F.sum("revenue").alias("sold"))
    )
    agg_exprs = (
        *(F.sum(name).alias(name) for name in count_cols),
        total(F.col("testable") * F.col("rate")).alias("usually_taken"),
        total("sold").alias("revenue"),
    )
    rank_metrics = (
        outcomes.join(baseline_rates, "stock_code", "left")
        .groupBy("suggestion_rank")
        .agg(*agg_exprs)
    )
    denominators = {"hit_rate": "testable", "lift": "usually_taken"}
    return rank_metrics.withColumns(
        {name: F.try_divide("taken", column) for name, column in denominators.items()}
    )


def _assign_hash_partitions(
    materialised_df: DataFrame, key: str, rows_per_partition: int, part: str
) -> tuple[DataFrame, int]:
    num_partitions = math.ceil(max(materialised_df.count(), 1) / rows_per_partition)
    return (
        materialised_df.withColumn(
            part, F.pmod(F.xxhash64(key), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _replicate_to_blocks(
    df: DataFrame, other_df: DataFrame, other_partition_col: str, parts: int
) -> GroupedData:
    """Replicate each row to every ``other_df`` partition containing its product, and group by block."""
    target_partitions = other_df.groupBy("stock_code").agg(
        F.collect_set(other_partition_col).alias(other_partition_col)
    )
    if (
        target_partitions := materialise(target_partitions)
    ).count() * parts <= MAX_BROADCAST_KEYS:
        replicated = df.join(F.broadcast(target_partitions), "stock_code")
    else:
        replicated = salted_join(df, target_partitions, ["stock_code"], "inner")
    replicated = replicated.withColumn(
        other_partition_col, F.explode(other_partition_col)
    )
    block_id = F.shiftleft("band", 32) + F.col("strip")
    return repartition_for_compute(
        replicated.withColumn("block", block_id).drop("band", "strip"), "block"
    ).groupBy("block")
