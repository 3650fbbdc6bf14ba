"""Exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose gives every pairwise
intersection size. Most of that product can be pruned:

* Columns with a single entry contribute to no intersection, and rows with too few remaining columns
  cannot match. Identical rows are deduplicated.
* Rows are grouped into bounded blocks by their minimum column, co-locating most near-duplicates.
* Two blocks are multiplied only if they pass prefix and positional filtering (Bayardo, Ma and
  Srikant 2007; Xiao et al. 2008). Columns are ordered rarest first, so boilerplate comes last.
* Each block is first multiplied by itself and by the largest block in each of its prefix columns.
  After that, only products that could merge two components are computed, so the cost of a large
  near-duplicate cluster is linear in its size.
* Where many blocks still share a column, as with templated pages, pigeonhole signatures replace
  columns as the join key; see ``crowds``.

None of these steps causes false negatives. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.errors import SettingsError
from patronage.llm.components import connected_components
from patronage.llm.corpus import MAX_DOC_ID, row_key, store
from patronage.llm.crowds import RegroupedBlocks, regroup_hot_blocks
from patronage.llm.kernels.shingles import (
    LINK_SCHEMA,
    INCIDENCE_SCHEMA,
    all_shingles,
    block_links,
    incidence_rows,
)
from patronage.llm.shards import SHARD_BYTES, Shards
from patronage.operators.skew import (
    MAX_BROADCAST_KEYS,
    prefilter_by_join_keys,
    join_lookup_table,
    salted_join,
)
from patronage.runtime import materialise, repartition_for_compute

# Approximate number of blocks per side of the square tiles that partition a column's self-join.
TILE_BLOCKS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Shard and block sizes bound per-task memory. They do not affect the result.
    """

    words: int = 5
    threshold: float = 0.75
    shard_bytes: int = SHARD_BYTES
    block_rows: int = 512
    block_entries: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise SettingsError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)


DEFAULT_SIMILARITY = SimilarityConfig()


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the similarity graph's ``component_id`` for each row.

    A connected component is identified by its smallest id. ``count_links`` adds ``n_links``, the
    number of other rows that each row links to directly. This requires every block product, so its
    cost is quadratic in the number of distinct texts in a group.

    Text is tokenized on ASCII whitespace and A-Z is lower-cased. A text shorter than a shingle
    counts as one shingle; a null or blank text has none and matches nothing. Rows with duplicate
    ids are compared independently. A null id is never chosen for a component that has a non-null
    one. A very long text is still one matrix row, and needs about five times its size in task
    memory. Other columns are ignored, and empty input returns no rows.
    """
    rows = _assign_components(docs, similarity, count_links)
    component = F.coalesce(F.nullif(F.col("root.doc"), F.lit(MAX_DOC_ID)), "doc_id")
    extra_cols = ["n_links"] if count_links else []
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), *extra_cols
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. All other texts without words are kept.
    """
    key_counts = (
        _assign_components(docs, similarity, False).groupBy("node", "root").count()
    )
    duplicate_keys = key_counts.where("node != root OR count > 1")
    duplicate_keys = materialise(
        duplicate_keys.selectExpr("node", "node = root AS stays")
    )
    counts_by_is_root = dict(duplicate_keys.groupBy("stays").count().collect())
    if sum(counts_by_is_root.values()) <= MAX_BROADCAST_KEYS:
        duplicate_keys = F.broadcast(duplicate_keys)
    keyed_docs = docs.select(row_key().alias("node"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys, "node", "left_anti")
    if True in counts_by_is_root:
        duplicate_roots = keyed_docs.join(
            duplicate_keys.where("stays"), "node", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_roots.dropDuplicates(["node"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    rows = store(_build_incidence_rows(docs, similarity))
    blocks = store(_build_blocks(rows, similarity))
    sets = blocks.select(F.inline("members")).select("set_id", "node", "copies")
    if count_links:
        pairs = materialise(
            _unresolved_block_pairs(
                _split_by_dominant_component(_prefixes(blocks, similarity, None))
            )
        )
        links = _multiply(blocks, pairs, similarity, with_diagonal=True)
        roots = connected_components(links.select("node", "root"))
        sets = sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
    else:
        roots = _find_component_roots(blocks, similarity)
        sets = sets.withColumn("links", F.lit(0))
    sets = sets.join(roots, "node", "left").selectExpr(
        "set_id",
        "coalesce(root, node) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    rows = rows.drop("columns")
    linkable = salted_join(
        rows.where("set_id IS NOT NULL"), materialise(sets), ["set_id"], "inner"
    )
    singletons = rows.where("set_id IS NULL").withColumns(
        {"root": F.col("node"), "n_links": F.lit(0)}
    )
    return linkable.unionByName(singletons)


def _build_incidence_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    words = similarity.words
    ratio = similarity.ratio
    shards = Shards(docs, similarity.shard_bytes)
    counts = shards.counts_of(lambda texts: all_shingles(texts, words))
    return shards.visit(
        counts,
        lambda rows, freqs: incidence_rows(rows, freqs, words, ratio),
        INCIDENCE_SCHEMA,
    )


def _build_blocks(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group distinct rows into ``members`` arrays by minimum column, salting skewed keys."""
    min_weight = similarity.block_entries // similarity.block_rows
    sets = materialise(
        rows.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min("node").alias("first"),
            F.count("*").alias("copies"),
            F.min(F.when(F.col("columns").isNotNull(), F.col("node"))).alias("node"),
            F.min(F.array_min("columns")).alias("least"),
            F.max(F.greatest(F.array_size("columns"), F.lit(min_weight))).alias(
                "weight"
            ),
        )
    )
    n_parts = F.ceil(F.sum("weight") / similarity.block_entries).alias("parts")
    hot_keys = materialise(sets.groupBy("least").agg(n_parts).where("parts > 1"))
    block = F.xxhash64("least", F.pmod(F.xxhash64("set_id"), "parts")).alias("block")
    assignments = join_lookup_table(sets, hot_keys, ["least"]).select(
        "node", "first", "copies", block
    )
    assigned_rows = rows.where("columns IS NOT NULL").join(assignments, "node")
    member = F.struct(
        F.col("first").alias("node"), "set_id", "copies", "n_shingles", "columns"
    )
    return (
        repartition_for_compute(assigned_rows, "block")
        .groupBy("block")
        .agg(F.collect_list(member).alias("members"))
    )


def _find_component_roots(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    seed_pairs = materialise(
        _pair_with_largest_block(_prefixes(blocks, similarity, None))
    )
    links = _multiply(blocks, seed_pairs, similarity, with_diagonal=True)
    roots = connected_components(links.select("node", "root"))
    postings = _split_by_dominant_component(_prefixes(blocks, similarity, roots))
    entry_fraction = F.size("member.columns") / similarity.block_entries
    block_fraction = F.greatest(entry_fraction, F.lit(1 / similarity.block_rows))
    if regrouped := regroup_hot_blocks(
        blocks, postings, similarity.ratio, block_fraction
    ):
        new_blocks = regrouped.strays.union(regrouped.buckets.drop("group"))
        links = _multiply(
            new_blocks, seed_pairs.limit(0), similarity, with_diagonal=True
        )
        roots = connected_components(roots.union(links.select("node", "root")))
        blocks = regrouped.kept.union(new_blocks)
        postings = _split_by_dominant_component(
            _prefixes_and_signatures(regrouped, similarity, roots)
        )
    remaining_pairs = materialise(
        _unresolved_block_pairs(postings).join(
            seed_pairs, ["block", "larger"], "left_anti"
        )
    )
    if not remaining_pairs.count():
        return roots
    links = _multiply(blocks, remaining_pairs, similarity, with_diagonal=False)
    return connected_components(roots.union(links.select("node", "root")))


def _prefixes(
    blocks: DataFrame, similarity: SimilarityConfig, roots: DataFrame | None
) -> DataFrame:
    """Explode each row's prefix-filter columns, tagged with its block and component.

    Two rows can overlap only from their first shared column onward. This gives ``reach``, an upper
    bound on the size of a matching row.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    rank = F.struct(F.size("members").alias("rows"), "block").alias("rank")
    prefix_length = f"size(columns) - (n_shingles * {numerator} + {denominator - 1}) DIV {denominator} + 1"
    prefix_expr = f"slice(columns, 1, int({prefix_length})) AS head"
    rows = blocks.select(rank, F.inline("members"))
    rows = rows.selectExpr(
        "rank", "node", "n_shingles", "size(columns) AS n", prefix_expr
    )
    rows = (
        rows.join(roots, "node", "left")
        if roots
        else rows.withColumn("root", F.col("node"))
    )
    max_match_size = F.expr(
        f"bigint(n - pos) * {numerator + denominator} DIV {numerator} - n_shingles"
    )
    return rows.select("*", F.posexplode("head")).select(
        F.col("col").alias("column"),
        "rank",
        F.coalesce("root", "node").alias("root"),
        F.col("n_shingles").alias("size"),
        max_match_size.alias("reach"),
    )


def _prefixes_and_signatures(
    regrouped: RegroupedBlocks, similarity: SimilarityConfig, roots: DataFrame
) -> DataFrame:
    """Union prefix and signature entries.

    In the prefix entries, a hot group's rows with signatures count as one component, so they are
    paired with each other only by signature.
    """
    group_root = F.expr(f"named_struct('doc', {MAX_DOC_ID}, 'tie', crowd) AS root")
    labels = roots.join(regrouped.signed, "node", "left_anti")
    labels = labels.union(regrouped.signed.select("node", group_root))
    rank = F.struct(F.size("members").alias("rows"), "block").alias("rank")
    bucket_members = regrouped.buckets.where("group IS NOT NULL").select(
        "group", rank, F.inline("members")
    )
    signatures = bucket_members.join(roots, "node", "left").selectExpr(
        "group", "rank", "coalesce(root, node)", "n_shingles", str(MAX_DOC_ID)
    )
    return _prefixes(regrouped.kept.union(regrouped.strays), similarity, labels).union(
        signatures
    )


def _aggregate_by_block(prefixes: DataFrame, *keys: str) -> DataFrame:
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    return prefixes.groupBy("column", "rank", *keys).agg(*bounds)


def _pair_with_largest_block(prefixes: DataFrame) -> DataFrame:
    """Pair each block with the largest block in each of its prefix columns."""
    postings = materialise(_aggregate_by_block(prefixes))
    largest_block = F.max(F.struct("rank", "size", "reach")).alias("other")
    largest_by_column = postings.groupBy("column").agg(largest_block)
    return _filter_candidate_pairs(
        salted_join(postings, largest_by_column, ["column"], "inner")
    )


def _split_by_dominant_component(prefixes: DataFrame) -> DataFrame:
    """For columns with multiple components, flag blocks as inside or outside the dominant one."""
    postings = materialise(_aggregate_by_block(prefixes, "root"))
    component_counts = postings.groupBy("column", "root").count().groupBy("column")
    column_stats = component_counts.agg(
        F.max(F.struct("count", "root")).alias("most"), F.sum("count").alias("n")
    )
    derived_cols = {
        "is_outside": F.col("root") != F.col("most.root"),
        "n_outside": F.col("n") - F.col("most.count"),
        "tiles": F.ceil(F.col("n") / TILE_BLOCKS),
    }
    with_stats = salted_join(
        postings, column_stats.where("n > most.count"), ["column"], "inner"
    )
    return materialise(
        _aggregate_by_block(with_stats.withColumns(derived_cols), *derived_cols)
    )


def _unresolved_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair blocks that share a column, unless both entries are in its dominant component."""
    hash_tile = F.expr("pmod(xxhash64(rank), tiles)")
    all_tiles = F.expr("explode(sequence(0, tiles - 1))")
    left = postings.select("*", hash_tile.alias("down"), all_tiles.alias("across"))
    other = F.struct("rank", "size", "reach").alias("other")
    non_dominant = postings.where("is_outside")
    right = non_dominant.select(
        "column", all_tiles.alias("down"), hash_tile.alias("across"), other
    )
    join_keys = ["column", "down", "across"]
    return _filter_candidate_pairs(
        repartition_for_compute(left, *join_keys).join(right, join_keys)
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct block pairs that satisfy both size bounds, excluding self-pairs."""
    return (
        pairs.where(
            "rank != other.rank AND size <= other.reach AND other.size <= reach"
        )
        .selectExpr(
            "least(rank, other.rank).block AS block",
            "greatest(rank, other.rank).block AS larger",
        )
        .distinct()
    )


def _multiply(
    blocks: DataFrame,
    pairs: DataFrame,
    similarity: SimilarityConfig,
    with_diagonal: bool,
) -> DataFrame:
    """Multiply block pairs and return their links. Relies on AQE to split skewed join partitions."""
    ratio = similarity.ratio
    left = prefilter_by_join_keys(blocks.toDF("block", "left"), pairs, ["block"])
    right = prefilter_by_join_keys(blocks.toDF("larger", "right"), pairs, ["larger"])
    operands = pairs.join(left, "block").join(right, "larger").select("left", "right")
    if with_diagonal:
        null_members = F.lit(None).cast(blocks.schema["members"].dataType)
        operands = operands.union(
            blocks.where("size(members) > 1").select("members", null_members)
        )
    links = operands.mapInArrow(
        lambda rows: block_links(rows, ratio), from_arrow_schema(LINK_SCHEMA)
    )
    return materialise(links)
