"""The blocked Jaccard join finds the same links and components as an all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import jaccard_join, shards
from patronage.llm.components import connected_components
from patronage.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
)
from patronage.llm.kernels.shingles import count_overlaps
from patronage.llm.kernels.templates import compute_signatures
from patronage.llm.queries import near_copy_groups
from patronage.runtime import create_local_df
from tests.llm.corpora import (
    as_multiset,
    documents,
    replace_words,
    edge_case_texts,
    random_text,
    write_corpus,
)

TINY_BLOCKS = {"shard_bytes": 30_000, "block_rows": 3, "block_entries": 300}


def reference_jaccard_join(rows, config):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        n = config.words
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    def is_similar(a, b):
        return a and (overlap := len(a & b)) >= config.ratio * (
            len(a) + len(b) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    links = [
        {idx for idx, b in enumerate(shingle_sets) if is_similar(a, b)}
        for a in shingle_sets
    ]
    for idx, (doc_id, _) in enumerate(rows):
        group = {idx}
        while (expanded := group.union(*(links[member] for member in group))) != group:
            group = expanded
        component = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingle_sets[idx]), component, len(links[idx] - {idx})


def near_duplicate_rows():
    """Build near-duplicates on both sides of the threshold, a long chain and boilerplate texts."""
    chain = random_text(1, 400).split()
    boilerplate = random_text(2, 50)
    texts = [" ".join(chain[start : start + 60]) for start in range(0, 200, 7)]
    texts += [replace_words(random_text(3 + n % 2, 90), n, n % 5) for n in range(60)]
    texts += [f"{random_text(100 + n % 25, n % 22)} {boilerplate}" for n in range(50)]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é"]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_texts()]


@pytest.mark.parametrize("columns", [5, 5000])
def test_sparse_product_matches_dense_product(columns):
    rng = np.random.default_rng(0)
    densities = rng.choice([0.005, 0.6], columns)
    left, right = (rng.random((n_rows, columns)) < densities for n_rows in (70, 90))
    sparse_inputs = (
        pa.array([np.flatnonzero(row) for row in side]) for side in (left, right)
    )
    assert (count_overlaps(*sparse_inputs) == left.astype(int) @ right.T).all()


def test_connected_components_of_shuffled_path_and_star(spark):
    path = random.Random(0).sample(range(100, 130), 30)
    edges = [*zip(path, path[1:]), *((50, leaf) for leaf in range(10)), (70, 70)]
    actual = connected_components(create_local_df(spark, edges, "a long, b long"))
    expected = [(node, 100) for node in range(101, 130)] + [
        (n, 0) for n in (*range(1, 10), 50)
    ]
    assert as_multiset(actual) == as_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "a b c d e f g", "p q r s t u v", "p q r s t u"]
    actual = find_similar_groups(documents(spark, enumerate(texts)))
    assert as_multiset(actual) == as_multiset(
        [(0, 4, 0), (1, 3, 0), (2, 3, 2), (3, 2, 3)]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(**TINY_BLOCKS)],
    ids=["whole", "tiny"],
)
def test_components_are_independent_of_block_size(spark, similarity):
    actual = find_similar_groups(documents(spark, near_duplicate_rows()), similarity)
    assert as_multiset(actual) == as_multiset(
        row[:3] for row in reference_jaccard_join(near_duplicate_rows(), similarity)
    )


def test_count_links_option_counts_every_link(spark):
    config = SimilarityConfig(words=3, threshold=0.8, **TINY_BLOCKS)
    actual = find_similar_groups(
        documents(spark, near_duplicate_rows()), config, count_links=True
    )
    assert as_multiset(actual) == as_multiset(
        reference_jaccard_join(near_duplicate_rows(), config)
    )


@pytest.fixture
def sizes(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of diagonal blocks and block pairs in each multiplication."""
    original_multiply = jaccard_join._multiply
    product_counts = []

    def multiply_spy(blocks, pairs, similarity, with_diagonal):
        product_counts.append((blocks.count() * with_diagonal, pairs.count()))
        return original_multiply(blocks, pairs, similarity, with_diagonal)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    return product_counts


def filled_in(choices) -> str:
    """Render a 200-word page template, filling each of its 20 slots with one of four words."""
    words = [f"w{n}" for n in range(200)]
    words[5::10] = [f"slot{slot}is{choice}" for slot, choice in enumerate(choices)]
    return " ".join(words)


def template_choices(count: int) -> np.ndarray:
    """Generate random slot choices; every tenth row differs from the previous in 3 to 8 slots."""
    rng = np.random.default_rng(count)
    choices = rng.integers(0, 4, (count, 20))
    for row in range(1, count, 10):
        choices[row] = (
            choices[row - 1] + (rng.permutation(20) < rng.integers(3, 9))
        ) % 4
    return choices


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(),
    st.integers(0, 3),
    st.integers(1, 2),
    st.fractions(0.5, 1, max_denominator=9),
)
def test_signatures_of_similar_rows_overlap_for_any_slot_values(
    rng, tolerance, extra_parts, ratio
):
    slots = np.arange(36).reshape(6, 3, 2).tolist()
    chosen = (
        {col for slot in slots for col in slot[rng.choice([0, 0, 1])]} for _ in range(9)
    )
    shingle_sets = [
        columns ^ set(rng.sample(range(40), rng.randrange(3))) for columns in chosen
    ]
    rows = pa.array(
        [{"columns": list(cols), "n_shingles": len(cols)} for cols in shingle_sets]
    )
    template = {
        "slots": slots,
        "tolerance": tolerance,
        "parts": tolerance + extra_parts,
    }
    with_signatures = [
        row
        for row in zip(shingle_sets, compute_signatures(rows, template, ratio))
        if row[1] is not None
    ]
    for (a, sigs_a), (b, sigs_b) in itertools.combinations(with_signatures, 2):
        assert set(sigs_a) & set(sigs_b) or Fraction(len(a & b), len(a | b)) < ratio


def test_block_products_scale_subquadratically_for_templated_pages(spark, sizes):
    product_counts = []
    for count in (4000, 8000):
        choices = template_choices(count)
        pages = create_local_df(
            spark, enumerate(map(filled_in, choices)), "doc_id long, text string"
        )
        actual = find_similar_groups(pages, SimilarityConfig(block_rows=256)).select(
            "doc_id", "component_id"
        )
        # Each differing slot changes 5 of 196 shingles, so pages link if at most five slots differ.
        links = [np.flatnonzero((choices != row).sum(axis=1) <= 5) for row in choices]
        roots = np.arange(count)
        while (
            (new_roots := np.array([roots[linked].min() for linked in links])) < roots
        ).any():
            roots = new_roots
        assert as_multiset(actual) == as_multiset(enumerate(roots.tolist()))
        product_counts.append(sum(map(sum, sizes)))
        sizes.clear()
    assert product_counts[1] < 3 * product_counts[0], product_counts


def test_templated_pages_with_typos_near_duplicates_and_truncation(
    spark, monkeypatch, sizes
):
    monkeypatch.setattr(jaccard_join, "TILE_BLOCKS", 50)
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    texts = list(map(filled_in, template_choices(500)))
    texts += [replace_words(text, n, n % 7) for n, text in enumerate(texts[:60])]
    texts += [f"{texts[0]} {n}" for n in range(30)] + [
        texts[n][: 800 + 9 * n] for n in range(40)
    ]
    rows = list(enumerate(texts))
    config = SimilarityConfig(shard_bytes=80_000, block_rows=6)
    actual = find_similar_groups(documents(spark, rows), config)
    assert as_multiset(actual) == as_multiset(
        row[:3] for row in reference_jaccard_join(rows, config)
    )
    assert len(sizes) == 3


def test_near_copy_groups_matches_reference(spark, tmp_path):
    actual = near_copy_groups(
        spark, write_corpus(spark, tmp_path, near_duplicate_rows())
    )
    assert as_multiset(actual) == as_multiset(
        row[:3]
        for row in reference_jaccard_join(near_duplicate_rows(), SimilarityConfig())
    )


def test_large_group_needs_about_one_product_per_block(spark, sizes):
    duplicates = documents(
        spark, [(n, f"{random_text(1, 80)} {n}") for n in range(600)]
    )
    groups = (
        find_similar_groups(duplicates, SimilarityConfig(block_rows=10))
        .select("component_id")
        .distinct()
    )
    assert groups.collect() == [(0,)]
    assert 50 < sizes[0][0] and sum(pairs for _, pairs in sizes) < 2 * sizes[0][0]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (7, random_text(1, 90)),
            (3, replace_words(random_text(1, 90), 0, 1)),
            *edge_case_texts(),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.names == docs.schema.names
    dropped = as_multiset(docs.select("doc_id", "text")) - as_multiset(
        deduped_df.select("doc_id", "text")
    )
    assert dropped == as_multiset(
        [
            (7, random_text(1, 90)),
            (905, random_text(905, 60)),
            (None, random_text(907, 60)),
        ]
    )


def test_empty_table(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
