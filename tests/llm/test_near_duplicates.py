"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from opslake.llm import queries, statements
from opslake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from opslake.llm.signatures import SYMBOL_BITS, SignatureScheme, build_shingle_sets
from tests.llm.support import (
    assert_matches,
    connected_components,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import to_multiset


def brute_force_clusters(
    rows: list[tuple], shingle_words: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"\S+", text.encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in connected_components(shingles, edges).items()
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_signatures_within_max_distance_share_a_key(similarity):
    scheme = SignatureScheme.for_similarity(similarity, 1e-6)
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << SYMBOL_BITS * scheme.symbols, (500, scheme.chunks))
    right = left.copy()
    for signature in right:
        # Worst case: one chunk has a single mismatched symbol and all others have two.
        for chunk, mismatches in enumerate(
            rng.permutation([1] + [2] * (scheme.chunks - 1))
        ):
            for symbol in rng.choice(scheme.symbols, mismatches, replace=False):
                signature[chunk] ^= (
                    rng.integers(1, 1 << SYMBOL_BITS) << SYMBOL_BITS * symbol
                )
    mismatches = scheme.errors(left, right)
    assert set(np.bitwise_count(mismatches).sum(axis=1)) == {scheme.max_distance}
    shared_keys = scheme.keys(left)[scheme.keys(left) == scheme.keys(right)]
    assert shared_keys.tolist() == scheme.first_shared_key(left, mismatches).tolist()


def test_signature_distances_follow_assumed_binomial_distribution():
    scheme = SignatureScheme.for_similarity(0.8, 1e-6)
    words = [[f"w{pair}x{position}" for position in range(100)] for pair in range(1000)]
    sides = (
        [" ".join(text[window]) for text in words]
        for window in (slice(90), slice(10, 100))
    )
    left, right = (
        scheme.sign(*build_shingle_sets(pa.array(side), 1)) for side in sides
    )
    distances = np.bitwise_count(scheme.errors(left, right)).sum(axis=1)
    num_symbols = scheme.chunks * scheme.symbols
    assert distances.mean() == pytest.approx(0.2 * num_symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.16 * num_symbols, rel=0.2)


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_matches_brute_force_on_borderline_pairs_chains_and_shared_passage(
    cluster, width, percent
):
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [apply_random_edits(original, seed % 7, seed) for seed in range(150)]
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(100)]
    chain_words = generate_text(3, 600).split()
    texts += [
        " ".join(chain_words[start : start + 150]).upper() for start in range(0, 450, 9)
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    options = dict(shingle_words=width, similarity=percent / 100, tile_side=16)
    groups = group_near_duplicates(make_documents(cluster, rows), **options)
    expected = [
        (*row, row[0] == row[2]) for row in brute_force_clusters(rows, width, percent)
    ]
    assert to_multiset(groups.drop("version")) == to_multiset(expected)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{position}" for position in range(num_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
        "X y",
        "x\ty",
        "x",
        "É",
        "é",
    ]
    docs = make_documents(spark, enumerate(texts))
    groups = group_near_duplicates(docs, shingle_words=3, similarity=0.85).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_keeps_edge_case_rows_except_duplicates(spark):
    long_text = generate_text(1, 60_000)
    docs = make_documents(
        spark,
        [
            *edge_case_rows(),
            (30, long_text + " more"),
            (31, None),
            (32, generate_text(2, 30)),
        ],
    )
    expected = docs.filter("doc_id IS DISTINCT FROM 30").collect()
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(list(set(expected)))


def test_deduplicates_near_duplicates_with_same_id(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (1, text),
        (1, text.upper()),
        (1, text + " more"),
        (1, other_text),
        (2, other_text),
    ]
    deduplicated = drop_near_duplicates(make_documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text == other_text) for row in deduplicated) == [
        (1, False),
        (1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample):
    assert_matches(
        queries.near_duplicates(spark, str(sample)),
        statements.NEAR_DUPLICATES_SQL,
        sample,
    )
