"""Tests for the array kernels used by the LLM operators."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings

from opslake.llm.batches import split_ranges_by_size
from opslake.llm.bloom import broadcast_bloom_filter
from opslake.llm.buckets import TileBatch, build_candidate_tiles, union_sets
from opslake.llm.word_cache import WordCache
from opslake.llm.words import Words, pack, unpack
from tests.llm.support import edge_case_texts, connected_components, generate_text


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    texts = [*texts, "a" * 16, "a" * 17, "a" * 16 + "b"]
    words = Words.split(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    actual = words.strings().to_pylist()
    assert actual == sum(expected, [])
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_ranges_cover_all_items_and_split_after_oversized_item():
    assert list(split_ranges_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(split_ranges_by_size(np.array([], int), 10)) == []


def test_small_word_cache_handles_collisions_and_resets():
    def encode_uppercase(words: pa.StringArray) -> pa.BinaryArray:
        return pa.array([word.upper().encode() for word in words.to_pylist()])

    cache = WordCache(encode_uppercase, max_bytes=256)
    for seed in range(20):
        texts = [generate_text(seed % 3, 12), ""]
        data, offsets = unpack(pa.array(texts))
        encoded = pack(*cache.encode(data, offsets, data == ord(" ")), pa.string())
        assert encoded.to_pylist() == [text.upper() for text in texts]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    bloom = broadcast_bloom_filter(keys.filter("id < 1000"), "key").value
    matched_indices = bloom.admitted(keys.toArrow()["key"].to_numpy())
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1020
    )


def test_union_sets_uses_minimum_element_as_root():
    left, right = np.random.default_rng(1).integers(0, 300, (2, 200))
    roots = np.arange(300)
    union_sets(roots, left, right)
    assert dict(enumerate(roots)) == connected_components(range(300), zip(left, right))


def test_tiles_emit_each_cross_group_pair_once_and_split_hot_bucket(spark):
    group_by_node = {node: 0 if node < 300 else node // 2 for node in range(340)}
    buckets = {1: list(group_by_node), 2: [0, 1, 2], 3: [5, 6, 300]}
    members = [(key, node) for key, nodes in buckets.items() for node in nodes]
    tiles_df = build_candidate_tiles(
        spark.createDataFrame(members, "key long, node long"),
        spark.createDataFrame(list(group_by_node.items()), "node long, family long"),
        side=16,
    )
    (batch,) = tiles_df.toArrow().combine_chunks().to_batches()
    assert max(batch["members"].value_lengths().to_pylist()) < 64

    tiles = TileBatch(batch)
    nodes = tiles.column("node")
    pairs = [
        (tiles.keys[i], *sorted([nodes[i], nodes[j]]))
        for left, right in tiles.pairs(100)
        for i, j in zip(left, right)
    ]
    assert sorted(pairs) == [
        (key, i, j)
        for key, nodes in buckets.items()
        for i, j in combinations(nodes, 2)
        if group_by_node[i] != group_by_node[j]
    ]
