"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets collapse into one *node*, so exact duplicates add no further work.
2. The multi-index in :mod:`opslake.llm.signatures` assigns nodes to buckets.
3. Each node is compared with one hub, which clusters most near duplicates into families in
   linear time.
4. Buckets are split into tiles to find all remaining pairs within the signature distance,
   skipping pairs that are already in the same family. Bucket size is not capped.

A candidate pair becomes an edge only after verification against the full shingle sets. Related
nodes are packed into size-bounded blocks, so each text is shuffled once per block pair rather than
once per candidate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.batches import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    split_ranges_by_size,
    to_keyed_rows,
    map_batches,
    map_texts,
    stored,
    version_hash,
)
from opslake.llm.bloom import BloomFilter, broadcast_bloom_filter
from opslake.llm.buckets import (
    TILE_SIDE,
    TileBatch,
    find_most_frequent_hubs,
    build_candidate_tiles,
    find_shared_keys,
    union_sets,
)
from opslake.llm.signatures import SignatureScheme, build_shingle_sets
from opslake.llm.words import (
    distinct,
    lists,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from opslake.operators.components import connected_components
from opslake.operators.joins import join_on, lookup_join
from opslake.runtime.session import get_shuffle_partitions

# Approximate number of words per block. Each text counts as at least _MIN_WORDS.
_BLOCK_WORDS = 1 << 19
_MIN_WORDS = 1 << 9

_BLOCK_COLUMNS = ["low_block", "high_block"]
_CANDIDATES_SCHEMA = (
    "low_block long, high_block long, lefts array<long>, rights array<long>"
)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the first row of each :func:`group_near_duplicates` group in ``docs``, unchanged.

    Exact or near duplicates that share an id are also reduced to a single row.
    """
    representatives = group_near_duplicates(docs, **options).filter("is_first")
    representatives = stored(representatives.groupBy(*DOCUMENT_KEY).count())
    # dropDuplicates sorts all texts, so only run it when there are duplicate rows.
    keyed_docs = to_keyed_rows(docs)
    if not representatives.filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(DOCUMENT_KEY)
    deduplicated = join_on(
        keyed_docs,
        representatives.hint("shuffle_hash"),
        DOCUMENT_KEY,
        "semi",
        match_nulls=True,
    )
    return deduplicated.select("row.*")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``is_first`` per row.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Two documents are connected if their sets have a
    Jaccard similarity of at least ``similarity``, and ``component_id`` is the minimum id in the
    connected component. ``miss_rate`` bounds the probability that the index misses a pair exactly
    at the threshold.

    A document with no words or a null id forms its own component. Every input row produces an
    output row, including duplicates. ``is_first`` marks one text per component: the one with the
    minimum id, with ties broken by the minimum ``version`` hash.
    """
    scheme = SignatureScheme.for_similarity(similarity, miss_rate)
    doc_signatures = stored(_compute_signatures(docs, scheme, shingle_words))
    nodes = stored(_deduplicate_shingle_sets(doc_signatures))
    members = stored(_get_bucket_members(nodes, scheme))
    candidate_nodes = stored(_assign_blocks(nodes, members))
    texts = stored(_get_candidate_texts(candidate_nodes, docs))

    def verify(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(
            stored(candidates), texts, shingle_words, Fraction(str(similarity))
        )

    families = connected_components(
        verify(_find_hub_candidates(candidate_nodes, scheme))
    )
    family = F.coalesce("component", "node").alias("family")
    labelled = candidate_nodes.join(families, "node", "left")
    labelled = stored(
        labelled.select("node", family, "block", "n_shingles", "signature")
    )
    tiles = build_candidate_tiles(members, labelled, tile_side)
    edges = verify(_find_tile_candidates(tiles, scheme, similarity))

    root = F.coalesce("component", "node").alias("root")
    node_roots = nodes.join(connected_components(edges.union(families)), "node", "left")
    node_roots = stored(node_roots.select("digest", *DOCUMENT_KEY, root))
    doc_key = F.struct(*DOCUMENT_KEY)
    has_id = F.col("doc_id").isNotNull()
    min_key_by_root = stored(
        node_roots.groupBy("root").agg(F.min(doc_key).alias("least"))
    )
    min_key_by_digest = stored(
        lookup_join(node_roots, min_key_by_root, ["root"]).select("digest", "least")
    )
    first_key = F.coalesce(F.when(has_id, F.col("least")), doc_key)
    return lookup_join(doc_signatures, min_key_by_digest, ["digest"]).select(
        *DOCUMENT_KEY,
        "n_shingles",
        first_key.doc_id.alias("component_id"),
        (first_key == doc_key).alias("is_first"),
    )


def _with_version_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", version_hash(), "text")


def _compute_signatures(
    docs: DataFrame, scheme: SignatureScheme, shingle_words: int
) -> DataFrame:
    def compute_batch_signatures(texts: pa.StringArray) -> list:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        chunks = scheme.sign(shingles, offsets).ravel()
        signatures = lists(chunks, scheme.chunks * np.arange(len(offsets)))
        return [pc.binary_length(texts), np.diff(offsets), digests, signatures]

    schema = "n_bytes long, n_shingles long, digest binary, signature array<long>"
    return map_texts(
        _with_version_hash(docs), compute_batch_signatures, schema, DOCUMENT_KEY
    )


def _deduplicate_shingle_sets(doc_signatures: DataFrame) -> DataFrame:
    """Keep the first document for each distinct shingle set and assign it a ``node`` id."""
    first_doc = F.min(
        F.struct("doc_id", "version", "n_bytes", "n_shingles", "signature")
    )
    eligible_docs = doc_signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = (
        eligible_docs.groupBy("digest")
        .agg(first_doc.alias("first"))
        .select("digest", "first.*")
    )
    return representatives.withColumn("node", F.monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return ``key``, ``node`` and ``hub`` for the few index entries that share a bucket key."""
    # Each signature expands about 100x here, so the file-based partitions would be too large.
    node_signatures = nodes.select("node", "signature").repartition(
        get_shuffle_partitions(nodes.sparkSession)
    )

    def build_index_entries(
        batch: pa.RecordBatch, bloom_filter: BloomFilter | None = None
    ) -> Iterator[list]:
        signatures = batch["signature"].flatten().to_numpy().reshape(-1, scheme.chunks)
        keys = scheme.keys(signatures)
        node_ids = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        keys = keys.ravel()
        selection = slice(None) if bloom_filter is None else bloom_filter.admitted(keys)
        yield [keys[selection], node_ids[selection]]

    hubs = find_shared_keys(
        map_batches(node_signatures, build_index_entries, "key long, node long")
    )
    broadcast_filter = broadcast_bloom_filter(hubs, "key")
    prefiltered = map_batches(
        node_signatures,
        lambda batch: build_index_entries(batch, broadcast_filter.value),
        "key long, node long",
    )
    return lookup_join(stored(prefiltered), hubs, ["key"], "inner")


def _assign_blocks(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign a ``hub`` and ``block`` to nodes that share a bucket, filling blocks in hub order."""
    candidate_nodes = (
        members.select("node")
        .distinct()
        .join(find_most_frequent_hubs(members), "node", "left")
    )
    candidate_nodes = stored(
        nodes.join(candidate_nodes, "node").withColumn("hub", F.coalesce("hub", "node"))
    )
    partitioned = candidate_nodes.repartitionByRange("hub", "node").withColumn(
        "range", F.spark_partition_id()
    )
    estimated_words = F.greatest(F.floor(F.col("n_bytes") / 6), F.lit(_MIN_WORDS))
    cumulative_words = F.sum(estimated_words).over(
        Window.partitionBy("range").orderBy("hub", "node")
    )
    block = F.shiftleft(F.col("range").cast("long"), 32) + F.floor(
        cumulative_words / _BLOCK_WORDS
    )
    return partitioned.withColumn("block", block).drop("range", "digest")


def _get_candidate_texts(candidate_nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return candidates' ``node`` and ``text``, pruning most other documents before the shuffle."""
    broadcast_filter = broadcast_bloom_filter(candidate_nodes, "version")
    versioned_docs = _with_version_hash(docs)

    def prefilter_batch(batch: pa.RecordBatch) -> Iterator[list]:
        versions, first_indices = np.unique(
            batch["version"].to_numpy(), return_index=True
        )
        yield batch.take(
            first_indices[broadcast_filter.value.admitted(versions)]
        ).columns

    prefiltered = map_batches(versioned_docs, prefilter_batch, versioned_docs.schema)
    matched = prefiltered.join(
        candidate_nodes.select("node", *DOCUMENT_KEY), DOCUMENT_KEY
    )
    return matched.dropDuplicates(DOCUMENT_KEY).select("node", "text")


def _find_hub_candidates(
    candidate_nodes: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return (hub, node) pairs within the signature distance, grouped by block pair."""
    hubs = candidate_nodes.select("node", "block", "signature").toDF(
        "hub", "hub_block", "hub_signature"
    )
    pairs = lookup_join(candidate_nodes.filter("node != hub"), hubs, ["hub"], "inner")
    close_pairs = pairs.filter(
        scheme.distance("signature", "hub_signature") <= scheme.max_distance
    )
    block_pair = F.least("block", "hub_block"), F.greatest("block", "hub_block")
    aggregated = close_pairs.groupBy(*block_pair).agg(
        F.collect_list(F.struct("hub", "node"))
    )
    aggregated = aggregated.toDF(*_BLOCK_COLUMNS, "pairs")
    return aggregated.selectExpr(
        *_BLOCK_COLUMNS, "pairs.hub AS lefts", "pairs.node AS rights"
    )


def _find_tile_candidates(
    tiles: DataFrame, scheme: SignatureScheme, similarity: float
) -> DataFrame:
    """Return pairs within the signature distance, grouped by block pair.

    Each pair is emitted only from its first shared bucket.
    """

    def find_batch_candidates(batch: pa.RecordBatch) -> Iterator[list]:
        tile_batch = TileBatch(batch)
        nodes = tile_batch.column("node")
        blocks = tile_batch.column("block")
        for left, right in _iter_close_pairs(tile_batch, scheme, similarity):
            low, high = np.sort([blocks[left], blocks[right]], axis=0)
            pairs = pa.table(
                [low, high, nodes[left], nodes[right]],
                [*_BLOCK_COLUMNS, "left", "right"],
            )
            grouped = pairs.group_by(_BLOCK_COLUMNS, use_threads=False)
            aggregated = grouped.aggregate([("left", "list"), ("right", "list")])
            yield [column.combine_chunks() for column in aggregated.columns]

    return map_batches(tiles, find_batch_candidates, _CANDIDATES_SCHEMA)


def _iter_close_pairs(
    tiles: TileBatch, scheme: SignatureScheme, similarity: float
) -> Iterator[np.ndarray]:
    """Yield the member indices of candidate pairs, in batches of about a million pairs."""
    sizes = tiles.column("n_shingles")
    signatures = tiles.column("signature")
    min_match_sizes = np.floor(sizes * similarity)
    buffer, count = [], 0
    for left, right in tiles.pairs(1 << 12):
        size_mask = (sizes[left] >= min_match_sizes[right]) & (
            sizes[right] >= min_match_sizes[left]
        )
        left, right = left[size_mask], right[size_mask]
        left_signatures = signatures.take(left, axis=0)
        errors = scheme.errors(left_signatures, signatures.take(right, axis=0))
        first_bucket_indices = np.flatnonzero(
            scheme.first_shared_key(left_signatures, errors) == tiles.keys[left]
        )
        close_indices = first_bucket_indices[
            np.bitwise_count(errors[first_bucket_indices]).sum(axis=1)
            <= scheme.max_distance
        ]
        buffer.append([left[close_indices], right[close_indices]])
        if (count := count + len(close_indices)) > 1 << 20:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return edges with the same connectivity as the candidates that meet the Jaccard threshold."""

    def verify_block_pair(pairs: pa.Table, documents: pa.Table) -> pa.Table:
        documents = documents.sort_by("node")
        nodes = documents["node"].to_numpy()
        left, right = (
            np.searchsorted(nodes, pc.list_flatten(pairs[side]).to_numpy())
            for side in ("lefts", "rights")
        )
        shingle_sets = _encode_shingle_sets(
            documents["text"].combine_chunks().cast(pa.string()), shingle_words
        )
        roots = nodes[_find_component_roots(*shingle_sets, left, right, threshold)]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    distinct_nodes = F.array_distinct(
        F.flatten(F.collect_set(F.array_union("lefts", "rights")))
    )
    block_nodes = candidates.groupBy(*_BLOCK_COLUMNS).agg(distinct_nodes.alias("nodes"))
    block_nodes = stored(
        block_nodes.select(*_BLOCK_COLUMNS, F.explode("nodes").alias("node"))
    )
    documents = lookup_join(block_nodes, texts, ["node"], "inner")
    documents = documents.withColumn("text", F.make_valid_utf8("text"))
    cogrouped = candidates.groupBy(*_BLOCK_COLUMNS).cogroup(
        documents.groupBy(*_BLOCK_COLUMNS)
    )
    return stored(cogrouped.applyInArrow(verify_block_pair, "node long, root long"))


def _encode_shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the shingles of ``texts``, returning zero-based ids and set offsets."""
    slices = split_ranges_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    shingles, offsets = zip(
        *(build_shingle_sets(texts[start:end], shingle_words) for start, end in slices)
    )
    sizes = np.concatenate([np.diff(slice_offsets) for slice_offsets in offsets])
    return distinct(np.concatenate(shingles))[1], sizes_to_offsets(sizes)


def _find_component_roots(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Union similar pairs and return the lowest index in each set's connected component.

    Pairs that are already connected are skipped.
    """
    sizes, order = np.diff(offsets), np.argsort(left)
    roots = np.arange(len(sizes))
    in_left_set = np.zeros(len(shingles), bool)
    left_ids, starts = np.unique(left[order], return_index=True)
    for left_id, right_ids in zip(left_ids, np.split(right[order], starts[1:])):
        right_ids = right_ids[roots[right_ids] != roots[left_id]]
        left_shingles = shingles[offsets[left_id] : offsets[left_id + 1]]
        in_left_set[left_shingles] = True
        right_shingles = shingles[concat_ranges(offsets[right_ids], sizes[right_ids])]
        intersection_sizes = segment_sums(
            in_left_set[right_shingles], sizes_to_offsets(sizes[right_ids])
        )
        in_left_set[left_shingles] = False
        union_sizes = sizes[left_id] + sizes[right_ids] - intersection_sizes
        similar_ids = right_ids[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        union_sets(roots, np.full(len(similar_ids), left_id), similar_ids)
    return roots
