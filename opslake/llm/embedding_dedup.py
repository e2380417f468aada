"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one weighted *node*. :mod:`opslake.llm.lattice` hashes nodes
into LSH cells, and only nodes that share a cell are compared. Nodes within half the threshold angle
of the same hub form a family. By the triangle inequality they are all linked, so their links are
counted without being enumerated. The remaining candidate pairs are verified in tiles, and each
counts only in the first cell it shares to avoid double counting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import map_batches, stored
from opslake.llm.buckets import (
    TILE_SIDE,
    TileBatch,
    find_most_frequent_hubs,
    build_candidate_tiles,
    find_shared_keys,
    union_sets,
)
from opslake.llm.lattice import LatticeIndex
from opslake.llm.words import lists
from opslake.operators.components import connected_components
from opslake.operators.joins import lookup_join

# Each additional block reduces the collision probability of unrelated vectors by about this factor.
_GAIN_PER_BLOCK = 24


def group_similar_vectors(
    vectors: DataFrame,
    *,
    cosine: float = 0.93,
    recall: float = 0.99,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each row of ``vectors``.

    Rows with the same ``label`` are linked if the cosine similarity of their ``embedding`` values,
    in double precision, is at least ``cosine``. There are no false positives. A pair at the threshold
    is found with probability ``recall``, and more similar pairs almost certainly. ``component_id`` is
    the minimum id in the row's connected component.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows
    count as separate vectors and are linked to each other.
    """
    values = F.col("embedding").cast("array<double>")
    group_key = F.struct("label", F.size(values).alias("size"))
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct("label", values.alias("values"))), 256)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & _is_finite_nonzero(values)
    )
    digest = F.when(is_valid, content_hash).alias("digest")
    hashed_rows = stored(
        vectors.select("vec_id", digest, group_key.alias("group"), "embedding")
    )
    nodes = hashed_rows.dropna(subset="digest").groupBy("digest")
    nodes = nodes.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("weight"),
        F.xxhash64(F.first("group")).alias("group"),
        F.first("embedding").alias("embedding"),
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))

    n_blocks = max(3, round(math.log(nodes.count() + 1, _GAIN_PER_BLOCK)))
    index = LatticeIndex.for_cosine(cosine, recall, n_blocks)
    entries = stored(_assign_cells(nodes, index)).select(
        "node", F.explode("keys").alias("key")
    )
    members = stored(lookup_join(entries, find_shared_keys(entries), ["key"], "inner"))
    nodes = stored(_assign_families(nodes, find_most_frequent_hubs(members), cosine))
    node_attributes = nodes.select("node", "family", "weight", "group", "embedding")
    matches = stored(
        _verify_candidates(
            build_candidate_tiles(members, node_attributes, tile_side), index, cosine
        )
    )

    edges = matches.select("node", "root").union(nodes.select("node", "family"))
    cross_family_links = matches.groupBy("node").agg(F.sum("links").alias("outside"))
    nodes = nodes.drop("embedding").join(connected_components(edges), "node", "left")
    nodes = nodes.join(cross_family_links, "node", "left").withColumn(
        "root", F.coalesce("component", "node")
    )
    nodes = stored(nodes)
    family_links = stored(
        nodes.groupBy("family").agg((F.sum("weight") - 1).alias("inside"))
    )
    component_ids = stored(nodes.groupBy("root").agg(F.min("vec_id").alias("least")))
    node_stats = lookup_join(
        lookup_join(nodes, family_links, ["family"]),
        component_ids,
        ["root"],
        drawn_from=nodes,
    )
    link_count = (F.col("inside") + F.coalesce("outside", F.lit(0))).alias("links")
    return lookup_join(
        hashed_rows,
        stored(node_stats.select("digest", link_count, "least")),
        ["digest"],
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
    )


def _is_finite_nonzero(values: Column) -> Column:
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(values, lambda value: value != 0)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector, first scaling by its maximum absolute value to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split_by_dimension(
    batch: pa.RecordBatch, vectors: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    lengths = vectors.value_lengths()
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _compute_cell_keys(
    index: LatticeIndex, unit_vectors: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Compute each vector's LSH cell keys, XORed with its group hash to keep groups separate."""
    chunks = np.array_split(unit_vectors, len(unit_vectors) * index.tables // 2048 + 1)
    return (
        np.concatenate([index.cells(chunk) for chunk in chunks]) ^ groups[:, None, None]
    )


def _assign_cells(nodes: DataFrame, index: LatticeIndex) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in _split_by_dimension(batch, batch["embedding"]):
            keys = _compute_cell_keys(
                index,
                _normalize_vectors(_to_matrix(chunk["embedding"])),
                chunk["group"].to_numpy(),
            )
            yield [
                chunk["node"],
                lists(keys.ravel(), keys[0].size * np.arange(len(keys) + 1)),
            ]

    inputs = nodes.select("node", "group", "embedding")
    return map_batches(inputs, hash_batch, "node long, keys array<long>")


def _assign_families(nodes: DataFrame, hubs: DataFrame, cosine: float) -> DataFrame:
    """Set each node's ``family`` to its hub if within half the threshold angle, else to itself."""
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + 1e-9

    def match_hubs(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in _split_by_dimension(batch, batch["embedding"]):
            node_vectors, hub_vectors = (
                _normalize_vectors(_to_matrix(chunk[name]))
                for name in ("embedding", "centre")
            )
            is_near_hub = np.vecdot(node_vectors, hub_vectors) >= half_angle_cosine
            yield [chunk["node"].filter(is_near_hub), chunk["hub"].filter(is_near_hub)]

    hub_embeddings = nodes.select(
        F.col("node").alias("hub"), F.col("embedding").alias("centre")
    )
    pairs = lookup_join(stored(hubs), hub_embeddings, ["hub"]).join(
        nodes.select("node", "embedding"), "node"
    )
    nodes_with_family = nodes.join(
        map_batches(pairs, match_hubs, "node long, family long"), "node", "left"
    )
    return nodes_with_family.withColumn("family", F.coalesce("family", "node"))


def _verify_candidates(
    tiles: DataFrame, index: LatticeIndex, cosine: float
) -> DataFrame:
    """Verify pairs and return the weighted ``links`` count and union-find ``root`` per tile and node."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[list]:
        first_embeddings = pc.list_element(batch["members"], 0).field("embedding")
        for tile_batch in map(TileBatch, _split_by_dimension(batch, first_embeddings)):
            nodes, weights, groups = map(tile_batch.column, ("node", "weight", "group"))
            unit_vectors = _normalize_vectors(tile_batch.column("embedding"))
            link_counts, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
            keys = np.zeros((len(nodes), index.tables, index.probes), np.int64)
            has_keys = np.zeros(len(nodes), bool)
            for left, right in tile_batch.pairs((1 << 18) // unit_vectors.shape[1] + 1):
                is_similar = (
                    np.vecdot(unit_vectors[left], unit_vectors[right]) >= cosine
                )
                left, right = left[is_similar], right[is_similar]
                if len(
                    unhashed := np.union1d(
                        left[~has_keys[left]], right[~has_keys[right]]
                    )
                ):
                    keys[unhashed], has_keys[unhashed] = (
                        _compute_cell_keys(
                            index, unit_vectors[unhashed], groups[unhashed]
                        ),
                        True,
                    )
                is_first_shared_cell = (
                    index.first_shared(keys[left], keys[right])[0]
                    == tile_batch.keys[left]
                )
                left = left[is_first_shared_cell]
                right = right[is_first_shared_cell]
                np.add.at(link_counts, left, weights[right])
                np.add.at(link_counts, right, weights[left])
                union_sets(roots, left, right)
            yield [
                column[link_counts > 0] for column in (nodes, link_counts, nodes[roots])
            ]

    return map_batches(tiles, verify_batch, "node long, links long, root long")
