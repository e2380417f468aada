"""Compare the members of hash buckets without materializing all pairs or collecting a whole bucket.

A large bucket is usually one cluster of near duplicates. Each node is first compared with one
representative node, its *hub*, and the nodes that match a hub are assigned the same ``family``.
Pairs within a family need no comparison. The remaining comparisons, a bucket's outliers against all
of its members, are partitioned into *tiles* of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import split_ranges_by_size, stored
from opslake.llm.words import sizes_to_offsets, concat_ranges
from opslake.operators.joins import lookup_join

# Approximate number of nodes on each of a tile's two sides.
TILE_SIDE = 1024


def find_shared_keys(entries: DataFrame) -> DataFrame:
    """Return each ``key`` with more than one distinct ``node``, and its minimum node as ``hub``."""
    node_bounds = entries.groupBy("key").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return stored(node_bounds.filter("hub < last").drop("last"))


def find_most_frequent_hubs(members: DataFrame) -> DataFrame:
    """Return the most frequent ``hub`` across the buckets of each ``node``, excluding itself."""
    hub_counts = members.filter("node != hub").groupBy("node", "hub").count()
    top_hub = F.max_by("hub", F.struct("count", -F.col("hub")))
    return hub_counts.groupBy("node").agg(top_hub.alias("hub"))


def build_candidate_tiles(
    members: DataFrame, nodes: DataFrame, side: int = TILE_SIDE
) -> DataFrame:
    """Build tiles that cover each cross-family pair of members exactly once per bucket.

    ``members`` has ``key`` and ``node``. ``nodes`` has ``node``, ``family`` and any other columns
    the comparison needs. Use :class:`TileBatch` to read the result.
    """
    member_families = members.join(nodes.select("node", "family"), "node")
    family_counts = member_families.groupBy("key", "family").count()
    bucket_stats = family_counts.groupBy("key").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "family")).alias("main")
    )
    # Outlier blocks come first, then those of the largest family. A small bucket is a single block.
    main_size = F.when(F.col("size") > side, F.col("main.count")).otherwise(0)
    block_layouts = bucket_stats.filter("size > main.count").select(
        "key",
        F.when(main_size > 0, F.col("main.family")).alias("main"),
        F.ceil((F.col("size") - main_size) / side).alias("stray_blocks"),
        F.ceil(main_size / side).alias("main_blocks"),
    )
    members_with_layout = lookup_join(
        members, stored(block_layouts), ["key"], "inner"
    ).join(nodes, "node")

    n_outlier_blocks = F.col("stray_blocks")
    in_main_family = F.col("family") == F.col("main")
    salt = F.xxhash64("node")
    block_id = F.when(
        in_main_family, n_outlier_blocks + F.pmod(salt, "main_blocks")
    ).otherwise(F.pmod(salt, n_outlier_blocks))
    n_replicas = F.when(in_main_family, n_outlier_blocks).otherwise(
        n_outlier_blocks + F.col("main_blocks")
    )
    replicated = members_with_layout.select(
        "key",
        F.struct(*nodes.columns).alias("member"),
        block_id.alias("own"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("other"),
    )
    low_block = F.least("own", "other").alias("low")
    high_block = F.greatest("own", "other").alias("high")
    is_left = F.col("own") <= F.col("other")
    tiles = replicated.groupBy("key", low_block, high_block).agg(
        F.collect_list(F.when(is_left, F.col("member"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("member"))).alias("right"),
    )
    split_index = F.when(F.col("low") < F.col("high"), F.size("left")).otherwise(-1)
    return tiles.select(
        "key", F.concat("left", "right").alias("members"), split_index.alias("split")
    )


class TileBatch:
    """A record batch from :func:`build_candidate_tiles`, with all tile members flattened."""

    def __init__(self, batch: pa.RecordBatch):
        self.members = batch["members"].flatten()
        self._sizes = batch["members"].value_lengths().to_numpy()
        self._splits = batch["split"].to_numpy()
        self.keys = np.repeat(batch["key"].to_numpy(), self._sizes)

    def column(self, name: str) -> np.ndarray:
        """Return one field for all members. Arrays must be equal in length and become matrix rows."""
        values = self.members.field(name)
        if pa.types.is_list(values.type):
            return values.flatten().to_numpy().reshape(len(values), -1)
        return values.to_numpy()

    def pairs(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the member indices of candidate pairs, about ``batch_size`` pairs at a time.

        Members before a tile's split are paired with those after it. If the tile has no split, each
        member is paired with every later one. Pairs within a family are skipped.
        """
        offsets = sizes_to_offsets(self._sizes)
        families = self.column("family")
        indices = np.arange(offsets[-1])
        tile_ends = np.repeat(offsets[1:], self._sizes)
        splits = np.repeat(offsets[:-1] + self._splits, self._sizes)
        is_self_join = np.repeat(self._splits < 0, self._sizes)
        right_starts = np.where(
            is_self_join, indices + 1, np.where(indices < splits, splits, tile_ends)
        )
        pair_counts = tile_ends - right_starts
        for start, end in split_ranges_by_size(pair_counts, batch_size):
            left = np.repeat(indices[start:end], pair_counts[start:end])
            right = concat_ranges(right_starts[start:end], pair_counts[start:end])
            is_cross_family = families[left] != families[right]
            yield left[is_cross_family], right[is_cross_family]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge union-find sets in place. ``roots`` maps each element directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
