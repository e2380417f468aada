"""Canonical, length-limited Huffman codes for sequences of token ids.

Each sequence is packed most significant bit first and zero-padded to a byte boundary. The bit offset
of every ``BLOCK_TOKENS``-th id is stored as a checkpoint, so blocks can be decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from opslake.llm.words import lists, sizes_to_offsets, pack, concat_ranges, unpack

BLOCK_TOKENS = 256

# A code must fit in a 32-bit read regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When two ids have equal
    counts, the higher id never gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids with a limit of {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._bits = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        slot_counts = 1 << (self._bits - lengths[ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = sizes_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        self._table = np.resize(
            np.repeat(ids.astype("<i4"), slot_counts), 1 << self._bits
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Encode the sequences delimited by ``offsets`` and return their checkpoints and payloads."""
        sizes = np.diff(offsets)
        unpadded_offsets = sizes_to_offsets(self._lengths.take(ids))
        byte_offsets = sizes_to_offsets(-(-np.diff(unpadded_offsets[offsets]) // 8))
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], sizes
        )

        # Each code starts in one 32-bit word and may extend into the next.
        word_indices = bit_offsets >> 5
        word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1) != 0)
        shifted_codes = self._left_aligned.take(ids) >> (bit_offsets & 31).view(
            np.uint64
        )
        merged_codes = np.bitwise_or.reduceat(shifted_codes, word_starts)
        packed = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        packed[word_indices[word_starts]] = merged_codes >> 32
        packed[word_indices[word_starts] + 1] |= merged_codes.astype(np.uint32)

        block_counts = -(-sizes // BLOCK_TOKENS)
        sequence_starts = np.repeat(offsets[:-1], block_counts)
        block_starts = sequence_starts + BLOCK_TOKENS * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        checkpoints = lists(
            unpadded_offsets[block_starts] - unpadded_offsets[sequence_starts],
            sizes_to_offsets(block_counts),
        )
        return checkpoints, pack(packed.astype(">u4").view(np.uint8), byte_offsets)

    def decode(
        self, sizes: np.ndarray, checkpoints: pa.ListArray, payloads: pa.BinaryArray
    ) -> np.ndarray:
        """Decode all sequences into a flat id array, vectorizing table lookups across blocks."""
        data, byte_offsets = unpack(payloads)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        block_counts = -(-sizes // BLOCK_TOKENS)
        bit_offsets = (
            np.repeat(8 * byte_offsets[:-1], block_counts)
            + checkpoints.flatten().to_numpy()
        )
        ids = np.empty((BLOCK_TOKENS, len(bit_offsets)), "<i4")
        for row in ids:
            window = lookahead.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            row[:] = self._table.take(window >> (32 - self._bits))
            bit_offsets += self._lengths.take(row)
        remaining_tokens = np.repeat(
            sizes, block_counts
        ) - BLOCK_TOKENS * concat_ranges(np.zeros_like(block_counts), block_counts)
        return ids.T[np.arange(BLOCK_TOKENS) < remaining_tokens[:, None]]
