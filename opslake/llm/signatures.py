"""b-bit MinHash signatures of word shingles, with multi-index hashing for Hamming distance search.

A signature keeps ``SYMBOL_BITS`` bits of each MinHash value (Li and König, "b-Bit Minwise Hashing",
WWW 2010). The Hamming distance between two signatures is the number of these symbols that differ.
If it is less than twice the number of chunks, at least one chunk differs in at most one symbol
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", CVPR 2012). Each chunk is
therefore indexed once per symbol, with that symbol masked out, which guarantees that all pairs
within the distance share a key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.llm.words import Words, mix64, sizes_to_offsets, concat_ranges, hash_ngrams

SYMBOL_BITS = 10
MAX_SYMBOLS = 128

_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_MULTIPLIERS = (
    mix64(np.arange(1, MAX_SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def build_shingle_sets(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    word_counts = words.counts
    text_starts = words.bounds[:-1]
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    for text_idx in np.flatnonzero((0 < word_counts) & (word_counts < shingle_size)):
        first = text_starts[text_idx]
        count = word_counts[text_idx]
        ngram_hashes[first] = hash_ngrams(word_hashes[first : first + count], count)[0]
    sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = ngram_hashes[concat_ranges(text_starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.append(shingles != np.roll(shingles, 1), True)
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout with ``chunks`` integers, each packing ``symbols`` symbols."""

    chunks: int
    symbols: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> SignatureScheme:
        """Return the longest-key scheme whose false negative rate is at most ``miss_rate``.

        The rate applies to pairs at exactly ``similarity`` and is far lower for more similar pairs.
        """
        p_mismatch = (1 - similarity) * (1 - 2.0**-SYMBOL_BITS)
        for symbols in range(63 // SYMBOL_BITS, 1, -1):
            for chunks in range(1, MAX_SYMBOLS // symbols + 1):
                size = chunks * symbols
                p_miss = sum(
                    math.comb(size, k) * p_mismatch**k * (1 - p_mismatch) ** (size - k)
                    for k in range(2 * chunks, size + 1)
                )
                if p_miss <= miss_rate:
                    return cls(chunks, symbols)
        raise ValueError(
            f"Similarity {similarity} is too low for a miss rate of {miss_rate}."
        )

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * self.chunks - 1

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of signature chunks per set. Rows for empty sets are not meaningful."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (shingles >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        minima = np.zeros((self.chunks * self.symbols, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minima, _MULTIPLIERS):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        symbols = (
            (mix64(minima) & _SYMBOL_MASK)
            .view(np.int64)
            .T.reshape(-1, self.chunks, self.symbols)
        )
        return (symbols << self._shifts).sum(axis=2)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature. Column ``i`` masks out symbol ``i``."""
        masked = signatures[:, :, None] & ~(_SYMBOL_MASK << self._shifts)
        return self._key(masked.reshape(len(signatures), -1), np.arange(masked[0].size))

    def errors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return per-chunk mismatch masks, with the top bit of each differing symbol set."""
        high_bits = int((1 << self._shifts + SYMBOL_BITS - 1).sum())
        low_bits = high_bits - (high_bits >> SYMBOL_BITS - 1)
        diff = left ^ right
        return ((diff & low_bits) + low_bits | diff) & high_bits

    def first_shared_key(
        self, signatures: np.ndarray, mismatches: np.ndarray
    ) -> np.ndarray:
        """Return each same-bucket pair's first shared key from one side and its mismatch masks."""
        rows = np.arange(len(mismatches))
        chunk = (np.bitwise_count(mismatches) <= 1).argmax(axis=1)
        symbol = (
            np.bitwise_count(np.maximum(mismatches[rows, chunk] - 1, 0)) // SYMBOL_BITS
        )
        masked = signatures[rows, chunk] & ~(_SYMBOL_MASK << self._shifts[symbol])
        return self._key(masked, chunk * self.symbols + symbol)

    def distance(self, left: str, right: str) -> Column:
        """Return the Hamming distance between two signature columns."""

        def add_mismatches(acc: Column, diff: Column) -> Column:
            masks = (_SYMBOL_MASK << self._shifts).tolist()
            return sum(
                ((diff.bitwiseAND(mask) != 0).cast("int") for mask in masks), acc
            )

        diffs = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        return F.aggregate(diffs, F.lit(0), add_mismatches)

    @property
    def _shifts(self) -> np.ndarray:
        return SYMBOL_BITS * np.arange(self.symbols)

    @staticmethod
    def _key(masked: np.ndarray, column: np.ndarray) -> np.ndarray:
        return mix64(mix64(masked.view(np.uint64)) + column.view(np.uint64)).view(
            np.int64
        )
