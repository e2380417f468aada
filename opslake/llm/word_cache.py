"""Cache word encodings so that each distinct word is tokenized roughly once per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslake.llm.words import distinct, pack, hash_spans, unpack


class WordCache:
    """Direct-mapped cache backed by two byte pools, cleared when they exceed ``max_bytes``.

    The hash only selects a slot. Words are compared in full, so collisions do not affect results.
    """

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.BinaryArray],
        max_bytes: int = 64 << 20,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._reset()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return encoded texts and their offsets. ``split_mask`` flags each word's first byte."""
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        vocabulary, word_indices = distinct(pack(data, boundaries))
        encoded, word_offsets = unpack(self._look_up(vocabulary).take(word_indices))
        return encoded, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self._words.nbytes + self._codes.nbytes > self._max_bytes:
            self._reset()
        data, offsets = unpack(words)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)).view(
            np.int64
        )
        pool_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(pool_indices), words))
        if len(misses):
            uncached_words = words.take(misses)
            encodings = self._encode(uncached_words.view(pa.string()))
            pool_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words.extend(uncached_words)
            self._codes.extend(encodings)
            self._slots[slots[misses]] = pool_indices[misses]
        return self._codes.take(pool_indices)

    def _reset(self) -> None:
        self._slots = np.zeros(self._max_bytes // 16, np.int32)
        self._words, self._codes = _BytePool(), _BytePool()


class _BytePool:
    """Contiguous buffer of byte strings. Entry 0 is an empty sentinel that matches no word."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.BinaryArray) -> None:
        data, offsets = unpack(values)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)
