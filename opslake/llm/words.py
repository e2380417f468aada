"""Vectorized word splitting and hashing over the byte buffers of Arrow arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array, reversing :func:`unpack`. ``offsets`` are in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input's index into them."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans of up to 16 bytes are read as two integers."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    sizes = ends - starts
    head = uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(head + sizes.view(np.uint64) * _HASH_MULTIPLIER)
    tail_idx = np.flatnonzero(sizes > 8)
    tail = (
        uint64_view[starts[tail_idx] + 8]
        & _BYTE_MASKS[np.minimum(sizes[tail_idx] - 8, 8)]
    )
    hashes[tail_idx] = mix64(hashes[tail_idx] ^ tail)
    fallback_idx = tail_idx[sizes[tail_idx] > 16]
    spans = zip(starts[fallback_idx].tolist(), ends[fallback_idx].tolist())
    hashes[fallback_idx] = [
        xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans
    ]
    return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams may cross text boundaries."""
    ngram_hashes = word_hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes[:-step] += word_hashes[step:]
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """Byte spans of words in ``data``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts into non-empty words on the ASCII ``separators``."""
        data, offsets = unpack(texts)
        table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + data.tobytes().translate(table) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return all words as strings, or only those at ``indices`` if given."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        word_indices = np.arange(len(self.starts)) if indices is None else indices
        return pack(self.data, boundaries, pa.string()).take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)
