"""SentencePiece encoding and decoding, with Viterbi search state reused across common prefixes.

Each task sorts its distinct space-prefixed words, which lists their trie's leaves left to right.
The traversal keeps one lattice column per character of the current path, so each word only needs
new columns for the characters after its common prefix with the previous word.

A unigram model selects the path with the highest total score. In a BPE model the scores are merge
ranks, so their sum is meaningless. Instead, one piece may follow another only if applying BPE to
their concatenation yields the same two pieces. Exactly one path satisfies this constraint, and it
matches the standard BPE output.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from opslake.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    map_batches,
    map_texts,
)
from opslake.llm.vocabularies import merge_pairs
from opslake.llm.word_cache import WordCache
from opslake.llm.words import lists, sizes_to_offsets, pack, unpack

# SentencePiece's whitespace symbol. This module uses a plain space to mark the start of a word.
SPACE_MARKER = "▁"


def encode_pieces(
    docs: DataFrame, model_path: Path | str, *, unigram: bool = False
) -> DataFrame:
    """Return ``doc_id``, piece ``ids``, ``n_tokens`` and ``round_trip`` per row, without a shuffle.

    ``model_path`` must be a SentencePiece model with byte fallback and no normalization. It is
    treated as BPE unless ``unigram`` is set. ``round_trip`` indicates whether the ids decode to the
    original text, which fails only if the text contains the marker U+2581. Null and empty texts
    have no ids. Score ties go to the longer final piece. Null and duplicate ``doc_id`` values are
    preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        PieceModel(model_path, unigram=unigram)
    )

    def encode_batch(texts: pa.StringArray) -> list:
        ids = broadcast_model.value.encode(texts)
        round_trip = pc.equal(
            broadcast_model.value.decode(ids), texts.cast(pa.binary())
        )
        return [ids, ids.value_lengths(), round_trip]

    return map_texts(
        docs, encode_batch, "ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: Path | str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string. Control pieces, null elements and out-of-vocabulary ids
    are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        PieceModel(model_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for start, end in split_ranges_by_size(
            batch["ids"].value_lengths().to_numpy(), SLICE_BYTES // 4
        ):
            doc_ids, ids = batch.slice(start, end - start).columns
            yield [doc_ids, broadcast_model.value.decode(ids)]

    rows = encoded.select("doc_id", F.coalesce("ids", F.array()).alias("ids"))
    decoded = map_batches(
        rows, decode_batch, f"doc_id {rows.dtypes[0][1]}, text binary"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class PieceModel:
    """A model's vocabulary and scores. The ``sentencepiece`` library is only used to load them."""

    def __init__(self, model_path: Path | str, *, unigram: bool = False):
        processor = SentencePieceProcessor(model_file=str(model_path))
        self._unigram = unigram
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        preserves_text = (
            processor.normalize("ﬁ  A").replace(SPACE_MARKER, " ") == " ﬁ  A"
        )
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in self._ids)
        if (
            not preserves_text
            or has_multiword_pieces
            or not all(map(processor.is_byte, self._byte_ids))
        ):
            raise ValueError(
                f"{model_path} must have byte fallback, word pieces and no normalization."
            )
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in self._ids.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(processor) + 1)]
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        data, offsets = unpack(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        encoded, offsets = self._cache.encode(data, offsets, is_word_start)
        return lists(encoded.view(np.int32), offsets // 4)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        sentinel_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(sentinel_id).to_numpy()
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > sentinel_id), sentinel_id, flat_ids
        )
        data, offsets = unpack(self._spellings.take(lookup_ids))
        texts = pack(data, offsets[sizes_to_offsets(ids.value_lengths())])
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _beginnings(self) -> dict[str, float | None]:
        """Map every piece prefix to its score, or to ``None`` if it is not itself a piece."""
        prefixes = (
            piece[:size] for piece in self._scores for size in range(1, len(piece))
        )
        return dict.fromkeys(prefixes) | self._scores

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        def get_merge_rank(left: str, right: str) -> float:
            return -self._scores.get(left + right, -math.inf)

        @lru_cache(1 << 17)
        def is_valid_transition(prev_piece: str, piece: str) -> bool:
            return (
                self._unigram
                or merge_pairs(list(prev_piece + piece), get_merge_rank)[-1] == piece
            )

        return is_valid_transition

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        order = pc.sort_indices(words)
        sorted_words = words.take(order).to_numpy(zero_copy_only=False).tolist()
        return pa.array(list(self._walk_trie(sorted_words)), pa.binary()).take(
            np.argsort(order)
        )

    def _walk_trie(self, words: list[str]) -> Iterator[bytes]:
        """Yield the packed piece ids for each of the sorted ``words``."""
        prefix_scores = self._beginnings
        is_valid_transition = self._may_follow
        unigram = self._unigram
        # One lattice column per character: (best score, last piece, active piece prefixes).
        lattice, prev_word = [(0.0, "", [""])], ""
        for word in words:
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del lattice[common_prefix_len + 1 :]
            for next_char in word[common_prefix_len:]:
                fallback_score, _, prev_prefixes = lattice[-1]
                active_prefixes = [
                    extended
                    for prefix in prev_prefixes
                    if (extended := prefix + next_char) in prefix_scores
                ]
                best_score, best_piece = -math.inf, None
                for piece in active_prefixes:
                    if (score := prefix_scores[piece]) is not None:
                        prev_score, prev_piece, _ = lattice[-len(piece)]
                        if prev_score + score > best_score and is_valid_transition(
                            prev_piece, piece
                        ):
                            best_score, best_piece = prev_score + score, piece
                            if not unigram:
                                break
                active_prefixes.append("")
                lattice.append(
                    (best_score, best_piece, active_prefixes)
                    if best_piece
                    else (fallback_score, next_char, active_prefixes)
                )
            prev_word = word
            yield self._trace_back(lattice)

    def _trace_back(self, lattice: list[tuple]) -> bytes:
        ids, position = array("i"), len(lattice) - 1
        while position:
            piece = lattice[position][1]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            position -= len(piece)
        ids.reverse()
        return ids.tobytes()
