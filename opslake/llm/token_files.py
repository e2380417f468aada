"""Store a tokenized corpus in compressed form, in training read order.

A token file directory contains two Parquet tables:

``code``
    ``id`` and ``bits``: the code lengths that define the canonical Huffman code.
``documents/shard=N``
    ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``checkpoints`` and ``payload``,
    as encoded by :mod:`opslake.llm.huffman`. Sorted by ``doc_id`` within and across shards.

Files are committed by Spark's writer, so task retries do not produce duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opslake.llm.batches import split_ranges_by_size, map_batches, map_texts, stored
from opslake.llm.huffman import HuffmanCode, compute_code_lengths
from opslake.llm.word_cache import WordCache
from opslake.llm.words import lists, sizes_to_offsets, pack, unpack
from opslake.runtime.session import get_shuffle_partitions

_CODE_SCHEMA = "id int, bits int"
_PACKED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
_SLICE_TOKENS = 1 << 19

# The sort key is unique per row, so a shard boundary can fall between duplicates of a document.
_SORT_COLUMNS = ["has_id", "number", "content", "row"]
_SORT_KEY_DTYPE = np.dtype([(name, np.int64) for name in _SORT_COLUMNS])


def write_token_files(
    docs: DataFrame,
    tokenizer_path: Path | str,
    path: str,
    *,
    end_id: int = 0,
    max_bits: int = 18,
    shard_tokens: int = 8 << 20,
) -> None:
    """Tokenize all texts, append ``end_id`` to each and write them to a new directory at ``path``.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Huffman codes are built from
    corpus-wide token frequencies and are at most ``max_bits`` long. Each shard holds about
    ``shard_tokens`` tokens, or more if needed to stay within four shards per shuffle partition.

    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates:
    null ids sort first, and rows with the same id are ordered by token hash and may span shards.
    """
    spark = docs.sparkSession
    encoder = TokenIdEncoder(tokenizer_path, end_id)
    encoder_bc = spark.sparkContext.broadcast(encoder)
    dtype = encoder.kind

    def tokenize(texts: pa.StringArray) -> list:
        ids, offsets = encoder_bc.value.encode(texts)
        return [np.diff(offsets), pack(ids, offsets)]

    tokens_df = stored(
        _with_sort_keys(map_texts(docs, tokenize, "n_tokens long, ids binary"))
    )
    counts = _count_token_ids(tokens_df, dtype, encoder.size)
    lengths = compute_code_lengths(counts, max_bits)
    used_ids = np.flatnonzero(lengths)
    table = pa.table(
        {"id": used_ids.astype(np.int32), "bits": lengths[used_ids].astype(np.int32)}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/code")

    num_shards = min(
        int(counts.sum()) // shard_tokens + 1, 4 * get_shuffle_partitions(spark)
    )
    layout_bc = spark.sparkContext.broadcast(
        (HuffmanCode(lengths), *_plan_shards(tokens_df, num_shards))
    )

    def compress(batch: pa.RecordBatch) -> Iterator[list]:
        code, lower_bounds, shard_offsets = layout_bc.value
        for doc_ids, sizes, values, *sort_keys in _iter_slices(batch):
            data, offsets = unpack(values)
            shard_ids = (
                np.searchsorted(
                    lower_bounds,
                    np.rec.fromarrays(sort_keys, _SORT_KEY_DTYPE),
                    side="right",
                )
                - 1
            )
            packed = code.encode(data.view(dtype), offsets // dtype.itemsize)
            yield [
                doc_ids,
                sizes,
                *packed,
                shard_ids,
                shard_offsets[shard_ids],
                *sort_keys,
            ]

    running_total = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy(*_SORT_COLUMNS)
    )
    start = F.col("base") + running_total - F.col("n_tokens")
    schema = ", ".join(
        [
            _PACKED_SCHEMA,
            *(f"{name} long" for name in ("shard", "base", *_SORT_COLUMNS)),
        ]
    )
    sharded_df = map_batches(tokens_df, compress, schema).withColumn("start", start)
    sharded_df = sharded_df.sortWithinPartitions("shard", *_SORT_COLUMNS).drop(
        "base", *_SORT_COLUMNS
    )
    sharded_df.write.partitionBy("shard").parquet(f"{path}/documents")


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document under ``path``.

    ``ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    table = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    lengths = np.bincount(table["id"].to_numpy(), table["bits"].to_numpy()).astype(
        np.uint8
    )
    code_bc = spark.sparkContext.broadcast(HuffmanCode(lengths))

    def decompress(batch: pa.RecordBatch) -> Iterator[list]:
        for doc_ids, sizes, checkpoints, payloads, starts in _iter_slices(batch):
            ids = code_bc.value.decode(sizes.to_numpy(), checkpoints, payloads)
            yield [
                doc_ids,
                starts,
                sizes,
                (pack if as_bytes else lists)(ids, sizes_to_offsets(sizes)),
            ]

    packed_df = spark.read.schema(f"{_PACKED_SCHEMA}, start long").parquet(
        f"{path}/documents"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(packed_df.drop("shard"), decompress, schema)


def _iter_slices(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    for start, end in split_ranges_by_size(batch["n_tokens"].to_numpy(), _SLICE_TOKENS):
        yield batch.slice(start, end - start).columns


def _with_sort_keys(df: DataFrame) -> DataFrame:
    """Add the ``_SORT_COLUMNS``. Their values are only stable once the result is materialized."""
    doc_id = F.col("doc_id").cast("long")
    id_keys = [doc_id.isNotNull().cast("long"), F.coalesce(doc_id, F.lit(0))]
    sort_keys = [*id_keys, F.xxhash64("ids"), F.monotonically_increasing_id()]
    return df.withColumns(dict(zip(_SORT_COLUMNS, sort_keys)))


def _count_token_ids(
    tokens_df: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the frequency of each token id as an array of length ``vocab_size``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[list]:
        id_slices = (unpack(values)[0].view(dtype) for _, values in _iter_slices(batch))
        counts = sum(np.bincount(ids, minlength=vocab_size) for ids in id_slices)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_df = map_batches(
        tokens_df.select("n_tokens", "ids"), count_batch, "id long, uses long"
    )
    totals = partial_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _plan_shards(
    tokens_df: DataFrame, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's minimum sort key and global token offset."""
    partitioned_df = tokens_df.select(*_SORT_COLUMNS, "n_tokens").repartitionByRange(
        num_shards, *_SORT_COLUMNS
    )
    totals_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min(F.struct(*_SORT_COLUMNS)), F.sum("n_tokens")
    )
    plan = sorted((tuple(min_key), size) for _, min_key, size in totals_df.collect())
    return np.array(
        [min_key for min_key, _ in plan], _SORT_KEY_DTYPE
    ), sizes_to_offsets([size for _, size in plan])


class TokenIdEncoder:
    """Produces the same token ids as the ``tokenizers`` library, caching them per distinct word."""

    def __init__(self, tokenizer_path: Path | str, end_id: int):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_words = (
            getattr(pre_tokenizer, "use_regex", False)
            and not pre_tokenizer.add_prefix_space
        )
        if self._tokenizer.normalizer is not None or not splits_words:
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer."
            )
        self._end_id = end_id
        self.size = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the end id to each text."""
        data, offsets = unpack(texts)
        encoded, offsets = self._cache.encode(data, offsets, self._safe_cuts(data))
        offsets //= self.kind.itemsize
        ids = np.insert(encoded.view(self.kind), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag safe split points: no token extends from non-whitespace into a space or newline."""
        split_mask = (data == ord(" ")) | (data == ord("\n"))
        split_mask[:2] = False
        positions = np.flatnonzero(split_mask)
        split_mask[positions] = ~self._ends_like_space[
            data[positions - 2], data[positions - 1]
        ]
        return split_mask

    @cached_property
    def _ends_like_space(self) -> np.ndarray:
        table = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(0x3001))):
            *leading_bytes, last_byte = space.encode()
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
        return table

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([len(token) for token in tokens])

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Tokenize words in concatenated chunks, then split the ids per word using byte lengths."""
        data, offsets = unpack(words)
        is_chunk_start = ~np.append(self._safe_cuts(data), False)[offsets]
        is_chunk_start[::128] = True
        chunks = pack(data, offsets[is_chunk_start], pa.string()).to_pylist()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.kind
        )
        return pack(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
