"""Tests that token files round-trip reference IDs in order using optimal length-limited Huffman codes."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from opslake.llm import queries
from opslake.llm.huffman import BLOCK_TOKENS, HuffmanCode, compute_code_lengths
from opslake.llm.token_files import TokenIdEncoder, read_token_files, write_token_files
from opslake.llm.vocabularies import get_tokenizer_path
from opslake.llm.words import sizes_to_offsets
from tests.llm.support import (
    edge_case_texts,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path):
    return TokenIdEncoder(path, 0)


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, database=None, max_examples=300)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder, expected, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(expected, texts)
    )


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(1, 1000), min_size=1, max_size=6))
def test_code_lengths_are_optimal_within_length_limit(counts):
    lengths = compute_code_lengths(np.array([0, *counts]), 3).astype(int)
    candidates = product((1, 2, 3), repeat=len(counts))
    feasible = [bits for bits in candidates if sum(2**-length for length in bits) <= 1]
    assert lengths[0] == 0 and tuple(lengths[1:]) in feasible
    assert lengths[1:] @ counts == min(np.dot(bits, counts) for bits in feasible)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8))
    _, payloads = code.encode(np.array([0, 1, 2, 3]), np.array([0, 4]))
    assert payloads.to_pylist() == [bytes([0b10_0_110_11, 0b1_0000000])]


def test_rejects_infeasible_length_limit():
    with pytest.raises(ValueError, match="limit of 2 bits"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize("max_bits", [6, 24])
def test_blocks_decode_in_batch_and_independently(max_bits):
    lengths = compute_code_lengths(2 ** np.arange(40), max_bits)
    assert lengths.max() == max_bits
    code = HuffmanCode(lengths)
    sizes = np.array([700, 0, 1, 256, 257])
    ids = np.random.default_rng(1).integers(0, 40, sizes.sum())
    checkpoints, payloads = code.encode(ids, sizes_to_offsets(sizes))
    assert code.decode(sizes, checkpoints, payloads).tolist() == ids.tolist()

    second_checkpoint = pa.array([checkpoints[0].as_py()[1:2]])
    decoded_block = code.decode(
        np.array([BLOCK_TOKENS]), second_checkpoint, payloads[:1]
    )
    assert decoded_block.tolist() == ids[BLOCK_TOKENS : 2 * BLOCK_TOKENS].tolist()


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, path, expected, target
):
    rows = [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(150, 50, -1)),
        *edge_case_rows(),
    ]
    write_token_files(make_documents(spark, rows), path, target, shard_tokens=40_000)
    actual = read_token_files(spark, target).orderBy("start").collect()
    assert to_multiset([(row.doc_id, *row.ids) for row in actual]) == to_multiset(
        [(doc_id, *expected(text)) for doc_id, text in rows]
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    shards = sorted(Path(target).glob("documents/shard=*/*.parquet"))
    written_ids = [
        doc_id
        for shard in shards
        for doc_id in pq.read_table(shard)["doc_id"].to_pylist()
    ]
    assert len(shards) > 2
    assert (
        written_ids
        == [row.doc_id for row in actual]
        == [None, *sorted(written_ids[1:])]
    )


@pytest.mark.parametrize("doc_id", [None, 0])
def test_skewed_doc_id_is_split_across_shards(spark, path, target, doc_id):
    rows = [
        *((n, generate_text(n, 20)) for n in range(-100, 100)),
        *[(doc_id, generate_text(0, 20))] * 200,
    ]
    write_token_files(make_documents(spark, rows), path, target, shard_tokens=2000)
    actual = read_token_files(spark, target).orderBy("start").collect()
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    sorted_ids = sorted((n for n, _ in rows), key=lambda n: (n is not None, n))
    assert [row.doc_id for row in actual] == sorted_ids
    shards = Path(target).glob("documents/shard=*/*.parquet")
    assert max(pq.read_metadata(shard).num_rows for shard in shards) < 80


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_single_token_corpora_round_trip(spark, path, target, rows):
    write_token_files(make_documents(spark, rows), path, target)
    assert read_token_files(spark, target).collect() == [(1, 0, 1, [0])] * len(rows)


def test_query_matches_reference_on_sample_data(spark, sample, expected):
    rows, start = [], 0
    for doc_id, text in sorted(read_sample_rows(sample, "documents", "doc_id", "text")):
        ids = np.array(expected(text), "<u4")
        rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.token_files(spark, str(sample))) == to_multiset(rows)
