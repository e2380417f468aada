"""Tests that piece IDs match the SentencePiece library and decode back to the input text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor

from opslake.llm import queries
from opslake.llm.sentence_pieces import (
    SPACE_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from opslake.llm.vocabularies import get_tokenizer_path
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
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, database=None, max_examples=300)
@given(texts=edge_case_texts)
def test_edge_case_texts_match_reference_and_round_trip(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        text.replace(SPACE_MARKER, " ").encode() for text in texts
    ]


def test_unigram_model_finds_highest_scoring_segmentation(path, library):
    scores = {library.id_to_piece(n): library.get_score(n) for n in range(len(library))}

    def get_best_score(text: str) -> float:
        prefixes = (
            text[:size] for size in range(1, len(text) + 1) if text[:size] in scores
        )
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = generate_text(1, 500).split()
    actual = PieceModel(path, unigram=True).encode(pa.array(words)).to_pylist()
    assert library.decode(actual) == words and actual != library.encode(words)
    assert [sum(map(library.get_score, ids)) for ids in actual] == [
        get_best_score(SPACE_MARKER + w) for w in words
    ]


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [*edge_case_rows(), (30, f"a{SPACE_MARKER}b")]
    encoded = encode_pieces(make_documents(spark, rows), path)
    assert to_multiset(
        [(row.doc_id, row.round_trip, *row.ids) for row in encoded.collect()]
    ) == to_multiset(
        [(doc_id, doc_id != 30, *library.encode(text or "")) for doc_id, text in rows]
    )
    texts = [(doc_id, (text or "").replace(SPACE_MARKER, " ")) for doc_id, text in rows]
    assert to_multiset(decode_pieces(encoded, path)) == to_multiset(texts)
    assert decode_pieces(encode_pieces(make_documents(spark, []), path), path).isEmpty()


def test_decode_skips_invalid_and_control_ids_and_replaces_malformed_utf8(
    spark, path, library
):
    # These ID lists are intentionally corrupted.
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [(1, None), (2, [1, *word_ids, None, -5, 99_999, 2]), (3, [lead_byte_id])]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    assert decoded.collect() == [(1, ""), (2, "word"), (3, "�")]


def test_query_matches_reference_on_sample_data(spark, sample, library):
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    rows = queries.sentence_pieces(spark, str(sample)).collect()
    expected = dict(zip(texts, library.encode([*texts.values()])))
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
