"""Tests that token counts match the Hugging Face ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from opslake.llm import queries, token_counts
from opslake.llm.token_counts import TokenCounter, count_tokens
from opslake.llm.transducer import CountingTransducer, count_emitted_tokens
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
    return get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path)


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=edge_case_texts)
def test_counts_match_reference_on_edge_case_texts(counter, expected, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(expected, texts))


@pytest.mark.parametrize("chunk", [1, 2, 5, 16, 1000])
def test_counts_are_independent_of_chunk_size(path, expected, chunk):
    texts = [
        "b" + "a" * 500,
        "ha" * 99,
        "!" * 77,
        generate_text(1, 80),
        generate_text(2, 80).replace(" ", ""),
        "",
    ]
    symbols = np.array([ord(character) for text in texts for character in text + " "])
    sizes = np.array([len(text) + 1 for text in texts])
    transducer = CountingTransducer(path.read_text(encoding="utf-8"))
    assert count_emitted_tokens(transducer, symbols, sizes, chunk).tolist() == list(
        map(expected, texts)
    )


def test_counts_are_correct_after_transition_cache_reset(
    counter, expected, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 10)
    for text in (generate_text(seed, 50) for seed in range(3)):
        assert counter.count(pa.array([text])).tolist() == [expected(text)]


def test_rejects_tokenizer_with_unsupported_splitting():
    with pytest.raises(ValueError, match="does not split"):
        TokenCounter(get_tokenizer_path(queries.BYTE_TOKENIZER))


def test_handles_edge_case_rows_and_empty_input(spark, path, expected):
    rows = [
        (doc_id, len((text or "").encode()), expected(text))
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(
        count_tokens(make_documents(spark, edge_case_rows()), path)
    ) == to_multiset(rows)
    assert count_tokens(make_documents(spark, []), path).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample, expected):
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    counts = [(doc_id, len(text.encode()), expected(text)) for doc_id, text in texts]
    rows = [(*row, row[-1] > 2048) for row in counts]
    assert to_multiset(queries.token_counts(spark, str(sample))) == to_multiset(rows)
