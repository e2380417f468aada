"""Shared test data and assertion helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame

from tests.support import to_multiset, run_duckdb

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score version row box node key hub family removed emptied lines ids n_tokens features label"
    " count words start spans secrets Prediction _0 odd.`name"
).split()

# Tokenizer edge cases: whitespace variants, contractions, accents, casing and special tokens.
TEXT_FRAGMENTS = [
    *"abelrstvA1!''  \n\t\x00\x1c\x85\xa0 ᠎▁éİΣß２中😀",
    *("é", "the", "ing", "</w>", "<s>", "<|endoftext|>", "<|startoftext|>"),
]
edge_case_texts = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    | strategies.text(max_size=20),
    min_size=1,
    max_size=8,
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a null ID and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \n\t ",
        "One",
        "回線 📶 it's",
        generate_text(1, 60_000),
        "x" * 30_000,
    ]
    return [
        *enumerate(texts),
        (None, generate_text(2, 30)),
        *[(20, generate_text(3, 30))] * 2,
        (20, generate_text(4, 30)),
    ]


def make_documents(spark, rows: Iterable[tuple], clashing: bool = True) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` with at most three partitions.

    If ``clashing`` is true, it also includes ``CONFLICTING_COLUMNS``.
    """
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    for name in CONFLICTING_COLUMNS if clashing else ():
        columns[name] = pa.array([name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def read_sample_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(folder / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches(result_df: DataFrame, sql: str, folder: Path) -> None:
    """Assert that ``result_df`` has the columns and rows that DuckDB returns for ``sql``."""
    expected_columns, expected_rows = run_duckdb(folder, sql)
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)
