"""Tests that winnowing-based line deduplication matches a brute-force search over all runs."""

import random

import pytest

from opslake.llm import queries
from opslake.llm.line_dedup import remove_repeated_runs
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, physical_plan


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int = 3, min_words: int = 50
) -> dict:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.split()]
        for start in range(len(nonblank_indices)):
            run_hash, word_count = None, 0
            for run_length, index in enumerate(nonblank_indices[start:], 1):
                run_hash = hash((run_hash, lines[index]))
                word_count = word_count + len(lines[index].split())
                if run_hash in seen and (
                    run_length >= min_lines or word_count >= min_words
                ):
                    removed.update(nonblank_indices[start : start + run_length])
                seen.add(run_hash)
        cleaned[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return cleaned


def run_line_dedup(spark, rows: list[tuple], **thresholds) -> dict:
    return dict(
        remove_repeated_runs(make_documents(spark, rows), **thresholds)[
            "doc_id", "text"
        ].collect()
    )


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    texts = [
        f"a\nb\nc\nd\n{passage}\nx\n{short_passage}",
        "new\nb\n\nc\nd\nend",
        f"a\nb\nother\n{short_passage}",
        f"intro\n{passage}\n",
    ]
    expected = [texts[0], "new\n\nend", texts[2], "intro\n"]
    assert run_line_dedup(spark, list(enumerate(texts))) == dict(enumerate(expected))


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 11)])
def test_matches_brute_force_on_low_cardinality_lines(cluster, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["", " ", *(generate_text(size, size) for size in range(1, 7))]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(120)
    ]
    result = run_line_dedup(cluster, rows, min_lines=min_lines, min_words=min_words)
    assert result == brute_force_line_dedup(rows, min_lines, min_words) != dict(rows)


def test_deduplicates_frequent_passage_and_long_document(cluster):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [(n, f"own {n}\nall\nrights\nreserved") for n in range(1000)]
    result = run_line_dedup(
        cluster, [*rows, (1000, long_text), (1001, f"{long_text}\nlast")]
    )
    deduplicated = {n: f"own {n}" for n in range(1, 1000)}
    assert result == deduplicated | dict([rows[0], (1000, long_text), (1001, "last")])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (None, "a\nb\nc"), (30, "a\nb\nc"), (30, "a\nb\nc")]
    docs = make_documents(spark, rows)
    result = remove_repeated_runs(docs)
    assert set(result.columns) == set(docs.columns)
    assert to_multiset(result["doc_id", "text", "emptied"]) == to_multiset(
        [(doc_id, "" if doc_id == 30 else text, doc_id == 30) for doc_id, text in rows]
    )
    first_row = result.first()
    assert all(
        first_row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in ("removed", "emptied")
    )
    assert remove_repeated_runs(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample):
    result = queries.deduplicated_lines(spark, str(sample))
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    assert (
        dict(result["doc_id", "text"].collect())
        == brute_force_line_dedup(rows)
        != dict(rows)
    )
    assert "Arrow" not in physical_plan(result)
