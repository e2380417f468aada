"""Tests that the prefix-filtered join finds all benchmark window matches and no false positives."""

import math
import random
from fractions import Fraction

import pytest

from opslake.llm import bloom, queries, statements
from opslake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    assert_matches,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import to_multiset


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(text: str, items: list[tuple], window: int) -> tuple[set, list]:
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item_words = item.split()
        size = min(window, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return matched_positions, sorted(matched_item_ids)


def contains_passage(passage: list[str], words: list[str], containment: float) -> bool:
    positions = range(max(len(words) - 2, 1))
    min_matches = math.ceil(Fraction(str(containment)) * len(positions))
    candidate_pairs = [
        (i, j)
        for i in positions
        for j in positions
        if abs(i - j) <= len(positions) - min_matches
    ]
    return (
        len({i for i, j in candidate_pairs if words[i : i + 3] == passage[j : j + 3]})
        >= min_matches
    )


def test_matches_ten_word_windows_ignoring_case_and_punctuation(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        "Start: ONE, two-three\nfour five_six seven eight nine ten eleven. Über alles",
        "one two three four five six seven eight nine",
        "ten eleven über alles",
    ]
    items = make_benchmark(spark, [(7, item), (10, "Über alles!"), (11, item)])
    result_df = find_contamination(
        make_documents(spark, enumerate(texts)), items
    ).orderBy("doc_id")
    assert result_df.drop("version").collect() == [
        (0, 14, [(1, 14)], [7, 10, 11]),
        (1, 9, [], []),
        (2, 4, [], []),
    ]


def test_matches_brute_force_with_small_vocabulary_and_saturated_bloom_filters(
    cluster, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_CELL_BITS", 1)
    rng = random.Random(1)

    def sample_text(size: int) -> str:
        return " ".join(rng.choices("abcdefg", [30, 20, 10, 5, 2, 1, 1], k=size))

    items = [
        *enumerate(
            ["g", "f e", *(sample_text(size) for size in (3, 4, 5, 6, 9, 20, 20))]
        )
    ]
    texts = [sample_text(size % 60) for size in range(200)]
    docs = make_documents(cluster, enumerate(texts))
    rows = find_contamination(docs, make_benchmark(cluster, items), window=5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert len(matched_positions) == len(set(matched_positions))
        assert (set(matched_positions), row["items"]) == brute_force_matches(
            texts[row.doc_id], items, 5
        )


def test_containment_detects_near_duplicates_of_whole_item(spark):
    item = [f"w{number}" for number in range(42)]
    variants = [
        [*item[:10], "changed", *item[11:30], "changed", *item[31:]],
        [*item[:10], "added", *item[10:30], *item[31:]],
        [
            *item[:10],
            "changed",
            *item[11:20],
            "changed",
            *item[21:30],
            "changed",
            *item[31:],
        ],
        [*item[21:], *item[:21]],
    ]
    texts = (
        " ".join([generate_text(1, 30), *variant, generate_text(2, 30)])
        for variant in variants
    )
    docs = make_documents(spark, enumerate(texts))
    items = make_benchmark(spark, [(1, " ".join(item))])
    clean_df = drop_contaminated(docs, items, window=50, containment=0.8)
    assert to_multiset(clean_df.select("doc_id")) == to_multiset([(2,), (3,)])


@pytest.mark.parametrize("containment", [0.5, 0.8])
def test_partial_containment_matches_brute_force_with_frequent_passage(
    cluster, containment
):
    rng = random.Random(2)
    items = [rng.choices("abcd", k=size) for size in (2, 3, 4, 7, 9, 12, 12)]
    texts = [
        rng.choices("abcd", k=n % 30) + items[-1] * (n % 3 == 0) for n in range(120)
    ]
    docs = make_documents(cluster, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark(cluster, enumerate(map(" ".join, items)))
    rows = find_contamination(
        docs, benchmark_df, window=12, containment=containment
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        matches = [
            (item_id, range(start, start + len(item)))
            for item_id, item in enumerate(items)
            for start in range(len(words) - len(item) + 1)
            if contains_passage(words[start : start + len(item)], item, containment)
        ]
        expected_positions = sorted(
            {position for _, span in matches for position in span}
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == expected_positions
        assert row["items"] == sorted({item_id for item_id, _ in matches})


@pytest.mark.parametrize(
    "options", [{"window": 0}, {"containment": 0}, {"containment": 1.5}]
)
def test_rejects_out_of_range_options(spark, options):
    with pytest.raises(ValueError, match="containment"):
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, []), **options
        )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    suffix = " ".join(generate_text(1, 60_000).split()[-2000:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(3, 30)),
    ]
    docs = make_documents(spark, edge_case_rows())
    items = make_benchmark(spark, items)
    contaminated_df = (
        find_contamination(docs, items).filter("size(spans) > 0").orderBy("doc_id")
    )
    assert contaminated_df["doc_id", "spans", "items"].collect() == [
        (5, [(58_000, 60_000)], [4]),
        *[(20, [(0, 30)], [])] * 2,
    ]
    clean_rows = [
        row
        for row in docs.collect()
        if row.doc_id != 5 and row.text != generate_text(3, 30)
    ]
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(clean_rows)


def test_handles_empty_tables(spark):
    rows = [(1, "some words")]
    assert (
        drop_contaminated(
            make_documents(spark, rows), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert drop_contaminated(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()


def test_contamination_query_matches_duckdb_on_sample(spark, sample):
    result_df = queries.contamination(spark, str(sample))
    assert_matches(result_df, statements.CONTAMINATION_SQL, sample)
    assert not result_df.filter("contaminated").isEmpty()
