"""Tests for the quality and toxicity classifiers, evaluated on held-out labels.

The insults here are made up for the tests.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opslake.llm import queries
from opslake.llm.abuse_features import dense_features
from opslake.llm.examples import sample_training_examples
from opslake.llm.quality import fit_quality, score_quality, compute_term_weights
from opslake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset


def labels(spark, rows, column: str):
    return spark.createDataFrame(list(rows), f"doc_id long, {column} int")


def held_out_rates(result_df, folder, column: str) -> list[float]:
    """Return the false positive rate and true positive rate on the held-out documents."""
    true_labels = dict(read_sample_rows(folder, "labels", "doc_id", column))
    rows = result_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    return [
        np.mean(
            [r.predicted for r in held_out_rows if true_labels.get(r.doc_id) == label]
        )
        for label in (0, 1)
    ]


def test_training_examples_are_deduplicated_and_limited(spark):
    docs = make_documents(
        spark, zip([1, 1, 2, 3, 4, 5, None], ["a", "a", "a", None, "b", "c", "d"])
    )
    doc_labels = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (9, 1),
    ]
    doc_labels = labels(spark, doc_labels, "toxic")
    assert to_multiset(
        sample_training_examples(docs, doc_labels, "toxic", 10)
    ) == to_multiset([("a", 1), ("", 0)])
    assert sample_training_examples(docs, doc_labels, "toxic", 1).count() == 1


def test_example_limit_holds_when_one_id_has_many_texts(spark):
    docs = make_documents(
        spark, [*((1, f"text {n}") for n in range(500)), (2, "two"), (3, "three")]
    )
    examples = sample_training_examples(
        docs, labels(spark, [(1, 0), (2, 1), (3, 1)], "toxic"), "toxic", 5
    )
    assert to_multiset(examples.select("label")) == to_multiset([(0,), (1,), (1,)])


def test_quality_on_held_out_labels(spark, sample):
    fpr, tpr = held_out_rates(
        queries.quality_scores(spark, str(sample)), sample, "quality"
    )
    assert fpr <= 0.1 and tpr >= 0.98


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = data_dir / "sf0.1"
    fpr, tpr = held_out_rates(
        queries.toxicity_scores(spark, str(folder)), folder, "toxic"
    )
    assert fpr <= 0.01 and tpr >= 0.9


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 3, 1)],
)
def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, folds, fold
):
    folder = data_dir / "sf0.001"
    label_table = pq.read_table(folder / "labels.parquet")
    held_out_mask = np.array(
        [
            zlib.crc32(b"%d" % n) % folds == fold
            for n in label_table["doc_id"].to_pylist()
        ]
    )
    flipped_labels = {
        name: label_table[name].to_numpy() ^ held_out_mask
        for name in ("quality", "toxic")
    }
    pq.write_table(
        pa.table({"doc_id": label_table["doc_id"], **flipped_labels}),
        tmp_path / "labels.parquet",
    )
    texts = pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, str(folder))
    )


def test_quality_scores_match_weighted_knn_vote(spark):
    docs = make_documents(spark, [(n, generate_text(n, 60)) for n in range(200)])
    model = fit_quality(
        docs, labels(spark, [(n, n % 2) for n in range(200)], "quality")
    )
    texts = pa.array([generate_text(n, 40) for n in range(1000, 1300)])
    for term_weights, score in zip(compute_term_weights(texts), model.scores(texts)):
        embedding = term_weights @ model.projection
        similarities = model.vectors @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(-similarities)[: model.neighbours]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest]
        )
        assert score == pytest.approx(expected_score, abs=1e-4)


def test_toxic_words_are_learned_from_labels_and_detected_when_obfuscated(spark):
    rows = [(n, generate_text(n, 40) + " zorblax" * (n % 4 == 0)) for n in range(400)]
    doc_labels = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)], "toxic")
    model = fit_toxicity(make_documents(spark, rows), doc_labels)
    test_rows = [
        *edge_case_rows(),
        (31, generate_text(900, 40) + " ZORBLAX!"),
        (32, generate_text(901, 40) + " z0rbl@x"),
    ]
    docs = make_documents(spark, test_rows)
    scored_rows = score_toxicity(docs, model, docs.columns).collect()
    assert len(scored_rows) == len(test_rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {31, 32}
    assert all(
        scored_rows[0][name] == name for name in CONFLICTING_COLUMNS if name != "score"
    )


def test_features_capture_direct_address_emphasis_and_obfuscation():
    texts = ["you a b c d e f idiot", "a b c d e f you idiot", "A B C D E F YOU IDIOT"]
    texts += ["a b c d e f you idiot!", "a b c d e f you id1ot", ""]
    features = dense_features(pa.array(texts), [])
    assert len(np.unique(features, axis=0)) == len(texts) and not features[-1].any()


def test_quality_on_edge_case_rows(spark):
    docs = make_documents(spark, edge_case_rows())
    model = fit_quality(docs, labels(spark, [(n, 1) for n in range(30)], "quality"))
    expected = [
        (doc_id, float(bool(text and text.strip())))
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(score_quality(docs, model)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("fit", "score", "column", "given", "expected"),
    [
        (fit_quality, score_quality, "quality", [], 0.5),
        (fit_toxicity, score_toxicity, "toxic", [], 0.0),
        (fit_toxicity, score_toxicity, "toxic", [(1, 1)], 1.0),
        (fit_toxicity, score_toxicity, "toxic", [(1, 1), (2, 0)], 0.5),
    ],
)
def test_handles_insufficient_labels_and_empty_tables(
    spark, fit, score, column, given, expected
):
    docs = make_documents(spark, [(1, "some words"), (2, "more words")])
    model = fit(docs, labels(spark, given, column))
    assert to_multiset(score(docs, model)) == to_multiset(
        [(1, expected), (2, expected)]
    )
    assert score(make_documents(spark, []), model).isEmpty()
