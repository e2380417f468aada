"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opslake.llm.batches import stored
from tests.llm.support import make_documents, generate_text, read_sample_rows


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Create an input directory of labelled high- and low-quality documents and one benchmark item."""
    texts = [
        generate_text(n, 80) if n % 3 else generate_text(n, 80).replace(" ", "$$$ ")
        for n in range(60)
    ]
    tables = {
        "documents": make_documents(spark, enumerate(texts), clashing=False),
        "labels": spark.range(60).selectExpr(
            "id AS doc_id", "int(id % 3 > 0) AS quality"
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(500, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    passage = generate_text(100, 200)
    long_text = generate_text(105, 50_000)
    rows = [
        (1, passage),
        (2, generate_text(101, 80).replace(" ", "$$$ ")),
        (3, None),
        (4, ""),
        (5, passage),
        (6, f"{generate_text(102, 70)}\n{passage}"),
        (7, passage + " ba"),
        (8, f"{generate_text(103, 40)} {generate_text(500, 12)}"),
        (9, long_text),
        (9, long_text),
        (None, generate_text(104, 60)),
    ]
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 1, 5, 6, 7, 8, 9, 9],
        [None, 1, 6, 7, 8, 9, 9],
        [None, 1, 6, 8, 9],
        [None, 1, 6, 9],
    ]
    trimmed_row = docs.filter("doc_id = 6").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        generate_text(102, 70),
        len(generate_text(102, 70)),
    )
    assert (trimmed_row.score, trimmed_row.removed) == ("score", "removed")
    assert (
        corpus_pipeline.encode_documents(spark, docs, folder)
        .filter("round_trip")
        .count()
        == 4
    )


def test_all_stages_handle_empty_input(spark, folder):
    docs = make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
    assert docs.isEmpty()


def test_restart_skips_completed_stages_unless_input_changes(
    spark, folder, target, monkeypatch
):
    stage_calls = []

    def make_filter_stage(doc_id: int):
        def stage(spark, docs, folder):
            stage_calls.append(doc_id)
            if stage_calls == [0, 1]:
                raise RuntimeError("stopped by the test")
            return docs.filter(F.col("doc_id") != doc_id)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"not_{n}", make_filter_stage(n)) for n in range(3)],
    )
    with pytest.raises(RuntimeError, match="stopped by the test"):
        corpus_pipeline.run(spark, folder, target)
    assert corpus_pipeline.run(spark, folder, target).count() == 57
    assert stage_calls == [0, 1, 1, 2]

    new_item_df = spark.sql("SELECT 2L AS item_id, 'one more' AS text")
    new_item_df.write.mode("append").parquet(f"{folder}/benchmark.parquet")
    corpus_pipeline.run(spark, folder, target)
    assert stage_calls[4:] == [0, 1, 2]


def test_keeps_most_sample_documents_and_drops_all_low_quality(spark, sample):
    encoded = corpus_pipeline.run(spark, str(sample))
    output_ids = {row.doc_id for row in encoded.select("doc_id").collect()}
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    quality = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    assert (
        0.7 * len(texts)
        < len(output_ids)
        == len({texts[doc_id] for doc_id in output_ids})
    )
    assert all(quality.get(doc_id, 1) for doc_id in output_ids)
