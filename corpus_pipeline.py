"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared
checkpoint directory, so losing an executor never triggers recomputation of an earlier stage. All
stages except the last preserve their input columns, regardless of name, and empty input produces
empty output. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.batches import named, stored
from opslake.llm.cli import run_command
from opslake.llm.decontamination import drop_contaminated
from opslake.llm.line_dedup import remove_repeated_runs
from opslake.llm.near_duplicates import drop_near_duplicates
from opslake.llm.quality import score_quality
from opslake.llm.queries import (
    PIECE_MODEL,
    QUALITY_THRESHOLD,
    train_quality_model,
    read_table,
)
from opslake.llm.restarts import input_digest, load_or_compute
from opslake.llm.sentence_pieces import encode_pieces
from opslake.llm.vocabularies import get_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including null and empty texts.

    The score depends only on the text, so duplicate rows and null IDs get no special handling.
    """
    scored = score_quality(
        _pack_metadata(docs), train_quality_model(spark, sf_dir), ["text", "box"]
    )
    return _unpack_metadata(scored.filter(F.col("score") >= QUALITY_THRESHOLD), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, and drop documents left empty as a result.

    ``n_chars`` is recomputed when the text changes. Null and empty texts pass through, and rows
    with the same ID and text are either all kept or all dropped.
    """
    cleaned = remove_repeated_runs(_pack_metadata(docs))
    is_changed = F.size("removed") > 0
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_changed, n_chars).otherwise(F.col("box.n_chars"))
        cleaned = cleaned.withColumn("box", F.col("box").withField("n_chars", n_chars))
    return _unpack_metadata(cleaned.filter("NOT emptied"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity of five-word shingles).

    Duplicate rows are reduced to one. Documents with no words or a null ID are not clustered and
    pass through.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as SentencePiece IDs with a round-trip check. Null or empty text has no IDs."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline and return the encoded documents that pass all stages.

    If ``target`` is set, each filter stage is checkpointed there, and a rerun on the same input
    files resumes after the last completed stage. Use a new target after changing a stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    if target:
        other_inputs = (
            read_table(spark, sf_dir, name) for name in ("labels", "benchmark")
        )
        target = f"{target}/inputs-{input_digest([docs, *other_inputs])}"
    *filter_stages, (_, encode) = STAGES
    for name, stage in filter_stages:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{target}/{name}", run_stage)
            if target
            else stored(run_stage())
        )
    return encode(spark, docs, sf_dir)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct to avoid collisions with operator output."""
    metadata_columns = [named(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*metadata_columns).alias("box"))


def _unpack_metadata(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = [
        name if name == "text" else F.col("box")[name].alias(name)
        for name in original_df.columns
    ]
    return packed_df.select(*columns)


if __name__ == "__main__":
    run_command({"run": run})
