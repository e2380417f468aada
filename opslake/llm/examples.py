"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import stored


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``limit`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and the column named by ``label_column``. Rows with a null id or a label
    other than 0 or 1 are ignored. Examples are deduplicated by id and then by text, taking the
    majority label; ties resolve to 1. If an id has several texts, the one with the lowest hash is used.
    """
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    numeric_labels = labels.select(
        "doc_id", F.col(label_column).try_cast("double").alias("label")
    )
    labels_by_id = (
        numeric_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(majority_label)
    )
    matched_labels = labels_by_id.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = stored(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts_by_id = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    deduplicated_docs = texts_by_id.agg(
        F.min_by("text", F.xxhash64("text")).alias("text")
    )
    return stored(deduplicated_docs.groupBy("text").agg(majority_label))
