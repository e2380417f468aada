"""Run each operator on a corpus directory, returning one summary row per document or vector.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. Tokenizer files are loaded from ``tokenizers``, which defaults to the directory
set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.decontamination import find_contamination
from opslake.llm.embedding_dedup import group_similar_vectors
from opslake.llm.line_dedup import remove_repeated_runs
from opslake.llm.near_duplicates import group_near_duplicates
from opslake.llm.quality import QualityModel, fit_quality, score_quality
from opslake.llm.secret_scan import SECRET_KINDS, SECRET_PATTERNS, scan_secrets
from opslake.llm.sentence_pieces import encode_pieces
from opslake.llm.token_counts import count_tokens
from opslake.llm.token_files import read_token_files, write_token_files
from opslake.llm.toxicity import fit_toxicity, score_toxicity
from opslake.llm.vocabularies import get_tokenizer_path
from opslake.runtime import files
from opslake.runtime.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# Predicates for the documents held out from training, so they can be used to measure accuracy.
_QUALITY_HOLD_OUT = "crc32(string(doc_id)) % 5 = 0"
_TOXICITY_HOLD_OUT = "crc32(string(doc_id)) % 3 = 1"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash its pattern matches.

    A pattern's span covers the full match, so an ``assign`` runs from the keyword to the end of the
    value. Spans are sorted by start, then in ``SECRET_KINDS`` order.
    """
    pattern_kinds = [kind for kind, _, _ in SECRET_PATTERNS]

    def to_match_span(secret: Column) -> Column:
        start = secret.match_start.alias("start")
        rank = F.array_position(F.lit(list(SECRET_KINDS)), secret.kind).alias("rank")
        return F.struct(start, rank, secret.end.alias("end"), secret.kind.alias("kind"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    scanned = scan_secrets(read_table(spark, source, "documents"))
    return scanned.withColumn(
        "secrets", F.sort_array(F.transform("secrets", to_match_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    source: str,
    *,
    limit: int = 2048,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    docs = read_table(spark, source, "documents")
    counts = count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, size and checksum.

    Without a ``target``, files go to the checkpoint directory and are removed on application exit.
    """
    output_dir = target or new_scratch_path(spark, "tokens")
    docs = read_table(spark, source, "documents")
    write_token_files(docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizers), output_dir)
    if not target:
        files.remove_at_exit(spark, output_dir)
    tokenized_docs = read_token_files(spark, output_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_pieces(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's piece ids, token count, and whether the ids decode to its text."""
    docs = read_table(spark, source, "documents")
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL, tokenizers))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    cleaned = remove_repeated_runs(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed").cast("long"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents at 85% three-word shingle similarity, marking each group's first as kept."""
    docs = read_table(spark, source, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, similarity=0.85)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's links and group at a cosine similarity of 0.93 within its label.

    The first vector in each group is marked as kept.
    """
    groups = group_similar_vectors(read_table(spark, source, "embeddings"), cosine=0.93)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels").filter(~F.expr(_TOXICITY_HOLD_OUT))
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return _apply_threshold(scores, _TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD)


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train a quality model on a corpus directory, holding out a fifth of the labels."""
    labels = read_table(spark, source, "labels").filter(~F.expr(_QUALITY_HOLD_OUT))
    return fit_quality(read_table(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    scores = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    return _apply_threshold(scores, _QUALITY_HOLD_OUT, QUALITY_THRESHOLD)


def contamination(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: words covered and items matched."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    n_matched_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _apply_threshold(
    scores: DataFrame, hold_out_predicate: str, threshold: float
) -> DataFrame:
    held_out = F.coalesce(F.expr(hold_out_predicate), F.lit(False)).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)
