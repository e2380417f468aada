"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

In addition to a fixed list of insults, lexicons are learned from the labels so that they cover the
languages in the corpus. A lexicon overfits the texts it was learned from, so features are computed
out-of-fold: each example uses lexicons built from the other folds. The trees are trained on most
folds and calibrated on the held-out remainder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.abuse_features import (
    STEM_LENGTHS,
    Lexicon,
    Tokens,
    dense_features,
    truncate_to_stems,
)
from opslake.llm.batches import map_texts, named, scan_texts, stored
from opslake.llm.examples import sample_training_examples
from opslake.llm.words import distinct, lists

_FOLDS = 8
_CALIBRATION_FOLDS = 2

# Weight of the raw GBT score, which breaks ties between documents with equal calibrated scores.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. If a class had no examples, there are no trees and scores are ``base_rate``."""

    lexicons: list[Lexicon]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 2,
) -> ToxicityModel:
    """Fit a model on ``docs`` using the ``toxic`` flag (0 or 1) per ``doc_id`` in ``labels``.

    Uses at most ``max_examples`` documents, selected by :func:`sample_training_examples`. The
    lexicons keep the ``max_terms`` most predictive terms, which bounds the broadcast size.
    """
    examples = sample_training_examples(docs, labels, "toxic", max_examples)
    examples = examples.withColumn("fold", F.pmod(F.xxhash64("text"), _FOLDS))
    label_counts = np.zeros((_FOLDS, 2), np.int64)
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        label_counts[fold, label] = count
    base_rate = float(label_counts[:, 1].sum() / max(label_counts.sum(), 1))
    if not label_counts.any(axis=0).all():
        return ToxicityModel([], base_rate)

    terms = _find_predictive_terms(examples, base_rate, max_terms)
    lexicons_by_fold = [
        _build_lexicons(terms, base_rate, without=fold) for fold in range(_FOLDS)
    ]
    features_df = stored(_features_by_fold(examples, lexicons_by_fold))
    features_df = features_df.withColumn("features", array_to_vector("features"))
    train_df = holdout_df = features_df
    if all(
        split.any(axis=0).all()
        for split in np.split(label_counts, [_CALIBRATION_FOLDS])
    ):
        train_df = features_df.filter(F.col("fold") >= _CALIBRATION_FOLDS)
        holdout_df = features_df.filter(F.col("fold") < _CALIBRATION_FOLDS)

    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=2,
        seed=0,
    )
    gbt_model = classifier.fit(train_df)
    calibration = IsotonicRegression(featuresCol="raw").fit(
        _with_raw_score(gbt_model, holdout_df)
    )
    return ToxicityModel(
        _build_lexicons(terms, base_rate), base_rate, gbt_model, calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the toxicity probability as ``score``, without a shuffle.

    Null text is scored as an empty string, whose features are all 0. The score depends only on the
    text, so duplicate rows get the same score and null ids are preserved.
    """
    passthrough_cols = [named(name) for name in keep if name.lower() != "score"]
    if model.trees is None:
        return docs.select(*passthrough_cols, F.lit(model.base_rate).alias("score"))
    lexicons_bc = docs.sparkSession.sparkContext.broadcast(model.lexicons)

    def extract_features(texts: pa.StringArray) -> list:
        return [_to_list_array(dense_features(texts, lexicons_bc.value))]

    nested_df = docs.select(F.struct(*passthrough_cols).alias("row"), "text")
    features_df = map_texts(
        nested_df, extract_features, "features array<double>", ["row"]
    )
    features_df = features_df.withColumn("features", array_to_vector("features"))
    calibrated_df = model.calibration.transform(
        _with_raw_score(model.trees, features_df)
    )
    score = (1 - _TIE_BREAK) * F.col("prediction") + _TIE_BREAK * F.col("raw")
    return calibrated_df.select("row.*", score.alias("score"))


def _with_raw_score(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    scored_df = gbt_model.transform(features_df, {gbt_model.predictionCol: ""})
    return scored_df.withColumn("raw", vector_to_array("probability")[1])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _wilson_lower_bound(
    n_toxic: Column | np.ndarray, n_total: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the lower bound of the Wilson score interval (z = 2) for ``n_toxic / n_total``."""
    return (n_toxic + 2 - 2 * (n_toxic * (n_total - n_toxic) / n_total + 1) ** 0.5) / (
        n_total + 4
    )


def _min_term_weight(base_rate: float) -> float:
    """Return a lexicon term's minimum Wilson bound: 25% of the way from ``base_rate`` to 1."""
    return base_rate + (1 - base_rate) / 4


def _find_predictive_terms(
    examples: DataFrame, base_rate: float, limit: int
) -> pa.Table:
    """Return the top terms' ``kind``, ``term`` and document ``counts`` by fold, then by label."""

    def count_terms(texts: pa.StringArray, folds: pa.Array, labels: pa.Array) -> list:
        tokens = Tokens(texts)
        cells = 2 * folds.to_numpy() + labels.to_numpy()
        batches = []
        for kind, length in enumerate(STEM_LENGTHS):
            terms, term_indices = distinct(truncate_to_stems(tokens.forms, length))
            doc_terms = distinct(tokens.owners << 32 | term_indices[tokens.places])[
                0
            ].to_numpy()
            group_keys = (doc_terms & 0xFFFFFFFF) * 2 * _FOLDS + cells[doc_terms >> 32]
            group_keys, counts = np.unique(group_keys, return_counts=True)
            term, cell = np.divmod(group_keys, 2 * _FOLDS)
            columns = [np.full(len(group_keys), kind), terms.take(term), cell, counts]
            batches.append(pa.record_batch(columns, ["kind", "term", "cell", "texts"]))
        return pa.concat_batches(batches).columns

    schema = "kind int, term string, cell int, texts long"
    partial_df = scan_texts(examples, count_terms, schema, ["fold", "label"])
    cell_counts = [
        F.sum(F.expr(f"if(cell = {cell}, texts, 0)")) for cell in range(2 * _FOLDS)
    ]
    weight = _wilson_lower_bound(sum(cell_counts[1::2]), sum(cell_counts)).alias(
        "weight"
    )
    terms_df = partial_df.groupBy("kind", "term").agg(
        F.array(*cell_counts).alias("counts"), weight
    )
    predictive_df = terms_df.filter(
        (F.col("weight") >= _min_term_weight(base_rate)) & (F.col("term") != "")
    )
    return (
        predictive_df.orderBy(F.desc("weight"), "kind", "term").limit(limit).toArrow()
    )


def _build_lexicons(
    terms: pa.Table, base_rate: float, without: int | None = None
) -> list[Lexicon]:
    """Build one lexicon per stem length, excluding the fold ``without`` if given."""
    counts = pc.list_flatten(terms["counts"]).to_numpy().reshape(-1, _FOLDS, 2)
    counts = counts[:, np.arange(_FOLDS) != without].sum(axis=1)
    weights = _wilson_lower_bound(counts[:, 1], np.maximum(counts.sum(axis=1), 1))
    kinds = np.where(
        weights >= _min_term_weight(base_rate), terms["kind"].to_numpy(), -1
    )
    term_strings = terms["term"].combine_chunks().cast(pa.string())
    return [
        Lexicon(term_strings.filter(kinds == kind), weights[kinds == kind], length)
        for kind, length in enumerate(STEM_LENGTHS)
    ]


def _features_by_fold(
    examples: DataFrame, lexicons_by_fold: list[list[Lexicon]]
) -> DataFrame:
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(lexicons_by_fold)

    def extract_features(
        texts: pa.StringArray, folds: pa.Array, labels: pa.Array
    ) -> list:
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(_FOLDS)
        ]
        features = map(dense_features, map(texts.take, fold_indices), lexicons_bc.value)
        order = np.concatenate(fold_indices)
        return [
            folds.take(order),
            labels.take(order),
            _to_list_array(np.vstack(list(features))),
        ]

    schema = "fold int, label int, features array<double>"
    return scan_texts(examples, extract_features, schema, ["fold", "label"])
