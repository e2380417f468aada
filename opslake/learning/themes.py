"""Cluster incidents into recurring fault themes based on their text.

Tokens are hashed into TF-IDF vectors, and k-means splits these into more clusters than the expected
number of themes. K-means is biased towards common faults, so outliers are reclustered with their
distinguishing terms upweighted, which finds even rare faults. Clusters with similar centroids are
then merged, which determines the number of themes.

Incidents with the same bag of words are processed as one document, keyed by the ``wording`` hash.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions.text import words
from opslake.operators.joins import lookup_join, union_all
from opslake.operators.ordering import top_per_group
from opslake.runtime.scratch import materialize

log = logging.getLogger(__name__)

NO_THEME = 0
NUM_TOP_TERMS = 5

# Feature hashing keeps the centroid size independent of the vocabulary.
NUM_TERM_FEATURES = 1 << 13

# Upweight the title: it names the fault, while the description also covers impact and reporter.
TITLE_WEIGHT = 3

# Minimum cosine similarity between two centroids for their clusters to merge into one theme.
SAME_THEME_SIMILARITY = 0.6

# K-means has converged when no centroid moves further than this.
_TOLERANCE = 0.02


def incident_themes(
    incidents: DataFrame,
    max_clusters: int = 48,
    max_rounds: int = 3,
    max_passes: int = 50,
) -> DataFrame:
    """Return each incident's ``theme_id`` with that theme's top terms and incident count.

    Themes are numbered from 1, largest first. Theme 0 holds incidents that share no word with
    any other. Only the centroids are collected to the driver, at most ``max_clusters`` per round.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    weighted_tokens = F.concat(*[words("title")] * TITLE_WEIGHT, words("description"))
    bag_of_words = F.array_sort(
        F.filter(weighted_tokens, lambda word: ~word.isin(stop_words))
    )
    tokenized = incidents.select("incident_id", "title", bag_of_words.alias("words"))
    tokenized = materialize(tokenized.withColumn("wording", F.xxhash64("words")))
    docs = materialize(tokenized.groupBy("wording", "words").count())
    num_incidents = tokenized.count()
    terms = materialize(_weight_recurring_terms(docs, num_incidents))

    unassigned = docs.join(terms, "wording", "left_semi")
    corpus_doc_freqs = None if terms.isEmpty() else _document_frequencies(docs)
    assignments = [terms.select("wording", F.lit(0).alias("cluster")).limit(0)]
    centroids = []
    for round_num in range(1, max_rounds + 1):
        # Sort so that k-means initialization is deterministic for the same documents.
        unassigned = materialize(unassigned.sortWithinPartitions("wording"))
        if unassigned.isEmpty():
            break
        clustered, new_centroids = _cluster(
            _build_feature_vectors(unassigned, corpus_doc_freqs, num_incidents),
            max_clusters,
            max_passes,
        )
        clustered = materialize(
            clustered.withColumn("cluster", F.col("cluster") + len(centroids))
        )
        centroids += new_centroids
        accepted = materialize(_filter_cluster_outliers(terms, clustered))
        unassigned = unassigned.join(accepted, "wording", "left_anti")
        if round_num == max_rounds and not unassigned.isEmpty():
            log.warning(
                "Some incidents fit no theme well after %d searches", max_rounds
            )
            accepted = clustered
        assignments.append(accepted)
    return _assign_themes(tokenized, docs, terms, union_all(assignments), centroids)


def _weight_recurring_terms(docs: DataFrame, num_incidents: int) -> DataFrame:
    """Compute a TF-IDF ``weight`` per document and word, summed over the document's incidents.

    Words that occur in only one incident are dropped.
    """
    term_freqs = docs.select("wording", "count", F.explode("words").alias("word"))
    term_freqs = materialize(
        term_freqs.groupBy("wording", "count", "word").agg(F.count("*").alias("uses"))
    )
    doc_freqs = (
        term_freqs.groupBy("word")
        .agg(F.sum("count").alias("spread"))
        .filter("spread > 1")
    )
    weight = (
        F.col("count") * F.col("uses") * F.log((num_incidents + 1) / F.col("spread"))
    )
    return lookup_join(term_freqs, doc_freqs, ["word"], "inner").select(
        "wording", "word", weight.alias("weight")
    )


def _hash_terms(docs: DataFrame, *, binary: bool = False) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="tf", numFeatures=NUM_TERM_FEATURES, binary=binary
    )
    return hashing_tf.transform(docs)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the incidents that have a word in each hash bucket."""
    bucket_counts = Summarizer.sum(F.col("tf"), F.col("count").cast("double"))
    return (
        _hash_terms(docs, binary=True).agg(bucket_counts).first()[0].toArray().round()
    )


def _build_feature_vectors(
    docs: DataFrame, corpus_doc_freqs: np.ndarray, num_incidents: int
) -> DataFrame:
    """Build L2-normalized TF-IDF vectors, downweighting terms by their share outside ``docs``."""
    doc_freqs = np.maximum(corpus_doc_freqs, 1)
    weights = (
        np.log((num_incidents + 1) / doc_freqs)
        * np.sqrt(_document_frequencies(docs) / doc_freqs)
        * (doc_freqs > 1)
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="tf", outputCol="raw"
    )
    scaled = scaler.transform(_hash_terms(docs))
    return Normalizer(inputCol="raw", outputCol="features").transform(scaled)


def _cluster(
    points: DataFrame, max_clusters: int, max_passes: int
) -> tuple[DataFrame, list[np.ndarray]]:
    """Run k-means weighted by incident count; return the cluster assignments and centroids."""
    # Spark's k-means fails unless initialization samples k distinct points.
    distinct_points = points.select("features").distinct().limit(max_clusters).collect()
    if len(distinct_points) == 1:
        return points.select("wording", F.lit(0).alias("cluster")), [
            distinct_points[0][0].toArray()
        ]
    k_means = KMeans(
        k=len(distinct_points), initSteps=5, tol=_TOLERANCE, maxIter=max_passes, seed=1
    )
    model = k_means.setWeightCol("count").setPredictionCol("cluster").fit(points)
    if model.summary.numIter >= max_passes:
        log.warning("The clusters had not settled after %d passes", max_passes)
    return model.transform(points).select("wording", "cluster"), list(
        model.clusterCenters()
    )


def _get_top_terms(terms: DataFrame, group_col: str) -> DataFrame:
    weights = terms.groupBy(group_col, "word").agg(
        F.round(F.sum("weight"), 6).alias("total")
    )
    return top_per_group(weights, [group_col], [F.desc("total"), "word"], NUM_TOP_TERMS)


def _filter_cluster_outliers(terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep the documents that cover more than half the weight of their cluster's top terms."""
    cluster_terms = terms.join(assignments, "wording")
    share = F.col("total") / F.sum("total").over(Window.partitionBy("cluster"))
    top_terms = _get_top_terms(cluster_terms, "cluster").withColumn("share", share)
    matches = cluster_terms.join(F.broadcast(top_terms), ["cluster", "word"]).groupBy(
        "wording", "cluster"
    )
    return matches.agg(F.sum("share").alias("held")).filter("held > 0.5").drop("held")


def _merge_similar_clusters(
    centroids: list[np.ndarray], sizes: dict[int, int]
) -> list[list[int]]:
    """Greedily merge each cluster into the first similar theme; return the themes, largest first."""

    def cosine_similarity(left: int, right: int) -> float:
        norm_product = np.linalg.norm(centroids[left]) * np.linalg.norm(
            centroids[right]
        )
        return centroids[left] @ centroids[right] / norm_product

    themes: list[list[int]] = []
    for cluster in sorted(sizes, key=lambda cluster: (-sizes[cluster], cluster)):
        for theme in themes:
            if cosine_similarity(theme[0], cluster) >= SAME_THEME_SIMILARITY:
                theme.append(cluster)
                break
        else:
            themes.append([cluster])
    return sorted(themes, key=lambda theme: -sum(sizes[cluster] for cluster in theme))


def _assign_themes(
    tokenized: DataFrame,
    docs: DataFrame,
    terms: DataFrame,
    assignments: DataFrame,
    centroids: list[np.ndarray],
) -> DataFrame:
    """Map each document's ``cluster`` to its theme and join the result back to the incidents."""
    cluster_counts = (
        docs.join(assignments, "wording", "left").groupBy("cluster").agg(F.sum("count"))
    )
    sizes = dict(cluster_counts.collect())
    theme_sizes = [sizes.pop(None, 0)]
    theme_by_cluster = [NO_THEME] * (len(centroids) + 1)
    for theme_id, clusters in enumerate(
        _merge_similar_clusters(centroids, sizes), start=1
    ):
        theme_sizes.append(sum(sizes[cluster] for cluster in clusters))
        for cluster in clusters:
            theme_by_cluster[cluster] = theme_id
    doc_themes = assignments.select(
        "wording", F.get(F.lit(theme_by_cluster), "cluster").alias("theme_id")
    )

    ranked_words = F.array_sort(F.collect_list(F.struct("position", "word"))).word
    top_terms = _get_top_terms(terms.join(doc_themes, "wording"), "theme_id").groupBy(
        "theme_id"
    )
    top_terms = top_terms.agg(F.array_join(ranked_words, ", ").alias("theme_words"))
    result = lookup_join(tokenized, doc_themes, ["wording"]).join(
        F.broadcast(top_terms), "theme_id", "left"
    )
    theme_size = (
        F.get(F.lit(theme_sizes), "theme_id").cast("bigint").alias("theme_incidents")
    )
    result = result.fillna({"theme_id": NO_THEME, "theme_words": ""})
    return result.select("incident_id", "title", "theme_id", "theme_words", theme_size)
