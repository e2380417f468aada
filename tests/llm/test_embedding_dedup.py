"""Tests that lattice LSH finds similar embedding pairs with high recall and no false positives."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from opslake.llm import queries, statements
from opslake.llm.embedding_dedup import group_similar_vectors
from opslake.llm.lattice import ROOTS, nearest_points
from tests.llm.support import assert_matches
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, seed: int
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * np.vecdot(unit_vectors, orthogonal)[:, None]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(vectors: np.ndarray, labels: int = 1) -> pa.Table:
    ids = np.arange(len(vectors))
    embeddings = pa.array(list(vectors.astype(np.float32)))
    return pa.table(
        {"vec_id": ids, "embedding": embeddings, "label": ids % labels, "node": -ids}
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


def test_high_recall_above_threshold_and_no_matches_below(spark):
    originals = np.random.default_rng(1).normal(size=(1000, 64))
    cosines = np.repeat([0.9301, 0.9299], 500)[:, None]
    vectors = np.vstack([originals, rotate_to_cosine(originals, cosines, 2)])
    rows = (
        group_similar_vectors(spark.createDataFrame(table(vectors)))
        .orderBy("vec_id")
        .collect()
    )
    above, below = rows[1000:1500], rows[1500:]
    assert sum(row[1:] == (1, row.vec_id - 1000) for row in above) >= 0.97 * len(above)
    assert all(row[1:] == (0, row.vec_id) for row in below)


def test_edges_in_tight_and_loose_clusters_are_counted_once(cluster, tmp_path):
    centres = np.random.default_rng(1).normal(size=(40, 64))
    groups = [
        centres,
        np.tile(centres[0], (100, 1)),
        rotate_to_cosine(np.tile(centres[0], (200, 1)), 0.999, 2),
        rotate_to_cosine(np.tile(centres[0], (30, 1)), 0.981, 3),
        rotate_to_cosine(np.tile(centres[1], (60, 1)), 0.98, 4),
    ]
    vectors = np.random.default_rng(5).permutation(np.vstack(groups))
    pq.write_table(table(vectors, labels=2), tmp_path / "embeddings.parquet")
    embeddings_df = queries.read_table(cluster, str(tmp_path), "embeddings")
    result = group_similar_vectors(embeddings_df, tile_side=16)
    result = result.withColumn("kept", result.vec_id == result.component_id)
    assert_matches(result, statements.SIMILAR_EMBEDDINGS_SQL, tmp_path)


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(None, [1.0, 2.0], 1), (23, [1.0, 2.0, 0.0], 1)]
    similar_rows = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    assert to_multiset(
        group_similar_vectors(spark.createDataFrame(rows + similar_rows, SCHEMA))
    ) == to_multiset(
        [(vec_id, 0, vec_id) for vec_id, *_ in rows]
        + [(vec_id, 3, 30) for vec_id, *_ in similar_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample):
    result = queries.similar_embeddings(spark, str(sample))
    assert_matches(result, statements.SIMILAR_EMBEDDINGS_SQL, sample)
