"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

They are written as Parquet. Unlike cached blocks they outlive any executor, and the steps after
them get column pruning and true sizes to plan with.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from opslake.runtime import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="opslake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/opslake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. Files are kept until application exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    materialized_df = _write_and_read(spark, rows, path)
    files.remove_at_exit(spark, path)
    return materialized_df


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read back with ``spark`` and delete the files on context exit."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield _write_and_read(spark, rows, path)
    finally:
        files.remove(spark, path)


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each state and keeping only the last."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    state = _write_and_read(spark, rows, path)
    while not is_done(state):
        previous_path = path
        path = new_scratch_path(spark, "scratch")
        state = _write_and_read(spark, step(state), path)
        files.remove(spark, previous_path)
    files.remove_at_exit(spark, path)
    return state


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
