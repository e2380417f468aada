"""Checkpoint long-running steps to durable storage so a restarted application can skip them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.joins import union_all
from opslake.runtime import files

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def input_digest(tables: Iterable[DataFrame]) -> str:
    """Return a fingerprint that changes when a non-empty input file is added, rewritten or removed.

    ``tables`` must be read directly from files. Only file metadata is read, not data columns.
    """
    file_metadata = union_all(
        table.select(*_FILE_METADATA_COLUMNS) for table in tables
    ).distinct()
    return file_metadata.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0] or "empty"


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed attempt from ``checkpoint_dir``, or compute and save a new one.

    Each attempt writes to its own subdirectory. Incomplete attempts are neither read nor deleted.
    """
    if success_markers := files.glob(spark, f"{checkpoint_dir}/attempt-*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    attempt_dir = f"{checkpoint_dir}/attempt-{uuid.uuid4().hex}"
    compute().write.parquet(attempt_dir)
    return spark.read.parquet(attempt_dir)
