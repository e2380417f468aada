"""Run NumPy and Arrow kernels on a DataFrame in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake.runtime import files
from opslake.runtime.scratch import materialize, new_scratch_path
from opslake.runtime.session import configured, estimate_size_bytes

# Approximate bytes of text per kernel call. A longer text is never split.
SLICE_BYTES = 2 << 20

DOCUMENT_KEY = ["doc_id", "version"]

# Shuffle files are not read again once a result is materialized, so clean them up immediately.
_WRITE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_shipped_to = WeakSet()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to the shared checkpoint folder and reading it back."""
    with configured(df.sparkSession, _WRITE_SPARK_CONF):
        return materialize(df)


def named(name: str) -> Column:
    """Return a quoted column reference, so ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def version_hash() -> Column:
    """Return a hash that, with ``doc_id``, identifies a text even if ids are null or duplicated."""
    return F.xxhash64("doc_id", "text").alias("version")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``version``, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select(
        "doc_id", version_hash(), F.struct(*map(named, docs.columns)).alias("row")
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel``, which yields lists of output columns, to each non-empty batch of ``df``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in kernel(batch) if batch.num_rows else ():
                yield pa.record_batch(list(columns), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def scan_texts(
    docs: DataFrame,
    kernel: Callable[..., Sequence],
    schema: StructType | str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel(texts, *extra_cols)`` to each slice, treating null texts as empty."""

    def apply_to_slices(batch: pa.RecordBatch) -> Iterator[Sequence]:
        sizes = pc.binary_length(batch.column(0)).to_numpy()
        for start, end in split_ranges_by_size(sizes, SLICE_BYTES):
            texts, *extra_arrays = batch.slice(start, end - start).columns
            yield kernel(texts.cast(pa.string()), *extra_arrays)

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    inputs = [text, *map(named, extra_cols)]
    projected = docs.select(
        *(column.alias(f"_{index}") for index, column in enumerate(inputs))
    )
    return map_batches(
        repartition_if_small(projected, estimate_size_bytes(docs)),
        apply_to_slices,
        schema,
    )


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.StringArray], Sequence],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus the output columns of ``kernel(texts)`` for each row.

    The kernel's columns take precedence on a name collision.
    """
    kernel_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep_cols if name.lower() not in kernel_schema.names]
    output_schema = StructType(
        [*docs.select(*map(named, keep_cols)).schema, *kernel_schema]
    )
    return scan_texts(
        docs,
        lambda texts, *passthrough: [*passthrough, *kernel(texts)],
        output_schema,
        keep_cols,
    )


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition ``df`` for parallelism if its files are too small to give each core a split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    megabytes = size_bytes >> 20
    return df.repartition(min(cores, megabytes)) if 1 < megabytes < 4 * cores else df


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split all items into index ranges, each under ``target_size`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _shipped_to:
        return
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = f"{new_scratch_path(spark, 'package')}.zip"
    files.write_bytes(spark, path, content.getvalue())
    files.remove_at_exit(spark, path)
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)
