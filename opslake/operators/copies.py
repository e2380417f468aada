"""Skew-tolerant deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows.

    In batch mode, Spark drops most duplicates before the shuffle. In streaming mode, it shuffles
    them all to the task that holds their state and has no built-in map-side deduplication, so each
    Arrow batch is deduplicated here first.
    """

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return (
        rows.mapInArrow(deduplicate, rows.schema) if rows.isStreaming else rows
    ).distinct()
