"""Data quality checks for constraints Parquet cannot enforce. None drops rows or fails a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.operators.joins import union_all


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning zero instead of null when there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(F.col(numerator) * 100.0, F.col(denominator))


def count_outcomes(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per named condition in one scan. Null is a failure."""
    outcomes = [
        F.struct(
            F.lit(name).alias(label_col),
            F.count_if(condition).alias("passed"),
            (F.count("*") - F.count_if(condition)).alias("failed"),
        )
        for name, condition in conditions.items()
    ]
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``passed`` (no nulls) per ``column_name``."""
    not_null_checks = {column: F.col(column).isNotNull() for column in columns}
    return count_outcomes(df, not_null_checks, "column_name").select(
        "column_name",
        (F.col("passed") + F.col("failed")).alias("row_count"),
        F.col("failed").alias("null_count"),
        (F.col("failed") == 0).alias("passed"),
    )


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the row, distinct key and duplicated key counts."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts.agg(
        total("_rows").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("duplicated_keys"),
    ).withColumn("passed", F.col("duplicated_keys") == 0)


def check_foreign_key(
    child: DataFrame, fk_col: str, parent: DataFrame, pk_col: str
) -> DataFrame:
    """Return each non-null ``value`` of ``fk_col`` with its ``child_rows`` and an ``orphan`` flag.

    Child rows are aggregated before the join, so a hot key cannot skew it.
    """
    counts = child.groupBy(F.col(fk_col).alias("value")).agg(
        F.count("*").alias("child_rows")
    )
    known = (
        parent.select(F.col(pk_col).alias("value"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = counts.filter(F.col("value").isNotNull()).join(known, "value", "left")
    return joined.select(
        "value", "child_rows", F.col("_known").isNull().alias("orphan")
    )


def count_orphans(fk_values: DataFrame) -> DataFrame:
    """Aggregate :func:`check_foreign_key` output into ``checked`` and ``orphans`` row totals."""
    orphans = F.when(F.col("orphan"), F.col("child_rows"))
    return fk_values.agg(
        total("child_rows").alias("checked"), total(orphans).alias("orphans")
    )


def compare_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with ``source_rows``, ``target_rows`` and the absolute difference ``gap``."""
    is_source = F.col("is_source")
    combined = union_all(
        df.select(F.lit(source_flag).alias("is_source"))
        for df, source_flag in ((source, True), (target, False))
    )
    counts = combined.agg(
        F.count_if(is_source).alias("source_rows"),
        F.count_if(~is_source).alias("target_rows"),
    )
    return counts.withColumn("gap", F.abs(F.col("source_rows") - F.col("target_rows")))
