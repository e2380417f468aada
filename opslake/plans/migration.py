"""Reconcile another platform's export of an entity against the data lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.plans.conform import conform
from opslake.schema import Entity


def reconcile(
    exported: DataFrame, log: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Compare the latest version of each id in either source; report the outcome and differing columns.

    ``updated_at`` is not compared. Comparisons are null-safe, and null differs from an empty string.
    """
    (key,) = entity.table.key
    compare_cols = sorted(set(entity.table.columns) - {key, "updated_at"})

    def build_snapshot(versions: DataFrame, struct_name: str) -> DataFrame:
        current = conform(versions.filter(F.col(key).isNotNull()), entity, as_of)
        return current.select(key, F.struct(*compare_cols).alias(struct_name))

    export_row = F.col("theirs")
    lake_row = F.col("ours")
    differing_cols = (
        F.when(~export_row[name].eqNullSafe(lake_row[name]), name)
        for name in compare_cols
    )
    outcome = (
        F.when(lake_row.isNull(), "only_export")
        .when(export_row.isNull(), "only_lake")
        .when(export_row == lake_row, "equal")
        .otherwise("different")
    )
    return (
        build_snapshot(exported, "theirs")
        .join(build_snapshot(log, "ours"), key, "full")
        .select(
            F.lit(entity.feed).alias("entity"),
            F.col(key).alias("row_id"),
            outcome.alias("outcome"),
            F.when(export_row != lake_row, F.concat_ws(",", *differing_cols)).alias(
                "differing_columns"
            ),
        )
    )
