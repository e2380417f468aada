"""Diff two table snapshots and prepare the changes to apply to a replica."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row-level changes from ``old`` to ``new``. Keys must be unique and non-null.

    ``change_type`` is 'insert' or 'delete', or 'update_before' and 'update_after' for the pre- and
    post-image of an updated row. Comparison is null-safe, and null differs from an empty string.
    """
    value_columns = [column for column in new.columns if column not in keys]
    before, after = F.col("_before"), F.col("_after")

    def to_change(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), row.alias("_values"))

    changes = (
        F.when(before.isNull(), F.array(to_change("insert", after)))
        .when(after.isNull(), F.array(to_change("delete", before)))
        .otherwise(
            F.array(
                to_change("update_before", before), to_change("update_after", after)
            )
        )
    )
    return (
        old.select(*keys, F.struct(*value_columns).alias("_before"))
        .join(
            new.select(*keys, F.struct(*value_columns).alias("_after")),
            list(keys),
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(*keys, F.inline(changes))
        .select("change_type", *keys, "_values.*")
    )


def split_change_feed(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`build_change_feed` into upserts and deletes."""
    change_type = F.col("change_type")
    upserts = changes.filter(change_type.isin("insert", "update_after"))
    return upserts.drop("change_type"), changes.filter(change_type == "delete").drop(
        "change_type"
    )


def diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff keyless tables: return each distinct row whose count changed, with ``copies_change``."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(
        old.withColumn("_sign", F.lit(-1))
    )
    deltas = signed.groupBy(*new.columns).agg(F.sum("_sign").alias("copies_change"))
    return deltas.filter(F.col("copies_change") != 0)
