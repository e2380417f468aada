"""Set-based equivalents of row-level inserts, updates, upserts and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.joins import join_on, lookup_join, narrowed_for, anti_join
from opslake.operators.ordering import top_per_group


def align_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the ``schema`` columns in order. Missing or uncastable values become null."""
    source_types = dict(df.dtypes)

    def build_cast_expr(column: str, dtype: str) -> str:
        if source_types.get(column) == dtype:
            return f"`{column}`"
        value = f"`{column}`" if column in source_types else "NULL"
        return f"try_cast({value} AS {dtype}) AS `{column}`"

    return df.selectExpr(
        *(build_cast_expr(column, dtype) for column, dtype in schema.items())
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls lowest). Null counts as one key."""
    return top_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "position"
    )


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by`` (nulls lowest). Null counts as one key."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def merge_snapshot(
    snapshot: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into ``snapshot``, keeping its schema and the latest row per key."""
    aligned = align_to_schema(updates, dict(snapshot.dtypes))
    return latest_by_key(snapshot.unionByName(aligned), keys, order_by)


def drop_stale(
    updates: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop updates older than the matching ``target`` row. Both sides must be unique by key.

    Updates that were already applied are kept, so a retried batch selects the same rows.
    """
    versions = target.select(*keys, F.struct(*order_by).alias("_stored"))
    versions = narrowed_for(updates, versions, keys, match_nulls=True)
    joined = join_on(updates, versions, keys, "left", match_nulls=True)
    is_fresh = F.col("_stored").isNull() | (F.struct(*order_by) >= F.col("_stored"))
    return joined.filter(is_fresh).drop("_stored")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    removed: DataFrame | None = None,
) -> DataFrame:
    """Drop all ``target`` rows with a key in ``updates`` or ``removed``, then add ``updates``."""
    affected_keys = updates.select(*keys)
    if removed is not None:
        affected_keys = affected_keys.unionByName(removed.select(*keys))
    unchanged = lookup_join(
        target, affected_keys.distinct(), keys, "left_anti", match_nulls=True
    )
    return unchanged.unionByName(updates)


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the ``source`` rows (unique by key) whose key is not in ``target``. Idempotent."""
    return target.unionByName(anti_join(source, target, keys, match_nulls=True))


def get_updated_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows matching ``updates`` (unique by key), with the updates applied."""
    preserved = [
        name for name in target.columns if name in keys or name not in updates.columns
    ]
    return join_on(target.select(*preserved), updates, keys).select(*target.columns)
