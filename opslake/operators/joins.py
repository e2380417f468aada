"""Equi-joins that keep tasks balanced under key skew.

A join with a broadcastable side needs no skew handling. Otherwise, hot keys are detected first.
Their rows are joined without a shuffle, against a broadcast of just the few matching rows, and
only the remaining rows are shuffled (Xu et al., "Handling Data Skew in Parallel Joins in
Shared-Nothing Systems", SIGMOD 2008).

Adaptive query execution alone is not enough here. It cannot split the null-supplying side of an
outer join, nor any join that reuses the partitioning of an immediately preceding deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.operators.skew import hot_key_predicate
from opslake.runtime.session import fits_broadcast, get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, without skew handling."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def narrowed_for(
    batch: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Prefilter a large ``table`` to the keys in ``batch`` if those keys can be broadcast.

    Spark cannot broadcast the preserved side of an outer or anti join, so even a small batch would
    shuffle the entire table. A broadcast semi join filters the table during the scan.
    """
    key_df = batch.select(*keys)
    if fits_broadcast(table) or not fits_broadcast(key_df):
        return table
    return join_on(
        table, F.broadcast(key_df.distinct()), keys, "semi", match_nulls=match_nulls
    )


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to ``df`` (unique by key), true where the key exists in ``other``."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    joined = join_on(df, other_keys, keys, "left")
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` (unique by key) whose key does not exist in ``other``."""
    other_keys = narrowed_for(
        df, other.select(*keys), keys, match_nulls=match_nulls
    ).distinct()
    return join_on(df, other_keys, keys, "left_anti", match_nulls=match_nulls).select(
        *df.columns
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be arbitrarily skewed, to the ``lookup`` table.

    ``lookup`` must have one row per key, or a small fixed number, which bounds the broadcast size.
    If ``df`` is expensive to compute, pass its materialized source as ``drawn_from`` to detect hot
    keys there instead.
    """
    if fits_broadcast(lookup):
        return join_on(df, lookup, keys, how, match_nulls=match_nulls)
    key_source = df if drawn_from is None else drawn_from
    is_hot = None if fits_broadcast(key_source) else hot_key_predicate(key_source, keys)
    if is_hot is None:
        return join_on(df, lookup, keys, how, match_nulls=match_nulls)
    shuffled = join_on(
        df.filter(~is_hot), lookup.filter(~is_hot), keys, how, match_nulls=match_nulls
    )
    hot_lookup = F.broadcast(lookup.filter(is_hot))
    hot_joined = join_on(
        df.filter(is_hot), hot_lookup, keys, how, match_nulls=match_nulls
    )
    return shuffled.unionByName(hot_joined)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both be arbitrarily skewed.

    A hot key may have too many matches to broadcast, so its ``left`` rows are salted by content
    hash and its ``right`` rows are replicated for each salt. ``left`` should be materialized.
    """
    can_broadcast = fits_broadcast(right) or fits_broadcast(left)
    is_hot = None if can_broadcast else hot_key_predicate(left, keys)
    if is_hot is None:
        return join_on(left, right, keys)
    num_salts = (
        F.when(is_hot, get_shuffle_partitions(left.sparkSession))
        .otherwise(1)
        .cast("long")
    )
    salted = left.withColumn("_salt", F.pmod(F.xxhash64("*"), num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(salted, replicated, [*keys, "_salt"]).drop("_salt")


def left_join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Left join ``parents`` (unique by key) to ``children``, whose keys may be skewed.

    ``is_hot`` is the :func:`hot_parent_predicate` of ``children``, or of rows with the same keys.
    """
    if is_hot is None:
        return join_on(parents, children, keys, "left")
    shuffled = join_on(parents.filter(~is_hot), children.filter(~is_hot), keys, "left")
    # A hot key has children by definition, so an inner join drops no parents.
    hot_joined = join_on(
        children.filter(is_hot), F.broadcast(parents.filter(is_hot)), keys
    )
    return shuffled.unionByName(hot_joined)


def hot_parent_predicate(children: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with too many ``children`` for one task, or None if none do."""
    non_null = children.dropna(subset=list(keys))
    return None if fits_broadcast(non_null) else hot_key_predicate(non_null, keys)
