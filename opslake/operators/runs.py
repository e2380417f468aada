"""Collapse consecutive equal values into runs (gaps and islands), for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opslake.operators.joins import join_on, union_all
from opslake.operators.ordering import slice_by_range
from opslake.operators.skew import hot_key_predicate
from opslake.runtime.scratch import materialize


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Return one row per maximal run of equal ``column`` values (null-safe) in each group.

    ``run`` numbers a group's runs from 1 and ``length`` counts a run's distinct rows. ``starts``
    is the first ``order_by`` column of the run's first row, and ``ends`` is the next run's start.
    """
    order_by = [*order_by, column]
    df = df.select(*keys, *order_by)
    is_hot = hot_key_predicate(df, keys)
    cold = df if is_hot is None else df.filter(~is_hot)
    rank = (
        F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    dfs = [
        _collapse_runs_within_partitions(
            cold.withColumn("_row", rank), keys, order_by, column
        )
    ]
    if is_hot is not None:
        dfs += _collapse_runs_across_slices(
            df.filter(is_hot).distinct(), keys, order_by, column
        )
    return union_all(
        runs.select(*keys, "run", column, "starts", "ends", "length") for runs in dfs
    )


def _differs_from_previous(column: str, window: WindowSpec) -> Column:
    is_first = F.lag("_row").over(window).isNull()
    return is_first | ~F.col(column).eqNullSafe(F.lag(column).over(window))


def _collapse_runs_within_partitions(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Collapse runs per window partition. ``_row`` must number its distinct rows consecutively."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_columns = {
        "_begins": _differs_from_previous(column, window),
        "_beyond": F.max("_row").over(unbounded_window) + 1,
    }
    next_start_row = F.lead("_row").over(window)
    run_columns = {
        "run": F.row_number().over(window).cast("bigint"),
        "starts": F.col(order_by[0]),
        "ends": F.lead(order_by[0]).over(window),
        "length": F.coalesce(next_start_row, "_beyond") - F.col("_row"),
        "_last": next_start_row.isNull(),
    }
    return df.withColumns(boundary_columns).filter("_begins").withColumns(run_columns)


def _collapse_runs_across_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> list[DataFrame]:
    """Return the runs of hot groups: those interior to a slice, and those merged at its boundaries.

    Only a slice's first and last run can continue in another slice. That is at most two rows per
    slice and hot key, which bounds the size of both the window over them and their broadcast.
    """
    slice_keys = [*keys, "_slice"]
    runs = _collapse_runs_within_partitions(
        slice_by_range(df, [*keys, *order_by]), slice_keys, order_by, column
    )
    runs = runs.withColumnRenamed("run", "_piece")
    local_run = F.col("_piece")
    is_boundary = (local_run == 1) | F.col("_last")

    window = Window.partitionBy(*keys).orderBy("_row")
    new_run_flag = _differs_from_previous(column, window).cast("bigint")
    deltas = runs.filter(is_boundary).withColumn(
        "_new_runs", F.when(local_run == 1, new_run_flag).otherwise(local_run - 1)
    )
    ends = F.when(F.col("_last"), F.lead("starts").over(window)).otherwise(
        F.col("ends")
    )
    boundary_runs = materialize(
        deltas.withColumns({"run": F.sum("_new_runs").over(window), "ends": ends})
    )
    merged = boundary_runs.groupBy(*keys, "run", column).agg(
        F.min_by("starts", "_row").alias("starts"),
        F.max_by("ends", "_row").alias("ends"),
        F.sum("length").alias("length"),
    )

    offsets = boundary_runs.filter(local_run == 1).select(
        *slice_keys, (F.col("run") - 1).alias("_shift")
    )
    interior = join_on(
        runs.filter(~is_boundary), F.broadcast(offsets), slice_keys, match_nulls=True
    )
    return [interior.withColumn("run", local_run + F.col("_shift")), merged]
