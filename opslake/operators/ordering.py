"""Rankings and running aggregates that avoid sorting a whole table or group in one task.

A window function processes each group in a single task. For top-N queries, Spark limits every
group before the shuffle. When all rows are needed, the table is range-partitioned into slices,
each slice is processed independently, and the results are combined using small per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opslake.operators.joins import join_on, union_all
from opslake.operators.skew import hot_key_predicate
from opslake.runtime.scratch import materialize

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, every task applies the limit
    before the shuffle, so a hot group costs no more than any other.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def slice_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df`` into similar-sized slices on ``order_by``, which must not have ties.

    ``_slice`` increases across slices, and ``_row`` is consecutive within a slice. Range boundaries
    are sampled, so the result is materialized to keep them stable for downstream steps.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def number_rows(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a gapless 1-based ``position``, either globally or ``within`` each group."""
    sliced = slice_by_range(df, [*within, *order_by])
    keys = [*within, "_slice"]
    stats = sliced.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    rows_before = F.coalesce(
        F.sum("_rows").over(_preceding_slices_window(within)), F.lit(0)
    )
    offsets = stats.select(*keys, (rows_before + 1 - F.col("_first")).alias("_shift"))
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return join_on(sliced, offsets, keys, match_nulls=True).select(
        position, *df.columns
    )


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, is_hot: Column | None
) -> DataFrame:
    """Like :func:`number_rows`, for many small groups. Only hot groups are range-partitioned."""
    position = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    cold = (df if is_hot is None else df.filter(~is_hot)).select(
        position.alias("position"), "*"
    )
    return (
        cold
        if is_hot is None
        else cold.unionByName(number_rows(df.filter(is_hot), order_by, keys))
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order_by: Sequence[str],
    output_col: str,
    *,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its key's latest version at or before ``time_col``.

    The version is added as the struct ``output_col``. ``order_by`` ranks the versions and must
    start with their timestamp. Both sides are unioned and scanned in time order, so an event never
    matches more than one version. If given, ``drawn_from`` is the materialized source of
    ``events`` and is used in their place to detect hot keys.
    """
    attributes = [
        column
        for column in versions.columns
        if column != key and column not in order_by
    ]
    version = F.struct(*order_by, *attributes).alias(output_col)
    left = events.select(
        key, F.col(time_col).alias("_at"), F.struct("*").alias("_event")
    )
    right = versions.distinct().select(key, F.col(order_by[0]).alias("_at"), version)
    keys = versions.select(key).union(
        (events if drawn_from is None else drawn_from).select(key)
    )
    # The hash is a tiebreaker, so rows with the same timestamp can be split across slices.
    sort_keys = ["_at", F.col("_event").isNotNull(), F.xxhash64("_event", output_col)]
    filled = running_max(
        union_all([left, right]), [key], sort_keys, output_col, drawn_from=keys
    )
    return filled.filter(F.col("_event").isNotNull()).select("_event.*", output_col)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    column: str,
    *,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Replace ``column`` with its running maximum per group, including the current row.

    Only hot groups are range-partitioned. They are detected in ``drawn_from``, if given.
    """

    def cummax(*partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    is_hot = hot_key_predicate(df if drawn_from is None else drawn_from, keys)
    if is_hot is None:
        return df.withColumn(column, cummax(*keys))

    sliced = slice_by_range(df.filter(is_hot), [*keys, *order_by])
    slice_keys = [*keys, "_slice"]
    preceding_max = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(column).alias("_greatest"))
        .select(
            *slice_keys,
            F.max("_greatest").over(_preceding_slices_window(keys)).alias("_carried"),
        )
    )
    # There is one preceding maximum per slice and hot key, which bounds the broadcast size.
    joined = join_on(sliced, F.broadcast(preceding_max), slice_keys, match_nulls=True)
    hot = joined.withColumn(column, F.greatest("_carried", cummax(*slice_keys))).select(
        *df.columns
    )
    return df.filter(~is_hot).withColumn(column, cummax(*keys)).unionByName(hot)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
