"""Detect hot keys that would overload a task, so that their rows can be processed separately.

Detection affects only the execution strategy. Every row is processed whether or not its key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.runtime.scratch import materialize
from opslake.runtime.session import estimate_size_bytes, get_shuffle_partitions

# A key with more rows than this overloads a task, regardless of its share of the table.
MAX_ROWS_PER_KEY = 4_000_000

# Up to this many hot keys are inlined in the plan as literals. Larger sets are materialized.
MAX_LISTED_KEYS = 2000

# Target sample size for estimating key frequencies. The sample grows when the table has so many
# partitions or rows that a hot key would be sampled fewer than _MIN_SAMPLES_PER_HOT_KEY times.
SAMPLE_BYTES = 2 << 20
_SAMPLE_BYTES_PER_PARTITION = 2 << 10
_MIN_SAMPLES_PER_HOT_KEY = 100


def sample_rows(df: DataFrame) -> DataFrame:
    """Return a random sample of ``df`` for frequency estimation. Results must not depend on it."""
    fraction = _sample_fraction(df)
    return df.sample(fraction, seed=1) if fraction < 1 else df


def hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a never-null predicate that matches the hot keys, or None if there are none.

    A key is hot if it exceeds half a shuffle partition's rows or ``MAX_ROWS_PER_KEY``. That allows
    at most two per partition or one per that many rows, which bounds downstream broadcasts.
    This triggers a job over the key columns, so pass materialized data, not an expensive plan.
    """
    key_df, types = df.select(*keys), dict(df.dtypes)
    num_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    groups = sample_rows(key_df).groupingSets([list(keys), []], *keys)
    counts = groups.agg(
        F.count("*").alias("rows"), (F.grouping_id() > 0).alias("is_total")
    )
    ranked = counts.orderBy(F.desc("rows"), F.desc("is_total"))
    max_inlined = min(num_buckets, MAX_LISTED_KEYS)
    total, *top_counts = ranked.limit(max_inlined + 2).collect() or [None]
    if not top_counts:
        return None
    cutoff = min(total.rows / num_buckets, MAX_ROWS_PER_KEY * _sample_fraction(key_df))
    hot_keys = [row[: len(keys)] for row in top_counts if row.rows > cutoff]
    if len(hot_keys) <= max_inlined:
        return _null_safe_isin(keys, hot_keys, types) if hot_keys else None
    key_hash = F.xxhash64(*(F.col(key).cast(types[key]) for key in keys))
    hot_df = materialize(
        counts.filter((F.col("rows") > cutoff) & ~F.col("is_total")).select(*keys)
    )
    return key_hash.isin(hot_df.select(key_hash))


def _sample_fraction(df: DataFrame) -> float:
    target_bytes = max(
        SAMPLE_BYTES,
        _SAMPLE_BYTES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    return min(
        max(
            target_bytes / max(estimate_size_bytes(df), 1),
            _MIN_SAMPLES_PER_HOT_KEY / MAX_ROWS_PER_KEY,
        ),
        1.0,
    )


def _null_safe_isin(
    keys: Sequence[str], values: list[tuple], types: dict[str, str]
) -> Column:
    if len(keys) > 1:
        literals = [
            F.struct(
                *(
                    F.lit(part).cast(types[key]).alias(key)
                    for key, part in zip(keys, value)
                )
            )
            for value in values
        ]
        return F.struct(*keys).isin(literals)
    # Filter on the column directly so that predicate pushdown can skip Parquet pages.
    key = F.col(keys[0])
    in_list = key.isNotNull() & key.isin(
        [F.lit(value) for (value,) in values if value is not None]
    )
    return in_list | key.isNull() if (None,) in values else in_list
