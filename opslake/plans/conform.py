"""Clean and deduplicate a landing log of versions into a table with one row per id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.times import timestamp_literal
from opslake.operators.keyed import align_to_schema, latest_by_key
from opslake.schema import BATCH_AUTHOR, BATCH_AUTHORS, MIRROR, VERSION_ORDER, Entity


def clean(versions: DataFrame, entity: Entity) -> DataFrame:
    """Uppercase codes and trim names. Invalid values are kept so data quality rules can count them."""
    return versions.withColumns(
        {
            **{column: F.upper(column) for column in entity.codes},
            **{column: F.trim(column) for column in entity.trimmed},
        }
    )


def get_dated_versions(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the cleaned versions usable for history: those with a non-null id and ``updated_at``."""
    (key,) = entity.table.key
    return clean(
        log.filter(F.col(key).isNotNull() & F.col("updated_at").isNotNull()), entity
    )


def get_current_versions(log: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Return the latest version of each id, cleaned, including its version metadata columns.

    A null ``updated_at`` defaults to ``as_of``. All null ids are treated as a single key.
    """
    versions = align_to_schema(log, entity.published.types).withColumn(
        "updated_at", F.coalesce("updated_at", timestamp_literal(as_of))
    )
    return clean(latest_by_key(versions, entity.table.key, VERSION_ORDER), entity)


def conform(log: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Return :func:`get_current_versions` aligned to the entity's declared schema."""
    return align_to_schema(get_current_versions(log, entity, as_of), entity.table.types)


def ops_mirror(incidents: DataFrame, author: str = BATCH_AUTHOR) -> DataFrame:
    """Select the incident fields that operators may edit."""
    return incidents.withColumn("updated_by", F.lit(author)).select(*MIRROR.columns)


def is_edited(batch_authors: Sequence[str] = BATCH_AUTHORS) -> Column:
    """Return whether a mirror row's last writer is unknown or is not a batch job."""
    return F.col("updated_by").isNull() | ~F.col("updated_by").isin(list(batch_authors))
