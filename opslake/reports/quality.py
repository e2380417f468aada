"""Data quality checks that count and list violations without dropping any rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF, REFRESH_INTERVAL
from opslake.model import Model
from opslake.plans import audit, overlay, quality
from opslake.schema import (
    ENTITIES,
    EXPORT_FILES,
    MODEL_TABLES,
    STATE_TABLES,
    STATUS_EDITS,
)
from opslake.sources import exports
from opslake.sources.lake import Lake


def expectations_report(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count current rows that pass and fail each of the nine quality rules, without a refresh."""
    return quality.expectations_report(Model.open(spark, source, as_of))


def rule_violations(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return current rows that fail a quality rule, with the invalid value to fix upstream."""
    return quality.rule_violations(Model.open(spark, source, as_of))


def required_column_check(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count nulls in each column that the model declares as required."""
    return quality.check_required_columns(Model.open(spark, source, as_of))


def key_uniqueness_check(spark: SparkSession, source: str) -> DataFrame:
    """Check the declared key of each landing log and state table for duplicates, as stored."""
    lake = Lake.open(spark, source)
    specs = [*(entity.log for entity in ENTITIES), *STATE_TABLES]
    return quality.key_uniqueness({spec: lake.read(spec) for spec in specs})


def orphan_rate_check(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    max_pct: float = quality.MAX_ORPHAN_PCT,
) -> DataFrame:
    """Check the percentage of orphaned child rows for each of the model's five foreign keys."""
    return quality.check_orphan_rates(Model.open(spark, source, as_of), max_pct)


def orphan_keys(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the missing parent keys and the number of child rows that reference each."""
    return quality.orphan_keys(Model.open(spark, source, as_of))


def table_health(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    min_rows: int = quality.MIN_HEALTHY_ROWS,
) -> DataFrame:
    """Return row counts and latest timestamps for the model's eight tables as a health check."""
    model = Model.open(spark, source, as_of)
    return quality.table_health(
        {spec: model.table(spec) for spec in MODEL_TABLES}, min_rows
    )


def export_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare the fields and types observed in the JSON exports with the declared schema."""
    return exports.detect_schema_drift(Lake.open(spark, source).read(EXPORT_FILES))


def writeback_roundtrip(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    allowance: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Classify each operator edit as written back to the lake, superseded, pending or overdue."""
    model = Model.open(spark, source, as_of)
    return quality.writeback_roundtrip(
        model.table(STATUS_EDITS), model.writeback, as_of, allowance
    )


def stale_overlay_report(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return incidents where a stale edit overrides a newer status from the feed."""
    return overlay.find_stale_overlays(Model.open(spark, source, as_of))


def assignment_audit_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count confirmed assignments with an audit trail entry, per author."""
    model = Model.open(spark, source)
    return audit.assignment_coverage(model.bridge, model.audit)
