"""Data quality reports on the model's tables: rules, key constraints and writeback delivery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.clock import REFRESH_INTERVAL
from opslake.functions.codes import passes_rule
from opslake.functions.times import timestamp_literal, whole_seconds
from opslake.model import Model
from opslake.operators import checks
from opslake.operators.joins import lookup_join, union_all
from opslake.plans.edits import EDIT_ORDER, filter_valid_edits
from opslake.schema import (
    BRIDGE,
    ENTITIES,
    FOREIGN_KEYS,
    ORDER_ACCOUNT,
    Entity,
    ForeignKey,
    Rule,
    TableSpec,
)

# Tolerances for migration sign-off, in percent.
MAX_ROW_COUNT_GAP_PCT = 0.1
MAX_ORPHAN_PCT = 0.01

MIN_HEALTHY_ROWS = 5


def expectations_report(model: Model) -> DataFrame:
    """Count the current rows that pass and fail each quality rule."""

    def count_rule_outcomes(df: DataFrame, entity: Entity) -> DataFrame:
        rules = {rule.name: passes_rule(rule) for rule in entity.rules}
        return checks.count_outcomes(df, rules, "rule_name")

    return _run_check_per_entity(model, count_rule_outcomes)


def rule_violations(model: Model) -> DataFrame:
    """Return one row per current record and failed rule, with its ID and the invalid value."""

    def build_violation(rule: Rule) -> Column:
        violation = F.struct(
            F.lit(rule.name).alias("rule_name"), F.col(rule.column).alias("value")
        )
        return F.when(~passes_rule(rule), violation)

    def find_violations(df: DataFrame, entity: Entity) -> DataFrame:
        violations = F.array_compact(F.array(*map(build_violation, entity.rules)))
        return df.select(F.col(*entity.table.key).alias("row_id"), F.inline(violations))

    return _run_check_per_entity(model, find_violations)


def check_required_columns(model: Model) -> DataFrame:
    """Count the nulls in each column that the model declares as required."""
    return _run_check_per_entity(
        model, lambda df, entity: checks.count_nulls(df, entity.required)
    )


def key_uniqueness(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count the duplicates in each table's declared key."""
    return union_all(
        _add_label_columns(
            checks.check_key_uniqueness(df, spec.key), table_name=spec.name
        )
        for spec, df in tables.items()
    )


def check_orphan_rates(model: Model, max_pct: float = MAX_ORPHAN_PCT) -> DataFrame:
    """Check each foreign key's percentage of orphaned child rows against ``max_pct``."""
    counts = union_all(
        _add_foreign_key_labels(
            fk, checks.count_orphans(_get_foreign_key_values(model, fk))
        )
        for fk in FOREIGN_KEYS
    )
    rates = counts.withColumn("orphan_pct", checks.percent("orphans", "checked"))
    return rates.withColumn(
        "passed", F.coalesce(F.col("orphan_pct") <= max_pct, F.lit(True))
    )


def orphan_keys(model: Model) -> DataFrame:
    """Return the orphaned values of each foreign key, with the child row count per value."""
    return union_all(
        _add_foreign_key_labels(
            fk, _get_foreign_key_values(model, fk).filter("orphan").drop("orphan")
        )
        for fk in FOREIGN_KEYS
    )


def table_health(
    tables: Mapping[TableSpec, DataFrame], min_rows: int = MIN_HEALTHY_ROWS
) -> DataFrame:
    """Report each table's row count, latest timestamp and whether it has at least ``min_rows``."""
    return union_all(
        df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(spec.clock).alias("newest_at"),
            (F.count("*") >= min_rows).alias("healthy"),
        )
        for spec, df in tables.items()
    )


def writeback_roundtrip(
    edits: DataFrame,
    writeback: DataFrame,
    as_of: datetime,
    allowance: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Classify each edit as 'arrived' in the lake, 'superseded', 'pending' or 'overdue'."""
    edits = filter_valid_edits(edits).drop("technician_id", "edited_by")
    stored = writeback.select(
        "incident_id", F.struct("status", "ops_notes", "updated_at").alias("stored")
    )
    latest_edits = edits.groupBy("incident_id").agg(
        F.max(F.struct(*EDIT_ORDER)).alias("last")
    )
    per_incident = latest_edits.join(stored, "incident_id", "left")

    edited_at = F.col("edited_at")
    stored_at = F.col("stored.updated_at")
    has_arrived = (
        (F.col("stored.status") == F.upper("status"))
        & F.col("stored.ops_notes").eqNullSafe(F.col("ops_notes"))
        & (stored_at >= edited_at)
    )
    outcome = (
        F.when(has_arrived, "arrived")
        .when(
            (stored_at > edited_at) | (F.col("last.edit_id") != F.col("edit_id")),
            "superseded",
        )
        .when(edited_at >= timestamp_literal(as_of - allowance), "pending")
        .otherwise("overdue")
    )
    return lookup_join(
        edits.distinct(), per_incident, ["incident_id"], drawn_from=edits
    ).select(
        "edit_id",
        "incident_id",
        outcome.alias("outcome"),
        F.when(has_arrived, whole_seconds(edited_at, stored_at)).alias("lag_seconds"),
    )


def build_cutover_report(
    model: Model, edits: DataFrame, allowance: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Run the four migration sign-off checks and report the checked and failed counts of each."""
    parity = checks.compare_row_counts(model.incidents, model.mirror)
    uniqueness = checks.check_key_uniqueness(model.bridge, BRIDGE.key)
    orphans = checks.count_orphans(_get_foreign_key_values(model, ORDER_ACCOUNT))
    missing_edits = _count_incidents_missing_edits(
        edits, model.writeback, model.as_of - allowance
    )
    return union_all(
        [
            _evaluate_cutover_check(
                "row_count_parity", parity["source_rows", "gap"], MAX_ROW_COUNT_GAP_PCT
            ),
            _evaluate_cutover_check(
                "pk_uniqueness", uniqueness["distinct_keys", "duplicated_keys"]
            ),
            _evaluate_cutover_check("fk_orphan_rate", orphans, MAX_ORPHAN_PCT),
            _evaluate_cutover_check("writeback_roundtrip", missing_edits),
        ]
    )


def _run_check_per_entity(
    model: Model, check: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    return union_all(
        _add_label_columns(
            check(model.table(entity.table), entity), table_name=entity.table.name
        )
        for entity in ENTITIES
    )


def _count_incidents_missing_edits(
    edits: DataFrame, writeback: DataFrame, cutoff: datetime
) -> DataFrame:
    latest_edits = (
        filter_valid_edits(edits)
        .groupBy("incident_id")
        .agg(F.max("edited_at").alias("edited_at"))
    )
    is_lagging = F.col("updated_at").isNull() | (
        F.col("updated_at") < F.col("edited_at")
    )
    return latest_edits.join(writeback, "incident_id", "left").agg(
        F.count("*"),
        F.count_if((F.col("edited_at") < timestamp_literal(cutoff)) & is_lagging),
    )


def _evaluate_cutover_check(
    name: str, counts: DataFrame, tolerance_pct: float = 0.0
) -> DataFrame:
    rates = counts.toDF("checked", "bad").withColumn(
        "bad_pct", checks.percent("bad", "checked")
    )
    passed = F.coalesce(F.col("bad_pct") <= tolerance_pct, F.col("bad") == 0)
    return _add_label_columns(rates.withColumn("passed", passed), check_name=name)


def _get_foreign_key_values(model: Model, fk: ForeignKey) -> DataFrame:
    child = model.table(fk.child)
    parent = model.stored(fk.parent)
    return checks.check_foreign_key(child, fk.column, parent, *fk.parent.key)


def _add_foreign_key_labels(fk: ForeignKey, df: DataFrame) -> DataFrame:
    return _add_label_columns(df, child_table=fk.child.name, child_column=fk.column)


def _add_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")
