"""Event timelines and point-in-time analysis for incidents, assignments and orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.times import fractional_hours, timestamp_literal, whole_seconds
from opslake.operators.joins import union_all
from opslake.operators.ordering import as_of_join, number_rows_per_group
from opslake.operators.skew import hot_key_predicate
from opslake.plans.conform import get_dated_versions
from opslake.runtime.scratch import materialize
from opslake.schema import INCIDENTS, ORDERS, TECHNICIANS, VERSION_ORDER, Entity

# Timeline event sources, in tie-break order for events with the same timestamp.
EVENT_SOURCES = ("feed", "edit", "assignment", "audit")

_EVENT_COLUMNS = (
    "incident_id",
    "event_at",
    "action",
    "actor",
    "number",
    "name",
    "file_id",
)


def incident_timeline(
    log: DataFrame,
    edits: DataFrame,
    bridge: DataFrame,
    audit: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each incident's distinct events, as stored, numbered chronologically from 1.

    ``record_ref`` holds the source record's numeric or string identifier. A version with a null
    timestamp defaults to ``as_of``.
    """
    null = F.lit(None)
    updated_at = F.coalesce("updated_at", timestamp_literal(as_of))
    audit_incident_id = F.regexp_extract("query_text", "incident_id=([^,]*)", 1)
    assignment_columns = (
        "incident_id",
        "assigned_at",
        "assignment_status",
        "assigned_by",
    )
    source_dfs = (
        log.select("incident_id", updated_at, "status", null, "seq", null, "file_id"),
        edits.select(
            "incident_id", "edited_at", "status", "edited_by", "edit_id", null, null
        ),
        bridge.select(*assignment_columns, null, "technician_id", null),
        audit.select(
            audit_incident_id,
            "created_at",
            "tool_name",
            "user_id",
            null,
            "audit_id",
            null,
        ),
    )
    events = union_all(
        df.toDF(*_EVENT_COLUMNS).withColumn("source", F.lit(index))
        for index, df in enumerate(source_dfs)
    ).filter(F.col("incident_id") != "")
    order_by = ["event_at", "source", "file_id", "number", "name", "action", "actor"]
    is_hot_key = hot_key_predicate(events, ["incident_id"])
    return number_rows_per_group(
        events.distinct(), ["incident_id"], order_by, is_hot_key
    ).select(
        "incident_id",
        "position",
        "event_at",
        F.get(F.lit(list(EVENT_SOURCES)), "source").alias("source"),
        "action",
        "actor",
        F.coalesce(F.col("number").cast("string"), "name").alias("record_ref"),
    )


def state_at_assignment(
    bridge: DataFrame, incident_log: DataFrame, technician_log: DataFrame
) -> DataFrame:
    """Join each distinct assignment to the incident and technician state as of ``assigned_at``."""

    def join_state(
        df: DataFrame, log: DataFrame, entity: Entity, *extra_columns: str
    ) -> DataFrame:
        (key,), order_by = entity.table.key, VERSION_ORDER
        versions = get_dated_versions(log, entity).select(
            key, *order_by, "market", "status", *extra_columns
        )
        struct_name = key.removesuffix("_id")
        return as_of_join(
            df, versions, key, "assigned_at", order_by, struct_name, drawn_from=bridge
        )

    assignments = bridge.select(
        "incident_id", "technician_id", "assigned_at"
    ).distinct()
    with_incident = materialize(
        join_state(assignments, incident_log, INCIDENTS, "severity", "opened_at")
    )
    incident = F.col("incident")
    technician = F.col("technician")
    both_matched = incident.isNotNull() & technician.isNotNull()
    return join_state(with_incident, technician_log, TECHNICIANS, "skill_level").select(
        *assignments.columns,
        "incident.severity",
        incident.status.alias("incident_status"),
        technician.status.alias("technician_status"),
        "technician.skill_level",
        whole_seconds(incident.opened_at, F.col("assigned_at")).alias("wait_seconds"),
        F.when(both_matched, incident.market.eqNullSafe(technician.market)).alias(
            "same_market"
        ),
    )


def order_delivery_performance(log: DataFrame) -> DataFrame:
    """Aggregate delivery counts and lead time by each order's latest market and service type.

    An order is placed at its first version and delivered at its first ACTIVE version. On-time,
    late and slipped counts are measured against its first non-null promised date. All of these
    support partial aggregation, so an order's versions are never sorted or collected.
    """
    version = F.struct(*VERSION_ORDER)
    promised_date = F.col("promised_date")
    orders = (
        get_dated_versions(log, ORDERS)
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct("market", "service_type"), version).alias("last"),
            F.min("updated_at").alias("placed"),
            F.min(F.when(F.col("status") == "ACTIVE", F.col("updated_at"))).alias(
                "delivered"
            ),
            F.min_by(promised_date, F.when(promised_date.isNotNull(), version)).alias(
                "promise"
            ),
            F.max(promised_date).alias("latest_promise"),
        )
    )
    delivery_date = F.col("delivered").cast("date")
    first_promised_date = F.col("promise")
    lead_days = fractional_hours(F.col("placed"), F.col("delivered")) / 24
    return orders.groupBy("last.market", "last.service_type").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("latest_promise") > first_promised_date).alias(
            "slipped_count"
        ),
        F.count("delivered").alias("delivered_count"),
        F.count_if(delivery_date <= first_promised_date).alias("on_time_count"),
        F.count_if(delivery_date > first_promised_date).alias("late_count"),
        F.avg(lead_days).alias("avg_lead_days"),
    )
