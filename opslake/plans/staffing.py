"""Match technicians to incidents.

Market is a low-cardinality key, so joining incidents to technicians on it alone would approach a
cross join. Every plan here ranks first, then joins on the rank or to a top-N list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import codes
from opslake.functions.text import is_filled
from opslake.model import Model
from opslake.operators.components import connected_components
from opslake.operators.joins import lookup_join, anti_join
from opslake.operators.ordering import number_rows, top_per_group
from opslake.plans.conform import clean
from opslake.plans.overlay import get_live_incidents
from opslake.runtime.scratch import materialize
from opslake.runtime.threads import run_concurrently
from opslake.schema import INCIDENTS, UNDISPATCHED_STATUSES


def rank_available_technicians(technicians: DataFrame, limit: int) -> DataFrame:
    """Return the most skilled available technicians per market, ranked by ``position``."""
    available = technicians.filter(codes.is_available()).drop("updated_at")
    return top_per_group(available, ["market"], codes.most_skilled_first(), limit)


def normalize_market_calls(calls: DataFrame) -> DataFrame:
    """Normalize call arguments to the tables' code format and drop calls without a market."""
    arguments = {
        "market": F.upper(F.trim("market")),
        "min_skill_level": F.upper("min_skill_level"),
    }
    return calls.withColumns(arguments).filter(is_filled("market"))


def recommend_technicians(
    technicians: DataFrame, calls: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the most skilled available technicians in each call's market.

    A minimum skill only truncates a market's ranking, so one ranking serves all calls.
    """
    requests = normalize_market_calls(calls).select(
        "call_id", "market", "min_skill_level"
    )
    meets_min_skill = ~is_filled("min_skill_level") | (
        F.col("skill_level") >= F.col("min_skill_level")
    )
    candidates = lookup_join(
        requests, rank_available_technicians(technicians, limit), ["market"], "inner"
    )
    return candidates.filter(meets_min_skill).select(
        "call_id",
        "position",
        "technician_id",
        "technician_name",
        "market",
        "skill_level",
        "status",
    )


def recommend_for_incidents(
    model: Model, limit: int = 1, min_skill: str | None = None
) -> DataFrame:
    """Join each open incident to its market's top available technicians, with nulls if none."""
    technicians = model.technicians
    if min_skill:
        technicians = technicians.filter(F.col("skill_level") >= min_skill.upper())
    technician_columns = ["technician_id", "technician_name", "skill_level"]
    top_technicians = rank_available_technicians(technicians, limit).select(
        "market", *technician_columns
    )
    incidents = (
        get_live_incidents(model)
        .filter(codes.is_open())
        .select("incident_id", "market", "severity")
    )
    stored = clean(model.stored(INCIDENTS.table), INCIDENTS)
    recommendations = lookup_join(
        incidents, top_technicians, ["market"], drawn_from=stored
    )
    return recommendations.select(*incidents.columns, *technician_columns)


def allocate_technicians(model: Model) -> DataFrame:
    """Allocate distinct technicians to unassigned incidents, most skilled to most urgent.

    Greedy allocation pairs a market's n-th incident with its n-th technician, so both sides are
    ranked and joined on market and position.
    """
    undispatched = get_live_incidents(model).filter(
        F.col("status").isin(*UNDISPATCHED_STATUSES)
    )
    assigned = model.bridge.filter(codes.is_active_assignment())
    unassigned = anti_join(
        undispatched.dropna(subset="incident_id"), assigned, ["incident_id"]
    )
    unassigned = unassigned.select("incident_id", "market", "severity", "opened_at")
    available = model.technicians.filter(codes.is_available()).dropna(
        subset="technician_id"
    )
    available = available.select("technician_id", "market", "skill_level")
    ranked_incidents, ranked_technicians = run_concurrently(
        unassigned.sparkSession,
        lambda: number_rows(unassigned, codes.most_urgent_first(), within=["market"]),
        lambda: number_rows(available, codes.most_skilled_first(), within=["market"]),
    )
    allocations = ranked_incidents.join(
        ranked_technicians, ["market", "position"], "left"
    )
    return allocations.select("incident_id", "market", "severity", "technician_id")


def assignment_groups(bridge: DataFrame) -> DataFrame:
    """Group technicians into connected components, linked by shared active incidents.

    Each incident's technicians are linked to the one with the lowest ID rather than pairwise, so
    the graph has no more edges than the bridge has rows. The incident is also counted toward the
    group's total through that technician.
    """
    active = bridge.filter(codes.is_active_assignment()).select(
        "incident_id", "technician_id"
    )
    assignments = active.distinct()
    leads = assignments.groupBy("incident_id").agg(F.min("technician_id").alias("lead"))
    with_leads = lookup_join(
        assignments, leads, ["incident_id"], "inner", drawn_from=active
    )
    edges = materialize(with_leads.select("technician_id", "lead"))
    components = connected_components(edges).withColumnRenamed("node", "technician_id")

    members = (
        edges.groupBy("technician_id")
        .agg(F.count_if(F.col("technician_id") == F.col("lead")).alias("incidents_led"))
        .join(components, "technician_id", "left")
        .withColumn("group_id", F.coalesce("component", "technician_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_technicians"),
        F.sum("incidents_led").alias("group_incidents"),
    )
    connected_members = components.withColumnRenamed("component", "group_id")
    grouped = lookup_join(
        members, group_sizes, ["group_id"], "inner", drawn_from=connected_members
    )
    return grouped.select("technician_id", *group_sizes.columns)
