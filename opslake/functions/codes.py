"""Predicates and sort orders for the model's status, severity and other codes."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.schema import (
    ACTIVE_ASSIGNMENT_STATUSES,
    FEED_ID_PREFIXES,
    OPEN_STATUSES,
    SEVERITIES,
    Rule,
)


def is_open(status_column: str = "status") -> Column:
    """Check whether the incident has an open status."""
    return F.col(status_column).isin(*OPEN_STATUSES)


def is_p1() -> Column:
    """Check whether the incident has the highest severity, P1."""
    return F.col("severity") == "P1"


def is_from_feed() -> Column:
    """Check whether the incident came from a live feed, based on its ID prefix."""
    return reduce(operator.or_, map(F.col("incident_id").startswith, FEED_ID_PREFIXES))


def is_provisioning() -> Column:
    """Check whether the order is being provisioned."""
    return F.col("status") == "PROVISIONING"


def is_available(status_column: str = "status") -> Column:
    """Check whether the technician is available for dispatch."""
    return F.col(status_column) == "AVAILABLE"


def is_active_assignment() -> Column:
    """Check whether the assignment is proposed or confirmed."""
    return F.col("assignment_status").isin(*ACTIVE_ASSIGNMENT_STATUSES)


def matches_codes(**filters: str | None) -> Column:
    """Check that each column equals its uppercased filter. None and empty filters are ignored."""
    conditions = [
        F.col(column) == code.upper() for column, code in filters.items() if code
    ]
    return reduce(operator.and_, conditions, F.lit(True))


def passes_rule(rule: Rule) -> Column:
    """Check whether the row passes ``rule``. Null values evaluate to false, never null."""
    value = F.col(rule.column)
    return (
        value.isNotNull() & value.isin(*rule.allowed)
        if rule.allowed
        else value.isNotNull()
    )


def severity_rank() -> Column:
    """Rank severity from 1 (highest). Null and invalid values tie with the lowest severity."""
    position = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    return F.when(position > 0, position).otherwise(len(SEVERITIES))


def most_urgent_first() -> list[Column]:
    """Return sort keys for incident priority: highest severity first, then oldest."""
    return [severity_rank(), F.col("opened_at"), F.col("incident_id")]


def newest_first() -> list[Column]:
    """Return sort keys that order incidents by ``opened_at`` descending, nulls last."""
    return [F.desc("opened_at"), F.col("incident_id")]


def most_skilled_first() -> list[Column]:
    """Return sort keys for technician selection. Skill levels compare lexicographically."""
    return [F.desc("skill_level"), F.col("technician_id")]
