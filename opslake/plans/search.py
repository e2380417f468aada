"""Run a table of incident search requests as a single batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import codes
from opslake.functions.text import fill_null
from opslake.model import Model
from opslake.operators.joins import lookup_join
from opslake.operators.ordering import top_per_group
from opslake.operators.substrings import match_keywords
from opslake.plans.overlay import get_live_incidents

_WILDCARD = ""
_ARGUMENT_COLUMNS = ["asked_market", "asked_severity", "keyword"]
_RESULT_COLUMNS = [
    "incident_id",
    "title",
    "severity",
    "status",
    "market",
    "service_type",
    "opened_at",
]


def search_incidents(model: Model, calls: DataFrame, limit: int = 25) -> DataFrame:
    """Return the most urgent open incidents matching each call's market, severity and keyword.

    A null or empty argument does not filter. The keyword is matched as a literal,
    case-insensitive substring of the title or description.

    Calls are never joined directly to incidents. Each distinct keyword is matched once, and only
    the top ``limit`` matches per market and severity are candidates for the join back to the calls.
    """
    requests = calls.select(
        "call_id",
        F.upper(fill_null("market", _WILDCARD)).alias("asked_market"),
        F.upper(fill_null("severity", _WILDCARD)).alias("asked_severity"),
        F.lower(fill_null("keyword", _WILDCARD)).alias("keyword"),
    )
    text_columns = {
        "title_text": F.lower("title"),
        "description_text": F.lower("description"),
    }
    open_incidents = (
        get_live_incidents(model)
        .filter(codes.is_open())
        .withColumns(text_columns)
        .select(*_RESULT_COLUMNS, *text_columns)
    )
    matches = match_keywords(
        open_incidents, "incident_id", list(text_columns), requests
    ).drop(*text_columns)

    urgency_order = codes.most_urgent_first()
    top_matches = top_per_group(
        matches, ["keyword", "market", "severity"], urgency_order, limit
    )
    candidates = top_matches.withColumn("asked_market", _explode_match_keys("market"))
    candidates = candidates.withColumn(
        "asked_severity", _explode_match_keys("severity")
    )
    results = top_per_group(candidates, _ARGUMENT_COLUMNS, urgency_order, limit)
    return lookup_join(requests, results, _ARGUMENT_COLUMNS, "inner").select(
        "call_id", "position", *_RESULT_COLUMNS
    )


def _explode_match_keys(column: str) -> Column:
    """Explode a code column into the join keys that match it: its own value and the wildcard."""
    return F.explode(
        F.array_distinct(F.array(fill_null(column, _WILDCARD), F.lit(_WILDCARD)))
    )
