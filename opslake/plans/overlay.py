"""Apply operator edits to incidents at read time.

An incident has up to three statuses, in increasing order of precedence: feed, mirror and
writeback. The highest-precedence value is used as stored, regardless of its age. An edit can
therefore reopen an incident, so plans must not filter on status before applying the overlays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.codes import is_open
from opslake.functions.text import empty_to_null
from opslake.model import Model


def apply_overlay(incidents: DataFrame, overlay: DataFrame, layer: str) -> DataFrame:
    """Override each incident's status and notes with the overlay's non-null values.

    ``status_source`` names the layer that supplied the status and ``status_at`` is its timestamp.
    """
    if "status_source" not in incidents.columns:
        incidents = incidents.withColumns(
            {"status_source": F.lit("base"), "status_at": F.col("updated_at")}
        )
    is_overridden = F.col("_status").isNotNull()
    updates = {
        "status": F.coalesce("_status", "status"),
        "ops_notes": F.coalesce("_notes", "ops_notes"),
        "status_source": F.when(is_overridden, layer).otherwise(F.col("status_source")),
        "status_at": F.when(is_overridden, F.col("_at")).otherwise(F.col("status_at")),
    }
    return (
        _join_overlay(incidents, overlay)
        .withColumns(updates)
        .drop("_status", "_notes", "_at")
    )


def get_mirrored_incidents(model: Model) -> DataFrame:
    """Return incidents with the mirror overlay applied, as used by the metrics and the board."""
    return apply_overlay(model.incidents, model.mirror, "mirror")


def get_live_incidents(model: Model) -> DataFrame:
    """Return incidents with the mirror and writeback overlays applied, as shown in the console."""
    return apply_overlay(get_mirrored_incidents(model), model.writeback, "writeback")


def apply_lenient_overlay(incidents: DataFrame, overlay: DataFrame) -> DataFrame:
    """Resolve status and notes using the console's lenient rules.

    Empty statuses are treated as null, statuses are uppercased, and the default status is OPEN.
    """
    status = F.coalesce(
        empty_to_null("_status"), empty_to_null("status"), F.lit("OPEN")
    )
    return _join_overlay(incidents, overlay).select(
        "incident_id",
        F.upper(status).alias("status"),
        F.coalesce("_notes", "ops_notes").alias("ops_notes"),
    )


def find_stale_overlays(model: Model) -> DataFrame:
    """Find incidents whose effective overlay status is older than, and differs from, the feed's."""
    with_feed_status = model.incidents.withColumn("feed_status", F.col("status"))
    overlaid = apply_overlay(with_feed_status, model.mirror, "mirror")
    overlaid = apply_overlay(overlaid, model.writeback, "writeback")
    status_differs = ~F.col("status").eqNullSafe(F.col("feed_status"))
    return overlaid.filter(
        (F.col("status_at") < F.col("updated_at")) & status_differs
    ).select(
        "incident_id",
        F.col("status_source").alias("layer"),
        "feed_status",
        F.col("status").alias("overlay_status"),
        F.col("updated_at").alias("feed_updated_at"),
        F.col("status_at").alias("overlay_updated_at"),
        (is_open("feed_status") & ~is_open()).eqNullSafe(True).alias("hides_open"),
    )


def _join_overlay(incidents: DataFrame, overlay: DataFrame) -> DataFrame:
    edits = overlay.selectExpr(
        "incident_id", "status AS _status", "ops_notes AS _notes", "updated_at AS _at"
    )
    return incidents.join(edits, "incident_id", "left")
