"""Batch jobs that write data. Each takes a session, a ``source`` directory and a ``target`` lake.

Logs, exports and requests are read from the source. Tables are written to the target, and a table
missing from the target is linked to its source data. Source and target may be the same directory.
Without a target, a job does a dry run in the cluster's scratch space. Every job is safe to rerun
after an interruption.
"""

from opslake.jobs.agent import (
    approve_dispatch,
    dispatch_audit_trail,
    propose_assignments,
    recommend_technicians,
    search_incidents,
)
from opslake.jobs.appends import append_and_refresh, append_batch
from opslake.jobs.edits import (
    agent_update_status,
    update_assigned_technicians,
    upsert_writeback,
)
from opslake.jobs.landing import (
    feed_status_changes,
    incident_change_feed,
    snapshot_merge_export,
)
from opslake.jobs.names import current_metric_views, current_named_tables
from opslake.jobs.refresh import (
    incremental_board_refresh,
    medallion_refresh,
    refresh_dispatch_board,
    refresh_lake,
)
from opslake.jobs.replicas import (
    cutover_validation,
    migration_reconciliation,
    ops_store_backfill,
    replica_change_sync,
    replica_snapshot_sync,
    store_edits_to_lake,
)
from opslake.jobs.setup import (
    bootstrap_landing,
    deploy_model_catalog,
    import_export_folder,
    semantic_setup,
)
from opslake.jobs.upkeep import compact_lake

__all__ = [
    "agent_update_status",
    "append_and_refresh",
    "append_batch",
    "approve_dispatch",
    "bootstrap_landing",
    "compact_lake",
    "current_metric_views",
    "current_named_tables",
    "cutover_validation",
    "deploy_model_catalog",
    "dispatch_audit_trail",
    "feed_status_changes",
    "import_export_folder",
    "incident_change_feed",
    "incremental_board_refresh",
    "medallion_refresh",
    "migration_reconciliation",
    "ops_store_backfill",
    "propose_assignments",
    "recommend_technicians",
    "refresh_dispatch_board",
    "refresh_lake",
    "replica_change_sync",
    "replica_snapshot_sync",
    "search_incidents",
    "semantic_setup",
    "snapshot_merge_export",
    "store_edits_to_lake",
    "update_assigned_technicians",
    "upsert_writeback",
]
