"""Table schemas, keys, allowed values and data quality rules for the service-operations model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

STRING = "string"
TIME = "timestamp_ntz"
LONG = "bigint"

# Allowed values for the categorical columns.
TIERS = ("RESIDENTIAL", "BUSINESS", "ENTERPRISE")
SEVERITIES = ("P1", "P2", "P3", "P4")
INCIDENT_STATUSES = ("OPEN", "IN_PROGRESS", "DISPATCHED", "RESOLVED", "CLOSED")
ORDER_STATUSES = ("PENDING", "PROVISIONING", "ACTIVE", "CANCELLED")
TECHNICIAN_STATUSES = ("AVAILABLE", "DISPATCHED", "OFF_DUTY")

# Business-defined status groups.
OPEN_STATUSES = ("OPEN", "IN_PROGRESS", "DISPATCHED")
UNDISPATCHED_STATUSES = ("OPEN", "IN_PROGRESS")
UNFINISHED_ORDER_STATUSES = ("PENDING", "PROVISIONING")
ACTIVE_ASSIGNMENT_STATUSES = ("PROPOSED", "CONFIRMED")

# Default market for queries that do not specify one.
HOME_MARKET = "Ardenmoor"

# ID prefixes of incidents from the live feeds.
FEED_ID_PREFIXES = ("INC-L", "INC-S")

# Default authors for changes that do not specify a user.
CONSOLE_USER = "ops_console"
TRIAGE_AGENT = "incident_triage"
BATCH_AUTHOR = "batch_refresh"

# Mirror rows with these authors were written by batch jobs. All others are operator edits.
BATCH_AUTHORS = ("nightly_sync", BATCH_AUTHOR)

# Reserved ``seq`` ranges for internally generated versions, high enough to avoid feed collisions.
BATCH_SEQS = range(1 << 61, 1 << 62)
EDIT_SEQS = range(1 << 62, 1 << 63)

# Ordering columns for versions of the same ID. The greatest is the latest.
VERSION_ORDER = ("updated_at", "file_id", "seq")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name and declared schema.

    ``key`` is the merge key, and ``clock`` is the column holding each row's write timestamp.
    An ``optional`` table reads as empty until its first write. A ``fed`` table may receive new
    files from external systems at any time. ``dated_by`` is the timestamp column used to prune
    older data when reading recent rows.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    clock: str | None = None
    optional: bool = False
    fed: bool = False
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def plus(self, **types: str) -> TableSpec:
        """Return a copy of this spec with additional columns."""
        return replace(self, types={**self.types, **types})


class Rule(NamedTuple):
    """A data quality rule: the column must be non-null and, if ``allowed`` is set, match a value in it."""

    name: str
    column: str
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity ingested as an append-only log of full-row versions.

    Cleaning uppercases the ``codes`` columns and trims the ``trimmed`` columns. Violations of
    ``required`` and ``rules`` are reported, but these constraints are never enforced.
    """

    feed: str
    table: TableSpec
    codes: tuple[str, ...]
    trimmed: tuple[str, ...]
    required: tuple[str, ...]
    rules: tuple[Rule, ...]

    @cached_property
    def log(self) -> TableSpec:
        """The landing log. Only rows loaded from an export file have a ``file_id``."""
        name = f"raw_{self.feed}"
        return replace(
            self.published, name=name, clock="landed_at", dated_by="landed_at", fed=True
        )

    @cached_property
    def ingested(self) -> TableSpec:
        """The raw layer: a lake-managed copy of the landing log with an ingestion timestamp."""
        return replace(
            self.log.plus(ingested_at=TIME), name=f"ingested_{self.feed}", fed=False
        )

    @cached_property
    def staged(self) -> TableSpec:
        """The staging layer: cleaned current rows that are not yet published."""
        return replace(self.published, name=f"staged_{self.feed}", dated_by=None)

    @cached_property
    def published(self) -> TableSpec:
        """The published layer: ``table`` plus the version columns needed to merge later updates."""
        return self.table.plus(landed_at=TIME, file_id=LONG, seq=LONG)


ACCOUNTS = Entity(
    feed="customer_accounts",
    table=TableSpec(
        "customer_account",
        dict(
            account_id=STRING,
            account_name=STRING,
            market=STRING,
            tier=STRING,
            updated_at=TIME,
        ),
        key=("account_id",),
        clock="updated_at",
    ),
    codes=("market", "tier"),
    trimmed=("account_name",),
    required=("account_id", "account_name", "market", "tier"),
    rules=(Rule("valid_account_id", "account_id"), Rule("valid_tier", "tier", TIERS)),
)

INCIDENTS = Entity(
    feed="service_incidents",
    table=TableSpec(
        "service_incident",
        dict(
            incident_id=STRING,
            customer_account_id=STRING,
            market=STRING,
            severity=STRING,
            status=STRING,
            title=STRING,
            description=STRING,
            service_type=STRING,
            opened_at=TIME,
            resolved_at=TIME,
            assigned_technician_id=STRING,
            ops_notes=STRING,
            updated_at=TIME,
        ),
        key=("incident_id",),
        clock="updated_at",
        dated_by="opened_at",
    ),
    codes=("market", "severity", "status", "service_type"),
    trimmed=("title",),
    required=(
        "incident_id",
        "customer_account_id",
        "market",
        "severity",
        "status",
        "title",
        "opened_at",
    ),
    rules=(
        Rule("valid_incident_id", "incident_id"),
        Rule("valid_severity", "severity", SEVERITIES),
        Rule("valid_status", "status", INCIDENT_STATUSES),
    ),
)

ORDERS = Entity(
    feed="service_orders",
    table=TableSpec(
        "service_order",
        dict(
            order_id=STRING,
            customer_account_id=STRING,
            service_type=STRING,
            status=STRING,
            market=STRING,
            promised_date="date",
            updated_at=TIME,
        ),
        key=("order_id",),
        clock="updated_at",
    ),
    codes=("service_type", "status", "market"),
    trimmed=(),
    required=("order_id", "customer_account_id", "service_type", "status", "market"),
    rules=(
        Rule("valid_order_id", "order_id"),
        Rule("valid_order_status", "status", ORDER_STATUSES),
    ),
)

TECHNICIANS = Entity(
    feed="field_technicians",
    table=TableSpec(
        "field_technician",
        dict(
            technician_id=STRING,
            technician_name=STRING,
            market=STRING,
            status=STRING,
            skill_level=STRING,
            updated_at=TIME,
        ),
        key=("technician_id",),
        clock="updated_at",
    ),
    codes=("market", "status", "skill_level"),
    trimmed=("technician_name",),
    required=("technician_id", "technician_name", "market", "status", "skill_level"),
    rules=(
        Rule("valid_technician_id", "technician_id"),
        Rule("valid_tech_status", "status", TECHNICIAN_STATUSES),
    ),
)

ENTITIES = (ACCOUNTS, INCIDENTS, ORDERS, TECHNICIANS)

# Current and past technician assignments. The key is not enforced, so duplicate pairs are possible.
BRIDGE = TableSpec(
    "bridge_incident_technician",
    dict(
        incident_id=STRING,
        technician_id=STRING,
        assignment_status=STRING,
        assigned_at=TIME,
        assigned_by=STRING,
    ),
    key=("incident_id", "technician_id"),
    clock="assigned_at",
    optional=True,
)

# Mirror of the editable incident fields in the operational store.
MIRROR = TableSpec(
    "service_incident_ops",
    dict(
        incident_id=STRING,
        status=STRING,
        assigned_technician_id=STRING,
        ops_notes=STRING,
        updated_at=TIME,
        updated_by=STRING,
    ),
    key=("incident_id",),
    clock="updated_at",
    optional=True,
)
STAGED_MIRROR = replace(MIRROR, name=f"staged_{MIRROR.name}")

# Console edits that have been written back to the lake.
WRITEBACK = TableSpec(
    "service_incident_ops_writeback",
    dict(
        incident_id=STRING,
        status=STRING,
        ops_notes=STRING,
        updated_at=TIME,
        updated_by=STRING,
    ),
    key=("incident_id",),
    clock="updated_at",
    optional=True,
)

AUDIT = TableSpec(
    "agent_audit_log",
    dict(
        audit_id=STRING,
        agent_name=STRING,
        tool_name=STRING,
        user_id=STRING,
        query_text=STRING,
        result_summary=STRING,
        created_at=TIME,
    ),
    key=("audit_id",),
    clock="created_at",
    optional=True,
)

STATE_TABLES = (BRIDGE, MIRROR, WRITEBACK, AUDIT)
MODEL_TABLES = (*(entity.table for entity in ENTITIES), *STATE_TABLES)

# One row per incident and active assignment. All rows for an incident are replaced together.
BOARD = TableSpec(
    "dispatch_board",
    dict(
        incident_id=STRING,
        title=STRING,
        severity=STRING,
        incident_status=STRING,
        market=STRING,
        service_type=STRING,
        opened_at=TIME,
        ops_notes=STRING,
        account_name=STRING,
        account_tier=STRING,
        technician_id=STRING,
        technician_name=STRING,
        technician_status=STRING,
        assignment_status=STRING,
        assigned_at=TIME,
    ),
    key=("incident_id",),
    optional=True,
)

# The as-of timestamp shared by all metric views. Every refresh advances it.
REFRESH_CLOCK = TableSpec("refresh_clock", dict(as_of=TIME))

EXPORT_FILES = TableSpec(
    "export_files", dict(file_id=LONG, entity=STRING, body=STRING), ("file_id",)
)

# Console requests. Retries resend the same payload, so rows with the same key are exact duplicates.
STATUS_EDITS = TableSpec(
    "status_edits",
    dict(
        edit_id=LONG,
        incident_id=STRING,
        status=STRING,
        ops_notes=STRING,
        technician_id=STRING,
        edited_by=STRING,
        edited_at=TIME,
    ),
    key=("edit_id",),
    clock="edited_at",
)

DISPATCH_REQUESTS = TableSpec(
    "dispatch_requests",
    dict(
        request_id=LONG,
        incident_id=STRING,
        technician_id=STRING,
        ops_notes=STRING,
        approved="boolean",
        requested_by=STRING,
        requested_at=TIME,
    ),
    key=("request_id",),
    clock="requested_at",
)

TRIAGE_CALLS = TableSpec(
    "triage_calls",
    dict(
        call_id=LONG,
        tool_name=STRING,
        market=STRING,
        severity=STRING,
        keyword=STRING,
        min_skill_level=STRING,
        user_id=STRING,
        called_at=TIME,
    ),
    key=("call_id",),
    clock="called_at",
)


class ForeignKey(NamedTuple):
    """A column of ``child`` that should reference a row in ``parent``."""

    child: TableSpec
    column: str
    parent: TableSpec


ORDER_ACCOUNT = ForeignKey(ORDERS.table, "customer_account_id", ACCOUNTS.table)
FOREIGN_KEYS = (
    ForeignKey(INCIDENTS.table, "customer_account_id", ACCOUNTS.table),
    ORDER_ACCOUNT,
    ForeignKey(BRIDGE, "incident_id", INCIDENTS.table),
    ForeignKey(BRIDGE, "technician_id", TECHNICIANS.table),
    ForeignKey(MIRROR, "incident_id", INCIDENTS.table),
)
