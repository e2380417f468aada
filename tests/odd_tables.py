"""Small synthetic tables that consist mostly of edge cases.

IDs are duplicated and skewed, with one hot key per ID type covering a third of the rows. Timestamps
tie and fall on every report boundary. Values are often null, empty, padded or unknown where allowed.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from opslake import schema
from opslake.clock import AS_OF, PREVIOUS_REFRESH

_BOUNDARY_TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 25),
    datetime(2025, 4, 1),
    datetime(2025, 4, 10),
    datetime(2025, 4, 17),
    PREVIOUS_REFRESH,
    AS_OF,
    AS_OF,
]
_TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, 1e-6, -1e-6, -900, -3600, 3600, 5400.5)
]
_TEXTS = [
    None,
    "",
    " Café's fan 50% \t",
    "rx_errors",
    "OUTAGE\nat (node 1)",
    "回線 📶 weak",
    "\xa0a ",
]
_STATUSES = [
    *schema.INCIDENT_STATUSES,
    "OPEN",
    "DISPATCHED",
    "in_progress",
    "OPEN ",
    "",
]
_VALUES_BY_COLUMN = {
    "market": [
        "ARDENMOOR",
        "ARDENMOOR",
        "Ardenmoor",
        "lövendray",
        "ARDENMOOR ",
        "",
        None,
    ],
    "tier": ["ENTERPRISE", "enterprise", "BUSINESS", "trial", None],
    "severity": ["P1", "p1", "P2", "P2", "P3", "P4", "p9", "", None],
    "service_type": ["FIBER", "fiber", "FIBER", "WIRELESS", "", None],
    "skill_level": ["L1", "L2", "l2", "L3", "", None],
    "min_skill_level": [None, "", "l2", "L3"],
    "promised_date": [None, date(2025, 4, 23), date(2025, 4, 24), date(2025, 4, 25)],
    "assignment_status": [
        "PROPOSED",
        "CONFIRMED",
        "CONFIRMED",
        "confirmed",
        "CANCELLED",
    ],
    "approved": [True, True, False, None],
    "keyword": [
        None,
        "",
        " ",
        "%",
        "x_e",
        "CAFÉ",
        "(node 1",
        "📶",
        "e\nat",
        "50_",
        "meteor",
    ],
    "agent_name": ["incident_triage", "incident_triage", "other"],
    "tool_name": [
        "search_incidents",
        "recommend_technician",
        "summarize_market_health",
    ],
}
_STATUSES_BY_TABLE = {
    schema.ORDERS.log.name: [
        "PENDING",
        "pending",
        "PROVISIONING",
        "ACTIVE",
        "on_hold",
        None,
    ],
    schema.TECHNICIANS.log.name: [
        "AVAILABLE",
        "available",
        "AVAILABLE",
        "OFF_DUTY",
        "",
        None,
    ],
}
_ID_SPECS = {
    "account_id": ("ACC-", 12),
    "incident_id": ("INC-", 120),
    "order_id": ("ORD-", 60),
    "technician_id": ("TECH-", 40),
}


def tables(seed: int = 1) -> dict[schema.TableSpec, list[dict]]:
    """Generate all input tables. The output is deterministic for a given seed."""
    generator = _RowGenerator(Random(seed))
    bridge = generator.with_copies(
        generator.rows(schema.BRIDGE, 110, schema.BRIDGE.columns[:4])
    )
    audit = generator.rows(schema.AUDIT, 40, ["created_at"])
    for index, (entry, assignment) in enumerate(zip(audit, bridge)):
        text = "incident_id={incident_id}, technician_id={technician_id}".format(
            **assignment
        )
        entry["audit_id"] = f"AUD-{index}"
        entry["query_text"] = text if index % 4 else f"PROPOSED {text}"
        entry["tool_name"] = "assign_technician" if index % 5 else entry["tool_name"]
    incidents = generator.numbered(schema.INCIDENTS.log, 500, "seq")
    # Random data rarely yields a dispatched incident with both duplicate and unknown technicians.
    dispatched_fields = dict(
        incident_id="INC-C", customer_account_id="ACC-S1", status="dispatched"
    )
    incidents.append({**incidents[0], **dispatched_fields, "severity": "p2", "seq": 1})
    base_assignment = dict(
        bridge[0], incident_id="INC-C", assignment_status="CONFIRMED"
    )
    bridge += [
        dict(base_assignment, technician_id=tech_id)
        for tech_id in ("TECH-S1", "TECH-S1", "TECH-X")
    ]
    return {
        schema.ACCOUNTS.log: generator.numbered(schema.ACCOUNTS.log, 40, "seq"),
        schema.INCIDENTS.log: incidents,
        schema.ORDERS.log: generator.numbered(schema.ORDERS.log, 150, "seq"),
        schema.TECHNICIANS.log: generator.numbered(schema.TECHNICIANS.log, 120, "seq"),
        schema.STATUS_EDITS: generator.numbered(schema.STATUS_EDITS, 300, "edit_id"),
        schema.DISPATCH_REQUESTS: generator.numbered(
            schema.DISPATCH_REQUESTS, 300, "request_id"
        ),
        schema.TRIAGE_CALLS: generator.numbered(schema.TRIAGE_CALLS, 300, "call_id"),
        schema.BRIDGE: bridge,
        schema.AUDIT: audit,
        schema.MIRROR: generator.overlay(schema.MIRROR, 70),
        schema.WRITEBACK: generator.overlay(schema.WRITEBACK, 50),
        schema.EXPORT_FILES: [generator.export_file(index) for index in range(48)],
    }


class _RowGenerator:
    def __init__(self, rng: Random):
        self.random = rng

    def value(self, table: str, column: str):
        choice = self.random.choice
        for suffix, (prefix, cardinality) in _ID_SPECS.items():
            if column.endswith(suffix):
                regular_id = f"{prefix}{self.random.randrange(cardinality)}"
                edge_case_id = choice(
                    [None, "", f" {regular_id} ", regular_id.lower(), f"{prefix}L1"]
                )
                return self.random.choices(
                    [f"{prefix}S1", regular_id, edge_case_id], [4, 7, 1]
                )[0]
        if column.endswith("_at"):
            return (
                choice(_BOUNDARY_TIMESTAMPS) + choice(_TIME_OFFSETS)
                if self.random.random() > 0.08
                else None
            )
        if column == "status":
            return choice(_STATUSES_BY_TABLE.get(table, [*_STATUSES, None]))
        return choice(_VALUES_BY_COLUMN.get(column, _TEXTS))

    def rows(
        self, spec: schema.TableSpec, num_rows: int, non_null_columns: list[str]
    ) -> list[dict]:
        rows = []
        while len(rows) < num_rows:
            row = {column: self.value(spec.name, column) for column in spec.columns}
            if all(row[column] is not None for column in non_null_columns):
                rows.append(row)
        return rows

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def numbered(
        self, spec: schema.TableSpec, num_rows: int, sequence_column: str
    ) -> list[dict]:
        rows = self.rows(spec, num_rows, [spec.clock])
        return self.with_copies(
            [{**row, sequence_column: 3 * index} for index, row in enumerate(rows)]
        )

    def overlay(self, spec: schema.TableSpec, num_rows: int) -> list[dict]:
        rows = self.rows(spec, num_rows, ["incident_id", "status", "updated_at"])
        return list({row["incident_id"]: row for row in rows}.values())

    def export_file(self, file_index: int) -> dict:
        choice = self.random.choice
        entity = schema.ENTITIES[file_index % 4]

        def serialize_datetime(value: date) -> str:
            is_datetime = isinstance(value, datetime)
            return choice(
                [str(value), str(value), value.isoformat() + "Z" * is_datetime, "soon"]
            )

        records = []
        for row in self.rows(entity.log, self.random.randrange(8), []):
            sampled_fields = {
                name: row[name]
                for name in entity.table.columns
                if self.random.random() > 0.05
            }
            extra_fields = choice(
                [{}, {}, {"tags": [1], "Status": {"ok": 1.5}}, {entity.table.key[0]: 7}]
            )
            records.append(sampled_fields | extra_fields)
        body = json.dumps(
            records,
            default=serialize_datetime,
            indent=choice([None, 1]),
            ensure_ascii=False,
        )
        if self.random.random() < 0.2:
            # Intentionally corrupt the file body.
            body = choice([body[:-1], None, "[1]", '{"market": "X"}'])
        return {"file_id": 1000 - file_index, "entity": entity.feed, "body": body}
