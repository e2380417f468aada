"""Row builders and the seed dataset from FIXTURES.md, small enough to verify results by hand."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

from opslake.schema import ACCOUNTS, BRIDGE, INCIDENTS, ORDERS, TECHNICIANS

NOON = datetime(2026, 6, 5, 12)

_numbers = count(1)


def at(text: str) -> datetime:
    """Parse a string such as ``06-05 07:00`` as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def _version(defaults: dict, fields: dict) -> dict:
    timestamps = {"updated_at": at("06-05 08:00"), "landed_at": at("06-05 08:03")}
    return {**timestamps, "seq": next(_numbers), **defaults, **fields}


def make_account(account_id, market="DALLAS", tier="ENTERPRISE", **fields) -> dict:
    row = dict(
        account_id=account_id, account_name="Zoë's Depot", market=market, tier=tier
    )
    return _version(row, fields)


def incident(
    incident_id,
    owner="ACC-1001",
    market="DALLAS",
    severity="P1",
    status="OPEN",
    **fields,
) -> dict:
    row = dict(
        incident_id=incident_id,
        customer_account_id=owner,
        market=market,
        severity=severity,
        status=status,
        title="Line down",
        service_type="FIBER",
        opened_at=at("06-05 06:12"),
    )
    return _version(row, fields)


def make_order(
    order_id, status="PROVISIONING", market="DALLAS", service="FIBER", **fields
) -> dict:
    row = dict(
        order_id=order_id,
        customer_account_id="ACC-1001",
        service_type=service,
        status=status,
        market=market,
        promised_date=date(2026, 6, 10),
    )
    return _version(row, fields)


def make_technician(
    technician_id, market="DALLAS", status="AVAILABLE", skill="L2", **fields
) -> dict:
    row = dict(
        technician_id=technician_id,
        technician_name=f"Name of {technician_id}",
        market=market,
        status=status,
        skill_level=skill,
    )
    return _version(row, fields)


def make_assignment(incident_id, technician_id, status="CONFIRMED", **fields) -> dict:
    row = dict(
        incident_id=incident_id, technician_id=technician_id, assignment_status=status
    )
    return {**row, "assigned_at": at("06-05 05:30"), **fields}


def overlay(incident_id, status, **fields) -> dict:
    return {
        "incident_id": incident_id,
        "status": status,
        "updated_at": at("06-01 00:00"),
        **fields,
    }


def make_edit(edit_id, incident_id, status, notes=None, **fields) -> dict:
    row = dict(edit_id=edit_id, incident_id=incident_id, status=status, ops_notes=notes)
    return {**row, "edited_at": at("06-05 09:00"), **fields}


def make_request(
    request_id, incident_id, technician_id, approved=True, **fields
) -> dict:
    row = dict(
        request_id=request_id, incident_id=incident_id, technician_id=technician_id
    )
    return {**row, "approved": approved, "requested_at": at("06-05 10:00"), **fields}


def make_call(call_id, tool_name, **arguments) -> dict:
    return {
        "call_id": call_id,
        "tool_name": tool_name,
        "called_at": at("06-05 11:00"),
        **arguments,
    }


def tables() -> dict:
    """Return five accounts, five incidents, five orders, seven technicians and one assignment."""
    incidents = [
        ("INC-9001", "ACC-1001", "DALLAS", "P1", "OPEN", "FIBER", "06-05 06:12"),
        (
            "INC-9002",
            "ACC-1002",
            "DALLAS",
            "P3",
            "IN_PROGRESS",
            "WIRELESS",
            "06-04 14:30",
        ),
        (
            "INC-9003",
            "ACC-1003",
            "ATLANTA",
            "P2",
            "DISPATCHED",
            "ENTERPRISE",
            "06-05 04:45",
        ),
        ("INC-9004", "ACC-1004", "CHICAGO", "P4", "OPEN", "BROADBAND", "06-05 08:00"),
        ("INC-9005", "ACC-1005", "ATLANTA", "P1", "OPEN", "ENTERPRISE", "06-05 07:15"),
    ]
    return {
        ACCOUNTS.log: [
            make_account("ACC-1001", "DALLAS", "ENTERPRISE"),
            make_account("ACC-1002", "DALLAS", "RESIDENTIAL"),
            make_account("ACC-1003", "ATLANTA", "BUSINESS"),
            make_account("ACC-1004", "CHICAGO", "RESIDENTIAL"),
            make_account("ACC-1005", "ATLANTA", "ENTERPRISE"),
        ],
        INCIDENTS.log: [
            incident(*row, service_type=service, opened_at=at(opened))
            for *row, service, opened in incidents
        ],
        ORDERS.log: [
            make_order("ORD-5001", "PROVISIONING", "DALLAS", "FIBER"),
            make_order(
                "ORD-5002",
                "ACTIVE",
                "ATLANTA",
                "ENTERPRISE",
                promised_date=date(2026, 5, 20),
            ),
            make_order("ORD-5003", "PENDING", "CHICAGO", "BROADBAND"),
            make_order("ORD-5004", "PROVISIONING", "DALLAS", "FIBER"),
            make_order("ORD-5005", "PROVISIONING", "ATLANTA", "ENTERPRISE"),
        ],
        TECHNICIANS.log: [
            make_technician("TECH-201", "DALLAS", "DISPATCHED", "L2"),
            make_technician("TECH-202", "DALLAS", "AVAILABLE", "L3"),
            make_technician("TECH-203", "DALLAS", "AVAILABLE", "L2"),
            make_technician("TECH-301", "ATLANTA", "DISPATCHED", "L3"),
            make_technician("TECH-302", "ATLANTA", "AVAILABLE", "L2"),
            make_technician("TECH-401", "CHICAGO", "AVAILABLE", "L1"),
            make_technician("TECH-402", "CHICAGO", "AVAILABLE", "L2"),
        ],
        BRIDGE: [make_assignment("INC-9003", "TECH-301")],
    }
