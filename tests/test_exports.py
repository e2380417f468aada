"""Test parsing of JSON exports and literal rows. The malformed inputs are intentional."""

import json
from datetime import date, datetime, timedelta, timezone

from opslake import Lake, jobs
from opslake.schema import EXPORT_FILES, ORDERS
from opslake.sources import exports
from opslake.sources.rows import rows_to_table
from tests.support import to_multiset, make_df

MALFORMED_BODIES = [
    "",
    "null",
    '[{"order_id": "A"}, {"order_',
    '[{"order_id": "A"}',
    '{"order_id": "A"}',
    '[{"order_id": "A"}, 2]',
    '[{"order_id": "A"}, ""]',
    '[{"order_id": "A"}, null]',
    '[[{"order_id": "A"}]]',
    '[{"order_id": "A"}] and more',
    '[{"order_id": "A"}]]',
    '[{"order_id": "A"}], []',
    '[{"order_id": "A"}], []]',
    '[{"order_id": "A"}][{"order_id": "B"}]',
    "[{'order_id': 'A'}]",
    '[{"order_id": NaN}]',
]


def make_order_files(spark, *bodies):
    rows = [(file_id, ORDERS.feed, body) for file_id, body in enumerate(bodies)]
    return make_df(spark, EXPORT_FILES.ddl, rows)


def test_malformed_file_yields_no_records_and_is_reported(spark):
    files_df = make_order_files(spark, *MALFORMED_BODIES, None, " [ ]\n")
    assert exports.parse_export_records(files_df, ORDERS).collect() == []
    assert exports.detect_schema_drift(files_df).collect() == []
    assert to_multiset(
        exports.find_unreadable_files(files_df).select("reason")
    ) == to_multiset(
        [("not_an_array_of_objects",)] * len(MALFORMED_BODIES) + [("no_body",)]
    )


def test_records_are_cast_but_not_normalized(spark):
    records = [{"status": " open", "order_id": 12345678901234567890, "Market": "X"}, {}]
    parsed_df = exports.parse_export_records(
        make_order_files(spark, json.dumps(records, indent=2)), ORDERS
    )
    assert to_multiset(
        parsed_df.select("seq", "order_id", "status", "market")
    ) == to_multiset(
        [(0, "12345678901234567890", " open", None), (1, None, None, None)]
    )


def test_timestamps_parse_as_utc_in_any_session_and_invalid_values_are_null(cluster):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    valid_values = [
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
        "2025-03-09T04:30:00+02:00",
    ]
    invalid_values = [
        "",
        "unknown",
        "2025",
        "now",
        "2025-02-30 00:00:00",
        "2025-13-40T25:61:00Z",
        17,
    ]
    body = json.dumps(
        [
            {"updated_at": value, "promised_date": value}
            for value in valid_values + invalid_values
        ]
    )
    rows = (
        exports.parse_export_records(make_order_files(cluster, body), ORDERS)
        .orderBy("seq")
        .collect()
    )
    assert [row.updated_at for row in rows] == [dst_gap_timestamp] * 3 + [None] * 7
    assert [row.promised_date for row in rows[3:]] == [None] * 7


def test_schema_drift_distinguishes_types_and_counts_files(spark):
    first = (
        '[{"order_id": "7", "x": null}, {"order_id": 7, "x": {}}, {"order_id": 1e400}]'
    )
    second = (
        '[{"order_id": 1.5, "Status": true, "x": []}, {"market": "a", "market": "b"}]'
    )
    assert to_multiset(
        exports.detect_schema_drift(make_order_files(spark, first, second)).drop(
            "entity"
        )
    ) == to_multiset(
        [
            ("order_id", "string", 1, 1, True),
            ("order_id", "number", 3, 2, True),
            ("market", "string", 1, 1, True),
            ("Status", "boolean", 1, 1, False),
            ("x", "object", 1, 1, False),
            ("x", "array", 1, 1, False),
        ]
    )


def test_ingests_json_directory_into_landing_log(spark, tmp_path, target):
    export_dir = tmp_path / "exports"
    (export_dir / ORDERS.feed).mkdir(parents=True)
    (export_dir / f"{ORDERS.feed}.json").write_text(
        '[\n{"order_id": "A", "rush": true}\n]'
    )
    (export_dir / ORDERS.feed / "later.json").write_text('[{"order_id": "B"}]')
    (export_dir / "invoices.json").write_text("[]")
    unreadable_df = jobs.import_export_folder(spark, str(export_dir), target)
    assert to_multiset(unreadable_df.select("file_id", "reason")) == to_multiset(
        [(1, "unknown_entity")]
    )
    jobs.bootstrap_landing(spark, target, target)
    landed_df = Lake(spark, target).read(ORDERS.log)
    assert to_multiset(landed_df.select("file_id", "order_id")) == to_multiset(
        [(2, "A"), (3, "B")]
    )

    inferred_df = exports.read_json_array(
        spark, str(export_dir / f"{ORDERS.feed}.json")
    )
    assert inferred_df.dtypes == [("order_id", "string"), ("rush", "boolean")]


def test_literal_rows_accept_timestamps_as_strings_or_datetimes(cluster):
    naive_noon = datetime(2025, 7, 1, 12)
    tz_aware_noon = datetime(2025, 7, 1, 7, tzinfo=timezone(timedelta(hours=-5)))
    rows = [
        {"updated_at": timestamp, "promised_date": date(2025, 7, 2)}
        for timestamp in (naive_noon, tz_aware_noon, "2025-07-01T12:00:00Z")
    ]
    orders_df = rows_to_table(cluster, rows, ORDERS.table)
    assert orders_df.dtypes == list(ORDERS.table.types.items())
    assert to_multiset(orders_df) == to_multiset(
        [(*[None] * 5, date(2025, 7, 2), naive_noon)] * 3
    )
