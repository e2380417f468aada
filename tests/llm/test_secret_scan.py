"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import re
import time

import pytest

from opslake.llm import queries
from opslake.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import to_multiset

HEX = "0123456789abcdef" * 2


def extract_secrets(text: str) -> list[tuple]:
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'📶 TOKEN = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("id AKIA0123456789AB, not AKIA0123456789A", [("access", "AKIA0123456789AB")]),
        (HEX[1:], []),
        ("toKen=abcdefgh", []),
        ('{"clientSecret": "two w0rds"}', [("literal", "two w0rds")]),
        ("db.pwd: str = 'p@ss-w0rd'", [("literal", "p@ss-w0rd")]),
        ("env['DB_PASS'] => `h0rse$taple`", [("literal", "h0rse$taple")]),
        ("<passphrase>c0rrect!</passphrase>", [("literal", "c0rrect!")]),
        ("deploy --auth abc123def --verbose", [("literal", "abc123def")]),
        ('#define SIGNING_KEY "k3y*k3y*"', [("literal", "k3y*k3y*")]),
        ('url = "db://host/?user=me&pwd=hunter22&x=1"', [("literal", "hunter22")]),
        ('private_key = """line 1\nline 2"""', [("literal", "line 1\nline 2")]),
        (
            "a = 'fr0nt'\nb = a + 'b4ck'\nother = 'unused1'\npassword = b",
            [("propagated", "fr0nt"), ("propagated", "b4ck")],
        ),
        (
            'A=fr0nt\nexport DB_PWD="${A}-b4ck"',
            [("propagated", "fr0nt"), ("literal", "-b4ck")],
        ),
        (
            "k = 'fr0nt'\nk += 'b4ck'\nauth = k",
            [("propagated", "fr0nt"), ("propagated", "b4ck")],
        ),
        ("a = 'first111'\na = 'second22'\npwd = a", [("propagated", "second22")]),
        ('link = "Host=db;Pwd=hunter22;" + more + "x"', [("literal", "hunter22")]),
        ("define('DB_PASSWORD', 'h0rse!x');", [("literal", "h0rse!x")]),
        ('found = os.getenv("DB_PWD", "hunter22")', [("literal", "hunter22")]),
        ('source.setPassword("hunter22")', [("literal", "hunter22")]),
        ("get('status', auth='hunter22')", [("literal", "hunter22")]),
        ("user.set_login(pwd=hunter22)", [("literal", "hunter22")]),
        ("user.set_login(pwd='hunter22')", [("literal", "hunter22")]),
        (
            "a = 'fr0nt1'\nmap.put('a', 'other22')\nmap.put('pwd', a)",
            [("propagated", "fr0nt1")],
        ),
        ('props.put("password", input2); select("password", "user_name")', []),
        ('<add key="ApiKey" value="k3y*k3y*"/>', [("literal", "k3y*k3y*")]),
        ("- name: DB_PASSWORD\n  value: hunter22", [("literal", "hunter22")]),
        ('{"name":"auth","value":"hunter22"}', [("literal", "hunter22")]),
        ("- name: DB_HOST\n  value: db-01.local", []),
        (
            "private_key: |\n  line 1\n  line 2\nport: 1",
            [("literal", "line 1\n  line 2")],
        ),
        ("app.ini: |-\n  user=me\n  pwd=hunter22\nport: 1", [("literal", "hunter22")]),
        ("pwd = a\na = 'later111'", []),
        ("pwd=${FROM_VAULT}\nauth = load(42)\npass: '<your password>'", []),
        ("public_key = 'abc123def'\nmax_tokens = 123456\nif pwd == other1:", []),
        ("The password: forgot it. A compass = 'north123'", []),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert extract_secrets(text) == expected


def test_propagated_literal_reports_sensitive_variable_name():
    (secret,) = find_secrets("x = 's3cr3t!'; y = x; apiKey = y")
    assert (secret.name, secret.score) == ("apiKey", 1.0)


@pytest.mark.parametrize(
    "unit",
    [
        *("a=", "a:", "a", 'a="', "a = a + a\n", "s += 'x1'\n", "<a>", "-"),
        *("a: |\n ", "key:", "setA(", "put('a', ", "a='b=1' + ", "set."),
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    find_secrets("a = 'seed1'\n" + unit * 40_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 100_000 + "pwd='l4st one'"
    scanned = scan_secrets(make_documents(spark, [*edge_case_rows(), (99, long_text)]))
    secret_counts = [(row.doc_id, len(row.secrets)) for row in scanned.collect()]
    assert to_multiset(secret_counts) == to_multiset(
        [*((doc_id, 0) for doc_id, _ in edge_case_rows()), (99, 1)]
    )
    assert scan_secrets(make_documents(spark, [])).isEmpty()


def test_detects_secret_in_standalone_function_call(spark):
    (row,) = scan_secrets(make_documents(spark, [(1, "setPwd('hunter22')")])).collect()
    assert [(secret.name, secret.start, secret.end) for secret in row.secrets] == [
        ("setPwd", 8, 16)
    ]


def test_redaction_masks_overlapping_secrets_once_and_keeps_other_columns(spark):
    rows = redact_secrets(
        make_documents(spark, [(1, f"é token={HEX} end"), (2, None)])
    ).collect()
    assert [row.text for row in rows] == ["é token=[SECRET] end", ""]
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # Synthetic cases: (text, match counts, pattern spans, extra spans added by the lexer).
    cases = [
        (f'📶 TOKEN = "{HEX}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        ("my_api_key: AKIA0123456789AB", (1, 1, 0), "assign:3:28,access:12:28", ""),
        (
            "secret=abcdefgh passwd':'12345678'",
            (2, 0, 0),
            "assign:0:15,assign:16:33",
            "",
        ),
        ('pwd = "token=abcdefgh"', (1, 0, 0), "assign:7:21", ",literal:7:21"),
        ("token=abcdefg", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs = make_documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, queries.secret_spans(spark, str(tmp_path)).collect())) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + lexer_spans,
        )
        for doc_id, (_, counts, base_spans, lexer_spans) in enumerate(cases)
    ]


def test_query_reports_all_pattern_matches_on_sample_data(spark, sample):
    assign_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = dict(
        assign=(assign_pattern, 2, 8),
        access=("AKIA[A-Z0-9]+", 0, 16),
        hex=("[0-9a-f]+", 0, 32),
    )
    results = {
        row.doc_id: row for row in queries.secret_spans(spark, str(sample)).collect()
    }
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        base_spans = [span for _, span in sorted(spans, key=lambda span: span[0])]
        row = results[doc_id]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in patterns
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
    assert any(row.spans for row in results.values())
