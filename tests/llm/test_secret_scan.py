"""All credentials in this module are synthetic test data."""

from __future__ import annotations

from hashlib import sha256

from rosterflow.llm.secret_scan import (
    OwnershipConfig,
    redact_secrets,
    scan_secrets,
    secret_spans,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
    write_documents,
)

HEX_TOKEN = "0123456789abcdef01234567"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "qW3eR5tY7uI9oP1aS2dF4gH6jK8lZ0xC"


def test_detects_spans_for_known_secret_patterns(spark, tmp_path):
    cases = {
        f'😀 Api_Key" = "{HEX_TOKEN}"': ("assign:2:38,hex:14:38", ",live:14:38"),
        f"{FAKE_AWS_ACCESS_KEY[:-1]} {HEX_TOKEN[:-1]} {HEX_TOKEN.upper()} token=short ſecret=abcdefg token\n=abcdefg": (
            "",
            "",
        ),
        f"secret={FAKE_AWS_ACCESS_KEY}": ("assign:0:27,access:7:27", ",live:7:27"),
        "token=token=abcdef": ("assign:0:18", ",live:6:18"),
        "token=token: abcdef": ("", ""),
        "password: changeme " + "a" * 30: ("assign:0:18,hex:19:49", ""),
        f"key {HIGH_ENTROPY_TOKEN}": ("", "live:4:36"),
        None: ("", ""),
    }
    rows = sorted(
        secret_spans(spark, write_documents(tmp_path, enumerate(cases))).collect()
    )
    for row, (base_spans, live_spans) in zip(rows, cases.values(), strict=True):
        counts = (base_spans.count(kind) for kind in ("assign", "access", "hex"))
        assert row[1:6] == (
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + live_spans,
        )


def test_assignment_span_includes_key_and_live_span_covers_only_value(spark, tmp_path):
    (row,) = secret_spans(
        spark,
        write_documents(
            tmp_path, [(1, f"{HEX_TOKEN}api_key: '{FAKE_AWS_ACCESS_KEY}'")]
        ),
    ).collect()
    assert row.base_sha256 == sha256(b"hex:0:25,assign:24:54,access:34:54").hexdigest()
    assert (
        row.spans == "hex:0:25,live:0:25,live:0:31,assign:24:54,access:34:54,live:34:54"
    )


def test_example_verdict_requires_owner_and_repository_thresholds(spark):
    rows = [(n, f"{n} {HEX_TOKEN}", None, f"owner {n % 3}") for n in range(4)]
    rows += [
        (n, f"{n} {FAKE_AWS_ACCESS_KEY}", None, ["one", None][n % 2])
        for n in range(10, 40)
    ]
    rows += [(None, HIGH_ENTROPY_TOKEN, None, owner) for owner in "abc" * 3]
    scanned_df = scan_secrets(
        documents(spark, rows),
        OwnershipConfig(example_repositories=4, example_owners=3),
    )
    findings_df = (
        scanned_df.selectExpr("inline(secrets)")
        .groupBy("kind", "repositories", "owners", "verdict")
        .count()
    )
    assert collect_sorted(findings_df) == [
        ("access", 30, 2, "live", 30),
        ("hex", 4, 3, "example", 4),
        ("random", 3, 3, "live", 9),
    ]


def test_redaction_modifies_only_secrets(spark):
    long_text = EDGE_CASE_ROWS[4][1]
    cases = {
        f"é token=x{HEX_TOKEN}y, {FAKE_AWS_ACCESS_KEY}.": "é token=[REDACTED], [REDACTED]."
    }
    cases[f"{long_text} {HEX_TOKEN}"] = f"{long_text} [REDACTED]"
    docs_df = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS + [(None, text) for text in cases] * 2)
    )
    redacted_df = redact_secrets(docs_df)
    rows = redacted_df.collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        EDGE_CASE_ROWS + [(None, text) for text in cases.values()] * 2
    )
    assert redacted_df.columns == docs_df.columns and preserves_colliding_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
