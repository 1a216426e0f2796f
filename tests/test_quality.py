from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rosterflow.plans.quality.audits import orphan_audit
from rosterflow.sinks.tables import StoredTable
from rosterflow.sources.tables import read_table
from tests.building import numbered
from tests.comparing import collect_sorted


def test_orphan_audit_publishes_orphaned_and_malformed_rows(spark, source, output):
    owners = numbered(
        *((5, "_customer_user", value) for value in (" 01", "2", "guest", "00", ""))
    )
    orphan_audit(
        spark,
        source(
            users=[(1,)], posts=[(5,)], post_meta=owners, login_log=[(8, 3), (9, 0)]
        ),
        output,
    )
    assert collect_sorted(StoredTable(spark, output).read()) == [
        ("login_log.uid", 8, "3", "orphaned"),
        ("post_meta._customer_user", 2, "2", "orphaned"),
        ("post_meta._customer_user", 3, "guest", "malformed"),
    ]
