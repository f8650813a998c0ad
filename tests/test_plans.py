"""Physical plans of every job: no Python evaluation, no cartesian or nested-loop joins, no
window without a partition key, and filters on plain columns reach the scan."""

from __future__ import annotations

import re

import pytest

from panelflow import jobs
from tests.test_odd_rows import JOBS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that run their own stream or fit a model while building; their plans are checked by
# the tests of their parts.
SKIPPED = {"order_line_current_state", "line_documents_stream", "hourly_document_counts_stream",
           "lost_sale_risk_model"}


@pytest.mark.parametrize("name", [n for n in JOBS if n not in SKIPPED])
def test_plan_has_no_slow_path(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for token in FORBIDDEN:
        assert token not in plan, f"{name} plans {token}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, f"{name} has a window without partition key"


def test_scope_filter_reaches_the_header_scan(spark, sf0001):
    plan = jobs.scoped_order_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    header_scan = [line for line in plan.splitlines() if "order_header.parquet" in line][0]
    assert "EqualTo(order_type,ZPN)" in header_scan
    assert "partners" not in header_scan.split("ReadSchema")[0]
