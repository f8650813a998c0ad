"""Every job runs to completion on the small copy of the tables that holds NULLs, repeated rows
and repeated keys, and keeps the keys it promises unique."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from panelflow import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)

UNIQUE_KEYS = {
    "modal_classification": ["material_key"],
    "stock_buckets": ["material_id"],
    "delivery_rollup": ["order_id", "line_no"],
    "invoice_rollup": ["order_id", "line_no"],
    "line_document_summary": ["order_id", "line_no"],
    "order_fulfilment": ["order_id"],
    "export_order_stage": ["order_key"],
    "demand_by_centre": ["material_id", "centre"],
    "suggest_pack_size": ["material_id"],
    "order_line_current_state": ["order_id", "line_no"],
    "line_documents_stream": ["order_id", "line_no"],
    "hourly_document_counts_stream": ["hour_start", "target_type"],
    "document_chain_closure": ["order_id", "line_no", "document_id"],
    "customs_top_exporters": ["destination", "year", "rank"],
}


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    rows = result.count()
    assert rows >= 0
    key = UNIQUE_KEYS.get(name)
    if key:
        dup = result.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
        assert dup == 0, f"{name} repeats a key"
