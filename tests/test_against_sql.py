"""Each job that has a SQL statement of its result beside its code must return the same rows,
as a multiset, as that SQL run by DuckDB over the same input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import panelflow
from panelflow import jobs
from tests.conftest import duck
from tests.frames import diff, duck_rows, same_rows, spark_rows

SQL_FILES = sorted(Path(panelflow.__file__).parent.rglob("*.sql"))


def test_every_statement_names_a_job():
    assert SQL_FILES
    for path in SQL_FILES:
        assert hasattr(jobs, path.stem), path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_sql(spark, path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = getattr(jobs, path.stem)(spark, data_dir)
    expected = duck(data_dir).sql(path.read_text())
    assert [c.lower() for c in result.columns] == [c.lower() for c in expected.columns]
    got, want = spark_rows(result), duck_rows(expected)
    assert same_rows(got, want), diff(got, want)
