"""Every report with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from conftest import data_root
from support import assert_same_rows, duckdb_rows
from salesmart.plans import reports
from salesmart.plans.reference_sql import REFERENCE_SQL

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    df = getattr(reports, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
