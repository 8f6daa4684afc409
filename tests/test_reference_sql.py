"""Every job that has reference SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import pytest

from hirelens.jobs import JOBS
from hirelens.plans.sql import oracle_queries
from tests.compare import as_rows, diff, duck, same_rows
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder):
    src = data_dir(folder)
    df = JOBS[name](spark, src)
    got = df.collect()
    con = duck(src)
    cur = con.execute(ORACLES[name])
    want = cur.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    a, b = as_rows(got), as_rows(want)
    assert len(a) == len(b) and same_rows(a, b), diff(a, b)
