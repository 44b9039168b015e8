"""Every job with reference SQL returns exactly what DuckDB returns for that SQL."""

from __future__ import annotations

import pytest

from workshop_samples import SQL_DIR, data_dir, duck, normalized_rows
from wrenchworks import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, scale, con, name):
    got = normalized_rows(getattr(jobs, name)(spark, data_dir(scale)).collect())
    want = normalized_rows(con.sql((SQL_DIR / f"{name}.sql").read_text()).fetchall())
    assert len(got) == len(want)
    assert got == want
