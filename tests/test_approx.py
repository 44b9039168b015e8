"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest

from workshop_samples import data_dir, duck
from wrenchworks import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cost_quantiles_are_within_rank_error(spark, scale):
    con = duck(data_dir(scale))
    costs = {}
    for service_type, cost in con.sql(
        "SELECT upper(trim(service_type)), service_cost + material_cost FROM service_records "
        "WHERE service_cost + material_cost IS NOT NULL"
    ).fetchall():
        costs.setdefault(service_type, []).append(cost)
    got = {r["service_type"]: r for r in jobs.approx_service_cost_quantiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(costs)
    for group, values in costs.items():
        values.sort()
        n = len(values)
        row = got[group]
        assert row["n"] == n
        for share, column in ((50, "p50"), (90, "p90")):
            target = math.ceil(share / 100 * n)
            allowed = 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == row[column]]
            assert ranks, (group, column)
            assert min(abs(r - target) for r in ranks) <= allowed, (group, column, target, ranks[:3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_vehicles_within_five_percent(spark, scale):
    exact = dict(
        duck(data_dir(scale))
        .sql(
            "SELECT team_id, count(DISTINCT vehicle_id) FROM part_usage WHERE team_id IS NOT NULL GROUP BY team_id"
        )
        .fetchall()
    )
    got = {r["team_id"]: r["vehicles"] for r in jobs.approx_distinct_vehicles_per_team(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for team, n in exact.items():
        assert abs(got[team] - n) <= 0.05 * n, (team, got[team], n)
