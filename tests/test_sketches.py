"""Approximate statistics checked against exact answers computed in DuckDB."""

from __future__ import annotations

import bisect
from collections import defaultdict

from ledgerline import jobs, jobs_sql
from tests.compare import duck


def test_distinct_ids_within_bound(spark, tables):
    con = duck(tables)
    sql = f"WITH {jobs_sql.PREPARED_SHEET_ROWS} SELECT product, count(DISTINCT id), count(*) FROM cleaned GROUP BY product"
    exact = {p: (d, n) for p, d, n in con.sql(sql).fetchall()}
    got = {r.product: (r.ids_estimate, r.rows) for r in jobs.approx_distinct_ids_per_product(spark, tables).collect()}
    assert set(got) == set(exact)
    for product, (distinct, rows) in exact.items():
        estimate, counted = got[product]
        assert counted == rows
        if distinct <= 100:
            assert estimate == distinct
        else:
            assert abs(estimate - distinct) <= 0.05 * distinct


def test_total_quantiles_within_rank_bound(spark, tables):
    con = duck(tables)
    values = defaultdict(list)
    for category, total in con.sql(
        "SELECT category, totalprice FROM food_sales WHERE totalprice IS NOT NULL"
    ).fetchall():
        values[category].append(total)
    got = {r.category: r for r in jobs.approx_total_quantiles_by_category(spark, tables).collect()}
    assert set(got) == set(values)
    for category, data in values.items():
        data.sort()
        n = len(data)
        row = got[category]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in data
            at_or_below = bisect.bisect_right(data, v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1
