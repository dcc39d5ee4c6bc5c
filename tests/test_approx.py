"""The approximate analytics against exact counts: each estimate within its stated error."""

from __future__ import annotations

import math
import os

import duckdb

from farcast.plans import analytics
from farcast.sources.sql import reading_value


def exact(folder: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{os.path.join(folder, 'readings.parquet')}')")
    return con.execute(sql).fetchall()


def test_stations_per_day_within_stated_error(spark, mid_dir):
    got = {r["rec_date"]: (r["stations"], r["rows"]) for r in analytics.run_approx_stations_per_day(spark, mid_dir).collect()}
    want = exact(
        mid_dir,
        f"SELECT rec_date, count(DISTINCT stn_id) FILTER (WHERE {reading_value('value')} IS NOT NULL), count(*) "
        "FROM readings GROUP BY rec_date",
    )
    assert set(got) == {r[0] for r in want}
    close = 0
    for day, stations, rows in want:
        estimate, got_rows = got[day]
        assert got_rows == rows
        error = abs(estimate - stations) / max(stations, 1)
        assert error <= 0.15, (day, estimate, stations)
        close += error <= 0.05
    assert close >= 0.95 * len(want)


def test_element_quantiles_rank_within_one_percent(spark, mid_dir):
    got = {r["element"]: r for r in analytics.run_approx_element_quantiles(spark, mid_dir).collect()}
    values = exact(
        mid_dir,
        f"SELECT element, v FROM (SELECT element, {reading_value('value')} AS v FROM readings "
        "WHERE element IN ('TAVG', 'TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')) WHERE v IS NOT NULL AND v <> -999",
    )
    by_element: dict[str, list[float]] = {}
    for element, v in values:
        by_element.setdefault(element, []).append(v)
    assert set(got) == set(by_element)
    for element, vs in by_element.items():
        vs.sort()
        n = len(vs)
        row = got[element]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            # Ranks (1-based) that the returned value holds in the sorted data.
            first = vs.index(row[col]) + 1
            last = n - vs[::-1].index(row[col])
            assert first - 0.01 * n <= target <= last + 0.01 * n, (element, col, row[col], first, last, target)
