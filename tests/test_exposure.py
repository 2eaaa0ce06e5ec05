"""Exposure between surveys equals its SQL definition, and a plain loop over days and months."""

from __future__ import annotations

import datetime as dt

import pytest

from pavelab.operators.asof import latest_at
from pavelab.plans.exposure import SURVEY_INTERVAL_EXPOSURE_SQL, interval_exposure, survey_interval_exposure
from pavelab.sources import RAW_SCHEMAS
from sqlcheck import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_its_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(survey_interval_exposure(spark, folder), duck(folder), SURVEY_INTERVAL_EXPOSURE_SQL)


def test_latest_row_at_each_point(spark):
    series = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), (None, 1, "z")], "k string, t int, v string")
    points = spark.createDataFrame([("a", 0, 1), ("a", 1, 2), ("a", 4, 3), ("a", 9, 4), ("b", 9, 5), (None, 9, 6), ("a", None, 7)], "k string, t int, n int")
    found = {r.n: r.latest and r.latest.v for r in latest_at(points, series, ["k"], "t").collect()}
    assert found == {1: None, 2: "x", 3: "x", 4: "y", 5: None, 6: None, 7: None}


def test_equals_a_loop_over_days_and_months(spark):
    dates = [dt.date(2003, 12, 30), dt.date(2004, 3, 1), dt.date(2004, 3, 20), dt.date(2007, 1, 5)]
    depths = [4.0, 5.0, 7.5, 6.0]
    rutting = [(1, "Ohio", "113", 1, f"{d:%m/%d/%Y}", y) for d, y in zip(dates, depths)] * 2
    grid = [(9, 1, "0113", 0.0, 0.0, 0.0), (8, 1, " 113", 0.0, 0.0, 0.0)]
    rain = [(9, y, m, 10.0 * m, 0.0, 1) for y in (2004, 2005) for m in range(1, 13)] + [(8, 2004, 2, 50.0, 0.0, 1)]
    frost = [(9, y, m, 0.0, 0.0, m) for y in (2004, 2006) for m in range(1, 13)]
    trucks = {2003: 100, 2004: 200, 2006: 300}
    traffic = [(1, "Ohio", "113", 1, y, *[n // 10] * 10) for y, n in trucks.items()] + [(1, "Ohio", "0113", 1, 2005, None, *[1] * 9)]

    def table(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    found = interval_exposure(
        table("rutting", rutting), {"precipitation": table("precipitation", rain), "temperature": table("temperature", frost)},
        table("grid_section", grid), table("traffic_annual", traffic),
    ).orderBy("from_date").collect()
    assert len(found) == 3
    for r, start, end, change in zip(found, dates, dates[1:], [1.0, 2.5, -1.5]):
        days = [start + dt.timedelta(n + 1) for n in range((end - start).days)]
        months = {(d.year, d.month) for d in days if d.year == 2004} - {(start.year, start.month)}
        counted = [trucks[d.year] for d in days if d.year in trucks]
        assert (r.depth_change, r.months_known, r.days_known, r.trucks) == (change, len(months), len(counted), sum(counted))
        want = sum(35.0 if m == 2 else 10.0 * m for _, m in months), sum(m for _, m in months)
        assert (r.precipitation, r.freeze_thaw) == (want if months else (None, None))
