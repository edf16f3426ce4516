"""Results never depend on the session time zone, even inside a daylight-saving gap."""

from __future__ import annotations

from datetime import datetime

from tests.golden import golden_frames, golden_rows
from wardhouse.plans import reports as R
from wardhouse.plans.model import StarModel


def _rows(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = golden_rows()
        base = list(rows["inputevents"][0])
        # A made-up transfusion whose rebased times (2013-03-10 02:30 to 04:00)
        # straddle the New York spring-forward gap: 90 minutes, not 30.
        base[3], base[6], base[7] = 3001, datetime(2163, 3, 10, 2, 30), datetime(2163, 3, 10, 4, 0)
        rows["inputevents"].append(tuple(base))
        m = StarModel(golden_frames(spark, rows))
        report = [tuple(r) for r in R.transfusion_report(m.fact_observation, m.dim_date, m.dim_concept).collect()]
        dates = sorted(tuple(r) for r in m.dim_date.collect())
        return report, dates
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_same_results_in_utc_and_new_york(spark):
    utc = _rows(spark, "UTC")
    ny = _rows(spark, "America/New_York")
    assert utc == ny
    report = {r[0]: r for r in utc[0]}
    assert report[10][3] == round((90 + 20 + 90) / 60, 4)
