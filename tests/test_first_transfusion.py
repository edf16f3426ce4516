"""Time to first transfusion on small rows built here, including odd ones."""

from __future__ import annotations

from datetime import datetime

from wardhouse.plans.analytics import time_to_first_transfusion


def test_missing_repeated_and_early_admissions(spark):
    # made-up rows: item 1 is a blood product, item 2 is not
    events = spark.createDataFrame(
        [
            (1, 10, 100, datetime(2020, 1, 1, 6)),
            (1, 10, 100, datetime(2020, 1, 1, 3)),
            (2, 10, 100, datetime(2020, 1, 1, 1)),
            (1, 11, 101, datetime(2020, 2, 1, 0)),
            (1, 12, 102, datetime(2020, 3, 1, 0)),
            (1, None, 103, datetime(2020, 4, 1, 0)),
            (1, 13, 104, None),
        ],
        "itemid int, hadm_id long, subject_id long, starttime timestamp",
    )
    products = spark.createDataFrame([(1,)], "itemid int")
    admissions = spark.createDataFrame(
        [
            (10, datetime(2020, 1, 1, 0)),
            (10, datetime(2020, 1, 1, 2)),
            (11, datetime(2020, 2, 1, 12)),
            (13, datetime(2020, 5, 1, 0)),
        ],
        "hadm_id long, admittime timestamp",
    )
    got = {r["hadm_id"]: r for r in time_to_first_transfusion(events, products, admissions).collect()}
    assert sorted(got) == [10, 11, 12, 13]
    assert got[10]["blood_events"] == 2 and got[10]["hours_to_first_transfusion"] == 3.0
    assert got[11]["hours_to_first_transfusion"] == -12.0
    assert got[12]["admittime"] is None and got[12]["hours_to_first_transfusion"] is None
    assert got[13]["first_transfusion"] is None and got[13]["blood_events"] == 1
