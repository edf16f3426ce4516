"""Courses of linked infusion orders, the forecast of blood need, and connected components."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardhouse import jobs
from wardhouse.operators.components import connected_components


def _courses(rows, blood):
    """Courses of (orderid, linkorderid, itemid, hadm_id, starttime, endtime) rows by merging labels one link at a time."""
    label = {i: i for r in rows for i in r[:2] if i is not None}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for own, named, *_ in rows:
        if own is not None and named is not None:
            low, high = sorted((root(own), root(named)))
            label[high] = low
    found = {}
    for r in rows:
        if r[0] is not None:
            found.setdefault(root(r[0]), []).append(r)
    return {
        (
            min(r[0] for r in c), len({r[0] for r in c}), len({r[0] for r in c if r[2] in blood}), len({r[3] for r in c if r[3] is not None}),
            min((r[4] for r in c if r[4]), default=None), max((r[5] for r in c if r[5]), default=None),
        )
        for c in found.values()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_courses_equal_merging_one_by_one(spark, sf0001, folder):
    source = os.path.join(os.path.dirname(sf0001), folder)
    events = jobs.model(spark, source).src["inputevents"]
    rows = [tuple(r) for r in events.select("orderid", "linkorderid", "itemid", "hadm_id", "starttime", "endtime").collect()]
    blood = {r["itemid"] for r in jobs.dim_blood_product(spark, source).collect()}
    found = [tuple(r) for r in jobs.linked_infusion_orders(spark, source).collect()]
    assert len(found) == len(set(found)) and set(found) == _courses(rows, blood)


def test_forecast_is_no_worse_than_the_overall_share(spark, sf001):
    found = jobs.transfusion_need_forecast(spark, sf001).cache()
    admissions = jobs.model(spark, sf001).src["admissions"]
    n = admissions.count()
    newest = {r["hadm_id"] for r in admissions.orderBy(F.desc("admittime"), F.desc("hadm_id")).limit(-(-n // 5)).collect()}
    rows = found.collect()
    assert {r["hadm_id"] for r in rows} == newest and len(rows) == len(newest)
    learned = jobs.blood_admissions(spark, sf001).select("hadm_id").distinct()
    share = learned.where(~F.col("hadm_id").isin(newest)).count() / (n - len(newest))
    error = lambda forecast: sum((forecast(r) - r["transfused"]) ** 2 for r in rows) / len(rows)
    assert error(lambda r: r["probability"]) <= error(lambda r: share) + 0.02


def test_components_of_a_path(spark):
    path = [1, 9, 2, 8, 3, 7, 4, 6, 5]
    links = spark.createDataFrame([*zip(path, path[1:], strict=False), (20, 21), (30, 30), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(n, 1) for n in path} | {(20, 20), (21, 20)}
