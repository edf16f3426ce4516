"""Approximate queries against exact answers computed from the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wardhouse import jobs
from wardhouse.plans.model import StarModel
from wardhouse.sources.tables import load_sources


@pytest.fixture(scope="module")
def model(spark, sf001):
    return StarModel(load_sources(spark, sf001))


def test_distinct_patients_within_five_percent(model):
    from wardhouse.plans import analytics as A

    fact = model.fact_observation
    est = {r.concept_cd: r.patients for r in A.approx_distinct_patients_per_concept(fact).collect()}
    exact = {
        r.concept_cd: r.n
        for r in fact.groupBy("concept_cd").agg(F.count_distinct("patient_num").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_volume_quantiles_are_observed_values_of_the_right_rank(model):
    from wardhouse.plans import analytics as A

    facts = model.fact_transfusions
    got = A.approx_transfusion_volume_quantiles(facts).collect()
    values = {}
    for r in facts.where(F.col("quantity_num").isNotNull()).collect():
        values.setdefault(r.concept_cd, []).append(float(r.quantity_num))
    assert {(r.concept_cd, r.q) for r in got} == {(c, q) for c in values for q in (0.5, 0.9, 0.99)}
    for r in got:
        vs = sorted(values[r.concept_cd])
        n = len(vs)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks, (r.concept_cd, r.value)
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_items_are_the_most_frequent(spark, sf001):
    got = jobs.approx_top_items(spark, sf001).collect()
    ie = load_sources(spark, sf001)["inputevents"]
    exact = sorted((r["count"] for r in ie.groupBy("itemid").count().collect()), reverse=True)
    assert len(got) == 10
    assert sorted((r.rows for r in got), reverse=True) == exact[:10]
