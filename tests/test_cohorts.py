"""Cohort search against a search row by row, on made-up facts and concepts."""

from __future__ import annotations

import pytest

from wardhouse.plans.analytics import cohort_search

CONCEPTS = [("1", "Red Cells"), ("2", "Red Wine"), ("2", "Chronic pain"), ("3", "chronic pain"), ("4", None), ("5", "Platelets")]
FACTS = [(10, 1, "1"), (10, 1, "1"), (10, 1, "2"), (11, 1, "2"), (11, 1, "5"), (12, 2, "3"), (12, 2, "4"), (13, 2, "9"), (14, 3, "1")]


@pytest.mark.parametrize(("wanted", "unwanted"), [(["Red"], []), (["Red", "Chronic"], ["Platelets"]), ([], ["Red"]), ([], []), (["Red", "Red"], ["Red C"])])
def test_search_by_names(spark, wanted, unwanted):
    want = set()
    for stay in {f[:2] for f in FACTS}:
        names = [[n for c, n in CONCEPTS if c == code and n] for e, p, code in FACTS if (e, p) == stay]
        has = lambda b: any(n.startswith(b) for own in names for n in own)
        if all(map(has, wanted)) and not any(map(has, unwanted)):
            want.add((*stay, sum(any(n.startswith(b) for n in own for b in wanted) for own in names)))
    facts = spark.createDataFrame(FACTS, "encounter_num bigint, patient_num bigint, concept_cd string")
    found = cohort_search(facts, spark.createDataFrame(CONCEPTS, "concept_cd string, name_char string"), wanted, unwanted)
    assert {tuple(r) for r in found.collect()} == want
