"""The warehouse on the hand-made dataset: known values for every edge case."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.golden import golden_frames
from wardhouse.plans import analytics as A
from wardhouse.plans import dimensions as D
from wardhouse.plans import reports as R
from wardhouse.plans.model import StarModel


@pytest.fixture(scope="module")
def model(spark):
    return StarModel(golden_frames(spark))


def test_report_values_and_order(model):
    rows = R.transfusion_report(model.fact_observation, model.dim_date, model.dim_concept).collect()
    assert [tuple(r) for r in rows] == [
        (10, 2, Decimal("625.46000"), 1.8333),  # 90 whole minutes + 20 minutes; 'Fluids' row counts
        (11, 1, Decimal("300.00000"), -8758.0),  # over New Year on the rebased calendar
        (20, 1, Decimal("280.00000"), -22.0),  # into February 29, folded back a day
    ]


def test_report_on_source_clock(model):
    rows = R.transfusion_report(model.fact_observation, model.dim_date, model.dim_concept, clock="source")
    assert [(r.encounter_num, r.total_procedures_time_hours) for r in rows.collect()] == [
        (10, 1.8333), (11, 2.0), (20, 2.0),
    ]


def test_unknown_product_gives_no_rows(model):
    report = R.transfusion_report(model.fact_observation, model.dim_date, model.dim_concept, name="packed red blood cells")
    assert report.count() == 0


def test_ambiguous_product_fails(spark):
    from tests.golden import golden_rows

    rows = golden_rows()
    rows["d_items"][1] = (101, "Packed Red Blood Cells", None, "inputevents", "Blood Products", "mL", "Solution", None, None)
    m = StarModel(golden_frames(spark, rows))
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS|more than one row"):
        R.transfusion_report(m.fact_observation, m.dim_date, m.dim_concept).collect()


def test_rebased_calendar(model):
    got = {r.full_date: r for r in model.dim_date.collect()}
    cases = {
        "2149-06-01 10:00:00": ("2012-06-01 10:00:00", 6, 2),
        "2150-12-31 23:00:00": ("2013-12-31 23:00:00", 3, 4),
        "2151-01-01 01:00:00": ("2013-01-01 01:00:00", 3, 1),
        "2152-02-29 01:00:00": ("2013-02-28 01:00:00", 5, 1),
    }
    for full, (rebased, weekday, quarter) in cases.items():
        row = got[datetime.fromisoformat(full)]
        assert row.rebased_ts == datetime.fromisoformat(rebased)
        assert (row.day_of_week, row.quarter) == (weekday, quarter)
    feb29 = got[datetime.fromisoformat("2152-02-29 01:00:00")]
    assert feb29.corrected_date == datetime.fromisoformat("2152-02-28 01:00:00")


def test_date_keys_are_dense_in_instant_order(model, spark):
    rows = model.dim_date.orderBy("full_date").collect()
    assert [r.date_id for r in rows] == list(range(1, len(rows) + 1))
    src = golden_frames(spark)
    expected = set()
    for table, cols in D.INSTANT_COLUMNS.items():
        for r in src[table].collect():
            for c in cols:
                v = r[c]
                if v is not None:
                    expected.add(v if isinstance(v, datetime) else datetime(v.year, v.month, v.day))
    assert {r.full_date for r in rows} == expected


def test_patient_dimension_takes_first_admission(model):
    got = {r.subject_id: (r.insurance, r.marital_status) for r in model.dim_patient.collect()}
    assert got == {1: ("Other", None), 2: ("Other", "SINGLE")}


def test_dimension_sizes(model):
    assert model.dim_provider.count() == 2
    assert {r.itemid for r in model.dim_blood_product.collect()} == {100, 101}
    assert model.dim_concept.count() == 7
    assert model.dim_diagnosis.count() == 3


def test_fact_part_sizes(model):
    assert model.fact_measurements("patient").count() == 9
    assert model.fact_measurements("admission").count() == 5
    assert model.fact_diagnoses("code").count() == 2
    assert model.fact_diagnoses("admission").count() == 1
    assert model.fact_transfusions.count() == 5
    assert model.fact_observation.count() == 16


def test_diagnosis_cohort_ignores_version(model):
    rows = {(r.encounter_num, r.concept_cd) for r in model.fact_diagnoses("code").collect()}
    assert rows == {(10, "A01_9"), (21, "A01_10")}


def test_transfusion_measures_rounded(model):
    q = {r.quantity_num for r in model.fact_transfusions.collect()}
    assert Decimal("275.46000") in q


def test_null_unit_becomes_discharge_provider(spark):
    from tests.golden import golden_rows

    rows = golden_rows()
    rows["transfers"][0] = (1, 10, 1, "admit", None, datetime(2150, 3, 1, 8), datetime(2150, 3, 5, 12))
    m = StarModel(golden_frames(spark, rows))
    assert "discharge" in {r.careunit for r in m.dim_provider.collect()}
    # Facts look up the raw NULL unit and miss: admission 10's transfusions drop out.
    assert {r.encounter_num for r in m.fact_transfusions.collect()} == {11, 20}


def test_repeated_admit_transfer_doubles_facts(spark):
    from tests.golden import golden_rows

    rows = golden_rows()
    rows["transfers"].append(rows["transfers"][0])
    m = StarModel(golden_frames(spark, rows))
    assert m.fact_transfusions.where("encounter_num = 10").count() == 4


def test_overlaps_counted_without_pairs(spark):
    from tests.golden import golden_rows

    rows = golden_rows()
    base = list(rows["inputevents"][0])
    extra = []
    # Made-up events of admission 10 with tricky bounds: a zero-length event inside
    # another one, a touching pair, an event that ends before it starts, and a copy.
    for oid, s, e in [
        (2001, "2150-03-03 10:00:00", "2150-03-03 12:00:00"),
        (2002, "2150-03-03 11:00:00", "2150-03-03 11:00:00"),
        (2003, "2150-03-03 12:00:00", "2150-03-03 13:00:00"),
        (2004, "2150-03-03 12:30:00", "2150-03-03 12:00:00"),
        (2005, "2150-03-03 23:30:00", "2150-03-04 00:30:00"),
        (2006, "2150-03-04 00:00:00", "2150-03-04 00:10:00"),
    ]:
        r = base.copy()
        r[3], r[6], r[7] = oid, datetime.fromisoformat(s), datetime.fromisoformat(e)
        extra.append(tuple(r))
    rows["inputevents"] += extra + [extra[0]]
    frames = golden_frames(spark, rows)
    m = StarModel(frames)
    got = A.overlapping_infusions(frames["inputevents"], m.dim_blood_product).collect()
    evs = [(r[3], r[6], r[7]) for r in set(rows["inputevents"]) if r[1] == 10 and r[5] in (100, 101) and r[7] >= r[6]]
    pairs = [
        (a, b) for i, a in enumerate(evs) for b in evs[i + 1:] if a[1] < b[2] and b[1] < a[2]
    ]
    involved = {x[0] for p in pairs for x in p}
    assert [(r.hadm_id, r.overlapping_pairs, r.events_involved) for r in got] == [(10, len(pairs), len(involved))]
