"""Streaming jobs over made-up arrival files, stopped and restarted part way."""

from __future__ import annotations

import tempfile
from datetime import date

from tests.golden import golden_frames, golden_rows
from wardhouse.plans import reports as R
from wardhouse.plans.analytics import care_unit_at_infusion
from wardhouse.plans.model import StarModel
from wardhouse.sources.layers import Layer
from wardhouse.sources.schemas import SOURCE_DDL
from wardhouse.streaming import jobs as S


def _arrive(spark, folder, table, rows):
    spark.createDataFrame(rows, SOURCE_DDL[table]).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_is_exactly_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="wardhouse-stream-")
    rows = golden_rows()["inputevents"]
    rows = rows + [rows[0]]  # a repeated input row stays repeated
    arrivals, raw, ck = f"{work}/in", f"{work}/raw", f"{work}/ck"
    _arrive(spark, arrivals, "inputevents", rows[:3])
    S.ingest_inputevents(spark, arrivals, raw, ck)
    S.ingest_inputevents(spark, arrivals, raw, ck)  # restart with nothing new
    _arrive(spark, arrivals, "inputevents", rows[3:5])
    _arrive(spark, arrivals, "inputevents", rows[5:])
    landed = S.ingest_inputevents(spark, arrivals, raw, ck)
    expected = spark.createDataFrame(rows, SOURCE_DDL["inputevents"])
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_streamed_report_equals_batch_report(spark):
    work = tempfile.mkdtemp(prefix="wardhouse-stream-")
    frames = golden_frames(spark)
    m = StarModel(frames)
    static = {
        "blood_products": m.dim_blood_product, "transfers": frames["transfers"],
        "providers": m.dim_provider, "date_dim": m.dim_date, "run_ts": m.run_ts,
    }
    code = S.concept_code_for(m.dim_concept)
    rows = golden_rows()["inputevents"]
    arrivals = f"{work}/in"

    def run():
        facts = S.fact_stream(S.read_arrivals(spark, arrivals, "inputevents"), **static)
        return S.transfusion_report(spark, facts, m.dim_date, code, f"{work}/out", f"{work}/ck")

    _arrive(spark, arrivals, "inputevents", rows[3:])  # later rows first
    run()
    _arrive(spark, arrivals, "inputevents", rows[:3])
    streamed = [tuple(r) for r in run().collect()]
    batch = [tuple(r) for r in R.transfusion_report(m.fact_observation, m.dim_date, m.dim_concept).collect()]
    assert streamed == batch


def test_late_older_measurement_never_replaces_newer(spark):
    work = tempfile.mkdtemp(prefix="wardhouse-stream-")
    arrivals = f"{work}/in"
    _arrive(spark, arrivals, "omr", [(1, date(2150, 2, 1), 1, "Weight (Lbs)", "148")])
    S.latest_measurements(spark, arrivals, f"{work}/out", f"{work}/ck")
    _arrive(spark, arrivals, "omr", [(1, date(2149, 1, 10), 1, "Weight (Lbs)", "150"),
                                     (1, date(2150, 2, 1), 2, "Weight (Lbs)", "147")])
    got = S.latest_measurements(spark, arrivals, f"{work}/out", f"{work}/ck").collect()
    assert [(r.chartdate, r.seq_num, r.result_value) for r in got] == [(date(2150, 2, 1), 2, "147")]


def test_a_changed_group_rewrites_one_folder(spark):
    work = tempfile.mkdtemp(prefix="wardhouse-stream-")
    arrivals, day = f"{work}/in", date(2150, 2, 1)

    def run():
        S.latest_measurements(spark, arrivals, f"{work}/out", f"{work}/ck")
        return Layer(spark, f"{work}/out").latest()

    _arrive(spark, arrivals, "omr", [(patient, day, 1, "Weight (Lbs)", "150") for patient in range(40)])
    first = run()
    _arrive(spark, arrivals, "omr", [(7, day, 2, "Weight (Lbs)", "151"), (7, day, 1, None, "a nameless one")])
    second = run()  # a restart
    assert len(first.parts("result") - second.parts("result")) == len(second.parts("result") - first.parts("result")) == 1
    rows = S.current_result(spark, f"{work}/out")
    assert rows.count() == 41 and {r["result_value"] for r in rows.where("subject_id = 7").collect()} == {"151", "a nameless one"}
    assert run().publication_id == second.publication_id  # nothing new, nothing written
    S.merge_groups(rows.where("subject_id = 7"), f"{work}/out", ["subject_id", "result_name"])  # a batch repeated after a stop
    assert S.current_result(spark, f"{work}/out").count() == 41


def test_streamed_care_units_do_not_depend_on_arrival(spark):
    frames, rows = golden_frames(spark), golden_rows()
    products = StarModel(frames).dim_blood_product
    batch = care_unit_at_infusion(frames["inputevents"], products, frames["transfers"])
    want = sorted(map(tuple, batch.collect()), key=str)
    assert any(r[-1] for r in want)
    for order in (("inputevents", "transfers"), ("transfers", "inputevents")):
        work = tempfile.mkdtemp(prefix="wardhouse-stream-")
        for t in order:
            _arrive(spark, f"{work}/{t}", t, [])
        for t in order:
            half = len(rows[t]) // 2
            for part in (rows[t][half:], rows[t][:half]):
                _arrive(spark, f"{work}/{t}", t, part)
                found = S.care_unit_at_infusion(spark, f"{work}/inputevents", f"{work}/transfers", products, f"{work}/out", f"{work}/ck")
        assert sorted(map(tuple, found.collect()), key=str) == want
