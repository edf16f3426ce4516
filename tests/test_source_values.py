"""Values of the admission dimension and the column profile on the hand-made rows."""

from __future__ import annotations

from tests.golden import golden_frames, golden_rows
from wardhouse.plans import audits
from wardhouse.plans import dimensions as D


def test_admission_dimension_keeps_raw_times_and_locations(spark):
    found = D.dim_admission(golden_frames(spark)["admissions"]).collect()
    want = [(r[0], r[1], r[2], r[3], r[4], r[7], r[8]) for r in golden_rows()["admissions"]]
    assert sorted(found, key=lambda r: r.hadm_id) == sorted(want, key=lambda r: r[1])


def test_profile_counts_rows_nulls_and_distinct_values(spark):
    frames = golden_frames(spark)
    rows = audits.source_profile({name: frames[name] for name in ("transfers", "icustays")}).collect()
    found = {(r.table_name, r.column_name): (r.rows, r.null_rows, r.distinct_values) for r in rows}
    assert len(found) == len(frames["transfers"].columns) + len(frames["icustays"].columns)
    assert found["transfers", "hadm_id"] == (5, 0, 4)
    assert found["transfers", "careunit"] == (5, 1, 2)
    assert found["transfers", "outtime"] == (5, 1, 4)
    assert found["icustays", "los"] == (0, 0, 0)
