"""Source rows followed to their facts, on made-up rows with copies and rows whose facts part ways."""

from __future__ import annotations

from tests.golden import golden_rows, ts, write_golden
from tests.test_lifecycle import fresh
from wardhouse.plans import warehouse as W
from wardhouse.plans.lineage import reconcile_sources
from wardhouse.plans.model import DEFAULT_RUN_TS
from wardhouse.sources.layers import Layer
from wardhouse.sources.schemas import LINEAGE


def reconciled(spark, rows):
    roots = W.LoadRoots(fresh())
    published = W.full_load(spark, write_golden(spark, fresh(), rows), roots, DEFAULT_RUN_TS, traced=True)
    found = reconcile_sources(spark, Layer(spark, roots.raw).latest(), published)
    return published, {(r["source_table"], r["outcome"]): tuple(r)[2:] for r in found.collect()}


def test_every_source_row_is_accounted_for(spark):
    rows = golden_rows()
    # A copy of a transfusion, and one of an admission that no transfer admitted.
    rows["inputevents"] += [rows["inputevents"][0], (*rows["inputevents"][0][:1], 99, *rows["inputevents"][0][2:])]
    # A second unit without a name: its measurement facts have no provider and are set aside.
    rows["transfers"].append((1, 10, 6, "admit", None, ts("2150-03-01 08:00:00"), None))
    published, found = reconciled(spark, rows)
    assert len(found) == 12
    assert found["inputevents", "published"] == (6, 6, 0)
    assert found["inputevents", "unused"] == (2, 0, 0)  # saline, and the unknown admission
    assert found["omr", "split"][0] == 2 and found["omr", "split"][2] > 0
    assert found["diagnoses_icd", "split"] == (1, 1, 1) and found["diagnoses_icd", "unused"] == (1, 0, 0)
    for table in ("omr", "diagnoses_icd", "inputevents"):
        assert sum(n for (t, _), (n, _, _) in found.items() if t == table) == len(rows[table])
    assert sum(p for _, p, _ in found.values()) == published.row_counts["observation_fact"]
    assert sum(q for _, _, q in found.values()) == published.row_counts["quarantine_observation_fact"]
    assert not set(LINEAGE) & {c for t in published.paths for c in published.read(spark, t).columns}


def test_rows_without_any_fact(spark):
    rows = golden_rows() | {"transfers": [], "omr": []}
    _, found = reconciled(spark, rows)
    assert found["omr", "unused"] == (0, 0, 0) and found["inputevents", "unused"] == (6, 0, 0)
