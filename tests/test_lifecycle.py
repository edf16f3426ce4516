"""Loading, validating and publishing the warehouse."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_frames, golden_rows, write_golden
from wardhouse.plans import warehouse as W
from wardhouse.plans.model import DEFAULT_RUN_TS, StarModel
from wardhouse.sources.layers import Layer, PendingPublication
from wardhouse.sources.schemas import STAGING_TABLES
from wardhouse.sources.tables import SchemaMismatch, read_source


def fresh() -> str:
    return tempfile.mkdtemp(prefix="wardhouse-load-")


def same_bag(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_golden(spark, fresh())


def test_missing_declared_column_fails(spark):
    folder = fresh()
    spark.createDataFrame([(1, "F")], "subject_id bigint, gender string").write.parquet(f"{folder}/patients.parquet")
    with pytest.raises(SchemaMismatch, match="anchor_age"):
        read_source(spark, folder, "patients")


def test_mistyped_value_fails(spark):
    folder = fresh()
    spark.createDataFrame(
        [("x", "F", 1, 2150, "g")], "subject_id string, gender string, anchor_age int, anchor_year int, anchor_year_group string"
    ).write.parquet(f"{folder}/patients.parquet")
    with pytest.raises(Exception):
        read_source(spark, folder, "patients").collect()


def test_ingest_profiles_landed_tables(spark, golden_dir):
    pub, stats = W.ingest_sources(spark, golden_dir, fresh() + "/raw")
    got = {r.table_name: (r.row_count, r.distinct_rows, r.null_key_rows) for r in stats.collect()}
    assert got["inputevents"] == (6, 6, 0)
    assert got["icustays"] == (0, 0, 0)
    assert pub.row_counts["omr"] == 6


def test_clean_staging_is_published_identically(spark):
    roots = W.LoadRoots(fresh())
    pub = W.build_staging(golden_frames(spark), roots.staging, DEFAULT_RUN_TS)
    staging = Layer(spark, roots.staging).tables()
    summary = W.publish_warehouse(staging, roots.warehouse)
    assert summary.count() == 32 and summary.where(~F.col("published")).count() == 0
    published = Layer(spark, roots.warehouse).tables()
    for t in STAGING_TABLES:
        assert same_bag(published[t], staging[t]), t
    assert pub.row_counts["observation_fact"] == 16


def test_dirty_staging_is_refused_and_previous_kept(spark):
    roots = W.LoadRoots(fresh())
    W.build_staging(golden_frames(spark), roots.staging, DEFAULT_RUN_TS)
    W.publish_warehouse(Layer(spark, roots.staging).tables(), roots.warehouse)
    before = Layer(spark, roots.warehouse).latest()
    rows = golden_rows()
    # A measurement named like an item id collides with the item concept '100'.
    rows["omr"].append((1, rows["omr"][1][1], 2, "100", "1"))
    W.build_staging(golden_frames(spark, rows), roots.staging, DEFAULT_RUN_TS)
    with pytest.raises(W.PublicationRefused, match="primary_key:concept_dimension"):
        W.publish_warehouse(Layer(spark, roots.staging).tables(), roots.warehouse)
    assert Layer(spark, roots.warehouse).latest().publication_id == before.publication_id


def test_quarantine_accounts_for_every_row(spark):
    rows = golden_rows()
    rows["omr"].append((1, rows["omr"][1][1], 2, "100", "1"))
    rows["omr"].append((1, rows["omr"][1][1], 3, "x" * 51, "1"))  # over the 50-character code limit
    roots = W.LoadRoots(fresh())
    W.build_staging(golden_frames(spark, rows), roots.staging, DEFAULT_RUN_TS)
    staging = Layer(spark, roots.staging).tables()
    pub = W.publish_with_quarantine(staging, roots.warehouse)
    for t in STAGING_TABLES:
        assert pub.row_counts[t] + pub.row_counts[W.QUARANTINE_PREFIX + t] == staging[t].count(), t
    wh = Layer(spark, roots.warehouse).tables()
    q = wh["quarantine_concept_dimension"].collect()
    assert {r.concept_cd for r in q} >= {"100", "x" * 51}
    assert all(r.failed_checks for r in q)
    # Facts whose concept was quarantined are quarantined as foreign-key orphans.
    qf = wh["quarantine_observation_fact"].where(F.array_contains("failed_checks", "foreign_key"))
    assert qf.where(F.col("concept_cd") == "100").count() > 0


def test_rerun_after_a_stop_matches_an_uninterrupted_run(spark, golden_dir, monkeypatch):
    clean = W.LoadRoots(fresh())
    W.full_load(spark, golden_dir, clean, DEFAULT_RUN_TS)
    expected = Layer(spark, clean.warehouse).tables()

    roots = W.LoadRoots(fresh())
    calls = {"n": 0}
    original = PendingPublication.write

    def stop_after_some_writes(self, name, df, sort_by=None):
        calls["n"] += 1
        if calls["n"] == 14:
            raise KeyboardInterrupt("stopped")
        return original(self, name, df, sort_by)

    monkeypatch.setattr(PendingPublication, "write", stop_after_some_writes)
    with pytest.raises(KeyboardInterrupt):
        W.full_load(spark, golden_dir, roots, DEFAULT_RUN_TS)
    assert Layer(spark, roots.warehouse).latest() is None  # nothing partial is visible
    monkeypatch.setattr(PendingPublication, "write", original)
    W.full_load(spark, golden_dir, roots, DEFAULT_RUN_TS)
    W.full_load(spark, golden_dir, roots, DEFAULT_RUN_TS)
    got = Layer(spark, roots.warehouse).tables()
    assert set(got) == set(expected)
    for name in expected:
        assert same_bag(got[name], expected[name]), name


def test_append_parts_reads_back_the_fact(spark):
    m = StarModel(golden_frames(spark))
    back = W.append_fact_parts(m.fact_parts(), fresh() + "/fact")
    assert back.count() == 16
    assert same_bag(back, m.fact_observation)


def test_extended_dates_keep_existing_keys(spark):
    from wardhouse.plans import dimensions as D
    from wardhouse.operators.keys import surrogate_key

    src = golden_frames(spark)
    first = D.date_rows(
        surrogate_key(D.distinct_instants(src, {"admissions": D.INSTANT_COLUMNS["admissions"]}), ["full_date"], "date_id")
    ).select(*D.DATE_COLUMNS)
    kept = {r.full_date: r.date_id for r in first.collect()}
    extended = D.extend_dim_date(first, D.distinct_instants(src)).collect()
    assert sorted(r.date_id for r in extended) == list(range(1, len(extended) + 1))
    for r in extended:
        if r.full_date in kept:
            assert r.date_id == kept[r.full_date]
    new = sorted((r.full_date, r.date_id) for r in extended if r.full_date not in kept)
    assert [k for _, k in new] == list(range(len(kept) + 1, len(extended) + 1))
