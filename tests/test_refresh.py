"""A refresh with a batch of new admissions equals a full rebuild, keeping old keys."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.golden import golden_frames
from tests.test_lifecycle import fresh
from wardhouse.operators.conform import conform
from wardhouse.plans import warehouse as W
from wardhouse.plans.model import DEFAULT_RUN_TS, StarModel
from wardhouse.plans.refresh import change_summary, publication_changes, refresh_warehouse, refreshed_tables
from wardhouse.plans.sketches import patients_per_concept, update_patient_sketches
from wardhouse.sources.layers import Layer
from wardhouse.sources.schemas import DIMENSION_TABLES, FACT_DDL, SOURCE_DDL, STAGING_DDL, STAGING_TABLES

BATCH_ADMISSIONS = (11, 20)
OMR_CUTOFF = date(2150, 6, 1)


def split(frames):
    new = frames["admissions"].where(F.col("hadm_id").isin(*BATCH_ADMISSIONS)).select("hadm_id")
    old, batch = dict(frames), {}
    for t in ("admissions", "transfers", "icustays", "inputevents", "diagnoses_icd"):
        batch[t] = frames[t].join(new, "hadm_id", "left_semi")
        old[t] = frames[t].join(new, "hadm_id", "left_anti")
    batch["omr"] = frames["omr"].where(F.col("chartdate") >= OMR_CUTOFF)
    old["omr"] = frames["omr"].where(F.col("chartdate") < OMR_CUTOFF)
    return old, batch


def natural_facts(tables):
    dates = tables["date_dimension"].select("date_id", "full_date")
    units = tables["provider_dimension"].select("provider_cd", "careunit")
    f = tables["observation_fact"]
    f = f.join(dates.withColumnsRenamed({"date_id": "start_date", "full_date": "start_t"}), "start_date", "left")
    f = f.join(dates.withColumnsRenamed({"date_id": "end_date", "full_date": "end_t"}), "end_date", "left")
    f = f.join(units.withColumnsRenamed({"provider_cd": "provider_id"}), "provider_id", "left")
    return f.drop("start_date", "end_date", "provider_id")


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_matches_full_rebuild(spark):
    frames = golden_frames(spark)
    old, batch = split(frames)
    previous = StarModel(old, DEFAULT_RUN_TS).staging_tables()
    refreshed = refreshed_tables(previous, frames, batch, DEFAULT_RUN_TS)
    full = StarModel(frames, DEFAULT_RUN_TS).staging_tables()

    assert same_bag(natural_facts(refreshed), natural_facts(full))
    for t in ("admissions_dim", "patients_dimension", "diagnoses_dimension", "blood_product_dim", "concept_dimension"):
        assert same_bag(refreshed[t], full[t]), t
    assert same_bag(refreshed["date_dimension"].drop("date_id"), full["date_dimension"].drop("date_id"))
    assert same_bag(refreshed["provider_dimension"].drop("provider_cd"), full["provider_dimension"].drop("provider_cd"))

    # Existing keys never change; new ones continue the numbering densely.
    for t, key in (("date_dimension", "date_id"), ("provider_dimension", "provider_cd")):
        assert same_bag(previous[t], refreshed[t].join(previous[t].select(key), key, "left_semi"))
        keys = sorted(r[0] for r in refreshed[t].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def with_measurement(spark, frames, row):
    """The tables with one more measurement, and it alone as a batch."""
    new = spark.createDataFrame([row], SOURCE_DDL["omr"])
    batch = {t: frames[t].limit(0) for t in ("admissions", "transfers", "icustays", "inputevents", "diagnoses_icd")}
    return frames | {"omr": frames["omr"].unionByName(new)}, batch | {"omr": new}


def test_refreshed_publication_shares_unchanged_slices(spark):
    roots, frames = W.LoadRoots(fresh()), golden_frames(spark)
    W.build_staging(frames, roots.staging, DEFAULT_RUN_TS, slices=16)
    first = W.publish_with_quarantine(Layer(spark, roots.staging).tables(), roots.warehouse, slices=16)
    assert len(first.parts(W.FACT)) == 2  # two patients

    sketched = fresh()
    update_patient_sketches(spark, first, sketched)

    def refreshed(frames, batch):
        published = refresh_warehouse(spark, roots, frames, batch, DEFAULT_RUN_TS)
        whole = W.publish_with_quarantine(Layer(spark, roots.staging).tables(), fresh())
        for t in whole.paths:
            assert same_bag(published.read(spark, t), whole.read(spark, t)), t
            assert published.row_counts[t] == whole.row_counts[t], t
        return published

    frames, batch = with_measurement(spark, frames, (1, date(2150, 12, 1), 1, "Height (Inches)", "66"))
    second = refreshed(frames, batch)
    assert len(first.parts(W.FACT) & second.parts(W.FACT)) == 1
    # Dates only grow: their stored rows stay where they are.
    assert first.parts("date_dimension") < second.parts("date_dimension")

    # Sketches of a folder that stays are taken over, and small groups are counted exactly.
    counts = {tuple(r) for r in patients_per_concept(update_patient_sketches(spark, second, sketched)).collect()}
    assert counts == {tuple(r) for r in second.read(spark, W.FACT).groupBy("concept_cd").agg(F.count_distinct("patient_num")).collect()}

    changes = publication_changes(spark, first, second, fresh())
    for t in STAGING_TABLES:
        rows = first.read(spark, t).drop("update_date")
        change = changes.read(spark, f"changes_{t}")
        removed, added = (change.where(f"{c} > 0") for c in ("removed", "added"))
        repeat = lambda df, c: df.withColumn("i", F.explode(F.sequence(F.lit(1), c))).select(rows.columns)
        assert same_bag(rows.exceptAll(repeat(removed, "removed")).unionAll(repeat(added, "added")), second.read(spark, t).drop("update_date")), t
    summary = {r["table_name"]: tuple(r)[1:] for r in change_summary(spark, first, second, changes).collect()}
    assert all(before - removed + added == after for before, removed, added, after in summary.values())
    assert summary["date_dimension"][1:3] == (0, 1) and summary["observation_fact"][2] > 0 and summary["patients_dimension"][1:3] == (0, 0)

    # A measurement named like an item sets both concepts aside, so the other patient's transfusions lose theirs.
    third = refreshed(*with_measurement(spark, frames, (1, date(2150, 12, 1), 2, "100", "1")))
    assert third.row_counts["quarantine_observation_fact"] > second.row_counts["quarantine_observation_fact"]
    assert not second.parts(W.FACT) & third.parts(W.FACT)


def test_added_row_with_a_used_key_sets_both_rows_aside(spark):
    roots, staging = W.LoadRoots(fresh()), Layer(spark, fresh())
    fact = spark.createDataFrame([(1, 1), (2, 2)], "patient_num bigint, start_date bigint")
    row = lambda key, day: (key, datetime(2150, 1, day))

    def staged(dates, last=None):
        pending = staging.begin()
        for t in set(DIMENSION_TABLES) - {"date_dimension"}:
            pending.write(t, spark.createDataFrame([], STAGING_DDL[t]))
        pending.write("date_dimension", spark.createDataFrame(dates, "date_id bigint, full_date timestamp_ntz"))
        if last:
            pending.add_to("date_dimension", last)
        pending.write_slices([W.FACT], conform(fact, FACT_DDL), "patient_num", 4)
        return pending.commit()

    before = staged([row(1, 1), row(2, 2)])
    W.publish_with_quarantine(staging.tables(), roots.warehouse, slices=4)
    for dates, kept in (([row(3, 3)], [1, 2, 3]), ([row(2, 4), row(5, 5)], [1, 3, 5])):
        after = staged(dates, before)
        published = W.refresh_publication(spark, roots.warehouse, before, after)
        assert sorted(r["date_id"] for r in published.read(spark, "date_dimension").collect()) == kept
        assert published.row_counts["date_dimension"] + published.row_counts["quarantine_date_dimension"] == after.row_counts["date_dimension"]
        before = after
