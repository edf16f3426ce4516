"""Analytic queries over the raw tables and the star model.

Each function takes frames and returns a lazy frame. Blood-product events
are inputevents rows of a blood-product item (an item given at least once
under an order category containing 'blood').
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.text import fold_text
from wardhouse.functions.time import (
    at_midnight,
    days_between,
    hours_between,
    minutes_between,
    rebase,
)
from wardhouse.operators.itemsets import top_pairs
from wardhouse.operators.keys import surrogate_key
from wardhouse.operators.sequence import count_before, neighbour, running_counts
from wardhouse.operators.temporal import asof_backward, interval_join, lookback_window
from wardhouse.plans.dimensions import provider_units
from wardhouse.plans.facts import LOOKBACK_YEARS, blood_events
from wardhouse.plans.reports import DEFAULT_PRODUCT

# The measurement name that records body weight in pounds, matched exactly.
WEIGHT_NAME = "Weight (Lbs)"
# Plausible body weight in kilograms; values outside are ignored.
WEIGHT_KG_RANGE = (20, 400)
READMISSION_DAYS = 30
PEAK_HOURS = 24
TOP_DIAGNOSES = 20
TOP_DIAGNOSIS_PAIRS = 50

# --- blood-product events -----------------------------------------------------


def blood_admissions(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Admissions with a blood-product event: event count and volume."""
    return blood_events(inputevents, blood_products).groupBy("hadm_id", "subject_id").agg(
        F.count(F.lit(1)).alias("blood_events"), F.sum("totalamount").alias("blood_ml")
    )


def care_unit_at_infusion(
    inputevents: DataFrame, blood_products: DataFrame, transfers: DataFrame
) -> DataFrame:
    """The care unit of each blood-product event, as of its start time.

    Among the admission's 'admit' and 'transfer' rows, the latest intime at
    or before the event start wins, ties to the smallest transfer_id.
    """
    events = blood_events(inputevents, blood_products).select("orderid", "hadm_id", "starttime")
    moves = transfers.where(
        F.col("eventtype").isin("admit", "transfer") & F.col("hadm_id").isNotNull()
    ).select("hadm_id", "transfer_id", "careunit", "intime")
    return asof_backward(
        events, moves, ["hadm_id"], "starttime", "intime",
        tie_break=[-F.col("transfer_id")], payload=["transfer_id", "careunit"],
    )


def infusion_minutes(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Whole minutes of each blood-product event on the source and rebased clocks."""
    return blood_events(inputevents, blood_products).select(
        "orderid",
        minutes_between("starttime", "endtime").alias("source_minutes"),
        minutes_between(rebase("starttime"), rebase("endtime")).alias("rebased_minutes"),
    )


def blood_volume_per_kg(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Blood volume per kilogram of the largest plausible recorded weight, per admission."""
    lo, hi = WEIGHT_KG_RANGE
    weight = F.when(F.col("patientweight").between(lo, hi), F.col("patientweight"))
    per = blood_events(inputevents, blood_products).groupBy("hadm_id").agg(
        F.sum("totalamount").alias("total_ml"), F.max(weight).alias("weight_kg")
    )
    return per.withColumn("ml_per_kg", F.col("total_ml") / F.col("weight_kg"))


def overlapping_infusions(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Pairs of blood-product events of one admission whose intervals overlap.

    Pairs are counted, never formed: an event overlaps those that start before
    its end, less those that end by its start, less itself. Both counts run
    over one list of start and end points per admission. At the same moment
    ends come first and starts last; an event without length is one point
    between them, which starts and ends at once and so cancels itself out.
    Each overlapping pair is seen from both ends, so pairs are half the sum.
    """
    events = (
        blood_events(inputevents, blood_products)
        .select("hadm_id", "orderid", F.col("starttime").alias("s"), F.col("endtime").alias("e"))
        .distinct()
        .where(F.col("e") >= F.col("s"))
    )
    end, instant, start = 0, 1, 2

    def point(t: str, place: int):
        return F.struct(F.col(t).alias("t"), F.lit(place).alias("place"))

    both = F.when(F.col("s") == F.col("e"), F.array(point("s", instant))).otherwise(
        F.array(point("e", end), point("s", start))
    )
    points = events.select("*", F.explode(both).alias("p")).select("hadm_id", "orderid", "s", "e", "p.*")
    place = F.col("place")
    counted = running_counts(
        points, ["hadm_id"], "t", {"started": place >= instant, "ended": place <= instant},
        [F.col("t"), place, F.col("orderid")],
    )
    overlaps = (
        F.sum(F.when(place <= instant, F.col("started")).otherwise(0))
        - F.sum(F.when(place >= instant, F.col("ended")).otherwise(0))
        - F.count_if(place == end)
    )
    per_event = counted.groupBy("hadm_id", "orderid", "s", "e").agg(overlaps.alias("overlaps"))
    return (
        per_event.groupBy("hadm_id")
        .agg(
            (F.sum("overlaps") / 2).cast("bigint").alias("overlapping_pairs"),
            F.count_if(F.col("overlaps") > 0).alias("events_involved"),
        )
        .where(F.col("overlapping_pairs") > 0)
    )


def transfusion_peak(
    inputevents: DataFrame, blood_products: DataFrame, name: str = DEFAULT_PRODUCT, hours: int = PEAK_HOURS
) -> DataFrame:
    """Per admission, the ``hours`` with the most transfusions of the product named ``name``.

    Many units within a day mark a massive transfusion. A window begins at an
    event and leaves out its own end; the earliest of equal windows is
    returned. What a window holds is the difference of two running counts, so
    neither pairs of events nor a whole admission meet in one task. Copies of
    a row count once; events without an admission or a start are left out.
    """
    given = (
        blood_events(inputevents, blood_products.where(F.col("label") == name))
        .where(F.col("hadm_id").isNotNull() & F.col("starttime").isNotNull())
        .distinct()
        .groupBy("hadm_id", "starttime")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("totalamount").alias("ml"))
    )
    span = F.make_dt_interval(hours=F.lit(hours))
    opening = given.select("hadm_id", "starttime", F.col("starttime").alias("t"), F.lit(1).alias("opens"), "n")
    closing = given.select("hadm_id", "starttime", (F.col("starttime") + span).alias("t"), F.lit(0).alias("opens"), F.lit(0).alias("n"))
    counted = count_before(
        opening.unionByName(closing), ["hadm_id"], "t", F.col("n"), [F.col("t"), F.col("opens")], "so_far"
    )
    held = F.sum(F.when(F.col("opens") == 0, F.col("so_far")).otherwise(F.col("n") - F.col("so_far")))
    windows = counted.groupBy("hadm_id", "starttime").agg(held.alias("events"))
    peaks = windows.groupBy("hadm_id").agg(
        F.max("events").alias("peak_events"),
        F.min(F.struct((-F.col("events")).alias("fewest"), F.col("starttime").alias("at")))["at"].alias("peak_start"),
    )
    inside = (F.col("starttime") >= F.col("peak_start")) & (F.col("starttime") < F.col("peak_start") + span)
    return given.join(peaks, "hadm_id").where(inside).groupBy("hadm_id", "peak_events", "peak_start").agg(
        F.sum("ml").alias("peak_ml")
    )


def weight_at_transfusion(
    inputevents: DataFrame, blood_products: DataFrame, omr: DataFrame
) -> DataFrame:
    """Each blood-product event with the patient's latest weight on or before its day.

    On the latest chart date the row with the highest seq_num wins. The value
    is read as a decimal number; anything else gives NULL.
    """
    events = blood_events(inputevents, blood_products).select(
        "orderid", "subject_id", "starttime", F.to_date("starttime").alias("event_day")
    )
    weights = omr.where(F.col("result_name") == WEIGHT_NAME).select(
        "subject_id", "chartdate", "seq_num", "result_value"
    )
    looked = asof_backward(
        events, weights, ["subject_id"], "event_day", "chartdate",
        tie_break=[F.col("seq_num")], payload=["chartdate", "result_value"],
    )
    text = F.trim(F.col("result_value"))
    number = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.cast("double"))
    return looked.select("orderid", "subject_id", "starttime", "chartdate", number.alias("weight_lbs"))


def mortality_after_transfusion(
    inputevents: DataFrame, blood_products: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Per blood item: admissions that received it, in-hospital deaths, death rate."""
    given = blood_events(inputevents, blood_products).select("itemid", "hadm_id").distinct()
    stays = admissions.select("hadm_id", F.col("deathtime").isNotNull().alias("died")).distinct()
    per = given.join(stays, "hadm_id", "inner").groupBy("itemid").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if("died").alias("deaths")
    )
    labels = blood_products.select("itemid", "label")
    return per.join(labels, "itemid", "inner").select(
        "itemid", "label", "admissions", "deaths",
        (F.col("deaths") / F.col("admissions")).alias("death_rate"),
    )


def icu_blood_use_per_stay(
    icustays: DataFrame, inputevents: DataFrame, blood_products: DataFrame
) -> DataFrame:
    """Blood-product events and volume within each intensive-care stay.

    Events are first reduced to (stay, start time) totals, so the range join
    against the stay's bounds fans out per distinct instant, not per row.
    """
    per_instant = blood_events(inputevents, blood_products).groupBy("stay_id", "starttime").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("totalamount").alias("__ml")
    )
    stays = icustays.select("stay_id", "hadm_id", "first_careunit", "intime", "outtime")
    inside = stays.join(per_instant, "stay_id", "inner").where(
        (F.col("starttime") >= F.col("intime"))
        & (F.col("outtime").isNull() | (F.col("starttime") <= F.col("outtime")))
    )
    totals = inside.groupBy("stay_id").agg(
        F.sum("__n").alias("blood_events"), F.sum("__ml").alias("blood_ml")
    )
    return stays.join(totals, "stay_id", "left").select(
        "stay_id", "hadm_id", "first_careunit",
        F.coalesce(F.col("blood_events"), F.lit(0)).cast("bigint").alias("blood_events"),
        F.coalesce(F.col("blood_ml"), F.lit(0.0)).alias("blood_ml"),
    )


def time_to_first_transfusion(
    inputevents: DataFrame, blood_products: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Per transfused admission: hours from admission to the first blood product.

    How soon blood is given after arrival shows emergency use. The first
    start is a per-admission minimum that combines map-side; the admission
    time is the earliest one recorded for the admission. Admissions with no
    admission row keep NULL times; a negative interval is a transfusion
    charted before the admission time.
    """
    first = (
        blood_events(inputevents, blood_products)
        .where(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id", "subject_id")
        .agg(F.min("starttime").alias("first_transfusion"), F.count(F.lit(1)).alias("blood_events"))
    )
    admitted = admissions.groupBy("hadm_id").agg(F.min("admittime").alias("admittime"))
    return first.join(admitted, "hadm_id", "left").select(
        "hadm_id",
        "subject_id",
        "admittime",
        "first_transfusion",
        "blood_events",
        hours_between("admittime", "first_transfusion").alias("hours_to_first_transfusion"),
    )


def late_recorded_infusions(inputevents: DataFrame) -> DataFrame:
    """Distribution of the delay from end of infusion to storage time."""
    lag_h = hours_between("endtime", "storetime")
    bucket = (
        F.when(F.col("storetime").isNull(), "missing")
        .when(F.col("storetime") < F.col("endtime"), "negative")
        .when(lag_h < 1, "under_1h")
        .when(lag_h < 6, "1h_to_6h")
        .when(lag_h < 24, "6h_to_24h")
        .otherwise("over_24h")
    )
    return (
        inputevents.select(bucket.alias("lag_bucket"), lag_h.alias("lag_h"))
        .groupBy("lag_bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("lag_h").alias("max_lag_hours"))
    )


def approx_top_items(inputevents: DataFrame, d_items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent infusion items with their row counts.

    Items below a thousandth of all rows are left out, even if fewer than ``k`` remain.

    Counts per item are exact: a grouping by item combines map-side and
    leaves one row per item, so the top-k needs no sketch.
    """
    counts = inputevents.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.where(F.col("rows") * 1000 >= total).orderBy(F.col("rows").desc(), F.col("itemid").asc()).limit(k)
    return top.join(d_items.select("itemid", "label"), "itemid", "left").select("itemid", "label", "rows")


# --- transfusion facts -----------------------------------------------------------


def transfusions_by_care_unit(transfusions: DataFrame, providers: DataFrame) -> DataFrame:
    """Transfusion events, admissions and volume per admitting care unit."""
    units = providers.select(F.col("provider_cd").alias("provider_id"), "careunit")
    return transfusions.join(units, "provider_id", "inner").groupBy("careunit").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("encounter_num").alias("admissions"),
        F.sum("quantity_num").alias("total_ml"),
    )


def transfusions_by_rebased_month(transfusions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Transfusion events and volume per month of the rebased calendar."""
    dates = date_dim.select(F.col("date_id").alias("start_date"), "year", "month")
    return transfusions.join(dates, "start_date", "inner").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("events"), F.sum("quantity_num").alias("total_ml")
    )


def transfused_patient_profile(transfusions: DataFrame, patients_dim: DataFrame) -> DataFrame:
    """Transfused patients, admissions and volume by gender and first insurance."""
    pats = patients_dim.select(F.col("subject_id").alias("patient_num"), "gender", "insurance")
    return transfusions.join(pats, "patient_num", "inner").groupBy("gender", "insurance").agg(
        F.count_distinct("patient_num").alias("patients"),
        F.count_distinct("encounter_num").alias("admissions"),
        F.sum("quantity_num").alias("total_ml"),
    )


def approx_distinct_patients_per_concept(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct patients per concept from mergeable HLL sketches.

    Each task builds a small sketch per concept and sketches merge across
    tasks, so no (concept, patient) pair is shuffled. The sketch counts
    exactly while a group is small and keeps a relative standard error of
    about 1.04 / sqrt(2 ** lg_config_k) (0.8% at the default) beyond that.
    """
    return fact.groupBy("concept_cd").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("patient_num", lg_config_k)), F.lit(0)
        ).alias("patients")
    )


def approx_transfusion_volume_quantiles(
    transfusions: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate volume percentiles per blood item; values are observed volumes."""
    per = transfusions.where(F.col("quantity_num").isNotNull()).groupBy("concept_cd").agg(
        F.percentile_approx(F.col("quantity_num").cast("double"), list(probs), accuracy).alias("__v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("__v").alias("value"))
    return per.select("concept_cd", F.explode(pairs).alias("__p")).select(
        "concept_cd", F.col("__p.q").alias("q"), F.col("__p.value").alias("value")
    )


# --- admissions and diagnoses -------------------------------------------------


def top_diagnoses_transfused(
    inputevents: DataFrame, blood_products: DataFrame, diagnoses_icd: DataFrame, diagnoses: DataFrame,
    k: int = TOP_DIAGNOSES,
) -> DataFrame:
    """The ``k`` dictionary diagnoses found in the most transfused admissions."""
    transfused = blood_events(inputevents, blood_products).select("hadm_id").distinct()
    billed = diagnoses_icd.join(transfused, "hadm_id", "left_semi").select(
        "hadm_id", "icd_code", "icd_version"
    ).distinct()
    dx = diagnoses.select("icd_code", "icd_version", "diagnosis_cd", "diagnosis_name")
    counted = billed.join(dx, ["icd_code", "icd_version"], "inner").groupBy(
        "diagnosis_cd", "diagnosis_name"
    ).agg(F.count(F.lit(1)).alias("admissions"))
    top = counted.orderBy(F.col("admissions").desc(), F.col("diagnosis_cd").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("admissions").desc(), F.col("diagnosis_cd").asc()))
    return top.select(rank.alias("rank"), "diagnosis_cd", "diagnosis_name", "admissions")


def diagnosis_cooccurrence_transfused(
    inputevents: DataFrame, blood_products: DataFrame, diagnoses_icd: DataFrame, diagnoses: DataFrame,
    k: int = TOP_DIAGNOSIS_PAIRS,
) -> DataFrame:
    """The ``k`` pairs of dictionary diagnoses found together in the most transfused admissions.

    Counted exactly by ``top_pairs``, which forms pairs only among diagnoses
    frequent enough to reach the top ``k``.
    """
    transfused = blood_events(inputevents, blood_products).select("hadm_id").distinct()
    billed = diagnoses_icd.join(transfused, "hadm_id", "left_semi").select("hadm_id", "icd_code", "icd_version")
    held = billed.join(
        diagnoses.select("icd_code", "icd_version", "diagnosis_cd"), ["icd_code", "icd_version"], "inner"
    )
    top = top_pairs(held, "hadm_id", "diagnosis_cd", k)
    return top.select(
        "rank",
        F.col("item_a").alias("diagnosis_a"),
        F.col("item_b").alias("diagnosis_b"),
        F.col("baskets").alias("admissions"),
    )


def length_of_stay_summary(admissions: DataFrame) -> DataFrame:
    """Admissions and length-of-stay statistics in hours per admission type."""
    los = F.when(
        F.col("admittime").isNotNull() & F.col("dischtime").isNotNull(),
        hours_between("admittime", "dischtime"),
    )
    return admissions.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg(los).alias("avg_los_hours"),
        F.min(los).alias("min_los_hours"),
        F.max(los).alias("max_los_hours"),
    )


def readmissions_30d(admissions: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Each admission with the patient's next admission and whether it came within ``days``.

    Admissions are ordered by admittime (NULLs first), then hadm_id; the next
    one is found in two levels (same day, else the nearest later day), so a
    patient with very many admissions never sits in one window.
    """
    order = [F.col("admittime"), F.col("hadm_id")]
    nxt = neighbour(
        admissions.select("hadm_id", "subject_id", "admittime", "dischtime"),
        ["subject_id"], "admittime", order, ["hadm_id", "admittime"], "next_",
    )
    gap = days_between("dischtime", "next_admittime")
    return nxt.select(
        "hadm_id", "subject_id", "next_hadm_id",
        gap.alias("days_to_next"),
        F.coalesce(gap <= days, F.lit(False)).alias("readmitted_30d"),
    )


def hospital_census_by_day(admissions: DataFrame) -> DataFrame:
    """Patients in house, admitted and discharged per calendar day (original clock).

    A stay adds one on its first day and takes it away after its last, so a
    long stay costs as little as a short one. The running sum has one row per
    date with a change; the covered dates between two changes are filled in.
    """
    stays = (
        admissions.where((F.col("dischtime") >= F.col("admittime")) & F.col("hadm_id").isNotNull())
        .select("hadm_id", F.to_date("admittime").alias("first"), F.to_date("dischtime").alias("last"))
        .distinct()
    )

    def change(day, step: int, admitted: int, discharged: int):
        values = {"step": step, "admitted": admitted, "discharged": discharged}
        return F.struct(day.alias("day"), *[F.lit(v).alias(n) for n, v in values.items()])

    changes = F.array(
        change(F.col("first"), 1, 1, 0), change(F.col("last"), 0, 0, 1), change(F.date_add("last", 1), -1, 0, 0)
    )
    names = ("step", "admitted", "discharged")
    daily = stays.select(F.inline(changes)).groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    by_day = Window.orderBy("day")
    levels = daily.select(
        "*", F.sum("step").over(by_day).alias("in_house"), F.lead("day").over(by_day).alias("next_change")
    ).where(F.col("in_house") > 0)
    covered = levels.select("*", F.explode(F.sequence("day", F.date_sub("next_change", 1))).alias("date"))
    changed = F.col("date") == F.col("day")
    return covered.select(
        F.col("date").alias("day"),
        "in_house",
        F.when(changed, F.col("admitted")).otherwise(0).alias("admitted"),
        F.when(changed, F.col("discharged")).otherwise(0).alias("discharged"),
    )


def admission_research_table(
    patients: DataFrame, admissions: DataFrame, icustays: DataFrame, inputevents: DataFrame,
    blood_products: DataFrame, diagnoses_icd: DataFrame,
) -> DataFrame:
    """One wide row per admission: patient, stay, intensive care, diagnoses, blood given, outcome.

    Every part is reduced to one row per admission before it is joined, so no
    part repeats another. Copies of an infusion row count once; stays without
    an end add no hours; an admission of an unknown patient keeps its row.
    """
    people = patients.groupBy("subject_id").agg(F.min(F.struct("gender", "anchor_age")).alias("person"))
    intensive = icustays.groupBy("hadm_id").agg(F.sum(hours_between("intime", "outtime")).alias("icu_hours"))
    billed = diagnoses_icd.select("hadm_id", "icd_code", "icd_version").distinct().groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("diagnoses")
    )
    blood = blood_events(inputevents, blood_products).distinct().groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("blood_events"),
        F.count_distinct("itemid").alias("blood_products"),
        F.sum("totalamount").alias("blood_ml"),
    )
    rows = admissions.join(people, "subject_id", "left")
    for part in (intensive, billed, blood):
        rows = rows.join(part, "hadm_id", "left")
    return rows.select(
        "hadm_id", "subject_id", "admission_type", "person.gender", "person.anchor_age",
        hours_between("admittime", "dischtime").alias("stay_hours"),
        *[
            F.coalesce(F.col(c), F.lit(0)).alias(c)
            for c in ("icu_hours", "diagnoses", "blood_events", "blood_products", "blood_ml")
        ],
        F.col("deathtime").isNotNull().alias("died"),
    )


def interval_join_measurements(admissions: DataFrame, omr: DataFrame, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Every (admission, measurement of its patient in the look-back window) pair."""
    spans = admissions.select("hadm_id", "subject_id", "admittime", "dischtime")
    lo, hi = lookback_window("admittime", "dischtime", years)
    pts = omr.select("subject_id", "chartdate", "seq_num", "result_name", "result_value")
    paired = interval_join(spans, pts, ["subject_id"], at_midnight("chartdate"), lo, hi)
    return paired.select("hadm_id", "subject_id", "chartdate", "seq_num", "result_name", "result_value")


def latest_in_window_counts(admissions: DataFrame, omr: DataFrame, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per admission: the latest chart date in the look-back and results on that date."""
    from wardhouse.plans.facts import latest_chart_dates

    latest = latest_chart_dates(admissions, omr, years)
    per_date = omr.groupBy("subject_id", "chartdate").agg(F.count(F.lit(1)).alias("results_on_date"))
    return latest.join(
        per_date,
        (latest["subject_id"] == per_date["subject_id"]) & (latest["latest_chartdate"] == per_date["chartdate"]),
        "inner",
    ).select(latest["hadm_id"], latest["subject_id"], "latest_chartdate", "results_on_date")


def latest_measurement_per_name(admissions: DataFrame, omr: DataFrame, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per admission and name, the latest value in the look-back (highest seq_num on the date).

    Each admission meets the names of its patient, not their results: the last
    result up to discharge is carried forward and kept if it is not too old.
    """
    lo, hi = lookback_window("admittime", "dischtime", years)
    stays = admissions.select("hadm_id", "subject_id", lo.alias("__lo"), hi.alias("__end"))
    asked = stays.join(omr.select("subject_id", "result_name").distinct(), "subject_id")
    results = omr.select("subject_id", "result_name", "chartdate", "seq_num", "result_value", at_midnight("chartdate").alias("__at"))
    found = asof_backward(
        asked, results, ["subject_id", "result_name"], "__end", "__at", [F.col("seq_num")], ["chartdate", "seq_num", "result_value"]
    )
    return (
        found.where(at_midnight("chartdate") >= F.col("__lo"))
        .select("hadm_id", "result_name", "chartdate", "seq_num", "result_value")
        .dropDuplicates(["hadm_id", "result_name"])
    )


def care_unit_episodes(transfers: DataFrame) -> DataFrame:
    """Runs of consecutive 'admit'/'transfer' rows in the same unit, per admission.

    Rows are ordered by intime, then transfer_id; copies of one transfer that
    differ in other columns are ordered by outtime (a known outtime last) and
    unit, so the result is deterministic. A row starts an episode when its
    unit differs (NULL-safe) from the previous row's. Episode numbers are a
    running count of starts, computed in two levels (per day, then per
    admission).
    """
    moves = (
        transfers.where(F.col("hadm_id").isNotNull() & F.col("eventtype").isin("admit", "transfer"))
        .select("hadm_id", "transfer_id", "careunit", "intime", "outtime")
        .distinct()
    )
    order = [F.col("intime"), F.col("transfer_id"), F.col("outtime"), F.col("careunit")]
    prev = neighbour(moves, ["hadm_id"], "intime", order, ["transfer_id", "careunit"], "prev_", "previous")
    has_prev = F.col("prev_transfer_id").isNotNull()
    same_unit = F.col("prev_careunit").eqNullSafe(F.col("careunit"))
    flagged = prev.withColumn("__start", ~(has_prev & same_unit))
    numbered = count_before(flagged, ["hadm_id"], "intime", F.col("__start"), order, "episode_no")
    rank = F.struct(
        "intime", "transfer_id",
        F.coalesce(F.col("outtime"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        F.coalesce(F.col("careunit"), F.lit("")),
    )
    return numbered.groupBy("hadm_id", "episode_no").agg(
        F.min_by("careunit", rank).alias("careunit"),
        F.min("intime").alias("start_time"),
        F.max_by("outtime", rank).alias("end_time"),
        F.count(F.lit(1)).alias("movements"),
    ).select("hadm_id", F.col("episode_no").cast("int"), "careunit", "start_time", "end_time", "movements")


def dim_provider_case_blind(transfers: DataFrame) -> DataFrame:
    """Providers with units merged under a case- and trailing-space-blind comparison."""
    folded = provider_units(transfers).select("careunit", fold_text("careunit").alias("folded"))
    merged = folded.groupBy("folded").agg(
        F.min("careunit").alias("careunit"), F.count(F.lit(1)).alias("variants")
    )
    keyed = surrogate_key(merged, ["folded"], "provider_cd", buckets=16)
    return keyed.select("provider_cd", F.lit("admit").alias("eventtype"), "careunit", "variants")



# --- cohorts ------------------------------------------------------------------


def transfusion_matched_controls(
    patients: DataFrame, admissions: DataFrame, icustays: DataFrame, inputevents: DataFrame, blood_products: DataFrame
) -> DataFrame:
    """Each transfused intensive-care admission with a similar one without transfusion.

    Similar admissions agree in gender, ten years of age and admission type.
    Among them the first case gets the first control, the second the second,
    and so on by admission time, so no control is used twice. The order is
    counted within days, so a large group of similar admissions is never
    sorted in one task.
    """
    alike = ["gender", "age_from", "admission_type"]
    age_from = (F.floor(F.col("anchor_age") / 10) * 10).cast("int").alias("age_from")
    transfused = blood_events(inputevents, blood_products).select("hadm_id", F.lit(True).alias("transfused")).distinct()
    stays = (
        admissions.join(icustays.select("hadm_id"), "hadm_id", "left_semi")
        .join(patients.select("subject_id", "gender", age_from), "subject_id")
        .join(transfused, "hadm_id", "left")
        .select("hadm_id", "admittime", *alike, F.col("deathtime").isNotNull().alias("died"), F.coalesce("transfused", F.lit(False)).alias("transfused"))
    )
    order = [F.col("admittime"), F.col("hadm_id")]
    placed = count_before(stays, [*alike, "transfused"], "admittime", F.lit(1), order, "place")
    controls = placed.where(~F.col("transfused")).select(*alike, "place", F.col("hadm_id").alias("control_hadm_id"), F.col("died").alias("control_died"))
    return placed.where("transfused").join(controls, [*alike, "place"], "left").select(
        "hadm_id", "control_hadm_id", *alike, "died", "control_died"
    )


def cohort_search(fact: DataFrame, concepts: DataFrame, wanted: Sequence[str], unwanted: Sequence[str] = ()) -> DataFrame:
    """Admissions with facts of every wanted kind and of no unwanted one.

    A kind is the beginning of concept names, compared exactly. The kinds of
    each concept are settled first, so facts are joined once however many kinds
    are asked for. ``matching_facts`` counts the facts of any wanted kind; with
    nothing wanted the unwanted kinds alone decide and it is 0.
    """
    kinds = {f"kind_{i}": b for i, b in enumerate([*wanted, *unwanted])}
    needed, barred = list(kinds)[: len(wanted)], list(kinds)[len(wanted) :]
    named = concepts.groupBy("concept_cd").agg(
        F.lit(True).alias("known"), *[F.bool_or(F.coalesce(F.startswith("name_char", F.lit(b)), F.lit(False))).alias(k) for k, b in kinds.items()]
    )
    of_kind = reduce(lambda a, b: a | b, [F.col(k) for k in kinds], F.lit(False))
    # Without a wanted kind, admissions whose facts match nothing count too.
    marked = fact.select("encounter_num", "patient_num", "concept_cd").join(named.where(of_kind), "concept_cd", "inner" if wanted else "left")
    any_wanted = reduce(lambda a, b: a | b, [F.col(k) for k in needed], F.lit(False))
    found = marked.groupBy("encounter_num", "patient_num").agg(
        F.count_if(any_wanted).alias("matching_facts"), *[F.coalesce(F.bool_or(k), F.lit(False)).alias(k) for k in kinds]
    )
    fits = reduce(lambda a, b: a & b, [*[F.col(k) for k in needed], *[~F.col(k) for k in barred]], F.lit(True))
    return found.where(fits).select("encounter_num", "patient_num", "matching_facts")
