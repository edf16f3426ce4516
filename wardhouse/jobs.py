"""Named queries: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw hospital tables, one Parquet
file (or folder) per table named ``<table>.parquet``. Every function returns
a lazy DataFrame; jobs that write (shared dimensions, staging, publication) do
their writes under a fresh folder of the session's checkpoint location and return
what they wrote or read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.keys import surrogate_key
from wardhouse.plans import analytics as A
from wardhouse.plans import audits as U
from wardhouse.plans import checks as C
from wardhouse.plans import dimensions as D
from wardhouse.plans import reports as R
from wardhouse.plans import warehouse as W
from wardhouse.plans import courses, forecast
from wardhouse.plans.lineage import reconcile_sources
from wardhouse.plans.model import DEFAULT_RUN_TS, StarModel
from wardhouse.plans.sql_access import data_dictionary
from wardhouse.sources.layers import Layer, scratch_location
from wardhouse.sources.tables import load_sources


def model(spark: SparkSession, source_dir: str, run_ts=None) -> StarModel:
    """The star model over the raw tables in ``source_dir``."""
    return StarModel(load_sources(spark, source_dir), run_ts)


def keyed_model(spark: SparkSession, source_dir: str) -> StarModel:
    """The star model with the dimensions that facts look up stored first.

    Their keys are then computed once instead of once per lookup, and the
    planner knows their true sizes.
    """
    m = model(spark, source_dir)
    pending = Layer(spark, scratch_location(spark, "dimensions")).begin()
    shared = ("dim_date", "dim_provider", "dim_blood_product")
    return m.with_dimensions(pending.write_all({name: getattr(m, name) for name in shared}))


# --- dimensions -------------------------------------------------------------


def distinct_instants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null date-times of the thirteen time columns of five tables."""
    return D.distinct_instants(load_sources(spark, source_dir))


def rebase_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct instant with its leap-day-folded and rebased values."""
    return D.rebase_timestamps(D.distinct_instants(load_sources(spark, source_dir)))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one keyed row per instant with its rebased calendar."""
    return model(spark, source_dir).dim_date


def dim_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission dimension: ids, raw times and locations."""
    return model(spark, source_dir).dim_admission


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient dimension with first-admission attributes."""
    return model(spark, source_dir).dim_patient


def dim_patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient attributes over time, one row per period without a change."""
    src = load_sources(spark, source_dir)
    return D.dim_patient_history(src["patients"], src["admissions"])


def first_admission_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's first admission with a deterministic tie-break."""
    return D.first_admission_per_patient(load_sources(spark, source_dir)["admissions"])


def admission_date_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admit, discharge and death date keys of each admission."""
    m = model(spark, source_dir)
    return D.admission_date_roles(m.src["admissions"], m.dim_date)


def admissions_rebased(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions with their three times on the rebased calendar."""
    return D.admissions_rebased(load_sources(spark, source_dir)["admissions"])


def dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis dimension keyed by code and version."""
    return model(spark, source_dir).dim_diagnosis


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider dimension: one generated key per admitting care unit."""
    return model(spark, source_dir).dim_provider


def dim_blood_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blood product dimension."""
    return model(spark, source_dir).dim_blood_product


def dim_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept dimension: blood items, dictionary diagnoses and measurement names."""
    return model(spark, source_dir).dim_concept


# --- facts ------------------------------------------------------------------


def fact_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement facts, repeated per admitting unit of the patient."""
    return model(spark, source_dir).fact_measurements("patient")


def fact_measurements_admission_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement facts, repeated per admitting unit of the same admission."""
    return model(spark, source_dir).fact_measurements("admission")


def fact_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis facts of every code billed in a transfused admission."""
    return model(spark, source_dir).fact_diagnoses("code")


def fact_diagnoses_transfused_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis facts of transfused admissions only."""
    return model(spark, source_dir).fact_diagnoses("admission")


def fact_transfusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfusion facts: blood-product events with unit, dates and rounded measures."""
    return keyed_model(spark, source_dir).fact_transfusions


def fact_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observation fact: bag union of the three parts."""
    return keyed_model(spark, source_dir).fact_observation


def fact_observation_case_blind(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observation fact with texts matched whatever their case and trailing spaces."""
    return keyed_model(spark, source_dir).case_blind().fact_observation


# --- reports ----------------------------------------------------------------


def transfusion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-admission transfusions of packed red blood cells on the rebased calendar."""
    m = keyed_model(spark, source_dir)
    return R.transfusion_report(m.fact_observation, m.dim_date, m.dim_concept)


def transfusion_report_source_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transfusion report with durations on the original clock."""
    m = keyed_model(spark, source_dir)
    return R.transfusion_report(m.fact_observation, m.dim_date, m.dim_concept, clock="source")


def transfusion_report_case_blind(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transfusion report for packed red blood cells under any spelling of the name."""
    m = keyed_model(spark, source_dir)
    return R.transfusion_report_case_blind(m.case_blind().fact_observation, m.dim_date, m.dim_concept)


def transfusion_report_all_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report's measures per blood item and admission."""
    m = keyed_model(spark, source_dir)
    return R.transfusion_report_all_products(m.fact_observation, m.dim_date, m.dim_concept)


def transfusion_report_by_unit_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed red blood cell transfusions per admitting care unit and rebased month."""
    m = keyed_model(spark, source_dir)
    return R.transfusion_report_by_unit_and_month(
        m.fact_observation, m.dim_date, m.dim_concept, m.dim_provider
    )


def concept_lookup_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single concept named 'Packed Red Blood Cells'; fails when ambiguous."""
    return R.concept_lookup_by_name(model(spark, source_dir).dim_concept)


# --- checks -----------------------------------------------------------------


def _staging(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return keyed_model(spark, source_dir).staging_tables()


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated primary keys of the seven staging dimensions."""
    return C.check_primary_keys(_staging(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact references with no parent row in their dimension."""
    return C.check_foreign_keys(_staging(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required values of the staging tables, zero counts included."""
    return C.check_not_null(_staging(spark, source_dir))


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values beyond the declared lengths and ranges, zero counts included."""
    return C.check_domain(_staging(spark, source_dir))


# --- loads ------------------------------------------------------------------


def _roots(spark: SparkSession) -> W.LoadRoots:
    return W.LoadRoots(scratch_location(spark, "load"))


def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine raw tables in a fresh raw layer; one profile row per table."""
    _, stats = W.ingest_sources(spark, source_dir, _roots(spark).raw)
    return stats


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the eight staging tables; one row per table with its row count."""
    pub = W.build_staging(load_sources(spark, source_dir), _roots(spark).staging, DEFAULT_RUN_TS)
    return W.staging_summary(spark, pub)


def publish_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate staging and publish only if every check passes (32 check rows).

    When a check fails nothing is published and the failing checks are
    logged as an error; the returned rows say which.
    """
    roots = _roots(spark)
    W.build_staging(load_sources(spark, source_dir), roots.staging, DEFAULT_RUN_TS)
    staging = Layer(spark, roots.staging).tables()
    return W.publish_warehouse(staging, roots.warehouse, raise_on_failure=False)


def publish_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish staging with rule-breaking rows set aside; rows per table."""
    roots = _roots(spark)
    W.build_staging(load_sources(spark, source_dir), roots.staging, DEFAULT_RUN_TS)
    pub = W.publish_with_quarantine(Layer(spark, roots.staging).tables(), roots.warehouse)
    return W.quarantine_summary(spark, pub)


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, staging and quarantined publication, then the report on the warehouse."""
    roots = _roots(spark)
    W.full_load(spark, source_dir, roots, DEFAULT_RUN_TS)
    return W.warehouse_report(spark, roots.warehouse)


def warehouse_rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load stopped part way and started again ends like an uninterrupted one.

    The first attempt is stopped after writing part of its staging tables
    (they are never committed); the restart publishes every layer afresh,
    and the result is read from the warehouse manifest.
    """
    roots = _roots(spark)
    W.ingest_sources(spark, source_dir, roots.raw)
    stopped = Layer(spark, roots.staging).begin()
    partial = StarModel(W.raw_tables(spark, roots.raw), DEFAULT_RUN_TS)
    stopped.write("admissions_dim", partial.dim_admission)
    stopped.write("patients_dimension", partial.dim_patient)
    W.full_load(spark, source_dir, roots, DEFAULT_RUN_TS)
    return W.quarantine_summary(spark, Layer(spark, roots.warehouse).latest())


def warehouse_sql_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, name its tables in SQL and describe every column through these names."""
    W.full_load(spark, source_dir, _roots(spark), DEFAULT_RUN_TS)
    return data_dictionary(spark)


def warehouse_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and account for every row that facts are made from."""
    roots = _roots(spark)
    published = W.full_load(spark, source_dir, roots, DEFAULT_RUN_TS, traced=True)
    return reconcile_sources(spark, Layer(spark, roots.raw).latest(), published)


def append_fact_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observation fact loaded by three appends to one stored table, read back."""
    m = keyed_model(spark, source_dir)
    path = scratch_location(spark, "fact-appends")
    return W.append_fact_parts(m.fact_parts(), path)


def extend_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """A date dimension of admission instants, extended with every other instant."""
    src = load_sources(spark, source_dir)
    layer = Layer(spark, scratch_location(spark, "dates"))
    first = D.surrogate_key(
        D.distinct_instants(src, {"admissions": D.INSTANT_COLUMNS["admissions"]}), ["full_date"], "date_id"
    )
    stored = layer.publish({"date_dimension": D.date_rows(first).select(*D.DATE_COLUMNS)})
    existing = spark.read.parquet(stored.paths["date_dimension"])
    extended = D.extend_dim_date(existing, D.distinct_instants(src))
    return spark.read.parquet(layer.publish({"date_dimension": extended}).paths["date_dimension"])


# --- operators and analytics ----------------------------------------------------


def surrogate_key_infusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense row keys for every infusion row in (starttime, orderid) order."""
    rows = load_sources(spark, source_dir)["inputevents"].select("orderid", "hadm_id", "itemid", "starttime")
    return surrogate_key(rows, ["starttime", "orderid"], "row_key", copies=True)


def interval_join_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions paired with their patient's measurements in the look-back window."""
    src = load_sources(spark, source_dir)
    return A.interval_join_measurements(src["admissions"], src["omr"])


def latest_in_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest chart date in each admission's look-back and the results on it."""
    src = load_sources(spark, source_dir)
    return A.latest_in_window_counts(src["admissions"], src["omr"])


def latest_measurement_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest value per admission and measurement name in the look-back."""
    src = load_sources(spark, source_dir)
    return A.latest_measurement_per_name(src["admissions"], src["omr"])


def blood_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions with blood-product events, their count and volume."""
    m = model(spark, source_dir)
    return A.blood_admissions(m.src["inputevents"], m.dim_blood_product)


def care_unit_at_infusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The care unit each blood-product event happened in (as-of lookup)."""
    m = model(spark, source_dir)
    return A.care_unit_at_infusion(m.src["inputevents"], m.dim_blood_product, m.src["transfers"])


def infusion_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blood-product event durations in whole minutes, source and rebased."""
    m = model(spark, source_dir)
    return A.infusion_minutes(m.src["inputevents"], m.dim_blood_product)


def weight_at_transfusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each blood-product event with the latest recorded weight on or before its day."""
    m = model(spark, source_dir)
    return A.weight_at_transfusion(m.src["inputevents"], m.dim_blood_product, m.src["omr"])


def blood_volume_per_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blood volume per kilogram of body weight per transfused admission."""
    m = model(spark, source_dir)
    return A.blood_volume_per_kg(m.src["inputevents"], m.dim_blood_product)


def overlapping_infusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping pairs of blood-product events per admission."""
    m = model(spark, source_dir)
    return A.overlapping_infusions(m.src["inputevents"], m.dim_blood_product)


def transfusion_peak_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 24 hours with the most packed red blood cells per admission."""
    m = model(spark, source_dir)
    return A.transfusion_peak(m.src["inputevents"], m.dim_blood_product)


def admission_research_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per admission for research."""
    m = model(spark, source_dir)
    return A.admission_research_table(
        m.src["patients"], m.src["admissions"], m.src["icustays"], m.src["inputevents"],
        m.dim_blood_product, m.src["diagnoses_icd"],
    )


def linked_infusion_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses of treatment: infusion orders joined by their links."""
    m = model(spark, source_dir)
    return courses.linked_infusion_orders(m.src["inputevents"], m.dim_blood_product)


def transfusion_need_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each of the newest admissions was to need blood, by what was known at admission."""
    m = model(spark, source_dir)
    tables = (m.src[t] for t in ("patients", "admissions", "transfers", "inputevents"))
    return forecast.transfusion_need_forecast(*tables, m.dim_blood_product, scratch_location(spark, "forecast"))


def transfusion_matched_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transfused intensive-care admission with a similar one without transfusion."""
    m = model(spark, source_dir)
    tables = (m.src[t] for t in ("patients", "admissions", "icustays", "inputevents"))
    return A.transfusion_matched_controls(*tables, m.dim_blood_product)


def cohort_search(
    spark: SparkSession, source_dir: str,
    wanted: Sequence[str] = ("Packed Red Blood Cells", "Chronic", "Blood Pressure"), unwanted: Sequence[str] = ("Platelets",),
) -> DataFrame:
    """Admissions in the published warehouse with facts of all wanted and no unwanted kinds."""
    roots = _roots(spark)
    W.build_staging(load_sources(spark, source_dir), roots.staging, DEFAULT_RUN_TS)
    published = W.publish_with_quarantine(Layer(spark, roots.staging).tables(), roots.warehouse)
    return A.cohort_search(*(published.read(spark, t) for t in ("observation_fact", "concept_dimension")), wanted, unwanted)


def mortality_after_transfusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-hospital death rate of admissions given each blood product."""
    m = model(spark, source_dir)
    return A.mortality_after_transfusion(m.src["inputevents"], m.dim_blood_product, m.src["admissions"])


def icu_blood_use_per_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blood-product events and volume within each intensive-care stay."""
    m = model(spark, source_dir)
    return A.icu_blood_use_per_stay(m.src["icustays"], m.src["inputevents"], m.dim_blood_product)


def late_recorded_infusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recording delay distribution of infusion rows."""
    return A.late_recorded_infusions(load_sources(spark, source_dir)["inputevents"])


def time_to_first_transfusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from admission to the first blood product, per transfused admission."""
    m = model(spark, source_dir)
    return A.time_to_first_transfusion(m.src["inputevents"], m.dim_blood_product, m.src["admissions"])


def transfusions_by_care_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfusion events, admissions and volume per admitting care unit."""
    m = model(spark, source_dir)
    return A.transfusions_by_care_unit(m.fact_transfusions, m.dim_provider)


def transfusions_by_rebased_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfusion events and volume per rebased month."""
    m = model(spark, source_dir)
    return A.transfusions_by_rebased_month(m.fact_transfusions, m.dim_date)


def transfused_patient_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfused patients, admissions and volume by gender and first insurance."""
    m = model(spark, source_dir)
    return A.transfused_patient_profile(m.fact_transfusions, m.dim_patient)


def top_diagnoses_transfused(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty diagnoses found in the most transfused admissions."""
    m = model(spark, source_dir)
    return A.top_diagnoses_transfused(
        m.src["inputevents"], m.dim_blood_product, m.src["diagnoses_icd"], m.dim_diagnosis
    )


def diagnosis_cooccurrence_transfused(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty diagnosis pairs found together in the most transfused admissions."""
    m = model(spark, source_dir)
    return A.diagnosis_cooccurrence_transfused(
        m.src["inputevents"], m.dim_blood_product, m.src["diagnoses_icd"], m.dim_diagnosis
    )


def length_of_stay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length-of-stay statistics in hours per admission type."""
    return A.length_of_stay_summary(load_sources(spark, source_dir)["admissions"])


def readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next admission of each patient and whether it came within 30 days."""
    return A.readmissions_30d(load_sources(spark, source_dir)["admissions"])


def hospital_census_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients in house, admitted and discharged per day."""
    return A.hospital_census_by_day(load_sources(spark, source_dir)["admissions"])


def care_unit_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive time in one care unit per admission, as episodes."""
    return A.care_unit_episodes(load_sources(spark, source_dir)["transfers"])


def dim_provider_case_blind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers merged under a case- and trailing-space-blind unit comparison."""
    return A.dim_provider_case_blind(load_sources(spark, source_dir)["transfers"])


def approx_distinct_patients_per_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per concept of the observation fact."""
    return A.approx_distinct_patients_per_concept(model(spark, source_dir).fact_observation)


def approx_transfusion_volume_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of transfusion volume per product."""
    return A.approx_transfusion_volume_quantiles(model(spark, source_dir).fact_transfusions)


def approx_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent infusion items with their row counts."""
    src = load_sources(spark, source_dir)
    return A.approx_top_items(src["inputevents"], src["d_items"])


# --- audits -----------------------------------------------------------------


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every raw column."""
    return U.source_profile(load_sources(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose references point at no parent row."""
    return U.orphan_references(load_sources(spark, source_dir))


def case_collision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values that differ only in case or trailing spaces."""
    return U.case_collision_audit(load_sources(spark, source_dir))


def temporal_consistency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose times contradict each other, per rule."""
    return U.temporal_consistency_audit(load_sources(spark, source_dir))


def rebase_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebased date-times shared by several source instants."""
    return U.rebase_collisions(D.distinct_instants(load_sources(spark, source_dir)))
