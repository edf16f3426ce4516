"""Physical plans: built-in expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from tests.golden import write_golden
from wardhouse import jobs
from wardhouse.plans import reports as R
from wardhouse.plans import warehouse as W
from wardhouse.plans.model import DEFAULT_RUN_TS
from wardhouse.sources.layers import Layer
from wardhouse.sources.tables import load_sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PLANNED = [
    "dim_date", "dim_patient", "dim_provider", "fact_measurements", "fact_diagnoses", "fact_transfusions",
    "transfusion_report", "transfusion_report_all_products", "check_foreign_keys", "care_unit_at_infusion",
    "weight_at_transfusion", "overlapping_infusions", "care_unit_episodes", "icu_blood_use_per_stay",
    "latest_measurement_per_name", "surrogate_key_infusions", "source_profile", "orphan_references",
    "diagnosis_cooccurrence_transfused", "transfusion_report_by_unit_and_month", "time_to_first_transfusion",
    "dim_patient_history", "admission_research_table", "transfusion_peak_24h", "hospital_census_by_day",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def source_dir(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="wardhouse-plans-"))


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_operators(spark, source_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, source_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_instants_scan_each_table_once(spark, source_dir):
    plan = plan_of(jobs.distinct_instants(spark, source_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 5


def test_lookups_group_probes_together_with_history(spark, source_dir):
    plan = jobs.latest_measurement_per_name(spark, source_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    names = [line.lstrip(" :+-") for line in plan if not line.lstrip(" :+-").startswith(("Project", "Sort "))]
    above = [parent for parent, name in zip(names, names[1:]) if name == "Union"]
    assert above and all("Aggregate" in name for name in above)


@pytest.mark.parametrize("name", ["source_profile", "linked_infusion_orders"])
def test_distinct_counts_do_not_copy_whole_rows(spark, source_dir, name):
    assert "Expand" not in plan_of(getattr(jobs, name)(spark, source_dir))


def test_report_pushes_concept_filter_into_the_fact_scan(spark, source_dir):
    roots = W.LoadRoots(tempfile.mkdtemp(prefix="wardhouse-plans-"))
    W.build_staging(load_sources(spark, source_dir), roots.staging, DEFAULT_RUN_TS)
    st = Layer(spark, roots.staging).tables()
    plan = plan_of(R.transfusion_report(st["observation_fact"], st["date_dimension"], st["concept_dimension"]))
    assert "EqualTo(concept_cd,ScalarSubquery" in plan
    assert "ReadSchema: struct<encounter_num:bigint,concept_cd:string,start_date:bigint,end_date:bigint,quantity_num" in plan


def scans(plan: str, table: str) -> int:
    """Scans of a stored table that are executed (a reused exchange repeats none)."""
    return len(re.findall(rf"^Location: \w+ \[\S*/{table}", plan, flags=re.M))


def test_dates_are_numbered_from_instants_gathered_once(spark, source_dir):
    assert scans(plan_of(jobs.dim_date(spark, source_dir)), "inputevents") == 0


def test_fact_reads_infusions_at_most_three_times(spark, source_dir):
    assert 1 <= scans(plan_of(jobs.fact_observation(spark, source_dir)), "inputevents") <= 3


def test_facts_never_shuffle_by_care_unit(spark, source_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.fact_diagnoses(spark, source_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_unit = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(careunit", plan)
    assert by_unit and not any("icd_code" in columns for columns in by_unit)
