"""Audits of the raw tables: profiles, orphans, text collisions, time contradictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import fold_text
from wardhouse.plans.dimensions import rebase_timestamps

# Child-to-parent references of the raw tables:
# (relation name, child table, child columns, parent table, parent columns).
REFERENCES = (
    ("admissions.subject_id->patients.subject_id", "admissions", ("subject_id",), "patients", ("subject_id",)),
    ("transfers.hadm_id->admissions.hadm_id", "transfers", ("hadm_id",), "admissions", ("hadm_id",)),
    ("icustays.hadm_id->admissions.hadm_id", "icustays", ("hadm_id",), "admissions", ("hadm_id",)),
    ("inputevents.hadm_id->admissions.hadm_id", "inputevents", ("hadm_id",), "admissions", ("hadm_id",)),
    ("inputevents.stay_id->icustays.stay_id", "inputevents", ("stay_id",), "icustays", ("stay_id",)),
    ("inputevents.itemid->d_items.itemid", "inputevents", ("itemid",), "d_items", ("itemid",)),
    ("diagnoses_icd.hadm_id->admissions.hadm_id", "diagnoses_icd", ("hadm_id",), "admissions", ("hadm_id",)),
    (
        "diagnoses_icd.icd_code->d_icd_diagnoses.icd_code",
        "diagnoses_icd", ("icd_code", "icd_version"), "d_icd_diagnoses", ("icd_code", "icd_version"),
    ),
    ("omr.subject_id->patients.subject_id", "omr", ("subject_id",), "patients", ("subject_id",)),
)

# Text columns whose spelling variants the collision audit looks for.
COLLISION_COLUMNS = (
    ("d_items", "label"),
    ("transfers", "careunit"),
    ("inputevents", "ordercategoryname"),
    ("omr", "result_name"),
    ("diagnoses_icd", "icd_code"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def source_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every raw column.

    Each column is read and grouped by itself, so a task holds single values
    and never a row as wide as the table for each of them.
    """
    frames = []
    for table, df in sources.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            frames.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                    F.count("value").alias("distinct_values"),
                ).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "rows", "null_rows", "distinct_values")
            )
    return _union(frames)


def orphan_references(sources: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows and distinct values pointing at no parent row.

    Child values are counted first (one row per distinct reference), then
    anti-joined with the distinct parent keys.
    """
    frames = []
    for name, child, ccols, parent, pcols in REFERENCES:
        keys = [f"__k{i}" for i in range(len(ccols))]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ccols])
        refs = (
            sources[child].where(present)
            .groupBy(*[F.col(c).alias(k) for c, k in zip(ccols, keys)])
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        parents = sources[parent].select(*[F.col(c).alias(k) for c, k in zip(pcols, keys)]).distinct()
        orphans = refs.join(parents, keys, "left_anti")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_values")
        )
    return _union(frames)


def case_collision_audit(sources: dict[str, DataFrame]) -> DataFrame:
    """Folded text values shared by two or more exact spellings."""
    frames = []
    for table, col in COLLISION_COLUMNS:
        exact = (
            sources[table].where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("__v"))
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        folded = exact.groupBy(fold_text("__v").alias("folded_value")).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("__n").alias("rows")
        )
        frames.append(
            folded.where(F.col("variants") >= 2).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                "folded_value", "variants", F.col("rows").cast("bigint"),
            )
        )
    return _union(frames)


def temporal_consistency_audit(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows whose times contradict each other, per rule (zero counts included)."""
    adm = sources["admissions"]
    death_outside = F.col("deathtime").isNotNull() & ~F.col("deathtime").between(
        F.col("admittime"), F.col("dischtime")
    )
    stays = adm.select("hadm_id", F.col("admittime").alias("__a"), F.col("dischtime").alias("__d")).distinct()
    icu = sources["icustays"].join(stays, "hadm_id", "inner")
    rules = [
        ("discharge_before_admit", "admissions", adm, F.col("dischtime") < F.col("admittime")),
        ("death_outside_stay", "admissions", adm, death_outside),
        ("ed_out_before_in", "admissions", adm, F.col("edouttime") < F.col("edregtime")),
        ("transfer_out_before_in", "transfers", sources["transfers"], F.col("outtime") < F.col("intime")),
        ("icu_outside_stay", "icustays", icu, (F.col("intime") < F.col("__a")) | (F.col("outtime") > F.col("__d"))),
        ("infusion_ends_before_start", "inputevents", sources["inputevents"], F.col("endtime") < F.col("starttime")),
        ("stored_before_end", "inputevents", sources["inputevents"], F.col("storetime") < F.col("endtime")),
    ]
    return _union(
        [
            df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("rows")).select(
                F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "rows"
            )
            for rule, table, df, cond in rules
        ]
    )


def rebase_collisions(instants: DataFrame) -> DataFrame:
    """Rebased date-times that several distinct source instants map to."""
    rebased = rebase_timestamps(instants)
    return (
        rebased.groupBy("rebased_ts")
        .agg(
            F.count_distinct("full_date").alias("instants"),
            F.min("full_date").alias("first_full_date"),
            F.max("full_date").alias("last_full_date"),
        )
        .where(F.col("instants") >= 2)
    )
