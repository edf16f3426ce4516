"""The observation fact and its three parts.

Each part is conformed to the 21-column fact schema. Dimension lookups are
left joins from natural to surrogate key (a miss gives a NULL key and keeps
the row) except where a part is defined by an inner match. No join carries a
broadcast hint: adaptive execution broadcasts the sides it measures to be
small at run time (providers, blood items, diagnosis codes), while the date
dimension, which grows with the data, is joined by shuffle. If the source rows
are numbered (``LINEAGE``), every fact keeps the table and number of its row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.time import at_midnight
from wardhouse.operators.conform import conform
from wardhouse.operators.temporal import latest_in_window, lookback_window
from wardhouse.sources.schemas import FACT_DDL, LINEAGE

LOOKBACK_YEARS = 2
MEASURE_COLUMNS = ("rate", "amount", "originalamount", "originalrate", "patientweight")


def fact_defaults(run_ts: datetime) -> dict:
    """Audit defaults of every fact row: load time stamped, the rest NULL."""
    return {"update_date": F.lit(run_ts).cast("timestamp")}


def date_key(df: DataFrame, date_dim: DataFrame, ts, alias: str) -> DataFrame:
    """Add ``alias``: the ``date_id`` whose ``full_date`` equals ``ts`` (NULL on a miss)."""
    dates = date_dim.select(F.col("full_date").alias(f"__{alias}_t"), F.col("date_id").alias(alias))
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return df.join(dates, ts_col == F.col(f"__{alias}_t"), "left").drop(f"__{alias}_t")


def lineage(df: DataFrame) -> list[str]:
    """The columns of ``df`` that say which source row each row comes from."""
    return [c for c in LINEAGE if c in df.columns]


def blood_events(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Input events of blood-product items (repeats kept)."""
    items = blood_products.select("itemid")
    return inputevents.join(items, "itemid", "left_semi")


def blood_admission_ids(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Distinct hadm_id of admissions with at least one blood-product event."""
    return blood_events(inputevents, blood_products).select("hadm_id").distinct()


def admit_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers rows that admitted a patient (eventtype exactly ``'admit'``)."""
    return transfers.where(F.col("eventtype") == "admit")


def admitting_providers(transfers: DataFrame, providers: DataFrame, how: str) -> DataFrame:
    """Provider key of each admitting transfer; ``how='left'`` keeps transfers without one.

    Facts join this by admission, so only transfers ever meet the few, very
    uneven care units.
    """
    units = admit_transfers(transfers).select("subject_id", "hadm_id", "careunit")
    return units.join(providers.select("careunit", "provider_cd"), "careunit", how).drop("careunit")


def fact_transfusions(
    inputevents: DataFrame,
    transfers: DataFrame,
    blood_products: DataFrame,
    providers: DataFrame,
    date_dim: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """One fact per blood-product event and admitting unit of its admission.

    Events whose admission has no admitting transfer with a known provider
    unit drop out (inner joins); two such transfers give two facts. The six
    measures are rounded half-up to two places.
    """
    events = blood_events(inputevents, blood_products).join(
        admitting_providers(transfers, providers, "inner"), ["subject_id", "hadm_id"], "inner"
    )
    events = date_key(events, date_dim, "starttime", "start_date")
    events = date_key(events, date_dim, "endtime", "end_date")
    measures = {f"{m}_num": F.round(F.col(m), 2) for m in MEASURE_COLUMNS}
    shaped = events.select(
        F.col("hadm_id").alias("encounter_num"),
        F.col("subject_id").alias("patient_num"),
        F.col("itemid").cast("string").alias("concept_cd"),
        F.col("provider_cd").alias("provider_id"),
        "start_date",
        "end_date",
        F.lit("N").alias("valtype_cd"),
        F.col("ordercategoryname").alias("tval_char"),
        F.col("isopenbag").cast("string").alias("valueflag_cd"),
        F.round(F.col("totalamount"), 2).alias("quantity_num"),
        *[v.alias(k) for k, v in measures.items()],
        *lineage(events),
    )
    return conform(shaped, FACT_DDL, fact_defaults(run_ts), keep=LINEAGE)


def fact_diagnoses(
    diagnoses_icd: DataFrame,
    inputevents: DataFrame,
    transfers: DataFrame,
    admissions: DataFrame,
    blood_products: DataFrame,
    diagnoses: DataFrame,
    providers: DataFrame,
    date_dim: DataFrame,
    run_ts: datetime,
    cohort: str = "code",
) -> DataFrame:
    """Diagnosis facts of the transfusion cohort, once per admitting transfer.

    ``cohort='code'`` keeps every diagnosis row whose ICD code (any version)
    was billed in some admission with a blood-product event, so admissions
    without a transfusion are included. ``cohort='admission'`` keeps only the
    rows of admissions that had a blood-product event themselves. Each row is
    repeated per admitting transfer of its admission, or kept once with a
    NULL provider when there is none.
    """
    rows = diagnosis_cohort(diagnoses_icd, inputevents, blood_products, cohort)
    return diagnosis_facts(rows, transfers, admissions, diagnoses, providers, date_dim, run_ts)


def cohort_codes(diagnoses_icd: DataFrame, inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """Distinct ICD codes (any version) billed in an admission with a blood-product event."""
    transfused = blood_admission_ids(inputevents, blood_products)
    return diagnoses_icd.join(transfused, "hadm_id", "left_semi").select("icd_code").distinct()


def diagnosis_cohort(
    diagnoses_icd: DataFrame, inputevents: DataFrame, blood_products: DataFrame, cohort: str = "code"
) -> DataFrame:
    """Diagnosis rows of the transfusion cohort (see :func:`fact_diagnoses`)."""
    if cohort == "code":
        return diagnoses_icd.join(cohort_codes(diagnoses_icd, inputevents, blood_products), "icd_code", "left_semi")
    if cohort == "admission":
        return diagnoses_icd.join(blood_admission_ids(inputevents, blood_products), "hadm_id", "left_semi")
    raise ValueError(f"unknown cohort {cohort!r}")


def diagnosis_facts(
    rows: DataFrame,
    transfers: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    providers: DataFrame,
    date_dim: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Diagnosis rows as facts: once per admitting transfer (or once with no provider)."""
    rows = rows.join(admitting_providers(transfers, providers, "left"), ["subject_id", "hadm_id"], "left")
    rows = rows.join(
        diagnoses.select("icd_code", "icd_version", "diagnosis_cd"),
        ["icd_code", "icd_version"],
        "left",
    )
    stays = admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    rows = rows.join(stays, ["subject_id", "hadm_id"], "left")
    rows = date_key(rows, date_dim, "admittime", "start_date")
    rows = date_key(rows, date_dim, "dischtime", "end_date")
    shaped = rows.select(
        F.col("hadm_id").alias("encounter_num"),
        F.col("subject_id").alias("patient_num"),
        F.col("diagnosis_cd").alias("concept_cd"),
        F.col("provider_cd").alias("provider_id"),
        "start_date",
        "end_date",
        F.lit("N").alias("valtype_cd"),
        *lineage(rows),
    )
    return conform(shaped, FACT_DDL, fact_defaults(run_ts), keep=LINEAGE)


def latest_chart_dates(admissions: DataFrame, omr: DataFrame, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per admission, the latest chart date of its patient within the look-back.

    The window runs from ``years`` calendar years before admission to
    discharge, both ends included, with chart dates taken at midnight.
    """
    spans = admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    lo, hi = lookback_window("admittime", "dischtime", years)
    return latest_in_window(
        spans, omr, ["subject_id"], ["hadm_id", "subject_id"], "chartdate", lo, hi
    )


def fact_measurements(
    omr: DataFrame,
    admissions: DataFrame,
    transfers: DataFrame,
    providers: DataFrame,
    date_dim: DataFrame,
    run_ts: datetime,
    provider_scope: str = "patient",
) -> DataFrame:
    """Measurement facts on each admission's latest chart date in the look-back.

    Every named result of the patient on that date is emitted once per
    distinct admitting unit: of any admission of the patient
    (``provider_scope='patient'``) or of the same admission
    (``provider_scope='admission'``). A NULL unit counts as one unit and gets
    a NULL provider. The maximum is taken per admission before the fan-out
    to units, and units are resolved to provider keys before they multiply.
    """
    latest = latest_chart_dates(admissions, omr)
    results = omr.where(F.col("result_name").isNotNull()).select(
        "subject_id", "chartdate", "result_name", "result_value", *lineage(omr)
    )
    on_date = latest.join(
        results,
        (latest["subject_id"] == results["subject_id"])
        & (latest["latest_chartdate"] == results["chartdate"]),
        "inner",
    ).select(latest["hadm_id"], latest["subject_id"], "chartdate", "result_name", "result_value", *lineage(omr))

    if provider_scope == "patient":
        keys = ["subject_id"]
    elif provider_scope == "admission":
        keys = ["subject_id", "hadm_id"]
    else:
        raise ValueError(f"unknown provider_scope {provider_scope!r}")
    units = admit_transfers(transfers).select(*keys, "careunit").distinct()
    units = units.join(
        providers.select("careunit", "provider_cd"), "careunit", "left"
    ).drop("careunit")
    rows = on_date.join(units, keys, "inner")
    rows = date_key(rows, date_dim, at_midnight("chartdate"), "start_date")
    shaped = rows.select(
        F.col("hadm_id").alias("encounter_num"),
        F.col("subject_id").alias("patient_num"),
        F.col("result_name").alias("concept_cd"),
        F.col("provider_cd").alias("provider_id"),
        "start_date",
        F.lit(None).cast("bigint").alias("end_date"),
        F.lit("T").alias("valtype_cd"),
        F.col("result_value").alias("tval_char"),
        *lineage(rows),
    )
    return conform(shaped, FACT_DDL, fact_defaults(run_ts), keep=LINEAGE)


def fact_observation(parts: list[DataFrame]) -> DataFrame:
    """Bag union of conformed fact parts; nothing is deduplicated or filtered."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
