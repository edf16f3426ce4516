"""Declared schemas of the raw hospital tables and of the warehouse tables."""

from __future__ import annotations

import re

# Raw source tables, column names and Spark types as the load expects them.
SOURCE_DDL: dict[str, str] = {
    "patients": (
        "subject_id bigint, gender string, anchor_age smallint, anchor_year int, "
        "anchor_year_group string"
    ),
    "admissions": (
        "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, "
        "dischtime timestamp_ntz, deathtime timestamp_ntz, admission_type string, "
        "admit_provider_id string, admission_location string, "
        "discharge_location string, insurance string, language string, "
        "marital_status string, ethnicity string, edregtime timestamp_ntz, "
        "edouttime timestamp_ntz"
    ),
    "transfers": (
        "subject_id bigint, hadm_id bigint, transfer_id bigint, eventtype string, "
        "careunit string, intime timestamp_ntz, outtime timestamp_ntz"
    ),
    "icustays": (
        "subject_id bigint, hadm_id bigint, stay_id bigint, first_careunit string, "
        "last_careunit string, intime timestamp_ntz, outtime timestamp_ntz, "
        "los double"
    ),
    "d_items": (
        "itemid bigint, label string, abbreviation string, linksto string, "
        "category string, unitname string, param_type string, "
        "lownormalvalue smallint, highnormalvalue float"
    ),
    "inputevents": (
        "subject_id bigint, hadm_id bigint, stay_id bigint, orderid bigint, "
        "linkorderid bigint, itemid bigint, starttime timestamp_ntz, "
        "endtime timestamp_ntz, storetime timestamp_ntz, amount double, "
        "amountuom string, rate double, rateuom string, ordercategoryname string, "
        "statusdescription string, isopenbag int, totalamount double, "
        "originalamount double, originalrate double, patientweight double"
    ),
    "d_icd_diagnoses": "icd_code string, icd_version int, long_title string",
    "diagnoses_icd": (
        "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, "
        "icd_version int"
    ),
    "omr": (
        "subject_id bigint, chartdate date, seq_num int, result_name string, "
        "result_value string"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Natural key of each raw table; rows sharing it are copies of one record.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "transfers": ("transfer_id",),
    "icustays": ("stay_id",),
    "d_items": ("itemid",),
    "inputevents": ("orderid",),
    "d_icd_diagnoses": ("icd_code", "icd_version"),
    "diagnoses_icd": ("hadm_id", "seq_num"),
    "omr": ("subject_id", "chartdate", "result_name", "seq_num"),
}

# The observation fact: one entity-attribute-value table for all three kinds
# of observation, with six foreign keys and no primary key.
FACT_DDL = (
    "encounter_num bigint, patient_num bigint, concept_cd string, "
    "provider_id bigint, start_date bigint, end_date bigint, valtype_cd string, "
    "tval_char string, valueflag_cd string, quantity_num decimal(18,5), "
    "confidence_num decimal(18,5), rate_num decimal(18,5), "
    "amount_num decimal(18,5), originalamount_num decimal(18,5), "
    "originalrate_num decimal(18,5), patientweight_num decimal(18,5), "
    "update_date timestamp, download_date timestamp, import_date timestamp, "
    "sourcesystem_cd string, upload_id int"
)

# Where a fact comes from: stored with the facts of a traced load, but not shown as columns of a table.
LINEAGE_DDL = "source_table string, source_row bigint"
LINEAGE = ("source_table", "source_row")
FACT_SOURCES = ("omr", "diagnoses_icd", "inputevents")

DATE_DDL = (
    "date_id bigint, full_date timestamp_ntz, corrected_date timestamp_ntz, "
    "rebased_ts timestamp_ntz, year int, month int, day int, hour int, "
    "minute int, day_of_week int, quarter int, semester int"
)

CONCEPT_DDL = (
    "concept_path string, concept_cd string, name_char string, "
    "update_date timestamp, download_date timestamp, import_date timestamp, "
    "sourcesystem_cd string, upload_id int"
)

ADMISSION_DIM_DDL = (
    "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, "
    "dischtime timestamp_ntz, deathtime timestamp_ntz, "
    "admission_location string, discharge_location string"
)

PATIENT_DIM_DDL = (
    "subject_id bigint, gender string, anchor_age smallint, anchor_year int, "
    "anchor_year_group string, ethnicity string, insurance string, "
    "language string, marital_status string"
)

DIAGNOSIS_DIM_DDL = (
    "diagnosis_cd string, icd_code string, icd_version int, diagnosis_name string"
)

PROVIDER_DIM_DDL = "provider_cd bigint, eventtype string, careunit string"

BLOOD_PRODUCT_DIM_DDL = SOURCE_DDL["d_items"]

# Staging and warehouse table names, in publication order (dimensions first).
STAGING_DDL: dict[str, str] = {
    "admissions_dim": ADMISSION_DIM_DDL,
    "blood_product_dim": BLOOD_PRODUCT_DIM_DDL,
    "concept_dimension": CONCEPT_DDL,
    "date_dimension": DATE_DDL,
    "diagnoses_dimension": DIAGNOSIS_DIM_DDL,
    "patients_dimension": PATIENT_DIM_DDL,
    "provider_dimension": PROVIDER_DIM_DDL,
    "observation_fact": FACT_DDL,
}

STAGING_TABLES: tuple[str, ...] = tuple(STAGING_DDL)
DIMENSION_TABLES: tuple[str, ...] = tuple(t for t in STAGING_TABLES if t != "observation_fact")


def columns(ddl: str) -> list[tuple[str, str]]:
    """Split a column DDL string into ``(name, type)`` pairs, in order."""
    parts = re.split(r",\s*(?![^()]*\))", ddl.strip())
    out = []
    for part in parts:
        name, type_ = part.strip().split(" ", 1)
        out.append((name, type_.strip()))
    return out
