"""Conformed dimensions of the clinical star schema.

Every builder takes raw (or staged) frames and returns a lazy frame; nothing
is collected. Generated keys (``date_id``, ``provider_cd``) come from
:func:`wardhouse.operators.surrogate_key`, numbered in natural-key order, so
rebuilding from the same input gives the same keys.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wardhouse.functions.time import at_midnight, fold_leap_day, rebase
from wardhouse.operators.conform import conform
from wardhouse.operators.keys import surrogate_key
from wardhouse.operators.sequence import count_before, neighbour
from wardhouse.sources.layers import stored
from wardhouse.sources.schemas import CONCEPT_DDL

# Time columns whose distinct values make up the date dimension, per table.
INSTANT_COLUMNS: dict[str, tuple[str, ...]] = {
    "admissions": ("admittime", "dischtime", "deathtime", "edregtime", "edouttime"),
    "transfers": ("intime", "outtime"),
    "icustays": ("intime", "outtime"),
    "inputevents": ("starttime", "endtime", "storetime"),
    "omr": ("chartdate",),
}

# Attributes of a patient that an admission records.
PATIENT_ATTRIBUTES = ("ethnicity", "insurance", "language", "marital_status")

# Order categories mark an item as a blood product when, lower-cased, they
# contain this word.
BLOOD_WORD = "blood"

# Concept path prefixes and source systems of the three concept vocabularies.
ITEM_PATH_PREFIX = "/mimic4/items/"
DIAGNOSIS_PATH_PREFIX = "/stage_area_1/diagnoses_dimension/"
MEASUREMENT_PATH_PREFIX = "/mimic4/omr/"
ITEM_SOURCE = "mimic4"
DIAGNOSIS_SOURCE = "stage_area_1"
MEASUREMENT_SOURCE = "mimic4"


def distinct_instants(
    tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]] = INSTANT_COLUMNS
) -> DataFrame:
    """Distinct non-null date-times of the listed columns, as ``full_date``.

    Each table is scanned once: its time columns are exploded from one array
    (dates taken as midnight), nulls are dropped before the shuffle, and the
    distinct runs as a partial aggregate per input partition before the
    exchange.
    """
    parts = []
    for name, cols in columns.items():
        df = tables[name]
        exprs = [
            at_midnight(c) if isinstance(df.schema[c].dataType, DateType) else F.col(c)
            for c in cols
        ]
        parts.append(df.select(F.explode(F.array(*exprs)).alias("full_date")))
    union = reduce(DataFrame.unionByName, parts)
    return union.where(F.col("full_date").isNotNull()).distinct()


def rebase_timestamps(instants: DataFrame, column: str = "full_date") -> DataFrame:
    """``full_date`` with its leap-day-folded and rebased values."""
    return instants.withColumns(
        {"corrected_date": fold_leap_day(column), "rebased_ts": rebase(column)}
    )


def with_calendar(df: DataFrame, column: str = "rebased_ts") -> DataFrame:
    """Calendar attributes of ``column``: parts, weekday (1 = Sunday), quarter, semester."""
    t = F.col(column)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "day": F.dayofmonth(t),
            "hour": F.hour(t),
            "minute": F.minute(t),
            "day_of_week": F.dayofweek(t),
            "quarter": F.quarter(t),
            "semester": F.when(F.month(t) <= 6, 1).otherwise(2),
        }
    )


DATE_COLUMNS = (
    "date_id", "full_date", "corrected_date", "rebased_ts", "year", "month", "day",
    "hour", "minute", "day_of_week", "quarter", "semester",
)


def date_rows(instants: DataFrame) -> DataFrame:
    """Date dimension rows without a key: rebased values and calendar."""
    return with_calendar(rebase_timestamps(instants))


def dim_date(tables: dict[str, DataFrame]) -> DataFrame:
    """One keyed row per distinct instant; ``date_id`` dense in ``full_date`` order."""
    # Numbering reads its rows several times, so the distinct instants are gathered once.
    keyed = surrogate_key(stored(distinct_instants(tables), "instants"), ["full_date"], "date_id")
    return date_rows(keyed.select("date_id", "full_date")).select(*DATE_COLUMNS)


def extend_dim_date(existing: DataFrame, instants: DataFrame) -> DataFrame:
    """``existing`` with the rows of :func:`new_dates`; existing rows keep their keys and values."""
    return existing.select(*DATE_COLUMNS).unionByName(new_dates(existing, instants))


def new_dates(existing: DataFrame, instants: DataFrame) -> DataFrame:
    """Date rows of the instants missing from ``existing``, numbered after its largest key.

    They get ``max + 1, max + 2, ...`` in ascending ``full_date`` order.
    """
    current_max = existing.agg(F.coalesce(F.max("date_id"), F.lit(0))).first()[0]
    # Numbering reads its rows several times.
    fresh = stored(instants.join(existing.select("full_date"), "full_date", "left_anti"), "new-instants")
    keyed = surrogate_key(fresh, ["full_date"], "date_id", start=int(current_max) + 1)
    return date_rows(keyed.select("date_id", "full_date")).select(*DATE_COLUMNS)


def dim_admission(admissions: DataFrame) -> DataFrame:
    """Admission ids, raw times and locations, one row per admission row."""
    return admissions.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
        "admission_location", "discharge_location",
    )


def first_per_key(df: DataFrame, key: str, order: list, values: list[str]) -> DataFrame:
    """The first row per ``key`` by ``order`` (list of Columns), as one aggregate.

    ``min`` over a struct of the sort columns followed by the values picks the
    first row with partial aggregation map-side, so a key with many rows is
    combined in every task instead of being gathered into one window.
    """
    picked = df.groupBy(key).agg(
        F.min(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *values)).alias("__first")
    )
    return picked.select(key, *[F.col(f"__first.{v}").alias(v) for v in values])


def admission_order() -> list:
    """First-admission order: admittime ascending with nulls first, then hadm_id."""
    return [F.col("admittime").isNotNull(), F.col("admittime"), F.col("hadm_id")]


def first_admission_per_patient(admissions: DataFrame) -> DataFrame:
    """Each patient's first admission and number of admission rows."""
    picked = admissions.groupBy("subject_id").agg(
        F.min(
            F.struct(
                *[o.alias(f"__o{i}") for i, o in enumerate(admission_order())],
                F.col("hadm_id").alias("first_hadm_id"),
                F.col("admittime").alias("first_admittime"),
            )
        ).alias("__first"),
        F.count(F.lit(1)).alias("admissions"),
    )
    return picked.select(
        "subject_id", "__first.first_hadm_id", "__first.first_admittime", "admissions"
    )


def dim_patient(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Patients with an admission, with attributes of their first admission."""
    first = first_per_key(
        admissions,
        "subject_id",
        admission_order(),
        list(PATIENT_ATTRIBUTES),
    )
    return patients.select(
        "subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group"
    ).join(first, "subject_id", "inner")


def dim_patient_history(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Patient attributes over time: one row per run of admissions that agree on all of them.

    Covers the patients of :func:`dim_patient`, whose attributes are those of
    version 1. A version applies from the admission that brought it up to the
    next version; values that return later start a new one. Runs are found by
    looking one admission back and counting the changes.
    """
    rows = admissions.join(patients.select("subject_id"), "subject_id", "left_semi").select(
        "subject_id", "hadm_id", "admittime", *PATIENT_ATTRIBUTES, F.lit(True).alias("seen")
    )
    order = [F.col(c) for c in ("admittime", "hadm_id", *PATIENT_ATTRIBUTES)]
    looked = neighbour(rows, ["subject_id"], "admittime", order, ["seen", *PATIENT_ATTRIBUTES], "last_", "previous")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"last_{c}")) for c in PATIENT_ATTRIBUTES])
    changes = looked.withColumn("changed", F.col("last_seen").isNull() | ~same)
    numbered = count_before(
        changes, ["subject_id"], "admittime", F.col("changed"), [*order, ~F.col("changed")], "version_no"
    )
    versions = numbered.groupBy("subject_id", "version_no", *PATIENT_ATTRIBUTES).agg(
        F.min(F.struct("admittime"))["admittime"].alias("valid_from"), F.count(F.lit(1)).alias("admissions")
    )
    dated = neighbour(
        versions, ["subject_id"], "valid_from", [F.col("valid_from"), F.col("version_no")], ["version_no", "valid_from"], "next_"
    )
    return dated.select(
        "subject_id", F.col("version_no").cast("int"), *PATIENT_ATTRIBUTES, "valid_from",
        F.col("next_valid_from").alias("valid_to"), F.col("next_version_no").isNull().alias("is_current"), "admissions",
    )


def admission_date_roles(admissions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Admit, discharge and death date keys of each admission.

    The three roles are resolved with one join: each admission becomes three
    (role, time) rows, joined once to the date dimension on the raw time and
    folded back per admission. NULL times give NULL keys.
    """
    roles = admissions.select(
        "hadm_id",
        F.explode(
            F.array(
                F.struct(F.lit("admit").alias("role"), F.col("admittime").alias("t")),
                F.struct(F.lit("disch").alias("role"), F.col("dischtime").alias("t")),
                F.struct(F.lit("death").alias("role"), F.col("deathtime").alias("t")),
            )
        ).alias("r"),
    ).select("hadm_id", "r.role", "r.t")
    keyed = roles.join(
        date_dim.select(F.col("full_date").alias("t"), "date_id"), "t", "left"
    )
    return keyed.groupBy("hadm_id").agg(
        *[
            F.max(F.when(F.col("role") == r, F.col("date_id"))).alias(f"{r}_date_id")
            for r in ("admit", "disch", "death")
        ]
    )


def admissions_rebased(admissions: DataFrame) -> DataFrame:
    """Admissions with admit, discharge and death times rebased; NULL stays NULL.

    The rebased value is a function of the raw time alone, so it is computed
    inline instead of being looked up in the date dimension three times.
    """
    return admissions.select(
        "subject_id", "hadm_id",
        rebase("admittime").alias("admittime"),
        rebase("dischtime").alias("dischtime"),
        rebase("deathtime").alias("deathtime"),
        "admission_type", "admit_provider_id", "admission_location",
        "discharge_location", "insurance", "language", "marital_status", "ethnicity",
    )


def dim_diagnosis(d_icd_diagnoses: DataFrame) -> DataFrame:
    """Distinct dictionary diagnoses keyed ``<code>_<version>``."""
    return d_icd_diagnoses.select(
        F.concat(F.col("icd_code"), F.lit("_"), F.col("icd_version").cast("string")).alias(
            "diagnosis_cd"
        ),
        "icd_code",
        "icd_version",
        F.col("long_title").alias("diagnosis_name"),
    ).distinct()


def provider_units(transfers: DataFrame) -> DataFrame:
    """Distinct care units of admitting transfers; a NULL unit reads ``'discharge'``."""
    return (
        transfers.where(F.col("eventtype") == "admit")
        .select(
            F.lit("admit").alias("eventtype"),
            F.coalesce(F.col("careunit"), F.lit("discharge")).alias("careunit"),
        )
        .distinct()
    )


def dim_provider(transfers: DataFrame) -> DataFrame:
    """One generated key per admitting care unit, in code-point order of the unit."""
    keyed = surrogate_key(provider_units(transfers), ["careunit"], "provider_cd", buckets=16)
    return keyed.select("provider_cd", "eventtype", "careunit")


def blood_item_ids(inputevents: DataFrame, word: str = BLOOD_WORD) -> DataFrame:
    """Item ids given at least once under an order category containing ``word``."""
    return (
        inputevents.where(F.lower(F.col("ordercategoryname")).contains(word))
        .select("itemid")
        .distinct()
    )


def dim_blood_product(d_items: DataFrame, inputevents: DataFrame) -> DataFrame:
    """Dictionary items that are blood products (all nine item columns)."""
    return d_items.join(blood_item_ids(inputevents), "itemid", "left_semi")


def dim_concept(
    blood_products: DataFrame,
    diagnoses: DataFrame,
    omr: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """One vocabulary of blood items, dictionary diagnoses and measurement names.

    A bag union: codes colliding across the three parts are kept, and the
    primary-key check reports them.
    """

    def path(prefix: str, code) -> F.Column:
        return F.concat(F.lit(prefix), F.replace(code, F.lit(" "), F.lit("_")))

    items = blood_products.select(
        F.col("itemid").cast("string").alias("concept_cd"),
        F.col("label").alias("name_char"),
    ).select(
        path(ITEM_PATH_PREFIX, F.col("concept_cd")).alias("concept_path"),
        "concept_cd", "name_char", F.lit(ITEM_SOURCE).alias("sourcesystem_cd"),
    )
    diags = diagnoses.select(
        path(DIAGNOSIS_PATH_PREFIX, F.col("diagnosis_cd")).alias("concept_path"),
        F.col("diagnosis_cd").alias("concept_cd"),
        F.col("diagnosis_name").alias("name_char"),
        F.lit(DIAGNOSIS_SOURCE).alias("sourcesystem_cd"),
    )
    names = omr.select("result_name").distinct()
    measures = names.select(
        path(MEASUREMENT_PATH_PREFIX, F.col("result_name")).alias("concept_path"),
        F.col("result_name").alias("concept_cd"),
        F.col("result_name").alias("name_char"),
        F.lit(MEASUREMENT_SOURCE).alias("sourcesystem_cd"),
    )
    parts = items.unionByName(diags).unionByName(measures)
    stamped = parts.withColumns(
        {
            "update_date": F.lit(run_ts).cast("timestamp"),
            "download_date": F.lit(None).cast("timestamp"),
            "import_date": F.lit(None).cast("timestamp"),
            "upload_id": F.lit(1),
        }
    )
    return conform(stamped, CONCEPT_DDL)
