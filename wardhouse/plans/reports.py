"""The transfusion report and its variants.

The report resolves one product name to its concept code with an
uncorrelated scalar subquery (``DataFrame.scalar()``): it runs once, gives
no rows when nothing matches, and fails the job when the name is ambiguous.
Durations are whole minutes between the two date-dimension values of each
fact (rebased by default), summed per admission and divided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import fold_text
from wardhouse.functions.time import minutes_between
from wardhouse.plans.dimensions import ITEM_PATH_PREFIX, ITEM_SOURCE

DEFAULT_PRODUCT = "Packed Red Blood Cells"
REPORT_COLUMNS = (
    "encounter_num",
    "procedures_amount",
    "total_product_to_admission_ml",
    "total_procedures_time_hours",
)


def concept_code(concepts: DataFrame, name: str) -> Column:
    """The single concept code named exactly ``name``, as a scalar subquery.

    Evaluates to NULL when no concept has the name and fails the query when
    two or more do.
    """
    return concepts.where(F.col("name_char") == F.lit(name)).select("concept_cd").scalar()


def concept_lookup_by_name(concepts: DataFrame, name: str = DEFAULT_PRODUCT) -> DataFrame:
    """The concept named exactly ``name``: one row, none, or a failed job if ambiguous."""
    return concepts.where(
        (F.col("name_char") == F.lit(name)) & (F.col("concept_cd") == concept_code(concepts, name))
    ).select("concept_cd", "concept_path", "sourcesystem_cd")


def _with_span(fact: DataFrame, date_dim: DataFrame, clock: str) -> DataFrame:
    """Facts whose start and end both resolve in the date dimension, with their times."""
    if clock == "rebased":
        value = "rebased_ts"
    elif clock == "source":
        value = "full_date"
    else:
        raise ValueError(f"unknown clock {clock!r}")
    starts = date_dim.select(F.col("date_id").alias("start_date"), F.col(value).alias("__start"))
    ends = date_dim.select(F.col("date_id").alias("end_date"), F.col(value).alias("__end"))
    return fact.join(starts, "start_date", "inner").join(ends, "end_date", "inner")


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("procedures_amount"),
        F.sum("quantity_num").alias("total_product_to_admission_ml"),
        F.round(
            F.sum(minutes_between("__start", "__end")).cast("decimal(38,0)") / F.lit(60), 4
        )
        .cast("double")
        .alias("total_procedures_time_hours"),
    ]


def _per_admission(rows: DataFrame) -> DataFrame:
    """The report's measures per admission, largest volume first."""
    return rows.groupBy("encounter_num").agg(*_measures()).orderBy(
        F.col("total_product_to_admission_ml").desc_nulls_last(), F.col("encounter_num").asc()
    )


def transfusion_report(
    fact: DataFrame,
    date_dim: DataFrame,
    concepts: DataFrame,
    name: str = DEFAULT_PRODUCT,
    clock: str = "rebased",
) -> DataFrame:
    """Per admission: transfusion count, total volume and total duration in hours.

    ``clock='rebased'`` measures on the rebased calendar, so events crossing
    a new year or a leap day get large negative or shifted durations, as the
    warehouse defines them; ``clock='source'`` measures on the original
    wall clock. Largest volume first (NULLs last), then by admission.
    """
    code = concept_code(concepts, name)
    return _per_admission(_with_span(fact.where(F.col("concept_cd") == code), date_dim, clock))


def transfusion_report_case_blind(
    fact: DataFrame, date_dim: DataFrame, concepts: DataFrame, name: str = DEFAULT_PRODUCT
) -> DataFrame:
    """The transfusion report for a product under any spelling in case and trailing spaces.

    Concepts that share the folded name are reported together, so a product
    entered twice is neither missed nor an error.
    """
    codes = concepts.where(fold_text("name_char") == fold_text(F.lit(name))).select("concept_cd")
    return _per_admission(_with_span(fact.join(codes, "concept_cd", "left_semi"), date_dim, "rebased"))


def item_concepts(concepts: DataFrame) -> DataFrame:
    """The blood-item part of the concept dimension."""
    return concepts.where(
        F.col("concept_path").startswith(ITEM_PATH_PREFIX) & (F.col("sourcesystem_cd") == ITEM_SOURCE)
    ).select("concept_cd", "name_char")


def transfusion_report_all_products(
    fact: DataFrame, date_dim: DataFrame, concepts: DataFrame
) -> DataFrame:
    """The report's measures per (blood item concept, admission), all items at once."""
    items = item_concepts(concepts)
    rows = _with_span(fact.join(items, "concept_cd", "inner"), date_dim, "rebased")
    return rows.groupBy("concept_cd", "name_char", "encounter_num").agg(*_measures())


def transfusion_report_by_unit_and_month(
    fact: DataFrame,
    date_dim: DataFrame,
    concepts: DataFrame,
    providers: DataFrame,
    name: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """The report's measures per admitting care unit and month of the rebased start.

    Sizes blood stock per unit and season: transfusions, distinct
    admissions, volume and hours, over the same facts as the per-admission
    report (a fact counts once per admitting unit of its admission).
    """
    code = concept_code(concepts, name)
    units = providers.select(F.col("provider_cd").alias("provider_id"), "careunit")
    rows = _with_span(fact.where(F.col("concept_cd") == code), date_dim, "rebased").join(
        units, "provider_id", "inner"
    )
    return rows.groupBy(
        "careunit", F.year("__start").alias("year"), F.month("__start").alias("month")
    ).agg(F.count_distinct("encounter_num").alias("admissions"), *_measures())
