"""The per-unit-and-month report adds up to the per-admission report."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardhouse import jobs


def totals(df):
    row = df.agg(
        F.sum("procedures_amount").alias("n"),
        F.sum("total_product_to_admission_ml").alias("ml"),
        F.round(F.sum("total_procedures_time_hours"), 2).alias("h"),
    ).first()
    return row["n"], row["ml"], row["h"]


def test_unit_month_totals_equal_admission_totals(spark, sf001):
    by_admission = jobs.transfusion_report(spark, sf001)
    by_unit = jobs.transfusion_report_by_unit_and_month(spark, sf001)
    assert by_unit.count() > 0
    assert totals(by_unit) == totals(by_admission)


def test_admissions_per_cell_never_exceed_transfusions(spark, odd_dir):
    by_unit = jobs.transfusion_report_by_unit_and_month(spark, odd_dir)
    assert by_unit.where(F.col("admissions") > F.col("procedures_amount")).count() == 0
    assert by_unit.where(F.col("month").isNull() | ~F.col("month").between(1, 12)).count() == 0
