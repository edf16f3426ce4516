"""A small hand-made hospital dataset that triggers the warehouse's edge cases.

All rows are made up for the tests: three patients, four admissions, one
transfusion over New Year, one into February 29, a blood category in upper
case, a non-blood item, diagnoses inside and outside the cohort and
measurements around the look-back edges.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.schemas import SOURCE_DDL


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "patients": [
            (1, "F", 60, 2150, "2014 - 2016"),
            (2, "M", 70, 2152, "2014 - 2016"),
            (3, "F", 30, 2150, "2014 - 2016"),  # no admission
        ],
        "admissions": [
            (1, 10, ts("2150-03-01 08:00:00"), ts("2150-03-05 12:00:00"), None, "URGENT", None, "ER", "HOME",
             "Other", "EN", None, "WHITE", None, None),
            (1, 11, ts("2150-12-30 09:00:00"), ts("2151-01-02 10:00:00"), None, "URGENT", None, "ER", "HOME",
             "Medicare", "EN", "MARRIED", "WHITE", None, None),
            (2, 20, ts("2152-02-28 07:00:00"), ts("2152-03-02 15:00:00"), ts("2152-03-02 15:00:00"), "EMERGENCY",
             None, "ER", "DIED", "Medicaid", "EN", "SINGLE", "ASIAN", None, None),
            (2, 21, ts("2149-06-01 10:00:00"), ts("2149-06-03 10:00:00"), None, "ELECTIVE", None, "CLINIC", "HOME",
             "Other", "EN", "SINGLE", "ASIAN", None, None),
        ],
        "transfers": [
            (1, 10, 1, "admit", "MICU", ts("2150-03-01 08:00:00"), ts("2150-03-05 12:00:00")),
            (1, 10, 2, "discharge", None, ts("2150-03-05 12:00:00"), None),
            (1, 11, 3, "admit", "SICU", ts("2150-12-30 09:00:00"), ts("2151-01-02 10:00:00")),
            (2, 20, 4, "admit", "MICU", ts("2152-02-28 07:00:00"), ts("2152-03-02 15:00:00")),
            (2, 21, 5, "admit", "MICU", ts("2149-06-01 10:00:00"), ts("2149-06-03 10:00:00")),
        ],
        "icustays": [],
        "d_items": [
            (100, "Packed Red Blood Cells", "PRBC", "inputevents", "Blood Products", "mL", "Solution", None, None),
            (101, "Platelets", None, "inputevents", "Blood Products", "mL", "Solution", None, None),
            (102, "Saline", None, "inputevents", "Fluids", None, "Solution", None, None),
        ],
        "inputevents": [
            (1, 10, 7, 1001, 1001, 100, ts("2150-03-01 10:00:00"), ts("2150-03-01 11:30:59"), None, 350.0, "mL",
             None, None, "Blood Products", "FinishedRunning", 1, 350.0, 350.0, None, 70.0),
            (1, 10, 7, 1002, 1002, 100, ts("2150-03-02 10:00:00"), ts("2150-03-02 10:20:00"), None, 275.456, "mL",
             None, None, "Fluids", "FinishedRunning", 0, 275.456, 275.456, None, 70.0),
            (1, 11, 8, 1003, 1003, 100, ts("2150-12-31 23:00:00"), ts("2151-01-01 01:00:00"), None, 300.0, "mL",
             None, None, "Blood Products", "FinishedRunning", 1, 300.0, 300.0, None, 70.0),
            (2, 20, 9, 1004, 1004, 100, ts("2152-02-28 23:00:00"), ts("2152-02-29 01:00:00"), None, 280.0, "mL",
             None, None, "Blood Products", "FinishedRunning", 1, 280.0, 280.0, None, 80.0),
            (2, 20, 9, 1005, 1005, 101, ts("2152-03-01 09:00:00"), ts("2152-03-01 09:45:00"), None, 200.0, "mL",
             None, None, "BLOOD PRODUCTS", "FinishedRunning", 1, 200.0, 200.0, None, 80.0),
            (2, 21, 10, 1006, 1006, 102, ts("2149-06-01 12:00:00"), ts("2149-06-01 13:00:00"), None, 1000.0, "mL",
             None, None, "Fluids", "FinishedRunning", 0, 1000.0, 1000.0, None, 80.0),
        ],
        "d_icd_diagnoses": [("A01", 9, "Title A01 v9"), ("A01", 10, "Title A01 v10"), ("B02", 10, "Title B02")],
        "diagnoses_icd": [(1, 10, 1, "A01", 9), (2, 21, 1, "A01", 10), (2, 21, 2, "B02", 10)],
        "omr": [
            (1, date(2149, 1, 10), 1, "Weight (Lbs)", "150"),
            (1, date(2150, 2, 1), 1, "Weight (Lbs)", "148"),
            (1, date(2150, 2, 1), 1, "Blood Pressure", "120/80"),
            (1, date(2151, 6, 1), 1, "Weight (Lbs)", "140"),
            (2, date(2147, 6, 1), 1, "Weight (Lbs)", "180"),
            (2, date(2152, 3, 2), 1, "Weight (Lbs)", "175"),
        ],
    }


def golden_frames(spark: SparkSession, rows: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    rows = rows or golden_rows()
    return {name: spark.createDataFrame(rows[name], SOURCE_DDL[name]) for name in SOURCE_DDL}


def write_golden(spark: SparkSession, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    """Store the dataset as one Parquet folder per table, like a source location."""
    for name, df in golden_frames(spark, rows).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
