"""Values that do not fit, text folding, rare items and the number of key ranges."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wardhouse.functions.text import fold_text
from wardhouse.operators.keys import _LEAD, _range_cuts, sortable_number
from wardhouse.operators.temporal import latest_in_window
from wardhouse.plans.analytics import approx_top_items
from wardhouse.sources.tables import SchemaMismatch, read_declared


def test_a_fraction_in_a_whole_number_column_fails(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(2.7,)], "n double").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="column n is double"):
        read_declared(spark, path, "n int")


def test_only_trailing_spaces_fold(spark):
    df = spark.createDataFrame([("Unit \n",), ("Unit  ",)], "s string")
    assert [r[0] for r in df.select(fold_text("s")).collect()] == ["unit \n", "unit"]


def test_rare_items_are_left_out(spark):
    events = spark.range(2000).select(F.when(F.col("id") < 1999, 1).otherwise(2).cast("long").alias("itemid"))
    items = spark.createDataFrame([(1, "a"), (2, "b")], "itemid long, label string")
    assert [r["itemid"] for r in approx_top_items(events, items).collect()] == [1]


def test_more_rows_give_more_key_ranges_within_one_minute(spark):
    start = datetime(2150, 1, 1)
    df = spark.createDataFrame([(start + timedelta(microseconds=i * 50_000),) for i in range(1000)], "t timestamp_ntz")
    lead = df.withColumn(_LEAD, sortable_number(df, "t"))
    few, many = (len(_range_cuts(lead, None, rows, 1e-3)) for rows in (1_000_000, 2))
    assert 200 < few < 300 and many > 450


def test_latest_point_is_looked_up_without_pairs(spark):
    day = lambda n: datetime(2150, 1, n)
    spans = spark.createDataFrame([(1, 1, day(5), day(9)), (1, 2, day(20), day(22))], "p long, s long, a timestamp_ntz, b timestamp_ntz")
    points = spark.createDataFrame([(1, date(2150, 1, d)) for d in (4, 6, 6, 9, 12)], "p long, d date")
    found = latest_in_window(spans, points, ["p"], ["s"], "d", F.col("a"), F.col("b"))
    assert [tuple(r) for r in found.collect()] == [(1, date(2150, 1, 9))]
