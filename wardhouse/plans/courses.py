"""Courses of treatment: infusion orders joined by their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.components import connected_components


def linked_infusion_orders(inputevents: DataFrame, blood_products: DataFrame) -> DataFrame:
    """One row per course: orders linked to each other, directly or through others.

    Two rows are linked if they share an order number, as their own or as the
    one they name; a number that no row has as its own still links the rows
    naming it. A course is named by its smallest order and counts its distinct
    orders, those of ``blood_products`` and its admissions: more than one
    admission points to a wrong link. Repeated rows change nothing, and rows
    without an order number only link others.
    """
    links = connected_components(inputevents.select("orderid", "linkorderid"), "orderid", "linkorderid")
    rows = (
        inputevents.where(F.col("orderid").isNotNull())
        .join(blood_products.select("itemid", F.lit(True).alias("transfusion")).distinct(), "itemid", "left")
        # One row for each order, admission and kind is all that the counts need.
        .groupBy("orderid", "hadm_id", "transfusion").agg(F.min("starttime").alias("starttime"), F.max("endtime").alias("endtime"))
        .join(links.withColumnsRenamed({"node": "orderid"}), "orderid", "left")
        .withColumn("component", F.coalesce("component", "orderid"))
    )
    # Orders and admissions are made distinct as single values, not as copies of whole rows.
    counted = F.array(
        F.struct(F.lit(True).alias("is_order"), F.col("orderid").alias("value"), "transfusion", "starttime", "endtime"),
        F.struct(
            F.lit(False).alias("is_order"), F.col("hadm_id").alias("value"),
            *[F.lit(None).alias(c) for c in ("transfusion", "starttime", "endtime")],
        ),
    )
    values = (
        rows.select("component", F.inline(counted)).where(F.col("value").isNotNull())
        .groupBy("component", "is_order", "value")
        .agg(F.bool_or("transfusion").alias("transfusion"), F.min("starttime").alias("starttime"), F.max("endtime").alias("endtime"))
    )
    return values.groupBy("component").agg(
        F.min(F.when(F.col("is_order"), F.col("value"))).alias("course_id"),
        F.count_if("is_order").alias("orders"),
        F.count_if(F.col("is_order") & F.col("transfusion")).alias("transfusion_orders"),
        F.count_if(~F.col("is_order")).alias("admissions"),
        F.min("starttime").alias("start_time"),
        F.max("endtime").alias("end_time"),
    ).drop("component")
