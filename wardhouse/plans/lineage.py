"""What became of every source row: published, quarantined or never made into a fact.

A traced load numbers the rows of the tables that facts are made from, and
every fact is stored with the table and number of its row. So copies of a row
are told apart, and nothing has to be joined again to follow a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.plans.warehouse import FACT, QUARANTINE_PREFIX
from wardhouse.sources.layers import Publication
from wardhouse.sources.schemas import FACT_SOURCES, LINEAGE

OUTCOMES = ("published", "quarantined", "split", "unused")


def row_outcomes(published: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Each source row that gave facts, with its outcome and number of facts on either side.

    ``split`` means that some of its facts were published and some were not.
    """
    side = lambda df, p, q: df.select(*LINEAGE, F.lit(p).alias("p"), F.lit(q).alias("q"))
    facts = side(published, 1, 0).unionByName(side(quarantined, 0, 1))
    rows = facts.groupBy(*LINEAGE).agg(F.sum("p").alias("published_facts"), F.sum("q").alias("quarantined_facts"))
    outcome = F.when(F.col("quarantined_facts") == 0, "published").when(F.col("published_facts") == 0, "quarantined").otherwise("split")
    return rows.withColumn("outcome", outcome)


def reconcile_sources(spark: SparkSession, raw: Publication, warehouse: Publication) -> DataFrame:
    """Source rows and their facts for each fact source and outcome, zero counts included.

    Both publications come from one traced load (see
    :func:`wardhouse.plans.warehouse.full_load`). The source rows of a table
    add up to all its rows.
    """
    facts = [warehouse.read(spark, t, traced=True) for t in (FACT, QUARANTINE_PREFIX + FACT)]
    counts = ("source_rows", "published_facts", "quarantined_facts")
    found = row_outcomes(*facts).groupBy("source_table", "outcome").agg(
        F.count("*").alias("source_rows"), *[F.sum(c).alias(c) for c in counts[1:]]
    )
    every = spark.createDataFrame(
        [(t, o, raw.row_counts[t]) for t in FACT_SOURCES for o in OUTCOMES], "source_table string, outcome string, all_rows bigint"
    )
    filled = every.join(found, ["source_table", "outcome"], "left").fillna(0, list(counts))
    used = F.sum("source_rows").over(Window.partitionBy("source_table"))
    source_rows = F.when(F.col("outcome") == "unused", F.col("all_rows") - used).otherwise(F.col("source_rows"))
    return filled.select("source_table", "outcome", source_rows.alias("source_rows"), *counts[1:])
