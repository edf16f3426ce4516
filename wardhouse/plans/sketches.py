"""Distinct patients per concept from stored sketches that follow the published facts.

A sketch (HyperLogLog) of the patients of each concept is kept for every slice
of the fact. After a refresh only slices that were written anew are read, the
sketches of all others are taken over, and merging them gives the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.plans.warehouse import FACT
from wardhouse.sources.layers import Layer, Publication, slice_of

SKETCHES = "patient_sketches"
# 2^14 registers: a relative standard error of 0.8 %, and exact counts of small groups.
SKETCH_SIZE = 14


def update_patient_sketches(spark: SparkSession, warehouse: Publication, root: str) -> DataFrame:
    """Bring the sketches under ``root`` up to a publication that holds its fact in slices.

    Returns (folder, concept_cd, patients) with a sketch for each concept and
    folder of the fact.
    """
    layer = Layer(spark, root)
    last, fact = layer.latest(), warehouse.sliced[FACT]
    current = [(i, path) for i, (path, _) in fact.folders.items()]
    folders = spark.createDataFrame(current, "slice int, folder string")
    known = last.read(spark, SKETCHES).join(folders.select("folder"), "folder", "left_semi") if last else None
    done = {r["folder"] for r in known.select("folder").distinct().collect()} if last else set()
    new = warehouse.read(spark, FACT, only={i for i, path in current if path not in done})
    sketched = new.groupBy(slice_of("patient_num", fact.slices).alias("slice"), "concept_cd").agg(
        F.hll_sketch_agg("patient_num", SKETCH_SIZE).alias("patients")
    )
    fresh = sketched.join(folders, "slice").select("folder", "concept_cd", "patients")
    pending = layer.begin()
    stored = pending.write(SKETCHES, known.select(fresh.columns).unionByName(fresh) if last else fresh)
    pending.commit()
    return stored


def patients_per_concept(sketches: DataFrame) -> DataFrame:
    """Estimated distinct patients of each concept."""
    return sketches.groupBy("concept_cd").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))
