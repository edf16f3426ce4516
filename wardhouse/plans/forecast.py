"""How likely a newly admitted patient is to need a blood product."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.keys import surrogate_key
from wardhouse.plans.facts import blood_admission_ids
from wardhouse.sources.layers import stored

KINDS = ("careunit", "admission_type", "admission_location", "insurance", "gender")
# From free weights to ones so small that every forecast is the overall share.
PENALTIES = (0.01, 0.1, 1.0, 100.0)


def known_at_admission(patients: DataFrame, admissions: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per admission with what is known when it begins; missing kinds are named ``none``."""
    units = transfers.where("eventtype = 'admit'").groupBy("hadm_id").agg(F.min_by("careunit", "transfer_id").alias("careunit"))
    people = patients.groupBy("subject_id").agg(*[F.min(c).alias(c) for c in ("gender", "anchor_age", "anchor_year")])
    rows = admissions.dropDuplicates(["hadm_id"]).join(units, "hadm_id", "left").join(people, "subject_id", "left")
    age = F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")
    return rows.select(
        "hadm_id", "admittime", *[F.coalesce(c, F.lit("none")).alias(c) for c in KINDS],
        F.coalesce(age, F.lit(0)).cast("double").alias("age"), age.isNull().cast("double").alias("no_age"),
    )


def split_newest(known: DataFrame, part: int = 5) -> tuple[DataFrame, DataFrame]:
    """The admissions but the newest, and the newest ``1 / part`` of them, rounded up."""
    ranked = surrogate_key(known.select("admittime", "hadm_id"), ["admittime", "hadm_id"], "place", start=0)
    n = known.count()
    older = n - -(-n // part)
    newest = ranked.where(F.col("place") >= older).select("hadm_id")
    return known.join(newest, "hadm_id", "left_anti"), known.join(newest, "hadm_id", "left_semi")


def fit_forecast(known: DataFrame, transfused: DataFrame, path: str) -> PipelineModel:
    """Learn from admissions whose outcome is known and store the model at ``path`` for scoring new ones.

    ``transfused`` lists the hadm_id of admissions with a blood product. The
    penalty on weights is the one that forecasts left-out admissions best, so
    kinds that tell nothing leave the forecast near the overall share. Needs at
    least a few admissions.
    """
    rows = known.join(transfused.withColumn("label", F.lit(1.0)), "hadm_id", "left").fillna(0.0, ["label"])
    places, flags = [f"{c}_place" for c in KINDS], [f"{c}_flags" for c in KINDS]
    features = Pipeline(stages=[
        StringIndexer(inputCols=list(KINDS), outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=flags),
        VectorAssembler(inputCols=[*flags, "age", "no_age"], outputCol="features"),
    ]).fit(rows)
    regression = LogisticRegression()
    choice = CrossValidator(
        estimator=regression, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"), numFolds=3, seed=1, parallelism=4,
    ).fit(stored(features.transform(rows).select("features", "label"), "forecast-rows"))
    PipelineModel([*features.stages, choice.bestModel]).save(path)
    return PipelineModel.load(path)


def transfusion_need_forecast(
    patients: DataFrame, admissions: DataFrame, transfers: DataFrame, inputevents: DataFrame, blood_products: DataFrame, model_path: str
) -> DataFrame:
    """(hadm_id, transfused, probability) of the newest fifth of admissions, learned from the others."""
    older, newest = split_newest(known_at_admission(patients, admissions, transfers))
    transfused = blood_admission_ids(inputevents, blood_products)
    scored = fit_forecast(older, transfused, model_path).transform(newest)
    return scored.join(transfused.withColumn("transfused", F.lit(True)), "hadm_id", "left").select(
        "hadm_id", F.coalesce("transfused", F.lit(False)).alias("transfused"), vector_to_array("probability")[1].alias("probability")
    )
