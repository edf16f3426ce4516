"""Clean, thin out, redact, mix and encode a corpus of documents.

``run(spark, source_dir)`` applies the stages one after the other to the table
documents (doc_id, text, lang, source, n_chars) of ``source_dir``, which also
holds the labels that the quality classifier learns from. Each stage is a
function of (spark, docs, source_dir), and its result is written and read
again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import identifiers, mixing, neardup, pieces, quality
from wardhouse.llm.jobs import MIX_BUDGET, read, source_weights
from wardhouse.sources.layers import stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    # Stored first, so that no task runs two Python workers: idle ones stay and hold memory in all later stages.
    statistics = stored(quality.document_statistics(docs), "statistics")
    return quality.keep_good(docs, quality.fit_quality(statistics, read(spark, source_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    # Any share of the documents may be copies, so the list is never sent to every task. Only it is held in memory, no texts are sorted.
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    clean = identifiers.redact(docs, identifiers.learn_patterns(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their weights."""
    sizes = stored(docs.select("source", mixing.word_count(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("size")), "sizes")
    return mixing.mix(docs, mixing.source_targets(sizes, source_weights(sizes), budget=MIX_BUDGET))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the pieces of each text and the text they decode to."""
    return pieces.encode(docs, pieces.load_pieces(), decoded_col="decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` after all stages."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
