"""Jobs over the tables of a training corpus, each taking (spark, source_dir).

``source_dir`` holds documents, embeddings, pages and labels as Parquet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import alignment, hosts, identifiers, languages, mixing, neardup, pieces, quality, secrets, topk, toxicity, vectors
from wardhouse.sources.layers import stored
from wardhouse.operators.keys import surrogate_key

URL_RULES = (
    hosts.Rule("block", "net", "/"),
    hosts.Rule("allow", "example.net", "/en/"),
    hosts.Rule("block", "example.com", "/de/"),
    hosts.Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def part_of(doc_id: str, parts: int) -> Column:
    """The part from 0 that a document falls into when ids are dealt by hash."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document and the text they decode to."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    coded = pieces.encode(docs, pieces.load_pieces(), decoded_col="decoded")
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    scaled = F.when(whole, F.transform(x, lambda v: F.floor(v * 1024)))
    return topk.top_inner_products(read(spark, source_dir, "embeddings").select("vec_id", scaled.alias("vector")), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    statistics = stored(quality.document_statistics(read(spark, source_dir, "documents")), "statistics")
    model = quality.fit_quality(statistics, read(spark, source_dir, "labels").where(part_of("doc_id", 3) != 1))
    return _judged(quality.quality_scores(statistics, model), part_of("doc_id", 3) == 1)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    docs = read(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, source_dir, "labels").where(part_of("doc_id", 5) != 0))
    return _judged(toxicity.toxicity_scores(docs, model), part_of("doc_id", 5) == 0)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by the rules, or by the links of its host."""
    return hosts.judge_urls(read(spark, source_dir, "pages"), URL_RULES)


def found_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every secret-like value of the documents and whether it is a secret."""
    docs = read(spark, source_dir, "documents")
    found = stored(secrets.with_features(secrets.secret_candidates(docs), secrets.common_words(docs)), "candidates")
    return secrets.judge_secrets(found, secrets.fit_secret_forest(secrets.label_by_evidence(found)))


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans and a digest of those known by form."""
    docs = read(spark, source_dir, "documents")
    found = identifiers.personal_data(docs, identifiers.learn_patterns(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in identifiers.KINDS], F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    docs = read(spark, source_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    rated = mixing.with_rates(sizes, mixing.source_targets(sizes, source_weights(sizes), budget=MIX_BUDGET))
    taken = mixing.copies(F.col("rate"), F.col("doc_id")) * F.col("size")
    return rated.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): ``SOURCE_WEIGHTS`` in turn over the sources by code point, null last."""
    sources = stored(docs.select("source").distinct(), "source-names")
    named = surrogate_key(sources.where("source is not null"), ["source"], "n", start=0)
    last = sources.agg(F.count("source").alias("n"), F.count_if(F.col("source").isNull()).alias("nulls")).where("nulls > 0")
    ordered = named.unionByName(last.select("n", F.lit(None).cast("string").alias("source")))
    return ordered.select("source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("n") % len(SOURCE_WEIGHTS)).cast("int")).alias("weight"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return neardup.near_duplicates(read(spark, source_dir, "documents"), shingle_words=4)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(read(spark, source_dir, "embeddings"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document by its text; a quarter of the documents is held out."""
    docs = read(spark, source_dir, "documents")
    model = languages.fit_languages(docs.where(part_of("doc_id", 4) != 2))
    found = languages.predict_languages(docs, model)
    return found.select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = alignment.align_documents(read(spark, source_dir, "documents"), alignment.tokenizer_files(), groups=digest)
    renamed = {"n_first": "n_a", "n_second": "n_b", "groups": "groups_sha256"}
    return found.withColumnsRenamed(renamed)
