"""Loading the warehouse: raw layer, staging layer, validated publication.

A load has three layers under one root folder: ``raw`` (the source tables
landed unchanged with their declared schemas), ``staging`` (the seven
dimensions and the fact) and ``warehouse`` (the published copy). Each layer
is a :class:`~wardhouse.sources.layers.Layer`, so every step is one atomic
publication: a load stopped at any point leaves the previous publication of
each layer in force, and rerunning it with the same inputs and load time
publishes the same rows and keys again. Nothing is appended to a published
table, so a rerun can neither lose nor double rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.plans import checks as C
from wardhouse.plans import reports as R
from wardhouse.plans.model import STAGING_NAMES, StarModel
from wardhouse.plans.sql_access import register_views
from wardhouse.sources.layers import Layer, PendingPublication, Publication, at_once
from wardhouse.sources.schemas import (
    DIMENSION_TABLES,
    FACT_DDL,
    FACT_SOURCES,
    LINEAGE,
    LINEAGE_DDL,
    SOURCE_DDL,
    SOURCE_KEYS,
    SOURCE_TABLES,
    STAGING_TABLES,
)
from wardhouse.sources.tables import read_declared, read_source

log = logging.getLogger(__name__)

FACT = "observation_fact"
QUARANTINE_PREFIX = "quarantine_"


class PublicationRefused(RuntimeError):
    """Staging tables broke integrity rules, so nothing was published."""

    def __init__(self, failing: list[str], summary: DataFrame):
        super().__init__(f"integrity checks failed: {', '.join(failing)}")
        self.failing = failing
        self.summary = summary


@dataclass(frozen=True)
class LoadRoots:
    """Folders of the three layers of one warehouse."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/staging"

    @property
    def warehouse(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse"


# --- raw layer ------------------------------------------------------------------


def source_stats(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and rows with a null natural-key part.

    One grouping by every column counts copies map-side; the totals are a
    second, global aggregate over the distinct rows.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in SOURCE_KEYS[name]])
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.agg(
        F.sum("__n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(key_null, F.col("__n")).otherwise(0)).alias("null_key_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )


def ingest_sources(spark: SparkSession, source_dir: str, raw_root: str, *, traced: bool = False) -> tuple[Publication, DataFrame]:
    """Land the nine raw tables unchanged in the raw layer and profile them.

    Each table is read with its declared schema (a missing or mistyped column
    fails before anything is written), written as Parquet, one folder per
    table, and published atomically. Statistics are computed on the stored
    copy. With ``traced`` the rows that facts are made from get a number, so
    that each fact can name its source row.
    """
    layer = Layer(spark, raw_root)
    frames = {name: read_source(spark, source_dir, name) for name in SOURCE_TABLES}
    if traced:
        number = {"source_row": F.monotonically_increasing_id()}
        frames |= {t: frames[t].withColumns({"source_table": F.lit(t)} | number) for t in FACT_SOURCES}
    pub = layer.publish(frames)
    stored = {name: read_declared(spark, pub.paths[name], SOURCE_DDL[name], name) for name in SOURCE_TABLES}
    stats = reduce(DataFrame.unionByName, [source_stats(n, stored[n]) for n in SOURCE_TABLES])
    return pub, stats


def raw_tables(spark: SparkSession, raw_root: str, *, traced: bool = False) -> dict[str, DataFrame]:
    """The newest raw publication, read with the declared schemas (and the row numbers of a traced one)."""
    pub = Layer(spark, raw_root).latest()
    if pub is None:
        raise FileNotFoundError(f"no raw publication under {raw_root}")
    number = lambda n: f", {LINEAGE_DDL}" if traced and n in FACT_SOURCES else ""
    return {n: read_declared(spark, pub.paths[n], SOURCE_DDL[n] + number(n), n) for n in SOURCE_TABLES}


# --- staging layer ------------------------------------------------------------


def build_staging(
    sources: dict[str, DataFrame], staging_root: str, run_ts: datetime, *, slices: int | None = None
) -> Publication:
    """Write the seven dimensions, then the fact built on the stored dimensions.

    Dimensions are written first and read back, so the fact's lookups read
    the stored keys instead of recomputing them. The fact is sorted by
    concept within each file so that per-concept reports skip row groups.
    With ``slices`` it is stored in that many slices of patients, which a later
    refresh can share.
    """
    spark = next(iter(sources.values())).sparkSession
    pending = Layer(spark, staging_root).begin()
    model = StarModel(sources, run_ts)
    stored: dict[str, DataFrame] = {}
    first = ("dim_admission", "dim_patient", "dim_date", "dim_diagnosis", "dim_provider", "dim_blood_product")
    written = pending.write_all({STAGING_NAMES[b]: getattr(model, b) for b in first})
    stored.update({b: written[STAGING_NAMES[b]] for b in first})
    model = model.with_dimensions(stored)
    stored["dim_concept"] = pending.write(STAGING_NAMES["dim_concept"], model.dim_concept)
    model = model.with_dimensions(stored)
    if slices:
        pending.write_slices(["observation_fact"], model.fact_observation, "patient_num", slices, sort_by=["concept_cd"])
    else:
        pending.write("observation_fact", model.fact_observation, sort_by=["concept_cd"])
    return pending.commit()


def staging_summary(spark: SparkSession, pub: Publication) -> DataFrame:
    """One row per written staging table with its stored row count."""
    rows = [(name, pub.row_counts[name]) for name in STAGING_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --- publication ----------------------------------------------------------------


def publish_warehouse(
    staging: dict[str, DataFrame], warehouse_root: str, *, raise_on_failure: bool = True
) -> DataFrame:
    """Copy the staging tables to the warehouse only if every check passes.

    Returns 32 rows (check_name, table_name, violations, published). With a
    violation nothing is written and the earlier warehouse stays in force;
    the job then fails naming the failing checks (or, with
    ``raise_on_failure=False``, logs them and returns the summary).
    """
    spark = next(iter(staging.values())).sparkSession
    counts = C.violation_counts(staging).collect()
    failing = sorted({f"{r['check_name']}:{r['table_name']}" for r in counts if r["violations"]})
    published = not failing
    if published:
        Layer(spark, warehouse_root).publish({t: staging[t] for t in STAGING_TABLES})
    summary = spark.createDataFrame(
        [(r["check_name"], r["table_name"], r["violations"], published) for r in counts],
        "check_name string, table_name string, violations bigint, published boolean",
    )
    if failing:
        if raise_on_failure:
            raise PublicationRefused(failing, summary)
        log.error("warehouse not published; failing checks: %s", ", ".join(failing))
    return summary


def _failed(flags: dict[str, F.Column]) -> F.Column:
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()]))


def _checked(t: str, flagged: DataFrame, columns: list[str], flags: dict[str, F.Column]) -> DataFrame:
    """Rows with the names of all checks they break."""
    flags = flags | {"not_null": C.not_null_breaks(t), "domain": C.domain_breaks(t)}
    return flagged.select(*columns, _failed(flags).alias(C.FLAG))


def _publish_dimensions(staging: dict[str, DataFrame], pending: PendingPublication) -> dict[str, DataFrame]:
    """Write the given dimensions without the rows that break a rule; returns what is published."""

    def split(t: str, key: tuple[str, ...]) -> DataFrame:
        columns = staging[t].columns
        checked = _checked(t, C.flag_primary_key(staging[t], key), columns, {"primary_key": F.col("__pk")})
        return pending.write_split(t, QUARANTINE_PREFIX + t, checked, F.size(C.FLAG) == 0, columns)

    return at_once({t: partial(split, t, C.PRIMARY_KEYS[t]) for t in staging if t in C.PRIMARY_KEYS})


def _only_grew(spark: SparkSession, t: str, before: Publication, after: Publication, published: Publication) -> bool:
    """Whether a refresh only added rows with new keys to a dimension, so that no published row of it changes."""
    rows = published.row_counts[t] + published.row_counts[QUARANTINE_PREFIX + t]
    if not before.parts(t) <= after.parts(t) or rows != before.row_counts[t]:
        return False
    key = list(C.PRIMARY_KEYS[t])
    added = after.read_unshared(spark, t, before).select(key)
    return before.read(spark, t).select(key).join(added, key, "left_semi").isEmpty()


def publish_with_quarantine(staging: dict[str, DataFrame], warehouse_root: str, *, slices: int | None = None) -> Publication:
    """Publish the staging tables, setting rows that break a rule aside.

    Dimension rows breaking a primary-key, not-null or domain rule are
    quarantined (every row sharing a bad key). Fact rows breaking a not-null
    or domain rule, or referencing a key missing from the *published*
    dimensions, are quarantined too. A quarantined row is stored once,
    unchanged, with the names of all checks it breaks in ``failed_checks``;
    each staging table gets a ``quarantine_<table>`` companion. Published and
    quarantined rows add up to the staging rows. With ``slices`` the fact is
    stored in that many slices of patients (see :func:`refresh_publication`).
    """
    spark = next(iter(staging.values())).sparkSession
    pending = Layer(spark, warehouse_root).begin()
    published = _publish_dimensions(staging, pending)
    fact = staging[FACT]
    shown = [c for c in fact.columns if c not in LINEAGE]
    checked = _checked(FACT, C.flag_foreign_keys(fact, published), fact.columns, {"foreign_key": F.col("__fk")})
    names, passed = (FACT, QUARANTINE_PREFIX + FACT), F.size(C.FLAG) == 0
    if slices:
        pending.write_slices(names, checked, "patient_num", slices, passed=passed, columns=shown, sort_by=["concept_cd"])
    else:
        pending.write_split(*names, checked, passed, shown, ["concept_cd"])
    return pending.commit()


def refresh_publication(spark: SparkSession, warehouse_root: str, before: Publication, after: Publication) -> Publication:
    """Publish refreshed staging tables, writing only what differs from the last publication.

    ``before`` is the staging publication that the warehouse was published
    from, ``after`` its refresh; both and the warehouse hold the fact in slices.
    The dimensions are checked and written anew, but of one that only grew just
    the new rows are. Of the fact, only slices that the refresh changed are, and
    slices with facts whose references gained or lost their dimension row. The
    result equals publishing all of ``after``.
    """
    layer = Layer(spark, warehouse_root)
    last, pending = layer.latest(), layer.begin()
    grown = [t for t in DIMENSION_TABLES if _only_grew(spark, t, before, after, last)]
    published = _publish_dimensions(
        {t: after.read_unshared(spark, t, before) if t in grown else after.read(spark, t) for t in DIMENSION_TABLES}, pending
    )
    for t in grown:
        published[t] = pending.add_to(t, last)
        pending.add_to(QUARANTINE_PREFIX + t, last)

    old, new = before.sliced[FACT], after.sliced[FACT]
    changed = {i for i in old.folders.keys() | new.folders.keys() if old.folders.get(i) != new.folders.get(i)}
    # Published keys are unique, so a key of a shared folder is in no other one.
    now = pending.so_far()
    lost, gained = ({t: a.read_unshared(spark, t, b) for t in DIMENSION_TABLES} for a, b in ((last, now), (now, last)))
    unchanged = set(range(new.slices)) - changed
    for name, there, gone in ((FACT, lost, gained), (QUARANTINE_PREFIX + FACT, gained, lost)):
        facts = last.read(spark, name, only=unchanged)
        changed |= C.slices_referring(facts, C.keys_missing(there, gone), "patient_num", new.slices)

    fact = after.read(spark, FACT, only=changed)
    checked = _checked(FACT, C.flag_foreign_keys(fact, published), fact.columns, {"foreign_key": F.col("__fk")})
    pending.write_slices(
        (FACT, QUARANTINE_PREFIX + FACT), checked, "patient_num", new.slices, passed=F.size(C.FLAG) == 0, columns=fact.columns,
        sort_by=["concept_cd"], unchanged=last, changed=changed,
    )
    return pending.commit()


def quarantine_summary(spark: SparkSession, pub: Publication) -> DataFrame:
    """Published and quarantined rows per staging table of a publication."""
    rows = [
        (t, pub.row_counts[t], pub.row_counts[QUARANTINE_PREFIX + t]) for t in STAGING_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, published_rows bigint, quarantined_rows bigint")


# --- whole loads ----------------------------------------------------------------


def full_load(
    spark: SparkSession, source_dir: str, roots: LoadRoots, run_ts: datetime, *, traced: bool = False
) -> Publication:
    """Ingest, stage and publish with quarantine, in that order; returns the warehouse publication.

    Any failure stops the load before later steps, so nothing new is
    published by a failed or stopped run. Afterwards the session's SQL names
    show the new publication (see :mod:`wardhouse.plans.sql_access`). With
    ``traced`` every fact keeps the table and number of its source row (see
    :mod:`wardhouse.plans.lineage`).
    """
    ingest_sources(spark, source_dir, roots.raw, traced=traced)
    sources = raw_tables(spark, roots.raw, traced=traced)
    build_staging(sources, roots.staging, run_ts)
    staging = Layer(spark, roots.staging).tables(traced=traced)
    published = publish_with_quarantine(staging, roots.warehouse)
    register_views(spark, roots.warehouse, sources["admissions"])
    return published


def warehouse_report(spark: SparkSession, warehouse_root: str, name: str = R.DEFAULT_PRODUCT) -> DataFrame:
    """The transfusion report over the published warehouse tables."""
    wh = Layer(spark, warehouse_root).tables()
    return R.transfusion_report(wh["observation_fact"], wh["date_dimension"], wh["concept_dimension"], name)


def append_fact_parts(parts: list[DataFrame], table_path: str) -> DataFrame:
    """Create an empty fact table, append each part as its own write, read it back."""
    spark = parts[0].sparkSession
    spark.createDataFrame([], FACT_DDL).write.mode("errorifexists").parquet(table_path)
    for part in parts:
        part.write.mode("append").parquet(table_path)
    return spark.read.schema(FACT_DDL).parquet(table_path)
