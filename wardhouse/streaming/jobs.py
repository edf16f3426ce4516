"""Structured Streaming jobs over arriving hospital rows.

Every job reads a folder that rows arrive in (one file per arrival, in any
order and any batch size) with the table's declared schema, keeps its
progress and state in a checkpoint folder, and runs with an
``availableNow`` trigger: it processes everything that has arrived, then
stops. Starting it again with the same checkpoint resumes where it
stopped, so no row is lost or counted twice across restarts.

Appending jobs write through Spark's file sink, whose commit log makes each
micro-batch appear exactly once. Jobs that maintain a current result keep
it in streaming state (no watermark, because rows may arrive arbitrarily
late and none may be dropped). Every micro-batch hands over only the groups it
changed; they are merged into the slices of the stored result that hold them
and published atomically in a :class:`Layer`, while all other slices stay as
they are. Readers see the latest complete result. Static inputs (dimensions, transfers) are built
from the complete data and stored before the stream starts, so each
micro-batch joins stored tables instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.time import minutes_between
from wardhouse.operators.conform import conform
from wardhouse.operators.joins import broadcast_if_small
from wardhouse.plans.facts import MEASURE_COLUMNS, admit_transfers, fact_defaults
from wardhouse.plans.reports import DEFAULT_PRODUCT, REPORT_COLUMNS
from wardhouse.sources.layers import Layer, slice_of
from wardhouse.sources.schemas import FACT_DDL, SOURCE_DDL

RESULT, CHANGED = "result", "changed_groups"
RESULT_SLICES = 32


def read_arrivals(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of rows arriving as Parquet files in ``folder``, with ``table``'s declared schema.

    A file whose columns do not fit the declared types fails the batch
    instead of landing wrong values.
    """
    return (
        spark.readStream.schema(SOURCE_DDL[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _append(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _run(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def merge_groups(batch: DataFrame, out_root: str, keys: Sequence[str], slices: int = RESULT_SLICES, best: Column | None = None) -> None:
    """Replace or add the groups of ``batch`` in the stored result, writing only the slices they fall into.

    ``keys`` identify a group; the first decides its slice. Merging the same
    batch again changes nothing, so a batch repeated after a stop does no harm.
    The groups of the newest batch are published too, for those who follow it.
    The row of the newest batch wins, or with ``best`` the row for which it is largest.
    """
    spark = batch.sparkSession
    layer = Layer(spark, out_root)
    last, pending = layer.latest(), layer.begin()
    groups = pending.write(CHANGED, batch)
    rows, changed = groups, set()
    if last:
        slices = last.sliced[RESULT].slices
        changed = {r["slice"] for r in groups.select(slice_of(keys[0], slices).alias("slice")).distinct().collect()}
        if not changed:
            return
        both = last.read(spark, RESULT, only=changed).withColumn("__new", F.lit(0)).unionByName(groups.withColumn("__new", F.lit(1)))
        newest = both.groupBy(*keys).agg(F.max_by(F.struct(*groups.columns), "__new" if best is None else best).alias("__row"))
        rows = newest.select("__row.*")
    pending.write_slices([RESULT], rows, keys[0], slices, unchanged=last, changed=changed)
    pending.commit()


def _maintain(stream: DataFrame, out_root: str, checkpoint: str, keys: Sequence[str]) -> StreamingQuery:
    """Keep ``stream``'s result current, one atomic publication for each micro-batch."""
    merge = lambda batch, _batch_id: merge_groups(batch, out_root, keys)
    return _run(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def current_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest complete result a maintained stream has published."""
    return Layer(spark, out_root).read(RESULT)


# --- jobs -------------------------------------------------------------------


def ingest_inputevents(spark: SparkSession, arrivals: str, raw_path: str, checkpoint: str) -> DataFrame:
    """Land arriving infusion rows unchanged in the raw layer, exactly once.

    Returns the raw table as stored so far (read through the sink's commit
    log, so files of an unfinished batch are never read).
    """
    _append(read_arrivals(spark, arrivals, "inputevents"), raw_path, checkpoint)
    return spark.read.schema(SOURCE_DDL["inputevents"]).parquet(raw_path)


def fact_stream(
    events: DataFrame,
    blood_products: DataFrame,
    transfers: DataFrame,
    providers: DataFrame,
    date_dim: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Transfusion facts of a stream of infusion rows (stream-static joins).

    Each arriving blood-product event joins the stored admitting units of its
    admission and the date keys of its start and end; events without an
    admitting unit with a provider drop out, as in the batch fact.
    """
    items = broadcast_if_small(blood_products.select("itemid"))
    units = (
        admit_transfers(transfers).select("subject_id", "hadm_id", "careunit")
        .join(broadcast_if_small(providers.select("careunit", "provider_cd")), "careunit", "inner")
        .drop("careunit")
    )
    starts = date_dim.select(F.col("full_date").alias("starttime"), F.col("date_id").alias("start_date"))
    ends = date_dim.select(F.col("full_date").alias("endtime"), F.col("date_id").alias("end_date"))
    joined = (
        events.join(items, "itemid", "left_semi")
        .join(units, ["subject_id", "hadm_id"], "inner")
        .join(starts, "starttime", "left")
        .join(ends, "endtime", "left")
    )
    shaped = joined.select(
        F.col("hadm_id").alias("encounter_num"),
        F.col("subject_id").alias("patient_num"),
        F.col("itemid").cast("string").alias("concept_cd"),
        F.col("provider_cd").alias("provider_id"),
        "start_date",
        "end_date",
        F.lit("N").alias("valtype_cd"),
        F.col("ordercategoryname").alias("tval_char"),
        F.col("isopenbag").cast("string").alias("valueflag_cd"),
        F.round(F.col("totalamount"), 2).alias("quantity_num"),
        *[F.round(F.col(m), 2).alias(f"{m}_num") for m in MEASURE_COLUMNS],
    )
    return conform(shaped, FACT_DDL, fact_defaults(run_ts))


def transfusion_facts(
    spark: SparkSession, arrivals: str, facts_path: str, checkpoint: str, **static
) -> DataFrame:
    """Append transfusion facts as infusion rows arrive; returns the facts stored so far.

    ``static`` holds ``blood_products``, ``transfers``, ``providers``,
    ``date_dim`` and ``run_ts`` (see :func:`fact_stream`). Emitted facts are
    never retracted, and the sink's commit log keeps restarts from
    duplicating them.
    """
    facts = fact_stream(read_arrivals(spark, arrivals, "inputevents"), **static)
    _append(facts, facts_path, checkpoint)
    return spark.read.schema(FACT_DDL).parquet(facts_path)


def transfusion_report(
    spark: SparkSession,
    facts: DataFrame,
    date_dim: DataFrame,
    concept_cd: str | None,
    out_root: str,
    checkpoint: str,
) -> DataFrame:
    """Per-admission transfusion totals kept current as facts stream in.

    ``facts`` is a stream of observation facts; ``concept_cd`` is the code of
    the product (None when no concept has the name, which yields no rows).
    Minutes are summed in state and divided once when read.
    """
    starts = date_dim.select(F.col("date_id").alias("start_date"), F.col("rebased_ts").alias("__s"))
    ends = date_dim.select(F.col("date_id").alias("end_date"), F.col("rebased_ts").alias("__e"))
    rows = (
        facts.where(F.col("concept_cd") == F.lit(concept_cd))
        .join(starts, "start_date", "inner")
        .join(ends, "end_date", "inner")
    )
    totals = rows.groupBy("encounter_num").agg(
        F.count(F.lit(1)).alias("procedures_amount"),
        F.sum("quantity_num").alias("total_product_to_admission_ml"),
        F.sum(minutes_between("__s", "__e")).alias("__minutes"),
    )
    _maintain(totals, out_root, checkpoint, ["encounter_num"])
    return report_view(current_result(spark, out_root))


def report_view(totals: DataFrame) -> DataFrame:
    """The report's columns and order from maintained per-admission totals."""
    hours = F.round(F.col("__minutes").cast("decimal(38,0)") / F.lit(60), 4).cast("double")
    return totals.select(
        "encounter_num", "procedures_amount", "total_product_to_admission_ml",
        hours.alias("total_procedures_time_hours"),
    ).select(*REPORT_COLUMNS).orderBy(
        F.col("total_product_to_admission_ml").desc_nulls_last(), F.col("encounter_num").asc()
    )


def hourly_blood_volume(
    spark: SparkSession, arrivals: str, blood_products: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """Blood-product volume per clock hour of start time, late rows included."""
    items = broadcast_if_small(blood_products.select("itemid"))
    blood = read_arrivals(spark, arrivals, "inputevents").join(items, "itemid", "left_semi")
    hourly = blood.groupBy(F.window("starttime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("totalamount").alias("total_ml")
    ).select(F.col("w.start").alias("window_start"), "events", "total_ml")
    _maintain(hourly, out_root, checkpoint, ["window_start"])
    return current_result(spark, out_root)


def care_unit_at_infusion(
    spark: SparkSession, infusions: str, transfers: str, blood_products: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """The care unit of each blood-product event while infusions and transfers both arrive.

    Blood-product events land as they arrive. Their start times meet the
    admission's earlier movements in a join that keeps both streams in its
    state, since either side may come first by any time. Of the movements found
    for a start time the latest one is stored, ties to the smallest
    transfer_id, so the result does not depend on the order of arrival. Both
    folders must exist; one without files is a side that is yet to arrive.
    """
    items = broadcast_if_small(blood_products.select("itemid"))

    def events() -> DataFrame:
        found = read_arrivals(spark, infusions, "inputevents").join(items, "itemid", "left_semi")
        return found.select("orderid", "hadm_id", "starttime")

    landed = f"{out_root}/events"
    _append(events(), landed, f"{checkpoint}/events")
    moves = read_arrivals(spark, transfers, "transfers").where(F.col("eventtype").isin("admit", "transfer"))
    moves = moves.select(F.col("hadm_id").alias("moved"), "intime", "transfer_id", "careunit")
    pairs = events().join(moves, F.expr("hadm_id = moved AND intime <= starttime"))
    latest = F.struct(F.col("intime"), -F.col("transfer_id"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        found = batch.groupBy("hadm_id", "starttime").agg(F.max_by(F.struct("intime", "transfer_id", "careunit"), latest).alias("at"))
        merge_groups(found.select("hadm_id", "starttime", "at.*"), f"{out_root}/units", ["hadm_id", "starttime"], best=latest)

    _run(pairs.writeStream.outputMode("append").foreachBatch(merge), f"{checkpoint}/units")
    stored = spark.read.schema("orderid bigint, hadm_id bigint, starttime timestamp_ntz").parquet(landed)
    units = current_result(spark, f"{out_root}/units").drop("intime")
    return stored.join(units, ["hadm_id", "starttime"], "left").select("orderid", "hadm_id", "starttime", "transfer_id", "careunit")


def latest_measurements(spark: SparkSession, arrivals: str, out_root: str, checkpoint: str) -> DataFrame:
    """Each patient's latest value per measurement name as results arrive.

    The maximum of (chartdate, seq_num, value) per (patient, name) is kept in
    state, so a late older row never replaces a newer one.
    """
    omr = read_arrivals(spark, arrivals, "omr")
    latest = omr.groupBy("subject_id", "result_name").agg(
        F.max(F.struct("chartdate", "seq_num", "result_value")).alias("__v")
    ).select("subject_id", "result_name", "__v.chartdate", "__v.seq_num", "__v.result_value")
    _maintain(latest, out_root, checkpoint, ["subject_id", "result_name"])
    return current_result(spark, out_root)


def unit_daily_arrivals(spark: SparkSession, arrivals: str, out_root: str, checkpoint: str) -> DataFrame:
    """Arrivals (distinct admissions) and movements per care unit and day.

    Streaming aggregations cannot count distinct values, so the stream keeps
    movements per (unit, day, admission) after dropping repeated transfer
    rows; the published state is rolled up to (unit, day) when read.
    """
    moves = (
        read_arrivals(spark, arrivals, "transfers")
        .where(
            F.col("eventtype").isin("admit", "transfer")
            & F.col("careunit").isNotNull()
            & F.col("hadm_id").isNotNull()
        )
        .dropDuplicates(["transfer_id"])
    )
    per_stay = moves.groupBy("careunit", F.to_date("intime").alias("day"), "hadm_id").agg(
        F.count(F.lit(1)).alias("movements")
    )
    _maintain(per_stay, out_root, checkpoint, ["hadm_id", "careunit", "day"])
    return (
        current_result(spark, out_root)
        .groupBy("careunit", "day")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("movements").alias("movements"))
    )


def concept_code_for(concepts: DataFrame, name: str = DEFAULT_PRODUCT) -> str | None:
    """The single concept code named ``name``; None if none; an error if ambiguous.

    At most two matching rows are brought to the driver.
    """
    rows = concepts.where(F.col("name_char") == F.lit(name)).select("concept_cd").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"concept name {name!r} is ambiguous")
    return rows[0]["concept_cd"] if rows else None
