"""Refreshing the staging warehouse with a batch of new admissions.

A refresh adds a batch of admissions with their transfers, stays, infusions
and diagnoses, plus newly recorded outpatient measurements, to an existing
staging publication without rebuilding it. Existing generated keys never
change: new instants and new care units are numbered after the previous
maximum. Everything else is as a full load over all rows would compute it,
so only what the batch can change is recomputed:

* dimensions grow by anti-joins against the previous ones; patients are
  recomputed only for patients with a new admission; dictionary-sized
  dimensions (diagnoses, blood products, concepts) are rebuilt from their
  small inputs;
* transfusion facts are added for the batch's events and for earlier events
  of items that only now qualify as blood products;
* diagnosis facts are added for the batch's diagnoses of cohort codes and
  for earlier diagnoses of codes that only now enter the cohort;
* measurement facts are recomputed for every patient the batch touches
  (a new admission, admitting unit or measurement can change their latest
  chart dates and unit fan-out) and kept as they were for everyone else.

The batch must consist of new admissions: its transfers, stays, infusions
and diagnoses belong to admissions not seen before.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.keys import surrogate_key
from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as X
from wardhouse.plans.warehouse import LoadRoots, refresh_publication
from wardhouse.sources.layers import Layer, Publication, slice_of
from wardhouse.sources.schemas import STAGING_TABLES

MEASUREMENT_VALTYPE = "T"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def extend_providers(previous: DataFrame, transfers: DataFrame) -> DataFrame:
    """Previous providers plus the batch's new admitting units, numbered after the maximum."""
    current_max = previous.agg(F.coalesce(F.max("provider_cd"), F.lit(0))).first()[0]
    fresh = D.provider_units(transfers).join(previous.select("careunit"), "careunit", "left_anti")
    keyed = surrogate_key(fresh, ["careunit"], "provider_cd", buckets=16, start=int(current_max) + 1)
    return previous.select("provider_cd", "eventtype", "careunit").unionByName(
        keyed.select("provider_cd", "eventtype", "careunit")
    )


def refreshed_dimensions(
    previous: dict[str, DataFrame],
    sources: dict[str, DataFrame],
    batch: dict[str, DataFrame],
    run_ts: datetime,
) -> dict[str, DataFrame]:
    """The staging dimensions but the dates after adding ``batch``.

    ``previous`` are the stored staging tables; ``sources`` are the complete
    raw tables including the batch; ``batch`` holds only the new rows of
    admissions, transfers, icustays, inputevents, diagnoses_icd and omr.
    """
    providers = extend_providers(previous["provider_dimension"], batch["transfers"])
    admissions_dim = previous["admissions_dim"].unionByName(D.dim_admission(batch["admissions"]))

    touched_patients = batch["admissions"].select("subject_id").distinct()
    patients_dim = previous["patients_dimension"].join(touched_patients, "subject_id", "left_anti").unionByName(
        D.dim_patient(
            sources["patients"].join(touched_patients, "subject_id", "left_semi"),
            sources["admissions"].join(touched_patients, "subject_id", "left_semi"),
        )
    )

    diagnoses = D.dim_diagnosis(sources["d_icd_diagnoses"])
    prev_items = previous["blood_product_dim"].select("itemid")
    blood_ids = prev_items.unionByName(D.blood_item_ids(batch["inputevents"])).distinct()
    blood = sources["d_items"].join(blood_ids, "itemid", "left_semi")

    names = previous["concept_dimension"].where(
        F.col("concept_path").startswith(D.MEASUREMENT_PATH_PREFIX)
        & (F.col("sourcesystem_cd") == D.MEASUREMENT_SOURCE)
    ).select(F.col("concept_cd").alias("result_name"))
    names = names.unionByName(batch["omr"].select("result_name")).distinct()
    concepts = D.dim_concept(blood, diagnoses, names, run_ts)
    return {
        "admissions_dim": admissions_dim,
        "blood_product_dim": blood,
        "concept_dimension": concepts,
        "diagnoses_dimension": diagnoses,
        "patients_dimension": patients_dim,
        "provider_dimension": providers,
    }


@dataclass(frozen=True)
class FactChanges:
    """What a batch changes in the fact.

    ``events`` and ``diagnoses`` are source rows that now become facts;
    ``touched`` (subject_id) are patients whose measurement facts are made anew.
    """

    events: DataFrame
    diagnoses: DataFrame
    touched: DataFrame

    def patients(self) -> DataFrame:
        """Patients (subject_id) with any changed fact."""
        return _union([df.select("subject_id") for df in (self.events, self.diagnoses, self.touched)]).distinct()


def fact_changes(
    previous: dict[str, DataFrame], dims: dict[str, DataFrame], sources: dict[str, DataFrame], batch: dict[str, DataFrame]
) -> FactChanges:
    """What adding ``batch`` changes in the fact, given the refreshed ``dims``."""
    new_hadm = batch["admissions"].select("hadm_id").distinct()
    old = {t: sources[t].join(new_hadm, "hadm_id", "left_anti") for t in ("inputevents", "diagnoses_icd")}
    blood = dims["blood_product_dim"]
    newly_blood = blood.select("itemid").join(previous["blood_product_dim"].select("itemid"), "itemid", "left_anti")

    events = batch["inputevents"].unionByName(old["inputevents"].join(newly_blood, "itemid", "left_semi"))

    codes_all = X.cohort_codes(sources["diagnoses_icd"], sources["inputevents"], blood)
    codes_old = X.cohort_codes(old["diagnoses_icd"], old["inputevents"], previous["blood_product_dim"])
    new_codes = codes_all.join(codes_old, "icd_code", "left_anti")
    diag_rows = batch["diagnoses_icd"].join(codes_all, "icd_code", "left_semi").unionByName(
        old["diagnoses_icd"].join(new_codes, "icd_code", "left_semi")
    )
    touched = _union([batch[t].select("subject_id") for t in ("admissions", "transfers", "omr")]).distinct()
    return FactChanges(events, diag_rows, touched)


def refreshed_fact(
    previous: dict[str, DataFrame],
    dims: dict[str, DataFrame],
    sources: dict[str, DataFrame],
    changes: FactChanges,
    run_ts: datetime,
) -> DataFrame:
    """The observation fact after ``changes``, with keys from the refreshed ``dims``."""
    blood, providers, dates = dims["blood_product_dim"], dims["provider_dimension"], dims["date_dimension"]
    transfusions = X.fact_transfusions(changes.events, sources["transfers"], blood, providers, dates, run_ts)
    diag_facts = X.diagnosis_facts(
        changes.diagnoses, sources["transfers"], sources["admissions"], dims["diagnoses_dimension"], providers, dates, run_ts
    )
    touched = changes.touched
    measurements = X.fact_measurements(
        sources["omr"].join(touched, "subject_id", "left_semi"),
        sources["admissions"].join(touched, "subject_id", "left_semi"),
        sources["transfers"].join(touched, "subject_id", "left_semi"),
        providers,
        dates,
        run_ts,
    )
    prev_fact = previous["observation_fact"]
    stale = F.col("valtype_cd") == MEASUREMENT_VALTYPE
    kept = prev_fact.where(~stale | F.col("valtype_cd").isNull()).unionByName(
        prev_fact.where(stale)
        .join(touched.select(F.col("subject_id").alias("patient_num")), "patient_num", "left_anti")
        .select(*prev_fact.columns)
    )
    return _union([kept, measurements, diag_facts, transfusions])


def refreshed_tables(
    previous: dict[str, DataFrame],
    sources: dict[str, DataFrame],
    batch: dict[str, DataFrame],
    run_ts: datetime,
) -> dict[str, DataFrame]:
    """All eight staging tables after adding ``batch``, as lazy frames."""
    dims = refreshed_dimensions(previous, sources, batch, run_ts)
    dims["date_dimension"] = D.extend_dim_date(previous["date_dimension"], D.distinct_instants(batch))
    changes = fact_changes(previous, dims, sources, batch)
    return {**dims, "observation_fact": refreshed_fact(previous, dims, sources, changes, run_ts)}


def refresh_staging(
    staging_root: str,
    sources: dict[str, DataFrame],
    batch: dict[str, DataFrame],
    run_ts: datetime,
) -> Publication:
    """Publish the refreshed staging tables as the next publication of the same layer.

    The dimensions are written first and read back, so the fact's key
    lookups read the stored, extended dimensions. Of the dates only new ones are
    written; the others stay where they are. The previous publication stays
    readable until the new one commits. If it holds the fact in slices,
    only slices of patients with changed facts are read and written; the new
    publication names the others where they are.
    """
    spark = next(iter(sources.values())).sparkSession
    layer = Layer(spark, staging_root)
    last, pending = layer.latest(), layer.begin()
    previous = {t: last.read(spark, t) for t in last.paths}
    dims = pending.write_all(
        refreshed_dimensions(previous, sources, batch, run_ts)
        | {"date_dimension": D.new_dates(previous["date_dimension"], D.distinct_instants(batch))}
    )
    dims["date_dimension"] = pending.add_to("date_dimension", last)
    changes = fact_changes(previous, dims, sources, batch)
    if "observation_fact" not in last.sliced:
        pending.write("observation_fact", refreshed_fact(previous, dims, sources, changes, run_ts), sort_by=["concept_cd"])
        return pending.commit()
    slices = last.sliced["observation_fact"].slices
    changed = {r["slice"] for r in changes.patients().select(slice_of("subject_id", slices).alias("slice")).distinct().collect()}
    previous["observation_fact"] = last.read(spark, "observation_fact", only=changed)
    fact = refreshed_fact(previous, dims, sources, changes, run_ts)
    pending.write_slices(["observation_fact"], fact, "patient_num", slices, sort_by=["concept_cd"], unchanged=last, changed=changed)
    return pending.commit()


def refresh_warehouse(
    spark: SparkSession, roots: LoadRoots, sources: dict[str, DataFrame], batch: dict[str, DataFrame], run_ts: datetime
) -> Publication:
    """Add ``batch`` to the staging tables and to the published warehouse, sharing every unchanged slice of facts."""
    before = Layer(spark, roots.staging).latest()
    after = refresh_staging(roots.staging, sources, batch, run_ts)
    return refresh_publication(spark, roots.warehouse, before, after)


def publication_changes(spark: SparkSession, before: Publication, after: Publication, root: str) -> Publication:
    """Store which rows two publications do not share; one table ``changes_<table>`` for each staging table.

    Each holds the columns of its table but ``update_date``, the number of
    ``removed`` and of ``added`` copies. Folders that both publications name
    hold the same rows and are not read.
    """
    pending = Layer(spark, root).begin()

    def differing(t: str) -> DataFrame:
        both = _union([
            pub.read_unshared(spark, t, other).drop("update_date").withColumns({"__removed": F.lit(removed), "__added": F.lit(added)})
            for pub, other, removed, added in ((before, after, 1, 0), (after, before, 0, 1))
        ])
        counts = both.groupBy(*[c for c in both.columns if not c.startswith("__")]).agg((F.sum("__added") - F.sum("__removed")).alias("__more"))
        copies = {"removed": F.greatest(-F.col("__more"), F.lit(0)), "added": F.greatest("__more", F.lit(0))}
        return counts.where("__more != 0").withColumns(copies).drop("__more")

    pending.write_all({f"changes_{t}": differing(t) for t in STAGING_TABLES})
    return pending.commit()


def change_summary(spark: SparkSession, before: Publication, after: Publication, changes: Publication) -> DataFrame:
    """Rows before, removed, added and after for each published table."""
    counts = _union([
        changes.read(spark, f"changes_{t}").agg(
            F.lit(t).alias("table_name"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_rows") for c in ("removed", "added")]
        )
        for t in STAGING_TABLES
    ])
    rows = spark.createDataFrame(
        [(t, before.row_counts[t], after.row_counts[t]) for t in STAGING_TABLES], "table_name string, rows_before bigint, rows_after bigint"
    )
    return rows.join(counts, "table_name").select("table_name", "rows_before", "removed_rows", "added_rows", "rows_after")


def key_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Generated keys of dates and providers before and after a refresh, one row per key.

    ``key_before`` is NULL for rows that the refresh added.
    """

    def changes(table: str, natural: str, key: str) -> DataFrame:
        old = before[table].select(natural, F.col(key).alias("key_before"))
        return after[table].select(natural, F.col(key).alias("key_after")).join(old, natural, "left").select(
            F.lit(table).alias("table_name"), natural, "key_before", "key_after"
        )

    dates = changes("date_dimension", "full_date", "date_id")
    units = changes("provider_dimension", "careunit", "provider_cd")
    return dates.unionByName(units, allowMissingColumns=True).select(
        "table_name", "full_date", "careunit", "key_before", "key_after"
    )
