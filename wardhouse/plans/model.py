"""The star model: every dimension and fact of one load, built lazily from sources.

``StarModel`` wires the builders of :mod:`dimensions`, :mod:`facts` and
:mod:`reports` together for one set of raw tables and one load time. Each
table is built once per model and reused by everything that depends on it,
so a plan that needs, say, the blood-product dimension three times refers to
one frame. Dimensions can be replaced by stored copies (``with_dimensions``),
which is how the staging build makes facts read the dimensions it has just
written instead of recomputing them.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import fold_text
from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as X

# Load time used when none is given, so that repeated runs are identical.
DEFAULT_RUN_TS = datetime(2024, 1, 1, 0, 0, 0)

STAGING_NAMES = {
    "dim_admission": "admissions_dim",
    "dim_patient": "patients_dimension",
    "dim_date": "date_dimension",
    "dim_diagnosis": "diagnoses_dimension",
    "dim_provider": "provider_dimension",
    "dim_blood_product": "blood_product_dim",
    "dim_concept": "concept_dimension",
    "fact_observation": "observation_fact",
}


class StarModel:
    """Dimensions and facts of one load of the clinical warehouse."""

    def __init__(self, sources: dict[str, DataFrame], run_ts: datetime | None = None):
        self.src = sources
        self.run_ts = run_ts or DEFAULT_RUN_TS
        self._overrides: dict[str, DataFrame] = {}

    def with_dimensions(self, stored: dict[str, DataFrame]) -> "StarModel":
        """A model whose named dimensions (``dim_*`` keys) are the given frames."""
        other = StarModel(self.src, self.run_ts)
        other._overrides = {**self._overrides, **stored}
        return other

    def case_blind(self) -> "StarModel":
        """A model whose facts match care units, codes and measurement names in any spelling.

        Values that differ only in case or trailing spaces are one value. The
        facts' builders stay the same: they get folded texts to compare, and
        dimensions that lead from a folded text to one key. A measurement is
        named by the smallest of its spellings, a diagnosis by the smallest
        matching code.
        """
        unit, code = fold_text("careunit"), fold_text("icd_code")
        spelled = self.src["omr"].withColumn("spelling", fold_text("result_name"))
        names = spelled.groupBy("spelling").agg(F.min("result_name").alias("result_name"))
        folded = {
            "transfers": self.src["transfers"].withColumn("careunit", unit),
            "diagnoses_icd": self.src["diagnoses_icd"].withColumn("icd_code", code),
            "omr": spelled.drop("result_name").join(names, "spelling", "left").drop("spelling"),
        }
        diagnoses = self.dim_diagnosis.groupBy(code.alias("icd_code"), "icd_version").agg(
            F.min("diagnosis_cd").alias("diagnosis_cd")
        )
        return StarModel(self.src | folded, self.run_ts).with_dimensions(
            {
                "dim_date": self.dim_date,
                "dim_blood_product": self.dim_blood_product,
                "dim_diagnosis": diagnoses,
                "dim_provider": D.dim_provider(folded["transfers"]),
            }
        )

    def _dim(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    @cached_property
    def dim_admission(self) -> DataFrame:
        return self._dim("dim_admission", lambda: D.dim_admission(self.src["admissions"]))

    @cached_property
    def dim_patient(self) -> DataFrame:
        return self._dim(
            "dim_patient", lambda: D.dim_patient(self.src["patients"], self.src["admissions"])
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dim("dim_date", lambda: D.dim_date(self.src))

    @cached_property
    def dim_diagnosis(self) -> DataFrame:
        return self._dim("dim_diagnosis", lambda: D.dim_diagnosis(self.src["d_icd_diagnoses"]))

    @cached_property
    def dim_provider(self) -> DataFrame:
        return self._dim("dim_provider", lambda: D.dim_provider(self.src["transfers"]))

    @cached_property
    def dim_blood_product(self) -> DataFrame:
        return self._dim(
            "dim_blood_product",
            lambda: D.dim_blood_product(self.src["d_items"], self.src["inputevents"]),
        )

    @cached_property
    def dim_concept(self) -> DataFrame:
        return self._dim(
            "dim_concept",
            lambda: D.dim_concept(
                self.dim_blood_product, self.dim_diagnosis, self.src["omr"], self.run_ts
            ),
        )

    def dimensions(self) -> dict[str, DataFrame]:
        """The seven dimensions, keyed by builder name."""
        return {
            "dim_admission": self.dim_admission,
            "dim_patient": self.dim_patient,
            "dim_date": self.dim_date,
            "dim_diagnosis": self.dim_diagnosis,
            "dim_provider": self.dim_provider,
            "dim_blood_product": self.dim_blood_product,
            "dim_concept": self.dim_concept,
        }

    def fact_measurements(self, provider_scope: str = "patient") -> DataFrame:
        return X.fact_measurements(
            self.src["omr"],
            self.src["admissions"],
            self.src["transfers"],
            self.dim_provider,
            self.dim_date,
            self.run_ts,
            provider_scope=provider_scope,
        )

    def fact_diagnoses(self, cohort: str = "code") -> DataFrame:
        return X.fact_diagnoses(
            self.src["diagnoses_icd"],
            self.src["inputevents"],
            self.src["transfers"],
            self.src["admissions"],
            self.dim_blood_product,
            self.dim_diagnosis,
            self.dim_provider,
            self.dim_date,
            self.run_ts,
            cohort=cohort,
        )

    @cached_property
    def fact_transfusions(self) -> DataFrame:
        return X.fact_transfusions(
            self.src["inputevents"],
            self.src["transfers"],
            self.dim_blood_product,
            self.dim_provider,
            self.dim_date,
            self.run_ts,
        )

    def fact_parts(self) -> list[DataFrame]:
        """Measurement, diagnosis and transfusion facts, in load order."""
        return [self.fact_measurements(), self.fact_diagnoses(), self.fact_transfusions]

    @cached_property
    def fact_observation(self) -> DataFrame:
        return self._dim("fact_observation", lambda: X.fact_observation(self.fact_parts()))

    def staging_tables(self) -> dict[str, DataFrame]:
        """The eight staging tables under their stored names."""
        tables = {STAGING_NAMES[k]: v for k, v in self.dimensions().items()}
        tables["observation_fact"] = self.fact_observation
        return tables
