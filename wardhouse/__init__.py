"""wardhouse: a clinical star-schema warehouse built on Spark DataFrames.

The package turns raw hospital tables (admissions, transfers, infusions,
diagnoses, outpatient measurements and their dictionaries) into conformed
dimensions and one observation fact table, validates and publishes them as
Parquet, and reports on blood-product transfusions per admission.

Layout:

* ``functions``  - column expressions (calendar rebasing, minute arithmetic,
  text folding).
* ``operators``  - reusable ``DataFrame -> DataFrame`` building blocks: dense
  surrogate keys, interval and as-of joins, integrity checks, conforming to a
  declared schema, size-checked broadcasts.
* ``sources``    - declared source schemas, reading sources, and versioned
  storage layers with atomic publication.
* ``plans``      - the clinical model: dimensions, facts, reports, warehouse
  loading and analytic queries composed from the operators.
* ``streaming``  - Structured Streaming jobs over arriving infusion,
  measurement and transfer rows.
* ``jobs``       - one function per named query, taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
