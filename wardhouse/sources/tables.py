"""Reading source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources.schemas import SOURCE_DDL, SOURCE_TABLES, columns


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with an incompatible type."""


# Stored types that may be read as a wider declared type without loss.
_WIDENINGS = {
    ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"),
    ("smallint", "int"), ("smallint", "bigint"), ("int", "bigint"),
    ("float", "double"),
}


def table_path(location: str, name: str) -> str:
    """Path of one source table under ``location`` (one Parquet file or folder each)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, ddl: str, name: str = "") -> DataFrame:
    """Read a Parquet table and conform it to ``ddl``.

    Every declared column must exist in the stored schema. A column stored
    with the declared type, or a narrower one of the same kind, is read as is
    (widened); any other type fails the job, so no value is cut to fit.
    Only the stored footer is inspected on the driver; rows are never
    touched there.
    """
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    wanted = columns(ddl)
    missing = [c for c, _ in wanted if c not in stored_types]
    if missing:
        raise SchemaMismatch(f"{name or path}: missing declared columns {missing}")
    projected = []
    for col, type_ in wanted:
        have = stored_types[col]
        if have == type_ or (have, type_) in _WIDENINGS:
            projected.append(F.col(col).cast(type_).alias(col) if have != type_ else F.col(col))
        else:
            raise SchemaMismatch(f"{name or path}: column {col} is {have}, declared {type_}")
    return stored.select(*projected)


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw hospital table with its declared schema."""
    return read_declared(spark, table_path(location, name), SOURCE_DDL[name], name)


def load_sources(
    spark: SparkSession, location: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Lazily read the named raw tables under ``location``, keyed by table name."""
    return {name: read_source(spark, location, name) for name in names}
