"""Declared schemas, source readers and storage layers."""

from wardhouse.sources.layers import Layer, scratch_location
from wardhouse.sources.schemas import (
    FACT_DDL,
    SOURCE_DDL,
    SOURCE_KEYS,
    SOURCE_TABLES,
    STAGING_DDL,
    STAGING_TABLES,
    columns,
)
from wardhouse.sources.tables import SchemaMismatch, load_sources, read_declared, read_source

__all__ = [
    "FACT_DDL",
    "Layer",
    "SOURCE_DDL",
    "SOURCE_KEYS",
    "SOURCE_TABLES",
    "STAGING_DDL",
    "STAGING_TABLES",
    "SchemaMismatch",
    "columns",
    "load_sources",
    "read_declared",
    "read_source",
    "scratch_location",
]
