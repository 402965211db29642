"""Loaders for the landed tables, each read with a declared schema.

Declaring the schema lets the Parquet reader fetch only the nested leaves the
operators use and keeps the result stable when files carry extra fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from transitlens.schemas import REPORT_FIELDS, SNAPSHOT_TABLE, only

LANDED_DOCUMENTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

GRID_DEMAND_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def vehicle_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed snapshot rows: file_name, landed_at, header, entity."""
    return spark.read.schema(SNAPSHOT_TABLE).parquet(_path(tables_dir, "vehicle_snapshots"))


def snapshot_fields(columns: Sequence[str]) -> T.StructType:
    """The schema of snapshot rows with only the fields that these report columns need.

    Spark prunes at most one field below an exploded list, so the fields are
    named in the schema that the files are read with."""
    fields = {REPORT_FIELDS[c] for c in columns}
    if not any(f.startswith("entity.") for f in fields):
        fields.add("entity.id")  # there is a report per entity
    return only(SNAPSHOT_TABLE, fields)


def snapshots_for(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """Snapshot rows with only the fields that these report columns need."""
    return spark.read.schema(snapshot_fields(columns)).parquet(_path(tables_dir, "vehicle_snapshots"))


def landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot documents: file_name, landed_at, body."""
    return spark.read.schema(LANDED_DOCUMENTS).parquet(_path(tables_dir, "landed_documents"))


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary feed payloads: file_name, captured_at, payload."""
    return spark.read.schema(FEED_MESSAGES).parquet(_path(tables_dir, "feed_messages"))


def grid_demand_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived grid-demand documents: file_name, landed_at, body."""
    return spark.read.schema(GRID_DEMAND_FILES).parquet(_path(tables_dir, "grid_demand_files"))
