"""File sinks: one JSON document per snapshot key, date-partitioned Parquet,
partition-replacing republication and key-based upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.columns import integer_text
from transitlens.session import broadcast_if_small, claim_folder, default_settings, made_here, remove_work_dir

DOCUMENT_COLUMN = "document"

# Up to this many names of snapshots are broadcast to the snapshots themselves.
BROADCAST_NAMES = 500_000

# Partitioned writes are not shuffled by partition value: a busy service date
# would otherwise land in a single task.  Each task writes its own files per
# value it holds, capped at this many rows per file.
MAX_RECORDS_PER_FILE = 5_000_000

# A task keeps a file open for each of up to this many partition values, and sorts only
# the rows of further ones.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def latest_snapshot_per_key(snapshots: DataFrame) -> DataFrame:
    """One snapshot per integer header timestamp: the latest landed, then the
    largest file name.  Rows without an integer header timestamp are dropped.

    The choice is made on times and names alone, so that documents are not shuffled;
    only those that agree in all of these are brought together."""
    s = snapshots.select("*", integer_text(F.col("header.timestamp")).alias("feed_timestamp"))
    s = s.where(F.col("feed_timestamp").isNotNull())
    named = s.groupBy("feed_timestamp", "landed_at", "file_name").agg(F.count(F.lit(1)).alias("copies"))
    newest = named.groupBy("feed_timestamp").agg(
        F.max(F.struct("landed_at", "file_name", "copies")).alias("newest"))
    newest = broadcast_if_small(newest.select(F.col("feed_timestamp").alias("newest_key"), "newest"), BROADCAST_NAMES)
    kept = s.join(newest, (F.col("feed_timestamp") == F.col("newest_key"))
                  & F.col("landed_at").eqNullSafe(F.col("newest.landed_at"))
                  & F.col("file_name").eqNullSafe(F.col("newest.file_name")))
    columns = ["feed_timestamp", *snapshots.columns]
    single = kept.where("newest.copies = 1").select(*columns)
    if newest.where("newest.copies > 1").isEmpty():
        return single
    body = F.struct(*snapshots.columns)
    return single.unionByName(kept.where("newest.copies > 1").groupBy("feed_timestamp").agg(
        F.first(body).alias("s")).select("feed_timestamp", "s.*"))


def land_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Store each snapshot as its own JSON document under
    ``path/feed_timestamp=<key>/``, replacing any document of the same key.

    Writing with dynamic partition overwrite replaces only the keys present,
    so landing the same input twice leaves the same documents.  They are
    compressed, as Spark's readers expect of names that end in .gz.  Returns the
    rows that were written (feed_timestamp, source_file, entity_count).
    """
    latest = latest_snapshot_per_key(snapshots)
    doc = F.to_json(F.struct(F.col("header"), F.col("entity"),
                             F.col("file_name").alias("sourceFile")))
    out = latest.select("feed_timestamp", doc.alias(DOCUMENT_COLUMN))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip")
     .partitionBy("feed_timestamp").text(path))
    return latest.select("feed_timestamp", F.col("file_name").alias("source_file"),
                         F.array_size("entity").alias("entity_count"))


LANDED_SCHEMA = "header struct<timestamp: string>, entity array<string>, sourceFile string"


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed documents read back: feed_timestamp, source_file, entity_count."""
    df = (spark.read.schema(T.StructType([T.StructField("value", T.StringType()),
                                          T.StructField("feed_timestamp", T.LongType())]))
          .option("basePath", path).text(path))
    doc = F.from_json("value", LANDED_SCHEMA)
    return df.select("feed_timestamp", doc.alias("d")).select(
        "feed_timestamp", F.col("d.sourceFile").alias("source_file"),
        F.array_size("d.entity").alias("entity_count"))


def write_by(df: DataFrame, path: str, partition_col: str, mode: str, replace: str = "static") -> None:
    """Write Parquet with a folder per value of ``partition_col``; ``replace`` says whether
    'overwrite' replaces the whole folder ('static') or the values present ('dynamic')."""
    with default_settings(df.sparkSession, OPEN_FILES):
        (df.write.mode(mode).option("partitionOverwriteMode", replace)
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", "zstd")
         .partitionBy(partition_col).parquet(path))


def write_partitioned(df: DataFrame, path: str, mode: str = "append",
                      partition_col: str = "start_date") -> None:
    """Write Parquet partitioned by ``partition_col`` (nulls go to the default
    null partition); ``mode`` is 'append' or 'overwrite' of the whole folder."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    write_by(df, path, partition_col, mode)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with the partition column declared as in
    ``schema`` (so '20250303' stays text)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        *schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, partition_col: str = "start_date") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing exactly the
    partitions it holds and leaving all others untouched."""
    write_by(df, path, partition_col, "overwrite", "dynamic")


def publish_dataset(spark: SparkSession, source: str, target: str, schema: T.StructType,
                    partition_col: str = "start_date") -> None:
    """Republish a partitioned dataset: every source partition replaces the
    same partition of the target; target partitions absent from the source
    stay as they are."""
    replace_partitions(read_partitioned(spark, source, schema), target, partition_col)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


VERSION = "version="
#: Written into a version's folder once all of its files are there.
COMPLETE = "_COMPLETE"


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the versions under ``path``, and whether each is complete."""
    if not path_exists(spark, path):
        return {}
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(n.removeprefix(VERSION)): path_exists(spark, f"{path}/{n}/{COMPLETE}")
            for n in names if n.startswith(VERSION)}


def write_version(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by a new version of it (see
    ``replace_together``)."""
    replace_together({".": df}, path)


def replace_together(tables: Mapping[str, DataFrame], path: str) -> None:
    """Replace all tables under ``path`` at once by a new version of them.

    Readers see the version before until every table of the new one is complete,
    so a failed write loses nothing.  The tables may read those they replace.  The
    version before stays for those still reading it; older ones are deleted if this
    process wrote them.
    """
    spark = next(iter(tables.values())).sparkSession
    versions = _versions(spark, path)
    number = max(versions, default=0) + 1
    folder = claim_folder(spark, f"{path}/{VERSION}{number}")
    for name, df in tables.items():
        df.write.parquet(folder if name == "." else f"{folder}/{name}")
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()
    before = max((n for n, complete in versions.items() if complete), default=0)
    for n in versions:
        if n != before and made_here(f"{path}/{VERSION}{n}"):
            remove_work_dir(spark, f"{path}/{VERSION}{n}")


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 table: str = ".") -> DataFrame | None:
    """The newest complete version of a table from ``write_version``, or of one from
    ``replace_together``; None if there is none yet."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    if not complete:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    folder = f"{path}/{VERSION}{max(complete)}"
    return reader.parquet(folder if table == "." else f"{folder}/{table}")


def upsert(updates: DataFrame, target: str,
           reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``target``.

    ``reduce`` turns the union of current and new rows into one row per key;
    it must be associative so merge order does not matter.
    """
    spark = updates.sparkSession
    current = read_current(spark, target, updates.schema)
    write_version(reduce(updates if current is None else current.unionByName(updates)), target)
    return read_current(spark, target, updates.schema)


def append_new(df: DataFrame, path: str) -> None:
    """Append the rows that the Parquet table at ``path`` does not hold yet, so
    that a rerun adds nothing."""
    spark = df.sparkSession

    def digest() -> Column:
        return F.sha2(F.to_json(F.struct(*df.columns)), 256)

    if path_exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(digest().alias("_held"))
        df = df.withColumn("_row", digest()).join(held, F.col("_row") == F.col("_held"), "left_anti").drop("_row")
    df.write.mode("append").parquet(path)


# The landed documents read back stated as DuckDB SQL.
LAND_SNAPSHOTS_SQL = """
SELECT feed_timestamp, file_name AS source_file, CAST(len(entity) AS INTEGER) AS entity_count
FROM (SELECT *, TRY_CAST(header.timestamp AS BIGINT) AS feed_timestamp,
             row_number() OVER (PARTITION BY TRY_CAST(header.timestamp AS BIGINT)
                                ORDER BY landed_at DESC, file_name DESC) AS rn
      FROM vehicle_snapshots WHERE TRY_CAST(header.timestamp AS BIGINT) IS NOT NULL)
WHERE rn = 1
"""
