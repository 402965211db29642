"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that stage intermediate tables or keep streaming checkpoints write under
the folder the cluster names in ``spark.checkpoint.dir``.  On a local session
without that setting a private temporary folder is used instead; on a cluster
the setting is required, since a machine-local folder is not shared.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders that this process made: the only ones ever removed.
_MADE_HERE: set[str] = set()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="transitlens-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    _MADE_HERE.add(path)
    return path


def claim_folder(spark: SparkSession, path: str) -> str:
    """Note that this process is about to make ``path`` and may remove it later.
    The folder must not exist yet."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        raise FileExistsError(path)
    _MADE_HERE.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether this process made the folder and has not removed it."""
    return path in _MADE_HERE


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``work_dir`` or ``claim_folder`` in this process.

    Only such folders are removed; any other path is left alone."""
    if path not in _MADE_HERE:
        raise ValueError(f"not a work folder made by this process: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _MADE_HERE.discard(path)


@contextmanager
def default_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings for a while; those that the session has already stay as they are."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def source_folder(df: DataFrame) -> str | None:
    """The work folder a materialized table was read from, if any."""
    return getattr(df, "_work_folder", None)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and
    return that table, cutting the lineage.

    The written table survives the loss of the executors that computed it,
    and later reads are columnar and pruned like any Parquet scan.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._work_folder = path
    return out


def release(df: DataFrame) -> None:
    """Delete the folder behind a table from ``materialize`` once nothing
    will read it again."""
    folder = source_folder(df)
    if folder:
        remove_work_dir(df.sparkSession, folder)


def broadcast_if_small(df: DataFrame, max_rows: int, cheap: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at
    most ``max_rows``.  Larger tables are joined by shuffle, where adaptive
    execution can still split skewed partitions; each part of ``df`` is hashed, so the
    rows it is joined to need no sorting.

    ``df`` is materialized first unless ``cheap`` says it is already cheap to
    compute again (for example, built from a materialized table)."""
    if not cheap:
        df = materialize(df)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df.hint("shuffle_hash")
