"""Append a result table to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000, partitions: int = 8) -> int:
    """Append every row of ``df`` to ``table`` (created if absent) and return
    the number of rows written.

    Any connection or write failure raises; the count comes from an
    observation of the same write, so it is never reported for a failed one.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation("jdbc_rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = (observed.repartition(partitions).write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return int(obs.get["rows"])


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table back."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
