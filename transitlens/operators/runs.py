"""Maximal runs of consecutive rows ("gaps and islands") without a window
over a whole key.

Rows are ordered per key; a row continues the run of the row before it when
a predicate over the pair holds.  Runs are first found inside (key, bucket)
windows, where the bucket is a time slice such as the UTC day, so a key
holding a large share of all rows is still spread over many tasks.  Runs that
cross a bucket boundary are then stitched using one summary row per
(key, bucket): the windows of that step see only as many rows as a key has
buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Accessor = Callable[[str], Column]
Predicate = Callable[[Accessor, Accessor], Column]


def islands(rows: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
            continues: Predicate) -> DataFrame:
    """One row per maximal run: the key columns, ``first`` and ``last`` (structs
    of every input column for the run's first and last row) and ``n`` (rows).

    ``continues(prev, cur)`` gets two accessors returning a column of the
    previous and the current row; a null result ends the run.
    """
    key, order = list(key), list(order)
    cols = rows.columns
    p = rows.withColumn("_b", bucket)
    w = Window.partitionBy(*key, "_b").orderBy(*order)

    def lag(c: str) -> Column:
        return F.lag(c).over(w)

    cont = F.coalesce(continues(lag, F.col), F.lit(False))
    p = p.withColumn("_start", F.when(cont, 0).otherwise(1))
    p = p.withColumn("_lr", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    row = F.struct(*[F.col(c) for c in cols])
    pos = F.struct(*[F.col(c) for c in order])
    runs = p.groupBy(*key, "_b", "_lr").agg(
        F.min_by(row, pos).alias("first"), F.max_by(row, pos).alias("last"),
        F.count(F.lit(1)).alias("n"))

    # one row per (key, bucket): does its first run continue the last run of
    # the previous bucket, and where does the run ending the bucket start?
    days = runs.groupBy(*key, "_b").agg(
        F.max("_lr").alias("last_lr"),
        F.min_by("first", "_lr").alias("day_first"),
        F.max_by("last", "_lr").alias("day_last"))
    wd = Window.partitionBy(*key).orderBy("_b")
    prev_last = F.lag("day_last").over(wd)
    days = days.withColumn("_prev_last", prev_last)
    cont_in = F.coalesce(continues(lambda c: F.col("_prev_last")[c],
                                   lambda c: F.col("day_first")[c]), F.lit(False))
    days = days.withColumn("cont_in", cont_in)
    own_tail = F.struct(F.col("_b").alias("b"), F.col("last_lr").alias("lr"))
    tail_break = ~(F.col("cont_in") & (F.col("last_lr") == 1))
    days = days.withColumn(
        "tail_start",
        F.max(F.when(tail_break, own_tail)).over(wd.rowsBetween(Window.unboundedPreceding, 0)))
    head = F.when(F.col("cont_in"), F.lag("tail_start").over(wd)).otherwise(
        F.struct(F.col("_b").alias("b"), F.lit(1).cast("bigint").alias("lr")))
    days = days.select(*key, "_b", head.alias("head_start"))

    d = days.select(*[F.col(k).alias(f"_d_{k}") for k in key], F.col("_b").alias("_d_b"),
                    "head_start")
    cond = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in key] + [F.col("_b") == F.col("_d_b")]
    linked = runs.join(d, cond, "left")
    run_id = F.when(F.col("_lr") == 1, F.col("head_start")).otherwise(
        F.struct(F.col("_b").alias("b"), F.col("_lr").alias("lr")))
    linked = linked.select(*key, run_id.alias("_run"), "first", "last", "n")
    first_pos = F.struct(*[F.col("first")[c] for c in order])
    last_pos = F.struct(*[F.col("last")[c] for c in order])
    return linked.groupBy(*key, "_run").agg(
        F.min_by("first", first_pos).alias("first"), F.max_by("last", last_pos).alias("last"),
        F.sum("n").alias("n")).drop("_run")
