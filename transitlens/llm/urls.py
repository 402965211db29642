"""Allow or block page addresses by rules on hosts and path beginnings.

Each address is expanded into host endings and path beginnings of the sizes
that rules have.  A short prefix of their digest finds the rules in an equality
join, the whole digest confirms them, and the longest rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import session

#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8
#: Up to so many rules are sent to every executor; more are joined by shuffle.
BROADCAST_RULES = 100_000
DEFAULT = "allow"
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Pages with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and all hosts below it, if the path starts with the rule's.
    The longest wins; of equally long ones the last in alphabetical order, and of
    two verdicts on one rule the blocking one.  Where none fits, ``rule`` is null and
    the verdict is to allow.  Null addresses and those without
    ``://`` have an empty host and path.  Columns of the same names are
    replaced.
    """
    host = F.translate(_part(F.col(url), 1), ascii_uppercase, ascii_lowercase)
    pages = pages.withColumns({"host": host, "path": _part(F.col(url), 2)}).drop("rule", "verdict")
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"),
                         F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).dropna()
    sizes = rules.select("labels", "length").distinct().select(F.collect_set(F.struct("labels", "length"))).first()[0]  # a few lengths
    rules = rules.groupBy("rule").agg(F.max("ruling").alias("ruling")).withColumn("digest", F.sha2("rule", 256))
    rules = session.broadcast_if_small(rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)), BROADCAST_RULES, cheap=True)
    shapes = F.array(*(F.struct(F.lit(s.labels).alias("labels"), F.lit(s.length).alias("length")) for s in sizes)) if sizes else F.expr("array(struct(1 as labels, 0 as length))")
    wanted = (pages.select("host", "path").distinct()
              .withColumn("shape", F.explode(shapes))
              .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
              .withColumn("seen", F.sha2(F.concat(F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.length)")), 256))
              .withColumn("prefix", F.substring("seen", 1, PREFIX_DIGITS)))
    best = (wanted.join(rules, "prefix").where("seen = digest")
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "ruling")).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
            .select(*pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.ruling", F.lit(DEFAULT)).alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict under ``RULES``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
