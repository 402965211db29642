"""The batch transform: snapshots in, three result tables out.

The snapshots are scanned once: flattened, binned reports are written to a
staging table in the shared folder, and every result is computed from that
columnar copy.  Row counts are observed during the writes themselves, so no
extra pass counts them, and a failed write raises before anything is
reported as written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import aggregates as A
from transitlens.operators import reports as R
from transitlens.operators import scoring as S
from transitlens.schemas import SCORED_COLUMNS, SNAPSHOT_TABLE
from transitlens.session import materialize, release, remove_work_dir, work_dir
from transitlens.sources.snapshots import read_snapshot_files

log = logging.getLogger(__name__)

RESULT_TABLES = ["ev_viability_hubs", "traffic_bottlenecks", "fleet_density_hourly"]


@dataclass
class Target:
    """Where result tables go: a folder of Parquet tables, or a JDBC database."""

    path: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict | None = None

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        if self.jdbc_url:
            w = df.write.format("jdbc").mode(mode).option("url", self.jdbc_url).option(
                "dbtable", table)
            for k, v in (self.jdbc_properties or {}).items():
                w = w.option(k, v)
            w.save()
        else:
            df.write.mode(mode).parquet(f"{self.path.rstrip('/')}/{table}")


def read_snapshots_input(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    """Snapshot rows from a snapshot table (Parquet) or landed JSON documents."""
    if input_format == "parquet":
        return spark.read.schema(SNAPSHOT_TABLE).parquet(input_path)
    if input_format == "json":
        return read_snapshot_files(spark, input_path)
    raise ValueError(f"unknown input format {input_format!r}")


def result_tables(binned: DataFrame, counts: DataFrame,
                  params: S.ScoreParams = S.DEFAULT) -> dict[str, DataFrame]:
    """The three result tables of binned reports and their counts per cell and hour
    of day (``cell_hour_counts`` with exact speed sums, cheap to read again)."""
    grid = S.normalize_grid(counts)
    scored = S.attach_density(binned, grid, params).select(
        *SCORED_COLUMNS[:-1], S.ev_viability(params).alias("ev_viability_prob"))
    tables = (scored, A.bottlenecks_from_grid(grid), A.hourly_from_grid(grid))
    return dict(zip(RESULT_TABLES, tables))


def _write_counted(df: DataFrame, name: str, target: Target, mode: str) -> int:
    obs = Observation(name)
    target.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), name, mode)
    return int(obs.get["rows"])


def run_transform(spark: SparkSession, input_path: str, target: Target, mode: str = "append",
                  input_format: str = "parquet",
                  params: S.ScoreParams = S.DEFAULT) -> DataFrame:
    """Flatten, score and aggregate every snapshot, write the three result
    tables with ``mode`` ('append' or 'overwrite'), and return one row per
    table with the number of rows this run wrote to it.

    Passes over the reports: one to stage them, one to build the cell-hour
    grid (which also carries exact speed sums), one to write the scored
    reports.  Bottlenecks and hourly density are roll-ups of the grid.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    snapshots = read_snapshots_input(spark, input_path, input_format)
    staging = work_dir(spark, "transform-reports")
    n_reports = _write_parquet_counted(S.add_bins(R.flatten_reports(snapshots), params),
                                       "reports", staging)
    log.info("reports: %d", n_reports)
    binned = spark.read.parquet(staging)

    grid_counts = materialize(S.cell_hour_counts(binned, A.exact_avg_speed()), "transform-grid")
    results = result_tables(binned, grid_counts, params)
    counts = []
    try:
        for name in RESULT_TABLES:
            n = _write_counted(results[name], name, target, mode)
            log.info("%s: %d rows written", name, n)
            counts.append((name, n))
    finally:
        release(grid_counts)
        remove_work_dir(spark, staging)
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _write_parquet_counted(df: DataFrame, name: str, path: str) -> int:
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
    return int(obs.get["rows"])


def _transform_counts_sql() -> str:
    from transitlens.operators.scoring import SCORE_REPORTS_SQL
    return f"""
WITH scored AS ({SCORE_REPORTS_SQL})
SELECT 'ev_viability_hubs' AS table_name, count(*) AS row_count FROM scored
UNION ALL SELECT 'traffic_bottlenecks', count(*)
          FROM (SELECT DISTINCT cluster_lat, cluster_lon FROM scored)
UNION ALL SELECT 'fleet_density_hourly', count(*) FROM (SELECT DISTINCT hour_of_day FROM scored)
"""


# The rows one transform run writes per table stated as DuckDB SQL.
RUN_TRANSFORM_SQL = _transform_counts_sql()


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m transitlens.plans.transform INPUT OUTPUT``.

    OUTPUT is a folder for the three Parquet tables, or a JDBC URL (with
    ``--jdbc-user`` / ``--jdbc-password``).  The session comes from the
    launcher (spark-submit or the default builder)."""
    import argparse

    ap = argparse.ArgumentParser(description="Flatten, score and aggregate vehicle snapshots.")
    ap.add_argument("input", help="snapshot table (Parquet) or folder of JSON documents")
    ap.add_argument("output", help="output folder, or a jdbc: URL")
    ap.add_argument("--mode", choices=["append", "overwrite"], default="append")
    ap.add_argument("--format", choices=["parquet", "json"], default="parquet")
    ap.add_argument("--tz", default="UTC", help="zone of hour_of_day")
    ap.add_argument("--jdbc-user")
    ap.add_argument("--jdbc-password")
    args = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("transitlens-transform").getOrCreate()
    if args.output.startswith("jdbc:"):
        props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password))
                 if v is not None}
        target = Target(jdbc_url=args.output, jdbc_properties=props)
    else:
        target = Target(path=args.output)
    counts = run_transform(spark, args.input, target, args.mode, args.format,
                           S.ScoreParams(tz=args.tz))
    for name, n in counts.collect():
        log.info("written %s: %d rows", name, n)


if __name__ == "__main__":
    main()
