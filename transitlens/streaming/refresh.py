"""Keep the result tables up to date with newly polled payloads.

One refresh decodes the payloads that no refresh handled yet, lands them, stores
their reports with their counts per cell and hour, and replaces the three result
tables under one mark.  Every score depends on the densest cell of all reports, so
the viability table is written anew each time, but from stored reports and added-up
counts: no earlier payload or document is read again.

A refresh that fails leaves the tables as they were.  Its payloads stay unhandled
in the checkpoint, and the next refresh writes the same folders for them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from transitlens.operators import aggregates as A
from transitlens.operators import scoring as S
from transitlens.operators.reports import flatten_reports
from transitlens.plans.transform import result_tables
from transitlens.schemas import REPORTS, SCORED
from transitlens.session import materialize, release
from transitlens.sinks.files import path_exists, read_current, replace_together
from transitlens.sources.feed import parsed_documents
from transitlens.streaming.ingest import ingest_batch
from transitlens.streaming.jobs import start_query
from transitlens.tables import FEED_MESSAGES

BINNED = T.StructType([*REPORTS, *(SCORED[c] for c in
                                   ("trust_score", "hour_of_day", "cluster_lat", "cluster_lon"))])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches stored under ``path``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _counts(binned: DataFrame) -> DataFrame:
    return S.cell_hour_counts(binned, A.exact_avg_speed())


def replace_results(spark: SparkSession, store: str, params: S.ScoreParams = S.DEFAULT) -> None:
    """Write the result tables anew from all stored reports."""
    reports = _stored(spark, f"{store}/reports", BINNED)
    parts = _stored(spark, f"{store}/counts", _counts(reports).schema)
    counts = materialize(A.merge_counts(parts), "refresh-counts")
    try:
        replace_together(result_tables(reports, counts, params), f"{store}/results")
    finally:
        release(counts)


def refresh_results(spark: SparkSession, landing: str, store: str,
                    params: S.ScoreParams = S.DEFAULT) -> None:
    """Take the payload rows (file_name, captured_at, payload) that are new under
    ``landing`` and bring everything under ``store`` up to date: ``documents``,
    ``quarantine``, ``status``, ``reports`` and ``results``.

    Raises if any part fails.  Run it again at any time: payloads count once, and
    without new ones the tables stay."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        def store_reports(good: DataFrame) -> None:
            reports = f"{store}/reports/batch={batch_id}"
            binned = S.add_bins(flatten_reports(parsed_documents(good)), params)
            binned.write.mode("overwrite").parquet(reports)
            stored = spark.read.schema(BINNED).parquet(reports)
            _counts(stored).write.mode("overwrite").parquet(f"{store}/counts/batch={batch_id}")

        ingest_batch(batch, f"{store}/documents", f"{store}/quarantine", f"{store}/status",
                     batch_id, store_reports)
        replace_results(spark, store, params)

    stream = spark.readStream.schema(FEED_MESSAGES).parquet(landing)
    query = start_query(stream.writeStream.foreachBatch(refresh), "once", f"{store}/checkpoint")
    query.awaitTermination()
    if read_result(spark, store, "ev_viability_hubs") is None:
        replace_results(spark, store, params)


def read_result(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """A result table as the last complete refresh left it; None before the first."""
    return read_current(spark, f"{store}/results", table=table)
