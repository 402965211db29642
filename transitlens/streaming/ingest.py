"""Incremental intake of polled payloads and grid-demand documents.

Both jobs read a landing folder as a stream, so each new file is handled
exactly once across restarts (progress lives in the checkpoint).  Every
trigger's outputs are written under a folder named by the batch id with
overwrite, so a trigger replayed after a failure rewrites the same files
instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.functions.columns import folder_of
from transitlens.sources.feed import decode_documents
from transitlens.sources.grid import archive_rows
from transitlens.streaming.jobs import start_query
from transitlens.tables import FEED_MESSAGES, GRID_DEMAND_FILES


def _stamp(ts: F.Column) -> F.Column:
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")),
                         "yyyyMMdd_HHmmss")


def ingest_batch(batch: DataFrame, docs: str, quarantine: str, status: str, batch_id: int,
                 also: Callable[[DataFrame], None] = lambda good: None) -> None:
    """Decode one batch of payload rows; land good ones as documents.  ``also`` may
    do more with the decoded good ones (file_name, document) before they are let go."""
    decoded = decode_documents(batch).join(
        batch.select("file_name", "captured_at"), "file_name")
    decoded = decoded.persist()
    try:
        good = decoded.where(F.col("error").isNull()).select(
            folder_of("file_name").alias("feed"), F.col("file_name").alias("payload"),
            F.concat(F.lit("transit_vehicles_"), _stamp(F.col("captured_at")),
                     F.lit(".json")).alias("document_name"),
            F.col("document").alias("value"))
        folders = ["feed", "payload", "document_name"]
        (good.repartition(*folders).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).text(docs))
        (decoded.where(F.col("error").isNotNull()).select("file_name", "captured_at", "error")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        (decoded.select("file_name", "captured_at", "feed_timestamp", "entity_count",
                        F.col("error").isNull().alias("ok"))
         .write.mode("overwrite").parquet(f"{status}/batch={batch_id}"))
        also(decoded.where(F.col("error").isNull()).select("file_name", "document"))
    finally:
        decoded.unpersist()


def ingest_transit_feed(spark: SparkSession, landing: str, docs: str, quarantine: str,
                        status: str, checkpoint: str, trigger: str = "once") -> StreamingQuery:
    """Decode newly landed payload rows (file_name, captured_at, payload):
    land one snapshot document per good payload as
    ``docs/feed=<opNN>/payload=<file_name>/document_name=transit_vehicles_<stamp>.json/``
    (payloads of one second stay apart), and quarantine bad payloads with their
    error."""
    stream = spark.readStream.schema(FEED_MESSAGES).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, docs, quarantine, status, batch_id)

    return start_query(stream.writeStream.foreachBatch(write), trigger, checkpoint)


STATUS = "file_name string, captured_at timestamp, feed_timestamp long, entity_count int, ok boolean"


def read_status(spark: SparkSession, status: str) -> DataFrame:
    return spark.read.schema(STATUS).parquet(status).select("file_name", "captured_at", "feed_timestamp",
                                             "entity_count", "ok")


def archive_grid_demand(spark: SparkSession, landing: str, archive: str, checkpoint: str,
                        trigger: str = "once") -> StreamingQuery:
    """Append every newly landed grid-demand document (file_name, landed_at,
    body) to the archive table, uninterpreted, exactly once."""
    stream = spark.readStream.schema(GRID_DEMAND_FILES).parquet(landing)
    return start_query(archive_rows(stream).writeStream.format("parquet").option("path", archive)
                  .outputMode("append"), trigger, checkpoint)
