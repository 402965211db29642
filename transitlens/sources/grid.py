"""Grid-demand documents kept uninterpreted in an archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import file_stamp_time, is_complete_json

ARCHIVE_COLUMNS = ["file_name", "captured_at", "landed_at", "is_json", "payload"]


def archive_rows(files: DataFrame) -> DataFrame:
    """One archive row per document: capture time from the file-name stamp,
    whether the body is one complete JSON value, and the body when it is."""
    ok = is_complete_json(F.col("body"))
    return files.select(
        "file_name", file_stamp_time("file_name").alias("captured_at"), "landed_at",
        ok.alias("is_json"), F.when(ok, F.col("body")).alias("payload"))


# The archive rows over grid_demand_files stated as DuckDB SQL.
ARCHIVE_GRID_DEMAND_SQL = """
SELECT file_name,
       try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S')
         AS captured_at,
       landed_at, coalesce(json_valid(body), false) AS is_json,
       CASE WHEN json_valid(body) THEN body END AS payload
FROM grid_demand_files
"""
