"""Flatten vehicle snapshots into one typed report per feed entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.columns import epoch_to_timestamp, integer_text, speed_kmh
from transitlens.schemas import REPORT_COLUMNS, REPORT_FIELDS, REPORTS, SNAPSHOT


def field(df: DataFrame, path: str, kind: str = "string") -> Column:
    """A nested field, or a typed null where the feed never sends it.

    Only the leaf itself is referred to, so a columnar scan reads nothing else."""
    found = df.schema
    for name in path.split("."):
        if not isinstance(found, T.StructType) or name not in found.fieldNames():
            return F.lit(None).cast(kind)
        found = found[name].dataType
    return F.col(path)


def explode_entities(snapshots: DataFrame, keep: Sequence[str] = (),
                     with_position: bool = False) -> DataFrame:
    """One row per entity element, carrying the header timestamp text.

    A null or empty entity list gives no rows.  ``with_position`` adds
    ``entity_pos``, the element's 0-based place in feed order.
    """
    entities = field(snapshots, "entity", SNAPSHOT["entity"].dataType.simpleString())
    gen = F.posexplode(entities).alias("entity_pos", "entity") if with_position \
        else F.explode(entities).alias("entity")
    stamp = field(snapshots, "header.timestamp").cast("string")
    return snapshots.select(*keep, stamp.alias("feed_timestamp_text"), gen)


def flatten_reports(snapshots: DataFrame, keep: Sequence[str] = (),
                    with_position: bool = False,
                    columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Snapshot rows to the 16 report columns, plus the ``keep`` columns first.

    Text fields are copied verbatim; epoch text becomes a 64-bit integer (null
    when not an integer) and a UTC timestamp; speed becomes km/h rounded half
    away from zero to 2 decimals.  Nothing is filtered.  ``columns`` names the
    report columns wanted, if not all.
    """
    e = explode_entities(snapshots, keep, with_position)

    def value(name: str) -> Column:
        path = REPORT_FIELDS[name]
        source = F.col("feed_timestamp_text") if path.startswith("header.") else field(e, path)
        if name == "speed_kmh":
            return speed_kmh(source.try_cast("double"))
        if name.endswith("_datetime"):
            return epoch_to_timestamp(integer_text(source))
        kind = REPORTS[name].dataType.simpleString()
        return source.cast(kind) if kind == "string" else source.try_cast(kind)

    extra = [*keep, *(["entity_pos"] if with_position else [])]
    return e.select(*extra, *(value(c).alias(c) for c in columns))


def report_columns(df: DataFrame) -> DataFrame:
    """Project exactly the 16 report columns, in order."""
    return df.select(*REPORT_COLUMNS)


def _half_up_sql(expr: str, digits: int) -> str:
    """DuckDB text of rounding half away from zero on the shortest decimal text."""
    return (f"CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {digits}) "
            f"AS DOUBLE)")


def _flatten_sql(source_columns: bool) -> str:
    extra = "file_name, landed_at, pos, " if source_columns else ""
    return f"""
SELECT {extra}TRY_CAST(hts AS BIGINT) AS feed_timestamp,
       e.id AS entity_id,
       e.vehicle.trip.tripId AS trip_id,
       e.vehicle.trip.routeId AS route_id,
       e.vehicle.trip.startTime AS start_time_raw,
       e.vehicle.trip.startDate AS start_date,
       e.vehicle.position.latitude AS latitude,
       e.vehicle.position.longitude AS longitude,
       e.vehicle.position.bearing AS bearing,
       e.vehicle.vehicle.id AS vehicle_id,
       e.vehicle.vehicle.label AS vehicle_label,
       e.vehicle.currentStatus AS current_status,
       TRY_CAST(e.vehicle.timestamp AS BIGINT) AS vehicle_timestamp,
       make_timestamp(TRY_CAST(e.vehicle.timestamp AS BIGINT) * 1000000) AS vehicle_datetime,
       make_timestamp(TRY_CAST(hts AS BIGINT) * 1000000) AS feed_datetime,
       {_half_up_sql("e.vehicle.position.speed * 3.6", 2)} AS speed_kmh
FROM (SELECT file_name, landed_at, header.timestamp AS hts, unnest(entity) AS e,
             generate_subscripts(entity, 1) AS pos
      FROM vehicle_snapshots)
"""


# flatten_reports over the vehicle_snapshots table stated as DuckDB SQL.
FLATTEN_REPORTS_SQL = _flatten_sql(False)

# The same rows with their snapshot file, landing time and place in feed order.
FLATTEN_REPORTS_WITH_SOURCE_SQL = _flatten_sql(True)
