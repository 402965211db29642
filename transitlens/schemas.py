"""Declared schemas for the feed documents and the tables built from them."""

from pyspark.sql import types as T

# Entity leaves as they are read.  Position values are declared as text so
# that documents quoting their numbers keep the numeric value: the text of a
# JSON number or a quoted number both cast exactly to the same double.
TRIP = T.StructType([
    T.StructField("tripId", T.StringType()),
    T.StructField("routeId", T.StringType()),
    T.StructField("startTime", T.StringType()),
    T.StructField("startDate", T.StringType()),
])

POSITION_TEXT = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("bearing", T.StringType()),
    T.StructField("speed", T.StringType()),
])

POSITION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])

DESCRIPTOR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
])


def _entity(position: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("vehicle", T.StructType([
            T.StructField("trip", TRIP),
            T.StructField("position", position),
            T.StructField("vehicle", DESCRIPTOR),
            T.StructField("currentStatus", T.StringType()),
            T.StructField("timestamp", T.StringType()),
        ])),
    ])


HEADER = T.StructType([T.StructField("timestamp", T.StringType())])

# Snapshot content as stored in a columnar snapshot table (typed positions).
SNAPSHOT = T.StructType([
    T.StructField("header", HEADER),
    T.StructField("entity", T.ArrayType(_entity(POSITION))),
])

# Snapshot content as parsed from JSON documents (positions as text).
SNAPSHOT_DOCUMENT = T.StructType([
    T.StructField("header", HEADER),
    T.StructField("entity", T.ArrayType(_entity(POSITION_TEXT))),
])

# Read schema for a landed snapshot table: only the leaves the operators use,
# so the Parquet reader skips every other nested column.
SNAPSHOT_TABLE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    *SNAPSHOT.fields,
])

REPORT_COLUMNS = [
    "feed_timestamp", "entity_id", "trip_id", "route_id", "start_time_raw",
    "start_date", "latitude", "longitude", "bearing", "vehicle_id",
    "vehicle_label", "current_status", "vehicle_timestamp",
    "vehicle_datetime", "feed_datetime", "speed_kmh",
]

# The snapshot field that each report column is read from.
REPORT_FIELDS = {
    "feed_timestamp": "header.timestamp",
    "entity_id": "entity.id",
    "trip_id": "entity.vehicle.trip.tripId",
    "route_id": "entity.vehicle.trip.routeId",
    "start_time_raw": "entity.vehicle.trip.startTime",
    "start_date": "entity.vehicle.trip.startDate",
    "latitude": "entity.vehicle.position.latitude",
    "longitude": "entity.vehicle.position.longitude",
    "bearing": "entity.vehicle.position.bearing",
    "vehicle_id": "entity.vehicle.vehicle.id",
    "vehicle_label": "entity.vehicle.vehicle.label",
    "current_status": "entity.vehicle.currentStatus",
    "vehicle_timestamp": "entity.vehicle.timestamp",
    "vehicle_datetime": "entity.vehicle.timestamp",
    "feed_datetime": "header.timestamp",
    "speed_kmh": "entity.vehicle.position.speed",
}


def only(schema: T.StructType, paths: set[str]) -> T.StructType:
    """The parts of a schema that the dotted paths lead to."""
    kept = []
    for f in schema:
        below = {p.partition(".")[2] for p in paths if p.partition(".")[0] == f.name}
        kind = f.dataType
        if below and "" not in below:
            kind = T.ArrayType(only(kind.elementType, below)) if isinstance(kind, T.ArrayType) else only(kind, below)
        if below:
            kept.append(T.StructField(f.name, kind))
    return T.StructType(kept)


SCORED_COLUMNS = REPORT_COLUMNS + [
    "trust_score", "hour_of_day", "cluster_lat", "cluster_lon", "density",
    "normalized_density", "ev_viability_prob",
]

REPORTS = T.StructType([
    T.StructField("feed_timestamp", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("start_time_raw", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_label", T.StringType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("vehicle_timestamp", T.LongType()),
    T.StructField("vehicle_datetime", T.TimestampType()),
    T.StructField("feed_datetime", T.TimestampType()),
    T.StructField("speed_kmh", T.DoubleType()),
])

SCORED = T.StructType(REPORTS.fields + [
    T.StructField("trust_score", T.DoubleType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("cluster_lat", T.DoubleType()),
    T.StructField("cluster_lon", T.DoubleType()),
    T.StructField("density", T.LongType()),
    T.StructField("normalized_density", T.DoubleType()),
    T.StructField("ev_viability_prob", T.DoubleType()),
])
