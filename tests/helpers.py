"""Builders for small invented snapshot inputs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators.reports import flatten_reports


def vehicle_entity(eid, vid=None, lat=None, lon=None, bearing=None, speed=None, ts=None,
                   label=None, trip=None, route=None, start_time=None, start_date=None,
                   status=None) -> dict:
    """A feed entity in the landed-document model; None fields are omitted."""
    def clean(d):
        return {k: v for k, v in d.items() if v is not None}
    v = clean({
        "trip": clean({"tripId": trip, "routeId": route, "startTime": start_time,
                       "startDate": start_date}) or None,
        "position": clean({"latitude": lat, "longitude": lon, "bearing": bearing,
                           "speed": speed}) or None,
        "vehicle": clean({"id": vid, "label": label}) or None,
        "currentStatus": status,
        "timestamp": None if ts is None else str(ts),
    })
    return clean({"id": eid, "vehicle": v or None})


def document(feed_ts, entities) -> str:
    header = {} if feed_ts is None else {"timestamp": str(feed_ts)}
    return json.dumps({"header": header, "entity": entities}, indent=4)


def documents_frame(spark: SparkSession, docs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(docs, "file_name string, body string")


def counted(df: DataFrame) -> tuple[DataFrame, object]:
    """``df``, and an accumulator of the rows computed each time it is evaluated."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), rows
