"""Inputs at the edge of what the readers accept."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from transitlens.functions.columns import epoch_to_timestamp, hour_of_day, is_complete_json
from transitlens.sources.grid import archive_rows
from transitlens.tables import feed_messages


@pytest.mark.parametrize("body, complete", [
    ('{"a": 1}', True), ("[1, 2]", True), ("3", True), ('"text"', True), ("null", True), ('{"a": 1} xyz', False), ('{"a": 1} {"b": 2}', False),
    ('{"a": 1', False), ("", False), ("1, 2", False), ('{"a": 1, "a": 2}', True), (None, False),
    ("1], [2", False), ('1, "w": 2', False), ('1}, {"v": 2', False), ('{"a" 1}', False), (" \n[{}] ", True), ("{'a': 1}", False),
    ('{"it\'s": "\\"\'"}', True)])
def test_complete_json(spark, body, complete):
    assert spark.createDataFrame([(body,)], "body string").select(is_complete_json(F.col("body"))).first()[0] is complete


def test_hours_do_not_follow_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        stamps = spark.createDataFrame([(1761352200,), (1761355800,)], "s long").select(F.timestamp_seconds("s").alias("t"))  # clocks go back between them
        first = datetime(2025, 10, 25, 0, 30).hour
        assert [r[0] for r in stamps.select(hour_of_day("t")).collect()] == [first, first + 1]
        autumn = spark.createDataFrame([(1761438600,), (1761442200,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert [r[0] for r in autumn.select(hour_of_day("t")).collect()] == [0, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_in_milliseconds_stay(spark):
    row = spark.range(1).select(epoch_to_timestamp(F.lit(1741510783000)).isNotNull(), epoch_to_timestamp(F.lit(2**62)).isNull()).first()
    assert all(row)
