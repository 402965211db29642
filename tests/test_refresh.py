"""Refreshes of the result tables: any spread of payloads over refreshes gives the
tables of one run, and a failed refresh changes none of them."""

import pytest

from transitlens import tables
from transitlens.operators import scoring as S
from transitlens.plans.transform import RESULT_TABLES
from transitlens.streaming import refresh as R


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def _results(spark, store):
    return {name: _bag(R.read_result(spark, store, name)) for name in RESULT_TABLES}


def _land(spark, landing, rows):
    spark.createDataFrame(rows, tables.FEED_MESSAGES).coalesce(1).write.mode("append").parquet(landing)


def test_refresh_without_any_payload_leaves_empty_tables(spark, scratch):
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    _land(spark, landing, [])
    R.refresh_results(spark, landing, store)
    assert _results(spark, store) == {name: [] for name in RESULT_TABLES}
