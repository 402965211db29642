"""Document reading, validation and wire-payload decoding."""

import json
import re

import pytest
from pyspark.sql import functions as F
from transitlens.operators.reports import flatten_reports


def _frames(data_root):
    import os
    for name in ("sf0.01", "odd"):
        d = os.path.join(data_root, name)
        if os.path.isdir(d):
            yield d


def _is_int_text(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -2**63 <= v < 2**63
    return isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v) is not None \
        and -2**63 <= int(v) < 2**63


def _keys_with_underscore(x) -> bool:
    if isinstance(x, dict):
        return any("_" in k or _keys_with_underscore(v) for k, v in x.items())
    if isinstance(x, list):
        return any(_keys_with_underscore(v) for v in x)
    return False


def expected_reason(body: str) -> str:
    text = body[1:] if body.startswith("﻿") else body
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(v, dict) or ("header" not in v and "entity" not in v):
        return "not_snapshot"
    h = v.get("header")
    if not isinstance(h, dict) or not _is_int_text(h.get("timestamp")):
        return "no_header_timestamp"
    if not isinstance(v.get("entity"), list):
        return "no_entity"
    if _keys_with_underscore(v["entity"]):
        return "snake_case_keys"
    for e in v["entity"]:
        pos = (e.get("vehicle") or {}).get("position") if isinstance(e, dict) else None
        if isinstance(pos, dict) and any(isinstance(x, str) for x in pos.values()):
            return "quoted_numbers"
    return "ok"


@pytest.mark.parametrize("body,ok", [("{\"a\": 1}", True), ("", False), ("{\"a\": ", False),
                                     ("[1, 2]", True), ("<html></html>", False)])
def test_archive_marks_complete_json(spark, body, ok):
    from transitlens.sources.grid import archive_rows
    df = spark.createDataFrame([("raw-grid/op01/grid_demand_20250303_101500.json", body)],
                               "file_name string, body string").withColumn(
        "landed_at", F.current_timestamp())
    r = archive_rows(df).first()
    assert r["is_json"] is ok and (r["payload"] == body if ok else r["payload"] is None)
    assert str(r["captured_at"]) == "2025-03-03 10:15:00"
