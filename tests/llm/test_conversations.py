"""Conversation repair against a search over all edits.  All messages are made up."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from transitlens.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(initials, faults):
    """Cost and edits by a search in order of cost, then letters."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, letters, i, out = heappop(heap)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", out):
            return cost, letters
        if (i, out) in seen or not re.fullmatch("s?(ua)*u?", out):
            continue
        seen.add((i, out))
        for x in "ua":
            heappush(heap, (cost + 5, letters + "I", i, out + x))
        if i < len(initials):
            heappush(heap, (cost + 2, letters + "D", i + 1, out))
            if faults[i] < C.BLANK:
                extra = 5 * faults[i]
                heappush(heap, (cost + extra, letters + "K", i + 1, out + initials[i]))
                for x in "ua":
                    heappush(heap, (cost + extra + 1, letters + "R", i + 1, out + x))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(600):
        n = rng.randrange(8)
        initials = "".join(rng.choice("suuaax ") for _ in range(n))
        faults = bytes(rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(n))
        assert C.cheapest_edits(initials, faults) == cheapest(initials, faults), (initials, faults)


def test_long_conversations_keep_their_cost_when_cut_into_blocks():
    cost, letters = C.cheapest_edits("ua" * 5_000 + "u", bytes(10_001))
    assert (cost, letters) == (2, "K" * 10_000 + "D")


def by_id(df):
    return {r.conv_id: r for r in df.collect()}


def test_report_and_messages_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi. "),
        (2, None, "user", "What"), (2, 3, "user", "Well?"), (2, 3, "user", "Well?"), (2, 7, "assistant", "\t\n"),
        (3, 1, None, None), (None, 1, "user", "No id."), (4, 2**63 - 1, "assistant", "Late."), (4, -(2**63), "", "Early."),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as audit", "1 as fault", "2 as cost")
    report = by_id(C.repair_report(df))
    assert set(report) == {1, 2, 3, 4, None}
    assert (report[1].cost, report[1].audit) == (0, "KKK")
    assert report[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi. ").hexdigest()
    # the cut-off first message goes, one question stays and gets an empty answer, or all go
    assert (report[2].gaps, report[2].blank, report[2].duplicate, report[2].truncated, report[2].illegal) == (3, 1, 1, 1, 2)
    assert (report[2].cost, report[2].audit) == (8, "DDDD")
    assert (report[3].blank, report[3].cost, report[3].audit, report[3].gaps) == (1, 2, "D", 0)
    assert report[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[4].gaps == 2**63 - 1
    texts = [(r.place, r.edit, r.role, r.text) for r in C.repaired_messages(df).where("conv_id = 4").orderBy("place").collect()]
    assert texts == [(0, "R", "user", "Early."), (1, "K", "assistant", "Late.")]


def test_no_messages_give_no_rows(spark):
    assert C.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repaired_messages_match_the_plan(spark, partitions):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No!", "Why", "", f"Turn {t}."])) for c in range(40) for t in range(rng.randrange(1, 30))]
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, SCHEMA)
        report = by_id(C.repair_report(df))
        messages = C.repaired_messages(df).orderBy("conv_id", "place").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    for c in range(40):
        mine = [m for m in messages if m.conv_id == c]
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in mine))
        assert hashlib.sha256("\n".join(f"{m.role}:{m.text}" for m in mine).encode()).hexdigest() == report[c].repaired_sha256
        assert "".join(m.edit for m in mine) == report[c].audit.replace("D", "")
