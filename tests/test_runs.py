"""Runs found per day and stitched across midnight equal a plain sequential
scan over each key."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.operators.runs import islands

DAY = 100


def sequential(rows, gap):
    out = []
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((t, v))
    for k, pts in by_key.items():
        start = prev = None
        n = 0
        for t, v in pts:
            if prev is not None and prev[1] == v and t - prev[0] <= gap:
                n += 1
            else:
                if start is not None:
                    out.append((k, start[0], prev[0], n))
                start, n = (t, v), 1
            prev = (t, v)
        out.append((k, start[0], prev[0], n))
    return sorted(out)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 5 * DAY), st.sampled_from([0, 1])),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.sampled_from([5, 30, 1000]))
def test_islands_match_sequential_scan(spark, rows, gap):
    df = spark.createDataFrame(rows, "k string, t long, v int")

    def continues(prev, cur):
        return (prev("v") == cur("v")) & ((cur("t") - prev("t")) <= gap)

    got = islands(df, ["k"], ["t"], F.floor(F.col("t") / DAY), continues).select(
        "k", "first.t", "last.t", "n").collect()
    assert sorted(tuple(r) for r in got) == sequential(rows, gap)
