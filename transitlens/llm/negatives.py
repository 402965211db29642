"""Find hard negatives: vectors of another label that score close to, but not
above, an anchor's best matches of its own label.

Anchors are clustered by direction.  Per cluster and block of candidates, the
candidates are sorted once by the highest score that any member could reach:
their length times the cosine of the least angle the cluster's width allows.
Every member walks that shared list and stops where the bound falls below what it
has found, so each answer is exact.  Blocks of anchors meet blocks of candidates
in tasks of bounded size; only each block's best few rows travel on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and anchors that one task compares, give or take a few.
CANDIDATES, ANCHORS = 150_000, 100_000
#: Blocks that candidates are dealt into at least.
BLOCKS = 16
#: Anchors a cluster should have, clusters at most, and anchors that fit them.
MEMBERS, CLUSTERS, FITTED = 64, 2_048, 20_000
#: Candidates a member looks at between two tests of its bound, at first.
STEP = 512
#: Rounding allowed for in a bound, as a share of the lengths multiplied.
ROUNDING = 1e-6
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Rules:
    """``positives`` and ``negatives`` wanted, and the least share of the
    positive's score, in per cent, that a negative needs.  Components are scaled and
    rounded down before scores are taken."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: float = 256.0


def _matrix(vectors: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    """Scaled whole numbers; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(rows, axis=1)
    return rows / np.maximum(length, 1e-300)[:, None], length


def _scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products: floating point holds them below 2**53."""
    if np.abs(anchors).max(initial=0) * np.abs(candidates).max(initial=0) * anchors.shape[1] < 2**53:
        return (anchors @ candidates.T).astype(np.int64)
    return anchors.astype(np.int64) @ candidates.astype(np.int64).T


def walk(anchors: np.ndarray, candidates: np.ndarray, ids: np.ndarray, allowed, asked: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """The best ``wanted`` candidates with a score from ``floor`` to ``ceiling``,
    per request, for a cluster of anchors.

    Request r is about anchor ``asked[r]``; ``allowed(anchors, candidates)`` says
    which pairs count.  Returns requests, candidates and scores, best first; of
    equal scores the smaller id comes first."""
    directions, lengths = _unit(anchors)
    centre = _unit(directions.sum(axis=0, keepdims=True))[0][0]
    width = np.arccos(np.clip(directions @ centre, -1, 1)).max()
    towards, size = _unit(candidates)
    apart = np.arccos(np.clip(towards @ centre, -1, 1))
    bound = size * (np.cos(np.maximum(apart - width, 0)) + ROUNDING)
    order = np.argsort(-bound, kind="stable")
    bound = bound[order]
    found = [np.zeros(0, np.int64)] * 3
    least, open_, at, step = floor.copy(), np.flatnonzero(floor <= ceiling), 0, STEP
    while len(open_) and at < len(order):
        rows = order[at : at + step]
        members, place = np.unique(asked[open_], return_inverse=True)
        scores = np.where(allowed(members, rows), _scores(anchors[members], candidates[rows]), LOWEST)[place]
        hit, column = np.nonzero((scores >= least[open_, None]) & (scores <= ceiling[open_, None]) & (scores > LOWEST))
        found = [np.r_[old, new] for old, new in zip(found, (open_[hit], rows[column], scores[hit, column]))]
        best = np.lexsort((ids[found[1]], -found[2], found[0]))
        found = [x[best] for x in found]
        start = np.searchsorted(found[0], found[0])
        place = np.arange(len(start)) - start
        full = place == wanted - 1
        least[found[0][full]] = found[2][full]
        found = [x[place < wanted] for x in found]
        at, step = at + step, step * 2
        if at < len(order):
            open_ = open_[lengths[asked[open_]] * bound[at] >= least[open_]]
    return tuple(found)


def _directions(anchors: DataFrame, count: int, scale: float) -> np.ndarray:
    """Directions that anchors are grouped around, from a bounded sample of them."""
    share = min(1.0, FITTED / max(1, count))
    sample = anchors.where(F.xxhash64("id", F.lit(11)) / 2.0**64 + 0.5 <= share).select("id", "vector").toArrow()
    rows = _unit(_matrix(sample["vector"], scale)[np.argsort(sample["id"].to_numpy(), kind="stable")])[0]
    centres = rows[: max(1, min(CLUSTERS, ceil(count / MEMBERS)))]
    for _ in range(5):
        nearest = (rows @ centres.T).argmax(axis=1) if len(rows) else np.zeros(0, np.int64)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums)[0], centres)
    return centres


def _assign(centres: np.ndarray, scale: float):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], scale)
            shared = min(rows.shape[1], centres.shape[1])
            cluster = (rows[:, :shared] @ centres[:, :shared].T).argmax(axis=1) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster.astype(np.int32))], [*batch.schema.names, "cluster"])

    return assign


def _clustered(anchors: DataFrame, count: int, scale: float) -> tuple[DataFrame, int]:
    """Anchors with their cluster and the tile they are compared in, and the number
    of tiles.  Clusters stay whole unless one alone is too large for a tile."""
    assign = _assign(_directions(anchors, count, scale), scale)
    clustered = anchors.mapInArrow(assign, f"{_columns(anchors)}, cluster int")
    places, tile, free = [], 0, ANCHORS
    for cluster, members in clustered.groupBy("cluster").count().orderBy("cluster").collect() if count > ANCHORS else []:  # CLUSTERS rows at most
        parts = ceil(members / ANCHORS)
        if members > free:
            tile, free = tile + 1, ANCHORS
        places.append((cluster, tile, parts))
        tile, free = tile + parts - 1, free - members if parts == 1 else 0
    if not places:
        return clustered.withColumn("tile", F.lit(0)), 1
    known = anchors.sparkSession.createDataFrame(places, "cluster int, first int, parts int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return clustered.join(F.broadcast(known), "cluster").withColumn("tile", F.col("first") + part).drop("first", "parts"), tile + 1


def _once(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Rows to keep so that each id occurs once, with the smallest label and vector."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    return order[np.r_[True, np.diff(ids[order]) != 0]]


def _search(requests: DataFrame, candidates: DataFrame, blocks: int, tiles: int, same_label: bool, wanted: int, scale: float) -> DataFrame:
    """The best candidates of every request: anchor, match, ceiling, id, score, rank.

    ``requests`` hold an anchor with lists of equal length: the matches that
    candidates are sought for, and the floors and ceilings of their scores.  Each
    tile of anchors meets each block of candidates once."""

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            anchors, others = _matrix(left["vector"], scale), _matrix(right["vector"], scale)
            dims = max(anchors.shape[1], others.shape[1])
            anchors, others = (np.pad(x, ((0, 0), (0, dims - x.shape[1]))) for x in (anchors, others))
            anchor_id, anchor_label, cluster = (left[c].to_numpy() for c in ("anchor", "label", "cluster"))
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            once = _once(ids, labels, others)
            ids, labels, others = ids[once], labels[once], others[once]
            lists = [left[c].to_pylist() for c in ("matches", "floors", "ceilings")]
            for c in np.unique(cluster):
                member = np.flatnonzero(cluster == c)
                asked = np.repeat(np.arange(len(member)), [len(lists[0][m]) for m in member])
                matches, floor, ceiling = (np.array([x for m in member for x in side[m]], np.int64) for side in lists)

                def allowed(m: np.ndarray, rows: np.ndarray) -> np.ndarray:
                    alike = anchor_label[member[m], None] == labels[None, rows]
                    return alike & (anchor_id[member[m], None] != ids[None, rows]) if same_label else ~alike

                request, row, score = walk(anchors[member], others, ids, allowed, asked, floor, ceiling, wanted)
                out.append((anchor_id[member[asked[request]]], matches[request], ceiling[request], ids[row], score))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor", "match", "ceiling", "id", "score"])

    left = requests.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = candidates.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    keys = [F.col("tile").cast("int"), F.col("block").cast("int")]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "anchor long, match long, ceiling long, id long, score long")
    best = Window.partitionBy("anchor", "match").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, rules: Rules = Rules()) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best
    vectors of other labels that score at least ``least_percent`` of that match and
    no more than it: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on it.
    Scores are inner products of scaled, rounded-down components; equal ones go by
    id.  Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with one id, the one with the smallest label, then
    vector, counts.  Anchors without a match or a fitting negative give no rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * rules.scale))
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", scaled.alias("scaled"), "vector")).alias("row")).select("id", "row.label", "row.vector")
    total, count = rows.agg(F.count("*"), F.count(F.when(F.col("is_anchor"), 1))).first()
    blocks = max(BLOCKS, ceil(total / CANDIDATES))
    candidates = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    clustered, tiles = _clustered(anchors, count, rules.scale)
    clustered = clustered.withColumnRenamed("id", "anchor")

    anything = clustered.withColumns({"matches": F.array("anchor"), "floors": F.array(F.lit(LOWEST + 1)), "ceilings": F.array(F.lit(HIGHEST))})
    matches = _search(anything, candidates, blocks, tiles, True, rules.positives, rules.scale)
    positives = matches.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("found"))  # a handful each
    asked = clustered.join(positives, "anchor").withColumns({
        "matches": F.col("found.id"), "ceilings": F.col("found.score"),
        "floors": F.transform(F.col("found.score"), lambda score: _least(score, rules.least_percent))}).drop("found")
    negatives = _search(asked, candidates, blocks, tiles, False, rules.negatives, rules.scale)
    return negatives.select(F.col("anchor").alias("anchor_id"), F.col("match").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                            F.col("id").alias("negative_id"), F.col("ceiling").alias("positive_score"), F.col("score").alias("negative_score"))


def _least(score: Column, percent: int) -> Column:
    """The least whole number that is at least ``percent`` per cent of a score."""
    exact = score.cast("decimal(24,0)") * F.lit(percent)
    return F.ceil(exact / F.lit(100)).cast("long")


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
