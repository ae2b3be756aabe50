"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives do."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.llm.frames import store

#: Rows and anchors that one task scores against each other.
ROWS, ANCHORS = 50_000, 20_000
#: Anchors scored at a time within a task.
AT_ONCE = 64

PAIRS = "anchor_id bigint, score bigint, positive boolean, other_id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; those outside 64 bits become the nearest number within."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    bounds = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), bounds.min, bounds.max).astype(np.int64)


def _first(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, highest first; among equal ones the first places."""
    at = np.arange(len(scores))
    if len(scores) > 4 * n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.argsort(-scores[at], kind="stable")[:n]]


def _window(score: int, low: Decimal, high: Decimal) -> tuple[int, int]:
    """The lowest and the highest score that a negative of a positive with ``score`` may have."""
    return int((low * score).to_integral_value(ROUND_CEILING)), int((high * score).to_integral_value(ROUND_FLOOR))


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor with the ids and labels of the rows, by id, and the rows' scores."""
    if not (anchors.num_rows and rows.num_rows):
        return
    _, once = np.unique(rows.column("hash").to_numpy(), return_index=True)
    rows = rows.take(once).sort_by("id")
    ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))
    for i in range(0, anchors.num_rows, AT_ONCE):
        part = anchors.slice(i, AT_ONCE)
        scores = _products(_matrix(part.column("vector")), vectors)
        for anchor, own in zip(part.drop_columns(["vector"]).to_pylist(), scores):
            other = ids != anchor["id"]
            yield anchor, ids[other], labels[other], own[other]


def _pairs(found: list[tuple]) -> pa.Table:
    names = [c.split()[0] for c in PAIRS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
    return pa.Table.from_pylist([dict(zip(names, f)) for f in found], pa.schema(list(zip(names, kinds))))


def _mine(batches: Iterator[pa.RecordBatch], low: Decimal, high: Decimal, n: int) -> Iterator[pa.RecordBatch]:
    """Read sorted pairs as a stream; every positive opens a window for the negatives after it.

    Only the open windows of the present anchor are held.
    """
    anchor, windows = None, []
    fields = [c.split() for c in MINED.split(", ")]
    schema = pa.schema([(name, pa.int32() if kind == "int" else pa.int64()) for name, kind in fields])
    for batch in batches:
        out = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != anchor:
                anchor, windows = row[0], []
            _, score, positive, other = row
            if positive:
                windows.append([other, score, *_window(score, low, high), 0])
                continue
            for window in windows:
                if window[2] <= score <= window[3] and window[4] < n:
                    window[4] += 1
                    out.append((anchor, window[0], window[4], other, window[1], score))
            windows = [w for w in windows if w[4] < n and w[2] <= score]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 6, schema)], schema=schema)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low: str = "0.3",
    high: str = "0.9",
) -> DataFrame:
    """For each anchor's nearest rows of its label, the nearest other rows in a window of scores.

    Components are multiplied by ``scale`` and rounded down, so scores (inner products) are
    exact whole numbers. An anchor's positives are its ``positives`` best-scored rows of the
    same label. Each positive gets its first ``negatives`` rows of other labels with scores
    from ``low`` to ``high`` times the positive's. Equal scores go by the smaller id.

    Anchors are scored against all rows, block by block. Every block first sends its best
    positives and then, as the windows are known, its best negatives in each. These pairs
    are shuffled by anchor and sorted by falling score and id, and one pass over them hands
    out the ranks, whatever the number of pairs.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows take no part if their id, label or vector is null, the vector is empty, or any
    component is null, infinite or not a number. Vectors of different lengths aren't
    compared. Whole repeats of a row count once; rows that share an id but differ count each.
    Rows with an anchor's id are never its partners; if several could be the anchor, one of
    them is. Other columns are ignored.
    """
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(value) > 0) & finite)
    clean = usable.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    ).withColumn("hash", F.xxhash64("id", "label", "vector"))
    chosen = clean.filter("is_anchor").groupBy("id").agg(F.min_by(F.struct("label", "vector"), "hash").alias("a"))
    anchors = store(chosen.select("id", "a.*"), "anchors")

    n_rows = clean.count()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_parts = max(min(tasks, n_rows // 1000 + 1), -(-n_rows // ROWS))
    anchor_parts = -(-max(1, anchors.count()) // ANCHORS)
    size = F.size("vector").alias("size")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def part_of(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    # Every part of the anchors meets every part of the rows in one group.
    keys = ["size", "row_part", "anchor_part"]
    grid = clean.select(size, part_of(row_parts).alias("row_part"), every(anchor_parts).alias("anchor_part"), "id", "label", "vector", "hash")

    def against_all(asked: DataFrame, score) -> DataFrame:
        sent = asked.select(size, every(row_parts).alias("row_part"), part_of(anchor_parts).alias("anchor_part"), *asked.columns)
        return sent.groupBy(keys).cogroup(grid.groupBy(keys)).applyInArrow(score, PAIRS)

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        for anchor, ids, labels, scores in _scored(asked, held):
            same = np.flatnonzero(labels == anchor["label"])
            at = same[_first(scores[same], positives)]
            found += [(anchor["id"], s, True, i) for s, i in zip(scores[at].tolist(), ids[at].tolist())]
        return _pairs(found)

    bounds = Decimal(low), Decimal(high)

    def within(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        for anchor, ids, labels, scores in _scored(asked, held):
            other, wanted = labels != anchor["label"], np.zeros(len(ids), bool)
            for score in anchor["scores"]:
                least, most = _window(score, *bounds)
                near = np.flatnonzero(other & (scores >= least) & (scores <= most))
                wanted[near[_first(scores[near], negatives)]] = True
            found += [(anchor["id"], s, False, i) for s, i in zip(scores[wanted].tolist(), ids[wanted].tolist())]
        return _pairs(found)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    ranked = against_all(anchors, nearest).withColumn("n", F.row_number().over(best))
    near = store(ranked.filter(F.col("n") <= positives).drop("n"), "hard_negatives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("scores"))
    pairs = near.union(against_all(anchors.join(scores, "id"), within))
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "other_id")
    return ordered.mapInArrow(lambda batches: _mine(batches, *bounds, negatives), MINED)

