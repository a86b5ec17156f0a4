"""Mine hard negatives: for an anchor and a positive, the other labels' rows that score just below.

Rows are dealt by length into buckets, longest first. An anchor only needs rows whose inner
product with it reaches a threshold, the worst of the best rows found so far. A bucket
whose longest row can't reach it is skipped. In the others, the threshold limits the angle
between row and anchor, and so each coordinate of the row to a range around the anchor's.
The bucket keeps its coordinates sorted; the ranges of the anchor's largest coordinates are
looked up there and intersected, and the rows left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeshred.sinks.locations import written

#: Anchors that are sent to every task at once; more are mined in several rounds.
ANCHORS_AT_ONCE = 50_000
#: Anchors that are scored together, to bound the matrix of scores.
_BLOCK = 256
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3
#: Where the best range holds more of a bucket than this, scoring all of it is cheaper.
_SELECTIVE = 0.25


@dataclass
class Anchors:
    """Anchors side by side, and for each of them one or more score windows to fill.

    `low` and `high` bound the scores that a window takes; `scores` and `ids` are its best rows.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int

    def part(self, rows: slice) -> Anchors:
        return replace(self, **{name: getattr(self, name)[rows] for name in ("ids", "labels", "vectors", "low", "high")})


def quantised(rows: DataFrame, scale: float) -> DataFrame:
    """(vec_id, label, length, vector): components as floor(scale * x), packed as doubles.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [None if v is None else np.array(v, np.float64) for v in batch.column(2).to_pylist()]
            good = [i for i, v in enumerate(vectors) if v is not None and np.isfinite(v).all()]
            whole = [np.floor(scale * vectors[i]) for i in good]
            ids, labels = (batch.column(i).take(pa.array(good, pa.int64())) for i in (0, 1))
            lengths = pa.array([float(np.linalg.norm(v)) for v in whole], pa.float64())
            packed = pa.array([v.astype("<f8").tobytes() for v in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, labels, lengths, packed], names=["vec_id", "label", "length", "vector"])

    usable = rows.where("vec_id is not null and label is not null and embedding is not null")
    chosen = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return chosen.mapInArrow(packed, "vec_id long, label long, length double, vector binary")


def _matrix(vectors: list[bytes], width: int | None = None) -> np.ndarray:
    """Packed vectors as rows. Components that a vector lacks count as zero, others are cut off."""
    widest = max((len(v) for v in vectors), default=0)
    joined = np.frombuffer(b"".join(v.ljust(widest, b"\0") for v in vectors), "<f8").reshape(len(vectors), -1)
    if width is None or joined.shape[1] == width:
        return joined
    return np.pad(joined[:, :width], ((0, 0), (0, max(0, width - joined.shape[1]))))


class Bucket:
    """Rows of similar length with their coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the rows by coordinate `i` of their directions, and its values."""
        if i not in self.sorted:
            order = np.argsort(self.unit[:, i], kind="stable")
            self.sorted[i] = order, self.unit[order, i]
        return self.sorted[i]

    def candidates(self, anchors: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(anchors, rows) that together hold every pair whose score reaches its threshold."""
        lengths = np.sqrt((anchors * anchors).sum(axis=1))
        reach = lengths * self.longest
        able = np.flatnonzero(reach * (1 + 1e-9) >= thresholds)
        everything = np.arange(len(self.ids))
        angled = able[(thresholds[able] > 0) & (reach[able] > 0)]
        if not len(angled) or not len(everything):
            if len(able) and len(everything):
                yield able, everything
            return
        unit = anchors[angled] / lengths[angled, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        # Directions lie within this angle of the anchor's, so their coordinates within a range of its own.
        angle = np.arccos(np.clip(thresholds[angled] / reach[angled], -1, 1))[:, None] + 1e-7
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        least, most = np.cos(np.minimum(np.pi, own + angle)), np.cos(np.maximum(0, own - angle))
        first, last = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        for i in np.unique(focus):
            at, values = focus == i, self.coordinate(i)[1]
            first[at], last[at] = np.searchsorted(values, least[at], "left"), np.searchsorted(values, most[at], "right")
        narrow = (last - first).min(axis=1) < _SELECTIVE * len(everything)
        for n in np.flatnonzero(narrow):
            order = np.argsort(last[n] - first[n])
            rows = self.coordinate(focus[n, order[0]])[0][first[n, order[0]] : last[n, order[0]]]
            for k in order[1:]:
                values = self.unit[rows, focus[n, k]]
                rows = rows[(values >= least[n, k]) & (values <= most[n, k])]
            if len(rows):
                yield angled[n : n + 1], rows
        wide = np.setdiff1d(able, angled[narrow])
        if len(wide):
            yield wide, everything


def best_rows(buckets: Iterator[Bucket], anchors: Anchors) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, window, row id, score) of the best rows of every score window of every anchor.

    Higher scores come first, ties by smaller id. A row never matches an anchor with its id.
    """
    windows, keep = anchors.low.shape[1], anchors.keep
    scores = np.full((len(anchors.ids), windows, keep), -np.inf)
    ids = np.full(scores.shape, np.iinfo(np.int64).max)
    for bucket in buckets:
        for start in range(0, len(anchors.ids), _BLOCK):
            own, block = anchors.part(slice(start, start + _BLOCK)), slice(start, start + _BLOCK)
            thresholds = np.maximum(own.low, scores[block, :, -1])
            # A window that takes no score at all sets no threshold.
            thresholds = np.where(own.low <= own.high, thresholds, np.inf).min(axis=1)
            found = []
            for some, rows in bucket.candidates(own.vectors, thresholds):
                products = own.vectors[some] @ bucket.vectors[rows].T
                same = own.labels[some, None] == bucket.labels[rows]
                fits = (products >= thresholds[some, None]) & (same == own.same_label)
                fits &= own.ids[some, None] != bucket.ids[rows]
                a, r = np.nonzero(fits)
                found.append((some[a], bucket.ids[rows[r]], products[a, r]))
            if found:
                a, row_ids, products = map(np.concatenate, zip(*found, strict=True))
                _merge(scores[block], ids[block], own, a, row_ids, products)
    filled = np.nonzero(scores > -np.inf)
    yield anchors.ids[filled[0]], filled[1], ids[filled], scores[filled]


def _merge(scores: np.ndarray, ids: np.ndarray, own: Anchors, a: np.ndarray, row_ids: np.ndarray, products: np.ndarray) -> None:
    """Put rows into every window that takes their score, keeping the best of each."""
    keep = own.keep
    for w in range(scores.shape[1]):
        fits = (products >= np.maximum(own.low[a, w], scores[a, w, -1])) & (products <= own.high[a, w])
        if not fits.any():
            continue
        touched = np.unique(a[fits])
        who = np.concatenate([a[fits], np.repeat(touched, keep)])
        value = np.concatenate([products[fits], scores[touched, w].ravel()])
        name = np.concatenate([row_ids[fits], ids[touched, w].ravel()])
        order = np.lexsort((name, -value, who))
        who, value, name = who[order], value[order], name[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        top = place < keep
        scores[who[top], w, place[top]], ids[who[top], w, place[top]] = value[top], name[top]


def _search(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """(anchor_id, window, row_id, score): the best rows of each window that a task finds among its own."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = sent.value.vectors.shape[1]
        buckets = (
            Bucket(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2).to_pylist(), width))
            for batch in batches
            if batch.num_rows
        )
        for columns in best_rows(buckets, sent.value):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "window", "row_id", "score"])

    return rows.select("vec_id", "label", "vector").mapInArrow(searched, "anchor_id long, window long, row_id long, score double")


def _best(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    scale: float = 256,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` has vec_id, label and embedding. A score is the inner product of components
    floor(scale * x), exact up to 2**53. An anchor's positives are its best rows of the same
    label; for each, the best rows of other labels follow whose score is between the
    `percent` of the positive's. Ties go to the smaller id. Rows with a null id, label,
    vector or component, or a non-finite one, take no part. Components that a vector lacks
    count as zero. Of rows that repeat an anchor's id, one is the anchor and none its match.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_length = quantised(rows, scale).repartitionByRange(partitions, F.col("length").desc(), "vec_id")
    stored = written(by_length.sortWithinPartitions(F.col("length").desc(), "vec_id"), "vectors-by-length")
    anchors = stored.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
    anchors = written(anchors.select("vec_id", "a.*"), "anchors")
    rounds = -(-anchors.count() // ANCHORS_AT_ONCE)
    results = [spark.createDataFrame([], RESULT)]
    for turn in range(rounds):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        unlimited = np.full((len(ids), 1), np.inf)
        wanted = Anchors(ids, labels, _matrix(own["vector"].to_pylist()), -unlimited, unlimited, True, positives)
        near = _best(_search(stored, wanted), positives).toArrow()
        # Windows without a positive take no score.
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        at = np.searchsorted(ids, near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy().astype(np.int64)
        low[at], high[at] = -(-percent[0] * score // 100), percent[1] * score // 100
        found = _best(_search(stored, replace(wanted, low=low, high=high, same_label=False, keep=negatives)), negatives)
        pairs = near.select(["anchor_id", "rank", "row_id", "score"]).rename_columns(["anchor_id", "place", "positive_id", "positive_score"])
        linked = spark.createDataFrame(pairs).withColumn("window", F.col("place") - 1)
        results.append(
            found.join(linked, ["anchor_id", "window"]).select(
                "anchor_id",
                "positive_id",
                "rank",
                F.col("row_id").alias("negative_id"),
                F.col("positive_score").cast("long").alias("positive_score"),
                F.col("score").cast("long").alias("negative_score"),
            )
        )
    return reduce(DataFrame.union, results[1:] or results)
