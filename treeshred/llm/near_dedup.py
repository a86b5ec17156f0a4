"""Group near-duplicate documents with an LSH forest and keep one of each group.

Documents with the same set of word shingles are one node. Each node has a MinHash label
in every tree of the forest, which sorts the nodes. Nodes whose labels start alike are
compared, the longer the shared start must be the more of them there are. A first pass
over a few trees connects most of each group; a second over all trees only looks for
links between nodes that are still in different groups. A link needs the full shingle
sets to agree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.llm.common import documents, parts, unused
from treeshred.operators.linking import linked_components
from treeshred.sinks.locations import written

#: Sorted orders, and the 32-bit MinHash values that make a label in each.
TREES, DEPTH = 16, 8
#: Trees that the first pass uses.
FIRST_TREES = 3
#: Nodes of a region share this many values of their labels, or more where over CROWD nodes do.
MIN_DEPTH, CROWD = 3, 12
#: MinHash values of which a sketch keeps four bits, and the sketch similarity that
#: candidates may lack: over four standard deviations at a similarity of 0.85.
SKETCHED, SLACK = 64, 0.2

#: Up to so many ids of documents with candidates are sent to every task.
BROADCAST_IDS = 2_000_000

_MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `width` words, A-Z in lower case.

    A text of fewer words has its whole sequence as one; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both touch ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed * _MIX[0]) ^ hashed[i : len(words) - width + 1 + i]
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX[1]
    return np.unique(mixed ^ mixed >> np.uint64(32))


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest upper half of the products with each multiplier."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 2048):
        np.minimum(least, (_MULTIPLIERS[:, None] * hashes[start : start + 2048]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, digest, labels, sketch): digest names the set; one label a tree."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sizes, digests, labels, sketches = [], [], [], []
            for text in batch.column(1).to_pylist():
                own = shingles(text, width)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                values = min_hashes(own) if len(own) else None
                labels.append(None if values is None else values.astype(">u4").tobytes())
                sketches.append(None if values is None else (values[:SKETCHED:2] << 4 & 240 | values[1:SKETCHED:2] & 15).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "labels": pa.array(labels, pa.binary()),
                    "sketch": pa.array(sketches, pa.binary()),
                }
            )

    kinds = "doc_id long, n_shingles long, digest binary, labels binary, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketched, kinds)


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _alike(one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sketches leave room for a link; pairs them row by row, or one row with all."""
    differ = one ^ other
    equal = ((differ & 15) == 0).sum(axis=1) + ((differ & 240) == 0).sum(axis=1)
    # Four-bit values agree by chance one time in 16.
    return equal >= SKETCHED * (similarity - SLACK + (1 - similarity + SLACK) / 16)


def _most_central(sketches: np.ndarray) -> int:
    """The row that agrees with most others, value by value.

    The original of many copies is central, even if no two copies are alike.
    """
    agreed = np.zeros(len(sketches), np.int64)
    for values in (sketches & 15, sketches >> 4):
        counts = np.stack([(values == value).sum(axis=0) for value in range(16)])
        agreed += np.take_along_axis(counts, values.astype(np.int64), axis=0).sum(axis=1)
    return int(agreed.argmax())


def region_pairs(labels: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidates (left, right) among the rows of one tree, which are sorted by label.

    Rows that share the first MIN_DEPTH values of their labels are a region. In small ones
    all pairs are candidates. In a crowded one every row meets the most central one, and
    the region is divided by the next value. Where the labels end, rows unlike the most
    central one meet the next central of those left. So pairs grow in line with rows.
    """
    rows = np.arange(len(labels))
    for depth in range(MIN_DEPTH, DEPTH + 1):
        prefixes = labels[rows, : 4 * depth]
        starts = np.flatnonzero(np.r_[True, (prefixes[1:] != prefixes[:-1]).any(axis=1)][: len(rows)])
        sizes = np.diff(np.r_[starts, len(rows)])
        region = np.repeat(np.arange(len(sizes)), sizes)
        crowded = sizes > CROWD
        small = np.flatnonzero(~crowded[region])
        for step in range(1, CROWD):
            left = small[:-step][region[small[:-step]] == region[small[step:]]]
            if not len(left):
                break
            # Rows of one small region stand side by side.
            yield rows[left], rows[left + step]
        for start, size in zip(starts[crowded].tolist(), sizes[crowded].tolist(), strict=True):
            left = rows[start : start + size]
            while len(left) > 1:
                centre = _most_central(sketches[left])
                others = np.delete(left, centre)
                yield np.full(len(others), left[centre]), others
                if depth < DEPTH:
                    break
                left = others[~_alike(sketches[left[centre]], sketches[others], 1.0)]
        rows = rows[crowded[region]]


def candidates(nodes: DataFrame, trees: range, similarity: float) -> DataFrame:
    """(a, b): nodes of different groups that are near each other in one of `trees`.

    `nodes` has doc_id, group, labels and sketch. Each tree is a sorted order that is
    dealt by range over the tasks, however many labels start alike.
    """
    cut = f"transform(sequence({trees.start}, {trees.stop - 1}), t -> substring(labels, {4 * DEPTH} * t + 1, {4 * DEPTH}))"
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        nodes.select("doc_id", "group", "sketch", F.posexplode(F.expr(cut)).alias("tree", "label"))
        .repartitionByRange(partitions, "tree", "label", "doc_id")
        .sortWithinPartitions("tree", "label", "doc_id")
    )

    def of_regions(ids: np.ndarray, groups: np.ndarray, labels: np.ndarray, sketches: np.ndarray) -> Iterator[pa.RecordBatch]:
        for left, right in region_pairs(labels, sketches):
            apart = groups[left] != groups[right]
            left, right = left[apart], right[apart]
            near = _alike(sketches[left], sketches[right], similarity)
            one, other = ids[left[near]], ids[right[near]]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(one, other), "b": np.maximum(one, other)})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                if not batch.num_rows:
                    continue
                labels = np.concatenate([batch.column(3).to_numpy().astype(">i4").view(np.uint8).reshape(-1, 4), _bytes(batch.column(4), 4 * DEPTH)], axis=1)
                own = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), labels, _bytes(batch.column(2), SKETCHED // 2)]
                held = own if held is None else [np.concatenate(x) for x in zip(held, own, strict=True)]
            if held is None:
                return
            # The last region may go on in the next batch.
            starts = held[2][:, : 4 * (MIN_DEPTH + 1)]
            changes = np.flatnonzero((starts[1:] != starts[:-1]).any(axis=1))
            end = len(starts) if batch is None else int(changes[-1]) + 1 if len(changes) else 0
            if end:
                ids, groups, labels, sketches = (x[:end] for x in held)
                tree_starts = np.flatnonzero(np.r_[True, (labels[1:, :4] != labels[:-1, :4]).any(axis=1)])
                for start, stop in itertools.pairwise([*tree_starts.tolist(), end]):
                    yield from of_regions(ids[start:stop], groups[start:stop], labels[start:stop, 4:], sketches[start:stop])
                held = [x[end:] for x in held]

    return ordered.mapInArrow(searched, "a long, b long").distinct()


@lru_cache(maxsize=512)
def _remembered(text: str, width: int) -> np.ndarray:
    return shingles(text, width)


def links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) of `pairs` whose shingle sets share `percent` of their union or more."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            alike = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                one, other = _remembered(left, width), _remembered(right, width)
                both = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar shingle sets.

    Two documents are linked if their sets of `width`-word shingles share `percent` of
    their union or more. component_id is the smallest doc_id reached. Documents without
    words are linked with nothing, nor are rows with a null id.
    """
    sketches = written(_sketched(docs.select("doc_id", "text"), width), "near-sketches")
    usable = sketches.where("doc_id is not null and digest is not null")
    nodes = usable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("labels").alias("labels"), F.first("sketch").alias("sketch")
    )
    nodes = written(nodes, "near-nodes")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "near-pairs")
        wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-wanted")
        if wanted.count() <= BROADCAST_IDS:  # else both sides are shuffled
            wanted = F.broadcast(wanted)
        texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return written(links(pairs, written(texts, "near-texts"), width, percent), "near-links")

    # A few trees connect most of each group. Then only pairs that are still in different groups count.
    edges = linked(candidates(nodes.withColumn("group", F.col("doc_id")), range(FIRST_TREES), percent / 100))
    found = written(linked_components(edges), "near-components").toDF("doc_id", "component_id")
    grouped = nodes.join(found, "doc_id", "left").withColumn("group", F.coalesce("component_id", "doc_id"))
    more = linked(candidates(grouped, range(TREES), percent / 100))
    together = more.union(found.select(F.col("component_id").alias("a"), F.col("doc_id").alias("b")))
    found = linked_components(together).toDF("doc_id", "component_id")

    groups = (
        nodes.select("digest", "doc_id")
        .join(found, "doc_id", "left")
        .select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    # Read from files, the groups are free to be dealt anew where many rows share a digest.
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
        .join(written(groups, "near-groups"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of its group; see near_duplicates()."""
    found = near_duplicates(docs, width, percent).where("component_id < doc_id")
    gone = found.select(F.col("doc_id").alias(unused(docs, "gone"))).distinct()
    return docs.join(gone, docs["doc_id"] == gone[gone.columns[0]], "left_anti")


def near_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group under 3-word shingles and a similarity of 0.85, and whether it stays."""
    found = near_duplicates(documents(spark, tables_dir, "doc_id", "text"), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
