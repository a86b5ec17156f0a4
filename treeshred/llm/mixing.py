"""Mix sources of a corpus to target weights by repeating and leaving out documents.

Each source gets a target number of words. Its documents are then taken a whole number
of times, so that the source's words come near the target: pivotal rounding pairs the
fractional parts of two documents and moves mass between them at random until one is
whole. What stays fractional is combined up a tree of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeshred.llm.common import WORD, documents, unused
from treeshred.sinks.locations import written

#: Most fractional documents that one task pairs at once.
FAN_IN = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """(source, source_size, n_docs, target): the words each source should give.

    `sizes` has source and size. Sources in code point order, null last, take the
    weights in turn and split `share` times all words. A target stops at `max_copies`
    times the source's size; the excess goes to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # From here on there is one row for each source, so unpartitioned windows stay small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limits = sources.withColumn("weight", F.get(cycle, place % len(weights))).withColumn(
        "limit", F.col("source_size") * float(max_copies)
    )
    everyone = Window.partitionBy()
    # Sources reach their limit in this order as the level (words for each unit of weight) rises.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(full_before), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", left / sharing).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source below its limit has the final level; after it the figures only fall.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def pair_up(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round `parts` (between 0 and 1) so that the sum of size * part stays the same.

    Returns the new parts: all 0 or 1 but one at most, the last that was left alone.
    `draws` has a random number between 0 and 1 for each.
    """
    result = parts.tolist()
    sizes, draws = sizes.tolist(), draws.tolist()
    held = None
    for i, part in enumerate(result):
        if part in (0.0, 1.0):
            continue
        if held is None:
            held = i
            continue
        a, b = sizes[held] * result[held], sizes[i] * part
        to_held, to_other = min(sizes[held] - a, b), min(a, sizes[i] - b)
        # Odds that leave the expected value of both parts as it was.
        moved = to_held if draws[i] * (to_held + to_other) < to_other else -to_other
        result[held] = _snapped((a + moved) / sizes[held])
        result[i] = _snapped((b - moved) / sizes[i])
        held = next((j for j in (held, i) if result[j] not in (0.0, 1.0)), None)
    return np.array(result, dtype=float)


def _snapped(part: float) -> float:
    return float(round(part)) if abs(part - round(part)) < 1e-9 else part


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    # Largest first: what stays fractional at the end is then a small document.
    group = group.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
    group["part"] = pair_up(group["size"].to_numpy(), group["part"].to_numpy(), group["draw"].to_numpy())
    return group


def copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, copies): how often to take each document of `docs`.

    `docs` has doc_id, source and size. Rows that repeat an id within a source are one
    document with their sizes added up. Documents without words share their source's
    rate but are rounded alone. The same rows and seed give the same copies.
    """
    random = (F.xxhash64(F.lit(seed), "doc_id", "source").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)).alias("draw")
    rates = targets.select(
        F.col("source").alias("of"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        F.ceil(F.col("n_docs") / FAN_IN).alias("groups"),
    )
    units = docs.groupBy("doc_id", "source").agg(F.sum("size").cast("double").alias("size")).select("*", random)
    placed = units.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        F.coalesce("doc_id", F.lit(-1)).alias("doc_id"),
        F.col("doc_id").isNull().alias("no_id"),
        "source",
        "size",
        "draw",
        F.floor("rate").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("part"),
        F.pmod(F.xxhash64("doc_id", F.lit("group")), "groups").alias("group"),
    )
    alone = F.when(F.col("size") > 0, F.col("part")).otherwise((F.col("draw") < F.col("part")).cast("double"))
    level = written(placed.withColumn("part", alone), "mix-units")
    groups = targets.agg(F.max(F.ceil(F.col("n_docs") / FAN_IN))).first()[0] or 0
    settled = level.where("part in (0, 1)")
    open_units = level.where("part not in (0, 1)")
    while groups:
        level = written(open_units.groupBy("source", "group").applyInPandas(_round_group, level.schema), "mix-level")
        last = groups == 1
        if last:  # One document of a source may still be fractional; the nearer number is closest to the target.
            level = level.withColumn("part", F.round("part"))
        settled = settled.unionByName(level.where("part in (0, 1)"))
        open_units = level.where("part not in (0, 1)").withColumn("group", F.floor(F.col("group") / FAN_IN))
        groups = 0 if last else -(-groups // FAN_IN)
    return settled.select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "source", (F.col("whole") + F.col("part")).cast("int").alias("copies")
    )


def with_copies(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2, seed: int = 0
) -> DataFrame:
    """`docs` plus size (words), source_size, target and copies.

    A null text has no words. New columns whose names `docs` already uses get an
    underscore at their end.
    """
    size, source_size, target, times = (unused(docs, c) for c in ("size", "source_size", "target", "copies"))
    sized = docs.withColumn(size, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    narrow = written(sized.select("doc_id", "source", F.col(size).alias("size")), "mix-sizes")
    targets = written(source_targets(narrow, weights, share, max_copies), "mix-targets")
    taken = copies(narrow, targets, seed)
    plan = taken.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("doc_id").alias("mix_doc"),
        F.col("source").alias("mix_source"),
        F.col("source_size").alias(source_size),
        F.col("target").alias(target),
        F.col("copies").alias(times),
    )
    same = sized["doc_id"].eqNullSafe(plan["mix_doc"]) & sized["source"].eqNullSafe(plan["mix_source"])
    return sized.join(plan, same).drop(plan["mix_doc"], plan["mix_source"])


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of `docs` as often as with_copies() says."""
    counted = with_copies(docs, **options)
    times = counted.columns[-1]
    repeated = counted.withColumn(unused(counted, "turn"), F.explode(F.array_repeat(F.lit(0), F.col(times))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    mixed = with_copies(documents(spark, tables_dir, "doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
