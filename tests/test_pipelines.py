"""Whole jobs on the sf0.01 tables: ingest, sinks, upsert order and stream restarts."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from tests.conftest import data_dir
from treeshred import jobs
from treeshred.plans import upsert as U


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _files(spark, contents):
    rows = [(path, text) for path, text in contents]
    return spark.createDataFrame(rows, "file_path string, content string").withColumn("landed_at", F.lit("2023-01-01").cast("timestamp"))


def test_upsert_is_independent_of_batch_order(spark):
    tables = data_dir("sf0.01")
    staged = jobs._staged_written(spark, tables)
    candidates = U.candidates(staged)
    halves = [candidates.filter(F.month("landed_at") % 2 == k) for k in (0, 1)]
    results = []
    for order in ((0, 1), (1, 0)):
        target = _scratch()
        U.upsert(spark, target, 0, halves[order[0]])
        out = U.upsert(spark, target, 1, halves[order[1]])
        results.append(
            (
                rows_of(U.current_roofs(spark, out)),
                rows_of(spark.read.parquet(f"{out}/planes")),
            )
        )
    single = _scratch()
    out = U.upsert(spark, single, 0, candidates)
    at_once = rows_of(U.current_roofs(spark, out))
    assert same_rows(results[0][0], results[1][0]) is None
    assert same_rows(results[0][0], at_once) is None
    assert same_rows(results[0][1], results[1][1]) is None
    roofs = {r[0] for r in at_once}
    assert len(roofs) == len(at_once)
