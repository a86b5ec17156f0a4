"""Keep the newest upload of every file path of a live feed, late arrivals included."""

from __future__ import annotations

import datetime
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from treeshred.functions import json_text as J
from treeshred.streaming.landing import batch_folder, run_until_caught_up

# Executors get this module's functions by value, so they need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Uploads received later than this after they landed are left out.
LATEST = datetime.timedelta(hours=72)
#: How far `received_at` may run backwards in the feed.
DISORDER = "10 minutes"

#: Ids of roofs travel as text, since pandas would turn them into floats beside nulls.
UPLOAD = "file_path string, landed_us long, message_id long, roof_id string"


def roof_id(content: Column, repairs: list[J.RepairRule]) -> Column:
    """The top-level id of a delivered document after repair; null if it is not valid."""
    text = J.one_line(content)
    for rule in repairs:
        text = rule.apply(text)
    return F.when(J.json_status(content) == "object", J.top_level_long(text))


def _newest(latest_us: int):
    """Per path, pass on an upload that is newer than all seen, and remember it.

    An older upload can only be accepted until `latest_us` after the newest one landed.
    The path is forgotten then.
    """

    def update(key: tuple, uploads: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen = state.get if state.exists else (-(2**63), -(2**63))
        best = None
        for part in uploads:
            for row in part.itertuples(index=False):
                if (row.landed_us, row.message_id) > tuple(seen):
                    seen, best = (row.landed_us, row.message_id), row
        state.update(tuple(map(int, seen)))
        forget_at = (int(seen[0]) + latest_us) // 1000 + 1
        state.setTimeoutTimestamp(max(forget_at, state.getCurrentWatermarkMs() + 1))
        if best is not None:
            yield pd.DataFrame([best]).drop(columns="received_at")

    return update


def run_newest_uploads(
    spark: SparkSession,
    feed: DataFrame,
    repairs: list[J.RepairRule],
    out_dir: str,
    checkpoint_dir: str,
    latest: datetime.timedelta = LATEST,
) -> DataFrame:
    """Process what `feed` holds so far and return newest_uploads().

    `feed` is a stream of message_id, file_path, landed_at, received_at and content,
    roughly in order of received_at. Progress and the paths that may still change are kept
    in `checkpoint_dir`, so a restart goes on where the last run stopped.
    """
    latest_us = int(latest.total_seconds() * 1_000_000)
    landed, received = F.unix_micros("landed_at"), F.unix_micros("received_at")
    uploads = (
        feed.where(J.in_scope(F.col("file_path")) & (received - landed <= latest_us))
        .select("file_path", "received_at", landed.alias("landed_us"), "message_id", roof_id(F.col("content"), repairs).cast("string").alias("roof_id"))
        .withWatermark("received_at", DISORDER)
    )
    changes = uploads.groupBy("file_path").applyInPandasWithState(
        _newest(latest_us), UPLOAD, "landed_us long, message_id long", "update", GroupStateTimeout.EventTimeTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return newest_uploads(spark, out_dir)


def newest_uploads(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_path, message_id, landed_at, roof_id) of the newest upload of every path."""
    changes = spark.read.schema(UPLOAD).parquet(f"{out_dir}/batch=*")
    newest = changes.groupBy("file_path").agg(F.max(F.struct("landed_us", "message_id", "roof_id")).alias("u"))
    landed_at = F.timestamp_micros("u.landed_us").alias("landed_at")
    return newest.select("file_path", "u.message_id", landed_at, F.col("u.roof_id").cast("long").alias("roof_id"))
