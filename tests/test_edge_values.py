"""Values and layouts that real feeds have and small samples lack."""

import datetime
import os

from pyspark.sql import functions as F

from treeshred import jobs
from treeshred.operators.ranking import row_number_within
from treeshred.plans.analytics import monthly_roof_counts
from treeshred.sinks.locations import fresh_folder


def test_row_numbers_with_payload_and_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(60_000, numPartitions=6).select(
            (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.repeat(F.lit("x"), 20).alias("payload")
        )
        found = row_number_within(df, ["g"], [F.col("o")], "n", partitions=16)
        groups = found.groupBy("g").agg(F.countDistinct("n").alias("different"), F.max("n").alias("most")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [(r.different, r.most) for r in groups] == [(20_000, 20_000)] * 3


def test_months_are_utc_in_any_session(spark):
    docs = spark.createDataFrame([(1, 1, "2023-02-01T00:30:00Z")], "id long, installationId long, dateCreated string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert monthly_roof_counts(docs).first().month == "2023-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_reads_a_folder_of_part_files(spark, sf001):
    folder = fresh_folder(spark, "test-feed")
    for name in ("survey_files", "repair_rules"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        (table.repartition(3) if name == "survey_files" else table).write.parquet(f"{folder}/{name}.parquet")
    parts = jobs.stream_landing_status_counts(spark, folder).collect()
    assert sorted(parts) == sorted(jobs.stream_landing_status_counts(spark, sf001).collect())
    assert isinstance(parts[0][0], datetime.date)
