"""Incremental ingest: roof files are validated, repaired and shredded as they land.

Two streaming queries, each resumable from its checkpoint:

1. *stage*: delivered files -> one ingest-log row per in-scope file (audit
   fields, quarantine reason, and the parsed document when valid), appended
   with Spark's exactly-once Parquet file sink.
2. *shred*: the ingest log, read back as a stream -> rows of the eight flat
   tables, de-duplicated across all batches by a streaming `dropDuplicates`
   whose state lives in the checkpoint -> appended per table.

The `1_roof` rows are keyed by file path as well, so a file delivered twice
under two paths counts twice, while a batch replayed after a failure does not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.functions import json_text as J
from treeshred.operators.shred import shred
from treeshred.plans import roof_model as M
from treeshred.plans import staging as S
from treeshred.streaming.landing import batch_folder, run_until_caught_up

LOG = "_ingest_log"


def ingest_log(files: DataFrame, repairs: list[J.RepairRule]) -> DataFrame:
    """Per in-scope file: audit columns and the parsed document (null if skipped)."""
    assessed = S.assess(files, repairs)
    valid = F.col("json_status") == "object"
    name = S.staged_name(F.col("file_name"), F.col("repaired"))
    return assessed.select(
        "file_path",
        "landed_at",
        F.when(~valid, F.lit("skipped"))
        .when(F.col("repaired"), F.lit("fixed"))
        .otherwise(F.lit("staged"))
        .alias("status"),
        F.when(valid, name).alias("staged_name"),
        "rules_fired",
        F.when(~valid, F.col("json_status")).alias("reason"),
        F.when(valid, F.from_json("staged_text", M.DOCUMENT)).alias("doc"),
    )


def start_stage(
    files: DataFrame, repairs: list[J.RepairRule], out_dir: str, checkpoint_dir: str
):
    """Start the staging query (availableNow); returns the StreamingQuery."""
    return (
        ingest_log(files, repairs)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/{LOG}")
        .option("checkpointLocation", f"{checkpoint_dir}/stage")
        .trigger(availableNow=True)
        .start()
    )


def table_rows(log: DataFrame, null_tokens: tuple[str, ...]) -> DataFrame:
    """(table_name, row_key, row_json) for all eight tables from ingest-log rows."""
    docs = log.filter(F.col("doc").isNotNull()).select(
        "doc.*", F.col("staged_name").alias("source_file_name"), "file_path"
    )
    parts = []
    for name, spec in M.TABLE_SET.items():
        if spec.distinct:
            rows = shred(docs, spec, null_tokens)
            key = F.lit(None).cast("string")
        else:
            # Keep the file path next to 1_roof rows: one row per file.
            keyed = spec.with_columns(spec.name, suffix=(("__file", "root.file_path"),))
            rows = shred(docs, keyed, null_tokens)
            key = F.col("__file")
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                key.alias("row_key"),
                F.to_json(F.struct(*spec.column_names), {"ignoreNullFields": "false"}).alias(
                    "row_json"
                ),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def _write_batch(out_dir: str, schemas: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, schema in schemas.items():
                rows = batch.filter(F.col("table_name") == name).select(
                    F.from_json("row_json", schema).alias("r")
                )
                rows.select("r.*").write.mode("overwrite").parquet(
                    batch_folder(f"{out_dir}/{name}", batch_id)
                )
        finally:
            batch.unpersist()

    return write


def start_shred(
    spark: SparkSession, out_dir: str, checkpoint_dir: str, null_tokens: tuple[str, ...]
):
    """Start the shredding query over the ingest log (availableNow)."""
    from treeshred.plans.ingest import table_schemas

    log_schema = spark.read.parquet(f"{out_dir}/{LOG}").schema
    log = spark.readStream.schema(log_schema).parquet(f"{out_dir}/{LOG}")
    rows = table_rows(log, null_tokens).dropDuplicates(["table_name", "row_key", "row_json"])
    return (
        rows.writeStream.foreachBatch(_write_batch(out_dir, table_schemas(spark)))
        .option("checkpointLocation", f"{checkpoint_dir}/shred")
        .trigger(availableNow=True)
        .start()
    )


def run_incremental_ingest(
    spark: SparkSession,
    files: DataFrame,
    repairs: list[J.RepairRule],
    null_tokens: tuple[str, ...],
    out_dir: str,
    checkpoint_dir: str,
) -> None:
    """Process everything that has landed so far, resuming from the checkpoints.

    The de-duplication state holds every distinct row seen, so it is kept in
    RocksDB (on local disk, checkpointed) unless the session chose a store.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(
            key,
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    run_until_caught_up(start_stage(files, repairs, out_dir, checkpoint_dir))
    run_until_caught_up(start_shred(spark, out_dir, checkpoint_dir, null_tokens))


def table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One flat table as appended so far (all batch folders)."""
    from treeshred.plans.ingest import table_schemas

    schema = table_schemas(spark)[name]
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}/batch=*")


def audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-file audit (status, staged name, rules fired, reason)."""
    return spark.read.parquet(f"{out_dir}/{LOG}").drop("doc")


def row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, row_count) of the eight appended tables."""
    parts = [
        table(spark, out_dir, name)
        .groupBy()
        .count()
        .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name in M.TABLE_SET
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
