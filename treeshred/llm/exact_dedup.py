"""Find exact copies of texts and keep one row of each.

Copies are combined in three stages, each grouping by the whole text and not only by
its digest: within a task, within salted parts of a digest, then across the parts.
A text that makes up a third of the corpus thus never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.llm.common import documents, unused
from treeshred.sinks.locations import written

#: Parts into which the copies of one text are dealt before the last merge.
SALTS = 16


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of every different text.

    Different texts with one digest would make rows ambiguous; the job stops then.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    salted = rows.groupBy(digest, "text", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("part"))
    winners = salted.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    # Dealt by digest alone, so that both groupings below need no further shuffle.
    texts = (
        winners.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    clash = F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast("long")
    return (
        texts.groupBy("digest")
        .agg(F.count("*").alias("contents"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("size"))
        .select("digest", "keep_id", F.when(F.col("contents") > 1, clash).otherwise(F.col("size")).alias("group_size"))
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """`docs` plus keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays. A null text counts as empty.
    Rows that repeat both id and text share one fate; a row with a null id stays only
    if no row with an id has its text. A new column whose name `docs` already uses
    gets an underscore at its end.
    """
    keep_id, size, kept, sha, key = (
        unused(docs, name) for name in ("keep_id", "group_size", "kept", "text_sha256", "digest")
    )
    # Read from files, the groups are free to be dealt anew where many rows share a digest.
    groups = written(distinct_texts(docs.select("doc_id", "text")), "exact-groups").toDF(key, keep_id, size)
    own = docs.withColumn(key, F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)))
    return own.join(groups, key).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        keep_id,
        size,
        F.col("doc_id").eqNullSafe(F.col(keep_id)).alias(kept),
        F.lower(F.hex(key)).alias(sha),
    )


def exact_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the row that stays for its text, the copies and the text's digest."""
    marked = mark_copies(documents(spark, tables_dir, "doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
