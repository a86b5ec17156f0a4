"""Row numbers within groups that stay balanced when one group is huge.

A window `row_number() OVER (PARTITION BY g ORDER BY o)` sends every row of a
group to one task. Here rows are range-partitioned on (g, o) instead, so a hot
group spreads over many partitions; each partition numbers its own slice of
every group, and a small table of per-slice counts gives each slice its
offset. The only group-sized state is one row per (partition, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeshred.sinks.locations import fresh_folder


def row_number_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    output: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """`df` plus `output`, the 1-based position of each row within its group.

    `order` must make the order total (end it with a unique column) for the
    numbering to be deterministic. Null group values form their own groups.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g) for g in group]
    folder = fresh_folder(spark, "ranking")
    df.repartitionByRange(n, *group_cols, *order).withColumn(
        "__slice", F.spark_partition_id()
    ).write.parquet(folder)
    # Written once: computed twice, rows could fall into other slices each time.
    ranged = spark.read.parquet(folder)
    within = Window.partitionBy("__slice", *group).orderBy(*order)
    local = ranged.withColumn("__local", F.row_number().over(within))
    sizes = ranged.groupBy("__slice", *group).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__size").over(before), F.lit(0))
    ).drop("__size")
    cond = [local["__slice"] == offsets["__slice"]] + [
        local[g].eqNullSafe(offsets[g]) for g in group
    ]
    joined = local.join(offsets, cond, "inner").select(
        *[local[c] for c in df.columns],
        (local["__local"] + offsets["__offset"]).cast("long").alias(output),
    )
    return joined
