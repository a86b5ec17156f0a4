"""Keep one current record per roof by merging batches of deliveries.

The merge is a grouped `max_by` on (created_at, landed_at, file_path), which
is commutative and associative: merging batches in any order, or all at
once, gives the same table. Child rows (planes and their outline edges) are
rebuilt only for roofs whose winning file changed; rows of other roofs are
carried over untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.functions.timestamps import parse_iso_utc
from treeshred.operators.shred import shred
from treeshred.plans import roof_model as M
from treeshred.plans.analytics import plane_count

#: Columns of the roof-keyed target table.
TARGET_COLUMNS = ["roof_id", "file_path", "landed_at", "version", "dateCreated", "plane_count"]

PLANES = M.MOUNTING_PLANE
EDGES = M.EXTERIOR_RING_EDGE_KEYED


def candidates(staged: DataFrame) -> DataFrame:
    """Staged documents with an integer id, parsed, with the merge order column."""
    with_file = staged.filter(F.col("roof_id").isNotNull()).select(
        "file_path", "landed_at", F.from_json("staged_text", M.DOCUMENT).alias("doc")
    )
    return with_file.select(
        F.col("doc.id").alias("roof_id"),
        "file_path",
        "landed_at",
        F.col("doc.version").alias("version"),
        F.col("doc.dateCreated").alias("dateCreated"),
        plane_count(F.col("doc.siteModel")).alias("plane_count"),
        F.struct(
            parse_iso_utc(F.col("doc.dateCreated")).alias("created_at"),
            F.col("landed_at"),
            F.col("file_path"),
        ).alias("merge_order"),
        F.col("doc").alias("doc"),
    )


def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Winner per roof_id among `current` and `incoming` rows (same columns)."""
    both = incoming if current is None else current.unionByName(incoming)
    payload = [c for c in both.columns if c not in ("roof_id", "merge_order")]
    best = both.groupBy("roof_id").agg(
        F.max_by(F.struct(*payload), "merge_order").alias("w"),
        F.max("merge_order").alias("merge_order"),
    )
    return best.select("roof_id", *[F.col(f"w.{c}").alias(c) for c in payload], "merge_order")


def _children(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    docs = winners.select("doc.*")
    return shred(docs, PLANES, M.NULL_TOKENS), shred(docs, EDGES, M.NULL_TOKENS)


def upsert(spark: SparkSession, target_dir: str, version: int, incoming: DataFrame) -> str:
    """Merge `incoming` candidates into the roof-keyed target; returns the new version's folder.

    Versions are written side by side (`v<N>`), so a failed merge leaves the
    previous version readable and a rerun of the same version overwrites it.
    """
    root = target_dir.rstrip("/")
    previous = f"{root}/v{version - 1}" if version > 0 else None
    current = spark.read.parquet(f"{previous}/roofs") if previous else None
    merged = merge(current, incoming)
    out = f"{root}/v{version}"
    merged.write.mode("overwrite").parquet(f"{out}/roofs")
    merged = spark.read.parquet(f"{out}/roofs")
    if current is None:
        changed = merged
        planes, edges = _children(changed)
    else:
        changed = merged.join(
            current.select("roof_id", F.col("file_path").alias("__old")), "roof_id", "left"
        ).filter(F.col("__old").isNull() | (F.col("__old") != F.col("file_path")))
        new_planes, new_edges = _children(changed)
        kept = changed.select("roof_id")
        old_planes = spark.read.parquet(f"{previous}/planes").join(kept, "roof_id", "left_anti")
        old_edges = spark.read.parquet(f"{previous}/edges").join(kept, "roof_id", "left_anti")
        planes = old_planes.unionByName(new_planes)
        edges = old_edges.unionByName(new_edges)
    planes.write.mode("overwrite").parquet(f"{out}/planes")
    edges.write.mode("overwrite").parquet(f"{out}/edges")
    return out


def current_roofs(spark: SparkSession, version_dir: str) -> DataFrame:
    """The roof-keyed table of one merged version."""
    return spark.read.parquet(f"{version_dir}/roofs").select(*TARGET_COLUMNS)
