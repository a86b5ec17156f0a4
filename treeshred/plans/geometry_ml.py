"""Predict edge conditions from geometry with a random forest that Spark trains on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeshred.operators.shred import TableSpec, shred
from treeshred.plans import roof_model as M
from treeshred.sinks.locations import written


EDGE_WITH_PLANE = M.EXTERIOR_RING_EDGE_KEYED.with_columns(
    "edge_with_plane",
    suffix=(
        ("plane_area", "plane.area"),
        ("plane_pitch", "plane.pitchAngle"),
        ("centroid_x", "plane.centroid.x"),
        ("centroid_y", "plane.centroid.y"),
        ("centroid_z", "plane.centroid.z"),
        ("xaxis_x", "plane.coordinateSystem.xAxis.x"),
        ("xaxis_y", "plane.coordinateSystem.xAxis.y"),
        ("xaxis_z", "plane.coordinateSystem.xAxis.z"),
        ("yaxis_x", "plane.coordinateSystem.yAxis.x"),
        ("yaxis_y", "plane.coordinateSystem.yAxis.y"),
        ("yaxis_z", "plane.coordinateSystem.yAxis.z"),
    ),
)

FEATURES = [
    "slope",
    "length",
    "dz",
    "rise_over_centroid",
    "along_up",
    "along_right",
    "dir_dot_x",
    "dir_dot_y",
    "angle_up",
    "angle_right",
    "plane_pitch",
    "plane_area",
]


def edge_features(edges: DataFrame) -> DataFrame:
    """Numeric geometry of each edge relative to its plane (no ids, positions or text)."""
    dx = F.col("end_point_x") - F.col("start_point_x")
    dy = F.col("end_point_y") - F.col("start_point_y")
    dz = F.col("end_point_z") - F.col("start_point_z")
    length = F.sqrt(dx * dx + dy * dy + dz * dz)
    mx = (F.col("end_point_x") + F.col("start_point_x")) / 2 - F.col("centroid_x")
    my = (F.col("end_point_y") + F.col("start_point_y")) / 2 - F.col("centroid_y")
    mz = (F.col("end_point_z") + F.col("start_point_z")) / 2 - F.col("centroid_z")

    def dot(ax: str, vx, vy, vz):
        return vx * F.col(f"{ax}_x") + vy * F.col(f"{ax}_y") + vz * F.col(f"{ax}_z")

    safe = F.greatest(length, F.lit(1e-9))
    return edges.select(
        "*",
        (F.abs(dz) / safe).alias("slope"),
        length.alias("length"),
        dz.alias("dz"),
        mz.alias("rise_over_centroid"),
        dot("yaxis", mx, my, mz).alias("along_up"),
        dot("xaxis", mx, my, mz).alias("along_right"),
        F.abs(dot("xaxis", dx, dy, dz) / safe).alias("dir_dot_x"),
        F.abs(dot("yaxis", dx, dy, dz) / safe).alias("dir_dot_y"),
        F.col("angle_between_bearing_vector_and_up_vector").alias("angle_up"),
        F.col("angle_between_bearing_vector_and_right_vector").alias("angle_right"),
    )


def edge_condition_classifier(site_models: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train on labelled edges of roofs with roof_id % m != 0; predict the held-out ones.

    An edge that several surveys repeat with other planes counts once, with one of them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    edge = M.EXTERIOR_RING_EDGE_KEYED.column_names
    plane = [name for name in EDGE_WITH_PLANE.column_names if name not in edge]
    edges = shred(site_models, EDGE_WITH_PLANE, M.NULL_TOKENS).filter(F.col("edge_condition").isNotNull())
    edges = edges.groupBy(*edge).agg(F.min(F.struct(*plane)).alias("plane")).select(*edge, "plane.*")
    # Written once, as training passes over the rows many times.
    labelled = written(edge_features(edges).na.fill(0.0, subset=FEATURES), "edge-features")
    held_out = F.col("roof_id") % holdout_modulus == 0
    train = labelled.filter(~held_out)
    test = labelled.filter(held_out)
    indexer = StringIndexer(inputCol="edge_condition", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=60, maxDepth=12, seed=7
    )
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels)
    scored = to_text.transform(
        model.stages[2].transform(model.stages[1].transform(test))
    )
    return scored.select(
        "roof_id", "mounting_plane_id", "edge_index", "edge_condition", "predicted_condition"
    )
