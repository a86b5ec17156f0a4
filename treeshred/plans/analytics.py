"""Reports over parsed roof documents (`site_models` rows).

Aggregations use Spark's partial (map-side) aggregation, so a hot key such as
one large installation is pre-aggregated in every task before the shuffle.
Per-document measures are computed inside the row with higher-order array
functions instead of exploding and regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeshred.functions.geometry import compass_sector
from treeshred.functions.timestamps import parse_iso_utc, utc_date
from treeshred.operators.ranking import row_number_within
from treeshred.operators.shred import TableSpec, shred
from treeshred.plans import roof_model as M

#: Mounting plane rows with the installation carried along.
INSTALLATION_PLANE = M.MOUNTING_PLANE.with_columns(
    "installation_plane", prefix=(("installationId", "root.installationId"),)
)


def count_or_zero(array: Column) -> Column:
    """Elements of `array`, 0 when it is null."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array)).cast("long")


def all_planes(site_model: Column) -> Column:
    """The mountingPlanes of every building of a site model, as one array."""
    per_building = F.transform(site_model["buildings"], lambda b: b["mountingPlanes"])
    return F.flatten(F.filter(per_building, lambda planes: planes.isNotNull()))


def plane_count(site_model: Column) -> Column:
    """Planes of all buildings (a plane listed twice counts twice), 0 if none."""
    return F.coalesce(
        F.aggregate(
            site_model["buildings"],
            F.lit(0).cast("long"),
            lambda acc, b: acc + count_or_zero(b["mountingPlanes"]),
        ),
        F.lit(0).cast("long"),
    )


def ordered_sum(column: str) -> Column:
    """Sum of a roof's values added in sorted order, null when all are null.

    Used for per-roof totals that are ranked: equal sets of values always give
    bit-identical sums, so ties stay ties whatever order rows arrive in. The
    list is one roof's planes, never a large group.
    """
    values = F.array_sort(F.collect_list(column))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.count(column) > 0, total)


def with_created_at(site_models: DataFrame) -> DataFrame:
    return site_models.withColumn("created_at", parse_iso_utc(F.col("dateCreated")))


def parse_date_created(site_models: DataFrame) -> DataFrame:
    """Each row's creation text and its UTC instant (null when not ISO-8601)."""
    return site_models.select(
        "id", "version", "dateCreated", parse_iso_utc(F.col("dateCreated")).alias("created_at")
    )


def _latest_order() -> Column:
    # Latest created first; then greatest version, then file name. Nulls are lowest.
    return F.struct("created_at", "version", "source_file_name")


def latest_roof_version(site_models: DataFrame) -> DataFrame:
    """The current delivery of every roof id, with its plane count.

    One grouped `max_by`, so a roof delivered many times is reduced in each
    task before the shuffle.
    """
    rows = with_created_at(site_models).select(
        "id",
        _latest_order().alias("__order"),
        F.struct(
            "installationId",
            "version",
            "dateCreated",
            "source_file_name",
            plane_count(F.col("siteModel")).alias("plane_count"),
        ).alias("__row"),
    )
    best = rows.groupBy("id").agg(F.max_by("__row", "__order").alias("__best"))
    return best.select(
        F.col("id").alias("roof_id"),
        "__best.installationId",
        "__best.version",
        "__best.dateCreated",
        "__best.source_file_name",
        "__best.plane_count",
    )


def current_rows(site_models: DataFrame) -> DataFrame:
    """Only each id's current row (latest created, version, file name).

    Full ties are broken by a hash of the row, so exactly one content wins.
    The per-id winners are a small aggregate joined back on (id, row key).
    """
    keyed = with_created_at(site_models).withColumn(
        "__key",
        F.struct(
            "created_at",
            "version",
            "source_file_name",
            F.xxhash64(*[c for c in site_models.columns]).alias("h"),
        ),
    ).withColumn("__key_hash", F.xxhash64("__key"))
    winners = keyed.groupBy("id").agg(F.max("__key").alias("__key")).select(
        "id", F.xxhash64("__key").alias("__key_hash")
    )
    return keyed.join(winners, ["id", "__key_hash"], "left_semi").drop(
        "created_at", "__key", "__key_hash"
    )


def current_mounting_planes(site_models: DataFrame) -> DataFrame:
    """Mounting planes of each roof's current survey only."""
    return shred(current_rows(site_models), M.MOUNTING_PLANE, M.NULL_TOKENS)


def roof_area_by_orientation(planes: DataFrame) -> DataFrame:
    """Plane count and area per roof and compass sector of the plane's azimuth."""
    return (
        planes.withColumn("sector", compass_sector(F.col("azimuth_angle")))
        .groupBy("roof_id", "sector")
        .agg(F.count(F.lit(1)).alias("planes"), F.sum("area").alias("total_area"))
    )


def document_summary(site_models: DataFrame) -> DataFrame:
    """Per document row: buildings, planes, outline edges, penetrations, site obstructions."""
    sm = F.col("siteModel")
    buildings = sm["buildings"]

    def over_planes(measure) -> Column:
        return F.coalesce(
            F.aggregate(
                buildings,
                F.lit(0).cast("long"),
                lambda acc, b: acc
                + F.coalesce(
                    F.aggregate(
                        b["mountingPlanes"],
                        F.lit(0).cast("long"),
                        lambda a2, p: a2 + measure(p),
                    ),
                    F.lit(0).cast("long"),
                ),
            ),
            F.lit(0).cast("long"),
        )

    return site_models.select(
        F.col("id").alias("roof_id"),
        "source_file_name",
        count_or_zero(buildings).alias("building_count"),
        over_planes(lambda p: F.lit(1).cast("long")).alias("plane_count"),
        over_planes(lambda p: count_or_zero(p["polygon"]["exteriorRing"]["edges"])).alias(
            "exterior_edge_count"
        ),
        over_planes(lambda p: count_or_zero(p["penetrations"])).alias("penetration_count"),
        count_or_zero(sm["obstructions"]).alias("site_obstruction_count"),
    )


def installation_planes(site_models: DataFrame) -> DataFrame:
    """Distinct (installationId, mounting plane columns) rows."""
    return shred(site_models, INSTALLATION_PLANE, M.NULL_TOKENS)


def installation_roof_stats(site_models: DataFrame, planes: DataFrame) -> DataFrame:
    """Per installation: documents, distinct roofs, distinct planes, area and mean pitch.

    `planes` is `installation_planes(...)`. The two aggregates meet in a
    union and a second small aggregate rather than a join, so the null
    installation needs no special join condition.
    """
    docs = site_models.groupBy("installationId").agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("id").alias("roofs"),
    )
    plane_stats = planes.groupBy("installationId").agg(
        F.count(F.lit(1)).alias("planes"),
        F.sum("area").alias("total_area"),
        F.avg("pitch_angle").alias("mean_pitch"),
    )
    both = docs.unionByName(plane_stats, allowMissingColumns=True)
    return both.groupBy("installationId").agg(
        F.max("documents").alias("documents"),
        F.max("roofs").alias("roofs"),
        F.coalesce(F.max("planes"), F.lit(0)).cast("long").alias("planes"),
        F.max("total_area").alias("total_area"),
        F.max("mean_pitch").alias("mean_pitch"),
    ).filter(F.col("documents").isNotNull())


def plane_stats_by_material(planes: DataFrame) -> DataFrame:
    """Per roof material as delivered: plane count, total area, pitch range."""
    return planes.groupBy("roof_material_type").agg(
        F.count(F.lit(1)).alias("planes"),
        F.sum("area").alias("total_area"),
        F.avg("pitch_angle").alias("avg_pitch"),
        F.min("pitch_angle").alias("min_pitch"),
        F.max("pitch_angle").alias("max_pitch"),
    )


def edge_condition_counts(edges: DataFrame) -> DataFrame:
    """Per cleaned edge condition: distinct edges and distinct planes."""
    return edges.groupBy("edge_condition").agg(
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct("mounting_plane_id").alias("planes"),
    )


def top_roofs_by_area(planes: DataFrame, k: int = 10) -> DataFrame:
    """The k roofs with the largest total plane area, ranked 1..k.

    Per-roof totals are a partial aggregate; the top k is a `takeOrdered`
    that keeps k rows per task, so no task sees more than k candidates.
    """
    totals = (
        planes.groupBy("roof_id")
        .agg(ordered_sum("area").alias("total_area"), F.count(F.lit(1)).alias("plane_count"))
        .filter(F.col("total_area").isNotNull())
    )
    top = totals.orderBy(F.col("total_area").desc(), F.col("roof_id").asc()).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col("total_area").desc(), F.col("roof_id").asc())
    )
    return top.select(
        rank.cast("long").alias("rank"), "roof_id", "total_area", "plane_count"
    )


def roof_area_rollup(planes: DataFrame) -> DataFrame:
    """Plane count and area per roof, per installation and in total (a ROLLUP)."""
    rolled = planes.rollup("installationId", "roof_id").agg(
        F.count(F.lit(1)).alias("planes"),
        F.sum("area").alias("total_area"),
        F.grouping_id().alias("__level"),
    )
    level = (
        F.when(F.col("__level") == 0, "roof")
        .when(F.col("__level") == 1, "installation")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "installationId", "roof_id", "planes", "total_area"
    )


def installation_roof_rank(planes: DataFrame) -> DataFrame:
    """Roofs of each installation numbered by total plane area, largest first."""
    totals = planes.groupBy("installationId", "roof_id").agg(
        ordered_sum("area").alias("total_area")
    )
    ranked = row_number_within(
        totals,
        ["installationId"],
        [F.col("total_area").desc_nulls_last(), F.col("roof_id").asc()],
        output="roof_rank",
    )
    return ranked.select("installationId", "roof_id", "total_area", "roof_rank")


def monthly_roof_counts(site_models: DataFrame) -> DataFrame:
    """Documents, distinct roofs and installations per UTC month of creation."""
    month = F.date_format(utc_date(parse_iso_utc(F.col("dateCreated"))), "yyyy-MM")
    return (
        site_models.withColumn("month", month)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.countDistinct("id").alias("roofs"),
            F.countDistinct("installationId").alias("installations"),
        )
    )


def units_report(site_models: DataFrame) -> DataFrame:
    """Documents and distinct roofs per unit combination, exactly as delivered."""
    units = F.col("siteModel.units")
    return (
        site_models.select(
            "id",
            units["length"].alias("unit_length"),
            units["angle"].alias("unit_angle"),
            units["area"].alias("unit_area"),
        )
        .groupBy("unit_length", "unit_angle", "unit_area")
        .agg(F.count(F.lit(1)).alias("documents"), F.countDistinct("id").alias("roofs"))
    )


def approx_distinct_roofs_by_installation(
    site_models: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct roofs per installation (HyperLogLog++), exact documents."""
    return site_models.groupBy("installationId").agg(
        F.approx_count_distinct("id", rsd=relative_sd).cast("long").alias("approx_roofs"),
        F.count(F.lit(1)).alias("documents"),
    )


def approx_pitch_quantiles_by_material(planes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile pitch per roof material."""
    q = F.percentile_approx("pitch_angle", [0.5, 0.9], accuracy)
    return (
        planes.filter(F.col("pitch_angle").isNotNull())
        .groupBy("roof_material_type")
        .agg(F.count(F.lit(1)).alias("planes"), q.alias("__q"))
        .select(
            "roof_material_type",
            "planes",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
        )
    )


def version_plane_diff(site_models: DataFrame) -> DataFrame:
    """Plane ids added or removed between each roof's earliest and latest survey."""
    rows = with_created_at(site_models).select(
        "id",
        _latest_order().alias("__order"),
        F.struct(
            "dateCreated",
            "version",
            F.array_distinct(
                F.filter(
                    F.transform(all_planes(F.col("siteModel")), lambda p: p["id"]),
                    lambda i: i.isNotNull(),
                )
            ).alias("plane_ids"),
        ).alias("__row"),
    )
    ends = rows.groupBy("id").agg(
        F.min_by("__row", "__order").alias("first"),
        F.max_by("__row", "__order").alias("last"),
    )
    changed = ends.filter(
        ~(
            F.col("first.dateCreated").eqNullSafe(F.col("last.dateCreated"))
            & F.col("first.version").eqNullSafe(F.col("last.version"))
        )
    )
    first_ids = F.coalesce(F.col("first.plane_ids"), F.array().cast("array<bigint>"))
    last_ids = F.coalesce(F.col("last.plane_ids"), F.array().cast("array<bigint>"))
    changes = F.concat(
        F.transform(
            F.array_except(last_ids, first_ids),
            lambda i: F.struct(i.alias("pid"), F.lit("added").alias("change")),
        ),
        F.transform(
            F.array_except(first_ids, last_ids),
            lambda i: F.struct(i.alias("pid"), F.lit("removed").alias("change")),
        ),
    )
    return changed.select(F.col("id").alias("roof_id"), F.explode(changes).alias("c")).select(
        "roof_id", F.col("c.pid").alias("mounting_plane_id"), "c.change"
    )
