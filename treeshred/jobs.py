"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the input tables as
Parquet (`survey_files`, `survey_feed`, `site_models`, `partner_models`, `repair_rules`, and
for the generic shredding demo `customer`, `orders`, `lineitem`) and returns a DataFrame.
Jobs that must write (staging, CSV and Parquet sinks, streams) write under a
fresh folder in the session's `spark.checkpoint.dir` and return what they
read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from treeshred.operators.flatten import scalar_paths
from treeshred.operators.shred import TableSpec
from treeshred.plans import analytics as A
from treeshred.plans import checks as C
from treeshred.plans import roof_model as M
from treeshred.plans import roof_tables as R
from treeshred.plans import staging as S
from treeshred.plans import surveys as V
from treeshred.sources.tables import read_for_specs, read_table, spread


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------


def site_models(
    spark: SparkSession,
    tables_dir: str,
    specs: Sequence[TableSpec] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """The parsed documents, with only the nested fields that `specs` and `fields` reach."""
    return spread(
        read_for_specs(spark, tables_dir, "site_models", M.SITE_MODELS, specs, fields)
    )


#: What names a document and orders the deliveries of one roof.
DELIVERY = ("id", "installationId", "version", "dateCreated", "source_file_name")
_PLANE = "siteModel.buildings.mountingPlanes"
_RING_POINTS = tuple(f"{_PLANE}.polygon.exteriorRing.edges.{p}" for p in ("startPoint", "endPoint"))


def survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "survey_files"))


def survey_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "survey_feed"))


def repair_rules(spark: SparkSession, tables_dir: str):
    return S.load_rules(read_table(spark, tables_dir, "repair_rules"))


def _shredded(spec: TableSpec):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return R.table(site_models(spark, tables_dir, [spec]), spec)

    job.__name__ = spec.name
    job.__doc__ = f"Flat table {spec.name} over site_models."
    return job


# --------------------------------------------------------------------------
# Flat tables of the parsed documents
# --------------------------------------------------------------------------

roof = _shredded(M.ROOF)
mounting_plane = _shredded(M.MOUNTING_PLANE)
penetration = _shredded(M.PENETRATION_TABLE)
penetration_ring_edge = _shredded(M.PENETRATION_RING_EDGE)
exterior_ring_edge = _shredded(M.EXTERIOR_RING_EDGE)
interior_ring_edge = _shredded(M.INTERIOR_RING_EDGE)
obstruction = _shredded(M.OBSTRUCTION_TABLE)
obstruction_ring_edge = _shredded(M.OBSTRUCTION_RING_EDGE)
mounting_plane_keyed = _shredded(M.MOUNTING_PLANE_KEYED)
penetration_keyed = _shredded(M.PENETRATION_KEYED)
penetration_ring_edge_keyed = _shredded(M.PENETRATION_RING_EDGE_KEYED)
exterior_ring_edge_keyed = _shredded(M.EXTERIOR_RING_EDGE_KEYED)
interior_ring_edge_keyed = _shredded(M.INTERIOR_RING_EDGE_KEYED)
obstruction_ring_edge_keyed = _shredded(M.OBSTRUCTION_RING_EDGE_KEYED)
building = _shredded(M.BUILDING_TABLE)
building_outline_edge = _shredded(M.BUILDING_OUTLINE_EDGE)
plane_obstruction = _shredded(M.PLANE_OBSTRUCTION)


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outer ring edge rows, every row kept, with null tokens turned into nulls."""
    return R.null_sentinels_exterior_edges(
        site_models(spark, tables_dir, [M.EXTERIOR_RING_EDGE])
    )


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalar leaves of each document's site model as snake_case columns."""
    arrays = ["siteModel.buildings.*", "siteModel.obstructions.*"]
    return R.flatten_site_model(
        site_models(spark, tables_dir, fields=["id", *scalar_paths(M.SITE_MODEL, "siteModel"), *arrays])
    )


# --------------------------------------------------------------------------
# Delivered files: validation, repair, staging
# --------------------------------------------------------------------------


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.scan_documents(survey_files(spark, tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.quarantine_malformed(survey_files(spark, tables_dir))


def normalize_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.normalize_json_text(survey_files(spark, tables_dir))


def repair_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    repairs, _ = repair_rules(spark, tables_dir)
    return S.repair_documents(survey_files(spark, tables_dir), repairs)


def repair_key_typo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.repair_key_typo(survey_files(spark, tables_dir))


def repair_quoted_pitch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.repair_quoted_number(survey_files(spark, tables_dir), S.QUOTED_PITCH)


def repair_quoted_azimuth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.repair_quoted_number(survey_files(spark, tables_dir), S.QUOTED_AZIMUTH)


def repair_quoted_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.repair_quoted_number(survey_files(spark, tables_dir), S.QUOTED_ID)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    repairs, _ = repair_rules(spark, tables_dir)
    return S.ingest_audit(survey_files(spark, tables_dir), repairs)


def staged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged documents as a lazy plan (not written)."""
    repairs, _ = repair_rules(spark, tables_dir)
    return S.stage_documents(survey_files(spark, tables_dir), repairs)


def stage_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage valid documents into their own folder and read them back."""
    from treeshred.sinks.files import write_parquet
    from treeshred.sinks.locations import fresh_folder

    path = write_parquet(
        staged_documents(spark, tables_dir), fresh_folder(spark, "staged")
    )
    return spark.read.parquet(path).select(
        "file_path", "staged_name", "repaired", "roof_id", "staged_text"
    )


def read_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_with_schema(_staged_written(spark, tables_dir))


# --------------------------------------------------------------------------
# Reports and checks over the parsed documents
# --------------------------------------------------------------------------


def _planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.table(site_models(spark, tables_dir, [M.MOUNTING_PLANE]), M.MOUNTING_PLANE)


def _installation_planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installation_planes(site_models(spark, tables_dir, [A.INSTALLATION_PLANE]))


def parse_date_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parse_date_created(
        site_models(spark, tables_dir, fields=DELIVERY)
    )


def latest_roof_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_roof_version(
        site_models(spark, tables_dir, fields=[*DELIVERY, f"{_PLANE}.*"])
    )


def current_mounting_planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.current_mounting_planes(
        site_models(spark, tables_dir, [M.MOUNTING_PLANE], DELIVERY)
    )


def roof_area_by_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.roof_area_by_orientation(_planes(spark, tables_dir))


def document_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    counted = [
        f"{_PLANE}.polygon.exteriorRing.edges.*",
        f"{_PLANE}.penetrations.*",
        "siteModel.obstructions.*",
    ]
    return A.document_summary(site_models(spark, tables_dir, fields=[*DELIVERY, *counted]))


def installation_roof_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installation_roof_stats(
        site_models(spark, tables_dir, fields=DELIVERY), _installation_planes(spark, tables_dir)
    )


def plane_stats_by_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plane_stats_by_material(_planes(spark, tables_dir))


def edge_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.edge_condition_counts(exterior_ring_edge(spark, tables_dir))


def top_roofs_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_roofs_by_area(_planes(spark, tables_dir))


def roof_area_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.roof_area_rollup(_installation_planes(spark, tables_dir))


def installation_roof_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installation_roof_rank(_installation_planes(spark, tables_dir))


def monthly_roof_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_roof_counts(
        site_models(spark, tables_dir, fields=DELIVERY)
    )


def units_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.units_report(
        site_models(spark, tables_dir, fields=["id", "siteModel.units"])
    )


def approx_distinct_roofs_by_installation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_roofs_by_installation(
        site_models(spark, tables_dir, fields=DELIVERY)
    )


def approx_pitch_quantiles_by_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_pitch_quantiles_by_material(_planes(spark, tables_dir))


def version_plane_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.version_plane_diff(
        site_models(spark, tables_dir, fields=[*DELIVERY, f"{_PLANE}.id"])
    )


def declared_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = M.DECLARED_KEYS.keys()
    specs = {name: M.TABLE_SET[name] for name in names}
    sm = site_models(spark, tables_dir, list(specs.values()))
    return C.declared_key_check(
        {name: R.table(sm, spec) for name, spec in specs.items()}, M.DECLARED_KEYS
    )


def penetration_obstruction_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = [
        f"{_PLANE}.id",
        f"{_PLANE}.penetrations.id",
        f"{_PLANE}.penetrations.obstructionId",
        "siteModel.obstructions.id",
    ]
    return C.penetration_obstruction_orphans(site_models(spark, tables_dir, fields=["id", *links]))


def ring_closure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ring_closure_check(
        site_models(spark, tables_dir, fields=["id", f"{_PLANE}.id", *_RING_POINTS])
    )


def plane_area_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    measured = [
        "siteModel.units",
        f"{_PLANE}.id",
        f"{_PLANE}.area",
        f"{_PLANE}.polygon.exteriorRing.edges.startPoint",
        f"{_PLANE}.polygon.interiorRings.edges.startPoint",
    ]
    return C.plane_area_check(site_models(spark, tables_dir, fields=["id", *measured]))


def total_roof_area_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = ["siteModel.buildings.totalRoofArea", f"{_PLANE}.id", f"{_PLANE}.area"]
    return C.total_roof_area_check(site_models(spark, tables_dir, fields=["id", *totals]))


def null_sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.null_sentinel_profile(site_models(spark, tables_dir, [M.EXTERIOR_RING_EDGE]))


def shared_edge_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.shared_edge_adjacency(
        site_models(spark, tables_dir, fields=["id", f"{_PLANE}.id", *_RING_POINTS])
    )


def roof_face_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.roof_face_components(
        site_models(spark, tables_dir, fields=[*DELIVERY, f"{_PLANE}.id", *_RING_POINTS])
    )


def roof_survey_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.roof_survey_history(site_models(spark, tables_dir, [M.MOUNTING_PLANE], DELIVERY))


def roof_edge_takeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    rings = [
        f"{_PLANE}.polygon.{ring}.edges.{field}"
        for ring in ("exteriorRing", "interiorRings")
        for field in ("startPoint", "endPoint", "edgeCondition")
    ]
    return V.roof_edge_takeoff(
        site_models(spark, tables_dir, fields=[*DELIVERY, "siteModel.units.length", *rings])
    )


def plane_horizon_obstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    seen = [f"siteModel.obstructions.{f}" for f in ("id", "center", "ring.edges.startPoint")]
    return V.plane_horizon_obstruction(
        site_models(spark, tables_dir, fields=["id", f"{_PLANE}.id", f"{_PLANE}.centroid", *seen])
    )


# --------------------------------------------------------------------------
# Whole ingest, sinks and reports over staged documents
# --------------------------------------------------------------------------


def _staged_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.sinks.files import write_parquet
    from treeshred.sinks.locations import fresh_folder

    path = write_parquet(staged_documents(spark, tables_dir), fresh_folder(spark, "staged"))
    return spark.read.parquet(path)


def ingest_survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole ingest into a fresh folder; row counts of the eight CSV tables."""
    from treeshred.plans import ingest as I
    from treeshred.sinks.locations import fresh_folder

    repairs, tokens = repair_rules(spark, tables_dir)
    result = I.ingest(
        spark, survey_files(spark, tables_dir), repairs, fresh_folder(spark, "ingest"), tokens
    )
    return I.written_row_counts(spark, result.tables, "csv")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mounting plane table as CSV and read it back under its schema."""
    from treeshred.sinks.files import read_csv
    from treeshred.sinks.files import write_csv as write
    from treeshred.sinks.locations import fresh_folder

    table = mounting_plane(spark, tables_dir)
    path = write(table, fresh_folder(spark, "csv"))
    return read_csv(spark, path, table.schema)


def _written_table_set(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    from treeshred.plans import ingest as I
    from treeshred.sinks.files import write_table_set
    from treeshred.sinks.locations import fresh_folder

    # All eight tables start from one kept copy of the nested fields they need.
    parsed = site_models(spark, tables_dir, list(M.TABLE_SET.values())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {name: R.table(parsed, spec) for name, spec in M.TABLE_SET.items()}
        paths = write_table_set(tables, fresh_folder(spark, f"tables-{fmt}"), fmt=fmt)
    finally:
        parsed.unpersist()
    return I.written_row_counts(spark, paths, fmt)


def write_table_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight flat tables as CSV folders; row counts read back."""
    return _written_table_set(spark, tables_dir, "csv")


def write_parquet_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight flat tables as Parquet folders; row counts read back."""
    return _written_table_set(spark, tables_dir, "parquet")


#: The ends of the periods that the first versions of the tables cover.
YEARS = ("2022-01-01", "2023-01-01")


def publish_table_versions(spark: SparkSession, tables_dir: str, until: Sequence[str] = YEARS) -> DataFrame:
    """Publish the flat tables of all documents created before each date, then of all; row counts."""
    from functools import reduce

    from pyspark.sql import functions as F

    from treeshred.sinks.locations import fresh_folder
    from treeshred.sinks.versions import TableStore

    dated = A.with_created_at(site_models(spark, tables_dir, list(M.TABLE_SET.values()), DELIVERY))
    store = TableStore(spark, fresh_folder(spark, "published"))
    periods = [F.col("created_at") < F.lit(f"{day} 00:00:00+00:00").cast("timestamp") for day in until]
    for version, wanted in enumerate([*periods, F.lit(True)], 1):
        tables = {name: R.table(dated.where(wanted), spec) for name, spec in M.TABLE_SET.items()}
        store.publish(version, store.write(tables))
    counts = [
        store.row_counts(version).select(F.lit(version).cast("long").alias("version"), "table_name", "row_count")
        for version in store.versions()
    ]
    return reduce(DataFrame.union, counts)


def erase_installation(spark: SparkSession, tables_dir: str, installation_id: int = 770000001) -> DataFrame:
    """Write the flat tables, remove one installation from them; rows before and after."""
    from pyspark.sql import functions as F

    from treeshred.plans import erasure
    from treeshred.sinks.locations import fresh_folder, written
    from treeshred.sinks.versions import TableStore

    store = TableStore(spark, fresh_folder(spark, "erasure"))
    documents = site_models(spark, tables_dir, list(M.TABLE_SET.values()), ["installationId"])
    erasure.write_owned_tables(store, documents, version=1)
    before = written(store.row_counts(1).withColumnRenamed("row_count", "rows_before"), "rows-before")
    version = erasure.erase_installation(store, installation_id)
    store.withdraw(1)
    after = store.row_counts(version).withColumnRenamed("row_count", "rows_after")
    removed = (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    tables = before.join(after, "table_name").where(F.col("table_name").isin(*M.TABLE_SET))
    return tables.select("table_name", "rows_before", removed, "rows_after")


def document_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of all delivered documents with the kinds of values it holds."""
    from treeshred.plans import schema_reports

    return schema_reports.document_schema_profile(survey_files(spark, tables_dir), survey_feed(spark, tables_dir))


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of delivered documents that parsing drops, with the rule that saves them."""
    from treeshred.plans import schema_reports

    repairs, _ = repair_rules(spark, tables_dir)
    return schema_reports.unknown_field_report(
        survey_files(spark, tables_dir), survey_feed(spark, tables_dir), repairs=repairs
    )


def propose_rename_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared fields that misspelt keys of delivered documents probably stand for."""
    from treeshred.plans import schema_reports

    return schema_reports.propose_rename_rules(survey_files(spark, tables_dir), survey_feed(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.plans import ingest as I

    return I.late_file_report(_staged_written(spark, tables_dir))


def duplicate_document_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.plans import ingest as I

    return I.duplicate_document_files(_staged_written(spark, tables_dir))


def schema_type_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.plans import ingest as I

    return I.schema_type_mismatch_report(_staged_written(spark, tables_dir))


def infer_exemplar_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema inferred from the first valid document (smallest file_path)."""
    from treeshred.plans import ingest as I

    files = survey_files(spark, tables_dir)
    return I.infer_exemplar_schema(spark, files, I.first_valid_path(files))


def upsert_latest_roofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge staged deliveries, a landing month at a time, into a roof-keyed table."""
    from pyspark.sql import functions as F

    from treeshred.plans import upsert as U
    from treeshred.sinks.locations import fresh_folder

    staged = _staged_written(spark, tables_dir)
    candidates = U.candidates(staged)
    target = fresh_folder(spark, "roofs")
    # Deliveries are merged in two halves (odd and even landing months) to
    # exercise the incremental merge; the result equals a single merge.
    month = F.month("landed_at") % 2
    out = U.upsert(spark, target, 0, candidates.filter(month == 0))
    out = U.upsert(spark, target, 1, candidates.filter(month == 1))
    return U.current_roofs(spark, out)


def shred_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.plans import orders as O

    return O.shred_order_documents(
        read_table(spark, tables_dir, "customer"),
        read_table(spark, tables_dir, "orders"),
        read_table(spark, tables_dir, "lineitem"),
    )


# --------------------------------------------------------------------------
# Streaming jobs over the landing feed
# --------------------------------------------------------------------------


def _landing_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = 100) -> DataFrame:
    from treeshred.streaming.landing import read_landing_stream

    # As a pattern, the path may be one file or a folder of part files.
    stream = read_landing_stream(spark, f"{tables_dir.rstrip('/')}/survey_files.parque[t]", files_per_batch=files_per_batch)
    return spread(stream)


def incremental_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered files through staging and shredding; row counts per table."""
    from treeshred.sinks.locations import fresh_folder
    from treeshred.streaming import ingest_stream as IS

    repairs, tokens = repair_rules(spark, tables_dir)
    run = fresh_folder(spark, "incremental")
    IS.run_incremental_ingest(
        spark, _landing_stream(spark, tables_dir), repairs, tokens, f"{run}/out", f"{run}/checkpoints"
    )
    return IS.row_counts(spark, f"{run}/out")


def stream_landing_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.sinks.locations import fresh_folder
    from treeshred.streaming import monitoring

    repairs, _ = repair_rules(spark, tables_dir)
    run = fresh_folder(spark, "landing-counts")
    return monitoring.run_landing_status_counts(
        spark, _landing_stream(spark, tables_dir), repairs, f"{run}/out", f"{run}/checkpoint"
    )


def stream_dedupe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.sinks.locations import fresh_folder
    from treeshred.streaming import monitoring

    repairs, _ = repair_rules(spark, tables_dir)
    run = fresh_folder(spark, "dedupe")
    return monitoring.run_dedupe_documents(
        spark, _landing_stream(spark, tables_dir), repairs, f"{run}/out", f"{run}/checkpoint"
    )


def stream_windowed_plane_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.sinks.locations import fresh_folder
    from treeshred.streaming import monitoring

    run = fresh_folder(spark, "hourly-planes")
    return monitoring.run_windowed_plane_counts(
        spark, _landing_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint"
    )


# --------------------------------------------------------------------------
# Geometry matching and learning
# --------------------------------------------------------------------------


_OUTLINES = ("id", "siteModel.units.length", f"{_PLANE}.polygon.exteriorRing.edges.startPoint")


def near_duplicate_roofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roofs that show the same building as another roof id, in groups."""
    from treeshred.plans import matching

    return matching.near_duplicate_roofs(site_models(spark, tables_dir, fields=_OUTLINES))


def take_over_partner_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat tables with the partner's buildings that are not held yet; rows added."""
    from pyspark.sql import functions as F

    from treeshred.plans import matching
    from treeshred.sinks.locations import fresh_folder, written
    from treeshred.sinks.versions import TableStore

    specs = list(M.TABLE_SET.values())
    held = site_models(spark, tables_dir, specs)
    offered = read_for_specs(spark, tables_dir, "partner_models", M.SITE_MODELS, specs)
    taken = matching.documents_to_take_over(site_models(spark, tables_dir, fields=_OUTLINES), offered)
    together = held.unionByName(written(taken, "taken-over"))
    store = TableStore(spark, fresh_folder(spark, "takeover"))
    for version, documents in ((1, held), (2, together)):
        store.publish(version, store.write({name: R.table(documents, spec) for name, spec in M.TABLE_SET.items()}))
    before = store.row_counts(1).withColumnRenamed("row_count", "rows_before")
    after = store.row_counts(2).withColumnRenamed("row_count", "rows_after")
    added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return before.join(after, "table_name").select("table_name", "rows_before", added, "rows_after")


def edge_condition_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from treeshred.plans import geometry_ml as G

    return G.edge_condition_classifier(site_models(spark, tables_dir, [G.EDGE_WITH_PLANE]))
