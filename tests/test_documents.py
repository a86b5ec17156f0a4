"""Folders of files, field reports, matching buildings, versions and erasure against plain Python."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from treeshred import jobs
from treeshred.functions.json_text import json_status, repeats_no_key
from treeshred.plans import erasure, matching, schema_reports
from treeshred.plans import roof_model as M
from treeshred.plans import roof_tables as R
from treeshred.plans import staging as S
from treeshred.sinks.locations import fresh_folder
from treeshred.sinks.versions import TableStore
from treeshred.sources.folder import read_folder
from treeshred.streaming import uploads

# Made-up delivered documents.
DOCUMENTS = [
    {"id": 1, "colour": None, "siteModel": {"buildings": [{"mountingPlaness": [], "mountingPlanes": []}, {"mountingPlaness": {}}]}},
    {"id": 2, "colour": {"id": 1}, "siteModel": {"buildings": [{"x": 1.0, "storeys": [{"a": 1}, {"a": True}]}, 5], "unitz": 2**70}},
    {"id": "3", "siteModel": [], "versionn": "a.b"},
]


@pytest.fixture
def deliveries(spark):
    rows = [(f"d/{i}.json", json.dumps(d)) for i, d in enumerate([*DOCUMENTS, DOCUMENTS[0]])]
    return spark.createDataFrame([*rows, ("d/9.json", "{"), ("d/9.txt", '{"b":1}')], "file_path string, content string")


def test_unknown_fields_and_their_rules(deliveries):
    found = schema_reports.unknown_field_report(deliveries, repairs=[S.KEY_TYPO, S.QUOTED_ID]).collect()
    assert {(r.path, r.files, r.places, r.rule_id) for r in found} == {
        ("colour", 3, 3, None),
        ("siteModel.buildings[].mountingPlaness", 2, 4, 1),
        ("siteModel.buildings[].x", 1, 1, None),
        ("siteModel.buildings[].storeys", 1, 1, None),
        ("siteModel.unitz", 1, 1, None),
        ("versionn", 1, 1, None),
    }


def test_proposed_renames(deliveries):
    found = schema_reports.propose_rename_rules(deliveries).collect()
    assert {tuple(r) for r in found} == {
        ("mountingPlaness", "mountingPlanes", 1, 4, 2),
        ("unitz", "units", 1, 1, 0),
        ("versionn", "version", 1, 1, 0),
    }


def test_profiles_add_up(deliveries):
    expected: dict[str, Counter] = {"places": Counter(), "documents": Counter()}

    def kinds(value, path):
        number = {int: "bigint" if isinstance(value, int) and abs(value) < 2**63 else "double", float: "double"}
        kind = {bool: "boolean", type(None): "null", str: "string", dict: "object", list: "array"} | number
        if path:
            yield path, kind[type(value)]
        for key, child in value.items() if isinstance(value, dict) else ():
            yield from kinds(child, f"{path}.{key}" if path else key)
        for child in value if isinstance(value, list) else ():
            yield from kinds(child, f"{path}[]")

    for document in [*DOCUMENTS, DOCUMENTS[0]]:
        found = Counter(kinds(document, ""))
        expected["places"] += found
        expected["documents"] += Counter(found.keys())
    rows = schema_reports.document_schema_profile(deliveries, deliveries).collect()
    assert {(r.path, r.kind): r.places for r in rows} == {k: 2 * n for k, n in expected["places"].items()}
    assert {(r.path, r.kind): r.documents for r in rows} == {k: 2 * n for k, n in expected["documents"].items()}


def test_repeated_keys_in_parts_of_large_texts(spark):
    texts = {
        '{"a":1,"b":{"c":[{"d":1},{"d":2,"e":"{x"}]}}': True,
        '{"a":1,"b":{"c":[{"d":1},{"d":2,"d":3}]}}': False,
        '{"a":" {\\"q\\":1,\\"q\\":2}","b":"x\\"{"}': True,
        '{"a\\u0062":1,"ab":2}': False,
        '[[["a"]]]': True,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for part_bytes in (3, 12, 1000):
        assert {r.t: r.ok for r in rows.select("t", repeats_no_key(F.col("t"), part_bytes).alias("ok")).collect()} == texts


@pytest.mark.parametrize("megabytes", [18, 36])
def test_repeated_keys_are_found_at_any_size(spark, megabytes):
    planes = f"repeat('{{\"id\":12,\"name\":\"abcdefghij\"}},', {megabytes * 1_000_000 // 30})"
    last = F.when(F.col("id") == 0, '{"x":1,"y":2}').otherwise('{"x":1,"x":2}')
    texts = spark.range(0, 2, 1, 2).select("id", F.concat(F.lit('{"a":{"b":['), F.expr(planes), last, F.lit("]}}")).alias("t"))
    found = {r.id: r.s for r in texts.select("id", json_status(F.col("t")).alias("s")).collect()}
    assert found == {0: "object", 1: "malformed"}


def test_folder_of_files_of_any_name(spark, tmp_path):
    contents = {"a/.hidden.json": b'{"id": 1}', "_b/c/_d %20{1}.json": b"", "é – x.json": b"\xef\xbb\xbf{}", "a/big.json": b'"' + b"x" * 5_000_000 + b'"'}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = read_folder(spark, str(tmp_path)).collect()
    assert {r.file_path: r.content.encode() for r in found} == contents
    assert all(isinstance(r.landed_at, datetime.datetime) for r in found)
    assert read_folder(spark, str(tmp_path / "_b" / "c")).count() == 1


def test_same_building_under_other_ids(spark, sf001):
    held = jobs.site_models(spark, sf001, fields=["id", "siteModel.units", "siteModel.buildings.mountingPlanes.polygon.exteriorRing.edges.startPoint"])
    held = held.dropDuplicates(["id"]).where("size(siteModel.buildings) > 0")

    def resurveyed(shift, stretch):
        """Made-up second surveys in other units: moved, each corner some centimetres off, and made longer."""

        def point(p):
            off = 0.03 * F.sin(p["x"] * 7 + p["y"])
            return F.struct(
                (p["x"] * 2.54 * (1 + stretch) + shift + off).alias("x"), (p["y"] * 2.54 - shift).alias("y"), (p["z"] * 2.54 + off).alias("z")
            )

        def plane(p):
            edges = F.transform(p["polygon"]["exteriorRing"]["edges"], lambda e: e.withField("startPoint", point(e["startPoint"])))
            return p.withField("polygon", p["polygon"].withField("exteriorRing", p["polygon"]["exteriorRing"].withField("edges", edges)))

        buildings = F.transform("siteModel.buildings", lambda b: b.withField("mountingPlanes", F.reverse(F.transform(b["mountingPlanes"], plane))))
        model = F.col("siteModel").withField("buildings", buildings).withField("units", F.col("siteModel.units").withField("length", F.lit("Centimeter")))
        return held.where("siteModel.units.length = 'inch'").withColumn("siteModel", model).withColumn("id", -F.col("id"))

    shapes = {r.roof_id for r in matching.building_shapes(held).collect()}
    inch = {r.id for r in held.where("siteModel.units.length = 'inch'").collect()} & shapes
    groups = {r.roof_id: r.group_id for r in matching.near_duplicate_roofs(held, resurveyed(900.0, 0.0)).collect()}
    assert inch and all(groups[i] == groups[-i] == min(g for r, g in groups.items() if r in (i, -i)) for i in inch)
    longer = {r.roof_id for r in matching.near_duplicate_roofs(held, resurveyed(0.0, 0.3)).collect()}
    assert not {i for i in longer if i < 0}
    assert matching.documents_to_take_over(held, resurveyed(900.0, 0.0)).join(spark.createDataFrame([(-i,) for i in inch], "id long"), "id").count() == 0
    assert matching.documents_to_take_over(held, resurveyed(0.0, 0.3)).count() == held.where("siteModel.units.length = 'inch'").count()


def test_a_broken_off_run_leaves_the_former_version(spark):
    store = TableStore(spark, fresh_folder(spark, "test-versions"))
    numbers = spark.range(5).toDF("n")
    store.publish(1, store.write({"a": numbers, "b": numbers.where("n > 9")}))
    store.write({"a": numbers.where("n > 3")})  # Written, but never published.
    assert store.versions() == [1] and store.read("a").count() == 5 and store.read("b").columns == ["n"]
    store.publish(2, store.write({"a": numbers.where("n > 3")}))
    store.publish(1, store.write({"a": numbers, "b": numbers}))
    assert store.read("a").count() == 1 and store.read("b", 1).count() == 5
    shared = store.manifest(2)
    store.publish(3, shared)
    assert store.withdraw(2) == [] and store.versions() == [1, 3] and store.read("a").count() == 1
    other = TableStore(spark, store.root)
    assert other.withdraw(3) == shared["a"]["files"]


def test_erasure_equals_tables_of_the_remaining_documents(spark, sf001):
    models = jobs.site_models(spark, sf001, list(M.TABLE_SET.values()))
    # Other installations hold made-up copies of every third document.
    copies = models.where("id % 3 = 0").withColumn("installationId", F.when(F.col("id") % 2 == 0, 5))
    models = models.unionByName(copies)
    store = TableStore(spark, fresh_folder(spark, "test-erasure"))
    erasure.write_owned_tables(store, models)
    before = store.manifest()
    assert erasure.erase_installation(store, 770000001) == 2
    after = store.manifest()
    rest = models.where("not (installationId <=> 770000001)")
    for name, spec in M.TABLE_SET.items():
        expected, found = R.table(rest, spec), store.read(name)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0, name
    assert any(set(before[name]["files"]) & set(after[name]["files"]) for name in M.TABLE_SET)
    erasure.erase_installation(store, 770000001)
    assert store.manifest() == after
    store.withdraw(1)
    assert store.read("1_roof").count() == rest.count()


def test_newest_upload_of_each_path(spark, tmp_path):
    start = datetime.datetime(2024, 1, 1)
    # Made-up uploads: path, hours until landing, hours until receipt, content.
    feed = [
        ("a.json", 1, 1, '{"id":1}'),
        ("a.json", 5, 5, '{"id":2'),
        ("a.json", 3, 6, '{"id":3}'),  # older than the one before
        ("c.json", 7, 7, '{"id":4}'),
        ("c.json", 7, 7, '{"id":5}'),
        ("c.txt", 7, 7, '{"id":6}'),
        ("b.json", 2, 74, '{"id":"7"}'),
        ("b.json", 1, 74, '{"id":8}'),  # too late
        ("a.json", 200, 200, '{"id":9}'),  # the path is forgotten by then
        ("C.json", 201, 201, '{"id":10}'),
    ]
    hours = datetime.timedelta(hours=1)
    rows = [(i, path, start + landed * hours, start + received * hours, text) for i, (path, landed, received, text) in enumerate(feed)]
    schema = "message_id long, file_path string, landed_at timestamp, received_at timestamp, content string"
    for part in (rows[:4], rows[4:8], rows[8:9], rows[9:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        found = uploads.run_newest_uploads(spark, stream, [S.QUOTED_ID], str(tmp_path / "out"), str(tmp_path / "state"))
    assert {(r.file_path, r.message_id, r.roof_id) for r in found.collect()} == {
        ("a.json", 8, 9),
        ("b.json", 6, 7),
        ("c.json", 4, 5),
        ("C.json", 9, 10),
    }
