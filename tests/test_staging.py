"""Validation, normalisation and repair of delivered files against a plain-Python oracle."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from treeshred.functions import json_text as J
from treeshred.plans import staging as S

RULES = [S.KEY_TYPO, S.QUOTED_PITCH, S.QUOTED_AZIMUTH, S.QUOTED_ID]

# Made-up delivered files covering valid, dirty and broken content.
CASES = {
    "landing/d1/ok.json": '{"id": 1, "siteModel": {"buildings": []}}',
    "landing/d1/pretty.json": '{\n  "id": 2,\n  "a": [1,\n 2]\n}\n',
    "landing/d1/typo.json": '{"id":3,"siteModel":{"buildings":[{"mountingPlaness":[{"id":0},{"id":1}]}]},"note":"mountingPlaness"}',
    "landing/d1/quoted.json": '{"id":"33","x":{"pitchAngle":"18.5","azimuthAngle":"357.0","id":"007"},"y":{"pitchAngle":"n/a","id":" 12"}}',
    "landing/d1/inner.json": '{"id":4,"text":"a,\\"pitchAngle\\":\\"3\\""}',
    "landing/d1/negzero.json": '{"id":"-0","big":{"id":"9223372036854775808"}}',
    "landing/d1/truncated.json": '{"id": 5, "siteModel": {"build',
    "landing/d1/trailing.json": '{"id": 6} EOF',
    "landing/d1/two.json": '{"id": 7}{"id": 8}',
    "landing/d1/empty.json": "",
    "landing/d1/blank.json": "  \n ",
    "landing/d1/bom.json": '﻿{"id": 9}',
    "landing/d1/nan.json": '{"id": 10, "a": NaN}',
    "landing/d1/repeat.json": '{"id": 11, "id": 12}',
    "landing/d1/null.json": "null",
    "landing/d1/array.json": "[1, 2]",
    "landing/d1/string.json": '"roof"',
    "landing/d1/a.b.c.json": '{"id":"5"}',
    "landing/d1/upper.JSON": '{"id": 13}',
    "landing/d1/backup.json.bak": '{"id": 14}',
    "landing/d1/notes_1.md": "# notes",
}


class _Duplicate(ValueError):
    pass


def _strict_loads(text: str):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise _Duplicate("repeated key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)


def expected_reason(text: str) -> str:
    if text.strip() == "":
        return "empty"
    try:
        value = _strict_loads(text)
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "not_an_object"


def _is_number(s: str, integer: bool) -> bool:
    import re

    if integer:
        return bool(re.fullmatch(r"-?(0|[1-9][0-9]*)", s)) and -(2**63) <= int(s) < 2**63
    return bool(re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", s))


def expected_repair(value):
    """(repaired value, {rule_id: changes}) by walking the parsed document."""
    counts = {r.rule_id: 0 for r in RULES}

    def walk(node):
        if isinstance(node, list):
            return [walk(v) for v in node]
        if not isinstance(node, dict):
            return node
        out = {}
        for k, v in node.items():
            if k == "mountingPlaness":
                counts[1] += 1
                k = "mountingPlanes"
            for rule in RULES[1:]:
                if k == rule.key and isinstance(v, str) and _is_number(v, rule.value_type == "long"):
                    counts[rule.rule_id] += 1
                    v = int(v) if rule.value_type == "long" else float(v)
            out[k] = walk(v)
        return out

    return walk(value), counts


@pytest.fixture(scope="module")
def files(spark):
    landed = datetime.datetime(2023, 1, 1)
    rows = [(p, landed, c) for p, c in CASES.items()]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, content string")


def test_scan_keeps_only_case_sensitive_json_names(files):
    got = {r.file_name for r in S.scan_documents(files).collect()}
    want = {p.rsplit("/", 1)[1] for p in CASES if p.rsplit("/", 1)[1].endswith(".json")}
    assert got == want


def test_quarantine_reasons_match_strict_parser(files):
    got = {r.file_path: r.reason for r in S.quarantine_malformed(files).collect()}
    want = {
        p: expected_reason(c)
        for p, c in CASES.items()
        if p.endswith(".json") and expected_reason(c) != "object"
    }
    assert got == want


def test_staged_and_quarantined_partition_in_scope_files(files):
    staged = {r.file_path for r in S.stage_documents(files, RULES).collect()}
    skipped = {r.file_path for r in S.quarantine_malformed(files).collect()}
    assert staged.isdisjoint(skipped)
    assert staged | skipped == {p for p in CASES if p.endswith(".json")}


def test_staged_text_is_one_line_repaired_document(files):
    for row in S.stage_documents(files, RULES).collect():
        assert "\n" not in row.staged_text and "\r" not in row.staged_text
        original = _strict_loads(CASES[row.file_path])
        repaired, counts = expected_repair(original)
        assert json.loads(row.staged_text) == repaired, row.file_path
        assert row.repaired == any(counts.values())
        name = row.file_path.rsplit("/", 1)[1]
        want_name = name.split(".")[0] + "_fixed.json" if row.repaired else name
        assert row.staged_name == want_name
        top = repaired.get("id")
        want_id = top if isinstance(top, int) and not isinstance(top, bool) and -(2**63) <= top < 2**63 else None
        assert row.roof_id == want_id, row.file_path


def test_rule_counts_match_tree_walk(files):
    got = {(r.file_path, r.rule_id): r.changes for r in S.repair_documents(files, RULES).collect()}
    want = {}
    for p, c in CASES.items():
        if p.endswith(".json") and expected_reason(c) == "object":
            _, counts = expected_repair(_strict_loads(c))
            want.update({(p, k): v for k, v in counts.items() if v})
    assert got == want


def test_audit_statuses(files):
    rows = {r.file_path: r for r in S.ingest_audit(files, RULES).collect()}
    assert rows["landing/d1/ok.json"].status == "staged"
    assert rows["landing/d1/ok.json"].rules_fired == ""
    assert rows["landing/d1/quoted.json"].status == "fixed"
    assert rows["landing/d1/quoted.json"].rules_fired == "2,3,4"
    assert rows["landing/d1/trailing.json"].status == "skipped"
    assert rows["landing/d1/trailing.json"].rules_fired is None
    assert rows["landing/d1/trailing.json"].reason == "malformed"
    assert rows["landing/d1/a.b.c.json"].staged_name == "a_fixed.json"


def test_key_typo_counts_recovered_planes(files):
    rows = {r.file_path: r for r in S.repair_key_typo(files).collect()}
    assert set(rows) == {"landing/d1/typo.json"}
    assert rows["landing/d1/typo.json"].renamed == 1
    assert rows["landing/d1/typo.json"].planes_recovered == 2


def test_quoted_number_sums(files):
    pitch = {r.file_path: (r.repaired, r.value_sum) for r in S.repair_quoted_number(files, S.QUOTED_PITCH).collect()}
    assert pitch == {"landing/d1/quoted.json": (1, 18.5)}
    ids = {r.file_path: (r.repaired, r.id_sum) for r in S.repair_quoted_number(files, S.QUOTED_ID).collect()}
    assert ids == {"landing/d1/quoted.json": (1, 33), "landing/d1/negzero.json": (1, 0), "landing/d1/a.b.c.json": (1, 5)}


def test_normalising_twice_keeps_the_value(files, spark):
    once = S.normalize_json_text(files)
    twice = once.select("file_path", J.one_line(F.col("one_line")).alias("again"))
    for row in once.join(twice, "file_path").collect():
        assert json.loads(row.one_line) == json.loads(row.again) == _strict_loads(CASES[row.file_path])
