"""Validate, repair and stage delivered document files, and parse what was staged.

Input is a DataFrame of delivered files, one row per file:
`file_path` (`<folder>/<file name>`), `landed_at` and `content` (the whole
text). Each step is a per-row column expression, so this is a map-only plan
that scales with the number of files; nothing is collected to the driver
except the small rule table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeshred.functions import json_text as J
from treeshred.plans import roof_model as M

#: The rule table is configuration; refuse anything that is not small.
MAX_RULES = 1000


def load_rules(rules: DataFrame) -> tuple[list[J.RepairRule], tuple[str, ...]]:
    """Text repairs and null tokens of a rule table (rule_id, rule_kind, json_key,
    replacement, value_type)."""
    rows = rules.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule table has more than {MAX_RULES} rows")
    return J.rules_from_rows([r.asDict() for r in rows])


def scan_documents(files: DataFrame) -> DataFrame:
    """Delivered files that count as documents (case-sensitive `.json` name)."""
    path = F.col("file_path")
    return files.filter(J.in_scope(path)).select(
        "file_path",
        J.folder(path).alias("folder"),
        J.file_name(path).alias("file_name"),
        F.char_length("content").cast("long").alias("char_count"),
    )


def assess(files: DataFrame, repairs: list[J.RepairRule]) -> DataFrame:
    """One row per in-scope file with its validity, one-line text and repairs.

    Columns: file_path, landed_at, file_name, json_status ('object', 'empty',
    'not_an_object' or 'malformed'), one_line (valid files only), changes_<id>
    per rule, staged_text (repaired one-line text), repaired, rules_fired.
    """
    path = F.col("file_path")
    scoped = files.filter(J.in_scope(path)).select(
        "file_path",
        "landed_at",
        J.file_name(path).alias("file_name"),
        "content",
        J.json_status(F.col("content")).alias("json_status"),
    )
    current = scoped.select(
        "file_path",
        "landed_at",
        "file_name",
        "json_status",
        F.when(F.col("json_status") == "object", J.one_line(F.col("content"))).alias(
            "one_line"
        ),
    )
    # Each rule is counted on the normalised text and the repairs are applied
    # as one linear chain. The rules touch disjoint keys, so the counts equal
    # those of applying them one after another; keeping every expression
    # referenced once also stops the optimizer from copying the chain when it
    # pushes later filters down.
    text = F.col("one_line")
    repaired_text = text
    for rule in repairs:
        repaired_text = rule.apply(repaired_text)
    current = current.select(
        "*",
        *[rule.count(text).alias(f"changes_{rule.rule_id}") for rule in repairs],
    )
    any_change = (
        F.greatest(F.lit(0), *[F.col(f"changes_{r.rule_id}") for r in repairs]) > 0
        if repairs
        else F.lit(False)
    )
    current = current.withColumn(
        "__text", F.when(any_change, repaired_text).otherwise(text)
    )
    fired = [
        F.when(F.col(f"changes_{r.rule_id}") > 0, F.lit(str(r.rule_id))) for r in repairs
    ]
    repaired = any_change
    return current.select(
        "file_path",
        "landed_at",
        "file_name",
        "json_status",
        "one_line",
        *[f"changes_{r.rule_id}" for r in repairs],
        F.col("__text").alias("staged_text"),
        F.when(F.col("json_status") == "object", repaired).alias("repaired"),
        F.when(F.col("json_status") == "object", F.concat_ws(",", *fired)).alias(
            "rules_fired"
        ),
    )


def staged_name(file_name: Column, repaired: Column) -> Column:
    """The file name, or the text before its first '.' plus '_fixed.json' if repaired."""
    return F.when(
        repaired, F.concat(F.substring_index(file_name, ".", 1), F.lit("_fixed.json"))
    ).otherwise(file_name)


def quarantine_malformed(files: DataFrame) -> DataFrame:
    """In-scope files that are not one JSON object, with the reason."""
    path = F.col("file_path")
    return (
        files.filter(J.in_scope(path))
        .select(
            "file_path",
            J.file_name(path).alias("file_name"),
            J.json_status(F.col("content")).alias("reason"),
        )
        .filter(F.col("reason") != "object")
    )


def normalize_json_text(files: DataFrame) -> DataFrame:
    """Valid in-scope documents rewritten on one line, unrepaired."""
    return assess(files, []).filter(F.col("json_status") == "object").select(
        "file_path", "one_line"
    )


def repair_documents(files: DataFrame, repairs: list[J.RepairRule]) -> DataFrame:
    """(file_path, rule_id, changes) for every valid file and rule that changed it."""
    assessed = assess(files, repairs).filter(F.col("json_status") == "object")
    if not repairs:
        return assessed.select(
            "file_path", F.lit(None).cast("long").alias("rule_id"), F.lit(0).cast("long").alias("changes")
        ).limit(0)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.rule_id).cast("long").alias("rule_id"),
                    F.col(f"changes_{r.rule_id}").alias("changes"),
                )
                for r in repairs
            ]
        )
    ).alias("r")
    return (
        assessed.select("file_path", per_rule)
        .select("file_path", "r.rule_id", "r.changes")
        .filter(F.col("changes") > 0)
    )


def stage_documents(files: DataFrame, repairs: list[J.RepairRule]) -> DataFrame:
    """Valid documents, repaired, on one line under their staged name.

    Columns: file_path, landed_at, staged_name, repaired, rules_fired,
    roof_id (top-level integer id or null), staged_text.
    """
    assessed = assess(files, repairs).filter(F.col("json_status") == "object")
    return assessed.select(
        "file_path",
        "landed_at",
        staged_name(F.col("file_name"), F.col("repaired")).alias("staged_name"),
        "repaired",
        "rules_fired",
        J.top_level_long(F.col("staged_text")).alias("roof_id"),
        "staged_text",
    )


def ingest_audit(files: DataFrame, repairs: list[J.RepairRule]) -> DataFrame:
    """Outcome of every in-scope file: staged, fixed or skipped, rules and reason."""
    assessed = assess(files, repairs)
    valid = F.col("json_status") == "object"
    return assessed.select(
        "file_path",
        F.when(~valid, F.lit("skipped"))
        .when(F.col("repaired"), F.lit("fixed"))
        .otherwise(F.lit("staged"))
        .alias("status"),
        F.when(valid, staged_name(F.col("file_name"), F.col("repaired"))).alias(
            "staged_name"
        ),
        "rules_fired",
        F.when(~valid, F.col("json_status")).alias("reason"),
    )


def parse_staged(staged: DataFrame, schema: T.StructType = M.DOCUMENT) -> DataFrame:
    """Staged documents read under the declared schema, tagged with the staged name.

    Unknown fields are dropped, missing ones are null, and a wrongly typed
    value becomes null without losing the rest of the document.
    """
    doc = F.from_json(F.col("staged_text"), schema, {"mode": "PERMISSIVE"})
    return staged.select(doc.alias("__doc"), "staged_name").select(
        *[F.col(f"__doc.{f.name}").alias(f.name) for f in schema.fields],
        F.col("staged_name").alias("source_file_name"),
    )


def read_with_schema(staged: DataFrame) -> DataFrame:
    """Per staged document: top-level fields and counts of buildings, planes and null pitches."""
    parsed = parse_staged(staged)
    buildings = F.col("siteModel.buildings")
    planes = F.flatten(
        F.transform(buildings, lambda b: F.coalesce(b["mountingPlanes"], F.array()))
    )
    return parsed.select(
        "source_file_name",
        "id",
        "installationId",
        "dateCreated",
        "version",
        "externalSiteModelSourceId",
        F.when(buildings.isNotNull(), F.size(buildings).cast("long")).alias(
            "building_count"
        ),
        F.when(buildings.isNotNull(), F.size(planes).cast("long")).alias("plane_count"),
        F.when(
            buildings.isNotNull(),
            F.size(F.filter(planes, lambda p: p["pitchAngle"].isNull())).cast("long"),
        ).alias("null_pitch_count"),
    )


# The four known defects of delivered roof files, as fixed repairs.
KEY_TYPO = J.RepairRule(1, "rename_key", "mountingPlaness", "mountingPlanes")
QUOTED_PITCH = J.RepairRule(2, "unquote_number", "pitchAngle", value_type="double")
QUOTED_AZIMUTH = J.RepairRule(3, "unquote_number", "azimuthAngle", value_type="double")
QUOTED_ID = J.RepairRule(4, "unquote_number", "id", value_type="long")


def repair_key_typo(files: DataFrame, rule: J.RepairRule = KEY_TYPO) -> DataFrame:
    """Valid documents with the misspelt key: keys renamed and planes recovered."""
    from treeshred.functions.json_walk import elements_under_key

    assessed = assess(files, [rule]).filter(
        (F.col("json_status") == "object") & (F.col(f"changes_{rule.rule_id}") > 0)
    )
    return assessed.select(
        "file_path",
        F.col(f"changes_{rule.rule_id}").alias("renamed"),
        elements_under_key(F.col("one_line"), rule.key).alias("planes_recovered"),
    )


def repair_quoted_number(files: DataFrame, rule: J.RepairRule) -> DataFrame:
    """Valid documents where `rule` unquoted numbers: how many, and their sum.

    The sum is a double for double rules and a long (`id_sum`) for long rules.
    """
    text = J.one_line(F.col("content"))
    valid = files.filter(J.in_scope(F.col("file_path"))).filter(
        J.json_status(F.col("content")) == "object"
    )
    values = valid.select("file_path", rule.repaired_values(text).alias("v"))
    integer = rule.value_type == "long"
    cast = "long" if integer else "double"
    total = F.aggregate(
        F.transform("v", lambda x: x.cast(cast)),
        F.lit(0).cast(cast),
        lambda acc, x: acc + x,
    )
    return values.filter(F.size("v") > 0).select(
        "file_path",
        F.size("v").cast("long").alias("repaired"),
        total.alias("id_sum" if integer else "value_sum"),
    )
