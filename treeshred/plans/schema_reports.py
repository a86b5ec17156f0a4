"""Compare the fields of delivered documents with the declared schema.

Parsing drops fields that the schema lacks without a word. These reports show them, the
rename rules that would save misspelt ones, and every field that documents have at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeshred.functions import json_text as J
from treeshred.functions.json_walk import fields_and_kinds, tally, unknown_fields
from treeshred.plans import roof_model as M


def valid_documents(*deliveries: DataFrame) -> DataFrame:
    """The content of every in-scope delivery that is one JSON object, repeated ones included."""
    every = reduce(DataFrame.union, [files.select("file_path", "content") for files in deliveries])
    valid = J.in_scope(F.col("file_path")) & (J.json_status(F.col("content")) == "object")
    return every.where(valid).select("content")


def document_schema_profile(*deliveries: DataFrame) -> DataFrame:
    """(path, kind, documents, places) of every value in the delivered documents.

    Profiles of two sets of files add up to the profile of both, so a feed can be
    profiled day by day.
    """
    return tally(valid_documents(*deliveries), fields_and_kinds, ["path", "kind"])


def unknown_field_report(
    *deliveries: DataFrame, repairs: list[J.RepairRule], schema: T.StructType = M.DOCUMENT
) -> DataFrame:
    """(path, files, places, rule_id) of every field that `schema` lacks.

    rule_id is the first of `repairs` that renames the field; without one it is lost.
    """
    find = unknown_fields(schema)

    def with_path(document):
        return ((f"{place}.{key}" if place else key, key) for place, key, _ in find(document))

    found = tally(valid_documents(*deliveries), with_path, ["path", "key"])
    renames = {r.key: r.rule_id for r in sorted(repairs, key=lambda r: -r.rule_id) if r.kind == "rename_key"}
    rule = F.coalesce(*[F.when(F.col("key") == key, F.lit(rule_id)) for key, rule_id in renames.items()], F.lit(None))
    return found.groupBy("path").agg(
        F.sum("documents").alias("files"), F.sum("places").alias("places"), F.min(rule.cast("long")).alias("rule_id")
    )


def declared_fields(schema: T.DataType, place: str = "") -> list[tuple[str, str]]:
    """(place, name) of every field that `schema` declares."""
    if isinstance(schema, T.ArrayType):
        return declared_fields(schema.elementType, f"{place}[]")
    if not isinstance(schema, T.StructType):
        return []
    below = [declared_fields(f.dataType, f"{place}.{f.name}" if place else f.name) for f in schema.fields]
    return [(place, f.name) for f in schema.fields] + [pair for pairs in below for pair in pairs]


def propose_rename_rules(*deliveries: DataFrame, schema: T.StructType = M.DOCUMENT) -> DataFrame:
    """The declared field that each unknown key probably stands for, and where renaming harms.

    Returns json_key, replacement, distance (characters to insert, delete or replace),
    places, and clashes, the places where the object has the proposed field already. The
    nearest field at the same place is proposed if at most a quarter of the key differs.
    """
    found = tally(valid_documents(*deliveries), unknown_fields(schema), ["place", "json_key", "beside"])
    fields = found.sparkSession.createDataFrame(declared_fields(schema), "place string, field string")
    distance = F.levenshtein("json_key", "field").cast("long")
    nearest = (
        found.select("place", "json_key")
        .distinct()
        .join(F.broadcast(fields), "place")
        .groupBy("place", "json_key")
        .agg(F.min(F.struct(distance.alias("distance"), F.col("field").alias("replacement"))).alias("nearest"))
        .select("place", "json_key", "nearest.*")
        .where(4 * F.col("distance") <= F.char_length("json_key"))
    )
    clashes = F.when(F.array_contains(F.split("beside", "\n"), F.col("replacement")), F.col("places")).otherwise(0)
    return (
        found.join(nearest, ["place", "json_key"])
        .groupBy("json_key", "replacement")
        .agg(F.min("distance").alias("distance"), F.sum("places").alias("places"), F.sum(clashes).alias("clashes"))
    )
