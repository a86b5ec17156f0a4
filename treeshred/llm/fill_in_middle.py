"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into units, such as characters. One regular expression for each row, with
exact counts of units, captures the part before, within and after the middle in a single
match, and its replacement writes them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.llm.common import documents, unused

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The usual unit, one code point.
CHARACTER = "(?s:.)"
#: Units are counted in runs of so many, as counting keeps every match in memory.
_RUN = 4096


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """How many times `unit` matches from the start to the end of `text`."""
    run = F.lit(f"(?:{unit}){{{_RUN}}}+")
    rest = F.regexp_replace(text, run, F.lit(""))
    return _RUN * F.regexp_count(text, run).cast("long") + F.regexp_count(rest, F.lit(unit))


def _arranged(text: Column, form: Column, before: Column, within: Column, unit: str) -> Column:
    def exactly(count: Column) -> Column:
        # Possessive, so that the match neither steps back nor recurses.
        return F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))

    pattern = F.concat(F.lit(r"\A"), exactly(before), exactly(within), F.lit(r"((?s:.*))\z"))
    order = F.when(form == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    return F.when(form == "plain", text).otherwise(F.regexp_replace(text, pattern, order))


def fill_in_middle(
    docs: DataFrame, unit: str = CHARACTER, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """`docs` plus fim_text, form, units, prefix_units and middle_units.

    `percent` of the documents are rearranged, of those `suffix_first_percent` with the
    suffix first (form spm) and the others with the prefix first (psm). Both cuts are drawn
    by hashing `seed` and doc_id, so reruns agree and rows that repeat an id are cut by the
    same draws. Empty and null texts and those that hold one of the marks stay as they are
    (form plain, no unit counts); a null text becomes an empty one, and a null id is hashed
    as an empty one. `unit` must match at every place of a text. A new column whose name
    `docs` already uses gets an underscore at its end.
    """
    new = [unused(docs, name) for name in ("fim_text", "form", "units", "prefix_units", "middle_units")]
    text, digest, units, form, low, high = (unused(docs, f"fim_{n}") for n in ("source", "digest", "n", "shape", "low", "high"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(F.col(text), F.lit(mark))
    cuts = [draw(i) % (F.col(units) + 1) for i in (0, 1)]
    placed = (
        docs.withColumns({text: F.coalesce("text", F.lit("")), digest: F.sha2(key.cast("binary"), 256)})
        .withColumn(units, count_units(F.col(text), unit))
        .withColumns(
            {
                form: F.when((F.col(text) == "") | marked | (draw(2) % 100 >= percent), "plain")
                .when(draw(3) % 100 < suffix_first_percent, "spm")
                .otherwise("psm"),
                low: F.least(*cuts),
                high: F.greatest(*cuts),
            }
        )
    )
    cut = F.col(form) != "plain"
    arranged = _arranged(F.col(text), F.col(form), F.col(low), F.col(high) - F.col(low), unit)
    values = [arranged, F.col(form), F.col(units), F.when(cut, F.col(low)), F.when(cut, F.col(high) - F.col(low))]
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], *[v.alias(n) for v, n in zip(values, new, strict=True)])


def restore(fim_text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    first, second = F.when(form == "psm", PREFIX).otherwise(SUFFIX), F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    # The parts hold no marks, so each ends at the first mark that follows.
    pattern = F.concat(F.lit(r"(?s)\A"), first, F.lit("(.*?)"), second, F.lit(f"(.*?){MIDDLE}(.*)\\z"))
    order = F.when(form == "psm", "$1$3$2").otherwise("$2$3$1")
    return F.when(form == "plain", fim_text).otherwise(F.regexp_replace(fim_text, pattern, order))


def fill_in_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its form, its cuts, and digests of the rearranged and the restored text."""
    done = fill_in_middle(documents(spark, tables_dir, "doc_id", "text"))
    return done.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("fim_text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
