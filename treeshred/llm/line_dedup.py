"""Drop lines that many documents share, keeping them in one document.

The work runs on hashes of lines, never on their text. Hashes are range-partitioned
and sorted by document and position, so that a partition streams past the first
occurrence of each line in each document. What comes back per document is a
compressed bitmap of the lines to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeshred.llm.common import ascii_lower, documents, unused
from treeshred.sinks.locations import written

#: Parts into which the occurrences of one line may be split, so that a line found in
#: a large share of all documents is sorted by many tasks.
SALTS = 64

_BLANKS = " \t\n\x0b\x0c\r"
_HASH = ["hash_a", "hash_b"]


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(hash_a, hash_b, doc_id, line) of every line whose key has `min_chars` code points.

    The key is the line without surrounding white space, A-Z in lower case. Two
    64-bit hashes with different seeds tell keys apart.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("line", "raw")
    )
    keys = lines.select("doc_id", "line", F.btrim("raw", F.lit(_BLANKS)).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), "doc_id", "line"
    )


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """(hash_a, hash_b, last_doc) of lines that at least `min_docs` documents hold."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("part")
    order = Window.partitionBy(*_HASH, "part").orderBy(F.desc("doc_id"), "line")
    first = ~F.lag("doc_id").over(order).eqNullSafe(F.col("doc_id"))
    return (
        lines.select("*", part)
        .repartitionByRange(*_HASH, "part")
        .withColumn("first", first)
        .where("first")
        .groupBy(*_HASH)
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row per document that loses lines: doc_id, n_dropped, keep.

    `keep` lists (word, bits): bit i of word w stands for line 64 * w + i and is set
    if the line stays. Words whose 64 lines all stay are left out, which is what
    compresses the bitmap. Rows with a null id or text lose nothing. Rows that repeat
    an id count as one holder and get the same bitmap.
    """
    lines = written(line_hashes(docs, min_chars), "line-hashes")
    # Read from files, the shared lines are free to be dealt anew where one line is very common.
    shared = written(shared_lines(lines, min_docs), "shared-lines")
    dropped = lines.join(shared, _HASH).where("doc_id <> last_doc")
    return (
        dropped.groupBy("doc_id", F.expr("line div 64").cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, line % 64))").alias("gone"))
        .groupBy("doc_id")
        .agg(
            F.sum(F.bit_count("gone")).alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"),
        )
    )


def _dense(keep: Column) -> Column:
    """The bitmap with its left-out words filled in, so that any bit is found at once."""

    def filled(entry: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(keep, i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    return F.flatten(F.transform(keep, filled))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """`docs` with shared lines cut from `text`, plus n_lines and n_dropped.

    A line with a key of at least `min_chars` code points that at least `min_docs`
    documents hold stays only in the one with the largest doc_id. A null text stays
    null and counts as one empty line. Other columns pass through unchanged.
    """
    bits, n_dropped = unused(docs, "keep_bits"), unused(docs, "n_dropped")
    maps = keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs).select(
        F.col("doc_id").alias(unused(docs, "bitmap_doc")), F.col("n_dropped").alias(n_dropped), _dense(F.col("keep")).alias(bits)
    )
    lines = F.split("text", "\n")

    def stays(_: Column, i: Column) -> Column:
        word = F.get(F.col(bits), F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(word, i % 64) == 1, F.lit(True))

    joined = docs.join(maps, F.col("doc_id") == F.col(maps.columns[0]), "left")
    text = F.when(F.col(bits).isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("text").isNull(), 1).otherwise(F.size(lines)).cast("long").alias(unused(docs, "n_lines")),
        F.coalesce(F.col(n_dropped), F.lit(0)).cast("long").alias(n_dropped),
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those dropped and the digest of the text that stays."""
    cut = drop_shared_lines(documents(spark, tables_dir, "doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cut.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
