"""Turn a table of documents into training tokens, one stage after the other.

Every stage works on all documents that the one before it kept. run() writes the result
of each stage to the cluster's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeshred.llm import language, line_dedup, mixing, near_dedup, pieces
from treeshred.llm.common import unused
from treeshred.sinks.locations import written
from treeshred.sources.tables import read_table

#: Phrases for each character from which on a text counts as written in no learned language.
FOREIGN = 0.55


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, such as empty ones, bare numbers and random letters."""
    found = language.identify(docs, docs.select("doc_id", "text", "lang"))
    predicted, _, phrase_rate = found.columns[-3:]
    return found.where((F.col(predicted) != language.UNKNOWN) & (F.col(phrase_rate) <= FOREIGN)).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that three or more documents share from all but one of them."""
    cut = line_dedup.drop_shared_lines(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each document with merge dropout and check that it decodes to its text.

    Repeated documents are numbered first, so that each copy is segmented in its own way.
    """
    copy = unused(docs, "copy")
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    numbered = docs.withColumn(copy, F.row_number().over(copies))
    return pieces.encode_and_verify(numbered, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), copy=copy)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
