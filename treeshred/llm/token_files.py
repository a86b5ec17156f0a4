"""Write token ids as Huffman-coded blocks and read them back.

The code is canonical, limited in length and built from the counts of all ids. A block
is a row of a Parquet folder and can be decoded alone: it holds the bits of some whole
documents and, for every CHECKPOINT ids, the offset of their first bit.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeshred.llm.common import add_from_text, documents
from treeshred.sinks.locations import fresh_folder, written

#: Longest code in bits; the decoding table has one entry for each string of so many bits.
MAX_BITS = 18
#: Ids between two checkpoints of a document.
CHECKPOINT = 512
#: A block is closed once it has so many ids.
BLOCK_IDS = 1_000_000
#: Ids packed in one go, so few that the processor's cache holds them.
_PACKED_AT_ONCE = 1 << 14

#: The pieces of text whose ids a worker remembers.
_REMEMBERED = 600_000
#: The tokenizer never joins what these leave apart. With several white spaces in a row, only the start of a word is safe.
_SPACES = re.compile(r"\s\s")
_SPACED = re.compile(r".+?(?= \S)|.+", re.DOTALL)
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PART = re.compile(rf" ?[{_LETTERS}]+(?![^.,;:!?\n ])|\n| ?[^ \n]+| ")


#: Byte-level models write each byte as a character: printable ones as themselves, others from code 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_AS_CHARACTER = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)).difference(_PRINTED)))}
_SPACE = chr(_AS_CHARACTER[ord(" ")])


class _Words(dict):
    """The ids of words as integers of `id_type`. A word is encoded when it is first looked up."""

    def __init__(self, path: str, id_type: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.id_type = Tokenizer.from_file(path), id_type
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile("|".join(special) or r"\b\B").search

    def __missing__(self, word: str) -> bytes:
        if word.removeprefix(" ").isalpha():  # Plain words go straight to the byte-level model, which is faster.
            if word.isascii():
                content = word.replace(" ", _SPACE)
            else:
                content = word.encode().decode("latin-1").translate(_AS_CHARACTER)
            ids = [token.id for token in self.tokenizer.model.tokenize(content)]
        else:
            ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        self[word] = found = array(self.id_type, ids).tobytes()
        return found

    def split(self, text: str) -> list[str]:
        """Parts of `text` that can be encoded alone. Texts with special tokens stay whole."""
        return [text] if self.has_special(text) else (_SPACED if _SPACES.search(text) else _PART).findall(text)


_words = lru_cache(maxsize=1)(_Words)


def encode_texts(path: str, texts: list[str | None], end_id: int, id_type: str) -> list[bytes]:
    """The ids of each text and `end_id` as integers of `id_type`.

    Words repeat, so each is encoded once and remembered while there is room. Texts that
    hold one of the tokenizer's special tokens are encoded whole.
    """
    words = _words(path, id_type)
    remembered, end = len(words), array(id_type, [end_id]).tobytes()
    found = [b"".join([*map(words.__getitem__, words.split(text) if text else []), end]) for text in texts]
    if len(words) > _REMEMBERED:  # The words seen first are the most frequent; keep those.
        for _ in range(len(words) - remembered):
            words.popitem()
    return found


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_type: str = "I") -> DataFrame:
    """`docs` plus ids: those of `text` and the end id, as little-endian integers in binary.

    `id_type` is I for 32 bits or H for 16; an id that does not fit stops the job. A null
    text has the end id alone.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return add_from_text(docs, {"ids": "binary"}, lambda texts: [encode_texts(tokenizer_file, texts, end_id, id_type)])


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code in the best code that is at most `max_bits` long; 0 if unused.

    This is the package-merge method: pairs of the cheapest items are packed and merged
    with the ids once for each bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} different ids do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    packed, is_leaf = np.array([], np.int64), []
    for _ in range(max_bits):
        costs = np.concatenate([leaves, packed])
        order = np.argsort(costs, kind="stable")
        is_leaf.append(order < len(leaves))
        costs = costs[order][: len(order) // 2 * 2]
        packed = costs[0::2] + costs[1::2]
    wanted = 2 * (len(leaves) - 1)
    for level in reversed(is_leaf):
        chosen = int(level[:wanted].sum())
        lengths[used[:chosen]] += 1
        wanted = 2 * (wanted - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order]
    # With all codes written MAX_BITS wide, each starts where the one before it ends.
    ends = np.cumsum(1 << (MAX_BITS - sizes))
    codes[order] = (np.concatenate([[0], ends[:-1]]) >> (MAX_BITS - sizes)).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of `ids`, and the offset of each id's first bit."""
    starts, total = np.empty(len(ids), np.int64), 0
    words = np.zeros(len(ids) * MAX_BITS // 32 + 2, np.uint64)
    for first in range(0, len(ids), _PACKED_AT_ONCE):
        own = ids[first : first + _PACKED_AT_ONCE].astype(np.intp)
        sizes = lengths[own]
        ends = np.cumsum(sizes) + total
        begins = ends - sizes
        # A code touches at most two 32-bit words: put it at its place in 64 bits and split.
        placed, at = codes[own] << (64 - sizes - (begins & 31)).astype(np.uint64), begins >> 5
        np.add.at(words, at, placed >> np.uint64(32))
        np.add.at(words, at + 1, placed & np.uint64(0xFFFFFFFF))
        starts[first : first + len(own)], total = begins, int(ends[-1])
    return words.astype(">u4").tobytes()[: -(-total // 8)], starts


@lru_cache(maxsize=1)
def _decoding_table(lengths: bytes) -> np.ndarray:
    """Id * 32 + code length for every string of MAX_BITS bits."""
    sizes = np.frombuffer(lengths, np.uint8).astype(np.int64)
    order = np.lexsort((np.arange(len(sizes)), sizes))
    order = order[sizes[order] > 0]
    repeats = 1 << (MAX_BITS - sizes[order])
    entries = np.repeat(order << 5 | sizes[order], repeats)
    return np.pad(entries, (0, (1 << MAX_BITS) - len(entries)), constant_values=1)


def unpack(payload: bytes, counts: np.ndarray, checkpoints: np.ndarray, lengths: bytes) -> np.ndarray:
    """The ids of a block; `counts` by document. All checkpoints are decoded side by side."""
    entries = _decoding_table(lengths)
    parts = -(-counts // CHECKPOINT)
    in_part = np.full(parts.sum(), CHECKPOINT)
    in_part[np.cumsum(parts) - 1] = counts - (parts - 1) * CHECKPOINT
    data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
    # Four bytes from any byte on hold a code of up to 25 bits, wherever it starts.
    windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    first = np.cumsum(in_part) - in_part
    ids = np.empty(int(in_part.sum()), "<u4")
    order = np.argsort(-in_part, kind="stable")
    at, target, left = checkpoints[order].astype(np.int64), first[order], in_part[order]
    for step in range(int(left[0]) if len(left) else 0):
        open_parts = np.searchsorted(-left, -step, side="left")
        at, target = at[:open_parts], target[:open_parts]
        entry = entries[windows[at >> 3] >> 32 - MAX_BITS - (at & 7) & (1 << MAX_BITS) - 1]
        ids[target + step] = entry >> 5
        at = at + (entry & 31)
    return ids


_BLOCK = "part int, before long, doc_ids array<long>, counts array<long>, checkpoints array<long>, payload binary"


def write_token_files(tokens: DataFrame, folder: str, id_type: str = "I") -> None:
    """Write (doc_id, ids) to `folder` as blocks in ascending doc_id order, null first.

    `folder`/code has the length of every id's code, `folder`/blocks the blocks. Only
    the counts, one row for each different id, reach Spark's driver.
    """
    spark, stored = tokens.sparkSession, np.dtype(f"<{id_type}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), stored))
            longer, shorter = (own, total) if len(own) > len(total) else (total, own)
            longer[: len(shorter)] += shorter
            total = longer
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    found = tokens.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([row.id for row in found], default=0) + 1, np.int64)
    for row in found:
        counts[row.id] = row.n
    lengths = code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.astype(np.uint8).tobytes()),)], "lengths binary").write.parquet(f"{folder}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, before = canonical_codes(lengths), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(text) // stored.itemsize for text in texts])
            payload, starts = pack(np.frombuffer(b"".join(texts), stored), lengths, codes)
            begins = np.cumsum(sizes) - sizes
            marks = np.concatenate([np.arange(b, b + n, CHECKPOINT) for b, n in zip(begins, sizes, strict=True)])
            row = {"part": part, "before": before, "doc_ids": doc_ids, "counts": sizes.tolist(), "checkpoints": starts[marks].tolist(), "payload": payload}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema(
            [("part", pa.int32()), ("before", pa.int64()), *[(c, pa.list_(pa.int64())) for c in ("doc_ids", "counts", "checkpoints")], ("payload", pa.binary())]
        )
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // stored.itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    before += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all before it."""
    lengths = bytes(spark.read.parquet(f"{folder}/code").first().lengths)
    stored = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    # One row for each part of the range-partitioned write, so small enough to broadcast.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ids = unpack(row["payload"], counts, np.array(row["checkpoints"], np.int64), lengths)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(ends - counts + row["before"] + row["offset"], pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()),
                        "ids": pa.array([own.tobytes() for own in np.split(ids, ends[:-1])], pa.binary()),
                    }
                )

    return stored.join(F.broadcast(offsets), "part").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Per document as read back from the written files: place, number and checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, tables_dir, "doc_id", "text")
    tokens = written(tokenize(docs, tokenizer_file, end_id, "H").drop("text"), "token-ids")
    folder = fresh_folder(spark, "token-files")
    write_token_files(tokens, folder, "H")
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
