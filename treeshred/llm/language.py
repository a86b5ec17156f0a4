"""Identify the language of texts by cross-parsing them with labelled text.

For every language a suffix automaton holds all substrings of some labelled text. A
text is cut into phrases, each the longest that the automaton knows. The language that
needs the fewest phrases for each character wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeshred.llm.common import add_from_text, documents

UNKNOWN = "und"

#: Texts are parsed in pieces of this many characters, all pieces of a batch side by side.
PIECE = 256
_CHARS_AT_ONCE = 4_000_000

#: Codes of a character: padding, no letter, a letter of no learned language, then the known letters.
_PAD, _OTHER, _FOREIGN = 0, 1, 2
_MAX_LETTERS = 126


def sample_texts(labelled: DataFrame, chars: int, rows: int) -> dict[str, str]:
    """For each lang, whole texts of up to `rows` rows until `chars` characters are reached.

    The rows are those with the smallest hash of doc_id. Only ids are ranked; texts are
    fetched for the ids chosen, at most `rows` for each language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang", F.length("text").alias("n"), F.row_number().over(by_hash).alias("place"))
    before = F.sum("n").over(by_hash.rowsBetween(Window.unboundedPreceding, -1))
    chosen = ids.where(F.col("place") <= rows).withColumn("before", before).where(F.coalesce("before", F.lit(0)) < chars)
    picked = usable.join(F.broadcast(chosen.select("doc_id", "lang", "place")), ["doc_id", "lang"])
    texts: dict[str, str] = {}
    for row in sorted(picked.select("lang", "place", "text").collect()):
        texts[row.lang] = (texts.get(row.lang, "") + "\n" + row.text)[: 2 * chars]
    return texts


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of `codes`; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            target = moves[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts, for each language, the phrases that texts need."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in texts]
        lowered = [text.lower() for _, text in texts]
        letters = sorted({c for text in lowered for c in text if c.isalpha() and ord(c) < 0x10000}, key=lambda c: (-sum(t.count(c) for t in lowered), c))
        self.codes = np.array([_FOREIGN if chr(i).isalpha() else _OTHER for i in range(0x10000)], np.uint8)
        self.codes[0] = _PAD
        for code, letter in enumerate(letters[:_MAX_LETTERS], _FOREIGN + 1):
            self.codes[ord(letter)] = code
        self.width = 3 + min(len(letters), _MAX_LETTERS)
        self.tables = [self._table(self._coded(text)) for text in lowered]

    def _coded(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return self.codes[np.minimum(points, 0xFFFF)]

    def _table(self, codes: np.ndarray) -> np.ndarray:
        """Next state by state * width + code; -1 where a phrase ends.

        The state after the last one stands for a character the language doesn't have:
        every phrase ends there.
        """
        moves = suffix_automaton(codes.tolist())
        table = np.full((len(moves) + 1, self.width), -1, np.int32)
        for state, known in enumerate(moves):
            for code, target in known.items():
                table[state, code] = target
        table[0, table[0] < 0] = len(moves)
        table[:, _PAD] = np.arange(len(moves) + 1)
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and characters by text."""
        pieces = np.array([max(1, -(-len(text) // PIECE)) for text in texts])
        padded = "".join(text.ljust(n * PIECE, "\0") for text, n in zip(texts, pieces.tolist(), strict=True))
        columns = np.ascontiguousarray(self._coded(padded).reshape(-1, PIECE).T)
        first = np.concatenate([[0], np.cumsum(pieces)[:-1]])
        counts = [np.add.reduceat(self._count(table, columns), first) for table in self.tables]
        return np.stack(counts, axis=1), np.array([max(1, len(text)) for text in texts])

    def _count(self, table: np.ndarray, columns: np.ndarray) -> np.ndarray:
        state = np.zeros(columns.shape[1], np.int32)
        ended = np.ones(columns.shape[1], np.int64)  # the phrase that each piece ends with
        start = table[: self.width]
        for codes in columns:
            following = table[state * self.width + codes]
            over = following < 0
            ended += over
            state = np.where(over, start[codes], following)
        return ended


@lru_cache(maxsize=1)
def _parser(texts: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(texts)


def predict(texts: list[str | None], learned: tuple[tuple[str, str], ...]) -> tuple[list[str], list[float], list[float]]:
    """Language, score and phrases for each character of each text.

    The score is the share of phrases that the winner saves against the next language, so
    0 is a tie. With a single language it is 1. Null texts and those without a letter are
    `und` with score 0 and a phrase for each character, as is everything when nothing was learned.
    """
    languages, scores, needed = [UNKNOWN] * len(texts), [0.0] * len(texts), [1.0] * len(texts)
    known = [i for i, text in enumerate(texts) if learned and text and any(map(str.isalpha, text))]
    while known:
        group, chars = [], 0
        while known and chars < _CHARS_AT_ONCE:
            group.append(known.pop())
            chars += len(texts[group[-1]])
        parser = _parser(learned)
        phrases, lengths = parser.phrases([texts[i].lower() for i in group])
        rates = phrases / lengths[:, None]
        for i, rate in zip(group, rates, strict=True):
            order = np.argsort(rate, kind="stable")
            languages[i] = parser.languages[order[0]]
            needed[i] = float(rate[order[0]])
            scores[i] = float(1 - rate[order[0]] / rate[order[1]]) if len(order) > 1 else 1.0
    return languages, scores, needed


def identify(docs: DataFrame, labelled: DataFrame, chars: int = 30_000, rows: int = 200) -> DataFrame:
    """`docs` plus lang_pred, score and phrase_rate, judged by `text` alone.

    `labelled` has doc_id, text and lang. For each language, `chars` characters from at
    most `rows` of its rows are learned from. See predict() for the score and for texts
    without letters. The phrase rate tells how foreign a text is to its language: prose
    needs about 0.2 phrases for each character, random letters 0.6 and more. New columns whose names `docs` already uses get an underscore.
    """
    learned = tuple(sorted(sample_texts(labelled, chars, rows).items()))
    return add_from_text(docs, {"lang_pred": "string", "score": "double", "phrase_rate": "double"}, lambda texts: predict(texts, learned))


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the third that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: predicted language and score, and whether it was held out of learning."""
    labelled = documents(spark, tables_dir, "doc_id", "text", "lang").where(~held_out(F.col("doc_id")))
    found = identify(documents(spark, tables_dir, "doc_id", "text"), labelled)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
