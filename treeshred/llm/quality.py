"""Clean documents line by line, then reject those that lose too much text."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.llm.common import add_from_text, documents

SYMBOLS = "#*$%&|<>"
_BLANKS = re.compile(r"[\x20\x09-\x0D]")
_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")

#: Texts that pages repeat around their content. They count in lines of at most SHORT_LINE words.
BOILERPLATE = re.compile(
    r"all rights reserved|(accept|uses?|manage) cookies|cookie (policy|settings)|privacy policy|terms (of|and) (use|service|conditions)"
    r"|enable javascript|click here|sign (in|up) (to|for)|log ?in to|subscribe to|share (this|on)|read more|skip to (main )?content|lorem ipsum",
    re.IGNORECASE,
)
SHORT_LINE = 30

#: A word that ends in two or more marks which no sentence ends in, as in "word%%%" or "WORD!!".
_NOISY_WORD = re.compile(r"(?:[#*$%&|<>~^=_+\\]{2,}|!{2,})[\x20\x09-\x0D]|(?:[#*$%&|<>~^=_+\\]{2,}|!{2,})$")
_MARK = re.compile(r"[!-/:-@\[-`{-~]")
#: Marks of which a sentence has at least one, and those that may end a line of prose.
_SENTENCE_MARK = re.compile(r"[.!?…:;,।。！？、،؟]")
_LINE_ENDS = tuple(".!?…:;,।。！？、،؟\"'”’»)")
#: Lines of at most MENU_WORDS words without such an end are menu items where MENU_LINES or more follow each other.
MENU_WORDS = 4
MENU_LINES = 4
_SEPARATOR = re.compile(r"(?:^|[\x20\x09-\x0D])(?:[|>/\\~]|»|›|·|•|::|--)(?=[\x20\x09-\x0D]|$)")


def line_fault(line: str) -> str | None:
    """The first rule that `line` breaks by itself: punctuation, navigation or boilerplate; else None.

    punctuation: a quarter of its words end in runs of marks that sentences don't end in,
    or more than half of its characters are marks, or three quarters of its words, five at
    least, are in capitals, or it has more than SHORT_LINE words and no mark of a sentence.
    navigation: at least three separators, one for every four words or more.
    boilerplate: a short line with a phrase that pages repeat around their content.
    """
    found = line.split()
    words = len(found)
    if not words:
        return None
    if 4 * len(_NOISY_WORD.findall(line)) >= words:
        return "punctuation"
    if (marks := len(_SEPARATOR.findall(line))) >= 3 and 4 * marks >= words - marks:
        return "navigation"
    if 2 * len(_MARK.findall(line)) > sum(map(len, found)) or sum(map(str.isupper, found)) >= max(5, 0.75 * words):
        return "punctuation"
    if words > SHORT_LINE:
        return None if _SENTENCE_MARK.search(line) else "punctuation"
    return "boilerplate" if BOILERPLATE.search(line) else None


def line_faults(lines: list[str]) -> list[str | None]:
    """The fault of each line, where runs of very short lines without an end count as navigation."""
    faults = [line_fault(line) for line in lines]
    run: list[int] = []
    for at, line in enumerate([*lines, "."]):  # the last one ends an open run
        text = line.strip()
        if not text:
            continue
        if not text.endswith(_LINE_ENDS) and len(text.split(None, MENU_WORDS)) <= MENU_WORDS:
            run.append(at)
            continue
        if len(run) >= MENU_LINES:
            for item in run:
                faults[item] = faults[item] or "navigation"
        run = []
    return faults


def text_figures(text: str) -> dict[str, int]:
    """Counts of words, their characters, symbols, repeated lines and repeated word windows."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly space and \t \n \v \f \r
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    covered = in_repeated = 0
    if len(often) < len(windows):
        for start, window in enumerate(windows):
            if often[window] > 1:
                in_repeated += start + 3 - max(start, covered)
                covered = start + 3
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(_BLANKS.findall(text)),
        "n_symbols": len(_SYMBOL.findall(text)),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": in_repeated,
    }


def clean_text(text: str) -> tuple[str, float]:
    """`text` without the lines that break a rule, and the share of its characters they held."""
    lines = text.split("\n")
    kept = [line for line, fault in zip(lines, line_faults(lines), strict=True) if fault is None]
    lost = sum(map(len, lines)) - sum(map(len, kept))
    return "\n".join(kept), lost / max(1, sum(map(len, lines)))


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, max_lost: float = 0.3) -> DataFrame:
    """`docs` plus figures, the cleaned text and a verdict.

    Added are the figures of text_figures() over the whole text, clean_text (without the
    lines that break a rule), lost (the share of characters they held), base_failed
    (fewer than `min_words` words, or more than `max_repeated` percent of them in
    repeated windows) and kept: not base_failed and at most `max_lost` lost. A null text
    counts as empty and fails. New columns whose names `docs` already uses get an
    underscore at their end.
    """

    def judged(text: str | None) -> tuple:
        figures = text_figures(text or "")
        cleaned, lost = clean_text(text or "")
        n_words = figures["n_words"]
        failed = n_words < min_words or 100 * figures["n_repeat_words"] > max_repeated * n_words
        return (*figures.values(), cleaned, lost, failed, not failed and lost <= max_lost)

    added = dict.fromkeys(FIGURES, "long") | {"clean_text": "string", "lost": "double", "base_failed": "boolean", "kept": "boolean"}
    return add_from_text(docs, added, lambda texts: list(zip(*map(judged, texts), strict=True)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the figures that its verdict rests on, and whether it is kept."""
    judged = judge(documents(spark, tables_dir, "doc_id", "text"))
    return judged.select("doc_id", *FIGURES, "base_failed", "kept", F.round("lost", 6).alias("lost"))
