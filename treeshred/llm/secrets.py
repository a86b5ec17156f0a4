"""Find secrets in texts: known forms by pattern, others by how random their characters are.

A random key uses its alphabet evenly, words and numbers do not. So the Shannon entropy of
a window is followed along every long string without spaces, for each class of characters
that such keys are written in. Strings that are known to look random are allowed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.llm.common import add_from_text, documents

Span = tuple[str, int, int]

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
#: Known forms: name, pattern, the group that must have a length, and that length.
KNOWN = (("assign", _ASSIGNED, 2, 8), ("access", _ACCESS_KEY, 0, 16), ("hex", _HEX, 0, 32))


@dataclass(frozen=True)
class Alphabet:
    """A class of characters that keys are written in, and when a window of it looks random.

    `bits` is the least entropy for each character of a window of `window` characters.
    """

    name: str
    characters: str
    window: int
    bits: float


#: Windows of random characters have about 3.4, 4.1 and 4.2 bits in these classes.
ALPHABETS = (
    Alphabet("random_hex", "0-9A-Fa-f", 24, 3.1),
    Alphabet("random_base32", "2-7A-Z", 24, 3.8),
    Alphabet("random_base64", "0-9A-Za-z+/_-", 24, 3.9),
)

#: Strings that look random but are no secrets.
ALLOWED = tuple(
    re.compile(pattern)
    for pattern in (
        r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # a UUID
        r"[^0-9]*",  # letters alone: long words, names in camel case, paths
        r"[^A-Za-z]*",  # digits alone: numbers, dates, telephone numbers
        r"(?:[A-Za-z]+|[0-9]+)(?:[-_/+](?:[A-Za-z]+|[0-9]+))*",  # words and numbers with signs between them
        r"(?:[A-Za-z]{3,}[0-9]{1,4})+",  # words that are numbered
        r"(?:sha(?:1|256|384|512)|md5)[-_].*",  # checksums that say so
    )
)

#: What stands right before a checksum or a link, which are public.
_PUBLIC_BEFORE = re.compile(r"(?:sha(?:1|256|384|512)|md5|integrity|checksum|commit)\W{0,3}$|https?:\S*$", re.IGNORECASE)
_LOOK_BACK = 200


def known_secrets(text: str) -> Iterator[Span]:
    """Spans (kind, start, end) of the known forms. Matches of one kind don't overlap."""
    for kind, pattern, group, least in KNOWN:
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match.start(), match.end()


def random_windows(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """(start, end) of the joined windows of `text` with an entropy of `bits` or more.

    Only the character that leaves and the one that enters change the sum of
    count * log2(count), so a step costs the same whatever the window's size.
    """
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    # Entropy is log2(window) - total / window.
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, found = 0.0, None
    for at, char in enumerate(text):
        if at >= window:
            gone = text[at - window]
            total -= weight[counts[gone]] - weight[counts[gone] - 1]
            counts[gone] -= 1
        count = counts.get(char, 0)
        total += weight[count + 1] - weight[count]
        counts[char] = count + 1
        if at >= window - 1 and total <= most:
            start = at + 1 - window
            if found and start <= found[1]:
                found = found[0], at + 1
            else:
                if found:
                    yield found
                found = start, at + 1
    if found:
        yield found


def random_secrets(text: str, taken: list[Span], alphabets: tuple[Alphabet, ...] = ALPHABETS) -> Iterator[Span]:
    """Spans of strings that look random, apart from allowed ones and those that overlap `taken`."""
    busy = sorted((start, end) for _, start, end in taken)
    for alphabet in alphabets:
        for match in re.finditer(f"[{alphabet.characters}]{{{alphabet.window},}}", text):
            whole, offset = match[0], match.start()
            if any(allowed.fullmatch(whole) for allowed in ALLOWED):
                continue
            if _PUBLIC_BEFORE.search(text, max(0, offset - _LOOK_BACK), offset):
                continue
            for start, end in random_windows(whole, alphabet.window, alphabet.bits):
                start, end = start + offset, end + offset
                if not any(a < end and start < b for a, b in busy):
                    busy.append((start, end))
                    yield alphabet.name, start, end


def secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The known and the random-looking secrets of a text, each by start."""
    kinds = [kind for kind, *_ in KNOWN]
    known = sorted(known_secrets(text or ""), key=lambda s: (s[1], kinds.index(s[0])))
    return known, sorted(random_secrets(text or "", known), key=lambda s: s[1])


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` plus known_secrets and random_secrets, spans in code points with an exclusive end.

    Null and empty texts have none. A new column whose name `docs` already uses gets an
    underscore at its end.
    """

    def found(texts: list[str | None]) -> list[list]:
        pairs = [secrets(text) for text in texts]
        return [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in side] for side in zip(*pairs, strict=True)] or [[], []]

    return add_from_text(docs, {"known_secrets": SPANS, "random_secrets": SPANS}, found)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their spans, and all spans."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in KNOWN], *[F.lit(alphabet.name) for alphabet in ALPHABETS])

    def joined(spans: Column) -> Column:
        ordered = F.array_sort(
            F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"].alias("kind"), s["end"].alias("end")))
        )
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(documents(spark, tables_dir, "doc_id", "text"))
    known = F.col("known_secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in KNOWN],
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat("known_secrets", "random_secrets")).alias("spans"),
    )
