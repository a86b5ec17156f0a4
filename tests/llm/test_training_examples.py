"""Filling in the middle, secrets and hard negatives against plain Python on small made-up tables."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from treeshred.llm import fill_in_middle, hard_negatives, secrets

#: Made-up texts: empty, null, with marks, beyond the basic plane, with line breaks, and very long.
TEXTS = ["", None, "a", "ab", "é𝄞\r\n x" * 5, "has <S> in it", "<P", "$1 \\ {2} <", "word " * 60_000, *[f"text {i} <M" for i in range(80)]]


def cut(doc_id, text):
    n, digest = len(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    before, within, after = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return f"<S>{after}<P>{before}<M>{within}", "spm", n, low, high - low
    return f"<P>{before}<S>{after}<M>{within}", "psm", n, low, high - low


def test_middles_move_and_come_back(spark):
    rows = [*enumerate(TEXTS), (3, "repeated id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    done = fill_in_middle.fill_in_middle(docs).withColumn("again", fill_in_middle.restore(F.col("fim_text"), F.col("form_")))
    assert done.columns[:6] == ["doc_id", "text", "form", "fim_text", "form_", "units"]
    found = done.collect()
    assert {r.form_ for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.fim_text, r.form_, r.units, r.prefix_units, r.middle_units) == cut(r.doc_id, r.text or "")
        assert r.again == (r.text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_middles_made_of_whole_words(spark):
    text = " ".join(f"w{i}" for i in range(9000))
    docs = spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string")
    for r in fill_in_middle.fill_in_middle(docs, unit=r"\S+\s*", percent=100, suffix_first_percent=0).collect():
        before, after, within = re.fullmatch("<P>(.*)<S>(.*)<M>(.*)", r.fim_text).groups()
        assert r.units == 9000 and (len(before.split()), len(within.split())) == (r.prefix_units, r.middle_units)
        assert before + within + after == text


def entropy(window):
    return -sum(window.count(c) / len(window) * math.log2(window.count(c) / len(window)) for c in set(window))


def test_windows_match_entropy_of_each(spark):
    random.seed(2)
    for _ in range(60):
        text = "".join(random.choices("abcdefgh"[: random.randint(1, 8)], k=random.randint(0, 40)))
        covered = {k for i in range(len(text) - 7) if entropy(text[i : i + 8]) >= 2.2 - 1e-9 for k in range(i, i + 8)}
        found = list(secrets.random_windows(text, 8, 2.2))
        assert {k for start, end in found for k in range(start, end)} == covered
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def test_secrets(spark):
    random.seed(4)
    key = "".join(random.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=40))
    # Made-up credentials and strings that only look like some.
    cases = {
        "Api_Key = 'abcd.1234' and token: short, paſſword=longenough": [("assign", 0, 20)],
        "𝄞 AKIA2345ABCD6789 AKIA2345": [("access", 2, 18)],
        "secret=" + "0af" * 12: [("assign", 0, 43), ("hex", 7, 43)],
        f"use {key} here": [("random_base64", 4, 44)],
        f"sha512-{key} or https://host/{key}": [],
        "123e4567-e89b-12d3-a456-426614174000 internationalisationOfEverything some/path/to/a/file/of/2024-01-01": [],
        "": [],
    }
    docs = spark.createDataFrame([(t, "x") for t in [*cases, None]], "text string, known_secrets string")
    for r in secrets.find_secrets(docs).collect():
        found = [tuple(s) for s in r.known_secrets_ + r.random_secrets]
        expected = cases.get(r.text, [])
        assert [s[0] for s in found] == [s[0] for s in expected], r.text
        assert all(s == e or s[0].startswith("random") for s, e in zip(found, expected, strict=True))
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def nearest(rows, scale=256):
    """Brute force over all rows."""
    usable = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    result = defaultdict(list)
    for anchor, label, own in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i, other == label) for i, other, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            below = [(i, -s) for s, i, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score]
            result[anchor, positive, -score] = below[:5]
    return {k: v for k, v in result.items() if v}


@pytest.mark.parametrize("spread", [1.0, 0.1])
def test_hard_negatives_match_brute_force(spark, spread):
    """With a small spread rows lie in tight groups, so that coordinate ranges exclude most of them."""
    random.seed(6)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, random.randrange(4), [c + random.gauss(0, spread) for c in random.choice(centres)]) for i in range(400)]
    rows += [(400 + i, 9, rows[0][2]) for i in range(12)]  # ties, in a label of few rows
    rows += [(500, None, [1.0] * 6), (501, 1, None), (502, 1, [None] * 6), (510, 1, [math.nan] * 6), (511, 1, []), (520, 7, [1.0]), (None, 1, [1.0] * 6)]
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    exact = [tuple(r)[:3] for r in data.collect()]
    found = defaultdict(list)
    for r in hard_negatives.hard_negatives(data, F.col("vec_id") % 10 == 0).orderBy("anchor_id", "positive_id", "rank").collect():
        found[r.anchor_id, r.positive_id, r.positive_score].append((r.negative_id, r.negative_score))
        assert r.rank == len(found[r.anchor_id, r.positive_id, r.positive_score])
    assert found == nearest(exact)
    assert hard_negatives.hard_negatives(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0
