"""Exact, near and line dedup against plain Python on small made-up tables."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from treeshred.llm import exact_dedup, line_dedup, near_dedup

SCHEMA = "doc_id long, text string, keep_id string, n_dropped string"
LINE = "This line is made up and long enough."


def table(spark, texts, schema=SCHEMA):
    """Texts by id, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "x", "y") for i, text in texts], schema)


@pytest.fixture(scope="module")
def lines():
    random.seed(3)
    pool = [LINE, f"  {LINE.upper()}\t", "short", "", "Another of the lines that are made up.", "É" + LINE, *[f"Only here, number {i:04}." for i in range(40)]]
    texts = [(i, "\n".join(random.choices(pool, k=random.randint(1, 150)))) for i in range(60)]
    return [*texts, (60, None), (61, ""), (62, "\n\n"), (63, f"{LINE}\n{LINE}"), (None, LINE)]


def test_line_dedup_matches_brute_force(spark, lines):
    def key(line):
        return line.strip(" \t\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text in lines:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = {}
    for i, text in lines:
        own = (text or "").split("\n")
        kept = [x for x in own if i is None or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        expected[i] = (None if text is None else "\n".join(kept), len(own), len(own) - len(kept))
    found = line_dedup.drop_shared_lines(table(spark, lines))
    assert found.columns == ["doc_id", "text", "keep_id", "n_dropped", "n_lines", "n_dropped_"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped_) for r in found.collect()} == expected


def test_exact_dedup_keeps_largest_id(spark):
    texts = [(1, "a"), (2, "A"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "a"), (7, "a"), (None, "a"), (None, "b")]
    found = exact_dedup.mark_copies(table(spark, texts)).collect()
    by_text = {(r.doc_id, r.text): (r.keep_id_, r.group_size, r.kept) for r in found}
    assert by_text[(None, "b")] == (None, 1, True)
    assert by_text[(7, "a")] == (7, 5, True) and by_text[(4, None)] == (5, 2, False) and by_text[(2, "A")] == (2, 1, True)
    assert all(r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in found)


def near_groups(texts, width, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if sets[i] and sets[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(8):
        base = random.choices(words, k=200)
        for edits in (0, 0, 1, 2, 6, 30):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(200)] = "new" + str(random.random())
            texts.append((len(texts), " ".join(copy)))
    texts += [(90, None), (91, " \n"), (92, "one two"), (93, "ONE  two"), (94, "one"), (95, "one")]
    found = near_dedup.near_duplicates(table(spark, texts), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(texts, 3, 85)


def test_original_of_thousands_of_copies(spark):
    """Made-up copies that are each close to their original, but hardly any to each other."""
    random.seed(7)
    base = [f"w{i}" for i in range(200)]
    texts = [(5000, " ".join(base))]
    for i in range(3000):
        copy = list(base)
        for at in random.sample(range(2, 198, 4), 5):
            copy[at] = f"new{i}-{at}"
        texts.append((i, " ".join(copy)))
    sets = {i: set(zip(w := text.split(), w[1:], w[2:], strict=False)) for i, text in texts}
    expected = {i: 0 for i, own in sets.items() if 100 * len(own & sets[5000]) >= 85 * len(own | sets[5000])}
    assert len(expected) == 3001
    found = near_dedup.near_duplicates(table(spark, texts), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_candidates_grow_in_line_with_a_group():
    """Made-up labels and sketches of one large group whose rows are neither equal nor linked."""
    rng = np.random.default_rng(1)
    counts = []
    for n in (1000, 4000):
        labels = np.repeat(rng.integers(0, 3, (n, near_dedup.DEPTH), np.uint8), 4, axis=1)
        labels = labels[np.lexsort(labels.T[::-1])]
        labels[:, :12] = 7
        labels = labels[np.lexsort(labels.T[::-1])]
        sketches = np.where(rng.random((n, 32)) < 0.8, 17, rng.integers(0, 256, (n, 32))).astype(np.uint8)
        counts.append(sum(len(left) for left, _ in near_dedup.region_pairs(labels, sketches)))
    assert counts[1] < 8 * counts[0]


def test_empty_tables(spark):
    empty = table(spark, [])
    for result in (line_dedup.drop_shared_lines(empty), exact_dedup.mark_copies(empty), near_dedup.drop_near_duplicates(empty)):
        assert result.count() == 0
