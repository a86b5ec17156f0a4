"""Licences, quality, language and page text on small made-up texts."""

import random
import re

from treeshred.llm import html_text, language, licenses, quality


def test_license_detections(spark):
    # Made-up statements.
    texts = {
        1: "Released under the MIT License. See the MIT license.",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "mit licenses; the license of MIT",
        4: None,
        5: "",
        6: "GNU GENERAL\nPUBLIC license v3",
        7: "été naïve licence",
    }
    rows = [(i, text, 0) for i, text in texts.items()]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()}
    assert [(p.start, p.label) for p in found[1].phrases] == [(3, "mit"), (7, "mit")]
    assert [(d.start, d.end, d.label) for d in found[1].licenses] == [(0, 5, "mit"), (6, 9, "mit")]
    assert [(d.start, d.end, d.label) for d in found[2].licenses] == [(0, 8, "apache-2.0")]  # not also "apache", inside it
    assert [d.label for d in found[6].licenses] == ["gpl"] and found[6].phrases[0].start == 1
    for i in (3, 4, 5, 7):
        assert (found[i].phrases, found[i].licenses) == ([], [])
    assert [found[i].n_words_ for i in (4, 5, 7)] == [0, 0, 3]


def test_licenses_are_found_with_and_without_prefilters(spark, monkeypatch):
    # Made-up statements.
    texts = {
        "Released under the MIT.": ["mit"],
        "distributed under the GPL 3": ["gpl-3"],
        "AGPL license": ["agpl"],
        "the Common Development and Distribution License": ["cddl"],
        "Internet Systems Consortium license": ["isc"],
        "Creative Commons Zero licence": ["cc0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
        "SPDX-License-Identifier: Own-1": ["spdx"],
        "SPDX-License-Identifier: Apache-2.0\nWritten for Stanford and MIT students.": ["apache-2.0"],
        "SPDX-License-Identifier: Apache-2.0 for Stanford and MIT": ["apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only WITH GPL-3.0-linking-exception": ["gpl-2.0"],
        f"SPDX-License-Identifier: ({'Own-1 AND ' * 40}Own-2) OR MIT": ["spdx", "mit"],
        "SPDX-License-Identifier: MIT license": ["mit", "mit"],  # two that overlap, neither inside the other
        "You may not use this file except in compliance with the License.": ["apache-2.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": ["mit"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "It was released by the general public.": [],
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string")

    def labels():
        return {r.text: [d.label for d in r.licenses] for r in licenses.scan_licenses(docs).collect()}

    assert labels() == texts
    monkeypatch.setattr(licenses, "gate", lambda: "")
    monkeypatch.setattr(licenses, "keywords", lambda names: ("",))
    assert labels() == texts


def test_license_phrases_equal_brute_force(spark):
    random.seed(4)
    pieces = ["MIT", "mit", "License", "license", "Apache", "General", "public", "é", "x1", "SPDX-License-Identifier: "]
    texts = ["".join(random.choice(pieces) + random.choice([" ", "-", "\n", ", ", ""]) for _ in range(60)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(docs).collect():
        lowered = "".join(c.lower() if c.isascii() else c for c in row.text)
        words = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", lowered)
        expected = {
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        assert {(p.start, p.label) for p in row.phrases} == expected and row.n_words == len(words)


def test_quality_figures_and_line_rules(spark):
    assert quality.text_figures("a b c a b c\n\na b c\n\n x\n x") == {
        "n_words": 11, "word_chars": 11, "n_symbols": 0, "n_dup_lines": 1, "n_repeat_words": 9,
    }
    assert quality.line_fault("Home | News | Sport | Contact") == "navigation"
    assert quality.line_fault("the%%% word*** here### now&&&") == "punctuation"
    assert quality.line_fault("All rights reserved.") == "boilerplate"
    assert quality.line_fault("A plain sentence (with R&D | and marks!), that stays.") is None
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, prose, 5.0), (2, prose + "\nHome | News | Sport | Contact", 5.0), (3, None, 5.0), (4, prose.replace(" ", "%%% "), 5.0), (5, "short", None)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lost double")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, True, False, False, False] and 0 < found[2].lost_ < 0.1
    assert found[2].clean_text == prose and found[3].base_failed and not found[4].base_failed


def test_junk_lines_of_other_forms():
    menu = ["Home", "News", "", "Sport", "Contact us"]
    prose = ["A sentence about something.", "Short one.", "Heading", "And more, with an end."]
    assert quality.line_faults(menu) == ["navigation", "navigation", None, "navigation", "navigation"]
    assert quality.line_faults([*prose, *menu[:3]]) == [None] * 7
    assert quality.line_faults([*menu, prose[0], ""])[-2:] == [None, None]
    assert quality.line_fault("BUY NOW CHEAP WATCHES ONLINE") == "punctuation"
    assert quality.line_fault("NASA and ESA agree on a date") is None
    assert quality.line_fault("=== a --- b ===") == "punctuation"
    assert quality.line_fault("cheap shoes discount " * 12) == "punctuation"
    assert quality.line_fault("cheap shoes, discount " * 12) is None
    assert quality.line_faults([]) == [] and quality.clean_text("") == ("", 0.0)


def repeated_words(words):
    """How many words lie in a three-word window that occurs twice, by comparing all windows."""
    starts = range(len(words) - 2)
    twice = [i for i in starts if any(words[i : i + 3] == words[j : j + 3] for j in starts if j != i)]
    return len({at for i in twice for at in (i, i + 1, i + 2)})


def test_quality_figures_equal_brute_force():
    random.seed(3)
    for size in range(40):
        text = "".join(random.choices(["a", "b", "#", " ", " ", "\n", "\t", "\u00a0", "<x> "], k=size * 3))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        assert quality.text_figures(text) == {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_dup_lines": sum(line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for i, line in enumerate(lines)),
            "n_repeat_words": repeated_words(words),
        }


def test_cross_parsing_counts_longest_matches():
    random.seed(1)
    learned = "".join(random.choices("abc ", k=300))
    parser = language.CrossParser((("x", learned), ("y", "dd")))
    for text in ["abcabc", "d", "ab d", "".join(random.choices("abcd ", k=250))]:
        expected, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in learned:
                end += 1
            expected, at = expected + 1, end
        assert parser.phrases([text])[0][0, 0] == expected


def test_language_of_held_out_texts(spark):
    random.seed(2)
    syllables = {"en": ["the", "ing", "er"], "fr": ["ou", "eau", "é"]}

    def text(lang):
        return " ".join("".join(random.choices(syllables[lang], k=2)) for _ in range(30))

    known = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["en", "fr"] * 20)] + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string")
    rows = [(1, text("en"), "en"), (2, text("fr"), "fr"), (3, None, "und"), (4, "123 .", "und"), (5, "", "und")]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), known).collect()
    assert all(r.lang_pred == r.score for r in found) and all(0 <= r.score_ <= 1 for r in found)


def test_page_text(spark):
    def page(i):
        return (
            f"<html><head><title>t{i}</title></head><body><nav><a href=x>menu {i}</a></nav><div class='k1'>Same words on all pages</div>"
            f"<div class=k2><h1>Title {i}</h1><p>First&nbsp;part &amp; <b>bold</b>\n {i}<p>Second <!-- <p>no --> part {i}</div>"
            f"<div class='comments'><p>reader says {i}</p></div><script>var a='<p>x</p>'</script><footer>f {i}</footer></body></html>"
        )

    rows = [(i, "http://a.example/" + str(i), page(i), 0) for i in range(12)] + [(20, None, None, 0), (21, "x", "", 0), (22, "//b.example", "plain < text", 0)]
    found = {r.page_id: r.main_text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert all(found[i] == f"Title {i}\n\nFirst part & bold {i}\n\nSecond part {i}" for i in range(12))
    assert (found[20], found[21], found[22]) == ("", "", "plain < text")


def test_template_decides_where_markup_tells_nothing(spark):
    def page(i):
        return (
            f"<body><div class=a1>Same on all pages</div><div class=a2>Rotating offer {i % 3}</div>"
            f"<div class=a3><h1>Title {i}</h1><p>Story {i}</p></div><div class=a2>Rotating offer {(i + 1) % 3}</div></body>"
        )

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.main_text == f"Title {r.page_id}\n\nStory {r.page_id}" for r in found) and len(found) == 12
    assert "Rotating offer" in html_text.main_text(page(1), frozenset()) and "Same" in html_text.main_text(page(1), frozenset())
    # An article may return on other pages.
    rows = [(i, f"http://a.example/{i}", f"<body><i>{i}</i><article><h1>Copy</h1><p>Of</p><p>story {i % 2}</p></article></body>") for i in range(12)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.main_text == f"Copy\n\nOf\n\nstory {r.page_id % 2}" for r in found)


def test_names_of_elements():
    for names in ("ad", "site-header", "cookie_notice wide", "comment-list", "x share-buttons", "ad-2"):
        assert html_text.names_aside(names)
    for names in ("", "post-header", "share-price", "article-comments-on-law", "lead"):
        assert not html_text.names_aside(names)
    source = "<article><div class='post-header'><h1>Title</h1></div><p class='share-price'>Up</p><div class=comments>No</div></article>"
    assert html_text.main_text(source, frozenset()) == "Title\n\nUp"


def test_linked_blocks_of_an_article_stay():
    linked = "<p><a href=x>A linked reference</a></p>"
    assert html_text.main_text(f"<article><p>Text</p>{linked}</article>{linked}", frozenset()) == "Text\n\nA linked reference"
    assert html_text.main_text(f"<main><p>Text</p>{linked}</main>", frozenset()) == "Text"
