"""Find licence statements in texts with ordered signature rules.

Every rule is a regular expression over words. Words that a match must have, taken from
the rules themselves, let most texts and rules be skipped. Where detections overlap, one
that lies inside another of at least its priority is dropped. Everything happens within
the row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.llm.common import ascii_lower, bound, documents, unused

#: A word is a run of a-z, 0-9 and characters beyond ASCII, once A-Z are in lower case.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, with the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, names, versions. Names are patterns over words in lower case.
FAMILIES = [
    ("afl", "academic free", "1 1|1 2|2 0|2 1|3 0"),
    ("agpl", "(gnu )?affero general public|agpl", "1 0|3 0|3"),
    ("apache", "apache( software)?", "1 0|1 1|2 0|2"),
    ("apsl", "apple public source", "1 0|1 1|1 2|2 0"),
    ("artistic", "(perl )?artistic", "1 0|2 0"),
    ("beerware", "beerware|beer ware", ""),
    ("bsd", "(original |modified |new )?bsd", ""),
    ("bsd-2-clause", "bsd 2 clause|2 clause bsd|simplified bsd", ""),
    ("bsd-3-clause", "bsd 3 clause|3 clause bsd", ""),
    ("bsl", "boost software", "1 0"),
    ("busl", "business source", "1 0|1 1"),
    ("cc-by", "(cc|creative commons) by|creative commons attribution", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "(cc|creative commons) by nc", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "(cc|creative commons) by nc nd", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "(cc|creative commons) by nc sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "(cc|creative commons) by nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "(cc|creative commons) by sa|creative commons attribution (sharealike|share alike)", "1 0|2 0|2 5|3 0|4 0"),
    ("cc0", "cc0|creative commons zero", "1 0"),
    ("cddl", "common development and distribution|cddl", "1 0|1 1"),
    ("cecill", "cecill", "1 0|1 1|2 0|2 1"),
    ("cpl", "common public", "1 0"),
    ("ecl", "educational community", "1 0|2 0"),
    ("epl", "eclipse public", "1 0|2 0"),
    ("eupl", "european union public", "1 0|1 1|1 2"),
    ("gfdl", "gnu free documentation", "1 1|1 2|1 3"),
    ("gpl", "gpl", "1 0|2 0|3 0|1|2|3"),
    ("gpl", "gnu general public", "1 0|2 0|3 0|1|2|3"),
    ("hpnd", "historical permission notice and disclaimer", ""),
    ("ipl", "ibm public", "1 0"),
    ("isc", "isc|internet systems consortium", ""),
    ("lgpl", "lgpl", "2 0|2 1|3 0|2|3"),
    ("lgpl", "(gnu )?(lesser|library) general public", "2 0|2 1|3 0|2|3"),
    ("lppl", "latex project public", "1 0|1 1|1 2|1 3"),
    ("mit", "(the )?mit|mit x11|x11 mit", ""),
    ("mpl", "mozilla public", "1 0|1 1|2 0"),
    ("ms-pl", "microsoft public", ""),
    ("ms-rl", "microsoft reciprocal", ""),
    ("mulan", "mulan (permissive software|psl)", "1 0|2 0|1|2"),
    ("ncsa", "university of illinois ncsa( open source)?|ncsa", ""),
    ("odbl", "open database|open data commons open database", "1 0"),
    ("ofl", "(sil )?open font", "1 0|1 1"),
    ("openssl", "openssl", ""),
    ("osl", "open software", "1 0|1 1|2 0|2 1|3 0"),
    ("php", "php", "3 0|3 01"),
    ("postgresql", "postgresql", ""),
    ("psf", "python software foundation", "2 0|2"),
    ("qpl", "q public", "1 0"),
    ("unlicense", "the unlicense", ""),
    ("upl", "universal permissive", "1 0"),
    ("wtfpl", "wtfpl", "1|2"),
    ("zlib", "zlib( libpng)?", ""),
    ("zpl", "zope public", "1 1|2 0|2 1"),
]

#: Label and a sentence of the licence's own text.
BODIES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl-2.0", "you may copy and distribute verbatim copies of the program s source code as you receive it in any medium"),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("epl-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license( v)? 2 0"),
    ("epl-1.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("upl", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software"),
]

_GRANTED = "(licen[cs]ed|released|distributed|provided|available|published) (under|according to)"
_GRANT = f"{_GRANTED}( the)?( terms of)?( the)?"
_NOTICE = "licen[cs]e"
_SPDX = "spdx licen[cs]e identifier"
#: In a text in lower case: what stands before a licence of an SPDX expression, and that licence with
#: its exception. The expression goes on only at "and" or "or", right after the licence before.
_SPDX_ITEM = (
    r"""(spdx[ _-]licen[cs]e[ _-]identifier[ \t:="'(]*|(?<!^)\G[ \t)]*[ \t)](?:and|or)[ \t(]+)"""
    r"([a-z0-9][a-z0-9.+-]*(?:[ \t]+with[ \t]+[a-z0-9.+-]+)?)"
)


@dataclass(frozen=True)
class Rule:
    """One signature. Of overlapping detections the lower `priority` number wins.

    `anchor` is a part that every match has, and each match has one of the `keywords`.
    """

    priority: int
    label: str
    anchor: str
    keywords: tuple[str, ...]
    pattern: str
    score: float


def keywords(names: str) -> tuple[str, ...]:
    """For each alternative of `names`, the longest word that it cannot do without."""
    found = []
    for name in re.split(r"\|(?![^()]*\))", names):
        words = re.sub(r"\([^()]*\)\??", " ", name).split()
        found.append(max(reversed(words), key=len))
    return tuple(dict.fromkeys(found))


def rules() -> list[Rule]:
    """All rules: names in a grant, as a notice or as an SPDX identifier, and licence texts."""
    found = []
    for label, names, versions in FAMILIES:
        name, own = f"({names})", keywords(names)
        identifier = label.replace("-", " ")
        for version in filter(None, versions.split("|")):
            full = f"{label}-{version.replace(' ', '.')}"
            stated = f"{name}( {_NOTICE})?( version| v)? {version}"
            found.append(Rule(1, full, _GRANTED, own, f"{_GRANT} {stated}( {_NOTICE})?", 1.0))
            found.append(Rule(2, full, _NOTICE, own, f"{stated} {_NOTICE}|{name} {_NOTICE}( version| v)? {version}", 0.9))
            found.append(_spdx_rule(1, full, f"{identifier} {version}( only| or later)?"))
        found.append(Rule(3, label, _GRANTED, own, f"{_GRANT} {name}( {_NOTICE})?", 0.8))
        found.append(Rule(4, label, _NOTICE, own, f"{name} {_NOTICE}", 0.6))
        found.append(_spdx_rule(2, label, identifier))
    for label, sentence in BODIES:
        found.append(Rule(2, label, " ".join(sentence.split()[:4]), keywords(sentence), sentence, 0.9))
    public = "(released|dedicated|placed|donated) (in|into|to) the public domain"
    found.append(Rule(3, "public-domain", "public domain", keywords(public), public, 0.8))
    found.append(Rule(2, "spdx", _SPDX, ("spdx",), _SPDX, 0.9))
    return found


def _spdx_rule(priority: int, label: str, identifier: str) -> Rule:
    """A licence of an SPDX expression; "!" stands for the start of one."""
    return Rule(priority, label, _SPDX, ("spdx",), f"({_SPDX} )?!{identifier}", 1.0)


def gate() -> str:
    """A pattern for texts as they are; without a match no rule and no phrase has one."""
    anchors = dict.fromkeys([*(rule.anchor for rule in rules()), *PHRASES])
    found = "|".join(anchor.replace(" ", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+") for anchor in anchors)
    return f"(?i)(?<![a-z0-9])(?:{found})"  # only where a word may start, which spares most places


def word_regex(pattern: str) -> str:
    """`pattern` for a text whose words carry their position: "0:the 1:mit 2:license".

    A word after "!" in `pattern` must start a licence of an SPDX expression, as in "3!:mit".
    """
    # A character class such as [cs] belongs to the word around it.
    numbered = re.sub(
        r"(?<![\w\]])(!?)([a-z0-9](?:[a-z0-9]|\[[a-z]+\])*)", lambda word: f"[0-9]+{word[1] or '!?'}:{word[2]}", pattern
    )
    return f"(?<![^ ])(?:{numbered})(?![^ ])"


def _numbered(text: Column) -> Column:
    """The words of `text` with their positions; "!" marks those that start a licence of an SPDX expression."""
    # No capital is left in the lowered text, so one can mark a word until it is numbered.
    marked = F.regexp_replace(ascii_lower(text), F.lit(_SPDX_ITEM), F.lit("$1X$2"))
    words = F.regexp_extract_all(marked, F.lit(_CASED_WORD), 0)
    joined = F.array_join(F.transform(words, lambda word, i: F.concat(i.cast("string"), F.lit(":"), word)), " ")
    return F.replace(joined, F.lit(":X"), F.lit("!:"))


def _span(found: Column) -> tuple[Column, Column]:
    """First word and the word after the last of a match in a numbered text."""
    start = F.regexp_extract(found, "^[0-9]+", 0).cast("int")
    return start, start + F.size(F.split(found, " "))


def _detections(text: Column, table: Column) -> Column:
    """All matches of the rules of which `text` has a keyword, sorted by start, longest first."""

    def of_rule(rule: Column) -> Column:
        def detection(found: Column) -> Column:
            start, end = _span(found)
            return F.struct(
                start.alias("start"), (-end).alias("minus_end"), *[rule[c].alias(c) for c in ("priority", "label", "score")]
            )

        return F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), detection)

    wanted = F.filter(table, lambda rule: F.exists(rule["keywords"], lambda word: F.contains(text, word)))
    return F.array_sort(F.flatten(F.transform(wanted, of_rule)))


_DETECTION = "struct<start:int,minus_end:int,priority:int,label:string,score:double>"


def _outermost(detections: Column) -> Column:
    """Without those inside an earlier one of the same or a better priority."""

    def step(state: Column, x: Column) -> Column:
        inside = (x["minus_end"] >= state["minus_end"]) & (x["priority"] >= state["priority"])
        wider = x["minus_end"] < state["minus_end"]
        return F.when(inside, state).otherwise(
            F.struct(
                F.least(x["minus_end"], state["minus_end"]).alias("minus_end"),
                F.when(wider, x["priority"]).otherwise(state["priority"]).alias("priority"),
                F.array_append(state["kept"], x).alias("kept"),
            )
        )

    start = F.struct(
        F.lit(0).alias("minus_end"), F.lit(0).alias("priority"), F.array().cast(f"array<{_DETECTION}>").alias("kept")
    )
    return F.aggregate(detections, start, step, lambda state: state["kept"])


def _phrase_places(text: Column) -> Column:
    """(start, label) of all places of PHRASES."""

    def places(phrase: str, label: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(word_regex(phrase)), 0)
        return F.transform(found, lambda m: F.struct(_span(m)[0].alias("start"), F.lit(label).alias("label")))

    return F.concat(*[places(*item) for item in PHRASES.items()])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """`docs` plus n_words, phrases and licenses.

    `phrases` lists (start, label) of every place of PHRASES; `licenses` lists the
    detections of the rules: start and end word, label, rule priority and score. Both
    are empty for a null or empty text. New columns whose names `docs` already uses get
    an underscore at their end.
    """
    n_words, scan, phrases, licenses = (unused(docs, c) for c in ("n_words", "scan", "phrases", "licenses"))
    table = F.array(
        *[
            F.struct(
                F.lit(r.priority).alias("priority"),
                F.lit(r.label).alias("label"),
                F.lit(r.score).alias("score"),
                F.array(*[F.lit(f":{word}") for word in r.keywords]).alias("keywords"),
                F.lit(word_regex(r.pattern)).alias("pattern"),
            )
            for r in rules()
        ]
    )

    def results(text: Column) -> Column:
        spans = F.transform(
            _outermost(_detections(text, table)),
            lambda d: F.struct(
                d["start"].alias("start"), (-d["minus_end"]).alias("end"), *[d[c].alias(c) for c in ("label", "priority", "score")]
            ),
        )
        return F.struct(_phrase_places(text).alias("phrases"), spans.alias("licenses"))

    searched = docs.withColumn(n_words, F.coalesce(F.regexp_count("text", F.lit(_CASED_WORD)), F.lit(0)).cast("long")).withColumn(
        scan, F.when(F.col("text").rlike(gate()), bound(_numbered(F.col("text")), results))
    )
    return searched.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        n_words,
        F.coalesce(F.col(scan)["phrases"], F.array()).alias(phrases),
        F.coalesce(F.col(scan)["licenses"], F.array()).alias(licenses),
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places of the fixed phrases, and all licences found, as sorted labels."""
    found = scan_licenses(documents(spark, tables_dir, "doc_id", "text"))
    starts, named = F.col("phrases")["start"], F.col("phrases")["label"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("licenses")["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(F.col("licenses")["score"]), F.when(F.size("phrases") > 0, 0.6), F.lit(0.0)).alias("score"),
    )
