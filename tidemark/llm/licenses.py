"""License notices in documents, by exact set similarity with notice templates.

Text blocks are windows of words, about as long as a template, and start at every word that the
template has; they end before a word that marks another license. A block matches a template if it
contains at least a given share of its distinct words, among them all that tell the license from
others. Words are ordered by how many documents hold them, rarest first. Two sets that share
enough words then also share one of their first few. An index over these prefix words gives the
templates that a document may match; set sizes and the positions of shared words leave few blocks
to compare in full, and none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import plain, text_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Common one-sentence notices of public licenses.
NOTICES = {
    "agpl-3": "licensed under the gnu affero general public license version 3",
    "apache-2": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc0": "the person who associated a work with this deed has dedicated the work to the public domain",
    "gpl-2": "licensed under the gnu general public license version 2",
    "gpl-3": "licensed under the gnu general public license version 3",
    "lgpl": "licensed under the gnu lesser general public license",
    "mit": "released under the mit license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# Names of licenses as running text has them, whatever verb stands before.
NAMES = {
    "gnu affero general public license version 3": "agpl-3",
    "gnu affero general public license v3": "agpl-3",
    "apache license version 2 0": "apache-2",
    "apache license 2 0": "apache-2",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial 4 0": "cc-by-nc",
    "creative commons attribution sharealike 4 0": "cc-by-sa",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license v2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "under mit license": "mit",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
}

GNU = (
    "this {} is free software you can redistribute it and or modify it under the terms of the gnu {} public license as published "
    "by the free software foundation either version {} of the license or at your option any later version"
)
CREATIVE_COMMONS = (
    "this work is licensed under the creative commons attribution {} 4 0 international license to view a copy of this license visit "
    "http creativecommons org licenses {} 4 0 or send a letter to creative commons po box 1866 mountain view ca 94042 usa"
)


class Template(NamedTuple):
    """Words of a notice; ``needed`` ones must all be in a block, ``barred`` ones must not."""

    label: str
    text: str
    block_words: int
    needed: str = ""
    barred: str = ""


def full_text(label: str, text: str, needed: str, barred: str = "") -> Template:
    """A template whose blocks leave room for an eighth more words."""
    return Template(label, text, len(text.split()) * 9 // 8, needed, barred)


# Standard notices and license texts, long enough to be known with some words changed.
TEXTS = [
    full_text("agpl-3", GNU.format("program", "affero general", "3"), "affero public 3"),
    full_text(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or agreed "
        "to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of "
        "any kind either express or implied",
        "apache 2",
    ),
    full_text(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution",
        "source binary",
    ),
    full_text("cc-by", CREATIVE_COMMONS.format("", "by"), "attribution", "noncommercial nc sharealike sa noderivatives nd"),
    full_text("cc-by-nc", CREATIVE_COMMONS.format("noncommercial", "by nc"), "noncommercial", "sharealike sa noderivatives nd"),
    full_text("cc-by-sa", CREATIVE_COMMONS.format("sharealike", "by sa"), "sharealike", "noncommercial nc"),
    full_text(
        "cc0",
        "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her "
        "rights to the work worldwide under copyright law including all related and neighboring rights to the extent allowed by law",
        "dedicated public domain",
    ),
    full_text("gpl-2", GNU.format("program", "general", "2"), "general public 2", "affero lesser library"),
    full_text("gpl-3", GNU.format("program", "general", "3"), "general public 3", "affero lesser library"),
    full_text("lgpl", GNU.format("library", "lesser general", ""), "lesser public"),
    full_text(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions",
        "permission granted",
    ),
    full_text(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
        "with this file you can obtain one at http mozilla org mpl 2 0",
        "mozilla 2",
    ),
]

# Words that make a notice one of another license.
APART = {
    "cc-by": "noncommercial nc sharealike sa noderivatives nd",
    "gpl-2": "affero lesser",
    "gpl-3": "affero lesser",
    "mit": "apache gnu gpl bsd mozilla mpl creative commons cc",
}

TEMPLATES = [
    *(full_text(label, text, "", APART.get(label, "")) for label, text in NOTICES.items()),
    *(Template(label, name, len(name.split()), name) for name, label in NAMES.items()),
    # With room for a word in between.
    Template("mit", "under the mit license", 5, "mit license", APART["mit"]),
    *TEXTS,
]


def license_words(text: Column) -> Column:
    """Words with A-Z lower-cased: ASCII letters and digits, and any non-ASCII characters."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def word_order(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """The template words, those in the fewest documents first; their number is fixed."""
    found = words.select(F.explode(F.array_intersect(literal(vocabulary), "words")).alias("word"))
    seen = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))


def template_rows(templates: Sequence[Template], order: list[str], threshold: float) -> tuple[Column, Column]:
    """The templates as an array of structs, and an index: the numbers of those with a prefix word.

    ``own`` holds a template's words in global order, and ``least`` how many a block must share.
    """
    rows, index = [], {}
    for k, t in enumerate(templates):
        own, needed = ([w for w in order if w in part.split()] for part in (t.text, t.needed))
        least = math.ceil(threshold * len(own))
        for word in own[: len(own) - least + 1]:
            index.setdefault(word, []).append(k)
        rows.append(F.struct(
            F.lit(t.label).alias("label"), literal(own).alias("own"), F.lit(least).alias("least"), literal(needed).alias("needed"),
            literal(t.barred.split()).alias("barred"), F.lit(t.block_words).alias("block_words"),
        ))
    return F.array(*rows), F.create_map(*[x for word, ks in index.items() for x in (F.lit(word), F.array(*map(F.lit, ks)))])


def containment(block: Column, template: Column) -> Column:
    """Share of the template's words in a block, or zero if too few are there.

    Both word lists are in global order.
    """
    own, least = template["own"], template["least"]
    common = F.array_intersect(block, F.slice(own, 1, F.size(own) - least + 1))
    first = F.element_at(common, 1)
    reach = F.least(F.size(own) - F.array_position(own, first), F.size(block) - F.array_position(block, first))
    shared = F.size(F.array_intersect(block, own))
    fits = (F.size(block) >= least) & (F.size(common) > 0) & (reach + 1 >= least) & (shared >= least)
    return F.when(fits & has_all(block, template["needed"]), shared / F.size(own)).otherwise(0.0)


def has_all(words: Column, needed: Column) -> Column:
    return F.size(F.array_intersect(words, needed)) == F.size(needed)


def best_share(template: Column, order: list[str]) -> Column:
    """The largest share of a template's words in any block of a document, zero without a match.

    A block that starts elsewhere holds no more of them than the one from its first template word on.
    """

    def share(start: Column) -> Column:
        window = F.slice("words", start, template["block_words"])
        other = F.array_min(F.filter(F.transform(template["barred"], lambda w: F.array_position(window, w)), lambda at: at > 0))
        block = F.slice(window, 1, F.coalesce(other - 1, F.size(window)).cast("int"))
        return containment(F.array_intersect(literal(order), block), template)

    starts = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(template["own"], w), i + 1)), lambda i: i.isNotNull())
    return F.array_max(F.transform(starts, share))


def scan(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.95,
) -> DataFrame:
    """Licenses named in each document; one row per row of ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the exact phrases.
    ``labels`` adds the templates that a block anywhere in the document matches. ``score`` is
    the largest share of a template found, and 1 where a phrase stands. A null text is empty.
    """
    words = plain(documents, "doc_id", "text").select("doc_id", license_words(text_of()).alias("words"))
    order = word_order(words, sorted({w for t in templates for w in f"{t.text} {t.needed} {t.barred}".split()}))

    joined = words.withColumn("line", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    joined = joined.withColumn("known", F.array_intersect(literal(order), "words")).withColumn("n_words", F.size("words").cast("long"))
    placed, starts, ends, counts, base = joined, [], [], [], []
    for k, (phrase, label) in enumerate(phrases.items()):
        parts = F.split("line", f"(?<= ){phrase}(?= )")
        placed = placed.withColumn(f"parts{k}", F.when(F.contains("line", F.lit(f" {phrase} ")), parts))
        here = F.col(f"parts{k}")
        counts.append(F.coalesce(F.size(here) - 1, F.lit(0)))
        starts.append(F.when(here.isNotNull(), word_count(F.element_at(here, 1))))
        ends.append(F.col("n_words") - word_count(F.element_at(here, -1)) - len(phrase.split()))
        base.append(F.when(here.isNotNull(), F.lit(label)))
    rows, index = template_rows(templates, order, threshold)
    numbers = F.array_distinct(F.flatten(F.transform(F.array_intersect(F.map_keys(index), "known"), lambda w: index[w])))
    # Whole documents that lack too many of the words, or one that is needed, have no such block.
    possible = F.filter(
        F.transform(numbers, lambda k: F.get(rows, k)),
        lambda t: (F.size(F.array_intersect("known", t["own"])) >= t["least"]) & has_all(F.col("known"), t["needed"]),
    )
    placed = placed.withColumn("possible", possible)
    matches = F.transform("possible", lambda t: F.struct(t["label"].alias("label"), best_share(t, order).alias("share")))
    placed = placed.withColumn("matches", F.filter(matches, lambda m: m["share"] > 0))
    found = F.coalesce(F.col("matches.label"), F.array().cast("array<string>"))
    named = F.array_compact(F.array(*base))
    return placed.select(
        "doc_id",
        "n_words",
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.array_min(F.array(*starts)).cast("long").alias("first_word"),
        F.array_max(F.array(*ends)).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, found)), ",").alias("labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.share"), F.lit(0.0))).alias("score"),
    )


def word_count(line: Column) -> Column:
    """Words of a part of a line in which every word has one blank on each side."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) - 1
