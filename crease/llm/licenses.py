"""License scan: an exact set-similarity join of text blocks with license notices.

A text holds a notice if a run of its words has at least ``containment`` of the
notice's words.  A run is :data:`SLACK` words longer than the notice and does not
heed line breaks, so wrapped notices are found.  Texts are cut into overlapping
blocks that hold every run whole, and a block is seen as the set of its words.
The join finds every block with enough words of a notice, using the rules of
prefix-filtered set joins:

* words are ordered by how many blocks hold them, rarest first, over all texts;
* two sets that share enough words must share one among the first few of each,
  so only those prefix words are joined;
* a block with too few words (length filter), or whose match comes too late for
  enough words to follow (positional filter), is never compared.

The runs of the blocks found are then compared one by one.  Notices of different
licenses share most of their words, so a run must also hold the words that tell
its license from others.

Besides, :data:`PHRASES` are found word for word.  Words are runs of letters,
digits and non-ASCII characters in lower case.  A null text is an empty one: no
words, no labels, score 0.  Repeated rows keep one result each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import stage

# Phrases that name a license, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# The GNU license, unless versions 1 or 2 alone are named.
GPL = "gnu general public licen[cs]e(?! (version |v)?[12]( [0-9])?+(?! or))"
# Short notices by which works declare a license: label, text, and a pattern of the words that tell it from other licenses.
NOTICES = [
    ("mit", "Released under the MIT License.", "mit( [^ ]+)? licen[cs]e|under( the)? mit"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "associated documentation files",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache( [^ ]+){0,4} 2|2( [^ ]+){0,4} apache"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "by nc|non ?commercial"),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "attribution non ?commercial",
    ),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "by( nc)? sa|share ?alike"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", GPL),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        GPL,
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source( [^ ]+)? binary"),
    ("all-rights-reserved", "All rights reserved.", "reserved"),
]
SLACK = 8  # other words that may stand among those of a notice
AFTER = 4  # words after a run that its pattern may look at
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _places(words: str, phrase: str, label: str) -> Column:
    """Structs of start, from 0, and label for each place where the words of ``phrase`` stand together in the array ``words``."""
    parts = phrase.split()
    same = " and ".join(f"get({words}, i + {k}) = '{w}'" for k, w in enumerate(parts))
    starts = F.expr(f"filter(sequence(0, greatest(size({words}) - {len(parts)}, 0)), i -> {same})")
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))


def scan(
    docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, phrases: dict[str, str] = PHRASES, containment: float = 0.8
) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for each row of ``docs``.

    n_base counts the places of phrases, first_word and last_word are their
    smallest and largest start.  score is the largest containment of a notice,
    or 1 with a phrase."""
    sets = [(label, sorted(set(_words(text)))) for label, text, _ in notices]
    need = [max(1, -int(-containment * len(words) // 1)) for _, words in sets]
    spans = [len(_words(text)) + SLACK for _, text, _ in notices]
    reach = max(spans) + AFTER
    known = sorted({w for _, words in sets for w in words})
    of_notices = lambda words: F.array_intersect(words, F.array(*map(F.lit, known)))

    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    # A run that starts in the first half of a block ends inside the block.
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(reach))
    blocks = F.transform(starts, lambda i: F.slice("words", i + 1, 2 * reach))
    # A text without the longest word of any phrase holds no phrase.
    telling = F.array(*(F.lit(max(p.split(), key=len)) for p in phrases))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(blocks, lambda words: F.size(of_notices(words)) >= min(need)).alias("blocks"),
        F.when(F.arrays_overlap("words", telling), F.col("words")).alias("words"),
    )
    places = [_places("words", phrase, label) for phrase, label in phrases.items()]
    base = F.when(F.col("words").isNotNull(), F.concat(*places))
    scanned = stage(rows.select("row", "doc_id", "n_words", "blocks", base.alias("base")), "license-blocks")

    single = scanned.select("row", F.explode("blocks").alias("text")).select("row", "text", of_notices(F.col("text")).alias("block"))
    counts = {r["word"]: r["count"] for r in single.select(F.explode("block").alias("word")).groupBy("word").count().collect()}
    order = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    ranks = F.create_map(*(F.lit(x) for item in order.items() for x in item))
    ordered = single.select("row", "text", F.array_sort(F.transform("block", lambda w: ranks[w])).alias("block"))

    templates = []
    for (label, words), least, span, (_, _, pattern) in zip(sets, need, spans, notices):
        ranked = sorted(order[w] for w in words)
        templates += [(word, place, label, ranked, least, words, span, f"(^| )({pattern})( |$)") for place, word in enumerate(ranked[: len(ranked) - least + 1])]
    # One row for each prefix word of each notice: bounded by the list of notices.
    schema = "word int, place int, label string, notice array<int>, least int, words array<string>, span int, pattern string"
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(templates, schema))
    left_over = F.least(F.size("block") - F.col("at"), F.size("notice") - F.col("place"))
    candidates = ordered.select("row", "text", "block", F.posexplode("block").alias("at", "word")).join(prefixes, "word").where(left_over >= F.col("least"))
    shared = F.array_intersect("block", "notice")
    # A block and a notice can meet at several words; the rarest one counts.
    candidates = candidates.where((F.size(shared) >= F.col("least")) & (F.array_min(shared) == F.col("word")))
    run = lambda i, more=0: F.slice("text", i, F.col("span") + more)
    tells = lambda i: F.regexp(F.array_join(run(i, AFTER), " "), F.col("pattern"))
    held = lambda i: F.size(F.array_intersect(run(i), F.col("words")))
    held_if_told = lambda i: F.when(held(i) >= F.col("least"), F.when(tells(i), held(i)))
    most = F.array_max(F.transform(F.sequence(F.lit(1), F.least(F.size("text"), F.lit(reach))), held_if_told))
    matched = candidates.select("row", "label", "least", "notice", most.alias("most")).where("most >= least")
    matched = matched.select("row", "label", (F.col("most") / F.size("notice")).alias("share"))
    found = matched.groupBy("row").agg(F.collect_set("label").alias("own"), F.max("share").alias("share"))

    none = F.array().cast("array<string>")
    starts, base_labels = F.col("base.at"), F.coalesce(F.col("base.label"), none)
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    n_base = F.when(F.col("base").isNull(), 0).otherwise(F.size("base")).cast("long")
    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        text(base_labels).alias("base_labels"),
        text(F.concat(base_labels, F.coalesce("own", none))).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
