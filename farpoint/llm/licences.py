"""Finding licence notices in texts.

Texts are cut into overlapping windows of words, in lengths that fit the templates.  A
window and a template with a common MinHash value in any band are compared exactly: the
share of the template's word n-grams that the window contains decides.

A match lacks few of its template's n-grams, so it has one of any slightly larger choice
of them.  Texts without any of those, and windows with too few known n-grams, are left out
early; that drops no match.  All steps are column expressions and one join with the table
of template bands, which is as small as the list of templates given.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
}


_GNU = "General Public License as published by the Free Software Foundation"

#: The usual headers of source files and pages.
HEADERS = {
    "GPL-3.0": [f"under the terms of the GNU {_GNU}, either version 3 of the License",
                f"under the terms of the GNU {_GNU}, version 3"],
    "GPL-2.0": [f"under the terms of the GNU {_GNU}; either version 2 of the License",
                f"under the terms of the GNU {_GNU}; version 2",
                "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"],
    "LGPL-3.0": [f"under the terms of the GNU Lesser {_GNU}, either version 3 of the License"],
    "LGPL-2.1": [f"under the terms of the GNU Lesser {_GNU}; either version 2.1 of the License"],
    "AGPL-3.0": [f"under the terms of the GNU Affero {_GNU}, either version 3 of the License",
                 f"under the terms of the GNU Affero {_GNU}, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"],
    "CC-BY-4.0": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def known_templates() -> dict[str, list[str]]:
    """Short notices, headers and whole texts (``licence_texts``) of common licences."""
    found = defaultdict(list, {name: [notice] for name, notice in NOTICES.items()})
    for name, headers in HEADERS.items():
        found[name] += headers
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8"))
    return dict(found)


def _literal(hashes: Sequence[int]) -> Column:
    return F.split(F.lit(",".join(map(str, hashes))), ",").cast("array<bigint>")


def grams(text: Column, words: int = WORDS) -> Column:
    """Hashes of every ``words`` words in a row, without regard to case and punctuation; null if there are fewer."""
    parts = F.filter(F.split(F.lower(text), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), lambda w: w != "")
    return F.transform(F.array(parts), lambda p: F.when(
        F.size(p) >= words,
        F.transform(F.sequence(F.lit(1), F.size(p) - words + 1), lambda i: F.xxhash64(F.slice(p, i, words)))))[0]


def minima(part: Column, bands: int) -> Column:
    """One minimum hash of a set of n-grams for each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda k: F.array_min(F.transform(part, lambda g: F.xxhash64(g, k))))


def find_licences(docs: DataFrame, templates: dict[str, str | Sequence[str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text", containment: float = 0.8, bands: int = 32) -> DataFrame:
    """Licences of which a text contains at least ``containment`` of a template.

    A licence has one template or several; :func:`known_templates` is the default.

    One row per id and licence: ``licence``, ``containment`` (the highest of any template and
    window), ``first_word`` and ``last_word``, the word numbers (from 0) between which the best
    template's n-grams were found; if several tie, the longest and then the first.  Of licences found
    in the same words, as with versions of one licence, only the most contained is returned, or the
    longest of those.  A window has at most four times the n-grams of its template, so
    a template inside it has a similarity of a quarter at least and meets it in one of 32
    bands with probability 0.9999.

    Null and empty texts match nothing.  Repeated rows of an id give one row per licence.
    Templates need five words; shorter ones are refused.
    """
    spark = docs.sparkSession
    pairs = [(name, notice) for name, notices in (templates or known_templates()).items()
             for notice in ([notices] if isinstance(notices, str) else notices)]
    wanted = (spark.createDataFrame(pairs, "licence string, notice string")
              .select("licence", F.array_distinct(grams(F.col("notice"))).alias("template"))
              .withColumn("length", F.pow(2, F.ceil(F.log2(F.size("template"))) + 1).cast("int")))
    listed = wanted.collect()  # as many rows as the caller's list
    if short := [row.licence for row in listed if not row.template]:
        raise ValueError(f"templates of fewer than {WORDS} words: {short}")
    some, by_length, least = defaultdict(set), defaultdict(set), {}
    for row in listed:
        n = len(row.template)
        needed = max(1, ceil(containment * n - 1e-9))
        some[row.length].update(row.template[:n - needed + 1])
        by_length[row.length].update(row.template)
        least[row.length] = min(needed, least.get(row.length, n))
    lengths = F.array(*[F.lit(n) for n in sorted(by_length)])
    enough = likely = F.lit(False)
    for n, known in sorted(by_length.items()):
        likely = likely | ((F.size("grams") >= least[n]) & F.arrays_overlap("grams", _literal(sorted(some[n]))))
        enough = F.when(F.col("length") == n, (F.size("part") >= least[n])
                        & (F.size(F.array_intersect("part", _literal(sorted(known)))) >= least[n])).otherwise(enough)

    hit = (docs.select(F.col(id_column).alias("id"), grams(F.col(text_column)).alias("grams"))
           .where(likely))
    windows = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(0), F.size("grams") - 1, F.greatest(F.lit(1), F.floor(n / 2).cast("int"))),
        lambda at: F.struct(n.alias("length"), at.alias("first_word"), F.slice("grams", at + 1, n).alias("part")))))
    bound = (hit.select("id", F.explode(windows).alias("w")).select("id", "w.*").where(enough)
             .select("id", "length", "first_word", "part", F.posexplode(minima(F.col("part"), bands)).alias("band", "least")))
    sought = wanted.select("licence", "template", "length", F.posexplode(minima(F.col("template"), bands)).alias("band", "least"))
    # Common n-grams come in the order of the window, or of the window read backwards.
    back = F.reverse("part")
    last = F.size("part") - F.array_position(back, F.array_intersect(back, F.col("template"))[0]) + WORDS - 1
    matched = (bound.join(F.broadcast(sought), ["length", "band", "least"])
               .withColumn("same", F.array_intersect("part", "template"))
               .withColumn("share", F.size("same") / F.size("template")).where(F.col("share") >= containment)
               .select("id", "licence", "share", F.size("same").alias("n"),
                       (F.col("first_word") + F.array_position("part", F.col("same")[0]) - 1).cast("int").alias("first"),
                       (F.col("first_word") + last).cast("int").alias("last")))
    best = F.max(F.struct("share", "n", (-F.col("first")).alias("at"), (-F.col("last")).alias("end"))).alias("best")
    found = (matched.groupBy("id", "licence").agg(best)
             .select("id", "licence", F.col("best.share").alias("containment"), (-F.col("best.at")).alias("first_word"),
                     (-F.col("best.end")).alias("last_word"), F.col("best.n").alias("n")))
    # At most one row per licence and text.  Where two share words, as versions of a licence do, the better stays.
    rows = found.groupBy("id").agg(F.collect_list(F.struct(*found.columns[1:])).alias("all"))
    kept = F.filter("all", lambda m: ~F.exists("all", lambda o: (
        (o["containment"] > m["containment"]) | ((o["containment"] == m["containment"]) & (o["n"] > m["n"])))
        & (o["first_word"] <= m["last_word"]) & (o["last_word"] >= m["first_word"])))
    return rows.select(F.col("id").alias(id_column), F.inline(kept)).drop("n")
