"""Licence notices and texts inside documents, by likeness to known wordings.

Runs of words anywhere in a text, across line breaks, are compared with licence
templates by the Dice coefficient of their sets of word pairs,
``2 * shared / (pairs of one + pairs of the other)``.  That can reach a threshold ``t``
only where at least ``t / (2 - t)`` of the template's pairs are shared.  So of any
set of pairs larger than the rest, one must be there: the template's rarer pairs are
looked up, and each one found says where the template would begin.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored

#: Common notices and short licence texts, by SPDX identifier; variants end in a number.
TEMPLATES: dict[str, str] = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT 2": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
             "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Places where a long template would begin are counted in steps of this part of its length.
STEPS = 32


def complete_texts() -> dict[str, str]:
    """The complete licences kept beside this module, named like ``TEMPLATES``."""
    files = resources.files("wellcast.llm").joinpath("licenses").iterdir()
    return {f"{file.name.removesuffix('.txt')} text": file.read_text("utf-8")
            for file in files if file.name.endswith(".txt")}


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The pair that begins at each word; the last word pairs with nothing."""
    return F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))


def _known(templates: Mapping[str, str], ratio: float) -> tuple[list[tuple], list[tuple]]:
    """Templates (number, license, pairs, length, step, votes) and their rarer pairs (pair, number, place)."""
    known, rarer = [], []
    for number, (name, text) in enumerate(sorted(templates.items())):
        words = _plain_words(text)
        places: dict[str, list[int]] = {}
        for i, pair in enumerate(zip(words, words[1:])):
            places.setdefault(" ".join(pair), []).append(i)
        if not places:
            continue
        # Pairs of long words are rarer.  A passage that is like enough lacks at most ``missing`` pairs, so it has
        # more than ``spare`` of those taken here; words left out or added spread them over 13 steps at most.
        missing, spare = floor(len(places) * (1 - ratio)), len(places) // 8
        by_rarity = sorted(places, key=lambda p: (len(places[p]), -min(map(len, p.split())), -len(p), p))
        known.append((number, name.split(" ")[0], sorted(places), len(words) - 1, max(1, len(words) // STEPS),
                      max(1, (spare + 1) // 13)))
        rarer += [(pair, number, place) for pair in by_rarity[:missing + 1 + spare] for place in places[pair]]
    return known, rarer


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, threshold: float = 0.85) -> DataFrame:
    """Every document with the licences found in it.

    Returns ``doc_id`` and ``licenses``, structs of ``line`` (where the passage begins,
    from 0; -1 for the whole of a text with several lines), ``license`` and ``score``.
    Of passages that overlap the one most like its template is returned, then the
    longest, then the first name.  ``templates`` are ``TEMPLATES`` and
    ``complete_texts()`` unless given.  Null, empty and unlicensed texts have an empty
    array.
    """
    spark = docs.sparkSession
    ratio = threshold / (2 - threshold)
    known, rarer = _known(TEMPLATES | complete_texts() if templates is None else templates, ratio)
    wordings = F.broadcast(spark.createDataFrame(
        known, "number int, license string, known array<string>, length int, step int, votes int"))
    marks = F.broadcast(spark.createDataFrame(rarer, "pair string, number int, place int"))

    rare = sorted({pair for pair, _, _ in rarer})
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = F.filter(F.transform(_pairs(F.col("words")), lambda p, i: F.struct(p.alias("pair"), i.alias("at"))),
                    lambda h: h.pair.isin(rare))
    scanned = texts.select("*", F.explode(F.array(_words(F.col("text")))).alias("words")).select(
        "row", "doc_id", "text", F.explode(F.array(hits)).alias("hits"))
    # Rows are numbered once, here; only texts that may hold a licence are kept.
    scanned = stored(scanned.select("row", "doc_id", "hits", F.when(F.size("hits") > 0, F.col("text")).alias("text")))
    likely = scanned.where(F.size("hits") > 0)

    begins = (
        likely.select("row", F.explode("hits").alias("h")).select("row", "h.pair", "h.at").join(marks, "pair")
        .join(wordings.select("number", "step", "votes"), "number")
        .select("row", "number", "votes", (F.col("at") - F.col("place")).alias("begin"), "step")
        .groupBy("row", "number", "votes", F.floor(F.col("begin") / F.col("step")).alias("part"))
        .agg(F.count("*").alias("met"), F.mode("begin", True).alias("begin")).where("met >= votes")
        .groupBy("row", "number").agg(F.collect_set("begin").alias("begins"))
        .join(wordings.select("number", "length"), "number")
    )
    # Words added or left out move the place computed from later pairs: a run may begin by one place and end by another.
    reach = F.col("length") * (1 / ratio - 1)
    runs = begins.select("row", "number", "length", "begins", F.explode("begins").alias("first")).select(
        "row", "number", "first", F.explode(F.transform(
            F.filter("begins", lambda b: F.abs(b - F.col("first")) <= reach), lambda b: b + F.col("length"))).alias("end")
    ).select("row", "number", F.greatest("first", F.lit(0)).alias("begin"), "end", F.lit(False).alias("whole"))
    whole = begins.select("row", "number", F.lit(0).alias("begin"), F.lit(2**31 - 1).alias("end"), F.lit(True).alias("whole"))

    lines = F.flatten(F.transform(F.split("text", "\n", -1), lambda t, i: F.array_repeat(i, F.size(_words(t)))))
    read = likely.select("row", F.explode(F.array(_words(F.col("text")))).alias("words"), lines.alias("lines"),
                         F.contains("text", F.lit("\n")).alias("several")).select(
        "row", "lines", "several", F.slice(_pairs(F.col("words")), 1, F.size("words") - 1).alias("pairs"))
    compared = (
        runs.union(whole).join(read, "row").where("(several or not whole) and end > begin")
        .select("row", "number", "begin", F.least("end", F.size("pairs")).alias("end"), "whole", "pairs",
                F.when(F.col("whole"), -1).otherwise(F.get("lines", F.col("begin"))).alias("line"))
        .where("end > begin")
        .select("row", "number", "begin", "end", "whole", "line", F.explode(F.array(F.array_distinct(
            F.slice("pairs", F.col("begin") + 1, F.col("end") - F.col("begin"))))).alias("pairs"))
        .join(wordings.select("number", "license", "known"), "number")
        .withColumn("score", F.size(F.array_intersect("pairs", "known")) * 2 / (F.size("pairs") + F.size("known")))
        .where(F.col("score") >= threshold)
    )

    def apart(kept: Column, run: Column) -> Column:
        met = F.exists(kept, lambda k: (k.whole == run.whole) & (k.begin <= run.end) & (run.begin <= k.end))
        return F.when(met, kept).otherwise(F.array_append(kept, run))

    ranked = F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("unlike"), (F.col("begin") - F.col("end")).alias("short"), "license", "begin", "end",
        "whole", "line")))
    kind = "array<struct<unlike:double,short:int,license:string,begin:int,end:int,whole:boolean,line:int>>"
    found = compared.groupBy("row").agg(ranked.alias("runs")).select("row", F.aggregate(
        F.col("runs").cast(kind), F.array().cast(kind), apart).alias("runs")).select("row", F.array_sort(F.transform(
            "runs", lambda r: F.struct(r.line.alias("line"), r.license.alias("license"), (-r.unlike).alias("score"))))
        .alias("licenses"))
    return scanned.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<struct<line:int,license:string,score:double>>"))
        .alias("licenses"))
