"""Licence notices and licence texts in documents, by the Dice coefficient of word bigrams.

A text's lines, and the text as a whole, are put in lower case with everything
but letters and digits turned into spaces. Two sets of bigrams with n and m
members can reach a Dice coefficient of d only if n lies between
m * d / (2 - d) and m * (2 - d) / d. So each template is listed once under
every size that could match it, and an equality join on the size brings each
line to those few templates only. Lines without any telling word of a template
are passed over before that.

Notices that share a line with other words, and licence texts that run over
lines of a longer text, are found around the telling words: each says where in
the text its template would begin, and as many words as the template has are
compared from there. All of it runs on built-in functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.tables import read_table

MIN_SIMILARITY = 0.8

#: Public licence notices and short licence texts, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _plain(text: Column) -> Column:
    """Lower case, with runs of anything but letters, digits and line ends as one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _words(plain: Column) -> Column:
    return F.filter(F.split(plain, " "), lambda word: word != "")


def _bigrams(words: str) -> Column:
    """Distinct pairs of neighbouring words; a single word is a pair with nothing."""
    pair = f"transform(sequence(1, greatest(size({words}) - 1, 1)), i -> concat_ws(' ', slice({words}, i, 2)))"
    return F.array_distinct(F.expr(pair))


def _key_words(words: list[str], least: float) -> list[str]:
    """Words of a template of which any match has at least one.

    A match shares at least d / (2 - d) of a template's m bigrams, so one of
    any k bigrams if fewer than k can be missing. The template's longest
    words, rare in other text, are taken until they touch k bigrams.
    """
    keys = []
    pairs = set(zip(words, words[1:])) or {(words[0],)}
    spare = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    touched: set = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(touched) > spare:
            break
        keys.append(word)
        touched |= {pair for pair in pairs if word in pair}
    return keys


def _template_words(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    rows = F.from_json(F.lit(json.dumps([{"licence": a, "template": b} for a, b in templates])), "array<struct<licence:string,template:string>>")
    return spark.range(1).select(F.inline(rows)).select("licence", _words(_plain(F.col("template"))).alias("words"))


def _by_size(templates: DataFrame, least: float) -> DataFrame:
    """For every size of a bigram set, the templates it can match; the list is as long as the longest template."""
    listed = templates.select("licence", _bigrams("words").alias("wanted")).withColumn("m", F.size("wanted"))
    smallest = F.ceil(F.col("m") * (least / (2 - least)) - 1e-9).cast("int")
    largest = F.floor(F.col("m") * ((2 - least) / least) + 1e-9).cast("int")
    by_size = listed.withColumn("n", F.explode(F.sequence(F.greatest(smallest, F.lit(1)), largest)))
    return by_size.groupBy("n").agg(F.collect_list(F.struct("licence", "m", "wanted")).alias("candidates"))


_SPOTS = "array<struct<word:string,before:int,length:int,licence:string,m:int,wanted:array<string>>>"


def _within(texts: DataFrame, templates: list[dict], least: float, whole: Column) -> DataFrame:
    """Matches inside longer lines and across lines; of those that overlap, the most similar."""
    spots = []
    for t in templates:
        wanted = sorted({" ".join(pair) for pair in zip(t["words"], t["words"][1:])} or {t["words"][0]})
        for key in _key_words(t["words"], least):
            for before in (i for i, word in enumerate(t["words"]) if word == key):
                spots.append({"word": key, "before": before, "length": len(t["words"]), "licence": t["licence"], "m": len(wanted), "wanted": wanted})
    keys = sorted({spot["word"] for spot in spots})
    if not keys:
        return texts.where("false").selectExpr("doc_id", "1 AS line", "'' AS licence", "0D AS similarity", "text AS matched_text")

    def dice(words: str) -> str:
        pairs = f"array_distinct(transform(sequence(1, greatest(size({words}) - 1, 1)), i -> concat_ws(' ', slice({words}, i, 2))))"
        return f"transform(array({pairs}), b -> 2 * size(array_intersect(b, k.wanted)) / (size(b) + k.m))[0]"

    likely = texts.where(F.col("plain").rlike(rf"(?<![^ \n])(?:{'|'.join(keys)})(?![^ \n])"))
    rows = likely.select(
        "doc_id", "text", whole.alias("whole"), F.from_json(F.lit(json.dumps(spots)), _SPOTS).alias("spots"),
        F.array(*map(F.lit, keys)).alias("keys"),
        F.explode(F.array(F.expr("transform(split(plain, '\\n'), line -> filter(split(line, ' '), w -> w <> ''))"))).alias("lines"),
    )
    rows = rows.select("*", F.explode(F.array(F.flatten("lines"))).alias("words"))
    # a line or whole text that matches by itself is reported as such
    found = f"""
        transform(filter(sequence(1, size(words)), p -> array_contains(keys, words[p - 1])), p ->
          filter(transform(filter(spots, k -> k.word = words[p - 1]), k ->
            struct(greatest(1, p - k.before) AS start,
                   struct(k.length AS length, k.licence AS licence, k.m AS m, k.wanted AS wanted) AS k,
                   {dice("slice(words, greatest(1, p - k.before), k.length)")} AS similarity)),
          x -> x.similarity >= {least}))
    """
    line_of = "flatten(transform(lines, (line, i) -> array_repeat(i + 1, size(line))))"
    rows = rows.withColumn("found", F.explode(F.array(F.array_distinct(F.flatten(F.expr(found)))))).where("size(found) > 0")
    rows = rows.withColumn("line_of", F.explode(F.array(F.expr(line_of))))
    alone = f"""
        filter(found, x -> NOT transform(array(x.k), k -> {dice("lines[line_of[x.start - 1] - 1]")} >= {least}
                                                     OR whole AND {dice("words")} >= {least})[0])
    """
    rows = rows.withColumn("found", F.explode(F.array(F.expr(alone))))
    rank = "struct(-{0}.similarity, {0}.start, -{0}.k.length, {0}.k.licence)"
    best = f"""
        filter(found, x -> NOT exists(found, y -> y.start < x.start + x.k.length AND x.start < y.start + y.k.length
                                                  AND {rank.format("y")} < {rank.format("x")}))
    """
    last = "line_of[least(x.start + x.k.length - 1, size(words)) - 1]"
    out = f"""
        transform({best}, x -> struct(line_of[x.start - 1] AS line, x.k.licence AS licence, x.similarity AS similarity,
          array_join(slice(split(text, '\\n'), line_of[x.start - 1], {last} - line_of[x.start - 1] + 1), '\\n') AS matched_text))
    """
    return rows.select("doc_id", F.inline(F.expr(out)))


def find_licences(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Licence notices and texts: what matches a template of a licence.

    docs needs ``doc_id`` and ``text``; templates are pairs of a licence name
    and its text. Returns ``doc_id``, ``line`` (from 1; 0 for a match of a
    whole text of several lines), ``licence``, ``similarity`` and
    ``matched_text``: for each line the most similar template, ties to the
    name that sorts first. Null and empty texts match nothing. A repeated
    document row gives its matches once more.
    """
    templates = TEMPLATES if templates is None else templates
    most = max((len(text.split()) for _, text in templates), default=0) * (2 - min_similarity) / min_similarity
    # explode() of one value has it worked out once, where a plain column would be worked out again at every use
    texts = docs.where("text IS NOT NULL").select("doc_id", "text", F.explode(F.array(_plain(F.col("text")))).alias("plain"))
    lines = F.arrays_zip(F.split("plain", "\n").alias("plain"), F.split("text", "\n").alias("matched_text"))
    # a whole text is compared if it has no more than 30 letters for each word that could match
    whole = F.contains("text", F.lit("\n")) & (F.length("text") <= int(30 * most))
    both = F.concat(F.array(F.struct(F.translate("plain", "\n", " ").alias("plain"), F.col("text").alias("matched_text"))), lines)
    units = texts.select(
        "doc_id", F.when(whole, 0).otherwise(1).alias("first"), F.posexplode(F.when(whole, both).otherwise(lines)).alias("at", "unit")
    )
    words = units.select(
        "doc_id", (F.col("at") + F.col("first")).alias("line"), "unit.matched_text", F.explode(F.array(_words(F.col("unit.plain")))).alias("words")
    )
    known = _template_words(docs.sparkSession, templates)
    listed = [row.asDict() for row in known.where(F.size("words") > 0).collect()]
    keys = sorted({key for row in listed for key in _key_words(row["words"], min_similarity)})
    likely = F.arrays_overlap("words", F.array(*map(F.lit, keys)).cast("array<string>"))
    paired = words.where(likely).withColumn("bigrams", F.explode(F.array(_bigrams("words"))))
    sized = paired.withColumn("n", F.size("bigrams"))
    candidates = F.broadcast(_by_size(known, min_similarity))
    dice = "2 * size(array_intersect(bigrams, t.wanted)) / (n + t.m)"
    best = F.expr(f"array_min(transform(candidates, t -> struct(-({dice}) AS distance, t.licence AS licence)))")
    matches = (
        sized.join(candidates, "n").withColumn("best", best).where(F.col("best.distance") <= -min_similarity)
        .select("doc_id", "line", "best.licence", (-F.col("best.distance")).alias("similarity"), "matched_text")
    )
    return matches.unionByName(_within(texts, listed, min_similarity, whole))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
