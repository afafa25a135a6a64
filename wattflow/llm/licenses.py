"""Licence notices in documents, by the word pairs they share with templates.

Every line of a document, and every block of lines between empty ones, is
compared with the licence templates by the Dice coefficient of their sets of
word pairs::

    dice = 2 * shared / (pairs of the passage + pairs of the template)

A passage much shorter or longer than a template cannot reach the least
coefficient, so its size alone rules the template out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Licence id and the notice by which works are put under the licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else separates them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def pairs_of(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)))


def template_pairs(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per template and word pair: ``template``, ``license``, ``template_size``, ``pair``."""
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("notice"))
                     for i, (name, text) in enumerate(templates)])
    found = spark.range(1, numPartitions=1).select(F.inline(rows)).select(
        "template", "license", pairs_of(words_of(F.col("notice"))).alias("pairs"))
    return found.select("template", "license", F.size("pairs").alias("template_size"), F.explode("pairs").alias("pair"))


def _passages(text: Column) -> Column:
    """(kind, position, passage) of all lines, and of all blocks of several lines."""

    def numbered(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("position"), p.alias("passage")))

    blocks = F.filter(numbered("block", F.split(text, r"\n\s*\n")), lambda b: F.contains(F.trim(b["passage"]), F.lit("\n")))
    return F.concat(numbered("line", F.split(text, "\n")), blocks)


def find_licenses(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least: float = LEAST_DICE,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every passage that matches a licence template, with its best match.

    Columns ``doc_id``, ``kind`` (line or block), ``position`` (from 0 among
    those of its kind), ``license``, ``dice`` and ``passage``.  A tie goes to the
    first template.  Null and empty texts match nothing; repeated rows are
    reported once each.
    """
    notices = template_pairs(documents.sparkSession, templates)
    sizes = [len({*zip(w, w[1:])}) for _, notice in templates for w in [_plain_words(notice)]]
    ratio = least / (2 - least)
    low, high = min(sizes) * ratio, max(sizes) / ratio
    passages = documents.where(F.col(text).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.inline(_passages(F.col(text))))
    # A passage has at most one pair fewer than words, and about one blank a word.
    sized = passages.where(F.length("passage") >= 2 * low).withColumn("pairs", pairs_of(words_of(F.col("passage"))))
    sized = sized.withColumn("size", F.size("pairs")).where(F.col("size").between(low, high))
    keys = ["row", "doc_id", "kind", "position"]
    shared = sized.select(*keys, "passage", "size", F.explode("pairs").alias("pair")).join(F.broadcast(notices), "pair").where(
        F.col("size").between(F.col("template_size") * ratio, F.col("template_size") / ratio))
    scored = shared.groupBy(*keys, "template", "license", "template_size", "size", "passage").count().withColumn(
        "dice", 2 * F.col("count") / (F.col("size") + F.col("template_size"))).where(F.col("dice") >= least)
    best = F.max_by(F.struct("license", "dice", "passage"), F.struct("dice", -F.col("template")))
    return scored.groupBy(*keys).agg(best.alias("best")).select("doc_id", "kind", "position", "best.*")


def _plain_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()
