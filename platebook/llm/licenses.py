"""Finding licence notices in documents by word-pair similarity.

A document's candidate passages are its lines, sentences and paragraphs, the
whole text, and what follows the opening words of a template, as long as the
template; comment marks are taken off first. A passage is compared with a
licence template by the Dice coefficient of their sets of word bigrams. A
coefficient of at least ``d`` is possible only if the set sizes differ by a
factor of at most (2 - d) / d, so each passage meets only the templates of a
size it can match. It also needs a large part of the template's bigrams, so
texts without any of the words that those bigrams are made of are skipped.
"""

from __future__ import annotations

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm import tables

# Notices that announce a licence, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        "GNU General Public License for more details. You should have received a copy of the GNU General Public "
        "License along with this program. If not, see <https://www.gnu.org/licenses/>.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


COMMENT_MARKS = r"(?m)^[ \t]*(?:#+|//+|/\*+|\*+/?|--+|;+|%+|<!--+)[ \t]*|[ \t]*(?:\*+/|--+>)[ \t]*$"

OPENING = 5
"""Words of a template that tell where a copy of it begins."""


def standard_templates() -> list[tuple[str, str]]:
    """NOTICES and the whole texts of common licences."""
    texts = sorted((files("platebook.llm") / "license_texts").iterdir(), key=lambda file: file.name)
    return [*NOTICES, *((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in texts)]


def normalised(text: Column) -> Column:
    """Lower-case words of letters, digits and inner dots or hyphens, one space apart."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?![\p{L}\p{N}])", " ")
    return F.trim(F.regexp_replace(words, " +", " "))


def n_words(normal: Column) -> Column:
    return F.length(normal) - F.length(F.replace(normal, F.lit(" "), F.lit(""))) + 1


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def template_sizes(templates: DataFrame, min_dice: float) -> DataFrame:
    """license, template, grams, fewest, most: every template and the bigram counts it can match."""
    grams = templates.select("license", "text", bigrams(F.split(normalised(F.col("text")), " ")).alias("grams"))
    size, reach = F.size("grams"), (2 - min_dice) / min_dice
    return grams.where(size > 0).select(
        "license",
        F.col("text").alias("template"),
        "grams",
        F.ceil(size / reach).alias("fewest"),
        F.floor(size * reach).alias("most"),
    )


def telling_words(templates: list[tuple[str, list[str]]], min_dice: float) -> list[str]:
    """Words of which every passage that matches one of the (normalised text, bigrams) has at least one.

    A match has at least min_dice / (2 - min_dice) of a template's bigrams.
    The words chosen, long ones first as they are rare, are in more of them than
    a match can lack.
    """
    chosen = set()
    for normal, grams in templates:
        spare = (1 - min_dice / (2 - min_dice)) * len(grams) + 1e-6
        own = [set(gram.split(" ")) for gram in grams]
        for word in sorted(set(normal.split(" ")), key=lambda word: (-len(word), word)):
            if sum(not chosen.isdisjoint(pair) for pair in own) > spare:
                break
            chosen.add(word)
    return sorted(chosen)


def license_notices(
    docs: DataFrame,
    templates: DataFrame | None = None,
    id: str = "doc_id",
    text: str = "text",
    min_dice: float = 0.8,
) -> DataFrame:
    """id, license, dice, template, passage: the best match of each licence in each document.

    ``templates`` has (license, text); the default is
    standard_templates(). Licences with nearly the same text, as BSD with two and
    three clauses, can both match. Documents
    without a notice, with a null text or of one word have no row. Rows with
    the same id count as one document; ties go to the template and passage
    that sort last.
    """
    templates = templates or docs.sparkSession.createDataFrame(
        standard_templates(), "license string, text string"
    )
    sized = template_sizes(templates, min_dice)
    normal = templates.select(normalised(F.col("text")).alias("normal"))
    known = [tuple(row) for row in normal.select("normal", bigrams(F.split("normal", " "))).collect()]
    longest = max((len(words.split(" ")) for words, _ in known), default=0)
    telling = F.array(*map(F.lit, telling_words(known, min_dice))).cast("array<string>")
    has_telling_word = F.arrays_overlap(F.split("normal", " "), telling)
    openings = {(" ".join(words.split(" ")[:OPENING]), len(words)) for words, _ in known if words.count(" ") > 3 * OPENING}
    # The lookahead takes the text after every occurrence, overlapping ones included.
    copies = [
        F.when(
            F.contains("normal", F.lit(words)),
            F.regexp_extract_all("normal", F.lit(rf"(?=(\Q{words}\E.{{0,{length - len(words)}}}))"), F.lit(1)),
        )
        for words, length in sorted(openings)
    ]
    plain = F.col("plain")
    passages = (
        docs.select(F.col(id).alias("id"), F.regexp_replace(text, COMMENT_MARKS, "").alias("plain"))
        .withColumn("normal", normalised(plain))
        .where(has_telling_word)
        .select(
            "id",
            F.explode(
                F.array_distinct(
                    F.concat(
                        F.split(plain, "\n"),
                        F.split(plain, r"(?<=[.!?])\s+"),
                        F.split(plain, r"\n\s*\n"),
                        F.array(plain),
                        F.flatten(F.array_compact(F.array(*copies).cast("array<array<string>>"))),
                    )
                )
            ).alias("passage"),
        )
        .withColumn("normal", normalised(F.col("passage")))
        .where(has_telling_word)
    )
    # Repeated pairs make a bigram set smaller than its text, so words bound the set from above only.
    least = math.floor(2 / ((2 - min_dice) / min_dice))
    compared = (
        passages.where(n_words(F.col("normal")) > max(1, least))
        .withColumn("own", bigrams(F.split("normal", " ")))
        .withColumn("n_grams", F.size("own"))
        .where(F.col("n_grams").between(1, math.ceil(longest * (2 - min_dice) / min_dice)))
        .join(F.broadcast(sized), F.col("n_grams").between(F.col("fewest"), F.col("most")))
        .withColumn("dice", 2 * F.size(F.array_intersect("own", "grams")) / (F.col("n_grams") + F.size("grams")))
        .where(F.col("dice") >= min_dice)
    )
    best = F.max(F.struct("dice", "template", "passage"))
    return compared.groupBy("id", "license").agg(best.alias("best")).select(
        F.col("id").alias(id), "license", "best.dice", "best.template", "best.passage"
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(tables.documents(spark, data_dir).select("doc_id", "text"))
