"""Find licence notices and licence texts in documents by comparing passages
with templates.

Lines, paragraphs and runs of as many words as a template has, wherever they
begin and across line ends, are normalised to lower-case words and compared by
the Dice coefficient of their word pairs.

A coefficient needs a certain share of a template's pairs, so if a document
lacks too many of some of them, its marks, no passage can reach it.  Where the
marks stand tells where the runs begin.  Everything happens within a
document's row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.expressions import indices, let
from pricelens.sources.tables import read_table

MIN_DICE = 0.8
# Short notices by which texts commonly state their licence, by SPDX identifier.
# A passage must hold the word pairs between guillemets: they tell related
# licences and their versions apart.
NOTICES = {
    "Apache-1.1": ["Licensed under the «Apache License, Version 1.1»."],
    "Apache-2.0": ["Licensed under the «Apache License, Version 2.0»."],
    "BSD-3-Clause": ["Licensed under the «BSD 3»-Clause License."],
    "BSD-2-Clause": ["Licensed under the «BSD 2»-Clause License."],
    "BSL-1.0": ["Distributed under the «Boost Software» License, Version 1.0."],
    "CC-BY-3.0": ["This work is licensed under a Creative Commons «Attribution 3.0» Unported License."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons «Attribution 4.0» International License.", "Licensed under «CC BY 4.0»."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons «Attribution-NonCommercial 4.0» International License.",
                     "Licensed under «CC BY-NC 4.0»."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons «Attribution-ShareAlike 4.0» International License.",
                     "Licensed under «CC BY-SA 4.0»."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "EPL-2.0": ["This program is made available under the terms of the «Eclipse Public License 2.0»."],
    "ISC": ["Released under the «ISC License»."],
    "MIT": ["Released under the «MIT License»."],
    "MPL-1.1": ["The contents of this file are subject to the «Mozilla Public» License, Version «1.1»."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the «Mozilla Public» License, v. «2.0»."],
}
GNU_NOTICES = [
    "This work is licensed under the «GNU {kind}» Public License, «version {version}».",
    "This work is licensed under the «GNU {kind}» Public «License v{version}».",
    "This program is free software: you can redistribute it and/or modify it under the terms of the «GNU {kind}» Public License as published "
    "by the Free Software Foundation, either «version {version}» of the License, or (at your option) any later version.",
]
GNU_LICENSES = {"AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
                "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}
NOTICES |= {name: [n.format(kind=kind, version=version) for n in GNU_NOTICES] for name, (kind, version) in GNU_LICENSES.items()}
# Each licence's notices and, where the package has it, its full text.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("licenses").iterdir() if f.name.endswith(".txt")}
TEMPLATES = {name: [*notices, *filter(None, [TEXTS.get(name)])] for name, notices in NOTICES.items()}


def word_pairs(text: Column) -> Column:
    """Pairs of consecutive normalised words; a single word counts as a pair
    with nothing."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.when(F.size(w) == 1, w).otherwise(
        F.transform(indices(F.size(w) - 1), lambda i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1)))))


def _marks(pairs: list[str], min_dice: float) -> tuple[list[str], int]:
    """Pairs by which to notice a template, and how many of them any passage
    that reaches the coefficient must hold.  Pairs that the template has once
    come first, then long ones, as they are rare elsewhere."""
    counts = Counter(pairs)
    spare = len(counts) - math.ceil(min_dice * len(counts) / (2 - min_dice) - 1e-9)
    marks = sorted(counts, key=lambda p: (counts[p], -len(p), p))[:max(spare + 1, len(counts) // 2)]
    return marks, len(marks) - spare


def _template(name: str, pairs: list[str], needed: list[str], min_dice: float) -> Column:
    fixed = lambda items: F.split(F.lit("\n".join(map(str, items))), "\n") if items else F.array().cast("array<string>")
    marks, least = _marks(pairs, min_dice)
    places = {p: i for i, p in reversed([*enumerate(pairs)])}
    return F.struct(F.lit(name).alias("name"), fixed(places).alias("pairs"), F.lit(len(places)).alias("size"), F.lit(len(pairs)).alias("length"),
                    fixed(needed).alias("needed"), fixed(marks).alias("marks"), fixed([places[m] for m in marks]).cast("array<int>").alias("places"), F.lit(least).alias("least"))


def _runs(pairs: Column, template: Column) -> Column:
    """The runs of a template's length that have one of its marks in place."""
    places = F.transform(pairs, lambda p, i: i - F.get(template["places"], F.array_position(template["marks"], p).cast("int") - 1))
    starts = F.array_distinct(F.filter(places, lambda s: s.isNotNull()))
    return F.transform(starts, lambda s: F.array_distinct(
        F.slice(pairs, F.greatest(s, F.lit(0)) + 1, template["length"] + F.least(s, F.lit(0)))))


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_dice: float = MIN_DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``licenses``, the sorted identifiers of
    which some passage matches a template, ``n_licenses``, and ``matches``
    with the best coefficient of each.

    Of several templates that a passage matches, the closest counts, all of
    them in a tie.  Words that a template has between guillemets must stand in
    the passage as they do there.  Missing, empty and blank texts have no licences.  Repeated
    rows are all reported; other columns are not carried.
    """
    spark = docs.sparkSession
    given = [(name, text) for name in sorted(templates) for text in templates[name]]
    named = lambda text: F.flatten(F.transform(F.regexp_extract_all(F.lit(text), F.lit("«([^»]*)»")), word_pairs))
    known = spark.range(1).select(*(F.struct(word_pairs(F.lit(text)), named(text)).alias(f"t{i}") for i, (_, text) in enumerate(given))).first()
    known = [(name, *found) for (name, _), found in zip(given, known, strict=True) if found[0]]
    bound = F.array(*(_template(name, pairs, needed, min_dice) for name, pairs, needed in known)) if known else None
    marks = F.split(F.lit("\n".join(sorted({m for _, pairs, needed in known for m in [*needed, *_marks(pairs, min_dice)[0]]}))), "\n")
    single = F.lit(any(len(pairs) == 1 for _, pairs, _ in known))
    kind = "array<struct<dice: double, name: string>>"
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    passages = F.transform(F.array_union(F.split(text, "\n"), F.split(text, r"\n[\x20\t\r]*\n")), lambda p: F.array_distinct(word_pairs(p)))
    # A single word is a pair only where it stands alone.
    noticed = lambda held: F.filter(bound, lambda t: (t["size"] == 1) | (
        (F.size(held) >= t["least"]) & (F.size(F.array_except(t["needed"], held)) == 0) & (F.size(F.array_intersect(held, t["marks"])) >= t["least"])))
    # 2 * min / (size + size) must reach the coefficient.
    close = lambda g, t: (2 * F.least(F.size(g), t["size"]) >= min_dice * (F.size(g) + t["size"])) & (F.size(F.array_except(t["needed"], g)) == 0)
    scored = lambda g, some: F.transform(F.filter(some, lambda t: close(g, t)), lambda t: F.struct(
        (2 * F.size(F.array_intersect(g, t["pairs"])) / (F.size(g) + t["size"])).alias("dice"), t["name"].alias("name")))
    best = lambda s: F.filter(s, lambda x: (x["dice"] >= min_dice) & (x["dice"] == F.array_max(s)["dice"]))
    compared = lambda pairs, some: F.flatten(F.transform(
        F.concat(passages, F.flatten(F.transform(some, lambda t: _runs(pairs, t)))), lambda g: let(scored(g, some), best)))
    none = F.array().cast(kind)
    in_text = lambda pairs: let(F.array_intersect(pairs, marks), lambda held: F.when((F.size(held) > 0) | single, let(
        noticed(held), lambda some: F.when(F.size(some) > 0, compared(pairs, some)).otherwise(none))).otherwise(none))
    found = (let(word_pairs(text), in_text) if known else none).cast(kind)
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["name"])))
    top = F.transform("licenses", lambda n: F.array_max(F.filter("matches", lambda m: m["name"] == n)))
    return (docs.select(F.col(id_col).alias("_id"), found.alias("matches")).withColumn("licenses", names)
            .select(F.col("_id").alias(id_col), "licenses", F.size("licenses").cast("bigint").alias("n_licenses"), top.alias("matches")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return find_licenses(read_table(spark, folder, "documents"))
