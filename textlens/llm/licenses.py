"""Licence notices in texts, by a trained paragraph classifier and template comparison."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import write_table
from textlens.sources.tables import read_table

#: Usual notices of each licence family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
               "file except in compliance with the License.",
               "This project is released under the Apache 2.0 license."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license.",
            "Released under the BSD 3-Clause License."],
    "cc_by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
              "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "cc_by_nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License.", "Licensed under CC BY-NC 4.0.",
                 "Licensed under CC BY-NC-SA 4.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation.",
            "Released under the GPL, version 2 or later."],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."],
    "public_domain": ["This work is dedicated to the public domain.", "Released under CC0 1.0 Universal.",
                      "This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved.",
                 "No part of this publication may be reproduced without prior written permission."]}
FEATURES = 1 << 15
#: The unknown class is learned from about so many different paragraphs at most,
#: drawn by hash; a fifth of them sets how sure a prediction must be.
FIT_PARAGRAPHS = 20_000
MAX_FALSE_SHARE = 0.001
#: The fit ends when a step lowers the loss by less than this share.
FIT_TOLERANCE = 1e-4
#: Share of a template's words, by occurrence in the paragraph, that confirms it.
MIN_TEMPLATE_SHARE = 0.7
#: Words that keep a paragraph out of the examples of the unknown class.
LICENCE_WORDS = r"(?i)licen[cs]e|copyright|rights reserved|public domain|redistribut|cc[ -]?by|permission"

#: Common words of the templates, which tell little of a licence.
COMMON_WORDS = ["and", "any", "as", "available", "be", "by", "following", "for", "general", "in", "is", "of",
                "or", "source", "that", "the", "this", "to", "under", "use", "version", "with", "without", "work"]

BREAKS = "\t\r\n\x0b\x0c" + string.punctuation


def _words(text: Column) -> Column:
    """Lower-case words between white space and ASCII punctuation."""
    return F.array_remove(F.split(F.lower(F.translate(text, BREAKS, " " * len(BREAKS))), " "), "")


def telling_words() -> list[str]:
    """Words of which every paragraph that a template can confirm holds at least one.

    A paragraph may lack some of a template's words. One more than that cannot all be
    missing; these are the longest ones that are not common.
    """
    telling = set()
    for template in sum(TEMPLATES.values(), []):
        own = set(template.translate(str.maketrans(BREAKS, " " * len(BREAKS))).lower().split())
        spare = max(n for n in range(len(own)) if (len(own) - n) / len(own) >= MIN_TEMPLATE_SHARE)
        telling.update(sorted(own, key=lambda word: (word in COMMON_WORDS, -len(word), word))[:spare + 1])
    return sorted(telling)


def _may_match(text: Column) -> Column:
    """Whether a text has one of the :func:`telling_words`; long ones also count within others."""
    words = telling_words()
    short = "|".join(word for word in words if len(word) < 4)
    long = [word for word in words if len(word) >= 4]
    long = [word for word in long if not any(other in word for other in long if other != word)]
    found = [F.contains(F.lower(text), F.lit(word)) for word in long]
    return reduce(Column.__or__, found, F.lower(text).rlike(f"(^|[^a-z0-9])({short})([^a-z0-9]|$)"))


def _terms(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: F.instr(p, " ") > 0))


def _has_word(text: Column) -> Column:
    return F.length(F.translate(text, " " + BREAKS, "")) > 0


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text`` of every line with a word, and of every run of them.

    A run is two or more such lines without a blank one between. ``paragraph`` is the
    number of the line, or of the run's first line, from 0.
    """
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines")).withColumn(
        "full", F.transform("lines", _has_word))
    places = F.sequence(F.lit(0), F.size("lines") - 1)

    def full(at: Column) -> Column:
        return F.coalesce(F.get("full", at), F.lit(False))

    lines = lines.where("lines is not null").select(
        "doc_id", "lines", F.filter(places, full).alias("single"),
        F.filter(places, lambda at: full(at) & ~full(at - 1)).alias("first"),
        F.filter(places, lambda at: full(at) & ~full(at + 1)).alias("last"))
    runs = F.filter(F.zip_with("first", "last", lambda a, b: F.struct(a.alias("first"), b.alias("last"))),
                    lambda run: run["last"] > run["first"])
    single = F.transform("single", lambda at: F.struct(at.alias("paragraph"), F.get("lines", at).alias("text")))
    joined = F.transform(runs, lambda run: F.struct(
        run["first"].alias("paragraph"),
        F.array_join(F.slice("lines", run["first"] + 1, run["last"] - run["first"] + 1), "\n").alias("text")))
    return lines.select("doc_id", F.inline(F.concat(single, joined)))


def _examples(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Labelled word lists: templates whole and with any one word left out, and others."""
    rows = [(k, text) for k, family in enumerate(sorted(TEMPLATES), 1) for text in TEMPLATES[family]]
    known = spark.createDataFrame(rows, "label int, text string").select(
        "label", _words(F.col("text")).alias("words"))
    holes = F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    known = known.select("label", "words", holes.alias("hole")).select(
        "label", F.filter("words", lambda w, at: at != F.col("hole")).alias("words"),
        F.lit(False).alias("held_out"))
    order = F.xxhash64("text")
    n_lines = docs.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0]
    drawn = F.pmod(order, F.lit((n_lines or 0) // FIT_PARAGRAPHS + 1)) == 0
    others = (paragraphs_of(docs).where(drawn & ~F.col("text").rlike(LICENCE_WORDS))
              .select("text", F.xxhash64(order).alias("order")).distinct())
    others = others.select(F.lit(0).alias("label"), _words(F.col("text")).alias("words"),
                           (F.pmod("order", F.lit(5)) == 0).alias("held_out"))
    return known.union(others)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id, text``).

    Returns one row per paragraph that is one: ``doc_id, paragraph, family,
    probability, template_share, text``. A paragraph is a line of the text, or a run
    of lines between blank ones, as notices are often wrapped.

    A logistic classifier over single words and word pairs tells licence families
    from each other and from all other text. Its probability must exceed what all
    but one in a thousand other paragraphs reach, measured on paragraphs it was
    not fitted on, and half. A template of the family must then share most of its
    words. Null texts and texts without words have no notices; repeated rows give
    repeated results.
    """
    spark = docs.sparkSession
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    # Neither filter loses a notice: without these words, no template confirms one.
    paragraphs = paragraphs_of(docs.where(_may_match(F.col("text")))).where(_may_match(F.col("text")))
    examples = write_table(_examples(spark, docs).withColumn("terms", _terms(F.col("words"))),
                           "licence_examples")
    # One task holds the bounded examples, so that a step of the fit is a single short job.
    model = LogisticRegression(regParam=1e-4, family="multinomial", tol=FIT_TOLERANCE).fit(
        counted.transform(examples.where("not held_out")).coalesce(1))

    def scored(rows: DataFrame) -> DataFrame:
        chances = vector_to_array("probability")
        best = F.array_max(F.slice(chances, 2, len(TEMPLATES)))
        return (model.transform(counted.transform(rows)).withColumn("chance", best)
                .withColumn("label", F.array_position(chances, best).cast("int") - 1))

    limit = scored(examples.where("held_out").drop("label")).agg(
        F.coalesce(F.percentile_approx("chance", 1 - MAX_FALSE_SHARE, 10_000), F.lit(0.5))).first()[0]
    rows = paragraphs.withColumn("words", _words(F.col("text"))).withColumn("terms", _terms(F.col("words")))
    found = scored(rows).where(F.col("chance") > max(limit, 0.5)).select(
        "doc_id", "paragraph", "text", "label", "chance", "words")
    templates = spark.createDataFrame(
        [(k, family, text) for k, family in enumerate(sorted(TEMPLATES), 1) for text in TEMPLATES[family]],
        "label int, family string, template string")
    templates = (templates.select("label", "family",
                                  F.array_distinct(_words(F.col("template"))).alias("own"))
                 .groupBy("label", "family").agg(F.collect_list("own").alias("templates")))

    def share_of(own: Column, words: Column) -> Column:
        return F.size(F.array_intersect(own, words)) / F.size(own)

    # A notice that stands whole on one line is reported for that line only.
    single = F.when(F.instr("text", "\n") > 0, F.transform(F.split("text", "\n"), _words))
    found = found.withColumn("line_words", F.coalesce(single, F.array().cast("array<array<string>>")))
    share = F.array_max(F.transform("templates", lambda own: F.when(
        F.exists("line_words", lambda words: share_of(own, words) >= MIN_TEMPLATE_SHARE), 0.0)
        .otherwise(share_of(own, F.col("words")))))
    return (found.join(F.broadcast(templates), "label").withColumn("template_share", share)
            .where(F.col("template_share") >= MIN_TEMPLATE_SHARE)
            .select("doc_id", "paragraph", "family", F.col("chance").alias("probability"),
                    "template_share", "text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
