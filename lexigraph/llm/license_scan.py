"""Find licence notices by diagonal voting.

Every rolling group of three words of a document is looked up among the groups of
the templates.  A match votes for its diagonal: the word of the document at which
the template would start.  Neighbouring diagonals, which inserted or missing words
set apart, are merged.  A span counts if enough of the template stands in it and it is
not much longer than the template.  Related licences share a template; the words that
set them apart are looked up in the same way and complete the label.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3
#: Words that may be missing or inserted between merged diagonals.
DRIFT_WORDS = 6
#: Share of a template's word groups that its span must hold.
LEAST_SHARE = 0.6

#: Phrases that name a licence wherever their words stand side by side.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening passages of common licence texts and notices.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
}

#: Conditions that may follow "Creative Commons Attribution", and how they are spelled.
CONDITIONS = {
    "-nc": ("noncommercial", "non commercial"),
    "-nd": ("noderivatives", "noderivs", "no derivatives", "no derivs"),
    "-sa": ("sharealike", "share alike"),
}
#: Names that differ from a template's in one more word.
NAMES = {"gnu lesser general": "lgpl", "gnu library general": "lgpl", "gnu affero general": "agpl"}
#: Licences whose label ends in the version.
VERSIONED = ("apache", "gpl", "mpl")
#: What can complete a label: another name, or endings in this order.
TRAITS = ["lgpl", "agpl", "-nc", "-nd", "-sa", "-1", "-2", "-3"]


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lowered."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: Column) -> Column:
    """A hash of each three neighbouring words."""
    last = F.size(words) - GRAM_WORDS + 1
    each = F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(words, at, GRAM_WORDS)))
    return F.when(last >= 1, each).otherwise(F.array().cast("array<bigint>"))


def _marks(label: str) -> list[tuple[str, str, str, int]]:
    """Three-word phrases that set licences of a template apart: the phrase, its trait, the
    template's word near which it stands, and its votes.  An added word parts the groups
    around it, so its phrase votes for them."""
    marks = []
    if label == "cc-by":
        spelled = [s for spellings in CONDITIONS.values() for s in spellings]
        for trait, spellings in CONDITIONS.items():
            before = ["commons attribution", *(f"attribution {s}" for s in spelled if s not in spellings)]
            phrases = {" ".join(f"{b} {s}".split()[-GRAM_WORDS:]) for b in before for s in spellings}
            marks += [(phrase, trait, "attribution", GRAM_WORDS - 1) for phrase in sorted(phrases)]
    if label == "gpl":
        marks += [(phrase, trait, "gnu", GRAM_WORDS - 1) for phrase, trait in NAMES.items()]
    if label in VERSIONED:
        marks += [(f"license {v} {n}", f"-{n}", "license", 0) for v in ("v", "version") for n in (1, 2, 3)]
    return marks


def _templates(spark: SparkSession) -> DataFrame:
    """A row for each word group of each template; as many as the constants above have."""
    rows = []
    for k, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = re.findall("[a-z0-9]+", text.lower())
        template = (k, label, text in PHRASES, len(words) - GRAM_WORDS + 1)
        rows += [(*template, place, words[place : place + GRAM_WORDS], 1, 0) for place in range(template[-1])]
        if text in NOTICES:
            rows += [(*template, words.index(near), phrase.split(), votes, 1 << TRAITS.index(trait)) for phrase, trait, near, votes in _marks(label)]
    # One more row lets the first entry of every document through, so that none is lost.
    rows.append((-1, None, False, 0, 0, None, 0, 0))
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, grams int, place int, words array<string>, weight int, traits int")
    return table.withColumn("gram", F.when(F.col("words").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("words"))).drop("words")


def _label() -> Column:
    """A span's label, completed by the traits found in it."""
    has = lambda trait: F.col("traits").bitwiseAND(1 << TRAITS.index(trait)) != 0
    name = F.coalesce(*(F.when(has(t), F.lit(t)) for t in TRAITS if t[0] != "-"), F.col("label"))
    return F.concat(name, *(F.when(has(t), F.lit(t)).otherwise("") for t in TRAITS if t[0] == "-"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of each document: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score, spans``.

    ``n_base`` counts the places of PHRASES, the next two are their least and greatest
    first word.  ``labels`` adds those of verified spans; both lists are distinct,
    sorted and joined by commas.  ``score`` is the greatest share of a template found in
    one span.  ``spans`` has label, first word and length.  Null and empty texts
    have no word.  Rows equal in doc_id and text give one row.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), words_of(F.coalesce("text", F.lit(""))).alias("words"))
    entries = F.concat(F.array(F.lit(0).cast("long")), _grams(F.col("words")))
    rolled = texts.select("doc_id", "digest", F.size("words").cast("long").alias("n_words"), F.posexplode(entries).alias("at", "gram"))
    votes = rolled.join(F.broadcast(_templates(docs.sparkSession)), "gram").where("template >= 0 or at = 0")

    row = ["doc_id", "digest", "n_words"]
    template = ["template", "label", "phrase", "grams"]
    lines = votes.groupBy(*row, *template, (F.col("at") - 1 - F.col("place")).cast("long").alias("diagonal")).agg(
        F.sum("weight").alias("votes"), F.bit_or("traits").alias("traits"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    order = Window.partitionBy(*row, "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT_WORDS)
    merged = lines.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(order))
    spans = merged.groupBy(*row, *template, "span").agg(F.sum("votes").alias("votes"), F.bit_or("traits").alias("traits"), F.min("diagonal").alias("diagonal"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    short = F.col("last") - F.col("first") < F.col("grams") + 2 * DRIFT_WORDS
    spans = spans.withColumn("share", F.when(short & (F.col("template") >= 0), share)).withColumn("label", _label())
    base = F.col("phrase") & (F.col("votes") == F.col("grams"))
    found = base | (~F.col("phrase") & (F.col("share") >= LEAST_SHARE))
    listed = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    place = F.struct("label", (F.col("first") - 1).cast("long").alias("first_word"), (F.col("last") - F.col("first") + GRAM_WORDS).cast("long").alias("words"))
    return spans.groupBy(*row).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(found).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(found, place))).alias("spans"),
    ).drop("digest")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names."""
    return find_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
