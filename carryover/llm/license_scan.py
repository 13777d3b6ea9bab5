"""Find software licences in files by a positional index of rare words.

The words of a few licence templates are counted over all files. Each
template's rarest words that some file holds, with their positions, form the
index. A file's own
rarest licence words are looked up there; words that stand as far apart as in
the template vote for the place where the licence would begin. A licence counts
when enough of its rare words agree on one place and its mandatory key phrases
occur in the file. Fixed marker phrases are reported besides.

A null text has no words. Rows are judged one by one, also when they repeat an
id or have none.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.staging import staged
from carryover.llm.text import lower_ascii

# label: (mandatory key phrases, characteristic passage), in lower case without punctuation;
# further passages of a licence, such as its short notices, have a name after a slash
TEMPLATES = {
    "apache-2.0": (
        ["apache license"],
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    "apache-2.0/notice": (["apache license version 2 0"], "licensed under the apache license version 2 0"),
    "apache-2.0/name": (["apache license 2 0"], "licensed under the apache license 2 0"),
    "apache-2.0/spdx": (["license identifier apache 2 0"], "spdx license identifier apache 2 0"),
    "bsd": (
        ["redistribution and use in source and binary forms"],
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ),
    "bsd/notice": (["bsd license"], "licensed under the bsd license"),
    "bsd/style": (["bsd style license"], "use of this source code is governed by a bsd style license"),
    "bsd/spdx": (["license identifier bsd"], "spdx license identifier bsd"),
    "cc-by": (
        ["creative commons attribution"],
        "this work is licensed under a creative commons attribution 4 0 international license",
    ),
    "cc-by/notice": (["cc by 4 0"], "licensed under cc by 4 0"),
    "cc-by/spdx": (["license identifier cc by 4 0"], "spdx license identifier cc by 4 0"),
    "cc-by-nc/notice": (["cc by nc 4 0"], "licensed under cc by nc 4 0"),
    "gpl": (
        ["gnu general public license"],
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ),
    "gpl/work": (
        ["gnu general public license"],
        "this work is licensed under the gnu general public license version 3",
    ),
    "gpl/notice": (["gnu general public license"], "licensed under the gnu general public license"),
    "gpl/name": (["under the gpl"], "licensed under the gpl"),
    "gpl/spdx": (["license identifier gpl"], "spdx license identifier gpl"),
    "mit": (
        ["permission is hereby granted free of charge"],
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ),
    "mit/notice": (["mit license"], "released under the mit license"),
    "mit/licensed": (["mit license"], "licensed under the mit license"),
    "mit/spdx": (["license identifier mit"], "spdx license identifier mit"),
    "mpl-2.0": (
        ["mozilla public license"],
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    "mpl-2.0/notice": (["mozilla public license"], "licensed under the mozilla public license version 2 0"),
    "mpl-2.0/spdx": (["license identifier mpl 2 0"], "spdx license identifier mpl 2 0"),
}
MARKERS = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DRIFT = 8


def _words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII; A-Z lower-cased."""
    clean = F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS, " "))
    return F.filter(F.split(clean, " "), lambda w: w != "")


def _places(phrase: str) -> Column:
    """Positions in ``words`` at which the phrase's words stand one after the other."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        match = F.get("words", i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            match = match & F.coalesce(F.get("words", i + k) == part, F.lit(False))
        return match

    found = F.filter(F.sequence(F.lit(0), F.size("words") - 1), here)
    return F.when(F.arrays_overlap("words", F.array(F.lit(max(parts, key=len)))), found).otherwise(F.array().cast("array<int>"))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def rare_word_index(docs: DataFrame, templates: Mapping = TEMPLATES, per_template: int = 8) -> list[tuple[str, str, int, float]]:
    """Postings ``(word, label, position, idf)`` of each template's rarest words that some file holds.

    Document frequencies cover all rows; one number for each template word
    comes back.
    """
    passages = {label: passage.split() for label, (_, passage) in templates.items()}
    vocabulary = sorted({w for words in passages.values() for w in words})
    held = docs.select(F.explode(F.array_append(F.array_intersect(_strings(vocabulary), _words(F.col("text"))), F.lit(""))).alias("word"))
    files = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    idf = {w: math.log((files.get("", 0) + 1) / (files.get(w, 0) + 1)) + 1 for w in vocabulary}
    postings = []
    for label, words in passages.items():
        rare = sorted({w for w in words if w in files}, key=lambda w: (-idf[w], w))[:per_template]
        postings += [(w, label, i, idf[w]) for i, w in enumerate(words) if w in rare]
    return postings


def scan_licenses(
    docs: DataFrame, templates: Mapping = TEMPLATES, markers: Mapping = MARKERS, file_words: int = 128, min_share: float = 0.6
) -> DataFrame:
    """Per row: word count, marker places and labels, licences found, and the best share of rare words.

    ``file_words`` is how many of its rarest licence words are looked up for a
    file. ``min_share`` is the part of a template's rare words, weighed by IDF,
    that must agree on one place. ``score`` is that share for the best licence
    found, 0 without one.
    """
    postings = rare_word_index(docs, templates)
    rare = sorted({(-idf, w) for w, _, _, idf in postings})
    total = {label: sum({w: idf for w, own, _, idf in postings if own == label}.values()) for label in templates}
    entries = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(label).alias("label"), F.lit(i).alias("at"), F.lit(idf / total[label]).alias("share")) for w, label, i, idf in postings])
    table = entries.cast("array<struct<word:string,label:string,at:int,share:double>>")  # also without any entry

    marked = [F.struct(F.lit(label).alias("label"), _places(phrase).alias("places")) for phrase, label in markers.items()]
    keys = _strings(sorted({f" {k} " for phrases, _ in templates.values() for k in phrases}))
    joined_words = F.array(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))  # in an array, so that it is built once for all keys
    phrases = F.flatten(F.transform(joined_words, lambda text: F.filter(keys, lambda k: F.contains(text, k))))
    mine = F.slice(F.array_intersect(_strings([w for _, w in rare]), F.col("words")), 1, file_words)
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda x: F.array_contains("mine", x["word"]))
    files = staged(
        docs.select("doc_id", F.xxhash64("text").alias("version"), _words(F.col("text")).alias("words"))
        .withColumn("mine", mine)
        .withColumn("phrases", F.when(F.size("mine") > 1, phrases))
        .select(
            "doc_id",
            "version",
            F.size("words").cast("long").alias("n_words"),
            F.array(*marked).alias("marked"),
            "phrases",
            F.when(F.size("phrases") > 0, places).alias("rare"),
        )
    )

    index = docs.sparkSession.range(1).select(F.inline(table))  # the templates' rare words: a fixed number of rows
    required = F.create_map(*[x for label, (phrases, _) in templates.items() for x in (F.lit(label), _strings([f" {k} " for k in phrases]))])
    votes = (
        files.where("size(phrases) > 0")
        .select("doc_id", "version", "phrases", F.inline("rare"))
        .join(F.broadcast(index), "word")
        .where(F.size(F.array_except(F.element_at(required, F.col("label")), "phrases")) == 0)
        .withColumn("start", F.floor((F.col("place") - F.col("at")) / _DRIFT))
        .select("doc_id", "version", "label", "word", "share", F.explode(F.array(F.col("start"), F.col("start") + 1)).alias("start"))
        .groupBy("doc_id", "version", "label", "start", "word")
        .agg(F.max("share").alias("share"))
        .groupBy("doc_id", "version", "label", "start")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") >= min_share)
        .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
        .agg(F.collect_set(F.substring_index("label", "/", 1)).alias("found"), F.least(F.max("share"), F.lit(1.0)).alias("score"))
    )
    starts = F.flatten(F.transform("marked", lambda m: m["places"]))
    base = F.transform(F.filter("marked", lambda m: F.size(m["places"]) > 0), lambda m: m["label"])
    joined = files.join(votes, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    all_labels = F.concat(base, F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(all_labels)), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
