"""License phrases and notices in documents, found by voting on diagonals.

Every run of ``GRAM`` words of every text is joined with the places of the same
run in the license templates. A match at word ``i`` of a document and ``j`` of
a template votes for the diagonal ``i - j``, where the template would begin. A
phrase stands where one diagonal has all its votes. For whole notices, votes
of neighbouring diagonals are merged, since an inserted or missing word moves
the rest of a notice by one. The span is verified by the share of the template
that it covers and by the words that tell licenses apart, such as a version or
"NonCommercial": they must be the template's, with no other among them.

The templates are a fixed short list, so the join is a broadcast join and only
its matches are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.tables import free_name, small_side
from stockpulse.llm.text import ALNUM_WORDS, chunks, hash_words, run_hashes
from stockpulse.session import drop_work, save_work

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words by which parts of one notice may be out of step, and the share of its
#: word runs that must be there.
SHIFT, COVERED = 3, 0.6
#: Words that make another license of a notice, by their common spellings. So do
#: numbers, where the template has any.
TELLING = {
    "noncommercial": "nc", "commercial": "nc", "nc": "nc", "sharealike": "sa", "alike": "sa", "sa": "sa",
    "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd", "nd": "nd",
    "lesser": "lesser", "library": "lesser", "affero": "affero",
}


class Template(NamedTuple):
    """Text that shows a license; a ``phrase`` counts only word for word."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
]

#: Opening or central sentences of common licenses and their notices.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files, to deal in the Software without restriction"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
             "compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without "
             "fee is hereby granted"),
    Template("gpl-2", "licensed under the GNU General Public License, version 2"),
    Template("gpl-3", "licensed under the GNU General Public License, version 3"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation"),
    Template("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation"),
    Template("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
             "License as published by the Free Software Foundation"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by-sa", "licensed under the Creative Commons Attribution-ShareAlike License"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Template("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
             "International License"),
    Template("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
             "International License"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
]


def find_licenses(docs: DataFrame, text_col: str = "text", name: str = "licenses",
                  phrases: list[Template] | None = None, notices: list[Template] | None = None) -> DataFrame:
    """Add a struct column ``name`` with the license evidence of each text.

    Fields: ``n_words``; ``phrases``, every place where a phrase stands, as
    (``label``, ``first`` word from 0); ``notices``, verified notices as
    (``label``, ``first``, ``words``, ``share`` of the template covered).

    Words are runs of ASCII letters, digits and non-ASCII characters, ``A-Z``
    lower-cased. Null and empty texts have no words and no evidence. All rows,
    repeated ones included, and all other columns stay.
    """
    templates = (PHRASES if phrases is None else phrases) + (NOTICES if notices is None else notices)
    spark, text = docs.sparkSession, F.col(text_col).cast("string")
    places, about = _places(spark, templates)
    # What is found belongs to a text, not a row, so that copies share it.
    votes = (
        docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
        .mapInArrow(_runs, "text_key long, runs array<long>")
        .select("text_key", F.posexplode("runs").alias("word", "run")).join(F.broadcast(places), "run")
    )
    diagonals, at_diagonals = save_work(
        votes.groupBy("text_key", "template", (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places")).join(F.broadcast(about), "template"), "diagonals")
    at = F.struct("label", F.col("diagonal").cast("long").alias("first"))
    whole = diagonals.where("phrase and size(places) = runs").select("text_key", at.alias("phrase_at"))
    spans, at_spans = save_work(_notices(diagonals.where("not phrase")), "spans")
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    found, _ = save_work(
        whole.unionByName(_verified(texts, spans), allowMissingColumns=True)
        .groupBy("text_key").agg(F.sort_array(F.collect_list("phrase_at")).alias("phrases"),
                                 F.sort_array(F.collect_list("notice")).alias("notices")), "licenses")
    drop_work(spark, at_diagonals, at_spans)
    key = free_name(docs, "text_key")
    lists = [F.coalesce(F.col(f"f.{c}"), F.array().cast(found.schema[c].dataType)).alias(c)
             for c in ("phrases", "notices")]
    return docs.withColumn(key, F.xxhash64(text)).alias("d").join(
        found.alias("f"), F.col(f"d.`{key}`") == F.col("f.text_key"), "left").select(
        *[F.col(f"d.`{c}`") for c in docs.columns if c != name],
        F.struct(F.coalesce(F.regexp_count(F.col(f"d.`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")
                 .alias("n_words"), *lists).alias(name))


def _notices(diagonals: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals of a notice and keep spans that cover enough of it."""
    by = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by) > SHIFT
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("group", F.coalesce(F.sum("apart").over(by), F.lit(0)))
        .groupBy("text_key", "template", "label", "runs", "told", "group").agg(
            F.min("diagonal").alias("start"), (F.max("diagonal") + F.col("runs") + GRAM - 1).alias("stop"),
            F.min(F.col("diagonal") + F.array_min("places")).cast("long").alias("first"),
            F.max(F.col("diagonal") + F.array_max("places")).cast("long").alias("last"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"))
        .withColumn("share", F.col("covered") / F.col("runs")).where(F.col("share") >= COVERED)
        .select("text_key", "told", "start", "stop", F.struct("label", "first", (F.col("last") - F.col("first") + GRAM).alias("words"),
                                     "share").alias("notice"))
    )


def _verified(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep spans whose telling words are those of the template, in order.

    Words missing at the end may follow up to ``SHIFT`` words later.
    """
    names = F.create_map(*[F.lit(w) for pair in TELLING.items() for w in pair])
    numbered = F.exists("told", lambda w: w.rlike("^[0-9]+$"))
    start = F.greatest("start", F.lit(0))

    def told(stop):
        return F.filter(F.transform(
            F.slice("words", (start + 1).cast("int"), (stop - start).cast("int")),
            lambda w: F.coalesce(names[w], F.when(numbered & w.rlike("^[0-9]+$"), w))), lambda w: w.isNotNull())

    return (
        texts.join(small_side(spans), "text_key")
        .withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
        .where((F.slice(told(F.col("stop") + SHIFT), F.lit(1), F.size("told")) == F.col("told"))
               & (F.size(told(F.col("stop"))) <= F.size("told")))
        .select("text_key", "notice").distinct()
    )


def _told(text: str) -> list[str]:
    """Telling words of a template, and its numbers."""
    words = re.findall(WORD, text.lower())
    return [TELLING.get(w, w) for w in words if w in TELLING or re.fullmatch("[0-9]+", w)]


def _places(spark: SparkSession, templates: list[Template]) -> tuple[DataFrame, DataFrame]:
    """Place of every word run in the templates, and each template's label and run count."""
    places, about = [], []
    for i, template in enumerate(templates):
        hashes = hash_words(pa.array([template.text]), ALNUM_WORDS).hashes
        if len(hashes) < GRAM:
            raise ValueError(f"a template needs {GRAM} words or more: {template.text!r}")
        runs = run_hashes(hashes, GRAM)[:len(hashes) - GRAM + 1].view(np.int64)
        places += [(i, place, int(run)) for place, run in enumerate(runs)]
        about.append((i, template.label, template.phrase, len(runs), _told(template.text)))
    return (spark.createDataFrame(places, "template int, place int, run long"),
            spark.createDataFrame(about, "template int, label string, phrase boolean, runs int, told array<string>"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all runs of ``GRAM`` words of each text, in order."""
    for batch in chunks(batches):
        words = hash_words(batch.column("text"), ALNUM_WORDS)
        counts = np.diff(words.first)
        within = np.arange(len(words.hashes)) + GRAM <= np.repeat(words.first[1:], counts)
        offsets = np.concatenate(([0], np.cumsum(np.maximum(counts - GRAM + 1, 0)))).astype(np.int32)
        runs = pa.array(run_hashes(words.hashes, GRAM)[within].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.ListArray.from_arrays(pa.array(offsets), runs)], ["text_key", "runs"])
