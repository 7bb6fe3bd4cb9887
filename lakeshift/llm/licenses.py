"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A logistic regression on word n-grams names the licence family of a paragraph. It learns from
the wording of known notices, cut and padded in many ways, and from all ordinary paragraphs of
the corpus, and scores every paragraph by the words and word pairs it shares with notices. Its probabilities are calibrated on held-out
paragraphs: what falls below the cutoff is no notice. A family is named only if the paragraph
also shares enough wording with a notice of that family; with less, the notice is ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Usual wordings of licence notices, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Distributed under the terms of the Apache License 2.0."],
    "bsd": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license."],
    "cc-by": ["Licensed under CC BY 4.0.", "CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["CC0", "CC0 1.0 Universal", "This work is dedicated to the public domain under CC0 1.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "This project is licensed under the terms of the MIT license."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Released under the Mozilla Public License 2.0."],
    "reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}

#: What all ordinary paragraphs of a corpus weigh together when a model is fitted, in notices.
ORDINARY_WEIGHT = 12

#: The least share of a template's word pairs that a paragraph must hold, and the share of
#: held-out ordinary paragraphs that may be taken for a licence.
AGREEMENT, FALSE_ALARMS = 0.5, 0.01


#: A line that its text goes on from: as long as lines are wrapped, without the end of a
#: sentence, and followed by a line with words.
WRAPPED = r"(?m)^([^\n]{29,119}[^\n.!?\s])[ \t\r]*\n(?=[^\n]*[\p{L}\p{N}])"


def paragraphs_of(text: str) -> Column:
    """The lines of a text, wrapped ones joined."""
    return F.split(F.regexp_replace(text, WRAPPED, "$1 "), "\n")


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def word_pairs(words: str) -> Column:
    """Each word joined to the next."""
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda word, i: F.concat_ws(" ", word, F.get(F.col(words), i + 1)))


def template_words(text: str) -> list[str]:
    """``words_of`` for a template."""
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` (paragraph) with words, pairs and ngrams."""
    return (paragraphs.withColumn("words", words_of(F.col("paragraph"))).withColumn("pairs", word_pairs("words"))
            .withColumn("ngrams", F.concat("words", "pairs")))


@dataclass(frozen=True)
class LicenseModel:
    """A fitted pipeline, its families by class number (the first is none), and the probability
    below which a family counts as unknown."""

    pipeline: PipelineModel
    families: list[str]
    cutoff: float


def training_paragraphs(spark: SparkSession) -> DataFrame:
    """(paragraph, label): every template whole, without its first or last fifth, and between
    ordinary words."""
    rows = spark.createDataFrame(
        [(text, float(i)) for i, texts in enumerate(TEMPLATES.values(), 1) for text in texts], "template STRING, label DOUBLE")
    words, fifth = F.split("template", " "), F.ceil(F.size(F.split("template", " ")) / 5).cast("int")
    forms = F.array("template", F.concat(F.lit("(c) 2020 the authors. "), "template"), F.concat("template", F.lit(" See the file for details.")),
                    F.array_join(F.slice(words, fifth + 1, F.size(words)), " "), F.array_join(F.slice(words, F.lit(1), F.size(words) - fifth), " "))
    return rows.select(F.explode(forms).alias("paragraph"), "label").where("paragraph != ''")


def vocabulary() -> list[str]:
    """The words and word pairs of all templates."""
    found = set()
    for text in (text for texts in TEMPLATES.values() for text in texts):
        words = template_words(text)
        found |= {*words, *(f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True))}
    return sorted(found)


def ordinary_wordings(docs: DataFrame) -> DataFrame:
    """What every paragraph of every text of ``docs`` shares with the templates: words, pairs and
    ngrams, with n, the number of paragraphs that share exactly this. Known notices are left out."""
    lines = docs.select(F.explode(paragraphs_of("text")).alias("paragraph"))
    known = vocabulary()
    shared = lambda column: F.array_sort(F.array_distinct(F.filter(column, lambda ngram: ngram.isin(known)))).alias(column)
    wordings = staged(_with_ngrams(lines).select(shared("words"), shared("pairs")).groupBy("words", "pairs").agg(F.count("*").alias("n")), "wordings")
    alike = F.greatest(*(agreement(F.lit(family)) for family in TEMPLATES))
    return (staged(wordings.withColumn("alike", alike), "ordinary-wordings").where(F.col("alike") < AGREEMENT).drop("alike")
            .withColumn("ngrams", F.concat("words", "pairs")))


def fit_licenses(docs: DataFrame) -> LicenseModel:
    """Fit on the templates and on all ordinary paragraphs of ``docs``; every fifth wording of those
    is held out and sets the cutoff."""
    ordinary = ordinary_wordings(docs)
    held = F.pmod(F.xxhash64("words", "pairs"), F.lit(5)) == 0
    notices = _with_ngrams(training_paragraphs(docs.sparkSession)).select("ngrams", "label", F.lit(1.0).alias("weight"))
    total = ordinary.where(~held).agg(F.sum("n")).first()[0] or 1
    weight = F.col("n") * (ORDINARY_WEIGHT * notices.count() / total)
    rows = notices.unionByName(ordinary.where(~held).select("ngrams", F.lit(0.0).alias("label"), weight.alias("weight")))
    counts = CountVectorizerModel.from_vocabulary(vocabulary(), "ngrams", "features", binary=True)
    pipeline = Pipeline(stages=[counts, LogisticRegression(regParam=0.001, maxIter=30, weightCol="weight")]).fit(rows)
    # rounded, so that the percentile holds few distinct values however many paragraphs there are
    scores = (pipeline.transform(ordinary.where(held)).select(F.round(1 - vector_to_array("probability")[0], 4).alias("p"), "n")
              .agg(F.percentile("p", 1 - FALSE_ALARMS, F.col("n"))).first()[0])
    return LicenseModel(pipeline, ["none", *TEMPLATES], max(0.5, scores or 0.0))


def agreement(family: Column) -> Column:
    """The largest share of the word pairs of a template of ``family`` that ``pairs`` holds; for
    a template of one word, whether ``words`` holds it."""
    share = F.lit(0.0)
    for name, texts in TEMPLATES.items():
        shares = []
        for text in texts:
            words = template_words(text)
            if len(words) == 1:
                shares.append(F.array_contains("words", words[0]).cast("double"))
                continue
            known = F.array(*(F.lit(f"{a} {b}") for a, b in zip(words[:-1], words[1:], strict=True)))
            shares.append(F.size(F.array_intersect("pairs", F.array_distinct(known))) / len({*zip(words[:-1], words[1:], strict=True)}))
        share = F.when(family == name, F.greatest(*shares)).otherwise(share)
    return share


def scored_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The columns of ``docs``, less ``text``, for each paragraph, with number (from 0), family,
    probability and, where the model takes it for a notice, paragraph. A null text has one
    paragraph, null.

    Written before anything is chosen from it: a filter on the scores would otherwise move below
    them and run the model again for each of its terms.
    """
    kept = [c for c in docs.columns if c != "text"]
    lines = docs.select(*kept, F.posexplode_outer(paragraphs_of("text")).alias("number", "paragraph"))
    lines = lines.withColumn("paragraph", F.coalesce("paragraph", F.lit("")))
    scores = vector_to_array("probability")
    found = (model.pipeline.transform(_with_ngrams(lines)).select(*kept, "number", "paragraph", "prediction", scores.alias("scores"))
             .select(*kept, "number", F.element_at(F.array(*map(F.lit, model.families)), (F.col("prediction") + 1).cast("int")).alias("family"),
                     F.array_max("scores").alias("probability"), F.when(1 - F.col("scores")[0] >= model.cutoff, F.col("paragraph")).alias("paragraph")))
    return staged(found, "scored-paragraphs")


def confirmed(scored: DataFrame) -> DataFrame:
    """The notices among ``scored`` paragraphs, with ``agreement``, their share of a template's
    wording. With less than AGREEMENT the family is ``unknown``, with less than half of that the
    paragraph is no notice."""
    words = _with_ngrams(scored.where("paragraph IS NOT NULL"))
    found = staged(words.withColumn("agreement", F.greatest(*(agreement(F.lit(family)) for family in TEMPLATES)))
                   .withColumn("own", agreement(F.col("family"))).drop("words", "pairs", "ngrams"), "notices")
    sure = (F.col("family") != "none") & (F.col("own") >= AGREEMENT)
    return found.where(F.col("agreement") >= AGREEMENT / 2).withColumn("family", F.when(sure, F.col("family")).otherwise("unknown")).drop("own")


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Each paragraph of ``docs`` (doc_id, text) that the model takes for a licence notice: doc_id,
    number (from 0), family, probability, paragraph and agreement."""
    return confirmed(scored_paragraphs(docs.select("doc_id", "text"), model))


def licensed_documents(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the licence families of its notices: doc_id,
    families (sorted, null if it has no notice) and n_notices.

    Rows that share a doc_id, or have none, keep their own notices. A null text counts as empty
    and other columns are ignored.
    """
    scored = scored_paragraphs(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), model)
    notices = confirmed(scored).groupBy("row").agg(F.array_join(F.sort_array(F.collect_set("family")), ",").alias("families"), F.count("*").alias("n_notices"))
    return (scored.where("number IS NULL OR number = 0").select("row", "doc_id").join(notices, "row", "left")
            .select("doc_id", "families", F.coalesce("n_notices", F.lit(0)).alias("n_notices")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that the documents of a lake root name."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return licensed_documents(docs, fit_licenses(docs))
