"""Licence notices in texts, found by a trained paragraph classifier.

Paragraphs are described by their word n-grams.  A logistic regression over them tells
the family of a notice, an unknown licence, or a text that is no notice at all.  It is trained on notices in four languages, put together from licence names, common
phrases and the standard notices.  A comparison with the notices of the family found
confirms it.  Scoring uses built-in functions and models only.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import let, read_documents, stage
from terrapipe.llm.quality_rules import STOP_WORDS

# Names of each licence family as they occur in notices.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL", "AGPL",
             "AGPLv3", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "apache-2.0": ("Apache License", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache 2"),
    "bsd": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "new BSD License", "BSD", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("Creative Commons Attribution", "Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC BY 3.0",
              "CC-BY-4.0", "CC BY"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-NonCommercial 4.0 International License",
                 "CC BY-NC 4.0", "CC-BY-NC-4.0", "CC BY-NC"),
    "cc-by-nc-nd": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0",
                    "CC-BY-NC-ND-4.0", "CC BY-NC-ND"),
    "cc-by-nc-sa": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0",
                    "CC-BY-NC-SA-4.0", "CC BY-NC-SA"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0", "CC-BY-ND-4.0", "CC BY-ND"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-ShareAlike 4.0 International License",
                 "CC BY-SA 4.0", "CC BY-SA 3.0", "CC-BY-SA-4.0", "CC BY-SA"),
    "cc0": ("CC0 1.0 Universal", "Creative Commons Zero", "CC0 1.0 Universal Public Domain Dedication", "CC0", "CC0-1.0", "CC0 1.0"),
    "epl": ("Eclipse Public License", "Eclipse Public License 2.0", "Eclipse Public License, Version 1.0", "EPL-2.0", "EPL 2.0", "EPL"),
    "gpl": ("GNU General Public License", "GNU General Public License, version 2", "GNU General Public License, version 3", "GNU GPL",
            "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "GPL-2.0-only", "GPL-3.0-only", "GPL-3.0-or-later"),
    "isc": ("ISC License", "ISC"),
    "lgpl": ("GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU LGPL", "LGPL", "LGPLv3",
             "LGPL-2.1", "LGPL-3.0", "LGPL-2.1-or-later", "LGPL-3.0-only"),
    "mit": ("MIT License", "mit license", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0", "MPL"),
}
# How notices use a name, in English, German, French and Spanish.
PHRASES = (
    "{}", "Licensed under {}.", "Licensed under the {}.", "Released under {}.", "Released under the {}.", "Distributed under {}.",
    "Distributed under the terms of the {}.", "This work is licensed under a {}.", "This work is licensed under the {}.",
    "This project is licensed under the {} - see the LICENSE file for details.", "Available under the {} terms.",
    "License: {}", "SPDX-License-Identifier: {}", "You can use it under the terms of the {}.",
    "Lizenziert unter {}.", "Lizenziert unter der {}-Lizenz.", "Veröffentlicht unter der {}-Lizenz.", "Dieses Werk steht unter der Lizenz {}.", "Steht unter der {}.",
    "Sous licence {}.", "Distribué sous licence {}.", "Ce logiciel est publié sous la licence {}.", "Cette œuvre est mise à disposition sous licence {}.",
    "Bajo licencia {}.", "Publicado bajo la licencia {}.", "Distribuido bajo los términos de la licencia {}.", "Esta obra está bajo una licencia {}.",
)
# Phrases that name a licence without granting it.
DENIALS = (
    "Not licensed under the {}.", "This is not released under the {}.", "It is no longer distributed under the {}.",
    "Nicht unter der {}-Lizenz.", "Nicht lizenziert unter {}.", "N'est pas sous licence {}.", "No está bajo la licencia {}.",
)
# Sentences about a licence that are no notices.
MENTIONS = (
    "The {} was the topic of the talk.", "What is the {}?", "The {} is well known.", "Many people have read the {}.",
    "We discussed the {} for an hour.", "Die {} ist bekannt.", "La {} est connue.", "La {} es conocida.",
)
# Sentences of the standard notices that do not fit the phrases.
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "You should have received a copy of the {} along with this program.",
)
NOTICES = {
    "agpl": tuple(s.format("GNU Affero General Public License") for s in _GNU),
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    ),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which accompanies this distribution",
    ),
    "gpl": tuple(s.format("GNU General Public License") for s in _GNU),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "lgpl": tuple(s.format("GNU Lesser General Public License") for s in _GNU),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
UNKNOWN, NONE = "unknown", "none"
OTHERS = {
    UNKNOWN: (
        "Licensed under the terms agreed between the parties.", "This product is licensed, not sold.", "Released under a private license.",
        "Licensed under the vendor License, Version 7.", "Licensed under the company license.", "All rights reserved.",
        "No redistribution without written permission.", "Distributed under a proprietary license.", "License: proprietary",
        "SPDX-License-Identifier: LicenseRef-Private", "Lizenziert unter der Firmenlizenz.", "Sous licence propriétaire.", "Bajo licencia propietaria.",
    ),
    NONE: (
        "The driver lost his license after the accident.", "A fishing license is required at the lake.", "The restaurant is fully licensed.",
        "You need the permission of the owner.", "Permission was granted by the court.", "The redistribution of land took years.",
        "The general public was not admitted without a license.", "The license fee is due each year.", "The GPL was the topic of the talk.",
        "BSD is a family of operating systems.", "Creative Commons is an organisation.", "He studied at the MIT in Boston.",
        "The Apache helicopter landed.", "Mozilla and Eclipse publish software.", "The eclipse was visible to the public.",
        "The software reads the source files and writes a copy.", "This version of the program is faster.", "The terms of the contract were published.",
        "Software mit Lizenz ist teuer.", "Der Fahrer verlor seine Lizenz.", "Il a perdu sa licence de pêche.", "Perdió su licencia de conducir.",
        "A licence en droit takes three years.", "The universal remote works with version 1.0 and 2.0.",
    ),
}
# What a paragraph speaks of that is listed although it names no known licence.
WORDING = r"(?i)licen[cs]|lizen[zs]|rights reserved|\b[al]?gpl|\bspdx\b"
LONGEST_GRAM = 3
# Share of a notice's word pairs that a paragraph needs to confirm its family.
CONFIRMED_FROM = 0.6
# A line goes on in the next one when that starts with a small letter, or when the line is
# long and does not end a sentence.  Marks of comments may stand in front.
_MARKS = r"[\s#/*;%>-]{0,9}"
_GOES_ON = (
    r"\n(?![^\S\n]*\n)"
    rf"""(?:(?<=[^\n]{{49}}[^\n\s.!?:]\r?\n)|(?={_MARKS}['"(]?\p{{Ll}}))"""
    rf"""{_MARKS}(?=['"(]?[\p{{L}}\p{{N}}])"""
)


def _words(text: Column) -> Column:
    """Words and version numbers in lower case, but for MIT, which is another word in German.

    In a text without small letters the two cannot be told apart, so all words are lowered there.
    """
    found = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+(?:\.\p{N}+)*)"))
    return F.transform(found, lambda w: F.when((w == "MIT") & text.rlike(r"\p{Ll}"), w).otherwise(F.lower(w)))


def _grams(words: Column, n: int) -> Column:
    last = F.size(words) - n + 1
    return F.when(
        last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.array_join(F.slice(words, i, n), " "))
    ).otherwise(F.array().cast("array<string>"))


def _all_grams(words: Column) -> Column:
    return F.array_distinct(F.concat(*[_grams(words, n) for n in range(1, LONGEST_GRAM + 1)]))


def _texts(spark: SparkSession, texts: dict[str, tuple[str, ...]]) -> DataFrame:
    """family and text of each entry."""
    listed = F.from_json(F.lit(json.dumps(texts)), "map<string, array<string>>")
    return spark.range(1).select(F.explode(listed).alias("family", "texts")).select("family", F.explode("texts").alias("text"))


def _filled(spark: SparkSession, phrases: tuple[str, ...]) -> DataFrame:
    """family and text of every name in every phrase."""
    named = _texts(spark, NAMES).select("family", "text", F.explode(F.lit(list(phrases))).alias("phrase"))
    return named.select("family", F.replace("phrase", F.lit("{}"), "text").alias("text"))


def notices(spark: SparkSession) -> DataFrame:
    """family and text of all notices: those made from phrases, and the standard ones."""
    # A single word such as BSD is no notice.
    return _filled(spark, PHRASES).where(F.size(_words(F.col("text"))) > 1).unionByName(_texts(spark, NOTICES))


def _examples(spark: SparkSession) -> DataFrame:
    """family, words and held: the training texts, and those kept back to set the threshold."""
    known = notices(spark)
    texts = (
        known.unionByName(_filled(spark, DENIALS).withColumn("family", F.lit(UNKNOWN)))
        .unionByName(_filled(spark, MENTIONS).withColumn("family", F.lit(NONE)))
        .unionByName(_texts(spark, OTHERS))
        .select("family", _words(F.col("text")).alias("words"))
    )
    # The words of notices in another order are none.  They teach that single words prove little.
    mixed = known.where((F.length("text") > 30) & (F.pmod(F.xxhash64("text"), F.lit(4)) == 0)).select(
        F.lit(NONE).alias("family"), F.array_sort(_words(F.col("text"))).alias("words")
    )
    return texts.unionByName(mixed).withColumn("held", F.pmod(F.xxhash64("words"), F.lit(5)) == 0)


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its classes in order, and the probability from which a family counts as known.

    The threshold is set so that it keeps out 99 of 100 texts without a known licence
    that were not used for fitting; it is at least 0.5.
    """
    names = [*NAMES, UNKNOWN, NONE]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1
    rows = _examples(spark).select(_all_grams(F.col("words")).alias("grams"), number.cast("double").alias("label"), "held")
    rows = stage(rows.coalesce(1), "licence-notices")
    counter = CountVectorizer(inputCol="grams", outputCol="counts", binary=True).fit(rows)
    # Fitting needs ordinary sentences and names most, so only texts made from phrases are held back.
    fitted = counter.transform(rows.where(~F.col("held") | (F.col("label") == len(names) - 1)))
    model = LogisticRegression(featuresCol="counts", regParam=2e-4, maxIter=40, family="multinomial").fit(fitted)
    classifier = PipelineModel([counter, model])
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(NAMES)))
    kept_out = classifier.transform(rows.where(F.col("held") & (F.col("label") >= len(NAMES))))
    return classifier, names, max(0.5, kept_out.agg(F.percentile(best, F.lit(0.99))).first()[0])


def _once(name: str, value: Column) -> Column:
    """``value`` as a column that later expressions refer to and never compute again."""
    return F.inline(F.array(F.struct(value.alias(name))))


def _paragraphs(text: Column) -> Column:
    """The lines of a text, those that go on in the next one joined, with their numbers."""
    joined = F.regexp_replace(text, _GOES_ON, " ")
    return F.transform(F.split(joined, "\n"), lambda line, i: F.struct(i.alias("paragraph"), line.alias("text")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per paragraph about a licence: id, paragraph, text, family, probability, similarity, confirmed.

    Paragraphs are lines, counted from 0 after wrapped ones have been joined.  ``family``
    is "unknown" where a text speaks of licences but is no notice of a known one.  A
    family that is not confirmed counts only in a text that speaks of licences.
    ``similarity`` is the largest share of the word pairs of one of the family's notices
    that the paragraph has; ``confirmed`` tells whether it is high enough.  Other
    paragraphs give no row, and so do empty and NULL texts.  Repeated rows give repeated
    results; other columns are not read.
    """
    spark = docs.sparkSession
    classifier, names, threshold = train(spark)
    # A paragraph without any word of the vocabulary but stop words has no evidence of a notice.
    telling = sorted({w for gram in classifier.stages[0].vocabulary for w in gram.split()} - set(STOP_WORDS))
    paragraphs = (
        docs.select(F.col(id_col).alias("id"), F.inline(_paragraphs(F.col(text_col))))
        .select("*", _once("words", _words(F.col("text"))))
        .where(F.arrays_overlap("words", F.lit(telling)))
        .withColumn("grams", _all_grams(F.col("words")))
    )
    scored = classifier.transform(paragraphs).select(
        "id", "paragraph", "text", "words", _once("each", vector_to_array("probability"))
    )
    families = F.slice("each", 1, len(NAMES))
    best = F.array_max(families)
    family = F.when(best >= threshold, F.element_at(F.lit(names), F.array_position(families, best).cast("int")))
    found = scored.where((best >= threshold) | F.col("text").rlike(WORDING)).select(
        "id", "paragraph", "text", "words", best.alias("probability"), F.coalesce(family, F.lit(UNKNOWN)).alias("family")
    )
    pairs = notices(spark).select("family", F.array_distinct(_grams(_words(F.col("text")), 2)).alias("pairs"))
    templates = pairs.where(F.size("pairs") > 0).groupBy("family").agg(F.collect_set("pairs").alias("templates"))
    similarity = let(
        _grams(F.col("words"), 2),
        lambda mine: F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, mine)) / F.size(t))),
    )
    return (
        found.join(templates, "family", "left")
        .withColumn("similarity", F.coalesce(similarity, F.lit(0.0)))
        .select(
            F.col("id").alias(id_col), "paragraph", "text", "family", "probability", "similarity",
            (F.col("similarity") >= CONFIRMED_FROM).alias("confirmed"),
        )
        .where(F.col("confirmed") | F.col("text").rlike(WORDING))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents, by paragraph."""
    return find_licenses(read_documents(spark, data_dir))
