"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

A multinomial logistic regression over hashed words and word pairs tells
licence families apart, from notices of other licences and from text that is no
notice.  Its confidence is calibrated on paragraphs it wasn't fitted on, and a
notice whose family stays doubtful is ``unknown``.  A family counts as confirmed
when the paragraph holds most word pairs of one of its templates, and of those
that no other family uses.  Every paragraph is scored.  Everything runs as
built-in DataFrame and ML operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.batches import bounded_sample
from chainledger.session import cut_lineage

#: Documents whose paragraphs serve as examples of other text.
OTHER_DOCUMENTS = 200
#: Notices of licences without templates, and text that is no notice.
UNKNOWN, OTHER = "unknown", "other"
#: Share of a template's word pairs that confirms a prediction, and the confidence that gives a notice its family.
CONFIRMED, SURE = 0.6, 0.5

#: Usual notices of each family.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0", "This software is released under the Apache 2.0 license."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
                "SPDX-License-Identifier: GPL-3.0-only", "Licensed under the GPL v3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only",
                "Licensed under the GPL v2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License."],
    "LGPL": ["Licensed under the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-2.1-or-later",
             "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License."],
    "BSD": ["Released under the BSD License.", "Licensed under the 3-clause BSD license.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
                "SPDX-License-Identifier: MPL-2.0", "Licensed under the Mozilla Public License 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "This work is dedicated to the public domain under CC0."],
    UNKNOWN: [
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "This software is provided as-is, without any express or implied warranty. Permission is granted to anyone to use this software for any purpose.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License.",
        "Licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL v3.",
        "Everyone is permitted to copy and distribute verbatim or modified copies of this license document."],
    OTHER: ["The committee granted permission to build the bridge last year.", "Her driving license expired in March.",
              "All rights reserved.", "Copyright 2020 by the author.", "The public library is free and open to any person.",
              "Version 2.0 of the software adds a new menu.", "A general strike was called by the foundation.",
              "He is licensed to practise medicine.", "The warranty covers parts and labour for two years.",
              "They left without permission and without restriction.", "The terms of the contract were read in public.",
              "See the license file for details.", "Use of this site is subject to the terms of service."],
}
#: Names that stand for any licence without templates; the first are real, the last made up.
ELSEWHERE = ["Eclipse Public", "Boost Software", "Artistic", "Academic Free", "Common Development and Distribution", "European Union Public",
             "Affero General Public", "Zlib", "Meridian Public", "Harbour Software", "Open Quorum", "Tamarind"]
PHRASES = ["Licensed under the {} License.", "Licensed under the {} License 2.0.", "Released under the {} License.",
           "Distributed under the {} License, Version 1.0.", "This work is licensed under the {} License, version 3.",
           "This Source Code Form is subject to the terms of the {} License, version 2.0.", "This software is released under the {} license."]
#: Paragraphs end at blank lines and at lines that end a sentence, so hard-wrapped lines stay together.
BREAK = r"(?<=[.!?:;])[ \t\r]*\n+|\n\s*\n"


def _words(text: Column | str) -> Column:
    """Lower-case words; points inside version numbers stay."""
    return F.array_remove(F.split(F.lower(text), r"(?:[^\p{L}\p{N}.]|\.(?![0-9]))+"), "")


def _pairs(words: Column | str) -> Column:
    # The words are read as a whole, never by position: the optimiser may put their expression in place of the column.
    pair = lambda first, second: F.concat(first, F.lit(" "), second)
    return F.array_compact(F.zip_with(words, F.slice(words, 2, 1 << 30), pair))


def _once(rows: DataFrame) -> DataFrame:
    """``rows`` with every column computed once.

    Otherwise the optimiser repeats costly expressions in each filter and
    column that reads them; it never moves them past a generator.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def _featured(paragraphs: DataFrame) -> DataFrame:
    named = _once(paragraphs.withColumn("words", _words("paragraph")))
    return _once(HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 12, binary=True).transform(
        named.withColumn("grams", F.concat("words", _pairs("words")))).drop("grams"))


def _templates(spark: SparkSession) -> DataFrame:
    """``(family, paragraph)``, a few dozen rows and the phrases for licences without templates."""
    rows = [(f, t) for f, ts in TEMPLATES.items() for t in ts] + [(UNKNOWN, p.format(n)) for n in ELSEWHERE for p in PHRASES]
    return spark.createDataFrame(rows, "family string, paragraph string")


def fit(spark: SparkSession, other: DataFrame) -> tuple[LogisticRegressionModel, IsotonicRegressionModel]:
    """The classifier and the calibration of its confidence.

    Training rows are the templates, whole and with every fifth word missing
    or foreign words around them, and the paragraphs of ``other``.
    """
    families = [f for f in TEMPLATES]
    label = F.create_map(*(F.lit(x) for k, f in enumerate(families) for x in (f, float(k))))
    templates = _templates(spark).withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(6))))
    words = F.split("paragraph", " ")
    varied = templates.withColumn("paragraph", F.when(F.col("way") == 0, F.col("paragraph")).when(
        F.col("way") == 6, F.concat(F.lit("note: "), F.col("paragraph"), F.lit(" see below"))).otherwise(F.concat_ws(" ", F.filter(
            words, lambda w, k: (F.size(words) < 8) | (k % 5 != F.col("way") - 1)))))
    rows = cut_lineage(_featured(varied.unionByName(other.select(
        F.lit(OTHER).alias("family"), "paragraph", F.pmod(F.xxhash64("paragraph"), F.lit(7)).cast("int").alias("way"))))
        .select("features", "way", label[F.col("family")].alias("label")).coalesce(2))
    # Ways 4 and 5 are held out for the calibration.
    model = LogisticRegression(regParam=0.002, elasticNetParam=0.3, maxIter=25).fit(rows.filter(~F.col("way").isin(4, 5)))
    checked = _scored(model, rows.filter(F.col("way").isin(4, 5))).withColumn(
        "right", (F.col("prediction") == F.col("label")).cast("double"))
    return model, IsotonicRegression(featuresCol="share", labelCol="right", predictionCol="confidence").fit(checked)


def _scored(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """The predicted family's number and its share of the probability."""
    shares = _once(model.transform(rows).withColumn("shares", vector_to_array("probability")).drop(
        "prediction", "probability", "rawPrediction", "features"))
    return shares.withColumn("share", F.array_max("shares")).withColumn(
        "prediction", F.array_position("shares", F.col("share")).cast("double") - 1).drop("shares")


def scan(documents: DataFrame) -> DataFrame:
    """Licence notices: ``(doc_id, paragraph_no, family, confidence, template_share, confirmed, paragraph)``.

    A row for each paragraph that the classifier takes for a notice.  ``family``
    is ``unknown`` for licences without templates and where the calibrated
    ``confidence`` is low; these are never confirmed.  A null or empty text has
    no notices, and repeated rows give repeated results.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = F.split("text", BREAK)
    # Ordinary text to learn from; a notice in it is too rare to matter, and words of law keep it out all the same.
    other = bounded_sample(rows, "doc_id", OTHER_DOCUMENTS).select(F.explode(pieces).alias("paragraph")).filter(
        ~F.lower("paragraph").rlike("licen[cs]e|permission|redistribut|public domain"))
    model, rate = fit(spark, other)
    families = F.array(*map(F.lit, TEMPLATES))
    scored = _scored(model, _featured(rows.select("doc_id", F.posexplode(pieces).alias("paragraph_no", "paragraph"))))
    notices = rate.transform(scored.withColumn("guess", F.element_at(families, F.col("prediction").cast("int") + 1)).filter(
        F.col("guess") != OTHER)).withColumn("family", F.when(F.col("confidence") >= SURE, F.col("guess")).otherwise(UNKNOWN))
    pairs = _templates(spark).filter(~F.col("family").isin(UNKNOWN, OTHER)).withColumn("words", _words("paragraph")).select(
        "family", F.array_distinct(_pairs("words")).alias("template"))
    own = pairs.select("family", F.explode("template").alias("pair")).distinct().groupBy("pair").agg(
        F.count("*").alias("n"), F.first("family").alias("family")).filter("n = 1").groupBy("family").agg(F.collect_list("pair").alias("own"))
    known = pairs.join(own, "family").groupBy("family").agg(  # a row for each family
        F.collect_list(F.struct("template", F.array_intersect("template", "own").alias("own"))).alias("templates"))
    notices = _once(notices.withColumn("pairs", _pairs("words")))
    share = lambda part: F.size(F.array_intersect(part, "pairs")) / F.greatest(F.size(part), F.lit(1))
    held = F.array_max(F.transform("templates", lambda t: F.least(share(t["template"]), share(t["own"]))))
    return notices.join(F.broadcast(known), "family", "left").withColumn("template_share", F.coalesce(held, F.lit(0.0))).select(
        "doc_id", "paragraph_no", "family", "confidence", "template_share",
        (F.col("template_share") >= CONFIRMED).alias("confirmed"), "paragraph")
