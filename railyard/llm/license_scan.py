"""Licences of files: from their own notices, else from the nearest directory above.

A notice is a line or paragraph that speaks of licensing terms. Notices and licence
templates are sparse TF-IDF vectors; the template with the highest cosine names the
licence. A licence file also covers its directory and everything below, down to
directories that have a licence file of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored

_GRANT = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
          "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
          "later version.")
_WARRANTY = (" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
             "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
             "You should have received a copy of the {name} along with this {work}.")
# The same wording for all, so that only name and version tell them apart.
_GNU_FORMS = ("This work is licensed under the {name}, version {version}.", "{name} Version {version}, {date}",
              _GRANT, _GRANT + _WARRANTY)
_GNU = (
    ("GPL-2.0", "program", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3", "19 November 2007"),
)
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

# Customary notices, by SPDX identifier: short statements, titles and the headers that licences recommend.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    *((license, form.format(work=work, name=name, version=version, date=date))
      for license, work, name, version, date in _GNU for form in _GNU_FORMS),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD + _BSD_NAMES),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_DISCLAIMER),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 into the public domain."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
CUE = "(?i)licen[cs]e|public domain|permission (?:is|to)|redistribution and use"
# A tag states the identifier itself, alone or in an expression such as "MIT OR Apache-2.0".
_ID = r"\(*\w[\w.+]*(?:-[\w.+]+)*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
#: A listed condition after a blank line still belongs to the paragraph before it.
CONDITIONS = r"\n\s*\n(?!\s*(?:[0-9][.)]|[*-])\s)"
LICENSE_FILE = "(?i)^(?:(?:un)?licen[cs]e|copying)(?:[.-].*)?$"
LEAST_COSINE = 0.7


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+(?:\\.[0-9]+)*"), F.lit(0))


def _tagged(text: Column) -> Column:
    """The identifiers of an SPDX tag, named as in the templates; null without a tag."""
    named = F.regexp_replace(F.regexp_extract(text, SPDX_TAG, 1), r"(GPL-[0-9.]+)(?:-only|-or-later|\+)", "$1")
    return F.when(named != "", named)


def _frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys, term, tf`` of the column ``text``."""
    return texts.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(
        F.count("*").alias("tf"))


def _weighted(frequencies: DataFrame, counts: DataFrame, total: int, *keys: str) -> DataFrame:
    """TF-IDF weights of unit length per ``keys``; a term that no notice has counts as the rarest."""
    idf = F.log((F.lit(total) + 1) / (F.coalesce("docs", F.lit(0)) + 1)) + 1
    weighted = frequencies.join(counts, "term", "left").select(*keys, "term", (F.col("tf") * idf).alias("weight"))
    norms = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, list(keys)).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_templates(notices: DataFrame, spark: SparkSession) -> DataFrame:
    """``notice, license, cosine`` of each distinct notice near a template.

    ``notices`` has ``notice`` (a hash), ``text`` and ``docs``, in how many documents it
    stands; document frequencies count all of them.
    """
    terms = stored(_frequencies(notices, "notice", "docs"), "notice-terms")
    total = notices.agg(F.sum("docs")).first()[0] or 0
    counts = stored(terms.groupBy("term").agg(F.sum("docs").alias("docs")), "term-counts")
    templates = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(TEMPLATES)],
                                      "template int, license string, text string")
    # The templates are a fixed table of some hundred terms.
    known = stored(_weighted(_frequencies(templates, "template", "license"), counts, total, "template", "license")
                   .withColumnRenamed("weight", "other"), "template-terms")
    weighted = _weighted(terms.drop("docs"), counts, total, "notice")
    return (weighted.join(F.broadcast(known), "term")
            .groupBy("notice", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
            .where(F.col("cosine") >= LEAST_COSINE)
            .groupBy("notice").agg(F.max(F.struct("cosine", "license")).alias("best"))
            .select("notice", "best.license", "best.cosine"))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", repo_col: str = "repo", path_col: str = "path",
                  text_col: str = "text") -> DataFrame:
    """One row per file: id, ``path``, its own ``license`` and ``cosine``, ``inherited`` and ``inherited_from``
    (licence and directory of the nearest licence file at or above its directory), and ``effective``.

    Null text has no notice; a file without repository or path inherits nothing. Repeated
    rows are files of their own. Of licences with equal cosines the last by name is taken.
    """
    spark = files.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = F.filter(F.concat(*[F.split(text, end) for end in ("\n", "\n\\s*\n", CONDITIONS)]), lambda x: x.rlike(CUE))
    held = stored(files.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(repo_col).cast("string").alias("repo"), F.col(path_col).cast("string").alias("path"),
        F.regexp_replace(F.regexp_extract(path_col, "^(.*)/[^/]*$", 1), "^/+", "").alias("dir"),
        F.regexp_extract(path_col, "[^/]*$", 0).alias("name"),
        F.when(text.rlike(CUE), F.array_distinct(parts)).otherwise(F.array().cast("array<string>")).alias("notices")),
        "license-notices")

    said = held.select("row", F.explode("notices").alias("text")).withColumn("notice", F.xxhash64("text"))
    # Most notices are copies of a few: each distinct one is compared once.
    distinct = stored(said.groupBy("notice").agg(F.first("text").alias("text"), F.count("*").alias("docs")), "notices")
    named = distinct.withColumn("license", _tagged(F.col("text")))
    matched = stored(match_templates(named.where("license is null").drop("license"), spark).unionByName(
        named.where("license is not null").select("notice", "license", F.lit(1.0).alias("cosine"))), "matched-notices")
    own = (said.drop("text").join(matched, "notice").groupBy("row")
           .agg(F.max(F.struct("cosine", "license")).alias("own")))
    judged = stored(held.drop("notices").join(own, "row", "left"), "own-licenses")

    covering = stored(judged.where("own is not null and repo is not null").where(F.col("name").rlike(LICENSE_FILE))
                      .groupBy("repo", "dir").agg(F.max("own").alias("own"))
                      .select("repo", F.col("dir").alias("above"), F.col("own.license").alias("given")), "license-files")
    steps = F.when(F.col("dir") == "", F.array().cast("array<string>")).otherwise(F.split("dir", "/"))
    ancestors = judged.select("repo", "dir").where("dir is not null").distinct().select(
        "repo", "dir", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("depth", "above"))
    nearest = stored(ancestors.join(covering, ["repo", "above"]).groupBy("repo", "dir").agg(
        F.max(F.struct("depth", "above", "given")).alias("nearest")), "covered-directories")
    return judged.join(nearest, ["repo", "dir"], "left").select(
        F.col("id").alias(id_col), "path", "own.license", "own.cosine", F.col("nearest.given").alias("inherited"),
        F.col("nearest.above").alias("inherited_from"),
        F.coalesce("own.license", "nearest.given").alias("effective"))
