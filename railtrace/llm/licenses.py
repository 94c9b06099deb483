"""Find the licence of every file of a source tree.

An SPDX tag says the licence outright. Otherwise lines, paragraphs, whole comment
blocks and the whole file are compared with the standard notices, headers, titles
and short licence texts by the cosine of their TF-IDF vectors. Long licences are
known by their titles, which open every copy of them.
Files without a notice of their own take over the licence file of the nearest
directory above them.

Everything is DataFrame and SQL functions. Only notice words are exploded, and
directories are resolved once each, however many files they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: "
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. "
)
#: SPDX identifier, name, version, and the date in the title of each GNU licence.
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]

#: Standard notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.",
    ),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction. The software is provided as is, without "
        "warranty of any kind.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", _MIT),
    ("ISC", "ISC License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_2 + _DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD_NAMES),
    ("BSD-3-Clause", _BSD_2 + _BSD_NAMES + _DISCLAIMER),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    *[(spdx, f"{name} Version {version}, {date}") for spdx, name, version, date in _GNU],
    *[
        (
            spdx,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.",
        )
        for spdx, name, version, _ in _GNU
    ],
]

#: Every standard notice has one of these words, so a passage without any is none.
NOTICE_WORD = "(?i)licen[cs]e|copyright|permission|redistribut|warrant|CC BY"
SPDX_TAG = (
    "(?i)SPDX-License-Identifier:[ \\t]*"
    "(\\(*[a-z0-9][a-z0-9.+-]*\\)*([ \\t]+(and|or|with)[ \\t]+\\(*[a-z0-9][a-z0-9.+-]*\\)*)*)"
)
#: Lines without letters and digits part paragraphs, inside comments too; blank lines part comment blocks.
PARAGRAPH_END = "\\n[^\\p{L}\\p{N}\\n]*(?=\\n)"
BLOCK_END = "\\n[ \\t\\r]*(?=\\n)"
LICENSE_FILE = "(?i)^(licen[cs]e|copying)([.-].*)?$"


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9.]+|\\.(?![0-9])|(?<![0-9])\\."), lambda w: w != "")


def notice_matches(files: DataFrame, notices: DataFrame, least: float = 0.6) -> DataFrame:
    """``path``, ``license`` and ``score`` of each file's best notice with a cosine of at least ``least``.

    ``files`` has ``path`` and ``text``, ``notices`` has ``license`` and
    ``text``. Words are weighed by how many notices of the whole tree use them.
    """
    speaking = files.where(F.col("text").rlike(NOTICE_WORD))
    passages = [F.filter(F.split("text", end), lambda p: p.rlike(NOTICE_WORD)) for end in ("\n", PARAGRAPH_END, BLOCK_END)]
    told = (
        speaking.select("path", "text", passages[0].alias("lines"), F.concat(*passages[1:]).alias("blocks"))
        .select("path", F.concat("lines", "blocks", F.array(F.array_join("lines", " "), F.col("text"))).alias("lines"))
        .select("path", F.explode(F.array_distinct("lines")).alias("passage"))
        .select("path", F.unhex(F.md5("passage")).alias("line"), F.array_distinct(_terms(F.col("passage"))).alias("terms"))
    )
    # Most files repeat a few wordings, so each wording is scored once. Its digest
    # stands for it: a long text must not travel with each of its words.
    wordings = told.groupBy("line").agg(F.count("*").alias("uses"), F.first("terms").alias("terms")).checkpoint()
    words = wordings.select("line", "uses", F.explode("terms").alias("term"))
    total = wordings.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("total"))
    known = notices.select(
        "license", F.col("text").alias("notice"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")
    )
    weights = (
        words.select("term", "uses")
        .unionByName(known.select("term", F.lit(0).cast("long").alias("uses")))
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"))
        .crossJoin(F.broadcast(total))  # one row
        .select("term", (F.log((F.col("total") + 1) / (F.col("uses") + 1)) + 1).alias("weight"))
    )
    lines = words.join(weights, "term")
    lengths = lines.groupBy("line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    model = known.join(weights, "term")
    sizes = model.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    model = model.join(sizes, "notice").select("term", "license", "notice", (F.col("weight") / F.col("size")).alias("share"))
    scored = (
        lines.join(model, "term")
        .groupBy("line", "license", "notice")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
        .join(lengths, "line")
        .withColumn("score", F.round(F.col("dot") / F.col("length"), 9))
        .where(F.col("score") >= least)
        .groupBy("line")
        .agg(F.max(F.struct("score", "license")).alias("best"))
    )
    return (
        told.select("path", "line")
        .join(scored, "line")
        .groupBy("path")
        .agg(F.max("best").alias("best"))
        .select("path", "best.license", "best.score")
    )


def tagged_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license`` and the score 1 of files with an SPDX tag.

    GNU licences lose their ``-only`` and ``-or-later``, as in the notices.
    """
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), "(?<=GPL-[0-9]\\.[0-9])(-only|-or-later|\\+)", "")
    tagged = files.select("path", tag.alias("license")).where("license <> ''")
    return tagged.groupBy("path").agg(F.max("license").alias("license"), F.lit(1.0).alias("score"))


def _parent(path: Column) -> Column:
    """The directory of a path; the root is the empty string."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``path``, ``license``, ``score`` and ``inherited_from`` for every distinct path.

    ``inherited_from`` is the licence file that a file without a notice takes its
    licence from, null for a notice of its own. Without either, and for null
    texts outside any licensed directory, all three are null. Null paths are
    left out. Of several licence files in one directory the best match counts.
    """
    spark: SparkSession = files.sparkSession
    files = files.select("path", "text").where("path IS NOT NULL")
    tagged = tagged_licenses(files).checkpoint()
    noticed = notice_matches(files, spark.createDataFrame(NOTICES, "license string, text string"), least)
    own = tagged.unionByName(noticed.join(tagged, "path", "left_anti")).checkpoint()
    owners = (
        own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
        .groupBy(_parent(F.col("path")).alias("above"))
        .agg(F.max(F.struct("score", "license", "path")).alias("given"))
    )
    folders = files.select(_parent(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(owners, "above")
        .groupBy("folder")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    paths = files.select("path").distinct().withColumn("folder", _parent(F.col("path")))
    joined = paths.join(own, "path", "left").join(nearest, "folder", "left")
    inherits = F.col("license").isNull()
    return joined.select(
        "path",
        F.coalesce("license", "given.license").alias("license"),
        F.coalesce("score", "given.score").alias("score"),
        F.when(inherits, F.col("given.path")).alias("inherited_from"),
    )
