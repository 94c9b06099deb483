"""Nearest neighbours, revisits and licences on rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from railtrace.llm import licenses, neighbours, revisits


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(12, 16))[draw.integers(0, 12, 3000)] * 2 + draw.normal(size=(3000, 16))).astype("f4")
    vectors[:900] = vectors[0]  # one vector with a third of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] * 16)]
    table = neighbours.usable_vectors(spark.createDataFrame(rows, "n long, v array<float>"), "n", "v")
    assert table.count() == 3000
    found = neighbours.nearest(table, table.where("id % 100 = 0"), parts=12, block_rows=200).collect()
    hits, exact = 0, vectors.astype("f8")
    for query in range(0, 3000, 100):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        far[query] = np.inf
        own = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(score - far[i]) < 1e-12 for _, i, score in own)
        assert own == sorted(own, key=lambda r: (r[2], r[1]))
        hits += len({r[1] for r in own} & set(np.lexsort((np.arange(3000), far))[:10].tolist()))
    assert hits >= 0.9 * 300


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "id long, vector array<float>")
    assert neighbours.nearest(few, few).count() == 12
    assert neighbours.nearest(few.limit(0), few.limit(0)).isEmpty()


def test_canonical_url(spark):
    same = ["http://Site.example:80/a/?b=2&utm_source=x&a=1#top", "https://site.example/a?a=1&b=2", "site.example/a/?a=1&b=2&gclid=y"]
    rows = spark.createDataFrame([(u,) for u in same], "u string").select(revisits.canonical_url(F.col("u"))).distinct()
    assert [r[0] for r in rows.collect()] == ["site.example/a?a=1&b=2"]
    branches = spark.createDataFrame([("s.example/p?ref=main",), ("s.example/p?ref=dev",)], "u string")
    assert branches.select(revisits.canonical_url(F.col("u"))).distinct().count() == 2


def _captures(spark, rows):
    schema = "record_id long, url string, at long, kind string, headers map<string,string>, page string"
    return spark.createDataFrame([(*r, "clash") for r in rows], schema).withColumn("captured_at", F.timestamp_seconds("at"))


def test_revisits(spark):
    rows = [
        (1, "http://a.example/", 10, "response", {"ETag": "v1", "Content-Type": "text/html", "Date": "d1"}),
        (2, "http://a.example/", 20, "revisit", {"etag": 'W/v1', "date": "d2", "Content-Type": "ignored"}),
        (3, "http://a.example/", 30, "response", {"ETag": "v2"}),
        (4, "http://a.example/", 40, "revisit", {"ETag": "v1"}),
        (5, "http://a.example/", 5, "revisit", {"ETag": "v1"}),
        (6, "http://b.example/", 50, "revisit", None),
        (7, None, 50, "revisit", {"ETag": "v1"}),
        (8, "http://a.example/", 50, "revisit", None),
    ]
    found = {r["record_id"]: r for r in revisits.resolve_revisits(_captures(spark, rows)).collect()}
    assert {k: r["outcome"] for k, r in found.items()} == {
        2: "resolved",
        4: "validators_differ",
        5: "no_earlier_response",
        6: "no_earlier_response",
        7: "no_earlier_response",
        8: "no_validators",
    }
    assert found[2]["refers_to"] == 1
    assert found[2]["headers"] == {"etag": "W/v1", "date": "d2", "content-type": "text/html"}
    assert revisits.resolve_revisits(_captures(spark, rows).limit(0)).isEmpty()


def test_hot_page_spans_tasks(spark):
    rows = [(i, "http://hot.example/", i, "response" if i % 1000 == 0 else "revisit", {"ETag": "t"}) for i in range(4000)]
    found = revisits.resolve_revisits(_captures(spark, rows).repartition(8)).collect()
    assert len(found) == 3996 and all(r["refers_to"] == r["record_id"] // 1000 * 1000 for r in found)


def test_licenses(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/code.txt", "nothing here"),
        ("a/b/own.txt", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e/x.txt", None),
        ("other/y.txt", "the licensee of a pub"),
        ("z.txt", ""),
        (None, "Released under the MIT License."),
    ]
    table = spark.createDataFrame([(*f, "clash") for f in files], "path string, text string, license string")
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.file_licenses(table).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None),
        "a/b/c/code.txt": ("MIT", "a/LICENSE"),
        "a/b/own.txt": ("Apache-2.0", None),
        "a/b/d/COPYING": ("GPL-3.0", None),
        "a/b/d/e/x.txt": ("GPL-3.0", "a/b/d/COPYING"),
        "other/y.txt": (None, None),
        "z.txt": (None, None),
    }
    assert licenses.file_licenses(table.limit(0)).isEmpty()


def test_standard_wordings_as_real_files_wrap_them(spark):
    gnu = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */

int main() {{ return 0; }}
"""
    bsd = """Copyright (c) 2019, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
""" + licenses._DISCLAIMER
    names = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.

import os
"""
    isc = """Copyright (c) 2020 The Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
    title = "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright"
    files = [
        ("gpl3.c", gnu.format("General Public License", 3), "GPL-3.0"),
        ("gpl2.c", gnu.format("General Public License", 2), "GPL-2.0"),
        ("agpl.c", gnu.format("Affero General Public License", 3), "AGPL-3.0"),
        ("bsd3.txt", bsd.format(names), "BSD-3-Clause"),
        ("bsd2.txt", bsd.format(""), "BSD-2-Clause"),
        ("mpl.py", mpl, "MPL-2.0"),
        ("isc.txt", isc, "ISC"),
        ("mit.txt", "MIT License\nCopyright (c) 2021 The Authors\n", "MIT"),
        ("tag.c", "/* SPDX-License-Identifier: MIT */\nint x;", "MIT"),
        ("other.c", "// SPDX-License-Identifier: Zlib\nint x;", "Zlib"),
        ("later.c", "// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\nint x;", "GPL-2.0 OR MIT"),
        ("x/COPYING", title, "AGPL-3.0"),
        ("x/y/code.c", "int x;", "AGPL-3.0"),
        ("none.txt", "You need permission to enter.\nThe licensee of a pub gave no warranty.", None),
    ]
    table = spark.createDataFrame([f[:2] for f in files], "path string, text string")
    found = {r["path"]: r["license"] for r in licenses.file_licenses(table).collect()}
    assert found == {path: license for path, _, license in files}
    word = licenses.NOTICE_WORD.removeprefix("(?i)")
    assert all(re.search(word, text, re.IGNORECASE) for _, text in licenses.NOTICES)
