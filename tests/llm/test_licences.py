"""Notices, licence files and inheritance on a small made-up file tree."""

from __future__ import annotations

import math

from walletscope.llm import licence_texts, licences

FILES = [
    ("LICENSE", "The MIT License\n\nPermission is hereby granted"), ("main.c", "int main;"),
    ("lib/a/deep/x.c", "code"), ("lib/a/COPYING.txt", "GNU General Public License Version 3, 29 June 2007"),
    ("lib/a/y.c", "// Licensed under the Apache License, Version 2.0.\ncode"), ("lib/b/z.c", "code\nmore"),
    ("lib/a/deep/w.c", "the version of a license is under review in the general work of 2.0"),
    (None, None), (None, "Released under the MIT License."), ("lib/q.c", None), ("lib/q.c", None), ("other/e", ""),
]
WANT = {
    "LICENSE": ("MIT", None), "main.c": ("MIT", ""), "lib/a/deep/x.c": ("GPL-3.0", "lib/a"),
    "lib/a/COPYING.txt": ("GPL-3.0", None), "lib/a/y.c": ("Apache-2.0", None), "lib/b/z.c": ("MIT", ""),
    "lib/a/deep/w.c": ("GPL-3.0", "lib/a"), "lib/q.c": ("MIT", ""), "other/e": ("MIT", ""),
}


def test_own_and_inherited_licences(spark):
    table = spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, directory string")
    rows = licences.file_licences(table).collect()
    assert len(rows) == len(FILES)
    assert {r["path"]: (r["licence"], r["licence_directory"]) for r in rows if r["path"]} == WANT
    assert sorted(str(r["licence"]) for r in rows if r["path"] is None) == ["MIT", "None"]
    assert licences.file_licences(table.limit(0)).count() == 0


WRAPPED = """/* This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version
 * {} of the License, or (at your option) any later version.
 */
int main;"""
MIT_BODY = f"Copyright (c) 2020 Some One\n\n{licence_texts.MIT_GRANT}\n\n{licence_texts.MIT_REST}"
BSD_BODY = "Copyright 2020\n\n" + "\n".join([
    licence_texts.BSD_TWO_CLAUSES, licence_texts.BSD_DISCLAIMER, "IN NO EVENT SHALL THE AUTHOR BE LIABLE"])
CODE = "var a=function(b){return b+1};" * 2000


def test_bodies_without_title_wrapped_headers_and_very_long_lines(spark):
    files = {
        "mit/LICENSE": (MIT_BODY, "MIT"), "mit/x.c": ("code", "MIT"), "bsd/LICENSE": (BSD_BODY, "BSD-2-Clause"),
        "bsd/three/LICENSE": (BSD_BODY.replace("THIS SOFTWARE", licence_texts.BSD_THIRD_CLAUSE + " THIS SOFTWARE"),
                              "BSD-3-Clause"), "bsd/x.c": ("code", "BSD-2-Clause"),
        "one_line/LICENSE": (MIT_BODY.replace("\n", " "), "MIT"),
        "two.c": (WRAPPED.format(2), "GPL-2.0"), "three.c": (WRAPPED.format(3), "GPL-3.0"),
        "wrapped.py": ("# Licensed under the Apache\n# License, Version 2.0\ncode", "Apache-2.0"),
        "small.js": (f"{CODE}/* Released under the MIT License. */{CODE}", "MIT"), "none.js": (CODE, None),
    }
    table = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    found = {r["path"]: r["licence"] for r in licences.file_licences(table).collect()}
    assert found == {p: licence for p, (_, licence) in files.items()}


def test_lines_without_a_telling_word_cannot_reach_the_limit():
    """For any rarity of the words, a notice without its telling words is too short a vector."""
    notices = [["licensed", "under", "the", "mit", "license"], ["under", "the", "gnu", "version"]]
    for common in (1.0, 2.0, 9.0):
        weights = {w: common if w in ("under", "the") else 4.0 for n in notices for w in n}
        telling = set(licences.telling_words(notices, weights))
        for words in notices:
            rest = math.sqrt(sum(weights[w] ** 2 for w in words if w not in telling))
            assert rest < licences.LEAST_COSINE * math.sqrt(sum(weights[w] ** 2 for w in words))


def test_names_of_licence_files(spark):
    """Only files that hold a licence pass it on to the others of their folder."""
    names = {"LICENSE": True, "lib/MIT-LICENSE": True, "LICENSE-APACHE-2.0.txt": True, "COPYING.LESSER": True,
             "license.md": True, "src/license_utils.py": False, "licensing.go": False, "license/x.c": False}
    rows = spark.createDataFrame([(n,) for n in names], "path string")
    found = {r["path"] for r in rows.where(rows["path"].rlike(licences.LICENCE_FILE)).collect()}
    assert found == {n for n, holds in names.items() if holds}


def test_a_word_of_very_many_parts(spark):
    table = spark.createDataFrame([("a.c", "a-" * 100_000 + "\nReleased under the MIT License")],
                                  "path string, text string")
    assert [r["licence"] for r in licences.file_licences(table).collect()] == ["MIT"]
