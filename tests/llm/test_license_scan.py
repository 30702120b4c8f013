"""Template matches and inheritance on a small made-up tree of files."""

from __future__ import annotations

from railyard.llm.license_scan import scan_licenses

HEADER = """/* This program is free software: you can redistribute it and/or modify
 it under the terms of the GNU General Public License as published by
 the Free Software Foundation, either version 3 of the License, or
 (at your option) any later version. */

int main() { return 0; }"""


def scan(spark, rows):
    return scan_licenses(spark.createDataFrame(rows, "doc_id long, repo string, path string, text string, own int, dir string"))


def test_headers_and_nearest_license_file(spark):
    rows = [(1, "r", "LICENSE", "Released under the MIT License."), (2, "r", "a/b/x.py", "print()"),
            (3, "r", "a/LICENSE.md", "Licensed under the Apache License, Version 2.0."), (4, "r", "c/y.c", HEADER),
            (5, "r", "top.py", ""), (6, "other", "a/z.py", "nothing"), (7, "r", "c/story.txt", "A license to travel, he said."),
            (8, "r", "c/deep/er/LICENSE", "words without terms"), (8, "r", "c/deep/er/LICENSE", "words without terms")]
    got = {r.doc_id: (r.license, r.inherited, r.inherited_from, r.effective) for r in scan(spark, [(*r, 1, "x") for r in rows]).collect()}
    assert got[1] == ("MIT", "MIT", "", "MIT")
    assert got[2] == (None, "Apache-2.0", "a", "Apache-2.0")
    assert got[4] == ("GPL-3.0", "MIT", "", "GPL-3.0")
    assert got[5] == got[7] == got[8] == (None, "MIT", "", "MIT")
    assert got[6] == (None, None, None, None)


def test_odd_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None), (1, "r", None, "Released under the MIT License.", 1, "d"),
            (2, None, "a/b", "x " * 100_000, 1, "d")]
    got = {r.doc_id: r.effective for r in scan(spark, rows).collect()}
    assert got == {None: None, 1: "MIT", 2: None}
    assert scan(spark, []).count() == 0


def gnu(name, version, work="program"):
    return (f"/* This {work} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {name}\n"
            f" * License as published by the Free Software Foundation; either\n * version {version} of the License, or (at your "
            "option) any later version. */\n\nint main() { return 0; }")


def test_near_relatives_are_told_apart(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification,\nare permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list\n"
           "of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright "
           "notice, this\nlist of conditions and the following disclaimer in the documentation.")
    names = ("\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used\nto endorse or promote "
             "products derived from this software without specific prior written permission.")
    texts = [("GPL-2.0", gnu("General Public", "2")), ("GPL-3.0", gnu("General Public", "3")),
             ("LGPL-2.1", gnu("Lesser General Public", "2.1", "library")), ("LGPL-3.0", gnu("Lesser General Public", "3", "library")),
             ("AGPL-3.0", gnu("Affero General Public", "3")), ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + names),
             ("GPL-2.0", "  GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991\n\n Everyone is permitted to copy"),
             ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"), ("LGPL-2.1", "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os"),
             ("MIT OR Apache-2.0", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"), ("Zlib", "SPDX-License-Identifier: Zlib")]
    got = {r.doc_id: r.license for r in scan(spark, [(i, "r", f"{i}.c", t, 1, "x") for i, (_, t) in enumerate(texts)]).collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}
