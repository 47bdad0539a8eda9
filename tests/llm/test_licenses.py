from importlib.resources import files as package_files

from centrum.llm.licenses import file_licenses

GPL_2 = """/* tool.c - counts things
 * Copyright (C) 2004 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main(void) { return 0; }
"""
MPL_2 = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.
import os
"""


def test_notices_and_inheritance(spark):
    mit, apache = "Released under the MIT License.", "code\n# Licensed under the Apache License, Version 2.0.\nmore"
    files = [("a/LICENSE", mit), ("a/b/c/x.py", "x = 1"), ("a/b/y.py", apache), ("a/b/z.py", None), ("d/LICENSE.txt", "Licensed under CC BY-NC 4.0."), ("d/q.md", "a license is needed to drive"), ("e/f.c", "int x;"), (None, mit), ("a/b/c/x.py", "x = 1"), ("top.py", "")]
    got = [(r.path, r.license, r.inherited_from) for r in file_licenses(spark.createDataFrame(files, "path string, text string")).collect()]
    assert sorted(got, key=repr) == sorted([
        ("a/LICENSE", "MIT", None), ("a/b/c/x.py", "MIT", "a"), ("a/b/c/x.py", "MIT", "a"), ("a/b/y.py", "Apache-2.0", None), ("a/b/z.py", "MIT", "a"),
        ("d/LICENSE.txt", "CC-BY-NC-4.0", None), ("d/q.md", "CC-BY-NC-4.0", "d"), ("e/f.c", None, None), (None, None, None), ("top.py", None, None)], key=repr)


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).collect() == []


def test_wrapped_headers_and_whole_licence_files(spark):
    full = lambda name: (package_files("centrum.llm") / "license_texts" / f"{name}.txt").read_text("utf-8").replace("2007", "2008")
    files = {"a/tool.c": (GPL_2, "GPL-2.0"), "a/tool3.c": (GPL_2.replace("version 2", "version 3"), "GPL-3.0"), "b/x.py": (MPL_2, "MPL-2.0"), "b/plain.txt": ("Some words.\n\n" + MPL_2.replace("# ", ""), "MPL-2.0")}
    files |= {f"{name}/COPYING": (full(name), name) for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", "Apache-2.0")}
    got = file_licenses(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: license for path, (_, license) in files.items()}
