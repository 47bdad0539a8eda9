"""Licences of files, from their notices and from licence files in the directories above.

Whole licence files and the header comments of other files are compared with full
licence texts and standard headers by the cosine of sparse TF-IDF vectors: terms
are rows, and a join on the term gives the dot products.  Where they resemble none,
the paragraphs and then the lines that speak of licensing are compared.  A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file, found by a join on ancestor paths.

All steps are DataFrame operations.  Equal texts are compared once.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.session import stored

#: Short notices by which licences are recognised: SPDX identifier and wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, the Creative Commons Attribution NonCommercial License."),
]
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
#: The header of the GNU licences: its first paragraph, the others, and the two usual ends.
_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.",
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program; if not, ",
    ("see <https://www.gnu.org/licenses/>.", "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."))
_GNU = [
    ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3")]
#: Licences whose text is another one's with some words exchanged.
_SISTERS = [
    ("AGPL-3.0", "GPL-3.0", "GNU General Public License", "GNU Affero General Public License"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "ShareAlike", ""), ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "ShareAlike", "NonCommercial")]
#: What a line must hold to be read as a notice.
NOTICE = r"(?i)licen[cs]|copyright|permission|redistribut|warrant|spdx|creative commons"
#: Lines that belong to a file's header: comments and empty ones.
COMMENT_LINE = r"(?i)^\s*($|#|//|/?\*|--|;|%|!|dnl\b|rem\b)"
#: A comment with a beginning and an end at the top of a file.
BLOCK_COMMENT = r"(?s)\A\s*(?:(?:#!|<\?|<!D)[^\n]*\n\s*)?(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|\(\*.*?\*\)|\{-.*?-\})"
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


@cache
def templates() -> list[tuple[str, str]]:
    """SPDX identifier and wording of short notices, standard headers and full licence texts."""
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted((package_files("centrum.llm") / "license_texts").iterdir(), key=lambda f: f.name)}
    first, rest, ends = _GNU_HEADER
    headers = [("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER)]
    headers += [(name, wording.format(title, version)) for name, title, version in _GNU for wording in (first, *(first + rest + end for end in ends))]
    sisters = [(name, re.sub(old, new, full[other], flags=re.I)) for name, other, old, new in _SISTERS]
    return NOTICES + headers + [*full.items()] + sisters


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _vectors(texts: DataFrame, idf: DataFrame, unseen: float) -> DataFrame:
    """(id, term, weight) of unit length for ``texts(id, text)``; terms that no template has weigh ``unseen``."""
    counts = texts.select("id", F.explode(_terms(F.col("text"))).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    weights = counts.join(idf, "term", "left").select("id", "term", ((1 + F.log("n")) * F.coalesce("idf", F.lit(unseen))).alias("w"))
    norms = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weights.join(norms, "id").select("id", "term", (F.col("w") / F.col("norm")).alias("weight"))


def match_notices(texts: DataFrame, least_cosine: float = 0.6) -> DataFrame:
    """(id, license, cosine): the nearest template of each text of ``texts(id, text)`` that is near enough."""
    spark: SparkSession = texts.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates())], "id long, license string, text string")
    held = known.select("id", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    idf = held.select("term", (F.log((1 + F.lit(len(templates()))) / (1 + F.col("n"))) + 0.3).alias("idf"))
    own = _vectors(known, idf, 1.0).withColumnRenamed("id", "template").withColumnRenamed("weight", "other")
    dots = _vectors(texts, idf, 1.0).join(own, "term").groupBy("id", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine")).where(F.col("cosine") >= least_cosine)
    best = dots.groupBy("id").agg(F.max(F.struct("cosine", -F.col("template"))).alias("best")).select("id", F.col("best.cosine").alias("cosine"), (-F.col("best.col2")).alias("template"))
    return best.join(known.select(F.col("id").alias("template"), "license"), "template").select("id", "license", "cosine")


def _passages(path: Column, text: Column) -> Column:
    """(rank, text) of what is compared: the whole licence file or the header comment, then paragraphs, then lines."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT_LINE)), True).cast("int")
    header = F.when(code > 0, F.array_join(F.slice(lines, 1, code - 1), "\n")).otherwise(text)
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array(header, F.regexp_extract(text, BLOCK_COMMENT, 1)))
    ranked = [F.transform(part, lambda t, rank=rank: F.struct(F.lit(rank).alias("rank"), t.alias("text"))) for rank, part in enumerate((whole, F.split(text, PARAGRAPH_END), lines))]
    return F.filter(F.concat(*ranked), lambda p: p["text"].rlike(NOTICE))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per row of ``files``: (path, license, cosine, inherited_from).

    The whole licence file or header decides if it resembles a template, else a
    paragraph, else a line; among equals the nearest, then the alphabet.  Without one,
    ``inherited_from`` names the directory whose licence file gave the licence.
    Files without either have null in all three; so do files without a path or
    text, unless a directory gives them a licence.  Repeated rows stay.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    passages = files.where(F.col("text").rlike(NOTICE)).select("path", F.explode(_passages(F.col("path"), F.col("text"))).alias("p"))
    notices = stored(passages.select("path", "p.rank", F.xxhash64("p.text").alias("id"), "p.text").distinct(), "notices")
    known = stored(match_notices(notices.select("id", "text").dropDuplicates(["id"])), "known-notices")
    own = notices.join(known, "id").groupBy("path").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("far"), "license")).alias("own"))
    own = stored(own.select("path", F.col("own.license").alias("license"), (-F.col("own.far")).alias("cosine")), "own-licences")

    parts = F.split("path", "/")
    directory = lambda depth: F.array_join(F.slice(parts, 1, depth), "/")
    given = own.where(F.col("path").rlike(LICENCE_FILE)).select(directory(F.size(parts) - 1).alias("directory"), "license", "cosine")
    given = stored(given.groupBy("directory").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("g")).select("directory", F.col("g.license").alias("given")), "directory-licences")
    bare = files.select("path").where("path IS NOT NULL").distinct().join(own, "path", "left_anti")
    above = bare.select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth")).select("path", "depth", directory(F.col("depth")).alias("directory"))
    nearest = above.join(given, "directory").groupBy("path").agg(F.max(F.struct("depth", "directory", "given")).alias("near"))
    found = own.select("path", "license", "cosine", F.lit(None).cast("string").alias("inherited_from")).union(
        nearest.select("path", "near.given", F.lit(None).cast("double"), "near.directory"))
    return files.select("path").join(found, "path", "left").withColumnRenamed("path", path_col)
