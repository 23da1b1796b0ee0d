"""Which licence each file of a source tree is under.

Whole licence files and header blocks are compared with full licence texts and standard headers, and single lines with
short notices, by the cosine of their TF-IDF vectors.  A file with a notice of its own is under that licence; any other
file is under that of the nearest directory above it which has a licence file.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.tables import written

#: Short notices by SPDX identifier, as they stand in file headers and licence files.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Full licence texts, named by SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program "
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy "
    "of the GNU {name} along with this program; if not, {where}"
)
_WHERE = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)
_GNU_LICENCES = (
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
)
#: Standard headers of source files.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
     'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
     "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
     "limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((licence, _GNU.format(name=name, version=version, where=where)) for licence, name, version in _GNU_LICENCES for where in _WHERE),
)
#: Lines without any of these aren't notices.
NOTICE = r"(?i)licen[cs]e|copyright|permission is hereby|redistribution and use"
#: Comments in brackets, which run to the end of the text if they are never closed, and runs of lines that are comments or notices.
BLOCK = (
    r"(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z))|(?m:^)"
    rf"(?:(?=[ \t]*+(?:#|//|\*|--|;|%|\.\. |dnl )|[^\n]*?(?:{NOTICE}))[^\n]++\n?+)++"
)
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _pairs(text: Column) -> Column:
    """Neighbouring terms: long texts have most single terms in common."""
    terms = _terms(text)
    return F.zip_with(terms, F.slice(terms, F.lit(2), F.size(terms)), lambda a, b: F.concat_ws(" ", a, b))


def whole_notices(files: DataFrame) -> DataFrame:
    """``path`` and ``notice`` of every whole licence file, and of every header block of the other files."""
    maybe = files.where(F.regexp_like("text", F.lit(NOTICE)))
    blocks = F.when(F.regexp_like("path", F.lit(LICENCE_FILE)), F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(BLOCK), F.lit(0)))
    return maybe.select("path", F.explode(blocks).alias("notice")).where(F.regexp_like("notice", F.lit(NOTICE)))


def notices(files: DataFrame) -> DataFrame:
    """``path`` and ``notice`` of every line in the whole texts that may state a licence."""
    maybe = files.where(F.regexp_like("text", F.lit(NOTICE)))
    return maybe.select("path", F.explode(F.split("text", "\n")).alias("notice")).where(F.regexp_like("notice", F.lit(NOTICE)))


def notice_licences(
    found: DataFrame, known: tuple[tuple[str, str], ...], least: float, split: Callable[[Column], Column] = _terms
) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of the notices whose best template in ``known`` is close enough.

    How telling a term is follows from the number of distinct notices and templates that have it.  Digests stand for
    the texts while their terms are compared, as texts may be long.
    """
    # A table rather than literals, which every description of the plan would repeat in full.
    texts = found.sparkSession.createDataFrame(pa.table(dict(zip(("licence", "text"), map(list, zip(*known))))))
    texts = texts.withColumn("template", F.sha2("text", 256))
    templates = texts.select("template", "licence")
    found = written(found.withColumn("text", F.col("notice")).withColumn("notice", F.sha2("notice", 256)), "notices")
    distinct = found.select("notice", "text").dropDuplicates(["notice"])
    terms = lambda df, name: df.select(name, F.explode(split(F.col("text"))).alias("term")).groupBy(name, "term").agg(F.count("*").alias("tf"))
    ours, theirs = written(terms(distinct, "notice"), "notice-terms"), terms(texts, "template")
    both = ours.select("term").unionAll(theirs.select("term"))
    weight = both.groupBy("term").agg((1 / F.log1p(F.count("*"))).alias("idf"))
    weigh = lambda df: df.join(weight, "term").withColumn("w", F.col("tf") * F.col("idf"))
    ours, theirs = written(weigh(ours), "weighed-notices"), written(weigh(theirs), "weighed-templates")
    length = lambda df, name: df.groupBy(name).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias(f"{name}_length"))
    dot = ours.select("notice", "term", "w").join(theirs.select("template", "term", F.col("w").alias("v")), "term")
    dot = dot.groupBy("notice", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    cosine = F.col("dot") / (F.col("notice_length") * F.col("template_length"))
    scored = dot.join(length(ours, "notice"), "notice").join(length(theirs, "template"), "template").join(templates, "template")
    best = scored.select("notice", F.struct(F.round(cosine, 9).alias("similarity"), "licence").alias("s")).groupBy("notice").agg(F.max("s").alias("s"))
    near = best.select("notice", "s.licence", "s.similarity").where(F.col("similarity") >= least)
    return written(found.select("path", "notice").join(near, "notice").drop("notice"), "notice-licences")


def licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """The licence of every file in ``files`` (``path`` and ``text``).

    Returns one row per distinct path: ``path``, ``licence``, ``similarity`` of the notice to its template, and
    ``stated_in``: the file itself or the licence file it inherits from.  All three are null where no licence is
    known.  Of several notices the most similar one counts, whole files and header blocks before single lines.  Rows
    without a path are left out.
    """
    files = files.select("path", "text").where(F.col("path").isNotNull())
    full = tuple((p.stem, " ".join(p.read_text().split())) for p in sorted(TEXTS.glob("*.txt")))
    whole = notice_licences(whole_notices(files), full + HEADERS, least, _pairs).withColumn("whole", F.lit(True))
    lines = notice_licences(notices(files), TEMPLATES, least).withColumn("whole", F.lit(False))
    own = whole.unionByName(lines).groupBy("path").agg(F.max(F.struct("whole", "similarity", "licence")).alias("own"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    of_folder = (
        own.where(F.regexp_like("path", F.lit(LICENCE_FILE))).groupBy(folder.alias("folder"))
        .agg(F.max(F.struct("own", "path")).alias("from"))
    )
    folders = files.select(folder.alias("below")).distinct().select("below", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(F.split("below", "/"))), lambda n: F.array_join(F.slice(F.split("below", "/"), F.lit(1), n), "/")))).alias("folder"))
    nearest = folders.join(of_folder, "folder").groupBy("below").agg(F.max_by("from", F.length("folder")).alias("from"))
    rows = files.select("path", folder.alias("below")).distinct().join(own, "path", "left").join(nearest, "below", "left")
    chosen = F.coalesce("own", "from.own")
    return rows.select(
        "path", chosen["licence"].alias("licence"), chosen["similarity"].alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("stated_in"),
    )
