"""Find the licence of every file from licence texts, headers and its folders.

A template is a notice: a standard header, a licence's title and date, or the
passage that sets it apart. Texts are compared by their runs of three words,
whatever the line breaks and comment marks: the similarity is the cosine of the TF-IDF
vectors of a notice and a window of the file about as long. So a file's other text does
not dilute its notice. An SPDX tag names its licence outright, also a choice of several. Licence files
(LICENSE, COPYING and the like) also speak for their folder: a file without a
notice of its own takes the licence of the nearest folder above it that has one.

Templates are a small fixed table and their runs are the only ones that files are
searched for. Everything is DataFrame joins and groupings; folders are joined by path.

Edge cases: NULL and empty texts have no notice but still inherit; a NULL path
inherits nothing; a file that matches several templates takes the one it shares most
with, then the most similar, then the first by name; licence files of one folder that disagree give its best match, then the first
by name; rows that repeat are all returned; an empty table gives no rows. Other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_GNU = "under the terms of the GNU {0} as published by the Free Software Foundation; either version {1} of the License"
_GNU_ONLY = "under the terms of the GNU {0} version {1} as published by the Free Software Foundation"
_BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
          "conditions are met ... Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer ... Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
          "following disclaimer in the documentation and/or other materials provided with the distribution")
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"


def _gnu(name: str, version: str, date: str) -> str:
    title = f"GNU {name} Version {version}, {date}"
    # A licence's text quotes the headers of its relatives, so its own title with the next sentence must be the longest notice.
    opening = f"{title} ... Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"
    return "\n".join([f"This work is licensed under the GNU {name}, version {version}", _GNU.format(name, version),
                      _GNU_ONLY.format(name, version), title, opening])


#: Notices by SPDX identifier, one a line, as headers and licence files state them. Three dots stand for any words.
TEMPLATES = {
    "AGPL-3.0": _gnu(_AGPL, "3", "19 November 2007"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0\nApache License Version 2.0, January 2004",
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted\n"
                    + _BSD_2 + " ... names of its contributors may be used to endorse or promote products derived from this software",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0\nBoost Software License - Version 1.0 - August 17th, 2003\n"
               "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
               "documentation covered by this license",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "CC0 1.0 Universal\nwaived all copyright and related or neighboring rights",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0\nEclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002\nunder the terms of the GNU Free Documentation License, Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008\nunder the terms of the GNU Free Documentation License, Version 1.3",
    "GPL-1.0": _gnu(_GPL, "1", "February 1989"),
    "GPL-2.0": _gnu(_GPL, "2", "June 1991"),
    "GPL-3.0": _gnu(_GPL, "3", "29 June 2007"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu(_LGPL, "2.1", "February 1999"),
    "LGPL-3.0": _gnu(_LGPL, "3", "29 June 2007"),
    "MIT": "Released under the MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the Software), to deal in the Software without restriction",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1\nMozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0\nMozilla Public License Version 2.0",
    "NCSA": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the Software), to deal with the Software without restriction",
    "Unicode-DFS-2016": "Permission is hereby granted, free of charge, to any person obtaining a copy of the Unicode data files and any associated "
                        "documentation",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages "
            "arising from the use of this software",
}
#: Texts that can hold a notice name one of these.
SIGNS = r"(?i)licen[sc]|redistribution|copyright|permission|public domain|warranty"
_TAG = r"SPDX-License-Identifier:[ \t]*([( \t]*[A-Za-z0-9.+-]+(?:[) \t]+(?:AND|OR|WITH)[( \t]+[A-Za-z0-9.+-]+)*\)*)"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$"


def _terms(text: Column) -> Column:
    """Lower-case words and versions of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _runs(text: Column) -> Column:
    """The runs of three words of a text, in order."""
    return F.element_at(F.transform(F.array(_terms(text)), lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.concat_ws(" ", F.slice(w, i + 1, 3)))), 1)


def template_vectors(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """``license``, ``notice``, its ``length`` in runs and ``norm``, and each ``run`` with its ``idf``; ``rare`` is the idf of any other run."""
    notices = [(name, line) for name, text in sorted(templates.items()) for line in text.split("\n")]
    parts = F.transform(F.split("notice", r" \.\.\. "), _runs)
    runs = (spark.createDataFrame(notices, "license string, notice string").select("license", "notice", F.flatten(parts).alias("runs"))
            .select("license", "notice", F.size("runs").alias("length"), F.explode(F.array_distinct("runs")).alias("run")))
    rare = F.log(F.lit(1.0 + len(notices)))
    weighed = runs.distinct().withColumn("idf", rare - F.log(F.count("*").over(Window.partitionBy("run"))))
    own = Window.partitionBy("license", "notice")
    return weighed.select("license", "notice", "run", "idf", rare.alias("rare"), "length",
                          F.sqrt(F.sum(F.col("idf") ** 2).over(own)).alias("norm"))


def notices(files: DataFrame, templates: dict[str, str], at_least: float) -> DataFrame:
    """``_row``, ``license`` and ``similarity`` of files whose own text holds a notice or an SPDX tag.

    Windows are a little longer than the notice and start at every eighth of it, so one of them holds it
    whole, even with a few words put in. Only
    windows that share a run with the notice come up. Of the notices found, the one with the most shared weight is the file's.
    """
    vectors = template_vectors(files.sparkSession, templates)
    signed = files.where(F.col("text").rlike(SIGNS)).select("_row", _runs(F.col("text")).alias("runs"))
    held = (signed.select("_row", F.size("runs").alias("total"), F.posexplode("runs").alias("at", "run"))
            .join(F.broadcast(vectors.select("run").distinct()), "run").distinct())
    step = F.ceil(F.col("length") / 8)
    width = F.col("length") + 2 * step - 1
    windows = F.sequence(F.floor((F.col("at") - width) / step) + 1, F.floor(F.col("at") / step))
    place = ["_row", "license", "notice", "window"]
    shared = (held.join(F.broadcast(vectors), "run").withColumn("window", F.explode(windows))
              .groupBy(*place, "run", "total", "length", "norm", "idf", "rare").agg(F.count("*").alias("tf")))
    squared, start = F.col("idf") ** 2, F.col("window") * step
    runs_there = F.least(start + width, F.col("total")) - F.greatest(start, F.lit(0))
    found = (shared.groupBy(*place, "norm", "rare", runs_there.alias("runs"))
             .agg(F.sum(F.col("tf") * squared).alias("dot"), F.sum(F.col("tf") ** 2 * squared).alias("known"), F.sum("tf").alias("tfs"),
                  F.sum(squared).alias("weight"))
             .withColumn("similarity", F.col("dot") / F.col("norm") / F.sqrt(F.col("known") + (F.col("runs") - F.col("tfs")) * F.col("rare") ** 2))
             .where(F.col("similarity") >= at_least))
    tags = files.where(F.col("text").contains("SPDX")).select("_row", F.explode(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1))).alias("tag"))
    tagged = tags.select("_row", _expression(F.col("tag")).alias("license"), F.lit(1.0).alias("similarity"), F.lit(float("inf")).alias("weight"))
    order = F.struct((-F.round("weight", 6)).alias("lighter"), (-F.round("similarity", 9)).alias("order"), "license")
    return (found.select("_row", "license", "similarity", "weight").unionByName(tagged).groupBy("_row").agg(F.min(order).alias("best"))
            .select("_row", "best.license", (-F.col("best.order")).alias("similarity")))


def _expression(tag: Column) -> Column:
    """An SPDX expression without the marks for later versions, and without brackets around the whole."""
    plain = F.regexp_replace(tag, r"(-only|-or-later|\+)(?![A-Za-z0-9.+-])", "")
    return F.regexp_replace(F.regexp_replace(plain, r"^([^(]*?)\)+$", "$1"), r"^\(([^()]*)\)+$", "$1")


def folders_above(path: Column) -> Column:
    """Every folder that holds a path, the nearest first; the root is the empty text."""
    parts = F.split(path, "/")
    depth = F.size(parts) - 1
    return F.transform(F.sequence(depth, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan(files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, str] | None = None,
         at_least: float = 0.6) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``found_in`` of every file.

    ``found_in`` is the file itself for a notice of its own, else the folder that
    the licence comes from. Files without either have NULL in all three.
    """
    templates = templates or TEMPLATES
    rows = files.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("_row", F.xxhash64("path", "text"))
    own = notices(rows, templates, at_least)
    marked = rows.select("_row", "path").join(own, "_row", "left")
    name, folder = F.element_at(F.split("path", "/"), -1), F.array_join(F.slice(F.split("path", "/"), F.lit(1), F.size(F.split("path", "/")) - 1), "/")
    grants = (marked.where(F.col("license").isNotNull() & name.rlike(LICENSE_FILE))
              .groupBy(folder.alias("folder"))
              .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("grant")))
    # Folders are few beside files: each is looked up once, however many files it holds.
    here = marked.where("path is not null").select(folder.alias("home")).distinct()
    above = here.select("home", F.posexplode(folders_above(F.concat("home", F.lit("/")))).alias("up", "folder"))
    nearest = (above.join(grants, "folder").groupBy("home")
               .agg(F.min(F.struct("up", "folder", "grant")).alias("from")))
    joined = marked.withColumn("home", folder).join(nearest, "home", "left")
    inherits = F.col("license").isNull()
    return joined.select(
        "path",
        F.coalesce("license", "from.grant.license").alias("license"),
        F.coalesce("similarity", -F.col("from.grant.order")).alias("similarity"),
        F.when(~inherits, F.col("path")).otherwise(F.col("from.folder")).alias("found_in"))
