"""Licence notices in documents, retrieved by MinHash bands of text windows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapyard.llm.storage import stored

#: Share of a notice's word pairs that must be there.
CONTAINED = 0.8
#: How much longer than its notice a changed copy may be.
STRETCH = 1.25
#: Chance, at most, that no band of a window leads to a notice in it.
MISSED = 1e-5

#: Licence and the text that grants it.  What stands in braces tells it from
#: other licences and must be there word for word.
NOTICES = [
    ("Apache-2.0", "{Licensed under} the {Apache License, Version 2.0}"),
    ("MIT", "{Released under the MIT License}"),
    ("MIT", "{Licensed under the MIT License}"),
    ("MIT", "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    (
        "MIT",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software.",
    ),
    ("BSD", "{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided {with the distribution. THIS SOFTWARE} IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ),
    (
        "BSD-3-Clause",
        "{Neither the name} of the copyright holder {nor the names of} its contributors may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
    ),
    (
        "ISC",
        "{Permission to use}, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice {appear in all copies}",
    ),
    ("GPL-3.0", "{licensed under} the {GNU General Public License}, {version 3}"),
    ("GPL-2.0", "{licensed under} the {GNU General Public License}, {version 2}"),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    (
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation; either {version 2} of the License",
    ),
    (
        "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    (
        "LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License} as published by the Free Software Foundation; either {version 2.1} of the License",
    ),
    (
        "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    ("MPL-2.0", "This Source Code Form is {subject to the terms of} the {Mozilla Public License, v. 2.0}"),
    ("CC0-1.0", "To the extent possible under law, the author {has waived all copyright} and related or neighboring rights to this work"),
    ("Unlicense", "This is free and {unencumbered software released into the public domain}"),
    ("CC-BY-4.0", "{Licensed under CC BY 4.0}"),
    ("CC-BY-SA-4.0", "{Licensed under CC BY-SA 4.0}"),
    ("CC-BY-NC-4.0", "{Licensed under CC BY-NC 4.0}"),
    ("CC-BY-4.0", "{licensed under} a {Creative Commons Attribution 4.0} International License"),
    ("CC-BY-SA-4.0", "{licensed under} a {Creative Commons Attribution-ShareAlike 4.0} International License"),
    ("CC-BY-NC-4.0", "{licensed under} a {Creative Commons Attribution-NonCommercial 4.0} International License"),
]


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, text string")


def words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def pairs(text: Column) -> Column:
    """All pairs of neighbouring words of a short text."""
    own = F.filter(words(text), lambda w: w != "")
    both = F.zip_with(own, F.slice(own, 2, F.greatest(F.size(own), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.array_compact(both))


def templates(given: DataFrame) -> DataFrame:
    """``license`` and ``notice`` with the notice's word ``pairs``, those that
    are ``needed``, and ``span``, the words in the windows that it is sought
    in: a power of two, so that notices of about one length share windows."""
    marked = F.regexp_extract_all("text", F.lit(r"\{([^}]*)\}"), F.lit(1))
    long = STRETCH * F.size(F.filter(words(F.col("text")), lambda w: w != ""))
    made = given.select(
        "license", F.col("text").alias("notice"), pairs(F.col("text")).alias("pairs"), F.flatten(F.transform(marked, pairs)).alias("needed"),
        F.pow(F.lit(2.0), F.ceil(F.log2(long))).cast("int").alias("span"),
    )
    return made.where(F.size("pairs") > 0).distinct()


def band_count(known: DataFrame) -> int:
    """Bands that lead from a window to any notice in it but for a chance of
    ``MISSED``.

    A window holds at least ``CONTAINED`` of the notice's pairs and, at the
    worst, another pair at each of its other words.  A band is one MinHash,
    which agrees as often as the two sets are alike.
    """
    own = F.size("pairs")
    alike = known.agg(F.min(CONTAINED * own / ((1 - CONTAINED) * own + F.col("span") + 1))).first()[0]
    return math.ceil(math.log(MISSED) / math.log(1 - alike)) if alike else 1


def bands(found: Column, count: int) -> Column:
    """The MinHash of a set of pairs in each band."""
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda band: F.array_min(F.transform(found, lambda pair: F.xxhash64(band, pair))))


def windows(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Overlapping windows of texts: ``doc_id``, ``first_word``, ``span`` and
    ``found``, the pairs in it that notices of this span have.

    A window begins at every such pair, so one begins with each notice.
    Other words cannot change what a window contains of a notice and are
    dropped before anything is shuffled, as are windows with too few pairs
    for any notice.
    """
    fewest = known.groupBy("span").agg(F.min(F.ceil(CONTAINED * F.size("pairs"))).alias("fewest"))
    sought = known.select("span", F.explode("pairs").alias("pair")).distinct().join(fewest, "span")
    # Written first, so that its real size decides whether it is broadcast.
    sought = stored(sought.select("*", F.substring_index("pair", " ", 1).alias("a"), F.substring_index("pair", " ", -1).alias("b")), "notice-pairs")
    own = docs.withColumn("words", words(F.col("text"))).select("doc_id", F.xxhash64("text").alias("text_hash"), "words", (F.get("words", F.lit(0)) == "").cast("int").alias("blank"))
    both = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))
    placed = own.select("doc_id", "text_hash", "blank", F.posexplode(both).alias("place", "both"))
    placed = placed.select("doc_id", "text_hash", (F.col("place") - F.col("blank")).alias("first_word"), F.col("both.a").alias("a"), F.col("both.b").alias("b"))
    hits = placed.join(sought, ["a", "b"]).drop("a", "b")
    ahead = Window.partitionBy("doc_id", "text_hash", "span").orderBy(F.col("first_word") / F.col("span")).rangeBetween(0, 1)
    return hits.withColumn("found", F.collect_set("pair").over(ahead)).where(F.size("found") >= F.col("fewest")).select("doc_id", "first_word", "span", "found")


def licenses(docs: DataFrame, given: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices found in documents: ``doc_id``, ``license``, ``notice``,
    ``containment`` (share of the notice's word pairs found) and
    ``first_word``, the place of the copy that has most of them, of several
    the last.

    MinHash bands of overlapping windows, a little longer than a notice,
    retrieve the notices that may stand in them.  Then the word pairs
    themselves are compared: ``CONTAINED`` of them must be in one window, and
    all in the phrases that a notice marks with braces.  ``given`` has
    ``license`` and ``text``; without it ``NOTICES`` are sought.

    Null, empty and very short texts hold no notice; repeated documents and
    repeated notices are one result; a notice of fewer than two words is
    never found; no notices give no rows.
    """
    known = stored(templates(notices(docs.sparkSession) if given is None else given), "notices")
    count = band_count(known)
    index = stored(known.select("*", F.posexplode(bands(F.col("pairs"), count)).alias("band", "hash")), "notice-bands")
    own = windows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), known)
    retrieved = own.select("*", F.posexplode(bands(F.col("found"), count)).alias("band", "hash")).join(index, ["span", "band", "hash"])
    contained = F.size(F.array_intersect("pairs", "found")) / F.size("pairs")
    verified = retrieved.where((contained >= CONTAINED) & (F.size(F.array_except("needed", "found")) == 0))
    best = verified.groupBy("doc_id", "license", "notice").agg(F.max(F.struct(contained.alias("containment"), "first_word")).alias("best"))
    return best.select("doc_id", "license", "notice", "best.first_word", "best.containment")
