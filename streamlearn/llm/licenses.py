"""Find license notices in documents with MinHash bands over text windows, in DataFrame functions only.

A document is a sequence of hashed shingles of five words, and windows of eight shingles slide over it.
The lowest hash of a window is its band. A text that keeps 80% of a notice's shingles keeps eight in a
row, so one of its windows has its band in common with a window of the notice for certain. What the
bands retrieve from the table of notices is then compared exactly with the shingles around that place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 5
CONTAINED = 0.8
#: Shingles in a window. Notices of fewer than LONG shingles needn't keep that many in a row.
WINDOW = 8
LONG = 10

#: Standard headers and permissions. What stands in brackets has to be there as it is, as it tells a
#: license from its other versions and relatives.
HEADERS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "BSD-3-Clause": [
        "may be used to endorse or promote products derived from this software without specific prior written permission"],
    "Apache-2.0": [
        "Licensed under the Apache License, [Version 2.0] (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at"],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License [Version 1.1] (the \"License\"); you may not use this "
        "file except in compliance with the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, [v. 2.0]"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License [2.0]"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: The header of the GNU licenses, with the name and the versions of each.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the [{name}] Public License as published by "
    "the Free Software Foundation, either [version {version}] of the License, or (at your option) any later version")
GNU = {"GPL": ("GNU General", ("2", "3")), "LGPL": ("GNU Lesser General", ("2.1", "3")), "AGPL": ("GNU Affero General", ("3",))}

#: The Creative Commons licenses by their short names, and their versions.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

#: Names that short notices use, as in "released under the MIT License".
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "Apache-2.0": ["Apache License, [Version 2.0]", "Apache License [2.0]", "Apache [2.0] License"],
    "MPL-2.0": ["Mozilla Public License, [version 2.0]", "Mozilla Public License [2.0]"],
    "EPL-2.0": ["Eclipse Public License, [version 2.0]", "Eclipse Public License [2.0]"],
}
VERBS = ("licensed", "released", "distributed", "available")


def common_notices() -> dict[str, list[str]]:
    """Usual notices of common licenses, by SPDX name: standard headers, and short forms made from names."""
    notices = {name: list(texts) for name, texts in HEADERS.items()}
    names = {name: [f"the {x}" for x in own] for name, own in NAMES.items()}
    for short, (name, versions) in GNU.items():
        for version in versions:
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            notices[license] = [GNU_HEADER.format(name=name, version=version)]
            names[license] = [f"the {name} Public License, [version {version}]", f"the {name} Public License [v{version}]",
                              f"the GNU {short} [version {version}]", f"the GNU {short} [v{version}]"]
    for short, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            names[f"CC-{short}-{version}"] = [f"CC {short} [{version}]", f"a Creative Commons {name} [{version}]",
                                              f"the Creative Commons {name} [{version}]"]
    for license, own in names.items():
        notices.setdefault(license, []).extend(f"{verb} under {name}" for name in own for verb in VERBS)
    return notices


def _words(text: Column) -> Column:
    """Words of a text: runs of letters and digits in lower case; version numbers keep their points."""
    return F.array_remove(F.split(F.lower(text), r"(?:[^0-9a-z.\x80-\uFFFF]|\.(?![0-9])|(?<![0-9])\.)+"), "")


def _both(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _lower(left: Column, right: Column) -> Column:
    return F.least(left, right)


def _computed(frame: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """The columns of ``keep`` and new ones, each computed once per row however often it is used later.

    Spark copies a projected expression into what uses it, even into functions run per array element,
    but not across a generator.
    """
    made = F.explode(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))).alias("made")
    return frame.select(*keep, made).select(*keep, *[F.col(f"made.{name}").alias(name) for name in columns])


def _joined(frame: DataFrame, keep: list[str], name: str, distance: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace array ``name`` by each element joined with the one ``distance`` later; the last ones have less to join."""
    return _computed(frame, keep, **{name: F.zip_with(name, F.slice(name, distance + 1, F.size(name)), join)})


def shingle_bands(frame: DataFrame, keep: list[str]) -> DataFrame:
    """Replace ``words`` by ``shingles``, the hashes of all runs of five words, and ``bands``, the lowest hash of every window."""
    hashed = _computed(frame, keep, hashes=F.transform("words", lambda word: F.xxhash64(word)))
    pairs = _computed(hashed, [*keep, "hashes"], shingles=F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), _both))
    fours = _joined(pairs, [*keep, "hashes"], "shingles", 2, _both)
    fives = _computed(fours, keep, shingles=F.zip_with("shingles", F.slice("hashes", WIDTH, F.size("hashes")), _both))
    whole = F.slice("shingles", 1, F.greatest(F.size("shingles") - WIDTH + 1, F.lit(0)))
    bands = _computed(fives, keep, shingles=whole).withColumn("bands", F.col("shingles"))
    for distance in (1, 2, 4):
        bands = _joined(bands, [*keep, "shingles"], "bands", distance, _lower)
    return bands


def notice_bands(spark: SparkSession, notices: Mapping[str, Iterable[str]]) -> DataFrame:
    """Table of all bands of the notices: ``band``, ``long``, ``place`` in the notice, and the ``notice`` itself.

    Windows of short notices are single shingles.
    """
    listed = [(license, text) for license, texts in notices.items() for text in texts]
    texts = spark.createDataFrame(listed, "license string, text string")
    marks = F.transform(F.regexp_extract_all("text", F.lit(r"\[(.*?)\]"), F.lit(1)), lambda mark: F.array_join(_words(mark), " "))
    made = shingle_bands(_computed(texts, ["license"], words=_words(F.col("text")), marks=marks).withColumn("own", F.col("words")),
                         ["license", "marks", "own"])
    made = made.where(F.size("shingles") > 0)

    def with_mark(mark: Column) -> Column:
        phrase = lambda i: F.concat(F.lit(" "), F.array_join(F.slice("own", i + 1, WIDTH), " "), F.lit(" "))
        return F.filter("shingles", lambda _, i: F.contains(phrase(i), F.concat(F.lit(" "), mark, F.lit(" "))))

    made = _computed(made, ["license", "shingles", "bands"], known=F.array_distinct("shingles"), size=F.size("shingles"), marks=F.transform("marks", with_mark))
    notice = F.struct("license", F.col("known"), F.col("size"), F.col("marks"))
    is_long = F.size("shingles") >= LONG
    own = F.when(is_long, F.slice("bands", 1, F.greatest(F.size("shingles") - WINDOW + 1, F.lit(1)))).otherwise(F.col("shingles"))
    return (made.select("shingles", is_long.alias("long"), notice.alias("notice"), F.explode(F.array_distinct(own)).alias("band"))
            .select("band", "long", (F.array_position("shingles", F.col("band")) - 1).cast("int").alias("place"), "notice"))


def scan_licenses(documents: DataFrame, notices: Mapping[str, Iterable[str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Documents that contain at least 80% of a notice's shingles in one place, and its bracketed phrases.

    ``notices`` gives the texts of each license, the common ones by default. Returns one row per document
    row and license: the id, ``license``, ``contained`` (share of the notice's shingles, at the best place),
    and ``first_word`` and ``last_word`` of that place, counted from 0. A place is at most half longer than
    the notice, and 31 shingles. NULL texts and texts of fewer than five words have none, and notices of
    fewer are not looked for.
    """
    # given by the caller as text, so small enough for every task
    known = F.broadcast(notice_bands(documents.sparkSession, common_notices() if notices is None else notices))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("id"),
                            F.col(f"`{text_column}`").cast("string").alias("text")).where("text IS NOT NULL")
    rows = shingle_bands(_computed(rows, ["row", "id"], words=_words(F.col("text"))), ["row", "id"])
    rows = _computed(rows, ["row", "id", "shingles"], both=F.concat("shingles", "bands"))

    # neighbouring windows often share their band, which is then looked up once in eight windows
    size, at = F.size("shingles"), F.col("at")
    fresh = (at <= size) | (at % WINDOW == 0) | (F.col("found") != F.get("both", at - 1))
    windows = rows.select("row", "id", "shingles", "both", F.posexplode("both").alias("at", "found")).where(fresh)
    met = windows.join(known, (F.col("found") == F.col("band")) & ((at >= size) == F.col("long")))
    slack = F.floor(F.col("notice.size") / 4).cast("int")
    start = F.greatest(at - F.when(F.col("long"), size).otherwise(0) - F.col("place") - slack, F.lit(0))
    places = _computed(met, ["row", "id", "notice"], start=start,
                       text=F.slice("shingles", start + 1, F.col("notice.size") + 2 * slack + F.when(F.col("long"), 2 * WINDOW).otherwise(0)))
    contained = F.size(F.array_intersect("text", "notice.known")) / F.size("notice.known")
    marked = F.forall("notice.marks", lambda mark: F.arrays_overlap("text", mark))
    same = F.filter(F.transform("text", lambda x, i: F.when(F.array_contains("notice.known", x), i)), lambda i: i.isNotNull())
    matches = (places.withColumn("contained", contained).where((F.col("contained") >= CONTAINED) & marked)
               .select("row", "id", "notice.license", "contained", (F.col("start") + F.array_min(same)).alias("first_word"),
                       (F.col("start") + F.array_max(same) + WIDTH - 1).alias("last_word")))
    best = F.max(F.struct("contained", (-F.col("first_word")).alias("early"), "last_word")).alias("best")
    return matches.groupBy("row", "id", "license").agg(best).select(
        F.col("id").alias(id_column), "license", "best.contained", (-F.col("best.early")).alias("first_word"), "best.last_word")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
