"""Recognising licence texts and notices by a digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, copyright lines
and spelling. All of that is normalised away, and what is left is hashed and
joined to the digests of known texts: short notices, and the complete licences
in the folder ``licenses``. A document is compared as a whole, and so is each of
its lines, where most notices stand.

Defined results: null and empty texts match nothing, and neither does a text
of nothing but copyright lines. Rows without an id of their own are judged by their
own text.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import by_own_ids, copied_if_small
from quayside.session import materialize
from quayside.sources.tables import read_table

# SPDX identifiers and the texts by which a work is put under the licence.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
]
# Spellings that mean the same; they are compared in lower case, between single spaces.
EQUIVALENT = [("licence", "license"), ("licenced", "licensed"), ("v2", "version 2"),
              ("v3", "version 3"), ("creative commons", "cc"), ("noncommercial", "nc"),
              ("non commercial", "nc"), ("sharealike", "sa"), ("share alike", "sa"),
              ("attribution", "by"), ("programme", "program"), ("https", "http")]
# Lines that differ between copies of a licence: its title, and who holds the copyright. A line
# of running text can start with "copyright" too, depending on where it was wrapped.
OMITTED_LINES = (
    r"^(copyright|c) .*\d{4}|^all rights reserved$"
    r"|^copyright (?!(notices?|holders?|owners?|laws?|line|disclaimer|permission|interest|license"
    r"|statement|ownership|doctrines|treaty|patent|and|on|resulting|those|like|if|are|also)( |$))"
    r"|^(the )?(mit|isc|((new|simplified|modified) )?bsd( [23] clause)?) licen[sc]e( mit| isc)?$")
# BSD licences name their holder in the text, and number their conditions or not.
BSD_CONDITIONS = "redistribution and use in source and binary forms"
BSD_HOLDERS = [(r" \d (?=redistributions |neither the names? )", " "),
               (r" neither the names? of .{1,300}? may be used to ", " neither name may be used to "),
               (r" is provided by .{1,300}? as is ", " is provided as is "),
               (r" in no event shall .{1,300}? be liable ", " in no event be liable ")]


def canonical_lines(text: str) -> Column:
    """The lines of a text in canonical form, without titles, copyright lines and empty ones."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.transform(F.split(plain, r"\s*\n\s*"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(OMITTED_LINES))


def canonical_digest(line: Column) -> Column:
    """Digest of a canonical line, or of canonical lines joined with spaces."""
    padded = F.concat(F.lit(" "), line, F.lit(" "))
    for spelling, usual in EQUIVALENT:
        padded = F.replace(padded, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    unnamed = padded
    for named, usual in BSD_HOLDERS:
        unnamed = F.regexp_replace(unnamed, named, usual)
    return F.sha2(F.when(padded.contains(BSD_CONDITIONS), unnamed).otherwise(padded).cast("binary"), 256)


def known_digests(texts: DataFrame) -> DataFrame:
    """Digests of known licence texts (license and text): digest and license."""
    return texts.select(canonical_digest(F.array_join(canonical_lines("text"), " ")).alias("digest"),
                        "license").distinct()


def full_texts() -> list[tuple[str, str]]:
    """Complete licences with their SPDX identifiers; a number after ``_`` tells editions of one apart."""
    return [(file.name.removesuffix(".txt").partition("_")[0], file.read_text("utf-8"))
            for file in files(__package__).joinpath("licenses").iterdir()]


def known_texts(spark: SparkSession) -> DataFrame:
    """``KNOWN_TEXTS`` and the complete licences as a table: license and text."""
    return spark.createDataFrame(KNOWN_TEXTS + full_texts(), "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of each document: doc_id, licenses (sorted) and is_license.

    ``known`` is a written table of digests. While it is small, it is copied to
    the tasks, so the lines of the documents are not shuffled.
    ``is_license`` tells that the document as a whole is a licence text.
    """
    return by_own_ids(docs.select("doc_id", "text"), lambda rows: _licenses(rows, known))


def _licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", canonical_lines("text").alias("lines"))
    whole = F.struct(F.array_join("lines", " ").alias("line"), F.lit(True).alias("whole"))
    single = F.transform("lines", lambda line: F.struct(line.alias("line"), F.lit(False).alias("whole")))
    found = (lines.filter("size(lines) > 0")
             .select("doc_id", F.explode(F.concat(F.array(whole), single)).alias("unit"))
             .select("doc_id", "unit.whole", canonical_digest(F.col("unit.line")).alias("digest"))
             .join(copied_if_small(known), "digest").groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("license")).alias("licenses"),
                  F.max("whole").alias("is_license")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("is_license", F.lit(False)).alias("is_license")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named by every document of a folder of tables."""
    known = materialize(known_digests(known_texts(spark)), "license-digests")
    return find_licenses(read_table(spark, folder, "documents"), known)
