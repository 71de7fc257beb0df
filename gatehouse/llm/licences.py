"""Recognise licences in texts by their sentences.

Each sentence is normalised and looked up among known licence sentences, which gives it
an identifier. A document's identifiers in order are then matched against the licences' rules:
a rule names the identifiers that follow one another, longer rules first. Lines such as "SPDX-License-Identifier: MIT" name
their licences themselves, and a statement like "released under a BSD-style license" counts by the name in it. What no rule covers is
reported as an unknown licence statement, so that it can be looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import table

GNU = (("gpl", "general"), ("lgpl", "lesser general"), ("agpl", "affero general"))
CREATIVE_COMMONS = (
    ("cc-by", "attribution"), ("cc-by-sa", "attribution sharealike"), ("cc-by-nc", "attribution noncommercial"),
    ("cc-by-nd", "attribution noderivatives"), ("cc-by-nc-sa", "attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives"),
)
GNU_GRANT = "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation"
OR_LATER = "either version # of the license or at your option any later version"
# Identifier and wording, normalised: lower case, one blank between words, no marks. "#" stands for any version number.
# A colon or semicolon ends a sentence too, so a notice with one inside is listed in its parts.
SENTENCES = (
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("as-is", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-names", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("apache-name", "licensed under the apache license version #"),
    ("apache-name", "licensed under the apache license version # the license"),
    ("apache-terms", "you may not use this file except in compliance with the license"),
    ("apache-warranty", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit-name", "released under the mit license"),
    ("mit-name", "licensed under the mit license"),
    ("bsd-name", "released under the bsd license"),
    ("bsd-name", "licensed under the bsd license"),
    ("gpl-name", "this work is licensed under the gnu general public license version #"),
    ("gpl-name", "licensed under the gnu general public license version #"),
    *((f"{name}-grant", f"{GNU_GRANT.format(kind)} {OR_LATER}") for name, kind in GNU),
    *((f"{name}-terms", GNU_GRANT.format(kind)) for name, kind in GNU),
    *((f"{name}-name", f"{GNU_GRANT.format(kind)} version #{end}") for name, kind in GNU for end in ("", " of the license")),
    ("or-later", OR_LATER),
    ("this-version", "version # of the license"),
    *(("gnu-warranty", f"this {work} is distributed in the hope that it will be useful but without any warranty") for work in ("program", "library")),
    ("gnu-fitness", "without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("lgpl-name", "licensed under the gnu lesser general public license version #"),
    ("agpl-name", "licensed under the gnu affero general public license version #"),
    ("mpl-name", "this source code form is subject to the terms of the mozilla public license v #"),
    *((name, f"{start}licensed under {name.replace('-', ' ')} #") for name, _ in CREATIVE_COMMONS for start in ("", "this work is ")),
    *((name, f"this work is licensed under {article} creative commons {kind} # international license")
      for name, kind in CREATIVE_COMMONS for article in ("a", "the")),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
    ("cc0", "to the extent possible under law the person has waived all copyright and related or neighboring rights to the work"),
    ("zlib-warranty", "this software is provided as is without any express or implied warranty"),
    ("zlib-grant", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("boost-grant", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following"),
)
# Where holders put their own names: what is searched for, and the known wording.
HOLDERS = (
    (re.compile("neither the name of .{1,200}? nor the names of"), "neither the name of the copyright holder nor the names of"),
    (re.compile("under law .{1,200}? waived all copyright and related or neighbou?ring rights to .*"),
     "under law the person has waived all copyright and related or neighboring rights to the work"),
)
# Names that a statement may give a licence, and the sentence identifier for which such a statement stands.
NAMES = dict((
    ("mit", "mit-name"), ("apache", "apache-name"), ("bsd", "bsd-name"), ("isc", "isc-name"), ("zlib", "zlib-name"),
    ("boost software", "boost-name"), ("eclipse public", "epl-name"), ("mozilla public", "mpl-name"), ("mpl", "mpl-name"),
    *((f"gnu {kind} public", f"{name}-name") for name, kind in GNU),
    *((f"{start}{name}", f"{name}-name") for name, _ in GNU for start in ("", "gnu ")),
))
# Licence and the sentences that make it, in order of preference. A version follows the name with a hyphen.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    *((f"{name.upper()}{later}", (*start, *rest)) for rest in (("gnu-warranty", "gnu-fitness"), ()) for name, _ in GNU
      for later, start in (("-or-later", (f"{name}-grant",)), ("-or-later", (f"{name}-terms", "or-later")),
                           ("", (f"{name}-terms", "this-version")), ("", (f"{name}-name",)))),
    ("Apache", ("apache-name", "apache-terms", "apache-warranty")),
    ("Apache", ("apache-name", "apache-terms")),
    ("Apache", ("apache-name",)),
    ("MIT", ("mit-name",)),
    ("BSD", ("bsd-name",)),
    ("MPL", ("mpl-name",)),
    ("ISC", ("isc-name",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("Zlib", ("zlib-grant",)),
    ("Zlib", ("zlib-name",)),
    ("BSL", ("boost-grant",)),
    ("BSL", ("boost-name",)),
    ("EPL", ("epl-name",)),
    ("CC0", ("cc0",)),
    ("CC-BY", ("cc-by",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("Unlicense", ("public-domain",)),
)
UNKNOWN = "unknown"
KNOWN = {wording: name for name, wording in SENTENCES}
# Every known sentence has one of these; so has a statement worth reporting.
TELLING = re.compile(r"licen[cs]e|permi(?:ssion|tted)|redistribut|neither the name|copyright notice|warranty|public domain|under cc|waived all copyright", re.I)
STATED = re.compile(rf"\b(?:licensed|released|distributed|available) under (?:(?:the|a|an) )?(?:terms of the )?({'|'.join(NAMES)})(?:v\d+)?\b")
# A line that names its licences, and one name in it: licence, version, and whether later versions will do.
IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.I)
LISTED = re.compile(r"(?<![\w.+-])(?!(?:OR|AND)\b)(?P<with>WITH\s+)?(?P<name>[A-Za-z0-9][\w.-]*?)(?:-(?P<version>\d+(?:\.\d+)+)(?:-only|(?P<later>-or-later|\+))?)?(?![\w.+-])")
UNDER = re.compile("under", re.I)
NAMED = "named "  # before the licence that such a line names
STATEMENT = re.compile(r"\b(?:licensed|released|distributed|available) under\b.*\blicense\b")
END = re.compile(r"(?<!\sv)(?<!license-identifier)[.:;!?]+(?=\s|$)(?!\s+nor\b)|\n[^\w\n]*(?:(?:dnl|rem)[^\w\n]*)?\n", re.I)  # "v. 2.0" and "Some Company Inc. nor" go on
COMMENT = re.compile(r"^[^\w\n]*#[^\w\n]*(?=\w)|[ \t]{2,}#+[ \t]*$|^\s*(?:dnl|rem)\s", re.M | re.I)
NUMBER = re.compile(r"\b\d+(?:\.\d+)*\b")
VERSION = re.compile(r"(?:\b|(?<=v))\d+(?:\.\d+)*\b", re.I)


def normalise(sentence: str) -> str:
    """The wording in lower case, without marks (those of comments too), with "#" for numbers and without holders' names."""
    wording = COMMENT.sub(" ", sentence).lower().replace("licence", "license")
    wording = " ".join(re.findall(r"[^\W_]+|#", NUMBER.sub("#", wording)))
    for holder, known in HOLDERS:
        wording = holder.sub(known, wording)
    return wording


def telling_sentences(text: str) -> Iterator[tuple[int, int]]:
    """Where sentences stand that may concern licences; one ends at a mark before a blank, or at a line without words."""
    start = 0
    for end in (*(m.end() for m in END.finditer(text)), len(text)):
        if TELLING.search(text, start, end):
            yield start, end
        start = end


def listed(line: str) -> Iterator[tuple[str, str]]:
    """(licence, version) of each name in an identifier line's expression; exceptions after "WITH" are no licences."""
    for found in LISTED.finditer(line):
        if not found["with"]:
            yield found["name"] + ("-or-later" if found["later"] else ""), found["version"] or ""


def identify(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(identifier, version, start, end) of the licence sentences of a text, in order."""
    for start, end in telling_sentences(text):
        spans, whole = [(start, end)], normalise(text[start:end])
        if whole not in KNOWN:  # perhaps a line of its own beside other text
            lines = [m.span() for m in re.compile(r"[^\n]+").finditer(text, start, end)]
            if not STATED.search(whole) or any(IDENTIFIER.search(text, *at) or normalise(text[slice(*at)]) in KNOWN for at in lines):
                spans = lines
        for at, to in spans:
            first = at + len(text[at:to]) - len(text[at:to].lstrip())
            if line := IDENTIFIER.search(text, at, to):
                yield from ((NAMED + licence, version, first, to) for licence, version in listed(line[1]))
                continue
            wording = normalise(text[at:to])
            if name := KNOWN.get(wording):
                version = NUMBER.search(text, at, to)
            elif stated := STATED.search(wording):
                name, version = NAMES[stated[1]], VERSION.search(text, UNDER.search(text, at).end(), to)
            elif STATEMENT.search(wording):
                name, version = UNKNOWN, NUMBER.search(text, at, to)
            else:
                continue
            yield name, version[0] if version else "", first, to


def recognise(text: str) -> Iterator[tuple[str, str, int, int, list[str]]]:
    """(licence, version, start, end, identifiers) of every licence that a text states."""
    found = list(identify(text)) if TELLING.search(text) else []
    names = [name for name, *_ in found]
    at = 0
    while at < len(found):
        alone = names[at].removeprefix(NAMED) if names[at].startswith(NAMED) else UNKNOWN
        licence, many = next(((licence, len(rule)) for licence, rule in RULES if tuple(names[at:at + len(rule)]) == rule), (alone, 1))
        version = next((v for _, v, *_ in found[at:at + many] if v), "")
        yield licence, version, found[at][2], found[at + many - 1][3], names[at:at + many]
        at += many


def scan_licences(documents: DataFrame) -> DataFrame:
    """One row for each licence that a document states.

    Reads doc_id and text. Returns doc_id, licence, version (empty if none is given), start and end (characters), and
    sentences (identifiers). Statements that fit no rule have the licence "unknown". Null texts and texts
    without licences give no rows; repeated rows give theirs each.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "licence", "version", "start", "end", "sentences"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = [(d, *found) for d, text in zip(ids, batch["text"]) for found in recognise(text.as_py() or "")]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, licence string, version string, start long, end long, sentences array<string>")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licences(table(spark, tables_dir, "documents", "doc_id", "text"))
