"""Licence recognition by known sentences.

A text is normalised and searched for the sentences that licences consist of,
and the identifiers found are matched, in their order, against licence rules.  Everything is DataFrame expressions on
one row at a time: no shuffle, no Python.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of licence texts and notices, by identifier; "…" stands for any name.
SENTENCES = {
    "mit-release": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software.",
    "apache-2": "Licensed under the Apache License, Version 2.0.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may "
                       "not use this file except in compliance with the License.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of … nor the names of its contributors may "
                   "be used to endorse or promote products derived from this software without "
                   "specific prior written permission.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License.",
}

# Licence and the sentences, in order, that state it; a longer rule comes before its own parts.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
]

_FSF = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
# Licence family, version, its name and the date in the heading of its text.
_GNU = [
    ("GPL", "2.0", "GNU General Public License", "June 1991"),
    ("GPL", "3.0", "GNU General Public License", "29 June 2007"),
    ("LGPL", "2.0", "GNU Library General Public License", "June 1991"),
    ("LGPL", "2.1", "GNU Lesser General Public License", "February 1999"),
    ("LGPL", "3.0", "GNU Lesser General Public License", "29 June 2007"),
    ("AGPL", "3.0", "GNU Affero General Public License", "19 November 2007"),
]
for _family, _version, _name, _date in _GNU:
    _id, _number = f"{_family}-{_version}", _version.removesuffix(".0")
    _key = _id.lower()
    SENTENCES |= {
        f"{_key}-later": _FSF.format(_name) + f"either version {_number} of the License, or (at your option) "
                                              "any later version.",
        f"{_key}-only": _FSF.format(_name) + f"version {_number} of the License.",
        f"{_key}-version": _FSF.format(_name) + f"version {_number}.",
        f"{_key}-text": f"{_name} Version {_number}, {_date}",
        f"{_key}-licensed": f"Licensed under the {_name}, version {_number}.",
    }
    if _id != "GPL-3.0":
        SENTENCES[f"{_key}-work"] = f"This work is licensed under the {_name}, version {_number}."
    # The text of a licence ends with a model notice, which is not a second licence.
    RULES += [(f"{_id}-only", [f"{_key}-text", f"{_key}-later"]), (f"{_id}-or-later", [f"{_key}-later"])]
    RULES += [(f"{_id}-only", [f"{_key}-{part}"]) for part in ("only", "version", "text", "licensed", "work")
              if f"{_key}-{part}" in SENTENCES]

_ISC = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"
_KEPT = ", provided that the above copyright notice and this permission notice appear in all copies."
# Further licences, each stated by any one of its sentences.
_SINGLE = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                "you may not use this file except in compliance with the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0", "Licensed under the Mozilla Public License, version 2.0."],
    "ISC": [_ISC.format("and/or") + _KEPT, _ISC.format("and") + _KEPT, "Licensed under the ISC License."],
    "0BSD": [_ISC.format("and/or") + "."],
    "CC0-1.0": ["CC0 1.0 Universal", "Licensed under CC0 1.0.",
                "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                "neighboring rights to this software to the public domain worldwide."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.",
                "Boost Software License - Version 1.0 - August 17th, 2003"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
}
# Names that notices such as "released under the MIT License" give to licences.
_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "ISC": ["ISC License"],
}
for _id, _titles in _NAMES.items():
    _SINGLE[_id] = [*_SINGLE.get(_id, []), *(f"{_verb} under the {_terms}{_title}." for _title in _titles
                                             for _verb in ("Licensed", "Released", "Distributed", "Available")
                                             for _terms in ("", "terms of the "))]
# Identifiers of older SPDX lists beside today's.
_OLDER = {f"{_family}-{_version}-only": f"{_family}-{_version}" for _family, _version, _, _ in _GNU}

for _id in dict.fromkeys([licence for licence, _ in RULES] + list(_SINGLE)):
    if _id in _OLDER:
        _SINGLE[_id] = [*_SINGLE.get(_id, []), f"SPDX-License-Identifier: {_OLDER[_id]}"]
    for _n, _sentence in enumerate([f"SPDX-License-Identifier: {_id}", *_SINGLE.get(_id, [])]):
        SENTENCES[f"{_id.lower()}-{_n or 'spdx'}"] = _sentence
        RULES.append((_id, [f"{_id.lower()}-{_n or 'spdx'}"]))

_BLANK = r"\n[\s#/*;%<!>=-]*(?=\n)"  # a line without text, whatever marks it as a comment
_STOP = r"(?<!\bv)[.!?]+(?=\s|$)"
_BREAK, _PAUSE = "␞", "␤"  # no sentence runs over a break; at a pause one may start, end or go on
_GAP = f"[ {_PAUSE}]+"
_NAME = f"(?:[a-z0-9]+{_GAP}){{1,20}}?"
_SUBJECT = f"(?:[a-z0-9]+{_GAP}){{1,6}}?(?:is|are){_GAP}"  # as in "this project is", before a notice

_SPDX = "spdx-license-identifier:"
# In an expression every licence gets its own line, and exceptions go.
_OPERATOR = rf"(?:[ \t)]+(?:or|and)[ \t(]+|/)(?<={_SPDX}[^\n]{{1,400}})"
_EXCEPTION = r"[ \t]+with[ \t]+[a-z0-9.-]+-exception[a-z0-9.-]*"


def _plain(sentence: str) -> str:
    return re.sub(r"[^a-z0-9…]+", " ", sentence.lower()).strip()


def _pattern(sentence: str) -> str:
    """Regular expression of a plain sentence in a normalised text."""
    return sentence.replace(" … ", f" {_NAME}").replace(" ", _GAP)


def _normalised(text: Column) -> Column:
    """``text`` in lower case with only its words, breaks and pauses."""
    low = F.lower(text)
    terms = F.regexp_replace(F.regexp_replace(low, r"(gpl-[0-9.]+)\+", "$1-or-later"), _EXCEPTION, "")
    low = F.when(low.contains(_SPDX), F.regexp_replace(terms, _OPERATOR, f"\n{_SPDX} ")).otherwise(low)
    marked = F.regexp_replace(F.regexp_replace(low, _BLANK, _BREAK), _STOP, _BREAK)
    return F.regexp_replace(F.regexp_replace(marked, r"[\n;:,]|\s[–—-]+\s", _PAUSE), f"[^a-z0-9{_BREAK}{_PAUSE}]+", " ")


def recognised(text: Column, sentences: dict[str, str] = SENTENCES,
               rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """A struct of ``sentences`` (identifiers in text order) and ``licences``.

    A sentence starts after another one, at the start of a line or after a colon,
    semicolon, comma or dash, and may run over several lines, but not over a blank one.
    A list number or a subject ("this project is") may come before it.
    ``licences`` lists
    each licence once, by rule order.  Sentences that a rule has used do not
    count for later rules; unknown sentences between them are passed over.
    Null and empty texts give empty lists.
    """
    names = {_plain(s): name for name, s in reversed(sentences.items())}  # of equal sentences the first counts
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])

    # Longer sentences first: some begin with a shorter one.
    wanted = "|".join(map(_pattern, sorted(names, key=len, reverse=True)))
    edge = f"[{_BREAK}{_PAUSE}]"
    start = f"(?:^|{edge}) *(?:[0-9a-z] )??(?:{_SUBJECT})??"
    found = F.regexp_extract_all(_normalised(text), F.lit(f"{start}({wanted})(?= *(?:{edge}|$))"), 1)

    def identifier(sentence: Column) -> Column:
        sentence = F.regexp_replace(sentence, _GAP, " ")
        for open_one in (s for s in names if "…" in s):
            sentence = F.regexp_replace(sentence, f"^{open_one.replace('…', '.+')}$", open_one)
        return F.try_element_at(known, sentence)

    found = F.transform(found, identifier)

    # A known sentence holds one of its own longest words: without any, nothing can match.
    anchors = sorted({max(_plain(s).split(), key=len) for s in sentences.values()})
    names = F.when(F.lower(text).rlike("|".join(anchors)), found)
    names = F.coalesce(names, F.array().cast("array<string>"))
    steps = F.array(*[F.struct(F.lit(licence).alias("licence"),
                               F.lit(" " + "  ".join(map(re.escape, parts)) + " ").alias("parts"))
                      for licence, parts in rules])
    start = F.struct(F.concat(F.lit(" "), F.array_join(names, "  "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("licences"))

    def step(state: Column, rule: Column) -> Column:
        hit = F.rlike(state["left"], rule["parts"])
        return F.struct(
            F.regexp_replace(state["left"], rule["parts"], F.lit(" ")).alias("left"),
            F.when(hit, F.array_union(state["licences"], F.array(rule["licence"])))
            .otherwise(state["licences"]).alias("licences"))

    licences = F.when(F.size(names) > 0,
                      F.aggregate(steps, start, step, lambda state: state["licences"]))
    return F.struct(names.alias("sentences"),
                    F.coalesce(licences, F.array().cast("array<string>")).alias("licences"))


def scan_licences(documents: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``sentences`` and ``licences`` of every row; other columns are ignored."""
    return (documents.select("doc_id", recognised(F.col("text"), **options).alias("_found"))
            .select("doc_id", "_found.sentences", "_found.licences"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences stated in every document of ``documents``."""
    return scan_licences(spark.read.parquet(os.path.join(tables, "documents.parquet")))
