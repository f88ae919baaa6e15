"""Operators that judge or rewrite one text at a time. All texts are made up for the tests."""

import collections
import random
import re
import time

import pytest
import sentencepiece

from recflow.llm.html_text import extract_text, page_text
from recflow.llm.licences import scan_licences
from recflow.llm.pieces import PieceEncoder, decode_tokens, encode_texts, load_model
from recflow.llm.quality import passing_documents, quality_rules
from recflow.llm.url_rules import RULES, judge_urls, rule_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, _id string, size int"


def documents(spark, texts):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, "x", 1) for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    parts = ["a", "ab", "the", "ing", " ", "  ", "▁", "\n", "é", "漢", "😀", "1", "aaaa", "\t", " " * 12]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    return [None, "", " ", *texts, *(" " * k + "a" * (k % 2) for k in range(60)), "a" * 5000, " " * 5000]


def test_encoding_equals_the_library(odd_texts):
    model = load_model()
    encoder = PieceEncoder(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, bounds = encoder.encode(odd_texts)
    for n, text in enumerate(odd_texts):
        assert ids[bounds[n]:bounds[n + 1]].tolist() == library.encode(text or ""), repr(text)


def test_decoding_gives_the_text_back(spark, odd_texts):
    model = load_model()
    back = decode_tokens(encode_texts(documents(spark, odd_texts), model), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r.doc_id: r.text for r in back} == {
        n: library.decode(library.encode(t or "")) if t else "" for n, t in enumerate(odd_texts)}


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark, odd_texts):
    texts = [*odd_texts, "one two three\none two three\n# é & x", "a b c " * 40]
    rows = quality_rules(documents(spark, texts), load_model()).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {n: _counts(t) for n, t in enumerate(texts)}
    assert not any(r.kept for r in rows if r.base_failed)


def test_quality_keeps_labelled_good_text(spark, data_root):
    tables = f"{data_root}/sf0.1"
    read = spark.read.parquet
    labels = read(f"{tables}/labels.parquet").where("doc_id % 2 = 1")
    verdicts = quality_rules(read(f"{tables}/documents.parquet"), load_model()).where("not base_failed")
    kept = verdicts.where("kept").join(labels, "doc_id").groupBy("quality").count().collect()
    total = verdicts.join(labels, "doc_id").groupBy("quality").count().collect()
    kept, total = ({r.quality: r["count"] for r in rows} for rows in (kept, total))
    assert kept[1] >= 0.995 * total[1]
    assert kept.get(0, 0) <= 0.1 * total[0]


def test_passing_documents_keep_their_columns(spark):
    rows = documents(spark, [None, "", "short"])
    assert passing_documents(rows, load_model()).columns == rows.columns
    assert passing_documents(rows.limit(0), load_model()).count() == 0


def test_licences(spark):
    texts = [None, "", "Nothing here.", "Intro without stop\nReleased under the MIT License.\nMore.",
             "Redistribution and use in source and binary forms, with or without\nmodification, are "
             "permitted provided that the following conditions are met:\n\nRedistributions of source "
             "code must retain the above copyright notice, this list of conditions and the following "
             "disclaimer.\n\nRedistributions in binary form must reproduce the above copyright notice, "
             "this list of conditions and the following disclaimer in the documentation and/or other "
             "materials provided with the distribution.",
             "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."]
    found = {r.doc_id: r.licences for r in scan_licences(documents(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["BSD-2-Clause"],
                     5: ["Apache-2.0", "CC-BY-NC-4.0"]}


def test_common_licences(spark):
    gnu = ("Foo is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public "
           "License as published by\nthe Free Software Foundation; either version {} of the License, or\n"
           "(at your option) any later version.")
    texts = {gnu.format("General", 2): "GPL-2.0-or-later", gnu.format("General", 3): "GPL-3.0-or-later",
             gnu.format("Lesser General", 2.1): "LGPL-2.1-or-later",
             gnu.format("Affero General", 3).replace("software;", "software:"): "AGPL-3.0-or-later",
             "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
             "Licensed under the ISC License.": "ISC", "CC0 1.0 Universal": "CC0-1.0",
             "This is free and unencumbered software released into the public domain.": "Unlicense",
             "# SPDX-License-Identifier: Zlib\nimport os": "Zlib"}
    found = {r.doc_id: r.licences for r in scan_licences(documents(spark, list(texts))).collect()}
    assert found == {n: [licence] for n, licence in enumerate(texts.values())}


def test_licence_in_a_source_header(spark):
    header = ('# Copyright 2020 The Authors\n{}# Licensed under the Apache License, Version 2.0 (the "License");\n'
              "# you may not use this file except in compliance with the License.\n")
    texts = [header.format("#\n"), header.format("")]
    assert [r.licences for r in scan_licences(documents(spark, texts)).collect()] == [["Apache-2.0"]] * 2


def test_licence_wordings(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:\n1. Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer.\n2. Redistributions in binary form must "
           "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.\n3. Neither the name of {} nor the "
           "names of its\n   contributors may be used to endorse or promote products derived from this software "
           "without specific prior written permission.\n")
    texts = {bsd.format("the University"): ["BSD-3-Clause"], bsd.format("Foo, Bar & Sons Ltd"): ["BSD-3-Clause"],
             "SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
             "// SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
             "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
             "/* SPDX-License-Identifier: (MIT AND ISC) OR Zlib */\nthis or that": ["ISC", "MIT", "Zlib"],
             "This project is licensed under the MIT License - see the LICENSE file.": ["MIT"],
             "Foo, released under the terms of the Apache License 2.0, is fast.": ["Apache-2.0"],
             "Foo is not licensed under the MIT License.": [], "Foo or bar, MIT or Apache-2.0.": []}
    found = {r.doc_id: sorted(r.licences) for r in scan_licences(documents(spark, list(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_page_layout():
    page = ("<head><title>no</title></head><h1>Big</h1><p>One <b>two</b>three<br>four<p>five"
            "<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul><div hidden>gone<p>too</div>"
            "<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>end<script>var a='</p>'</script>")
    assert page_text(page) == ("Big\n\nOne twothree\nfour\n\nfive\n\n- a\n- b\n  1. x\n  2. y\n- c\n\n"
                               "Name       Qty\napple pie  3\n\nend")


def test_table_cells_line_up():
    rng = random.Random(8)
    for _ in range(200):
        html, taken, columns, names = "<table>", set(), collections.defaultdict(set), []
        for row in range(5):
            html, column = html + "<tr>", 0
            for _ in range(rng.randint(1, 4)):
                across, down, name = rng.randint(1, 2), rng.randint(1, 3), f"c{len(names)}" + "x" * rng.randint(1, 5)
                while (row, column) in taken:
                    column += 1
                taken |= {(row + r, column + c) for r in range(down) for c in range(across)}
                html += f"<td colspan={across} rowspan={down}>{name}"
                names.append((column, name))
                column += across
        lines = page_text(html).split("\n")
        for column, name in names:
            columns[column] |= {line.index(name + " ") for line in (part + " " for part in lines) if name + " " in line}
        starts = [places for _, places in sorted(columns.items())]
        assert all(len(places) == 1 for places in starts) and starts == sorted(starts, key=min), html


def test_text_stays_in_proportion_to_its_page():
    pages = ["<table><tr><td>" + "x y " * 9000 + "<td>b" + "<tr><td>a<td>b" * 1000, "<ul><li>x" * 5000,
             "<table>" + ("<tr>" + "<td>" * 99 + "a") * 500 + "<tr>" + ("<td>" + "w" * 50) * 100,
             "<table><tr><td colspan=1000 rowspan=0>x" * 3000, "<div>" * 50000 + "x", "<p>x" * 50000]
    for page in pages:
        start = time.process_time()
        text = page_text(page)
        assert len(text) <= 6 * len(page) and time.process_time() - start < 5
        assert text.count("x") + text.count("a") >= page.count("x") + page.count(">a")


def test_non_breaking_spaces_stay():
    assert page_text("<b>a</b>&nbsp;b <i> c</i>") == "a\xa0b c"


def test_odd_pages(spark):
    pages = ["", None, "<", "</td></table>", "<td>x", "<li>", "<p>" * 3000 + "deep", "a&nbsp;&lt;b"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    texts = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert (texts[0], texts[1], texts[4], texts[6], texts[7]) == ("", "", "x", "deep", "a\xa0<b")


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(4)
    hosts = ["org", "Example.org", "a.example.org", "xorg", "com", "www.com", "example.net", "", "a..org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/12", "/fr/x", "/de/", "/es"]
    urls = [None, "", "no scheme/es/", *(f"http://{rng.choice(hosts)}{rng.choice(paths)}"
                                         f"{rng.choice(['', '?q=/es/', '#://x/y'])}" for _ in range(400))]

    def plain(url):
        match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(7)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rule_table(spark)).collect()}
    assert got == {n: plain(url) for n, url in enumerate(urls)}
