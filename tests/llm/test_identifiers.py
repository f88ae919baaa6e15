"""Personal identifiers against plain Python. All people, numbers and addresses are made up."""

import random
import re

from recflow.llm.identifiers import KINDS, document_identifiers, identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".") if kind == "ip"),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def by_form(text):
    return [(n, m.start(), m.end()) for n, (kind, p) in enumerate(PATTERNS.items())
            for m in re.finditer(p, text or "") if valid(kind, m.group())]


def found(spark, texts):
    rows = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)],
                                 "doc_id long, text string, row int, matches string")
    return {r.doc_id: r.spans for r in identifiers(rows).collect()}


def test_known_forms_match_plain_python(spark):
    rng = random.Random(1)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+44 20", "1.2.3.4", "1.2.3.256", "0001.2.3.4",
             "a@b.c", "x_y%z@mail.example.org", "@", ".", " ", "é", "日本", "\n", "-", "7", "99999999999", "a@b.c_d@e.f", "+", "(", "𝒳"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600))]
    got = found(spark, texts)
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        assert [tuple(s)[:3] for s in got[n] if s.by_form] == by_form(text), text and text[:80]


def test_very_long_texts_take_no_longer_than_they_are(spark):
    texts = ["a" * 500_000, "1" * 500_000, "+1" + "(" * 500_000, "1 " * 100_000, "a@" + "b." * 100_000]
    assert [[tuple(s)[:3] for s in spans] for _, spans in sorted(found(spark, texts).items())] == [
        [], [], [], [], [(0, 0, 200_001)]]


def test_patterns_discover_unseen_identifiers(spark):
    texts = [f"You can call me at +1 (743) 555-38{n} after lunch" for n in range(10, 16)]
    texts += [f"We met in town in {1990 + n} after lunch" for n in range(6)]
    texts += ["Please call me at (743) 555-9911 after lunch", "We met in town in 74355599 after lunch",
              "It says (743) 555-9911.", "Please call me at 1984 after lunch"]
    got = found(spark, texts)
    kinds = list(KINDS)
    unseen = {n: [(kinds[s.kind], texts[n][s.start:s.end]) for s in spans if not s.by_form] for n, spans in got.items()}
    assert {n: s for n, s in unseen.items() if s} == {12: [("phone", "(743) 555-9911")], 14: [("phone", "(743) 555-9911")]}


def test_counts_tell_the_kinds_apart(spark, tmp_path):
    texts = ["a@b.c and d@e.f and g@h.i", "1.2.3.4 or 5.6.7.8, call +1 (743) 555-3824", "4111 1111 1111 1111", None]
    (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
     .write.parquet(str(tmp_path / "documents.parquet")))
    rows = document_identifiers(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(3, 0, 0, 0), (0, 2, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0)]


def test_empty_table(spark):
    assert identifiers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
