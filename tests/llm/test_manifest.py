"""The Merkle tree over documents, against one built in plain Python. All texts are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from recflow.llm.manifest import FIELDS, checked_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    fields = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return sha("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def climb(nodes):
    """The top of a tree, and beside every node its siblings on the way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(at):
            beside[n] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], beside


def expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((r for r in rows if r["lang"] == lang),
                          key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for lang in langs}
    tops = {lang: climb([leaf(r) for r in trees[lang]]) for lang in langs}
    root, above = climb([tops[lang][0] for lang in langs])
    for n, lang in enumerate(langs):
        for row, beside in zip(trees[lang], tops[lang][1]):
            yield row["doc_id"], leaf(row), tops[lang][0], root, sha("".join(beside + above[n]))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, "
                                       "tree int, place int, digest string")


def made_up(count, seed):
    rng = random.Random(seed)
    langs = [None, "", "de", "en", "en", "en", "zh"]
    return [{"doc_id": rng.choice([None, 7, n, n, n]), "source": rng.choice([None, "a", "ü"]),
             "lang": rng.choice(langs), "n_chars": rng.choice([None, 3]), "text": rng.choice([None, "", "é b\n", "x" * 5000]),
             "tree": 1, "place": 2, "digest": "3"} for n in range(count)]


def with_received(rows, **changed):
    return rows.withColumn("received", F.struct(*[changed.get(f, F.col(f)).alias(f) for f in FIELDS]))


def test_tree_and_proofs_match_plain_python(spark):
    for count in (1, 700):
        rows = made_up(count, seed=1)
        got = checked_documents(with_received(documents(spark, rows))).collect()
        assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected(rows)))
        assert all(r.verified and r.folded_root == r.root for r in got)
    assert checked_documents(with_received(documents(spark, rows).limit(0))).count() == 0


def test_any_changed_field_is_noticed(spark):
    rows = documents(spark, [{**r, "doc_id": n} for n, r in enumerate(made_up(200, 5))])
    changes = {"text": F.concat(F.coalesce("text", F.lit("")), F.lit(" ")), "source": F.lit("another"),
               "lang": F.lit("xx"), "doc_id": F.col("doc_id") + 1, "n_chars": F.lit(8)}
    received = {field: F.when(F.col("doc_id") % 6 == n, value).otherwise(F.col(field))
                for n, (field, value) in enumerate(changes.items(), 1)}
    got = checked_documents(with_received(rows, **received)).collect()
    assert all(r.verified == (r.doc_id % 6 == 0) for r in got)
