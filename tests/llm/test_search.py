"""Ranked search against scoring every document. All texts are made up."""

import collections
import math
import random
import re

from recflow.llm import search
from recflow.llm.search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def every_score(documents, items, most):
    counts = [collections.Counter(terms(text)) for _, text in documents]
    sizes = [sum(c.values()) for c in counts]
    filled, words = sum(s > 0 for s in sizes), sum(sizes)
    seen = collections.Counter(t for c in counts for t in c)
    for item, text in items:
        scored = []
        for (doc, _), count, size in zip(documents, counts, sizes):
            score = 0
            for term in set(terms(text)) & set(count):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * seen[term] + 1)))
                length = 50 + 50 * size * filled // words
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 20 * length))
            if score > 0:
                scored.append((-score, doc is not None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:most], 1):
            yield item, rank, doc, -score


def made_up(rng, count):
    vocabulary = ["É", "é", "A1", "a1", "x_y", "日本", "o'clock", *(f"W{n}" for n in range(60))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 300]))) for _ in range(count // 2)]
    return texts + rng.choices(texts, k=count - len(texts))  # copies tie


def test_matches_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(search, "BLOCK_TEXTS", 4)
    documents = [(rng.choice([None, n, n, n]), text) for n, text in enumerate([None, "", "?!"] + made_up(rng, 900))]
    items = list(enumerate([None, "", "nowhere", *made_up(rng, 6)])) + [(None, "w1 w2 W3")]
    extra = "doc_id long, text string, terms int, id int"
    got = best_documents(spark.createDataFrame([(*d, 1, 2) for d in documents], extra),
                         spark.createDataFrame(items, "item_id long, text string"), most=7)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, every_score(documents, items, 7)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_documents(none, some).count() == 0
    assert best_documents(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_trees_skip_what_cannot_win(monkeypatch):
    import numpy as np

    # Two far-apart kinds of documents: a query for one kind never opens the leaves of the other.
    kinds = np.repeat([0, 1], 500)
    vectors = search.Vectors(kinds, np.full(1000, 1000), np.arange(1001))
    tree, opened = search.BallTree(np.arange(1000), vectors, 2), []
    exact = tree.vectors.dot
    monkeypatch.setattr(tree.vectors, "dot", lambda full, first, last: opened.append(first) or exact(full, first, last))
    scores, ids = tree.search(np.array([0]), np.array([5]), np.array([5, 0]), (np.zeros(0, np.int64),) * 2, 50)
    assert list(ids) == list(range(50)) and set(scores) == {5000}
    assert 0 < len(opened) <= len(tree.start) // 4 + 1
