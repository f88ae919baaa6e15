"""Merging into stored tables, removing replaced copies, and jobs built on them. All rows are made up."""

import itertools
import os
import random
import tempfile

import numpy as np
import pytest

from recflow.operators.co_reviews import co_reviewed
from recflow.operators.similarity import Cosines
from recflow.plans import  training
from recflow.sources.store import TableStore


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="case-", dir=scratch)


REVIEW = "category string, reviewerID string, asin string, overall double, unixReviewTime long"


def latest(rows):
    best = {}
    for _, user, item, rating, time in rows:
        if user is None or item is None:
            continue
        quality = 0 if rating is None else 1 if rating != rating else 2
        order = (time is not None, time or 0, quality, rating if quality == 2 else 0)
        if (user, item) not in best or order > best[user, item][0]:
            best[user, item] = (order, rating, time)
    return sorted(str((*key, rating, time)) for key, (_, rating, time) in best.items())


def test_replaced_copies_go_unless_someone_reads_them(spark, folder):
    store, other = TableStore(spark, folder), TableStore(spark, folder)
    foreign = other.overwrite(spark.range(1), "t")
    first = store.overwrite(spark.range(2), "t")
    with store.reading("t") as held:
        versions = [store.overwrite(spark.range(n), "t") for n in (3, 4, 5)]
        assert store.remove_replaced("t") == versions[:1]
        assert held.count() == 2
    assert store.remove_replaced("t") == [first]
    assert store.read("t").count() == 5
    left = {name for name in os.listdir(os.path.join(folder, "t")) if name.startswith("v=")}
    assert left == {f"v={v}" for v in (foreign, *versions[1:])}


def test_co_reviews_match_counting_all_pairs(spark):
    rng = random.Random(6)
    pairs = {(u, i) for u in range(12) for i in rng.sample(range(40), rng.choice([1, 2, 5, 40]))}
    users = {i: {u for u, j in pairs if j == i} for i in range(40)}
    expected = {(a, b): len(users[a] & users[b]) for a, b in itertools.permutations(range(40), 2) if users[a] & users[b]}
    rows = spark.createDataFrame(sorted(pairs) * 2, "user_idx int, item_idx int")
    got = co_reviewed(rows, chunk=7).collect()
    assert {(r.item_idx, r.rec_idx): r.n_common for r in got} == expected and len(got) == len(expected)
    for r in got:
        assert np.isclose(r.score, r.n_common / np.sqrt(len(users[r.item_idx]) * len(users[r.rec_idx])))


def test_co_reviews_leave_out_missing_items_and_lone_reviews(spark):
    rows = [("u", "a"), ("u", "b"), ("u", None), ("v", "a"), ("v", "a"), ("w", None), (None, "b"), (None, "c")]
    got = co_reviewed(spark.createDataFrame(rows, "user_idx string, item_idx string"), chunk=1).collect()
    assert sorted((r.item_idx, r.rec_idx, r.n_common, round(r.score, 6)) for r in got) == [
        ("a", "b", 1, 0.5), ("b", "a", 1, 0.5), ("b", "c", 1, 0.707107), ("c", "b", 1, 0.707107)]
    assert co_reviewed(spark.createDataFrame([], "user_idx string, item_idx string")).count() == 0


def test_the_best_settings_are_stored_for_training(spark, folder):
    rng = random.Random(8)
    rows = [("s", f"u{u}", f"i{i}", float(1 + (u + i) % 5), 1) for u in range(30) for i in rng.sample(range(20), 8)]
    reviews, store = spark.createDataFrame(rows, REVIEW), TableStore(spark, folder)
    assert training.tuned_settings(store) == {}
    compared = training.tune_settings(reviews, store, [(4, 0.1), (2, 5.0), (4, 0.1), (2, 0.1)]).collect()
    assert [(r["rank"], r.reg) for r in compared] == [(2, 0.1), (2, 5.0), (4, 0.1)]
    best = min(compared, key=lambda r: r.rmse)
    assert [r for r in compared if r.best] == [best]
    assert training.tuned_settings(store) == {"rank": best["rank"], "reg": best.reg}
    plain = training.Fz.holdout_rmse(*training._holdout_triples(reviews), rank=best["rank"], reg=best.reg).first()
    assert np.isclose(plain.rmse, best.rmse, rtol=1e-4) and plain.n_test == best.n_test
    none = training.tune_settings(reviews.where("reviewerID = 'u0' and false"), store, [(2, 0.1)]).first()
    assert (none.n_test, none.rmse, none.best) == (0, None, False)


def test_latest_products(spark):
    rows = [("a", "x", 5), ("a", "y", 7), ("a", "x", 9), ("b", "x", 1), ("b", "x", 2), ("c", "z", 3), ("c", "w", 3),
            ("d", "q", None), ("d", "r", -4), ("e", "q", None), ("e", "p", None)]
    got = training.latest_products(spark.createDataFrame(rows, "user_id string, item_id string, time long"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", "x"), ("c", "w"), ("d", "r"), ("e", "p")]


def test_evaluation_counts_and_bounds(spark, data_root):
    row = training.evaluate_user_recommendations(spark, os.path.join(data_root, "sf0.001")).first()
    assert row.n_users > 0 and row.n_train > 0 and 0 <= row.hit_rate <= 1 and 0 < row.baseline_hit_rate <= 1


def test_co_review_pairs_are_counted_where_they_are_made(spark, capsys):
    co_reviewed(spark.createDataFrame([(1, 1), (1, 2)], "user_idx int, item_idx int")).explain()
    after_last_exchange = capsys.readouterr().out.split("Exchange")[0]
    assert after_last_exchange.count("Generate explode") == 3 and "HashAggregate" in after_last_exchange


def test_lists_of_reviewed_items_hold_places_and_are_dealt_once(spark):
    rows = spark.createDataFrame([("u", "a"), ("u", "b")], "user_idx string, item_idx string")
    plan = co_reviewed(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_idx") == 1
    assert "collect_list(place" in plan and "collect_list(struct(item_idx" not in plan


@pytest.mark.parametrize("dims", [3, 400])  # many close pairs, and few
def test_cosines_are_exact_around_the_threshold(dims):
    rng = np.random.default_rng(4)
    mats = rng.standard_normal((300, dims))
    mats[::3] = 0.4 * mats[0] / np.linalg.norm(mats[0]) + 1e-9 * mats[::3]
    mats[1::50, :] = 0
    mats[1::50, 0] = 1e-150  # short vectors count like any other
    norms = np.linalg.norm(mats, axis=1)
    scores = mats @ mats.T / np.outer(norms, norms)
    threshold = float(np.sort(scores, axis=None)[-2500])
    li, ri, found = Cosines(mats, norms, threshold).above(np.arange(300), np.arange(300))
    got, clear = set(zip(li, ri)), np.abs(scores - threshold) > 1e-12
    assert {p for p in got if clear[p]} == set(zip(*np.nonzero((scores > threshold) & clear)))
    assert np.allclose(found, np.minimum(scores[li, ri], 1), atol=1e-12, rtol=0) and (found > threshold).all()
