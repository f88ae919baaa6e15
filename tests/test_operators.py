"""Distributed ranking, skew-aware joins, and the similarity and ALS
operators checked against brute force and planted data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from recflow.operators import similarity as Sim
from recflow.operators.joins import skew_join
from recflow.operators.ranking import global_positions


def test_global_positions_match_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("s"))
    order = [F.col("k").desc(), F.col("s").asc()]
    got = {(r.k, r.s): r.pos for r in global_positions(df, order, "pos", 0).collect()}
    want = {(r.k, r.s): r.pos for r in df.withColumn(
        "pos", F.row_number().over(Window.orderBy(*order)) - 1).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(5000))


def test_skew_join_matches_plain_join(spark):
    # One key holds most rows of the big side.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 != 0, F.lit(1)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"))
    small = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    small = small.unionByName(small.where("k = 1"))
    for how in ["inner", "left", "left_semi", "left_anti"]:
        got = sorted(tuple(r) for r in skew_join(big, small, ["k"], how, salt_buckets=4).collect())
        want = sorted(tuple(r) for r in big.join(small, ["k"], how).collect())
        assert got == want, how


def test_skew_join_with_map_column(spark):
    big = spark.range(0, 200).select((F.col("id") % 2).alias("k"),
                                     F.create_map(F.lit("c"), F.col("id").cast("string")).alias("m"))
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, w string")
    got = skew_join(big, small, ["k"], "inner", salt_buckets=4, hot=small.select("k"))
    assert got.count() == 200


@pytest.fixture(scope="module")
def random_vectors(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((12, 16))
    rows = []
    for i in range(300):
        v = base[i % 12] + 0.9 * rng.standard_normal(16)
        rows.append((i, [float(x) for x in v]))
    return spark.createDataFrame(rows, "item_idx long, features array<double>")


def pairs_by_crossjoin(vectors, threshold):
    """Every ordered pair scored with the SQL cosine expression."""
    u = Sim.usable_vectors(vectors)
    a = u.select("item_idx", F.col("features").alias("fa"))
    b = u.select(F.col("item_idx").alias("rec_idx"), F.col("features").alias("fb"))
    pairs = a.join(b, (F.col("item_idx") != F.col("rec_idx")) & (F.size("fa") == F.size("fb")))
    return (Sim.score_pairs(pairs, "fa", "fb").where(F.col("score") > threshold)
            .select("item_idx", "rec_idx", "score"))


@pytest.mark.parametrize("block_size, tile", [(17, 5), (64, 64), (1000, 7), (1000, 2048)])
def test_blocked_equals_crossjoin(random_vectors, block_size, tile):
    blocked = {(r.item_idx, r.rec_idx): r.score for r in
               Sim.similar_items(random_vectors, 0.4, block_size=block_size, tile=tile).collect()}
    brute = {(r.item_idx, r.rec_idx): r.score for r in
             pairs_by_crossjoin(random_vectors, 0.4).collect()}
    assert blocked.keys() == brute.keys() and len(brute) > 100
    assert all(abs(blocked[k] - brute[k]) < 1e-12 for k in brute)
    assert all((b, a) in blocked for a, b in blocked)


@pytest.mark.parametrize("sizes", [{}, {"asking": 40, "pairs": 3000}, {"block_size": 50, "asking": 70}])
def test_whole_lists_are_those_of_the_pairs(random_vectors, sizes):
    lists = {r.item_idx: r.recs for r in Sim.similar_lists(random_vectors, 0.2, **sizes).collect()}
    want = {r.item_idx: r.recs for r in Sim.neighbor_lists(Sim.similar_items(random_vectors, 0.2)).collect()}
    assert lists.keys() == want.keys() and len(want) > 100
    scores = {(item, r.rec_idx): r.score for item, recs in lists.items() for r in recs}
    assert all(abs(scores[item, r.rec_idx] - r.score) < 1e-12 for item, recs in want.items() for r in recs)
    assert len(scores) == sum(map(len, want.values()))
    assert all(recs == sorted(recs, key=lambda r: (-r.score, r.rec_idx)) for recs in lists.values())
    assert all(scores[b, a] == score for (a, b), score in scores.items())  # to the last bit


@pytest.mark.parametrize("block_size, tile", [(40, 9), (1000, 2048)])
def test_only_wanted_items_are_compared(spark, random_vectors, block_size, tile):
    wanted = spark.createDataFrame([(3,), (3,), (250,), (9999,)], "item_idx int")
    got = {(r.item_idx, r.rec_idx): r.score for r in
           Sim.similar_to(random_vectors, wanted, 0.2, block_size, tile).collect()}
    brute = {(r.item_idx, r.rec_idx): r.score for r in
             pairs_by_crossjoin(random_vectors, 0.2).where("item_idx in (3, 250)").collect()}
    assert got.keys() == brute.keys() and brute
    assert all(abs(got[k] - brute[k]) < 1e-12 for k in brute)


def test_top_k_equals_brute_force(random_vectors):
    top = Sim.similar_items(random_vectors, 0.2, top_k=5, block_size=40).collect()
    brute = pairs_by_crossjoin(random_vectors, 0.2).toPandas()
    for item, group in brute.groupby("item_idx"):
        want = group.sort_values(["score", "rec_idx"], ascending=[False, True]).head(5)
        got = sorted((r.rank, r.rec_idx) for r in top if r.item_idx == item)
        assert [g[1] for g in got] == list(want.rec_idx)


@pytest.mark.parametrize("block_size, tile", [(60, 8), (1000, 2048)])
def test_equal_vectors_rank_by_id(spark, block_size, tile):
    vectors = spark.createDataFrame([(i, [1.0, float(i % 3)]) for i in range(200)], "item_idx long, features array<double>")
    top = {}
    for r in Sim.similar_items(vectors, 0.4, top_k=4, block_size=block_size, tile=tile).orderBy("rank").collect():
        top.setdefault(r.item_idx, []).append(r.rec_idx)
    assert top == {i: [j for j in range(i % 3, 20, 3) if j != i][:4] for i in range(200)}


def test_two_tiles_are_multiplied_once_for_the_best_partners_of_both():
    class Counted(Sim.Cosines):
        products = 0

        def rough(self, left, right):
            self.products += 1
            return super().rough(left, right)

    mats = np.random.default_rng(5).integers(-2, 3, (70, 4)) + 0.5  # with many equal scores
    norms, ids = np.linalg.norm(mats, axis=1), np.arange(70) * 3
    scores = np.minimum(mats @ mats.T / np.outer(norms, norms), 1.0)
    rows = np.arange(70)
    for left, right, products in ((rows, rows, 28), (rows[::2], rows[1::2], 16)):
        cosines, same = Counted(mats, norms, 0.2), left is right
        found = pd.concat(Sim.best_cosines(cosines, Sim.tiles(left, 10), Sim.tiles(right, 10), same, ids, 3))
        assert cosines.products == products
        got = {a: list(part["score"].round(9)) for a, part in found.groupby("item_idx")}
        for some, others in ((left, right), (right, left)):
            for a in some:
                best = sorted((-scores[a, b] for b in others if b != a and scores[a, b] > 0.2))[:3]
                assert got.get(ids[a], []) == [round(-x, 9) for x in best]


@pytest.mark.parametrize("last, half_room", [(0.25, True), (0.1, False)])
def test_vectors_travel_in_single_precision_only_where_it_holds_them(spark, last, half_room):
    rows = [(1, [1.0, 0.5, last]), (2, [1.0, -0.0, 0.5]), (3, [0.0, 0.0, 0.0]), (4, None), (5, [1.0, None, 2.0])]
    top = Sim.similar_items(spark.createDataFrame(rows, "item_idx long, features array<double>"), 0.1, top_k=2)
    assert ("as array<float>" in top._jdf.queryExecution().executedPlan().toString()) == half_room
    score = (1 + last / 2) / np.sqrt((1.25 + last ** 2) * 1.25)
    got = top.collect()
    assert sorted((r.item_idx, r.rank, r.rec_idx) for r in got) == [(1, 1, 2), (2, 1, 1)]
    assert all(abs(r.score - score) < 1e-15 for r in got)


def test_approx_is_exact_subset_with_recall(random_vectors):
    exact = {(r.item_idx, r.rec_idx) for r in Sim.similar_items(random_vectors, 0.4).collect()}
    first = Sim.approx_similar_items(random_vectors, 0.4, seed=3).collect()
    again = Sim.approx_similar_items(random_vectors, 0.4, seed=3).collect()
    got = {(r.item_idx, r.rec_idx) for r in first}
    assert got <= exact
    assert len(got) >= 0.9 * len(exact)
    assert all((b, a) in got for a, b in got)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_approx_splits_large_buckets_without_changing_pairs(random_vectors):
    # Two-bit bands make buckets of ~75 vectors, far above a 16-vector block.
    split = Sim.approx_similar_items(random_vectors, 0.4, bits=2, block_size=16).collect()
    whole = Sim.approx_similar_items(random_vectors, 0.4, bits=2, block_size=4096).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, whole))
    exact = {(r.item_idx, r.rec_idx) for r in Sim.similar_items(random_vectors, 0.4).collect()}
    assert {(r.item_idx, r.rec_idx) for r in split} <= exact


@pytest.fixture(scope="module")
def planted(spark):
    """40 users and 20 items in two groups: own group rated 5, the other 1."""
    rows = [(u, i, 5.0 if (u < 20) == (i < 10) else 1.0) for u in range(40) for i in range(20)]
    df = spark.createDataFrame(rows, "user_idx int, item_idx int, rating double")
    is_test = ((F.col("user_idx") + 3 * F.col("item_idx")) % 5) == 0
    return df, is_test


def test_signatures_come_out_in_small_tables():
    vectors = np.random.default_rng(3).standard_normal((1000, 8))
    rows = pd.DataFrame({"item_idx": np.arange(1000), "features": list(vectors), "dim": 8})
    sizes = [len(out) for out in Sim._signature_mapper(seed=1, bits=4, bands=10)(iter([rows]))]
    assert sum(sizes) == 10_000 and max(sizes) <= 10 * Sim.SIGNED


def test_a_group_keeps_k_partners_of_an_item():
    vectors = np.random.default_rng(4).integers(1, 4, (100, 3)).astype(float)  # many equal scores
    rows = pd.DataFrame({"item_idx": np.arange(100), "features": list(vectors), "block": 0})
    got = pd.concat(Sim._block_kernel(0.4, top_k=5, tile=16)((3, 0, 0), iter([rows])))
    assert got.groupby("item_idx").size().eq(5).all() and len(got) == 500
