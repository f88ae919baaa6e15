"""Hand-sized inputs with known answers: catalog, statistics, dictionaries,
vectors, requests and tokens."""

import pytest
from pyspark.sql import functions as F

from recflow.functions.columns import split_tokens
from recflow.operators import catalog as C
from recflow.operators import encoding as E
from recflow.operators import similarity as Sim
from recflow.operators import stats as St

RATINGS = [("music", "u1", "A", 5.0), ("music", "u2", "A", 3.0), ("music", "u1", "A", 4.0),
           ("music", "u1", "B", 4.0), ("music", "u3", "C", 1.0), ("games", "u2", "B", 2.0),
           ("games", "u3", "D", 5.0), ("games", "u2", "E", 3.0)]
PRODUCTS = [("music", "A", ["a.jpg"], "Amp", ["loud"]), ("music", "A", ["a.jpg"], "Amp", ["loud"]),
            ("music", "B", [], "Bow", ["wood"]), ("music", "Z", ["z.jpg"], "Zither", ["rare"]),
            ("games", "B", ["b.jpg"], "Bow game", ["fun"]), ("games", "D", ["d.jpg"], "", ["blank"]),
            ("games", "E", None, "Echo", ["x"])]


@pytest.fixture()
def reviews(spark):
    return spark.createDataFrame(
        RATINGS, "category string, reviewerID string, asin string, overall double")


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(
        PRODUCTS, "category string, asin string, image array<string>, title string, "
                  "description array<string>")


def test_ingest_catalog(reviews, products):
    assert C.project_ratings(reviews).count() == 8
    cat = C.ingest_catalog(reviews, products).collect()
    keys = sorted((r.category, r.item_id) for r in cat)
    assert keys == [("games", "B"), ("games", "D"), ("games", "E"), ("music", "A"),
                    ("music", "B"), ("music", "C")]
    c_row = [r for r in cat if r.item_id == "C"][0]
    assert c_row.title is None and c_row.image is None


def test_clean_catalog_and_ratings(reviews, products):
    cat = C.ingest_catalog(reviews, products)
    clean = C.clean_catalog(cat)
    assert sorted((r.category, r.item_id) for r in clean.collect()) == [
        ("games", "B"), ("music", "A"), ("music", "B")]
    ratings = C.project_ratings(reviews)
    assert C.clean_ratings(ratings, clean).count() == 5
    assert C.clean_ratings(ratings, clean, fan_out=True).count() == 7


def test_statistics(reviews):
    ratings = C.project_ratings(reviews)
    pop = {r.item_id: r.n_ratings for r in St.item_popularity(ratings).collect()}
    assert pop == {"A": 3, "B": 2, "C": 1, "D": 1, "E": 1}
    ranked = St.top_rated_items(St.item_mean_rating(ratings)).orderBy("rank").collect()
    assert [(r.item_id, r.mean_rating) for r in ranked] == [
        ("D", 5.0), ("A", 4.0), ("B", 3.0), ("E", 3.0), ("C", 1.0)]
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]


def test_dictionaries(reviews):
    items = {r.item_id: r.item_idx for r in E.item_dictionary(reviews).collect()}
    users = {r.user_id: r.user_idx for r in E.user_dictionary(reviews).collect()}
    assert items == {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4}
    assert users == {"u1": 0, "u2": 1, "u3": 2}


def test_null_item_group(spark):
    rows = spark.createDataFrame([("u", None, 4.0), ("v", None, 2.0), ("u", "A", 1.0)],
                                 "user_id string, item_id string, rating double")
    pop = {r.item_id: r.n_ratings for r in St.item_popularity(rows).collect()}
    assert pop == {None: 0, "A": 1}
    ranked = St.top_rated_items(St.item_mean_rating(rows)).orderBy("rank").collect()
    assert [r.item_id for r in ranked] == [None, "A"]


VECTORS = [(0, [1.0, 0.0, 0.0, 0.0]), (1, [2.0, 0.0, 0.0, 0.0]), (2, [3.0, 4.0, 0.0, 0.0]),
           (3, [2.0, 4.0, 2.0, 1.0]), (4, [-1.0, 0.0, 0.0, 0.0]), (5, [0.0, 0.0, 0.0, 0.0]),
           (6, None), (7, [float("nan"), 1.0, 0.0, 0.0]), (8, [1.0, 0.0, 0.0])]


@pytest.fixture()
def vectors(spark):
    return spark.createDataFrame(VECTORS, "item_idx long, features array<double>")


@pytest.mark.parametrize("block_size", [1, 2, 3, 2048])
def test_similar_item_lists(vectors, block_size):
    edges = Sim.similar_items(vectors, 0.4, block_size=block_size)
    lists = {r.item_idx: [(e.rec_idx, round(e.score, 2)) for e in r.recs]
             for r in Sim.neighbor_lists(edges).collect()}
    assert lists == {0: [(1, 1.0), (2, 0.6)], 1: [(0, 1.0), (2, 0.6)],
                     2: [(3, 0.88), (0, 0.6), (1, 0.6)], 3: [(2, 0.88)]}


def test_lookup_neighbors(vectors):
    lists = Sim.neighbor_lists(Sim.similar_items(vectors))
    got = [(r.pos, r.rec_idx) for r in Sim.lookup_neighbors(lists, 2).orderBy("pos").collect()]
    assert got == [(0, 3), (1, 0), (2, 1)]
    assert Sim.lookup_neighbors(lists, 4).count() == 0


@pytest.mark.parametrize("line,want", [
    ("a,b,a", ["a", "b", "a"]), ("a,,b,,", ["a", "", "b"]), (",a", ["", "a"]),
    (",,", []), ("", [""]), (" a,A", [" a", "A"]), ("a,\n", ["a", "\n"])])
def test_split_tokens(spark, line, want):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(split_tokens(F.col("v"), ",").alias("t")).first().t == want


@pytest.mark.parametrize("value,want", [
    ("7", 7), ("+4", 4), ("-1", -1), (" 7", 7), ("\t12\n", 12), ("0007", 7),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
    ("", None), ("   ", None), ("1.0", None), ("1e3", None), ("0x1F", None),
    ("١٢", None), ("１", None), ("12 34", None), ("+-1", None),
    ("--1", None), ("abc", None), ("7\u00a0", None), ("7 ", 7), (None, None)])
def test_parse_index_cases(spark, value, want):
    from recflow.functions.columns import parse_index
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(parse_index(F.col("v")).alias("i")).first().i == want


def test_tokens_compare_exactly(spark):
    from recflow.operators.tokens import token_counts
    # Composed and decomposed forms of one letter, and case variants.
    lines = spark.createDataFrame([("café,café,amp,Amp,AMP, amp",)], "value string")
    got = {r.token: r.n for r in token_counts(lines).collect()}
    assert got == {"café": 1, "café": 1, "amp": 1, "Amp": 1, "AMP": 1, " amp": 1}
