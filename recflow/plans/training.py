"""Training: dictionaries, indexed tables, ALS factors and item similarity.

:func:`training_job` is the offline job: it writes every output of one
training run -- dictionaries, indexed ratings, indexed catalog and neighbour
lists -- and publishes them together, so a reader never
mixes tables from two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators import catalog as C
from recflow.operators import encoding as E
from recflow.operators import factorization as Fz
from recflow.operators import similarity as Sim
from recflow.operators.joins import hot_keys_from_counts, skew_join
from recflow.operators.serving import clustered
from recflow.session import scratch_path
from recflow.sources.files import TableFolder
from recflow.sources.store import TableStore

THRESHOLD = 0.4


def _int_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("item_idx").cast("int"), F.col("rec_idx").cast("int"), "score")


def fit_model(reviews: DataFrame, seed: int = Fz.SEED):
    """Dictionaries, indexed ratings, training triples and the fitted model."""
    users = E.user_dictionary(reviews)
    items = E.item_dictionary(reviews)
    indexed = E.index_ratings(C.project_ratings(reviews), users, items)
    triples = E.rating_triples(indexed).where(~F.isnan("rating"))
    model = Fz.train_als(triples, seed=seed)
    return users, items, indexed, model


def tuned_settings(store: TableStore) -> dict[str, float]:
    """The rank and regularisation stored for training; nothing where none were."""
    if store.current_version("model_settings") is None:
        return {}
    return store.read("model_settings").select("rank", "reg").first().asDict()


def training_job(reviews: DataFrame, products: DataFrame, store: TableStore,
                 threshold: float = THRESHOLD, top_k: int | None = None,
                 seed: int = Fz.SEED) -> str:
    """Train and publish one run; returns the run id.

    Published tables: ``user_dictionary``, ``item_dictionary``,
    ``indexed_ratings``, ``indexed_catalog``, ``item_neighbors`` (one list per
    item, best first, uncapped unless ``top_k`` is given) and ``run_summary``
    (how many review rows lacked a reviewer, product or rating and were left
    out of training, and the settings that the factors depend on).  Rank and
    regularisation are those that :func:`tune_settings` left in the store, if any.
    """
    bad = E.invalid_training_rows(reviews).count()
    run = store.begin_run()
    blocks = Fz.training_blocks(reviews)
    store.write_run_table(run, "run_summary", reviews.sparkSession.createDataFrame(
        [(bad, seed, blocks)], "excluded_rows long, seed long, blocks int"))
    # Each stage reads the stage before it back from the run: nothing is
    # computed twice, and a lost executor only repeats the current stage.
    store.write_run_table(run, "user_dictionary", E.user_dictionary(reviews))
    store.write_run_table(run, "item_dictionary", E.item_dictionary(reviews))
    users = store.read_run("user_dictionary", run)
    items = store.read_run("item_dictionary", run)
    store.write_run_table(run, "indexed_ratings",
                          E.index_ratings(C.project_ratings(reviews), users, items))
    indexed = store.read_run("indexed_ratings", run)
    model = Fz.train_als(E.rating_triples(indexed).where(~F.isnan("rating")), seed=seed, blocks=blocks,
                         **tuned_settings(store))
    factors = Fz.item_factors(model).withColumnRenamed("factors", "features")
    lists = (Sim.similar_lists(factors, threshold) if top_k is None
             else Sim.stored_lists(_int_edges(Sim.similar_items(factors, threshold, top_k=top_k))))
    store.write_run_table(run, "item_neighbors", lists)
    store.write_run_table(run, "indexed_catalog",
                          clustered(E.index_catalog(C.ingest_catalog(reviews, products), items)))
    store.commit_run(run)
    return run


def train_item_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Run the training job into a fresh store and return the stored pairs."""
    t = TableFolder(spark, tables)
    store = TableStore(spark, scratch_path(spark, "training"))
    run = training_job(t.reviews(), t.products(), store)
    return Sim.listed_pairs(store.read_run("item_neighbors", run))


def item_factors(spark: SparkSession, tables: str) -> DataFrame:
    """A factor vector for every item of the dictionary; zeros without a usable rating."""
    _, items, _, model = fit_model(TableFolder(spark, tables).reviews())
    return Fz.with_unrated(Fz.item_factors(model), items, "item_idx", model.rank)


def item_factors_cold_items(spark: SparkSession, tables: str) -> DataFrame:
    """Factors of every product with the number of ratings they were trained on."""
    _, items, indexed, model = fit_model(TableFolder(spark, tables).reviews())
    used = (E.rating_triples(indexed).where(~F.isnan("rating")).groupBy("item_idx")
            .agg(F.count(F.lit(1)).alias("n_training")))
    return (Fz.with_unrated(Fz.item_factors(model), items, "item_idx", model.rank)
            .join(items.select("item_idx", "item_id"), "item_idx").join(used, "item_idx", "left")
            .select("item_idx", "item_id", F.coalesce("n_training", F.lit(0)).alias("n_training"),
                    "factors"))


def als_similar_items_top20(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's 20 most similar products by factor cosine above 0.4."""
    _, _, _, model = fit_model(TableFolder(spark, tables).reviews())
    factors = Fz.item_factors(model).withColumnRenamed("factors", "features")
    top = Sim.similar_items(factors, THRESHOLD, top_k=20)
    return top.select(F.col("item_idx").cast("int"), "rank",
                      F.col("rec_idx").cast("int"), "score")


def recommend_for_users(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Top-k items per user; also stores the per-user lists as ``user_recs``."""
    users, items, _, model = fit_model(TableFolder(spark, tables).reviews())
    recs = Fz.recommend_for_users(model, users, items, k)
    store = TableStore(spark, scratch_path(spark, "user-recs"))
    store.overwrite(Fz.user_recommendation_lists(recs), "user_recs")
    stored = store.read("user_recs")
    return (stored.select("user_idx", F.explode("recs").alias("r"))
            .select("user_idx", "r.rank", "r.item_idx", "r.prediction"))


def user_recommendations_excluding_rated(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Each user's top-k items among those that the user has not rated yet."""
    users, items, indexed, model = fit_model(TableFolder(spark, tables).reviews())
    rated = E.rating_triples(indexed).where(~F.isnan("rating"))
    return Fz.recommend_for_users(model, users, items, k, rated)


def user_recommendations_with_titles(spark: SparkSession, tables: str,
                                     k: int = 20) -> DataFrame:
    """Each reviewer's top-k products by id and every distinct catalog title."""
    t = TableFolder(spark, tables)
    reviews = t.reviews()
    users, items, _, model = fit_model(reviews)
    recs = Fz.recommend_for_users(model, users, items, k)
    titles = (C.ingest_catalog(reviews, t.products())
              .where(F.col("title").isNotNull()).select("item_id", "title").distinct())
    return (recs.join(users.select("user_id", "user_idx"), "user_idx")
            .join(items.select("item_id", "item_idx"), "item_idx")
            .join(titles, "item_id", "left")
            .select("user_id", "rank", "item_id", "title", "prediction"))


def _holdout_triples(reviews: DataFrame) -> tuple[DataFrame, Column]:
    """Training rows, and which of them to test: ``(user_idx + 3 * item_idx) mod 5 = 0``."""
    indexed = E.index_ratings(C.project_ratings(reviews), E.user_dictionary(reviews), E.item_dictionary(reviews))
    return (E.rating_triples(indexed).where(~F.isnan("rating")),
            ((F.col("user_idx") + 3 * F.col("item_idx")) % 5) == 0)


def als_holdout_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Hold-out error of the factorisation against a constant predictor."""
    return Fz.holdout_rmse(*_holdout_triples(TableFolder(spark, tables).reviews()))


def latest_products(ratings: DataFrame) -> DataFrame:
    """The product that each reviewer of two or more turned to last: ``user_id``, ``item_id``.

    ``ratings`` has ``user_id``, ``item_id`` and ``time``, null for the earliest.
    A product counts by its latest rating; ties go to the smallest ``item_id``.
    """
    age = F.coalesce(-F.max("time"), F.lit((1 << 63) - 1))
    pairs = ratings.groupBy("user_id", "item_id").agg(age.alias("age"))
    return (pairs.groupBy("user_id").agg(F.min(F.struct("age", "item_id")).alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("user_id", "last.item_id"))


def evaluate_user_recommendations(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """How often the k recommended products include the one a reviewer turned to next.

    That product is held out of training.  ``baseline_hit_rate`` recommends the
    most reviewed products that a reviewer does not know yet.
    """
    ratings = TableFolder(spark, tables).reviews().select(
        F.col("reviewerID").alias("user_id"), F.col("asin").alias("item_id"), F.col("overall").alias("rating"),
        F.col("unixReviewTime").alias("time")).where(
        "user_id is not null and item_id is not null and rating is not null and not isnan(rating)")
    store = TableStore(spark, scratch_path(spark, "evaluation"))
    store.overwrite(latest_products(ratings), "held_out")
    held = store.read("held_out")
    known = ratings.join(held, ["user_id", "item_id"], "left_anti")
    users, items = (E.id_dictionary(known, f"{kind}_id", f"{kind}_id", f"{kind}_idx") for kind in ("user", "item"))
    store.overwrite(E.index_ratings(known.drop("time"), users, items), "known_ratings")
    indexed = store.read("known_ratings")
    counts = held.agg(F.count(F.lit(1)).alias("n_users")).crossJoin(  # one row each
        indexed.agg(F.count(F.lit(1)).alias("n_train")))
    if indexed.isEmpty():
        return counts.select("n_users", "n_train", *[F.lit(None).cast("double").alias(c)
                                                     for c in ("hit_rate", "baseline_hit_rate")])
    model = Fz.train_als(E.rating_triples(indexed))
    asked = (held.join(users.select("user_id", "user_idx"), "user_id")
             .join(items.select("item_id", F.col("item_idx").alias("target_idx")), "item_id")
             .join(indexed.groupBy("user_idx").agg(F.collect_set("item_idx").alias("skip")), "user_idx")
             .join(Fz.user_factors(model), "user_idx").select("user_idx", "target_idx", "skip", "factors"))
    store.overwrite(asked, "asked")
    asked = store.read("asked")
    # Indices follow the number of ratings, so an item's index counts the more popular ones.
    popular = F.col("target_idx") - F.size(F.filter("skip", lambda i: i < F.col("target_idx")))
    hits = asked.join(Fz.items_ahead(asked, Fz.item_factors(model), enough=k), "user_idx").agg(
        F.count_if(F.col("better") < k).alias("hits"), F.count_if(popular < k).alias("baseline"))
    share = {"hit_rate": F.col("hits"), "baseline_hit_rate": F.col("baseline")}
    return counts.crossJoin(hits).select("n_users", "n_train", *[
        F.when(F.col("n_users") > 0, c / F.col("n_users")).alias(name) for name, c in share.items()])


SETTINGS = [(rank, reg) for rank in (10, 50) for reg in (0.01, 0.1, 1.0)]


def tune_settings(reviews: DataFrame, store: TableStore, settings: list[tuple[int, float]] | None = None) -> DataFrame:
    """Compare settings by their hold-out error and store the best as ``model_settings``."""
    compared = Fz.compare_settings(*_holdout_triples(reviews), settings or SETTINGS)
    best = compared.where("best")
    if not best.isEmpty():
        store.overwrite(best, "model_settings")
    return compared


def tune_factorisation(spark: SparkSession, tables: str) -> DataFrame:
    """The hold-out error of every default setting; the best one is stored for later training."""
    return tune_settings(TableFolder(spark, tables).reviews(), TableStore(spark, scratch_path(spark, "tuning")))


def als_time_holdout_rmse(spark: SparkSession, tables: str, share: float = 0.9) -> DataFrame:
    """Hold-out error when the model is trained on the past and tested on the future.

    The cutoff is the approximate ``share`` quantile of review time
    (``percentile_approx``, computed in one distributed pass); ratings up to
    it train, later ones test.  A global cutoff needs no per-reviewer window,
    so a reviewer with a huge history does not land in one task.
    """
    reviews = TableFolder(spark, tables).reviews()
    users = E.user_dictionary(reviews)
    items = E.item_dictionary(reviews)
    rows = (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
                          & F.col("overall").isNotNull() & ~F.isnan("overall")
                          & F.col("unixReviewTime").isNotNull())
            .select(F.col("reviewerID").alias("user_id"), F.col("asin").alias("item_id"),
                    F.col("overall").alias("rating"), "unixReviewTime"))
    indexed = skew_join(rows, items.select("item_id", "item_idx"), ["item_id"],
                        hot=hot_keys_from_counts(items, ["item_id"], "n_ratings"))
    indexed = skew_join(indexed, users.select("user_id", "user_idx"), ["user_id"],
                        hot=hot_keys_from_counts(users, ["user_id"], "n_ratings"))
    cutoff = rows.agg(F.percentile_approx("unixReviewTime", share)).first()[0]
    if cutoff is None:
        return spark.createDataFrame([], "n_train bigint, n_test bigint, "
                                         "baseline_rmse double, rmse double")
    triples = indexed.select("user_idx", "item_idx", "rating",
                             (F.col("unixReviewTime") > F.lit(cutoff)).alias("_later"))
    return Fz.holdout_rmse(triples, F.col("_later"))
