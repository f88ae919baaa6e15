"""Physical-plan checks: pushdown, pruning, no row-wise Python, bounded top-k."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from recflow.operators import stats as St
from recflow.plans import statistics
from recflow.sources.files import TableFolder


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = statistics.monthly_item_statistics(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(asin), IsNotNull(unixReviewTime)]" in plan
    assert "ReadSchema: struct<asin:string,overall:double,unixReviewTime:bigint>" in plan


def test_top_per_category_limits_before_the_shuffle(spark, data_root):
    df = statistics.top_rated_items_by_category(spark, os.path.join(data_root, "sf0.01"))
    assert "WindowGroupLimit" in plan_of(df)


def test_top_n_is_a_bounded_sort(spark, data_root):
    df = statistics.most_popular_items(spark, os.path.join(data_root, "sf0.01"))
    assert "TakeOrderedAndProject" in plan_of(df)


def test_no_row_wise_python_udfs(spark, data_root):
    t = TableFolder(spark, os.path.join(data_root, "sf0.01"))
    for df in [statistics.catalog_with_statistics(spark, t.folder),
               statistics.top_rated_items_by_category(spark, t.folder)]:
        assert "BatchEvalPython" not in plan_of(df)


def test_full_ranking_has_no_unpartitioned_window_over_rows(spark, data_root):
    means = St.item_mean_rating(
        TableFolder(spark, os.path.join(data_root, "sf0.01")).reviews()
        .select(F.col("asin").alias("item_id"), F.col("overall").alias("rating")))
    ranked = St.top_rated_items(means)
    plan = plan_of(ranked)
    # Positions come from partition offsets: no row_number over the items.
    assert "row_number" not in plan
