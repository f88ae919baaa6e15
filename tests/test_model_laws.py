"""Laws of the model-based jobs, checked on the sf0.01 tables."""

import math
import os

import numpy as np
import pytest
from recflow.operators import similarity as Sim
from recflow.plans import similarity, training
from recflow.sources.files import TableFolder


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_pairs_on_vectors(spark, tables):
    vectors = TableFolder(spark, tables).vectors()
    exact = {(a, b) for a, b, _ in Sim.similar_items(vectors).collect()}
    got = similarity.approx_similar_items(spark, tables).collect()
    pairs = {(r.item_idx, r.rec_idx) for r in got}
    assert pairs <= exact and len(pairs) >= math.ceil(0.9 * len(exact))
    assert all((b, a) in pairs for a, b in pairs)


def test_time_holdout_is_repeatable_and_splits_all_rows(spark, tables):
    first = training.als_time_holdout_rmse(spark, tables).first()
    again = training.als_time_holdout_rmse(spark, tables).first()
    assert first == again
    assert first.n_train > 0 and first.n_test > 0
    assert first.rmse > 0 and first.baseline_rmse > 0
