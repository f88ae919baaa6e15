"""Table store semantics and streaming jobs across batches and restarts."""

import os
import tempfile

import pandas as pd
import pytest

from recflow.sources.schemas import LINE_SCHEMA, REQUEST_SCHEMA
from recflow.sources.store import TableStore, export_json

ONCE = {"availableNow": True}


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="case-", dir=scratch)


def test_overwrite_keeps_one_copy(spark, folder):
    store = TableStore(spark, folder)
    df = spark.range(5).withColumnRenamed("id", "x")
    store.overwrite(df, "t")
    store.overwrite(df.where("x < 3"), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2]


def test_append_is_idempotent_per_batch(spark, folder):
    store = TableStore(spark, folder)
    store.append(spark.range(3), "log", 0)
    store.append(spark.range(3), "log", 0)
    store.append(spark.range(2), "log", 1)
    assert store.read_log("log").count() == 5


def test_publish_is_all_or_nothing(spark, folder):
    store = TableStore(spark, folder)
    first = store.publish({"a": spark.range(1), "b": spark.range(2)})
    run = store.begin_run()
    store.write_run_table(run, "a", spark.range(10))
    assert store.current_run() == first
    assert store.read_run("a").count() == 1
    store.write_run_table(run, "b", spark.range(20))
    store.commit_run(run)
    assert store.current_run() == run
    assert (store.read_run("a").count(), store.read_run("b").count()) == (10, 20)


def test_export_json_refuses_existing_folder(spark, folder):
    path = os.path.join(folder, "out")
    export_json(spark.range(2), path)
    with pytest.raises(Exception):
        export_json(spark.range(2), path)
    assert spark.read.json(path).count() == 2


def _write_lines(spark, folder, name, lines):
    pdf = pd.DataFrame({"received_at": pd.to_datetime([t for t, _ in lines], utc=True),
                        "value": [v for _, v in lines]})
    spark.createDataFrame(pdf, LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, name))


def _write_messages(spark, folder, name, rows):
    pdf = pd.DataFrame(rows, columns=["partition", "offset", "timestamp", "value"])
    pdf["timestamp"] = pd.to_datetime(pdf["timestamp"], utc=True)
    pdf["topic"] = "product-requests"
    pdf["key"] = None
    spark.createDataFrame(pdf[[f.name for f in REQUEST_SCHEMA]], REQUEST_SCHEMA) \
        .coalesce(1).write.parquet(os.path.join(folder, name))


def test_missing_log_reads_empty_with_schema(spark, folder):
    store = TableStore(spark, folder)
    df = store.read_log("never_written", LINE_SCHEMA)
    assert df.count() == 0 and df.columns == ["received_at", "value", "batch_id"]
