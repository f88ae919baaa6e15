"""What the corpus pipeline and its operators write on the way. All rows are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recflow.llm.line_dedup import without_repeated_lines
from recflow.llm.mixing import mix_documents
from recflow.llm.near_dedup import one_per_group
from recflow.llm.staging import listing_staged, numbered, numbered_files

TEXTS = ["one two three four five six", "one two three four five six", "red green blue\nten more words follow here",
         "ten more words follow here", None, ""]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = tempfile.mkdtemp(prefix="case-", dir=scratch)
    rows = [(None if n == 7 else n % 20, "ab"[n % 2], TEXTS[n % 6]) for n in range(24)]
    (spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
     .write.parquet(f"{path}/documents.parquet"))
    return path


@pytest.mark.parametrize("operator", [without_repeated_lines, one_per_group, mix_documents])
def test_documents_in_files_need_no_copy(spark, folder, operator):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = numbered_files(docs)
    assert rows.select("_row").distinct().count() == docs.count()
    with listing_staged() as made:
        got = operator(docs, rows).groupBy("text").count()
    assert not any("/documents-by-line-" in path or "/documents-to-" in path for path in made)
    assert sorted(map(str, got.collect())) == sorted(map(str, operator(docs).groupBy("text").count().collect()))
    assert numbered(docs, "copy").columns == rows.columns


def test_whole_documents_stay_where_few_are_copies(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4kB")  # the copies' row numbers are less, all that leads to them is more
    try:
        plan = one_per_group(docs, numbered_files(docs))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "LeftAnti" in plan and "Exchange hashpartitioning(_row" not in plan


def test_tables_of_finished_stages_go(spark, folder, monkeypatch):
    def stage(spark, docs, sf_dir):
        seen.append(docs.inputFiles()[0])
        return numbered(docs, "on-the-way").select("_kept.*").withColumn("n", F.lit(len(seen)))

    seen = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stage) for name in ("a", "b", "c")])
    assert corpus_pipeline.run(spark, folder).count() == 24
    assert spark.read.parquet(seen[0]).count() > 0 and spark.read.parquet(seen[2]).count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(seen[1])
