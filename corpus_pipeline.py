"""From raw documents to tokens for training, in five stages.

Each stage works on everything the one before kept.  Its result is written to
the session's shared folder and read again, so a lost executor never sends the
job back further than one stage.  What a stage read and wrote on the way is deleted
when its result is there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.line_dedup import without_repeated_lines
from recflow.llm.mixing import mix_documents
from recflow.llm.near_dedup import one_per_group
from recflow.llm.pieces import encode_texts, load_model
from recflow.llm.quality import passing_documents
from recflow.llm.staging import drop_staged, listing_staged, numbered_files, staged


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words and tokens look like ordinary prose."""
    return passing_documents(docs, load_model())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return without_repeated_lines(docs, numbered_files(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_per_group(docs, numbered_files(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mix_documents(docs, numbered_files(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document in the mix."""
    return encode_texts(docs, load_model())


STAGES = [
    ("quality rules", reject_poor_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    source: list[str] = []
    for name, stage in STAGES[:-1]:
        with listing_staged() as made:
            docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        drop_staged(spark, source + made[:-1])
        source = made[-1:]
    return STAGES[-1][1](spark, docs, sf_dir)
