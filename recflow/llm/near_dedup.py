"""Near duplicates by an exact join on word n-grams.

Every document is the set of its n-grams.  The work runs in three passes over
packed arrays, not rows of single n-grams:

1. n-grams are dealt out by hash, and those that only one document has are
   dropped after counting: no other document can share them;
2. what is left goes back to its document and is ordered by how many documents
   have it, rarest first.  A document without a shared n-gram among its first
   few cannot be similar to any other and is done;
3. the others are grouped by these first n-grams, and each group is compared
   in memory behind length, positional and suffix filters.

Equal sets are represented by one document, so a large group of copies is one
member of its group.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.sets import SetGroup, compare_units, components, in_blocks, list_array, prefix_sizes, runs
from recflow.llm.staging import numbered, staged
from recflow.llm.words import chunks, mix, split_words, windows

NGRAM_WORDS = 5
PERCENT = 80
NO_ID = -(1 << 63)  # stands for a null document id

_U64 = np.uint64
# A bucket's documents, how many n-grams of each follow, and those n-grams; ``seen`` counts
# the documents that have each.  ``all_docs``, ``ids`` and ``sizes`` announce whole documents.
# A document goes by the number of its row, as ids may be null or repeated.
PACKED = ("bucket int, docs array<long>, counts array<int>, ngrams array<long>, seen array<int>, "
          "all_docs array<long>, ids array<long>, sizes array<int>")
SETS = ("doc bigint, id bigint, size int, prefix int, shared array<long>, whole boolean, sign_a bigint, "
        "sign_b bigint")


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(values.astype(_U64)) % _U64(buckets)).astype(np.int64)


def _pack(bucket, doc, ngram, seen, all_docs, ids, sizes, all_bucket, buckets) -> pa.RecordBatch:
    """A row per bucket; the first five arrays are sorted by bucket, then document."""
    edges = np.arange(buckets + 1)
    first = runs(bucket, doc) if len(doc) else np.zeros(0, np.int64)
    at = np.searchsorted(bucket, edges)
    order = np.argsort(all_bucket, kind="stable")
    announced = np.searchsorted(all_bucket[order], edges)
    docs = np.searchsorted(first, at)
    columns = [pa.array(edges[:-1], pa.int32()), list_array(doc[first], docs),
               list_array(np.diff(np.append(first, len(doc))).astype(np.int32), docs),
               list_array(ngram.view(np.int64), at),
               list_array(seen, at if len(seen) else np.zeros(buckets + 1, np.int64)),
               list_array(all_docs[order], announced), list_array(ids[order], announced),
               list_array(sizes[order].astype(np.int32), announced)]
    batch = pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PACKED.split(", ")])
    return batch.filter(pa.array((np.diff(at) > 0) | (np.diff(announced) > 0)))


def _gathered(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """All packed rows of a partition as flat arrays, with a document for every n-gram."""
    parts = [{c: b.column(c).flatten().to_numpy(zero_copy_only=False) for c in b.schema.names[1:]}
             for b in batches]
    if not parts:
        return {}
    flat = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
    flat["doc"] = np.repeat(flat.pop("docs"), flat.pop("counts"))
    return flat


def _ngrams(words: int, buckets: int) -> Callable:
    """Pass 1: the distinct n-grams of each document, dealt out by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text", 4 << 20):
                docs = rows.column("doc").to_numpy()
                found, owners, before = [], [], 0
                for part in chunks(rows, "text"):
                    split = split_words(part.column("text"), fold_case=True)
                    ngram, owner = windows(split.hashes, split.bounds, words)
                    found.append(ngram)
                    owners.append(owner + before)
                    before += part.num_rows
                ngram, owner = np.concatenate(found), np.concatenate(owners)
                bucket = (ngram >> _U64(40)) % _U64(buckets)
                # Bucket, document and the n-gram's low bits: one sort finds repeats, too.
                key = (bucket << _U64(46)) | (owner.astype(_U64) << _U64(30)) | (ngram & _U64((1 << 30) - 1))
                order = np.argsort(key)
                ngram, owner, bucket = ngram[order], owner[order], bucket[order].astype(np.int64)
                new = runs(ngram, owner) if len(ngram) else np.zeros(0, np.int64)
                ngram, owner, bucket = ngram[new], owner[new], bucket[new]
                yield _pack(bucket, docs[owner], ngram, np.zeros(0, np.int32), docs,
                            rows.column("id").to_numpy(), np.bincount(owner, minlength=len(docs)),
                            _bucket(docs, buckets), buckets)
    return run


def _shared(buckets: int) -> Callable:
    """Pass 2: drop n-grams of one document; send the rest back with their count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = _gathered(batches)
        if not flat:
            return
        ngram, doc = flat["ngrams"].view(_U64), flat["doc"]
        order = np.argsort(ngram)
        ngram, doc = ngram[order], doc[order]
        first = runs(ngram)
        seen = np.diff(np.append(first, len(ngram)))
        seen = np.repeat(seen, seen)
        some = seen > 1
        ngram, doc, seen = ngram[some], doc[some], seen[some].astype(np.int32)
        bucket = _bucket(doc, buckets)
        order = np.lexsort((doc, bucket))
        yield _pack(bucket[order], doc[order], ngram[order], seen[order], flat["all_docs"],
                    flat["ids"], flat["sizes"], _bucket(flat["all_docs"], buckets), buckets)
    return run


def _ranked(percent: int) -> Callable:
    """Pass 3: each document's shared n-grams, rarest first, if its prefix has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = _gathered(batches)
        if not flat or not len(flat["all_docs"]):
            return
        docs, at = np.unique(flat["all_docs"], return_index=True)
        sizes = flat["sizes"][at].astype(np.int64)
        ngram, owner = flat["ngrams"].view(_U64), np.searchsorted(docs, flat["doc"])
        order = np.lexsort((ngram, flat["seen"], owner))
        ngram, owner = ngram[order], owner[order]
        count = np.bincount(owner, minlength=len(docs))
        # N-grams of its own come first in a document's order.
        prefix = np.clip(prefix_sizes(sizes, percent) - (sizes - count), 0, count)
        sums = [np.append(_U64(0), np.cumsum(mix(ngram ^ _U64(seed)))) for seed in (1, 2)]
        ends = np.append(0, np.cumsum(count))
        signs = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
        sent = prefix > 0
        keep = sent[owner]
        columns = [docs, flat["ids"][at], sizes.astype(np.int32), prefix.astype(np.int32),
                   list_array(ngram[keep].view(np.int64), np.append(0, np.cumsum(count * sent))),
                   (count == sizes) & sent, *signs]
        table = pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                           [c.split()[0] for c in SETS.split(", ")])
        for first in range(0, len(docs), 2000):
            yield table.slice(first, 2000)
    return run


def _links(percent: int) -> Callable:
    def compare(rows: pa.Table) -> pa.RecordBatch:
        root = SetGroup(rows, percent).components()
        docs = rows["doc"].to_numpy()
        moved = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(docs[moved]), pa.array(docs[root[moved]])],
                                          ["a", "b"])
    return compare


def duplicate_groups(documents: DataFrame, words: int = NGRAM_WORDS,
                     percent: int = PERCENT) -> DataFrame:
    """Link documents whose n-gram sets are similar and find the connected groups.

    Needs ``doc_id`` (whole numbers) and ``text``; other columns are ignored.
    Words are compared with A-Z in lower case.  A text with fewer words than an
    n-gram is one n-gram; one without words, or null, is linked with nothing.
    Two documents are linked from a Jaccard similarity of ``percent`` upwards.
    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``
    (smallest ``doc_id`` of the group) for every row.  Rows whose ``doc_id`` is
    null or repeated are separate documents; null counts as the smallest id.
    """
    rows = numbered(documents.select("doc_id", "text"), "documents-to-group").select("_row", "_kept.*")
    return _by_id(_row_groups(rows, words, percent))


def _row_groups(rows: DataFrame, words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc`` (from ``_row``), ``id``, ``size`` and ``first``, the ``id`` and ``doc`` its group starts with."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select(F.col("_row").alias("doc"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    dealt = keyed.mapInArrow(_ngrams(words, buckets), PACKED).repartitionById(buckets, F.col("bucket"))
    returned = dealt.mapInArrow(_shared(buckets), PACKED).repartitionById(buckets, F.col("bucket"))
    sets = staged(returned.mapInArrow(_ranked(percent), SETS), "ngram-sets")

    signed = sets.where("whole").select("doc", "size", "sign_a", "sign_b")
    first = signed.groupBy("size", "sign_a", "sign_b").agg(F.min("doc").alias("b"))
    copies = staged(signed.join(first, ["size", "sign_a", "sign_b"]).where("doc <> b")
                    .select(F.col("doc").alias("a"), "b"), "equal-sets")

    start = (sets.where("prefix > 0").select("doc", F.explode(F.slice("shared", 1, F.col("prefix")))
                                             .alias("ngram"))
             .join(copies.select(F.col("a").alias("doc")), "doc", "left_anti"))
    meets = (start.groupBy("ngram").agg(F.min("doc").alias("b"), F.count(F.lit(1)).alias("n"))
             .where("n > 1"))
    maybe = start.join(meets, "ngram").select(F.col("doc").alias("a"), "b")
    units = staged(in_blocks(components(maybe, "candidates")), "candidate-groups")
    members = sets.join(units, F.col("doc") == F.col("node")).select("doc", "size", "prefix", "shared",
                                                                     "unit")
    links = compare_units(members, ["size", "doc"], _links(percent), "a long, b long")
    groups = components(links.unionByName(copies), "duplicates")
    grouped = staged(sets.select("doc", "id", "size").join(groups, F.col("doc") == F.col("node"), "left")
                     .select("doc", "id", "size", "root"), "grouped-documents")
    starts = (grouped.where("root is not null").groupBy(F.col("root").alias("_root"))
              .agg(F.min(F.struct("id", "doc")).alias("_first")))
    linked = grouped.where("root is not null").join(starts, F.col("root") == F.col("_root"))
    return (linked.select("doc", "id", "size", F.col("_first").alias("first"))
            .unionByName(grouped.where("root is null")
                         .select("doc", "id", "size", F.struct("id", "doc").alias("first"))))


def _by_id(groups: DataFrame) -> DataFrame:
    def number(key: Column) -> Column:
        return F.when(key != NO_ID, key)

    return groups.select(number(F.col("id")).alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
                         number(F.col("first.id")).alias("component_id"))


def one_per_group(documents: DataFrame, rows: DataFrame | None = None, **options) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group; of rows that share it, one.

    ``rows`` is :func:`numbered_files` of ``documents`` if files hold them; others are copied to number them.
    """
    rows = numbered(documents, "documents-to-group") if rows is None else rows
    groups = _row_groups(rows.select("_row", "_kept.doc_id", "_kept.text"), **options)
    # Stored first, so that their number is known and whole texts don't travel to meet a few rows.
    later = staged(groups.where("doc <> first.doc").select(F.col("doc").alias("_row")), "later-copies")
    return rows.join(later, "_row", "left_anti").select("_kept.*")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word n-grams."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    # Files are read once and in their own order, so their rows need no copy to be numbered.
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    return _by_id(_row_groups(rows, words=4, percent=85))
