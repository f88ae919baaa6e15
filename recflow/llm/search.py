"""Exact ranked search: the documents that match each of many texts best.

Documents and queries are sparse vectors over terms, and a score is their inner
product in whole numbers.  Every task arranges its documents in ball trees: each
node knows the centre of its documents and the distance to the farthest.  No
document of a node can score more than the centre does, plus that distance times
the query's length.  A query looks into the most promising node first and stops
when no node left can beat its worst result so far.  Scores are computed exactly
at the leaves, so rounding in the bounds, which are widened for it, never
changes a result.

Only terms of the queries matter, so a document is stored as the few it shares
with them.  Queries are taken in blocks of bounded size; every block meets all
documents.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from recflow.llm.sets import list_array, runs
from recflow.llm.staging import staged
from recflow.llm.words import chunks, split_words

MOST = 50
BLOCK_TEXTS, BLOCK_BYTES = 1000, 1 << 20  # queries handled together
LEAF = 64  # documents compared one by one
TREE_DOCUMENTS, TREE_TERMS = 4096, 1 << 20  # in one tree
NO_ID = -(1 << 63)  # stands for a null document id

# ASCII letters and digits, and every byte of a character beyond ASCII.
_IN_TERM = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


@dataclass
class Queries:
    """The terms of a block of texts: ``terms`` (hashes, sorted) and, per text, places in them."""

    terms: np.ndarray
    wanted: list[np.ndarray]
    weights: list[np.ndarray] | None = None


def _queries(texts: list[str | None]) -> Queries:
    split = split_words(pa.array(texts, pa.string()), fold_case=True, inside=_IN_TERM)
    terms, place = np.unique(split.hashes, return_inverse=True)
    return Queries(terms, [np.unique(place[a:b]) for a, b in zip(split.bounds[:-1], split.bounds[1:])])


def _vectors(terms: np.ndarray) -> Callable:
    """Each document's number of terms, and the asked ones with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                split = split_words(rows.column("text"), fold_case=True, inside=_IN_TERM)
                at = np.minimum(np.searchsorted(terms, split.hashes), len(terms) - 1)
                known = np.flatnonzero(terms[at] == split.hashes)
                owner = np.searchsorted(split.bounds[1:], known, side="right")
                key = np.sort(owner * len(terms) + at[known])
                first = runs(key) if len(key) else key
                counts = np.diff(np.append(first, len(key)))
                owner, term = np.divmod(key[first], len(terms))
                bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(split.bounds)),
                     list_array(term.astype(np.int32), bounds), list_array(counts.astype(np.int32), bounds)],
                    ["id", "size", "terms", "counts"])
    return run


class Vectors:
    """Sparse vectors of whole numbers: ``term`` and ``value`` of vector ``i`` lie in ``bounds[i:i + 2]``."""

    def __init__(self, term: np.ndarray, value: np.ndarray, bounds: np.ndarray):
        self.term, self.value, self.bounds = term, value, bounds

    def take(self, which: np.ndarray) -> Vectors:
        sizes = self.bounds[which + 1] - self.bounds[which]
        bounds = np.append(0, np.cumsum(sizes))
        where = np.arange(bounds[-1]) + np.repeat(self.bounds[which] - bounds[:-1], sizes)
        return Vectors(self.term[where], self.value[where], bounds)

    def dot(self, other: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Inner products of the vectors ``first`` to ``last`` with a full one, in its type."""
        bounds = self.bounds[first:None if last is None else last + 1]
        part = slice(bounds[0], bounds[-1])
        sums = np.append(other[:1] * 0, np.cumsum(self.value[part] * other[self.term[part]]))
        return np.diff(sums[bounds - bounds[0]])


class BallTree:
    """Documents halved again and again, each part with its centre and radius."""

    def __init__(self, ids: np.ndarray, vectors: Vectors, terms: int):
        self.start, self.end, self.below = [], [], []
        centres, self.radii = [], []
        order, waiting = np.arange(len(ids)), [(0, len(ids), None)]
        while waiting:
            first, last, parent = waiting.pop()
            node, mine = len(self.start), vectors.take(order[first:last])
            if parent is not None:
                self.below[parent].append(node)
            centre = np.bincount(mine.term, mine.value, terms) / (last - first)
            far = self._distances(mine, centre)
            self.start.append(first)
            self.end.append(last)
            self.below.append([])
            centres.append(centre)
            self.radii.append(far.max())
            if last - first > LEAF:
                # Halve along the line between two vectors that lie far apart.
                one = self._full(mine, far.argmax(), terms)
                other = self._full(mine, self._distances(mine, one).argmax(), terms)
                order[first:last] = order[first:last][np.argsort(mine.dot(one - other), kind="stable")]
                middle = (first + last) // 2
                waiting += [(first, middle, node), (middle, last, node)]
        self.centres, self.radii = np.array(centres), np.array(self.radii)
        self.ids, self.vectors = ids[order], vectors.take(order)

    @staticmethod
    def _full(vectors: Vectors, which: int, terms: int) -> np.ndarray:
        part = slice(vectors.bounds[which], vectors.bounds[which + 1])
        return np.bincount(vectors.term[part], vectors.value[part], terms).astype(float)

    @staticmethod
    def _distances(vectors: Vectors, point: np.ndarray) -> np.ndarray:
        squares = np.append(0.0, np.cumsum(vectors.value.astype(float) ** 2))[vectors.bounds]
        inside = np.diff(squares) - 2 * vectors.dot(point) + point @ point
        # Rounding grows with the sums, not with the difference that is left of them.
        return np.sqrt(np.maximum(inside, 0) + 1e-9 * (squares[-1] + point @ point))

    def search(self, wanted: np.ndarray, weights: np.ndarray, full: np.ndarray,
               best: tuple[np.ndarray, np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, best first) with what this tree adds to it.

        ``full`` holds ``weights`` at the places ``wanted`` and 0 elsewhere.
        """
        length = math.sqrt(float(weights @ weights))
        bounds = (self.centres[:, wanted] @ weights + self.radii * length) * (1 + 1e-9) + 1
        scores, ids = best
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            least = scores[-1] if len(scores) == most else 1
            if -bound < least:
                break
            for child in self.below[node]:
                heapq.heappush(nodes, (-bounds[child], child))
            if not self.below[node]:
                first, last = self.start[node], self.end[node]
                found = self.vectors.dot(full, first, last)
                good = np.flatnonzero(found >= least)
                if len(good):
                    scores = np.append(scores, found[good])
                    ids = np.append(ids, self.ids[first:last][good])
                    order = np.lexsort((ids, -scores))[:most]
                    scores, ids = scores[order], ids[order]
        return scores, ids


def _trees(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[BallTree]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        size = batch.column("size").to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        term = batch.column("terms").flatten().to_numpy()
        bounds = np.append(0, np.cumsum(np.asarray(batch.column("terms").value_lengths())))
        # Many repeats of a term count little more than a few, and less in a long document.
        value = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(size, np.diff(bounds)))
        every, first = Vectors(term, value, bounds), 0
        while first < len(ids):
            last = int(np.searchsorted(bounds, bounds[first] + TREE_TERMS, side="right")) - 1
            last = min(max(last, first + 1), first + TREE_DOCUMENTS, len(ids))
            yield BallTree(ids[first:last], every.take(np.arange(first, last)), terms)
            first = last


def _search(queries, most: int) -> Callable:
    """The best documents of a partition for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = queries.value
        best = [(np.zeros(0, np.int64),) * 2 for _ in asked.wanted]
        full = np.zeros(len(asked.terms), np.int64)
        for tree in _trees(batches, len(full)):
            for n, (wanted, weights) in enumerate(zip(asked.wanted, asked.weights)):
                full[wanted] = weights
                best[n] = tree.search(wanted, weights, full, best[n], most)
                full[wanted] = 0
        for n, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), n, np.int32)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])
    return run


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items, a bounded number at a time; a very long text is a block of its own."""
    block, size = [], 0
    for row in items.toLocalIterator():
        length = len(row.text or "")
        if block and (len(block) == BLOCK_TEXTS or size + length > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def _best_of_block(keyed: DataFrame, queries: Queries, most: int) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``score`` for the queries of one block."""
    spark = keyed.sparkSession
    terms = spark.sparkContext.broadcast(queries.terms)
    vectors = staged(keyed.mapInArrow(lambda batches: _vectors(terms.value)(batches),
                                      "id long, size long, terms array<int>, counts array<int>"), "term-vectors")
    documents, words = vectors.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    seen = np.zeros(len(queries.terms), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        seen[row.term] = row["count"]  # a row per term of the queries at most
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in seen.tolist()],
                      np.int64)
    queries.wanted = [wanted[seen[wanted] > 0] for wanted in queries.wanted]
    queries.weights = [weight[wanted] for wanted in queries.wanted]
    length = F.expr(f"50 + (50 * size * {documents}) div {words or 1}")
    found = (vectors.where(F.size("terms") > 0).withColumn("size", length)
             .mapInArrow(_search(spark.sparkContext.broadcast(queries), most), "query int, id long, score long"))
    best_first = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def best_documents(documents: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` (whole numbers), ``items`` has ``item_id``,
    and both have ``text``; other columns are ignored.  Terms are runs of ASCII
    letters and digits and of any characters beyond ASCII, with A-Z in lower
    case.  Rare terms weigh more.  Equal scores go by ascending ``doc_id``, a
    null one first.  Documents and items without terms, or without common ones,
    give no rows.  Rows with the same id are separate documents or items.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    result = None
    for block in _blocks(items.select("item_id", "text")):
        queries = _queries([row.text for row in block])
        if not len(queries.terms):
            continue
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(block)],
                                      f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = (_best_of_block(keyed, queries, most).join(F.broadcast(names), "query")  # a block at most
                 .select("item_id", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "score"))
        result = found if result is None else result.unionByName(found)
    if result is None:
        kind = items.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return result


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of ``documents`` that come closest to each item of ``benchmark``."""
    documents, items = (spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
                        for name in ("documents", "benchmark"))
    return best_documents(documents, items)
