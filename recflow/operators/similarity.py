"""Cosine similarity between item vectors.

All-pairs similarity is quadratic in both work and output, so it is done in
blocks.  Usable vectors are hashed into ``nblocks`` blocks of at most about
``block_size`` vectors (per vector length, since vectors of different
lengths never pair).  Every vector is sent to the ``nblocks`` block pairs it
takes part in, so large blocks keep the shuffle small.  Each block pair is one
group, which a NumPy kernel scores in tiles of ``tile`` vectors a side: a task
holds two blocks of vectors and one tile of scores, whatever the data.

With ``top_k`` each group keeps only its k best partners per item (score
descending, partner id ascending), and a per-item ``row_number`` over those
candidates gives the exact global top-k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.functions.columns import cosine, usable_vector

BLOCK_SIZE = 32_768  # vectors that travel together
TILE = 2048  # vectors a side of one score matrix
FEW = 1 / 64  # share of a tile's pairs that are scored one by one
SIGNED = 256  # vectors whose signatures are made together
ASKING = 4096  # items whose whole lists are made in one group
LIST_PAIRS = 1 << 21  # pairs scored at a time for whole lists

EDGE_SCHEMA = T.StructType([
    T.StructField("item_idx", T.LongType()),
    T.StructField("rec_idx", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def usable_vectors(vectors: DataFrame, id_col: str = "item_idx",
                   vec_col: str = "features") -> DataFrame:
    """``(item_idx, features)`` rows that can take part in a pair."""
    v = F.col(vec_col).cast("array<double>")
    return (vectors.select(F.col(id_col).cast("long").alias("item_idx"), v.alias("features"))
            .where(usable_vector(F.col("features"))))


def score_pairs(pairs: DataFrame, left: str, right: str, out: str = "score") -> DataFrame:
    """Add the cosine of two array columns, in doubles (null for a zero norm)."""
    return pairs.withColumn(out, cosine(F.col(left), F.col(right)))


def block_count(n: int, block_size: int, parallelism: int, min_block: int = 128) -> int:
    """Blocks for ``n`` vectors: at most ``block_size`` each, and enough
    block pairs to give every core work, without blocks under ``min_block``."""
    blocks = max(1, math.ceil(n / block_size))
    while blocks * (blocks + 1) // 2 < 2 * parallelism and n / (blocks + 1) >= min_block:
        blocks += 1
    return blocks


def top_per_item(src: np.ndarray, dst: np.ndarray, score: np.ndarray, k: int):
    """Keep each source's k best (score desc, destination asc) rows."""
    if len(src) == 0:
        return src, dst, score
    order = np.lexsort((dst, -score, src))
    src, dst, score = src[order], dst[order], score[order]
    starts = np.r_[0, np.flatnonzero(src[1:] != src[:-1]) + 1]
    group_start = np.repeat(starts, np.diff(np.r_[starts, len(src)]))
    keep = (np.arange(len(src)) - group_start) < k
    return src[keep], dst[keep], score[keep]


def true_cells(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.nonzero`` of a matrix with few true cells, looking at eight at a time, in the order they are stored."""
    if hit.flags.f_contiguous and not hit.flags.c_contiguous:
        return true_cells(hit.T)[::-1]
    if hit.size % 8:
        return np.nonzero(hit)
    flat = np.ascontiguousarray(hit).reshape(-1)
    cells = (np.flatnonzero(flat.view(np.uint64))[:, None] * 8 + np.arange(8)).reshape(-1)
    return np.divmod(cells[flat[cells]], hit.shape[1])


class BestPartners:
    """The ``k`` best partners of every source by the product of their vectors.

    Products come tile by tile in single precision, divided by the ``scale`` of their source
    and off by less than ``slack``.  Only those that may be among a source's best so far are
    worked out in doubles by ``exact``, which are few after the first tiles.  Partners of a
    source must come in the order of their ids, as the smaller one wins a tie.
    ``floor`` is the least product that counts.
    """

    def __init__(self, exact: Callable[[np.ndarray, np.ndarray], np.ndarray], scale: np.ndarray, slack: float,
                 ids: np.ndarray, k: int, floor: float):
        self.exact, self.scale, self.slack, self.ids, self.k = exact, scale, slack, ids, k
        self.least = np.full(len(scale), floor)
        self.best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.room = self.free = max(4 * k * len(scale), 1 << 16)

    def add(self, partners: np.ndarray, rough: np.ndarray) -> None:
        """Look at ``rough``, the products of all sources with a tile of partners."""
        bar = (np.maximum(self.least / self.scale, -2.0) - self.slack).astype(np.float32)
        hit = rough >= bar[:, None]
        if np.count_nonzero(hit) > 2 * self.k * len(bar):
            many = np.flatnonzero(np.count_nonzero(hit, axis=1) > self.k)
            # Nothing clearly below the k-th best of one tile can stay.
            kth = np.partition(rough[many], -self.k, axis=1)[:, -self.k]
            hit[many] &= rough[many] >= (kth - 2 * self.slack).astype(np.float32)[:, None]
            self.least[many] = np.maximum(self.least[many], (kth - self.slack) * self.scale[many])
        row, col = true_cells(hit)
        for at in range(0, len(row), 1 << 18):
            a, b = row[at:at + (1 << 18)], partners[col[at:at + (1 << 18)]]
            scores = self.exact(a, b)
            good = scores >= self.least[a]
            self.kept.append((a[good], self.ids[b[good]], scores[good]))
            self.free -= np.count_nonzero(good)
        if self.free < 0:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sources, ids of partners and products, best first (product descending, id ascending)."""
        if self.kept:
            source, partner, score = map(np.concatenate, zip(*self.kept))
            good = score >= self.least[source]  # which has risen since
            new = source[good], partner[good], score[good]
            self.best = top_per_item(*map(np.concatenate, zip(self.best, new)), self.k)
            source, count = np.unique(self.best[0], return_counts=True)
            full = count == self.k
            self.least[source[full]] = np.nextafter(self.best[2][np.cumsum(count)[full] - 1], np.inf)  # later ties lose
            self.kept, self.free = [], self.room
        return self.best


def tiles(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[at:at + size] for at in range(0, len(rows), size)]


def _cosines(mats: np.ndarray, norms: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = (mats[left] @ mats[right].T) / np.outer(norms[left], norms[right])
    return np.minimum(scores, 1.0, out=scores)  # rounding can carry a cosine past 1


def rough_slack(length: int) -> float:
    """More than single precision can take from or add to the product of two unit vectors."""
    return (length + 8) * 2.0 ** -22


class Cosines:
    """Cosines of pairs of vectors, in doubles.

    Where few pairs reach the threshold, single precision finds those that may, at a
    fraction of the cost, and only these are scored in full.
    """

    def __init__(self, mats: np.ndarray, norms: np.ndarray, threshold: float):
        self.mats, self.norms, self.threshold = mats, norms, threshold
        self.units = (mats / norms[:, None]).astype(np.float32)
        self.slack = rough_slack(mats.shape[1])

    def exact(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        scores = np.einsum("ij,ij->i", self.mats[a], self.mats[b]) / (self.norms[a] * self.norms[b])
        return np.minimum(scores, 1.0, out=scores)  # rounding can carry a cosine past 1

    def rough(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.units[left] @ self.units[right].T

    def above(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``left`` and ``right`` of the pairs above the threshold, and their cosines."""
        maybe = self.rough(left, right) > np.float32(self.threshold - self.slack)
        if np.count_nonzero(maybe) > maybe.size * FEW:
            scores = _cosines(self.mats, self.norms, left, right)
            li, ri = np.nonzero(scores > self.threshold)
            return li, ri, scores[li, ri]
        li, ri = np.nonzero(maybe)
        scores = self.exact(left[li], right[ri])
        keep = scores > self.threshold
        return li[keep], ri[keep], scores[keep]


def _matrix(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of doubles, and their norms."""
    mats = np.vstack(vectors.to_numpy()).astype(np.float64)
    return mats, np.sqrt(np.einsum("ij,ij->i", mats, mats))


def best_cosines(cosines: Cosines, left: list[np.ndarray], right: list[np.ndarray], same: bool, ids: np.ndarray,
                 k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best partners of each vector in the tiles ``left`` and ``right``, which may be the ``same``.

    Two tiles are multiplied once, for the partners of both.
    """
    def search(rows: np.ndarray) -> BestPartners:
        return BestPartners(lambda a, b: cosines.exact(rows[a], b), np.ones(len(rows)), cosines.slack, ids, k,
                            np.nextafter(cosines.threshold, np.inf))

    def found(rows: np.ndarray, best: BestPartners) -> pd.DataFrame:
        src, dst, score = best.result()
        return pd.DataFrame({"item_idx": ids[rows[src]], "rec_idx": dst, "score": score})

    facing = [search(cols) for cols in right]
    for i, rows in enumerate(left):
        best = facing[i] if same else search(rows)
        for j in range(i if same else 0, len(right)):
            rough = cosines.rough(rows, right[j])
            if same and i == j:
                np.fill_diagonal(rough, -np.inf)
            else:
                facing[j].add(rows, rough.T)
            best.add(right[j], rough)
        yield found(rows, best)
    if not same:
        yield from map(found, right, facing)


def _block_kernel(threshold: float, top_k: int | None, tile: int):
    def kernel(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches, ignore_index=True)
        same = key[1] == key[2]
        ids = pdf["item_idx"].to_numpy(dtype=np.int64)
        mats, norms = _matrix(pdf["features"])
        order, block = np.argsort(ids, kind="stable"), pdf["block"].to_numpy()
        left, right = (tiles(order[block[order] == k], tile) for k in key[1:])
        del pdf  # the matrix holds the vectors now
        cosines = Cosines(mats, norms, threshold)
        if top_k:
            yield from best_cosines(cosines, left, right, same, ids, top_k)
            return
        for i, rows in enumerate(left):
            for j, cols in enumerate(right):
                if same and j < i:
                    continue
                li, ri, s = cosines.above(rows, cols)
                if same and i == j:
                    once = li < ri
                    li, ri, s = li[once], ri[once], s[once]
                a, b = ids[rows[li]], ids[cols[ri]]
                yield pd.DataFrame({"item_idx": np.append(a, b), "rec_idx": np.append(b, a), "score": np.append(s, s)})
    return kernel


def similar_items(vectors: DataFrame, threshold: float = 0.4, top_k: int | None = None,
                  block_size: int = BLOCK_SIZE, tile: int = TILE) -> DataFrame:
    """All ordered pairs of different usable vectors with cosine > threshold.

    ``vectors`` has ``item_idx`` and ``features`` (array of numbers).  Both
    directions of a pair appear with the same score.  With ``top_k`` only
    each item's k best pairs are kept, with a ``rank`` column.
    """
    usable = usable_vectors(vectors).withColumn("dim", F.size("features"))
    single = F.col("features").cast("array<float>")
    n, exact = usable.agg(F.count(F.lit(1)), F.bool_and(single.cast("array<double>") == F.col("features"))).first()
    if exact:  # single precision holds every vector as it is, in half the room
        usable = usable.withColumn("features", single)
    nblocks = block_count(n, block_size, vectors.sparkSession.sparkContext.defaultParallelism)
    blocked = usable.withColumn(
        "block", F.pmod(F.xxhash64("item_idx"), F.lit(nblocks)).cast("int"))
    spread = (blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nblocks - 1))))
              .withColumn("lo", F.least("block", "other"))
              .withColumn("hi", F.greatest("block", "other"))
              .drop("other"))
    edges = spread.groupBy("dim", "lo", "hi").applyInPandas(
        _block_kernel(threshold, top_k, tile), EDGE_SCHEMA)
    if top_k is None:
        return edges
    w = Window.partitionBy("item_idx").orderBy(F.col("score").desc(), F.col("rec_idx").asc())
    return (edges.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_k)
            .select("item_idx", F.col("rank").cast("int"), "rec_idx", "score"))


def meeting_groups(left: DataFrame, right: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Deal two tables of ``id`` and ``vector`` into groups where all of one meet all of the other.

    The result adds ``asks`` (true for rows of ``left``) and the group's ``dim``,
    ``lo`` and ``hi``.  Every pair of rows with vectors of one length meets in
    exactly one group.  There are as many groups as keep all cores at work,
    unless they would be very small; for that the larger table is split, as the
    other one is copied to every part.  Rows of ``left`` may name ids of ``right``
    to ``skip``; each group gets those that it holds.  Further columns of ``left``
    come along, null in rows of ``right``.
    """
    n_left, n_right = left.count(), right.count()
    cores = left.sparkSession.sparkContext.defaultParallelism
    lefts, rights = (max(1, math.ceil(n / block_size)) for n in (n_left, n_right))
    if n_left > n_right:
        lefts = max(lefts, min(math.ceil(n_left / 128), math.ceil(2 * cores / rights)))
    else:
        rights = max(rights, min(math.ceil(n_right / 128), math.ceil(2 * cores / lefts)))
    none = F.array().cast("array<int>")

    def block(key: Column, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        mine, others = (lefts, rights) if asks else (rights, lefts)
        own, spread = block(F.col("id"), mine), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        skip = F.col("skip") if "skip" in rows.columns else none
        more = [c for c in rows.columns if c not in ("id", "vector", "skip")] if asks else []
        rows = rows.select("id", "vector", *more, F.lit(asks).alias("asks"), F.size("vector").alias("dim"),
                           skip.alias("skip"), (own if asks else spread).alias("lo"), (spread if asks else own).alias("hi"))
        return rows.withColumn("skip", F.filter("skip", lambda i: block(i, rights) == F.col("hi"))) if asks else rows

    return dealt(left, True).unionByName(dealt(right, False), allowMissingColumns=True)


def _asked_kernel(threshold: float, tile: int):
    def kernel(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches, ignore_index=True)
        ids, asks = pdf["id"].to_numpy(dtype=np.int64), pdf["asks"].to_numpy(dtype=bool)
        cosines = Cosines(*_matrix(pdf["vector"]), threshold)
        for rows in tiles(np.flatnonzero(asks), tile):
            for cols in tiles(np.flatnonzero(~asks), tile):
                li, ri, scores = cosines.above(rows, cols)
                pairs = pd.DataFrame({"item_idx": ids[rows[li]], "rec_idx": ids[cols[ri]], "score": scores})
                yield pairs[pairs["item_idx"] != pairs["rec_idx"]]
    return kernel


def similar_to(vectors: DataFrame, wanted: DataFrame, threshold: float = 0.4,
               block_size: int = BLOCK_SIZE, tile: int = TILE) -> DataFrame:
    """The pairs of :func:`similar_items` whose ``item_idx`` is in ``wanted``.

    Only the wanted vectors are compared with the others, so the work grows
    with how many are asked for, not with the square of all.
    """
    usable = usable_vectors(vectors).select(F.col("item_idx").alias("id"), F.col("features").alias("vector"))
    ids = wanted.select(F.col("item_idx").cast("long").alias("id")).distinct()
    return (meeting_groups(usable.join(ids, "id", "left_semi"), usable, block_size)
            .groupBy("dim", "lo", "hi").applyInPandas(_asked_kernel(threshold, tile), EDGE_SCHEMA))


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """One list per item of all its (rec_idx, score), best first, uncapped.

    Ties in score go to the smaller ``rec_idx``.  A list holds at most one
    entry per other item, so its size is bounded by the item count.
    """
    rec_type = edges.schema["rec_idx"].dataType.simpleString()
    entries = F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("neg"), F.col("rec_idx"))))
    return (edges.groupBy("item_idx").agg(entries.alias("_sorted"))
            .select("item_idx", F.transform("_sorted", lambda e: F.struct(
                e["rec_idx"].cast(rec_type).alias("rec_idx"),
                (-e["neg"]).alias("score"))).alias("recs")))


def _fixed_point(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as a sum of two parts with so few bits that products of parts add up without rounding."""
    high = np.rint(units * 2.0 ** 26) / 2.0 ** 26
    return high, np.rint((units - high) * 2.0 ** 48) / 2.0 ** 48


def _list_kernel(threshold: float, pairs: int, ids_as: pa.DataType):
    def kernel(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        mats = table["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        high, low = _fixed_point(mats / np.sqrt(np.einsum("ij,ij->i", mats, mats))[:, None])
        others = np.flatnonzero(~asks)
        others = others[np.argsort(ids[others])]
        partners, high_t, low_t = ids[others], high[others].T, low[others].T
        asking = np.flatnonzero(asks)
        for rows in tiles(asking[np.argsort(ids[asking])], max(1, pairs // max(1, len(others)))):
            # Both ways round a pair gets the same bits, whatever block it is in.
            scores = np.minimum(high[rows] @ high_t + (high[rows] @ low_t + low[rows] @ high_t), 1.0)
            scores[ids[rows][:, None] == partners] = -np.inf
            found = [np.flatnonzero(row > threshold) for row in scores]
            found = [at[np.argsort(-row[at], kind="stable")] for at, row in zip(found, scores)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            at = np.concatenate(found)
            recs = pa.StructArray.from_arrays(
                [pa.array(partners[at]).cast(ids_as), pa.array(scores[np.repeat(np.arange(len(rows)), np.diff(ends)), at])],
                ["rec_idx", "score"])
            lists = pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]).cast(ids_as), pa.ListArray.from_arrays(pa.array(ends), recs)], ["item_idx", "recs"])
            yield lists.filter(pa.array(np.diff(ends) > 0))
    return kernel


def similar_lists(vectors: DataFrame, threshold: float = 0.4, block_size: int = 2 * BLOCK_SIZE,
                  asking: int = ASKING, pairs: int = LIST_PAIRS) -> DataFrame:
    """:func:`stored_lists` of all :func:`similar_items`, made where the vectors meet.

    A block of about ``asking`` neighbouring ids meets up to ``block_size`` others at a time,
    so that vectors travel instead of pairs, which are far more.  Where there are
    more others than that, the parts of a list are merged.
    """
    name = "int" if isinstance(vectors.schema["item_idx"].dataType, T.IntegerType) else "bigint"
    usable = usable_vectors(vectors).select(F.col("item_idx").alias("id"), F.col("features").alias("vector"),
                                            F.size("features").alias("dim"))
    n, cores = usable.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n / block_size))
    askers = max(1, math.ceil(n / asking), min(math.ceil(n / 128), 4 * cores))
    shares = [i / askers for i in range(1, askers)]
    bounds = usable.agg(F.percentile_approx("id", shares)).first()[0] if shares else []
    place = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound < F.col("id")))

    def dealt(asks: bool) -> DataFrame:
        own = place if asks else F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1 if asks else len(bounds))))
        return usable.select("id", "vector", "dim", F.lit(asks).alias("asks"),
                             (own if asks else every).alias("lo"), (every if asks else own).alias("hi"))

    parts = dealt(True).unionByName(dealt(False)).groupBy("dim", "lo", "hi").applyInArrow(
        _list_kernel(threshold, pairs, pa.int32() if name == "int" else pa.int64()),
        f"item_idx {name}, recs array<struct<rec_idx:{name},score:double>>")
    return parts if blocks == 1 else stored_lists(listed_pairs(parts))


def stored_lists(edges: DataFrame) -> DataFrame:
    """:func:`neighbor_lists` in item order within each file, so a reader can skip items."""
    return neighbor_lists(edges).sortWithinPartitions("item_idx")


def listed_pairs(lists: DataFrame) -> DataFrame:
    """The pairs in the lists of :func:`neighbor_lists`, one per row."""
    return (lists.select("item_idx", F.explode("recs").alias("_rec"))
            .select("item_idx", "_rec.rec_idx", "_rec.score"))


def lookup_neighbors(lists: DataFrame, item_idx: int) -> DataFrame:
    """One item's whole list, one row per entry with its 0-based ``pos``."""
    return (lists.where(F.col("item_idx") == F.lit(item_idx))
            .select(F.posexplode("recs").alias("pos", "rec"))
            .select(F.col("pos").cast("int"), F.col("rec.rec_idx").alias("rec_idx"),
                    F.col("rec.score").alias("score")))


def lsh_bands(threshold: float, bits: int, recall: float) -> int:
    """Bands of ``bits`` sign bits needed so a pair at ``threshold`` shares
    at least one band with probability ``recall``."""
    p = 1.0 - math.acos(max(min(threshold, 1.0), -1.0)) / math.pi
    hit = p ** bits
    return max(1, math.ceil(math.log(1.0 - recall) / math.log(1.0 - hit)))


def _signature_mapper(seed: int, bits: int, bands: int, with_features: bool = True):
    weights = (1 << np.arange(bits, dtype=np.int64))

    def mapper(batches):
        # Every vector comes out once per band, so few are taken at a time.
        for pdf in (batch[at:at + SIGNED] for batch in batches for at in range(0, len(batch), SIGNED)):
            for dim, part in pdf.groupby("dim"):
                rng = np.random.default_rng([seed, int(dim)])
                planes = rng.standard_normal((int(dim), bits * bands))
                mats = np.vstack(part["features"].to_numpy()).astype(np.float64)
                signs = (mats @ planes) > 0
                keys = signs.reshape(len(part), bands, bits).astype(np.int64) @ weights
                n = len(part)
                cols = {"dim": np.full(n * bands, int(dim), dtype=np.int32),
                        "band": np.tile(np.arange(bands, dtype=np.int32), n),
                        "key": keys.reshape(-1)}
                if with_features:
                    cols = {"item_idx": np.repeat(part["item_idx"].to_numpy(dtype=np.int64),
                                                  bands),
                            "features": np.repeat(part["features"].to_numpy(), bands),
                            **cols}
                yield pd.DataFrame(cols)
    return mapper


def _bucket_kernel(threshold: float):
    def score(ids_a, mats_a, norms_a, ids_b, mats_b, norms_b, same: bool):
        rough = (mats_a @ mats_b.T) / np.outer(norms_a, norms_b)
        mask = rough > threshold - 1e-9
        if same:
            mask = np.triu(mask, k=1)
        li, ri = np.nonzero(mask)
        # Rescore each candidate row by row so a pair gets the same value in
        # every bucket it falls into, whatever the bucket's shape.
        exact = np.einsum("ij,ij->i", mats_a[li], mats_b[ri]) / (norms_a[li] * norms_b[ri])
        keep = exact > threshold
        a, b = ids_a[li][keep], ids_b[ri][keep]
        return np.minimum(a, b), np.maximum(a, b), exact[keep]

    def kernel(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(key[3]), int(key[4])
        pdf = pdf.sort_values("key", kind="stable")
        keys = pdf["key"].to_numpy()
        subs = pdf["sub"].to_numpy()
        ids = pdf["item_idx"].to_numpy(dtype=np.int64)
        mats = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
        norms = np.sqrt(np.einsum("ij,ij->i", mats, mats))
        bounds = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        out_a, out_b, out_s = [], [], []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if lo == hi:
                left = right = np.arange(start, stop)
            else:
                part = np.arange(start, stop)
                left, right = part[subs[part] == lo], part[subs[part] == hi]
            if len(left) == 0 or len(right) == 0 or (lo == hi and len(left) < 2):
                continue
            a, b, sc = score(ids[left], mats[left], norms[left],
                             ids[right], mats[right], norms[right], lo == hi)
            out_a.append(a)
            out_b.append(b)
            out_s.append(sc)
        if not out_a:
            return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64),
                                 "score": np.empty(0, np.float64)})
        return pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b),
                             "score": np.concatenate(out_s)})
    return kernel


def approx_similar_items(vectors: DataFrame, threshold: float = 0.4, seed: int = 42,
                         bits: int = 6, recall: float = 0.97,
                         block_size: int = 2048) -> DataFrame:
    """Most pairs above ``threshold`` without scoring every pair.

    Sign-random-projection LSH with banding: each usable vector gets
    ``bands`` keys of ``bits`` hyperplane signs (hyperplanes drawn from
    ``seed``, so runs repeat).  Only vectors sharing a band key are scored,
    bucket by bucket, and every returned pair is rescored exactly and kept
    only above the threshold, in both directions.  ``bands`` is chosen so a
    pair right at the threshold is found with probability ``recall``;
    pairs above it are found more often.  At a low threshold such as 0.4
    the cost is mostly the copy of every vector per band, so the default
    uses short bands (6 bits, 54 bands) rather than selective ones.
    """
    bands = lsh_bands(threshold, bits, recall)
    u = usable_vectors(vectors).withColumn("dim", F.size("features"))
    sig_schema = T.StructType([
        T.StructField("item_idx", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("dim", T.IntegerType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("key", T.LongType())])
    signed = u.mapInPandas(_signature_mapper(seed, bits, bands), sig_schema)
    pair_schema = T.StructType([T.StructField("a", T.LongType()),
                                T.StructField("b", T.LongType()),
                                T.StructField("score", T.DoubleType())])
    # Small buckets are packed into groups of about ``block_size`` vectors
    # per band; a bucket larger than ``block_size`` (many vectors with one
    # signature) is split into sub-blocks and scored block pair by block
    # pair, so no task ever holds more than two sub-blocks of one bucket.
    # The bucket-size table has at most bands x 2^bits rows per vector length.
    groups = max(1, math.ceil(u.count() / block_size))
    keys_only = u.mapInPandas(_signature_mapper(seed, bits, bands, with_features=False),
                              "dim int, band int, key long")
    sizes = (keys_only.groupBy("dim", "band", "key").count()
             .withColumn("nsub", F.ceil(F.col("count") / F.lit(block_size)).cast("int"))
             .drop("count"))
    chunk = F.when(F.col("nsub") == 1, F.pmod(F.xxhash64("key"), F.lit(groups))) \
        .otherwise(F.lit(groups) + F.col("key"))
    spread = (signed.join(F.broadcast(sizes), ["dim", "band", "key"])
              .withColumn("sub", F.pmod(F.xxhash64("item_idx"), F.col("nsub")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nsub") - 1)))
              .withColumn("chunk", chunk)
              .withColumn("lo", F.least("sub", "other"))
              .withColumn("hi", F.greatest("sub", "other"))
              .drop("other", "nsub"))
    pairs = (spread.groupBy("dim", "band", "chunk", "lo", "hi")
             .applyInPandas(_bucket_kernel(threshold), pair_schema)
             .dropDuplicates(["a", "b"]))
    return (pairs.select(F.col("a").alias("item_idx"), F.col("b").alias("rec_idx"), "score")
            .unionByName(pairs.select(F.col("b").alias("item_idx"),
                                      F.col("a").alias("rec_idx"), "score")))
