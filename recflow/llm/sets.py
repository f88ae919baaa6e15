"""Building blocks of exact set-similarity joins.

A set is an array of 64-bit token hashes.  Two sets are linked when their
Jaccard similarity reaches a threshold in per cent, compared in whole numbers.
With all tokens in one order, rarest first, linked sets share a token among
their first few, so only sets that meet there are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.staging import staged
from recflow.llm.words import mix

LARGEST_GROUP = 2000  # sets compared in one task; larger groups are split into pairs of blocks
COMPARED_AT_ONCE = 64
SETS_AT_ONCE = 4000
_CLASSES = 16


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's rarest tokens must be looked at."""
    return np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins in sorted arrays."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


class SetGroup:
    """Sets that may be linked, compared with each other in memory.

    ``rows`` has, per set, ``size`` (all its tokens), ``shared`` (those that
    other sets may hold too, rarest first), ``prefix`` (how many of these must
    be looked at) and ``unit``.  Only sets of one unit are compared.
    """

    def __init__(self, rows: pa.Table, percent: int):
        self.percent = percent
        self.sizes, self.prefixes, unit = (rows[c].to_numpy().astype(np.int64)
                                           for c in ("size", "prefix", "unit"))
        shared = rows["shared"].combine_chunks()
        self.count = pc.list_value_length(shared).to_numpy().astype(np.int64)
        flat = shared.flatten().to_numpy()
        self.start = np.cumsum(self.count) - self.count
        flat = mix(flat.view(np.uint64) ^ mix(np.repeat(unit, self.count).view(np.uint64)))
        tokens, self.flat = np.unique(flat, return_inverse=True)
        owner = np.repeat(np.arange(len(unit)), self.count)
        place = np.arange(len(flat)) - self.start[owner]
        kind = owner * _CLASSES + (flat % np.uint64(_CLASSES)).astype(np.int64)
        self.classes = np.bincount(kind, minlength=len(unit) * _CLASSES).reshape(-1, _CLASSES)
        first = place < self.prefixes[owner]
        order = np.argsort(self.flat[first], kind="stable")
        self.post_owner = owner[first][order]
        # Tokens of its own stand before a set's shared ones in the order.
        self.post_left = (self.count[owner] - place)[first][order]
        self.post_bounds = np.searchsorted(self.flat[first][order], np.arange(len(tokens) + 1))
        self.marks = np.zeros(len(tokens), bool)

    def candidates(self, one: int) -> np.ndarray:
        """Sets before ``one`` that could be linked with it.

        They share a prefix token, are similar in size (length filter), have
        enough tokens left from that token on (positional filter), and hold
        enough tokens of the same classes (suffix filter).
        """
        at = self.start[one]
        mine = self.flat[at:at + self.prefixes[one]]
        low, high = self.post_bounds[mine], self.post_bounds[mine + 1]
        sizes = high - low
        where = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        others, first = np.unique(self.post_owner[where], return_index=True)
        left = np.minimum(self.post_left[where[first]],
                          np.repeat(self.count[one] - np.arange(len(mine)), sizes)[first])
        small = np.minimum(self.sizes[others], self.sizes[one])
        large = np.maximum(self.sizes[others], self.sizes[one])
        ok = (others < one) & (100 * small >= self.percent * large) & self._enough(one, others, left)
        others = others[ok]
        most = np.minimum(self.classes[others], self.classes[one]).sum(axis=1)
        return others[self._enough(one, others, most)]

    def _enough(self, one: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Whether ``common`` tokens make the similarity reach the threshold."""
        return 100 * common >= self.percent * (self.sizes[one] + self.sizes[others] - common)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are linked with ``one``, by counting common tokens."""
        mine = self.flat[self.start[one]:self.start[one] + self.count[one]]
        self.marks[mine] = True
        sizes = self.count[others]
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1]) + np.repeat(self.start[others] - (ends - sizes), sizes)
        common = np.add.reduceat(self.marks[self.flat[where]].astype(np.int64), ends - sizes)
        self.marks[mine] = False
        return self._enough(one, others, common)

    def components(self) -> np.ndarray:
        """The first set that each set is linked to, directly or through others.

        A pair is compared once, and only while its sets are not yet connected.
        """
        root = np.arange(len(self.sizes))
        for one in range(len(root)):
            others = self.candidates(one)
            while len(others := others[root[others] != root[one]]):
                some, others = others[:COMPARED_AT_ONCE], others[COMPARED_AT_ONCE:]
                for joined in np.unique(root[some[self.linked(one, some)]]):
                    low, high = sorted((joined, root[one]))
                    root[root == high] = low
        return root

    def has_earlier(self) -> np.ndarray:
        """Whether each set is linked directly with one before it."""
        found = np.zeros(len(self.sizes), bool)
        for one in range(len(found)):
            others = self.candidates(one)
            while len(others) and not found[one]:
                found[one] = self.linked(one, others[:COMPARED_AT_ONCE]).any()
                others = others[COMPARED_AT_ONCE:]
        return found


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``): ``node`` and its least node, ``root``.

    Every node's neighbours are tied to the least node around it, first those
    above the node and then those below, until each component is a star.
    Nodes may be of any type that Spark can order.
    """
    edges = staged(edges.where("a <> b").distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _tie(both, F.col("b") > F.col("a"), keep_centre=False)
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = staged(_tie(down, F.lit(True), keep_centre=True).distinct(), name)
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _tie(edges: DataFrame, which: Column, keep_centre: bool) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` for which ``which`` holds to the least around ``a``."""
    least = edges.groupBy(F.col("a").alias("_a")).agg(F.least(F.col("_a"), F.min("b")).alias("_m"))
    tied = edges.join(least, F.col("a") == F.col("_a")).where(which).select(
        F.col("b").alias("a"), F.col("_m").alias("b"))
    if keep_centre:
        tied = tied.unionByName(least.select(F.col("_a").alias("a"), F.col("_m").alias("b")))
    return tied.where("a <> b")


def in_blocks(members: DataFrame) -> DataFrame:
    """Split the groups of ``members`` (``node``, ``root``) that are too large for one task.

    Returns ``node`` and ``unit``.  A group within :data:`LARGEST_GROUP` is one
    unit.  In a larger one every two blocks meet in a unit, so each pair of
    nodes does.  Nodes without company are left out.
    """
    counts = members.groupBy(F.col("root").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / F.lit(LARGEST_GROUP / 2)).cast("int")
    mine = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    pairs = F.when(F.col("_n") <= LARGEST_GROUP, F.array(F.lit("all"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda k: k != mine),
                    lambda k: F.concat_ws("-", F.least(k, mine), F.greatest(k, mine))))
    return (members.join(counts.where("_n > 1").withColumn("_blocks", blocks),
                         F.col("root") == F.col("_r"))
            .select("node", "root", F.explode(pairs).alias("_pair"))
            .select("node", F.xxhash64("root", "_pair").alias("unit")))


def compare_units(sets: DataFrame, order: list[str], compare: Callable[[pa.Table], pa.RecordBatch],
                  schema: str) -> DataFrame:
    """Run ``compare`` on the rows of ``sets``, whole units at a time, each sorted by ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < SETS_AT_ONCE:
                continue
            rows = pa.Table.from_batches(waiting)
            unit = rows["unit"].to_numpy()
            whole = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on
            if whole:
                yield compare(rows.slice(0, whole).sort_by(by))
            waiting = rows.slice(whole).to_batches()
        if waiting:
            yield compare(pa.Table.from_batches(waiting).sort_by(by))

    by = [(c, "ascending") for c in order]
    return sets.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)
