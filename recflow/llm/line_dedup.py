"""Removal of lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join over lines.  A line is the set of its words.
Words are ordered by rarity; lines that are similar must share one of their
rarest few, so only these are dealt out and matched.  Lines that meet are told
apart by their sizes and by sketches: bit fields in which every word flips one
bit, so two of them differ in no more bits than the lines differ in words.  The
few pairs left are fetched with all their words and compared behind length,
positional and suffix filters.  Equal lines are brought together before, by the
signature of their whole set, and only the first of them is dealt out.

Rarity comes from a table of counts over all tokens of all documents.  The
table has a fixed number of cells, so it stays small for any corpus; tokens that
share a cell only make the order a little less sharp, never the result wrong.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.sets import SetGroup, compare_units, components, in_blocks, list_array, prefix_sizes, runs
from recflow.llm.staging import numbered, staged
from recflow.llm.words import chunks, mix, split_words, windows

TOKEN_WORDS = 1
PERCENT = 80
NO_ID = -(1 << 63)  # stands for a null document id
PAIRS_AT_ONCE = 1_000_000  # that wait to be written

_U64 = np.uint64
_CELL_BITS, _SLICES = 18, 16
_WIDEST = 16  # 64-bit fields in a sketch
_MANY = 256  # lines at one token from which on links are followed, not listed pair by pair
# Lines of a bucket, each with its rarest tokens, sketch and signature; lines equal to one of these.
_SIGNED = ("bucket int, docs array<long>, ids array<long>, lines array<int>, sizes array<int>, "
           "looks array<int>, tokens array<int>, sketches array<long>, sign_a array<long>, "
           "sign_b array<long>, equal_docs array<long>, equal_lines array<int>")
# Lines at each of their rarest tokens; lines that repeat another.
_DEALT = ("bucket int, docs array<long>, lines array<int>, sizes array<int>, tokens array<int>, "
          "early array<boolean>, sketches array<long>, equal_docs array<long>, equal_lines array<int>")
_LINE = "struct<doc:bigint,line:int>"


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> _U64(64 - _CELL_BITS)).astype(np.int64)


def _line_tokens(rows: pa.RecordBatch, words: int):
    """Tokens of every line with a word: token, its line's index; text and number of each line."""
    split = split_words(rows.column("text"), lines=True)
    first = runs(split.line) if len(split.line) else np.zeros(0, np.int64)
    token, line = windows(split.hashes, np.append(first, len(split.line)), words)
    text = np.searchsorted(split.bounds[1:], first, side="right")
    return token, line, text, split.line[first] - split.line_bounds[text]


def _count(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for rows in chunks(batch, "text"):
                cells += np.bincount(_cells(_line_tokens(rows, words)[0]), minlength=len(cells))
        size = len(cells) // _SLICES
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_SLICES), pa.int32()), list_array(cells, np.arange(_SLICES + 1) * size)],
            ["slice", "counts"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            counts = counts.values.to_numpy()
            total[number] = total[number] + counts if number in total else counts
    for number, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()),
                                          list_array(counts, np.array([0, len(counts)]))],
                                         ["slice", "counts"])


def token_rarity(keyed: DataFrame, words: int) -> np.ndarray:
    """A rank from 0 (rarest) to 255 for every cell of the count table."""
    schema = "slice int, counts array<long>"
    rows = (keyed.select("text").mapInArrow(_count(words), schema)
            .repartitionById(_SLICES, F.col("slice")).mapInArrow(_add_up, schema).collect())
    counts = np.zeros((_SLICES, (1 << _CELL_BITS) // _SLICES), np.int64)
    for row in rows:  # as many as there are slices
        counts[row.slice] = row.counts
    return np.minimum(4 * np.log2(counts.ravel() + 1.0), 255).astype(np.uint8)


def _ordered_tokens(rows: pa.RecordBatch, words: int, rarity: np.ndarray):
    """As :func:`_line_tokens`, each line's tokens once and rarest first."""
    token, line, text, number = _line_tokens(rows, words)
    bits = max(len(text), 1).bit_length()
    key = ((line.astype(_U64) << _U64(64 - bits)) | (token >> _U64(bits + 8))
           | (rarity[_cells(token)].astype(_U64) << _U64(56 - bits)))
    order = np.argsort(key)
    token, line = token[order], line[order]
    new = runs(token, line) if len(token) else order
    return token[new], line[new], text, number


def _widths(sizes: np.ndarray) -> np.ndarray:
    """Fields in the sketch of a line: a bit per token or more, up to a limit."""
    return 1 << np.searchsorted(64 << np.arange(_WIDEST.bit_length() - 1), sizes)


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length`` of every entry, one after the other."""
    return np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)


def _sketches(token: np.ndarray, line: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """All lines' sketches in a row; each token flips one bit of its line's."""
    start = np.cumsum(widths) - widths
    bit = 64 * start[line] + (token & (64 * widths[line] - 1).astype(_U64)).astype(np.int64)
    odd = np.bincount(bit, minlength=64 * int(widths.sum())) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _packed(schema: str, groups: list[tuple[np.ndarray, list]]) -> pa.RecordBatch:
    """A row per bucket.  Each group has its entries' buckets in order, and columns.

    A column is an array with a value per entry, or a pair of all values and how many each entry has.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    last = max((int(bucket[-1]) for bucket, _ in groups if len(bucket)), default=-1)
    edges = np.arange(last + 2)
    columns, used = [pa.array(edges[:-1], pa.int32())], np.zeros(last + 1, bool)
    for bucket, values in groups:
        at = np.searchsorted(bucket, edges)
        used |= np.diff(at) > 0
        for value in values:
            flat, ends = (value, at) if isinstance(value, np.ndarray) else (
                value[0], np.append(0, np.cumsum(value[1]))[at])
            columns.append(list_array(flat, ends))
    return pa.RecordBatch.from_arrays(columns, names).filter(pa.array(used))


def _gathered(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The flat columns of all rows of a partition, which holds one bucket."""
    parts = [[np.array(batch.column(c).flatten().to_numpy(zero_copy_only=False)) for c in batch.schema.names[1:]]
             for batch in batches]
    return list(map(np.concatenate, zip(*parts)))


def _sign(words: int, percent: int, rarity, buckets: int) -> Callable:
    """Every different line once per batch, dealt out by the signature of its tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text", 2 << 20):
                docs, ids = rows.column("doc").to_numpy(), rows.column("id").to_numpy()
                token, line, text, number = _ordered_tokens(rows, words, rarity.value)
                number = number.astype(np.int32)
                ends = np.searchsorted(line, np.arange(len(text) + 1))
                sizes = np.diff(ends)
                sign_a, sign_b = (np.diff(np.append(_U64(0), np.cumsum(mix(token ^ _U64(seed))))[ends])
                                  for seed in (1, 2))
                widths = _widths(sizes)
                sketches, start = _sketches(token, line, widths), np.cumsum(widths) - widths
                order = np.lexsort((number, docs[text], ids[text], sign_b, sign_a))
                new = _changes(sign_a[order], sign_b[order])
                one, bucket = _dealt(order[new], sign_a[order[new]], buckets)
                # A line's copies may be a large part of all lines: they go by their row.
                equal, by = _dealt(order[~new], mix(docs[text[order[~new]]].astype(_U64)), buckets)
                looks = prefix_sizes(sizes, percent)[one]
                early = (token[_spans(ends[one], looks)] >> _U64(32)).astype(np.uint32).view(np.int32)
                yield _packed(_SIGNED, [
                    (bucket, [docs[text[one]], ids[text[one]], number[one], sizes[one].astype(np.int32),
                              looks.astype(np.int32), (early, looks),
                              (sketches[_spans(start[one], widths[one])], widths[one]),
                              sign_a[one].view(np.int64), sign_b[one].view(np.int64)]),
                    (by, [docs[text[equal]], number[equal]])])
    return run


def _dealt(which: np.ndarray, key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``which`` in the order of their buckets, and these."""
    bucket = (key % _U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return which[order], bucket[order]


def _deal(percent: int, buckets: int) -> Callable:
    """The first of equal lines at each of its rarest tokens, dealt out by token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if signed := _gathered(batches):
            (docs, ids, lines, sizes, looks, tokens, sketches, sign_a, sign_b, equal_docs,
             equal_lines) = signed
            order = np.lexsort((lines, docs, ids, sign_b, sign_a))
            new = _changes(sign_a[order], sign_b[order])
            first, later = order[new], order[~new]
            looks, widths = looks.astype(np.int64), _widths(sizes)
            start, at = np.cumsum(looks) - looks, np.cumsum(widths) - widths
            token = tokens[_spans(start[first], looks[first])]
            place = _spans(np.zeros(len(first), np.int64), looks[first])
            # The shorter line of a pair has their first common token this early.
            early = place <= np.repeat(sizes[first] - -(-2 * percent * sizes[first].astype(np.int64) // (100 + percent)),
                                       looks[first])
            entry, bucket = _dealt(np.arange(len(token)), token.view(np.uint32).astype(_U64), buckets)
            line, token, early = np.repeat(first, looks[first])[entry], token[entry], early[entry]
            equal_docs, equal_lines = np.append(equal_docs, docs[later]), np.append(equal_lines, lines[later])
            equal, by = _dealt(np.arange(len(equal_docs)), mix(equal_docs.astype(_U64)), buckets)
            yield _packed(_DEALT, [
                (bucket, [docs[line], lines[line], sizes[line], token, early,
                          (sketches[_spans(at[line], widths[line])], widths[line])]),
                (by, [equal_docs[equal], equal_lines[equal]])])
    return run


def _changes(*keys: np.ndarray) -> np.ndarray:
    new = np.zeros(len(keys[0]), bool)
    new[runs(*keys) if len(new) else []] = True
    return new


def _follow(left: np.ndarray, close: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ties that connect what is close, directly or through others; none is reached twice."""
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            group = reached.pop()
            for at in range(len(group)):
                if not len(left):
                    break
                near = close(group[at], left)
                if near.any():
                    yield np.repeat(group[at], near.sum()), left[near]
                    reached.append(left[near])
                    left = left[~near]


def _pairs(tokens: np.ndarray, sizes: np.ndarray, early: np.ndarray, sketches: np.ndarray,
           percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entries with the same token that may be similar; sorted by token, then size."""
    starts = np.append(np.flatnonzero(_changes(tokens)), len(tokens))
    counts = np.diff(starts)

    def alike(a, b):
        """Whether sketches differ in no more bits than similar lines may in tokens."""
        differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])

    def close(one, others):
        """The same for one line and others in the order of their sizes."""
        low = np.searchsorted(sizes[others], -(-percent * sizes[one] // 100))
        high = np.searchsorted(sizes[others], 100 * sizes[one] // percent, side="right")
        near = np.zeros(len(others), bool)
        near[low:high] = alike(np.array([one]), others[low:high])
        return near

    for group in np.flatnonzero(counts > _MANY):
        yield from _follow(np.arange(starts[group], starts[group + 1]), close)
    last = np.repeat(starts[1:], counts)
    one = np.flatnonzero(np.repeat(counts <= _MANY, counts) & early)
    for step in range(1, _MANY):
        one = one[one + step < last[one]]
        one = one[100 * sizes[one] >= percent * sizes[one + step]]
        if not len(one):
            break
        near = one[alike(one, one + step)]
        yield near, near + step


def _candidates(tokens, sizes, early, sketches, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All :func:`_pairs`, lines with sketches of one width at a time."""
    widths = _widths(sizes)
    start = np.cumsum(widths) - widths
    for width in np.unique(widths):
        mine = np.flatnonzero(widths == width)
        # Somewhat longer lines may be similar, too: their sketches are folded to this width.
        wider = np.flatnonzero((widths == 2 * width) & (percent * sizes <= 100 * 64 * width))
        fields = sketches[start[wider][:, None] + np.arange(2 * width)]
        fields = np.concatenate([sketches[start[mine][:, None] + np.arange(width)],
                                 fields[:, :width] ^ fields[:, width:]])
        both = np.concatenate([mine, wider])
        order = np.lexsort((both, sizes[both], tokens[both]))
        both = both[order]
        for a, b in _pairs(tokens[both], sizes[both], early[both], fields[order], percent):
            yield both[a], both[b]


def _edges(a: tuple, b: tuple | None) -> Iterator[pa.RecordBatch]:
    ends = [pa.StructArray.from_arrays([pa.array(docs), pa.array(lines)], ["doc", "line"])
            for docs, lines in (a, b or a)]
    if b is None:
        ends[1] = pa.nulls(len(ends[0]), ends[0].type)
    table = pa.RecordBatch.from_arrays(ends, ["a", "b"])
    for first in range(0, table.num_rows, 50_000):
        yield table.slice(first, 50_000)


def _once(pairs: list, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries without those whose lines are already in another one."""
    a, b = map(np.concatenate, zip(*pairs))
    first = np.unique(owner[a] * (int(owner.max()) + 1) + owner[b], return_index=True)[1]
    return a[first], b[first]


def _meet(percent: int) -> Callable:
    """Ties lines that share a rare token and may be similar; lines that repeat another stand alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if dealt := _gathered(batches):
            docs, lines, sizes, tokens, early, sketches, equal_docs, equal_lines = dealt
            yield from _edges((equal_docs, equal_lines), None)
            order = np.lexsort((lines, docs))
            owner = np.zeros(len(order), np.int64)
            owner[order] = np.cumsum(_changes(docs[order], lines[order]))
            waiting, count = [], 0
            for pair in _candidates(tokens, sizes.astype(np.int64), early, sketches.view(_U64), percent):
                waiting.append(pair)
                count += len(pair[0])
                if count > PAIRS_AT_ONCE:
                    a, b = _once(waiting, owner)
                    waiting, count = [], 0
                    yield from _edges((docs[a], lines[a]), (docs[b], lines[b]))
            if waiting:
                a, b = _once(waiting, owner)
                yield from _edges((docs[a], lines[a]), (docs[b], lines[b]))
    return run


def _fetch(words: int, percent: int, rarity) -> Callable:
    """All tokens of the lines that are asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                docs, ids = rows.column("doc").to_numpy(), rows.column("id").to_numpy()
                token, line, text, number = _ordered_tokens(rows, words, rarity.value)
                asked = rows.column("asked")
                owner = np.repeat(np.arange(len(docs)), np.asarray(pc.list_value_length(asked)))
                ask = owner << 32 | asked.flatten().to_numpy().astype(np.int64)
                keep = np.isin(text << 32 | number, ask)
                ends = np.searchsorted(line, np.arange(len(text) + 1))
                sizes = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[text[keep]]), pa.array(ids[text[keep]]), pa.array(number[keep].astype(np.int32)),
                     pa.array(sizes[keep].astype(np.int32)),
                     pa.array(prefix_sizes(sizes, percent)[keep].astype(np.int32)),
                     list_array(token[keep[line]].view(np.int64), np.append(0, np.cumsum(sizes[keep])))],
                    ["doc", "id", "line", "size", "prefix", "shared"])
    return run


def _later(percent: int) -> Callable:
    def compare(rows: pa.Table) -> pa.RecordBatch:
        found = pa.array(SetGroup(rows, percent).has_earlier())
        return rows.select(["doc", "line"]).combine_chunks().to_batches()[0].filter(found)
    return compare


def repeated_lines(documents: DataFrame, words: int = TOKEN_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Lines that are similar to an earlier line: ``doc_id`` and ``removed``, their numbers from 0.

    Needs ``doc_id`` (whole numbers) and ``text``; other columns are ignored.
    Lines end at line feeds and count as earlier by ``doc_id``, then number; a
    null id comes first.  Tokens are runs of ``words`` words; a line with fewer
    words is one token; lines without words never match.  Lines match from a
    Jaccard similarity of ``percent`` upwards.  Documents without such lines
    have no row.  Rows whose ``doc_id`` is null or repeated are separate
    documents, one before the other, with a row each.
    """
    rows = numbered(documents.select("doc_id", "text"), "documents-by-line").select("_row", "_kept.*")
    return rows.join(_removed(rows, words, percent), "_row").select("doc_id", "removed")


def _removed(rows: DataFrame, words: int = TOKEN_WORDS, percent: int = PERCENT) -> DataFrame:
    """``removed`` for every ``_row`` that has such lines."""
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select(F.col("_row").alias("doc"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    rarity = spark.sparkContext.broadcast(token_rarity(keyed, words))
    # Equal lines are brought together first, so that only one of them meets others.
    signed = (keyed.mapInArrow(_sign(words, percent, rarity, buckets), _SIGNED)
              .repartitionById(buckets, F.col("bucket")))
    dealt = signed.mapInArrow(_deal(percent, buckets), _DEALT).repartitionById(buckets, F.col("bucket"))
    edges = staged(dealt.mapInArrow(_meet(percent), f"a {_LINE}, b {_LINE}"), "line-edges")
    maybe = edges.where("b is not null")
    units = staged(in_blocks(components(maybe, "line-candidates")), "line-groups")
    asked = (units.groupBy(F.col("node.doc").alias("doc"))
             .agg(F.collect_set("node.line").alias("asked")))  # at most a document's lines
    # What is asked for grows with the corpus: it is never broadcast, whatever it measures.
    whole = keyed.join(asked.hint("merge"), "doc").select("doc", "id", "text", "asked").mapInArrow(
        _fetch(words, percent, rarity),
        "doc long, id long, line int, size int, prefix int, shared array<long>")
    members = whole.join(units.select("node.doc", "node.line", "unit"), ["doc", "line"])
    near = compare_units(members, ["id", "doc", "line"], _later(percent), "doc long, line int")
    return (edges.where("b is null").select("a.doc", "a.line").unionByName(near)
            .groupBy(F.col("doc").alias("_row"))
            .agg(F.sort_array(F.collect_set("line")).alias("removed")))


def without_repeated_lines(documents: DataFrame, rows: DataFrame | None = None, **options) -> DataFrame:
    """``documents`` with the lines that :func:`repeated_lines` finds taken out.

    The other lines stay as they are.  A document that loses all its words goes.
    ``rows`` is :func:`numbered_files` of ``documents`` if files hold them; others are copied to number them.
    """
    rows = numbered(documents, "documents-by-line") if rows is None else rows
    found = staged(_removed(rows.select("_row", "_kept.doc_id", "_kept.text"), **options), "repeated-lines")
    lines = F.split("_kept.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("_kept.text")).otherwise(
        F.array_join(F.transform(left, lambda n: F.get(lines, n)), "\n"))
    return (rows.join(found, "_row", "left").withColumn("_text", text)
            .where(F.col("removed").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[(F.col("_text") if c == "text" else F.col("_kept").getField(c)).alias(c)
                      for c in documents.columns]))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` with its number of lines and those to remove."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    rows = numbered(documents.select("doc_id", "text"), "documents-by-line").select("_row", "_kept.*")
    text = F.coalesce("text", F.lit(""))
    lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    counts = rows.select("_row", "doc_id", lines.cast("long").alias("n_lines"))
    return (counts.join(_removed(rows), "_row", "left")
            .select("doc_id", "n_lines",
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")))
