"""Quality rules from tokeniser fertility.

A public vocabulary splits ordinary prose into pieces of a typical length and
variety.  Shouted, garbled, repeated or machine-made text needs more pieces per
character, falls back to single bytes, or keeps using the same few pieces.
Three measures are compared with a band for the document's language:

* characters per token,
* the share of tokens that stand for a single byte (line feeds aside),
* the collision entropy of the tokens in bits, ``-log2`` of the chance that two
  tokens of the text are the same piece.  Unlike Shannon's entropy it can be
  estimated without bias from a short text, so one band serves every length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recflow.llm.pieces import encoder_for, load_model
from recflow.llm.words import Words, chunks, split_words, windows

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word runs


@dataclass(frozen=True)
class Band:
    """What a document of a language may measure; outside it is rejected."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


# Set just outside what 99.8 % of the labelled good documents of each language measure.
BANDS = {
    "en": Band(2.10, 8.0, 0.10, 5.70),
    "de": Band(2.25, 8.0, 0.10, 5.60),
    "fr": Band(1.90, 8.0, 0.10, 5.45),
    "es": Band(2.12, 8.0, 0.10, 5.25),
}
OTHER_BAND = Band(0.50, 9.0, 0.60, 4.50)  # unknown languages and scripts

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, chars_per_token double, byte_share double, token_entropy double, "
          "kept boolean")


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two bounds."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in three-word runs that occur twice or more in it."""
    hashes, text = windows(words.hashes, words.bounds, 3)
    order = np.lexsort((hashes, text))
    same = (np.diff(text[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    again = np.append(False, same) | np.append(same, False)
    counts = np.diff(words.bounds)
    runs = np.where(counts >= 3, counts - 2, np.minimum(counts, 1))
    first = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs - words.bounds[:-1], runs)
    covered = np.zeros(len(words.hashes) + 2, bool)
    for step in range(3):
        covered[first[order[again]] + step] = True
    return _sums(covered, words.bounds)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measures(texts: pa.Array, encoder) -> tuple[np.ndarray, ...]:
    """Characters per token, byte share and collision entropy of every text."""
    values = [t or "" for t in texts.to_pylist()]
    ids, bounds = encoder.encode(values)
    count = np.diff(bounds)
    single = np.zeros(encoder.size, bool)
    single[encoder.bytes] = True
    single[encoder.bytes[ord("\n")]] = False
    keys = np.sort(np.repeat(np.arange(len(values)), count) * encoder.size + ids)
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    times = np.diff(np.append(begins, len(keys)))
    pairs = np.bincount(keys[begins] // encoder.size, times * (times - 1.0), len(values))
    chars = np.fromiter(map(len, values), np.int64, len(values))
    most = np.maximum(count * (count - 1.0), 1)
    return (chars / np.maximum(count, 1), _sums(single[ids], bounds) / np.maximum(count, 1),
            -np.log2(np.maximum(pairs, 1.0) / most))


def judge(rows: pa.RecordBatch, encoder, bands: dict[str, Band], other: Band) -> list[np.ndarray]:
    """The columns of :data:`SCHEMA` for a slice with ``text`` and ``lang``."""
    texts = rows.column("text")
    words = split_words(texts)
    counts = np.diff(words.bounds)
    raw = words.data.tobytes()
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1
    letters = (np.cumsum(inside[:-1]) > 0) & ((words.data & 0xC0) != 0x80)  # not inside a character
    symbols = np.frombuffer(raw.translate(bytes(b in SYMBOLS for b in range(256))), bool)
    repeated = _repeated_words(words)
    lines = np.array([_repeated_lines(t) if t else 0 for t in texts.to_pylist()], np.int64)
    failed = (counts < LEAST_WORDS) | (repeated > MOST_REPEATED * counts)
    chars, byte_share, entropy = _measures(texts, encoder)
    band = [bands.get(lang, other) for lang in rows.column("lang").to_pylist()]
    low, high, most_bytes, least_entropy = np.array(
        [(b.least_chars, b.most_chars, b.most_bytes, b.least_entropy) for b in band]).T
    kept = (~failed & (chars >= low) & (chars <= high) & (byte_share <= most_bytes)
            & (entropy >= least_entropy))
    return [counts, _sums(letters, words.text_bounds), _sums(symbols, words.text_bounds), lines,
            repeated, failed, chars, byte_share, entropy, kept]


def quality_rules(documents: DataFrame, model: bytes, bands: dict[str, Band] | None = None,
                  other: Band = OTHER_BAND) -> DataFrame:
    """Counts, tokeniser measures and verdict for every row.

    Needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A null
    text has no words and is rejected; a null or unlisted language is judged
    by ``other``.  Rows are judged one by one, so repeated ones agree.
    """
    bands = BANDS if bands is None else bands
    model = documents.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(model.value) as encoder:
            for batch in batches:
                for rows in chunks(batch, "text"):
                    columns = [pa.array(c) for c in judge(rows, encoder, bands, other)]
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "lang").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")


def passing_documents(documents: DataFrame, model: bytes, bands: dict[str, Band] | None = None,
                      other: Band = OTHER_BAND) -> DataFrame:
    """The rows of ``documents`` that :func:`quality_rules` keeps, with all their columns."""
    bands = BANDS if bands is None else bands
    model = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(model.value) as encoder:
            for batch in batches:
                for rows in chunks(batch, "text"):
                    yield rows.filter(pa.array(judge(rows, encoder, bands, other)[-1]))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every document of ``documents``."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    return quality_rules(documents, load_model())
