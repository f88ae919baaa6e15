"""SentencePiece encoding by vectorised merge rounds, and decoding.

The distinct words of a batch lie behind each other in one flat array of
symbols.  In every round each word finds the pair of neighbours that merges
first, merges all its occurrences from the left, and the array is compacted,
until no pair is left.  Words with the same spelling are encoded once.

A model must be of the BPE kind with identity normalisation and a space put
before every text.  Its pieces may hold the space mark only at their start, so
a text falls into words that merge by themselves.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.words import chunks

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 1_000_000  # distinct words a task remembers before it starts afresh
WORDS_AT_ONCE = 20_000  # their symbols stay in the processor's cache
LISTS_AT_ONCE = 200

_CODE_POINTS = 0x110000
_NEVER = np.iinfo(np.int32).max
_SLOT_BITS = 20


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class PieceEncoder:
    """Encodes texts with one model; remembers the words it has seen."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i) for i in range(size)]
        pieces = {self.library.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces that cross a word's start")
        self.bytes = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # A symbol is a piece, or a character without one as size + code point.
        self.symbol = np.arange(size, size + _CODE_POINTS, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        scores = {p: self.library.get_score(i) for p, i in pieces.items()}
        order = {s: n for n, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                halves = [pieces.get(h, self.symbol[ord(h)] if len(h) == 1 else None)
                          for h in (piece[:cut], piece[cut:])]
                if None not in halves:
                    pairs[int(halves[0]) * (size + _CODE_POINTS) + int(halves[1])] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        # A hash table of pairs; the few that share a slot are searched for.
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slots[self._slot(self.pair_keys)] = np.arange(len(pairs))
        rank = {i: order[scores[piece]] for piece, i in pieces.items()}
        self.pair_rank = np.array([rank[i] for i in self.pair_piece.tolist()], np.int32)
        # Spaces alone merge last and from the left, so all but the end of a long run of
        # them falls into the widest piece of spaces.
        blank = [p for p in pieces if not p.strip(SPACE) and len(p) > 1]
        last = blank and max(scores[p] for p in blank) == min(scores.values())
        run = f"{SPACE}{{{max(map(len, blank)) - 1}}}(?={SPACE})|" if last else ""
        self.words = re.compile(f"{SPACE}({run}{SPACE}*[^{SPACE}]+|{SPACE}*)")
        self.forget()

    def __enter__(self) -> PieceEncoder:
        return self

    def __exit__(self, *error) -> None:
        """A worker lives on after its task; the words it learnt would only take up memory."""
        self.forget()

    def forget(self) -> None:
        self.codes = _Codes()
        self.flat = np.zeros(0, np.int32)
        self.start = np.zeros(1, np.int64)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair merges to, and when: lower ranks merge first."""
        keys = left * (self.size + _CODE_POINTS) + right
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero((self.pair_keys[at] != keys) & (at >= 0))
        at[other] = np.minimum(np.searchsorted(self.pair_keys, keys[other]), len(self.pair_keys) - 1)
        real = (self.pair_keys[at] == keys) & (at >= 0)
        return self.pair_piece[at], np.where(real, self.pair_rank[at], _NEVER)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in one array, and the number of ids of each.

        A merged pair's right half stays in the array as a gap that the links
        between neighbours pass over; gaps and finished words go when they make
        up a good part of it.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            symbols, word, ended = self._merge_rounds(symbols, word)
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            symbols, word = symbols[~ended], word[~ended]
        if not done_symbols:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._spell(np.concatenate(done_symbols)[order], word[order], len(words))

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray):
        """Merge until two fifths of the array are gaps or finished, then compact it.

        Returns what is left, with a mark on the symbols of finished words.
        """
        count = end = len(symbols)  # position ``end`` stands for no neighbour
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, count))
        after = np.arange(1, count + 2)
        after[starts[1:] - 1] = after[-2:] = end
        before = np.arange(-1, count)
        before[starts] = end
        symbols = np.append(symbols, self.size + _CODE_POINTS - 1)
        piece, rank = self.merged(symbols[:-1], symbols[after[:-1]])
        gaps = 0
        while True:
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == _NEVER
            if gaps + sizes[ended].sum() > 0.4 * count or ended.all():
                break
            at = np.flatnonzero(rank == np.repeat(np.where(ended, -1, lowest), sizes))
            at = self._chosen(symbols, word, piece, rank, after, before, at)
            gone = after[at]
            symbols[at] = piece[at]
            symbols[gone] = -1
            rank[gone] = _NEVER
            after[at] = beyond = after[gone]
            inner = beyond != end
            before[beyond[inner]] = at[inner]
            near = np.concatenate([at, before[at][before[at] != end]])
            piece[near], rank[near] = self.merged(symbols[near], symbols[after[near]])
            gaps += len(at)
        keep = symbols[:-1] >= 0
        return symbols[:-1][keep], word[keep], np.repeat(ended, sizes)[keep]

    def _chosen(self, symbols, word, piece, rank, after, before, at):
        """Of the pairs due in each word, those that merge in this round.

        Overlapping pairs merge from the left.  If a merge makes a pair that is
        due no later than the others, that pair comes first, so the word's
        remaining merges wait for the next round.
        """
        owner = word[at]
        again = np.append(False, owner[1:] == owner[:-1])
        if not again.any():
            return at
        several = again | np.append(again[1:], False)
        single, at = at[~several], at[several]
        joined = np.append(False, (after[at[:-1]] == at[1:]) & (piece[at[1:]] == piece[at[:-1]]))
        first = np.flatnonzero(~joined)
        at = at[(np.arange(len(at)) - first[np.cumsum(~joined) - 1]) % 2 == 0]
        owner, new, due = word[at], piece[at], rank[at]
        beyond = after[after[at]]
        left = np.where(np.append(False, beyond[:-1] == at[1:]), np.append(0, new[:-1]),
                        symbols[before[at]])
        early = ((self.merged(left, new)[1] <= due)
                 | (self.merged(new, symbols[beyond])[1] <= due))
        clash = np.append(False, after[at[:-1]] == at[1:])  # other pieces of the same rank
        stops = np.cumsum(early) - early + np.cumsum(clash)
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        until = np.repeat(stops[begins] - clash[begins], np.diff(np.append(begins, len(at))))
        return np.sort(np.concatenate([single, at[stops == until]]))

    def _spell(self, symbols: np.ndarray, word: np.ndarray, count: int):
        """Write characters without a piece as the bytes of their UTF-8 form."""
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            points, which = np.unique(symbols[odd] - self.size, return_inverse=True)
            spelt = [self.bytes[list(chr(p).encode())] for p in points.tolist()]
            width = np.ones(len(symbols), np.int64)
            width[odd] = np.array([len(s) for s in spelt])[which]
            at = np.cumsum(width) - width
            symbols, word = np.repeat(symbols, width), np.repeat(word, width)
            for n, ids in enumerate(spelt):
                for k, i in enumerate(ids):
                    symbols[at[odd[which == n]] + k] = i
        return symbols.astype(np.int32), np.bincount(word, minlength=count)

    def _split(self, text: str) -> list[str]:
        """The words of ``text`` with all but the first of the spaces before them."""
        if "  " in text or text[0] == " " or SPACE in text:
            return self.words.findall(SPACE + text.replace(" ", SPACE))
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's bounds in it."""
        if len(self.codes) > CACHED_WORDS:
            self.forget()
        found = [self._split(text) if text else [] for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(found)),
                            np.int64, counts.sum())
        if len(self.codes) > known:
            fresh = [SPACE + word for word in islice(self.codes, known, None)]
            merged = [self.merge_words(fresh[first:first + WORDS_AT_ONCE])
                      for first in range(0, len(fresh), WORDS_AT_ONCE)]
            sizes = np.concatenate([sizes for _, sizes in merged])
            self.flat = np.concatenate([self.flat, *(ids for ids, _ in merged)])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes)])
        sizes = self.start[codes + 1] - self.start[codes]
        ends = np.cumsum(sizes)
        where = np.repeat(self.start[codes] - (ends - sizes), sizes) + np.arange(sizes.sum())
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        return self.flat[where], bounds


@lru_cache(maxsize=1)
def encoder_for(model: bytes) -> PieceEncoder:
    """The encoder of this worker process, kept from task to task."""
    return PieceEncoder(model)


def load_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A model file's bytes; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row; other columns are ignored.

    Ids are those of the sentencepiece library, without begin and end ids.
    Null and empty texts have none.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(model.value) as encoder:
            for batch in batches:
                for rows in chunks(batch, "text"):
                    ids, bounds = encoder.encode(rows.column("text").to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)],
                        ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


class PieceDecoder:
    """Turns ids back into text through one table of the pieces' bytes."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        spelt = [bytes([int(library.id_to_piece(i)[1:-1], 16)]) if library.is_byte(i)
                 else library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        self.odd = np.array([library.is_control(i) or library.is_unknown(i) for i in range(size)])
        self.odd[library.piece_to_id("<0x20>")] = True  # unlike a piece's, this space always stays
        self.sizes = np.array([len(s) for s in spelt])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(spelt), np.uint8)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null and empty lists give an empty text.

        Lists with control or unknown ids, or bytes that are no characters,
        never come from encoding; the library decodes them one by one.
        """
        lists = pc.fill_null(lists, pa.scalar([], lists.type)) if lists.null_count else lists
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        where = np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        data, cuts = self.table[where].tobytes(), ends[bounds]
        odd = np.diff(np.append(0, np.cumsum(self.odd[ids]))[bounds]) > 0
        texts = []
        for n, (first, last) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            try:
                if odd[n]:
                    raise ValueError
                # The space that encoding puts before a text goes again.
                texts.append(data[first + (data[first:first + 1] == b" "):last].decode())
            except ValueError:  # which UnicodeDecodeError is one of
                texts.append(self.library.decode(ids[bounds[n]:bounds[n + 1]].tolist()))
        return pa.array(texts, pa.string())


def decode_tokens(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (``doc_id``, ``token_ids``) with the ``text`` that the ids stand for.

    Null and empty lists give an empty text; other columns are ignored.
    """
    model = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, LISTS_AT_ONCE):
                rows = batch.slice(first, LISTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, decoder.decode(rows.column("token_ids"))],
                    [*rows.schema.names, "text"])

    tokens = tokens.select("doc_id", "token_ids")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Count and digests of decoded tokens, to compare runs without storing the tokens."""
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def tokenised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents``, encoded and decoded again."""
    model = load_model()
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    return token_digests(decode_tokens(encode_texts(documents, model), model))
