"""Packing documents into token sequences of one window by non-negative least squares.

A document's tokens are cut into full windows and one shorter rest. The rests
are packed by their histogram, which has no more bins than the window has
tokens, however many documents there are: shallow combinations of lengths that
fill a window exactly are enumerated, non-negative least squares finds how
often to repeat each so that together they use up the histogram, the counts are
rounded down, and what is left is packed greedily, longest first. Spark then
deals the pieces of each length out to the places the plan has for it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from maskscope.llm.text import as_bytes, checkpointed, read_table, rows_of

WINDOW = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"
SOLVER_STEPS = 300
CACHED_WORDS = 1_500_000  # per Python worker; then the cache starts anew
PIECES_PER_SLICE = 100_000  # pieces of equal length that one task numbers


class WordEncoder:
    """Token ids of whole texts, encoded word by word.

    The tokenizer ignores case, drops white space and joins no characters
    across it, so the ids of a text are those of its words in a row, and each
    word is encoded once. A text that holds the name of one of the tokenizer's
    own markers, which become one id wherever they stand, is encoded in one go.
    """

    def __init__(self, vocabulary: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.markers = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        marked = {i for i, t in enumerate(texts) if any(m in t for m in self.markers)}
        split = [[] if i in marked else t.lower().replace(b"\n", b" ").decode().split(" ") for i, t in enumerate(texts)]
        if len(self.known) > self.cached_words:
            self.known = {}
        new = list({w for words in split for w in words}.difference(self.known))
        # Upper-case lookalikes of a marker have become its name by now, but are ordinary words.
        self.tokenizer.encode_special_tokens = True
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = struct.pack(f"<{len(found)}I", *found.ids)
        self.tokenizer.encode_special_tokens = False
        for i, words in enumerate(split):
            if i in marked:
                yield np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, cached_words: int) -> WordEncoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    return WordEncoder(vocabulary, cached_words)


def combinations(window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ways to fill the window with ``times`` pieces of one length and one piece of another (0: none)."""
    length = np.repeat(np.arange(1, window), window // np.arange(1, window))
    times = np.arange(len(length)) - np.searchsorted(length, length) + 1
    return length, times, window - length * times


def repeat_counts(histogram: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Non-negative least squares: how often to use each combination so that they add up to the histogram.

    ``histogram[l]`` counts the pieces of length l. Multiplicative updates keep
    the counts non-negative. Returns length, times, other length and count.
    """
    length, times, other = combinations(window)
    usable = (histogram[length] >= times) & ((other == 0) | (histogram[other] > 0))
    length, times, other = length[usable], times[usable], other[usable]
    wanted = histogram.astype(float)
    wanted[0] = 0

    def correlate(lengths: np.ndarray) -> np.ndarray:
        return times * lengths[length] + lengths[other]

    against = correlate(wanted)
    x = np.minimum(wanted[length] / times, np.where(other > 0, wanted[other], np.inf)) / 10 + 1e-9
    for _ in range(SOLVER_STEPS if len(x) else 0):
        used = np.bincount(length, times * x, window) + np.bincount(other, x, window)
        used[0] = 0
        x *= against / np.maximum(correlate(used), 1e-12)
    return length, times, other, x


def plan_sequences(histogram: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places for all pieces: rows of (length, first, count, sequence, offset).

    The pieces of a length are numbered from 0; numbers ``first`` to ``first +
    count`` lie at ``offset`` of the sequences from ``sequence`` on. The plan
    depends on the histogram alone, and its size on the window alone.
    """
    left = histogram.astype(np.int64).copy()
    given = np.zeros(window + 1, np.int64)
    places: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def use(pieces: list[int], count: int) -> None:
        nonlocal sequence
        offset = 0
        for length in pieces:
            places.append((length, int(given[length]), count, sequence, offset))
            given[length] += count
            left[length] -= count
            offset += length
        sequence += count

    if left[window]:
        use([window], int(left[window]))
    length, times, other, x = repeat_counts(left[:window], window)
    for i in np.argsort(-x, kind="stable"):
        a, m, b = int(length[i]), int(times[i]), int(other[i])
        count = min(int(x[i]), int(left[a]) // (m + (a == b)))
        if b and a != b:
            count = min(count, int(left[b]))
        if count > 0:
            use([a] * m + [b] * (b > 0), count)
    while (open_ := np.flatnonzero(left)).size:
        pieces, room = [], window
        taken: dict[int, int] = {}
        while room and (fits := np.searchsorted(open_, room, side="right")):
            best = int(open_[fits - 1])
            pieces.append(best)
            taken[best] = taken.get(best, 0) + 1
            room -= best
            if taken[best] == left[best]:
                open_ = np.delete(open_, fits - 1)
        use(pieces, min(int(left[k]) // n for k, n in taken.items()))
    return np.array(places, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, cached_words: int = CACHED_WORDS) -> DataFrame:
    """One row per piece of every document: where its tokens come from and where they go.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    Every document ends with the end-of-document id, so a null or empty text
    is one token. Repeated rows are packed as often as they occur; a null id
    is carried along; other columns are ignored. ``vocabulary`` is the path
    of the tokenizer's file, by default in the folder TOKENIZER_DIR names;
    ``cached_words`` trades a worker's memory for speed.
    """
    path = Path(vocabulary) if vocabulary else Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY
    shared = docs.sparkSession.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = ["start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value, cached_words)
        for batch in rows_of(batches):
            rows, origin = [], []
            for i, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * WINDOW):
                    piece = ids[at : at + 4 * WINDOW]
                    rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    origin.append(i)
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(origin, pa.int32())), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names)
    pieces = checkpointed(docs.select("doc_id", as_bytes().alias("text")).mapInArrow(cut, schema))
    histogram = np.zeros(WINDOW + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    plan = plan_sequences(histogram)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    # Pieces of one length are numbered slice by slice, so that no task numbers them all.
    key = F.xxhash64("doc_id", "start", "ids_crc32")
    pieces = pieces.withColumn("slice", F.pmod(key, F.lit(int(histogram.max()) // PIECES_PER_SLICE + 1)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = pieces.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    slices = slices.select("length", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start", "ids_crc32"))
    numbered = pieces.join(slices, ["length", "slice"]).select("doc_id", *names, (within - 1 + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            number = batch.column(5).to_numpy()
            row = plan[np.searchsorted(starts, (batch.column(2).to_numpy() << 48) + number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])],
                ["doc_id", *names, "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in its training sequence."""
    return pack_documents(read_table(spark, root, "documents"))
