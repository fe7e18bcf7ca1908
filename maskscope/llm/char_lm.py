"""Kneser-Ney language models over UTF-8 bytes, one per label, counted and estimated by Spark.

``count_ngrams`` counts the byte n-grams of every text, ``estimate`` turns the
counts into modified, interpolated Kneser-Ney probabilities with joins, and
``CharModels`` holds the result as sorted arrays of hashes beside their log
probabilities. A hash is the n-gram modulo a prime below 2^24, so a label's
arrays can never exceed 2^24 entries each, however large the corpus is: that is
what bounds the copy each task receives. N-grams that share a hash share the
mean of their log probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskscope.llm.text import checkpointed, rows_of

ORDER = 5  # bytes of the longest n-gram, unless the caller says otherwise
HASHES = 16777213  # the largest prime below 2^24
NO_CONTEXT = float(np.log(1 / 256))  # every byte alike
BLOCK = 1 << 18  # bytes of text handled at a time
TASK_BYTES = 16 << 20  # of text that a task counts, at least
HELD_NGRAMS = 300_000  # distinct n-grams a task gathers before it passes them on


def ngrams(text: bytes, order: int = ORDER) -> np.ndarray:
    """The byte n-grams of a text framed by spaces, each packed into one integer."""
    data = np.frombuffer(b" " * (order - 1) + text + b" ", np.uint8)
    out = np.zeros(len(data) - order + 1, np.uint64)
    for i in range(order):
        out = (out << np.uint64(8)) | data[i : len(out) + i]
    return out


def _pieces(text: bytes) -> Iterator[bytes]:
    for start in range(0, len(text), BLOCK):
        yield text[start : start + BLOCK]


def _blocks(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """Each text's number and pieces, as many at a time as have ``BLOCK`` bytes together."""
    block, size = [], 0
    for i, text in enumerate(texts):
        for piece in _pieces(text) if text else [b""]:
            if block and size + len(piece) > BLOCK:
                yield block
                block, size = [], 0
            block.append((i, piece))
            size += len(piece)
    if block:
        yield block


def _distinct(piece: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a piece, each below its hash in one integer, and how often each occurs."""
    grams = ngrams(piece, order)
    mark = np.uint64(1 << 8 * order)
    # Sorting by hash first makes the look-ups run through the arrays in order.
    packed = np.sort((((grams + mark) % np.uint64(HASHES)) << np.uint64(8 * order)) | grams)
    starts = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]]))
    return packed[starts], np.diff(np.append(starts, len(packed)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], counts: Callable[[bytes], bool], order: int) -> Iterator[pa.RecordBatch]:
    """Add up the n-grams of a partition per label before they are shuffled."""
    waiting: dict[str, list[np.ndarray]] = {}
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(label: str) -> pa.RecordBatch:
        keys, n = _merged(held.pop(label))
        return pa.RecordBatch.from_arrays(
            [pa.array([label] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(n)], ["label", "ngram", "n"]
        )

    def settle(label: str) -> None:
        if label in waiting:
            found = np.unique(np.concatenate(waiting.pop(label)), return_counts=True)
            held[label] = [_merged(held.get(label, []) + [found])]

    for batch in rows_of(batches):
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for piece in _pieces(text) if counts(text) else ():
                waiting.setdefault(label, []).append(ngrams(piece, order))
        for label in list(waiting):
            if sum(map(len, waiting[label])) > 4 * BLOCK:
                settle(label)
                if len(held[label][0][0]) > HELD_NGRAMS:
                    yield rows(label)
    for label in list(waiting):
        settle(label)
    for label in list(held):
        yield rows(label)


def tasks_for(texts: DataFrame) -> int:
    """Tasks to count and estimate with: enough to hold each one's n-grams, few enough that shuffles aren't all tiny files."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(texts.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)


def count_ngrams(texts: DataFrame, tasks: int, counts: Callable[[bytes], bool] = bool, order: int = ORDER) -> DataFrame:
    """(label, ngram, n) over every row of (label string, text binary) whose text ``counts``."""
    schema = "label string, ngram long, n long"
    # Small input files are read together, so that a task's counts add up before they are shuffled.
    texts = texts.select("label", "text").coalesce(tasks)
    counted = texts.mapInArrow(lambda rows: _count(rows, counts, order), schema)
    return counted.groupBy("label", "ngram").agg(F.sum("n").alias("n"))


def _discount(n: Column) -> Column:
    return F.when(n == 1, F.col("d1")).when(n == 2, F.col("d2")).otherwise(F.col("d3"))


def _discounts(counts: DataFrame) -> DataFrame:
    """The three discounts of modified Kneser-Ney per label, from how many n-grams occur 1 to 4 times."""
    seen = [F.count(F.when(F.col("n") == i, 1)).cast("double").alias(f"t{i}") for i in (1, 2, 3, 4)]
    share = F.expr("coalesce(try_divide(t1, t1 + 2 * t2), 0.5)")
    out = counts.groupBy("label").agg(*seen).withColumn("y", share)
    for i in (1, 2, 3):
        raw = F.expr(f"coalesce({i} - {i + 1} * y * try_divide(t{i + 1}, t{i}), {i} * 0.5)")
        # Small or odd corpora give values outside the range in which a discount makes sense.
        out = out.withColumn(f"d{i}", F.least(F.greatest(raw, F.lit(0.1)), F.lit(i - 0.1)))
    return out.select("label", "d1", "d2", "d3")


def estimate(counts: DataFrame, tasks: int, order: int = ORDER) -> DataFrame:
    """(label, kind, hash, value): log probabilities (``p``) of n-grams and log back-off weights (``b``) of contexts.

    The longest n-grams keep their counts; shorter ones count the different
    bytes seen before them. A leading 1 bit tells n-grams of different length apart.
    """

    def settled(df: DataFrame) -> DataFrame:
        return checkpointed(df.coalesce(tasks))

    def shorter(size: int) -> Column:
        return F.col("ngram").bitwiseAND((1 << 8 * (size - 1)) - 1) + F.lit(1 << 8 * (size - 1))

    levels = {order: settled(counts.select("label", (F.col("ngram") + F.lit(1 << 8 * order)).alias("ngram"), "n"))}
    for size in range(order - 1, 0, -1):
        longer = levels[size + 1].select("label", shorter(size + 1).alias("ngram"))
        levels[size] = settled(longer.groupBy("label", "ngram").agg(F.count(F.lit(1)).alias("n")))

    entries, below = [], None
    same_context = Window.partitionBy("label", "context")  # 256 n-grams at most, one for each last byte
    for size in range(1, order + 1):
        # One row of discounts per label, of which the driver gets the whole models later.
        known = levels[size].join(F.broadcast(_discounts(levels[size])), "label").select(
            "label", "ngram", "n", F.shiftright("ngram", 8).alias("context"), _discount(F.col("n")).alias("held_back")
        )
        total, held_back = F.sum("n").over(same_context), F.sum("held_back").over(same_context)
        known = known.select(
            "label",
            "ngram",
            ((F.col("n") - F.col("held_back")) / total).alias("own"),
            (held_back / total).alias("weight"),
            (F.col("ngram") == F.min("ngram").over(same_context)).alias("first"),
            shorter(size).alias("shorter"),
        ).coalesce(tasks)
        if below is None:
            known = known.withColumn("p_shorter", F.lit(1 / 256))
        else:
            known = known.join(
                below.select("label", F.col("ngram").alias("shorter"), F.col("p").alias("p_shorter")),
                ["label", "shorter"],
            )
        p = F.col("own") + F.col("weight") * F.col("p_shorter")
        below = settled(known.select("label", "ngram", p.alias("p"), F.when(F.col("first"), F.col("weight")).alias("weight")))
        entries.append(below.select("label", F.lit("p").alias("kind"), F.col("ngram").alias("key"), F.log("p").alias("v")))
        context = F.shiftright("ngram", 8).alias("key")
        entries.append(
            below.where("weight IS NOT NULL").select("label", F.lit("b").alias("kind"), context, F.log("weight").alias("v"))
        )
    table = entries[0]
    for more in entries[1:]:
        table = table.unionByName(more)
    return table.groupBy("label", "kind", (F.col("key") % HASHES).cast("int").alias("hash")).agg(
        F.avg("v").cast("float").alias("value")
    )


@dataclass(frozen=True)
class CharModels:
    """Per label: sorted hashes and values of the n-grams, then of the back-off weights."""

    arrays: dict[str, dict[str, tuple[np.ndarray, np.ndarray]]]
    order: int = ORDER

    @classmethod
    def fit(cls, texts: DataFrame, counts: Callable[[bytes], bool] = bool, order: int = ORDER) -> CharModels:
        """Learn one model per label from every row of (label string, text binary) whose text ``counts``."""
        tasks = tasks_for(texts)
        table = estimate(count_ngrams(texts, tasks, counts, order), tasks, order).toArrow()
        labels = np.array(table.column("label").to_pylist(), dtype=object)
        kinds = np.array(table.column("kind").to_pylist(), dtype=object)
        hashes, values = table.column("hash").to_numpy(), table.column("value").to_numpy()
        arrays: dict[str, dict[str, tuple[np.ndarray, np.ndarray]]] = {}
        for label in sorted(set(labels)):
            arrays[label] = {}
            for kind in ("p", "b"):
                mine = np.flatnonzero((labels == label) & (kinds == kind))
                mine = mine[np.argsort(hashes[mine], kind="stable")]
                arrays[label][kind] = hashes[mine].astype(np.uint32), values[mine].astype(np.float32)
        return cls(arrays, order)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, values = table
        wanted = (keys % np.uint64(HASHES)).astype(np.uint32)
        at = np.minimum(hashes.searchsorted(wanted), len(hashes) - 1)
        return hashes[at] == wanted, values[at]

    def _log_probability(self, label: str, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of the last byte of each n-gram after the bytes before it."""
        tables = self.arrays[label]
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for size in range(self.order, 0, -1):
            mark = np.uint64(1 << 8 * size)
            keys = (grams & (mark - np.uint64(1))) + mark
            hit, value = self._find(tables["p"], keys)
            out[open_] += np.where(hit, value, 0.0)
            unseen = np.flatnonzero(~hit)
            open_, grams, keys = open_[unseen], grams[unseen], keys[unseen]
            if not len(open_):
                return out
            known, weight = self._find(tables["b"], keys >> np.uint64(8))
            out[open_] += np.where(known, weight, 0.0)
        out[open_] += NO_CONTEXT
        return out

    def cross_entropy(self, text: bytes, labels: list[str]) -> list[float]:
        """Mean negative log probability per byte under each label's model; a label without a model treats all bytes alike."""
        return self.cross_entropies([text], labels)[0]

    def cross_entropies(self, texts: list[bytes], labels: list[str]) -> list[list[float]]:
        """The cross-entropy of each text under each label's model; n-grams that texts share are looked up once a block."""
        totals, sizes = np.zeros((len(texts), len(labels))), np.zeros((len(texts), 1))
        for block in _blocks(texts):
            counted = [_distinct(piece, self.order) for _, piece in block]
            packed, repeats = (np.concatenate(parts) for parts in zip(*counted))
            # A single piece has each n-gram once already.
            distinct, where = np.unique(packed, return_inverse=True) if len(block) > 1 else (packed, slice(None))
            grams = distinct & np.uint64((1 << 8 * self.order) - 1)
            ends = list(accumulate(len(own) for own, _ in counted))
            for text, piece in block:
                sizes[text] += len(piece) + 1  # the space that closes it counts too
            for i, label in enumerate(labels):
                if label in self.arrays:
                    found = self._log_probability(label, grams)[where] * repeats
                    for (text, _), start, end in zip(block, [0, *ends], ends):
                        totals[text, i] -= found[start:end].sum()
                else:
                    for text, piece in block:
                        totals[text, i] -= NO_CONTEXT * (len(piece) + 1)
        return (totals / sizes).tolist()
