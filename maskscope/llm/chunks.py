"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where a chunk may end, so an
insertion moves the cuts around it and no others. Chunks are cut at word starts
(or between characters of scripts that write without spaces) and compared by
digest across documents. The document with the smallest id keeps a shared
chunk; elsewhere, runs of shared chunks that hold enough words are removed. In
scripts without spaces, characters stand in for words.
A single shared chunk is a common phrase, or a chance match of two digests, and stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm.text import as_bytes, read_table, rows_of

# One 16-bit random number per byte value; the hash shifts left once a byte, so it forgets after 16 bytes.
GEAR = np.array([xxhash.xxh64_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)
WORD_CUT_BITS = 2  # of 4 word starts, one is a cut
DENSE_CUT_BITS = 4  # of 16 characters without spaces, one is a cut
MIN_RUN_WORDS = 20
DENSE_WORD_CHARS = 2  # of scripts without spaces, as long as a word on average
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han; Korean and the Indian scripts have spaces.
_DENSE = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def cuts(text: bytes) -> np.ndarray:
    """Byte positions at which chunks begin, and the text's end."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(1, np.int64)
    rolling = GEAR[data]
    for step in (1, 2, 4, 8):
        rolling[step:] += rolling[:-step] << np.uint16(step)
    before, here, space = rolling[:-1], data[1:], _SPACE[data]
    at_word = space[:-1] & ~space[1:] & (before >> np.uint16(16 - WORD_CUT_BITS) == 0)
    dense = (here >= 0xE0) & (before >> np.uint16(16 - DENSE_CUT_BITS) == 0)
    return np.concatenate([[0], np.flatnonzero(at_word | dense) + 1, [len(data)]])


def digests(text: bytes, bounds: np.ndarray) -> np.ndarray:
    """The digest of every chunk, as signed 64-bit numbers."""
    at = bounds.tolist()
    found = [xxhash.xxh3_64_intdigest(text[a:b].strip()) for a, b in zip(at, at[1:])]
    return np.array(found, np.uint64).view(np.int64)


def holds_words(passage: bytes, least: int) -> bool:
    """Whether a passage has at least ``least`` words, or as much text in scripts that write without spaces."""
    if len(passage.split(None, least - 1)) >= least:
        return True
    if passage.isascii():
        return False
    dense = len(_DENSE.findall(passage.decode("utf-8", "replace")))
    return len(passage.split()) + dense // DENSE_WORD_CHARS >= least


def repeated_spans(text: bytes, shared: np.ndarray, min_words: int = MIN_RUN_WORDS) -> list[tuple[int, int]]:
    """Byte ranges of the maximal runs of chunks with digests in ``shared`` that hold at least ``min_words`` words."""
    if not len(shared):
        return []
    bounds = cuts(text)
    hit = np.concatenate([[0], np.isin(digests(text, bounds), shared), [0]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    spans = [(int(bounds[a]), int(bounds[b])) for a, b in zip(starts, ends)]
    return [(a, b) for a, b in spans if holds_words(text[a:b], min_words)]


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches):
        found = [np.unique(digests(t, cuts(t))) for t in batch.column(1).to_pylist()]
        origin = np.repeat(np.arange(len(found)), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(origin)), pa.array(np.concatenate(found))], ["doc_id", "digest"]
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc struct of all columns, text, spans) for every row of ``docs``.

    ``text`` is what is left and ``spans`` the byte ranges removed from the
    original. A null text stays null. Rows with one id are one document and
    don't repeat each other; a row without an id gives way to any other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.select("doc_id", as_bytes().alias("text")).mapInArrow(_chunk_rows, f"doc_id {kind}, digest long")
    owners = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("doc_id").alias("named"), F.count(F.lit(1)).alias("n")
    )
    owners = owners.where((F.col("owner") < F.col("last")) | ((F.col("named") > 0) & (F.col("named") < F.col("n"))))
    shared = (
        chunks.join(owners.select("digest", "owner"), "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("shared"))
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            texts, spans = [], []
            for text, digest_set in zip(batch.column(1).to_pylist(), batch.column(2)):
                found = repeated_spans(text, digest_set.values.to_numpy()) if text and digest_set.is_valid else []
                edges = [0, *(x for span in found for x in span), len(text or b"")]
                texts.append(None if text is None else b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode())
                spans.append([{"start": a, "end": b} for a, b in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(spans, span_type)], ["doc", "text", "spans"]
            )

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    others = [c for c in docs.columns if c != "text"]
    carried = docs.select(F.struct(*others).alias("doc"), F.col("text").cast("binary").alias("text"))
    joined = carried.join(shared, F.col("doc.doc_id").eqNullSafe(shared["doc_id"]), "left").select("doc", "text", "shared")
    doc_type = carried.schema["doc"].dataType.simpleString()
    return joined.mapInArrow(cut_out, f"doc {doc_type}, text string, spans array<struct<start: bigint, end: bigint>>")


def deduplicated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that a document with a smaller id has too."""
    found = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc.doc_id", "text", "spans", removed.alias("n_removed"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; other columns are unchanged."""
    return remove_repeats(docs).select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
