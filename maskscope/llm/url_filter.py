"""URL rules by a cascade of Bloom filters.

A rule is a host (with all its subdomains) and the start of a path. The keys a
URL can match are known before any look-up: one per shape (number of host
labels, length of the path's start) that occurs among the rules. Over all such
keys of the corpus, a cascade gives exact membership: the first filter encodes
the listed keys, the second those other keys of the corpus that the first takes
for listed, the third the listed keys that the second takes for others, and so
on until none is mistaken. The filters together take a few bytes per listed
key, whatever the corpus holds, so every task gets a copy and no URL is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm.text import checkpointed, read_table

# Host and start of the path, and what becomes of the URLs under them.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
UNLISTED = "allow"
HALF = 0.5  # share of mistaken keys of every filter but the first


@dataclass(frozen=True)
class BloomFilter:
    """Bits set at ``hashes`` places per key; ``level`` varies the places between filters."""

    bits: np.ndarray
    hashes: int
    level: int

    @classmethod
    def build(cls, keys: DataFrame, n: int, mistaken: float, level: int) -> BloomFilter:
        """Gather the bits of all ``key`` values, combined per task and then per byte of the filter."""
        size = max(64, math.ceil(-n * math.log(mistaken) / math.log(2) ** 2 / 8) * 8)
        empty = cls(np.zeros(size // 8, np.uint8), max(1, round(-math.log2(mistaken))), level)

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros_like(empty.bits)
            for batch in batches:
                places = empty.places(batch.column(0).to_pylist()).ravel()
                np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
            at = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits[at].astype(np.int64))], ["at", "octet"])

        found = keys.select("key").mapInArrow(gather, "at long, octet long").groupBy("at").agg(F.bit_or("octet").alias("octet"))
        for at, octet in found.collect():
            empty.bits[at] = octet
        return empty

    def places(self, keys: list[str]) -> np.ndarray:
        pair = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k.encode(), self.level) for k in keys), "<u8").reshape(-1, 2)
        steps = np.arange(self.hashes, dtype=np.uint64)
        return ((pair[:, :1] + steps * pair[:, 1:]) % np.uint64(8 * len(self.bits))).astype(np.int64)

    def contains(self, keys: list[str]) -> np.ndarray:
        places = self.places(keys)
        return ((self.bits[places >> 3] >> (places & 7)) & 1).all(axis=1)


@dataclass(frozen=True)
class Cascade:
    """Exact membership for every key of the universe it was built over."""

    filters: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """Encode the ``listed`` keys against all keys of ``universe`` (both with a column ``key``)."""
        inside = checkpointed(listed.join(universe, "key", "left_semi").distinct())
        outside = checkpointed(universe.join(inside, "key", "left_anti").distinct())
        n, others = inside.count(), outside.count()
        # With this share, the first filter mistakes about as many keys as are listed.
        mistaken = min(HALF, max(n, 1) / max(others, 1))
        filters: list[BloomFilter] = []
        while n:
            filters.append(BloomFilter.build(inside, n, mistaken, len(filters)))
            inside, outside = checkpointed(_passing(outside, filters[-1])), inside
            n, mistaken = inside.count(), HALF
        return cls(tuple(filters))

    def contains(self, keys: list[str]) -> np.ndarray:
        """A key is listed if the first filter that rejects it is one that encodes other keys."""
        answer, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for i, level in enumerate(self.filters):
            if not len(open_):
                break
            passed = level.contains([keys[j] for j in open_])
            answer[open_[~passed]] = i % 2 == 1
            open_ = open_[passed]
        answer[open_] = len(self.filters) % 2 == 1
        return answer


def _passing(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(level.contains(batch.column(0).to_pylist())))

    return keys.select("key").mapInArrow(keep, "key string")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``. Ports stay with the host."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, pattern, 1), capitals, capitals.lower()), F.regexp_extract(text, pattern, 2)


def candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """The keys that a row's ``host`` and ``path`` can match, longest first."""
    labels = F.split("host", r"\.")
    keys = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= length),
            F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring("path", 1, length)),
        )
        for n, length in sorted(shapes, reverse=True)
    ]
    return F.array_compact(F.array(*keys))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    The rule with the longest host wins, then the one with the longest path;
    without a rule the URL isn't listed and is allowed. A null URL or one
    without ``://`` has no host and matches nothing. Rows are judged one by
    one, so repeated rows and null ids are kept; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    shapes = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", candidate_keys(shapes))
    universe = checkpointed(urls.select(F.explode("keys").alias("key")).distinct())
    cascades = {
        verdict: Cascade.build(spark.createDataFrame([(h + p,) for h, p, v in rules if v == verdict], "key string"), universe)
        for verdict in sorted({v for _, _, v in rules})
    }
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3).to_pylist()
            flat = list({k for keys in lists for k in keys})
            verdicts = {k: v for v, c in shared.value.items() for k, hit in zip(flat, c.contains(flat)) if hit}
            found = [next((k for k in keys if k in verdicts), None) for keys in lists]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.string()), pa.array([verdicts.get(k, UNLISTED) for k in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"))
