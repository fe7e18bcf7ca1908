"""Exact substring deduplication with suffix arrays.

A byte goes if a string of 50 bytes around it also starts in a document with a
smaller id. Every such string is filed under its anchor, the smallest hash of
the short strings inside it, so equal strings always meet under one anchor:

1. Documents are grouped into blocks, and each block lists its anchors.
2. Anchors found in one document only are dropped; most text ends here.
3. Blocks send the text around the other anchors, each passage once, to shards.
4. A shard sorts all suffixes of the passages that differ under one anchor, finds
   equal strings from their common prefixes, and tells each block which strings
   start in an earlier document.
5. Blocks cut the bytes out.

However often a passage is copied, a block sends it once, so neither a shard
nor a block ever holds all copies. A phrase with other words around it each time
(a byline, a page header) would still bring all its different passages under one
anchor. The strings of such crowded anchors are filed singly, each under a hash
of the whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm.suffixes import repeats_previous, suffix_order, words_at
from maskscope.llm.text import as_bytes, read_table

LENGTH = 50  # bytes of a repeated string
ANCHOR = 16  # bytes hashed for an anchor
BLOCK_BYTES = 4 << 20
SUFFIX_BYTES = 2 << 20  # of passages sorted at a time, unless one anchor has more; small enough for a CPU cache
HASHED_BYTES = 1 << 14  # positions hashed at a time, for the same reason
MANY_SHARDS = 1 << 8  # beyond that, a shard serves several blocks, as blocks and shards exchange a message per pair
BLOCKS_PER_SHARD = 4
CROWD = 1 << 13  # an anchor with more different passages is crowded
SAMPLED = 16  # one passage in so many, chosen by its bytes, counts for that
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_LATE = np.iinfo(np.int64).max

_MESSAGE = "block long, shard long, anchors array<int>, sampled array<int>, marks array<smallint>, crowded array<int>, passages array<binary>, numbers array<int>, firsts array<long>, lows array<int>, highs array<int>"


def _lists(flat: np.ndarray | list, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _message(**columns: pa.Array) -> pa.Table:
    """A table of the blocks' and shards' common message format; columns not given are null."""
    n = len(next(iter(columns.values())))
    kinds = {name: pa.list_(pa.int32()) for name in ("anchors", "sampled", "crowded", "numbers", "lows", "highs")}
    kinds |= {"marks": pa.list_(pa.int16())}
    kinds |= {"block": pa.int64(), "shard": pa.int64(), "passages": pa.list_(pa.binary()), "firsts": pa.list_(pa.int64())}
    names = [part.split()[0] for part in _MESSAGE.split(", ")]
    return pa.table({name: columns.get(name, pa.nulls(n, kinds[name])) for name in names})


def _flat(table: pa.Table, column: str) -> np.ndarray:
    parts = [chunk.flatten() for chunk in table.column(column).chunks]
    return np.concatenate([p.to_numpy(zero_copy_only=False) for p in parts]) if parts else np.zeros(0, np.int64)


def _sizes(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in table.column(column).chunks])


def _sent(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Anchors as sent to a shard or back: the shard's number is the rest of the key."""
    return (keys // np.uint64(n_shards)).astype(np.uint32).view(np.int32)


def _told_anchors(told: pa.Table, column: str, n_shards: int) -> np.ndarray:
    """The anchors that the shards told a block in ``column``."""
    told = told.filter(pa.compute.is_valid(told.column(column)))
    if not told.num_rows:
        return np.zeros(0, np.uint64)
    shards = np.repeat(told.column("shard").to_numpy(), _sizes(told, column)).astype(np.uint64)
    return _flat(told, column).view(np.uint32).astype(np.uint64) * np.uint64(n_shards) + shards


def _smallest_hashes(data: np.ndarray) -> np.ndarray:
    """For each position with ``LENGTH`` bytes from there on, the smallest hash of the short strings in them."""
    words = words_at(data)
    mixed = words[: -(ANCHOR - 8)] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= words[ANCHOR - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    window, covered = LENGTH - ANCHOR + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        mixed = np.minimum(mixed[:-step], mixed[step:])
        covered += step
    return mixed[: len(data) - LENGTH + 1]


def anchors(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the anchor of the string starting there; none if it would cross one of ``ends``."""
    out = np.full(len(data), _NONE)
    for start in range(0, len(data) - LENGTH + 1, HASHED_BYTES):
        found = _smallest_hashes(data[start : start + HASHED_BYTES + LENGTH - 1])
        out[start : start + len(found)] = found
    for end in ends:
        out[max(0, end - LENGTH + 1) : end] = _NONE
    return out


def _mixed(words: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    """A hash of the eight bytes at each of several places."""
    out = np.zeros(len(places[0]), np.uint64)
    for place in places:
        out = (out ^ words[place]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


@dataclass
class Block:
    """The documents of a block in order of id, end to end, and the stretches of strings with one anchor."""

    table: pa.Table
    data: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_shards: int) -> Block:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = table.column("text").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if len(data) < LENGTH:
            none = np.zeros(0, np.int64)
            return cls(table, data, ends, none.astype(np.uint64), none, none)
        found = anchors(data, ends)
        # A document's last strings have no anchor, so no stretch runs on into the next document.
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        stops = np.append(starts[1:], len(found))
        real = found[starts] != _NONE
        # 32 bits beside the shard's number: enough to tell a shard's anchors apart at any size of the input.
        keys = found[starts][real] % np.uint64(n_shards << 32)
        return cls(table, data, ends, keys, starts[real], stops[real])

    def sampled_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Anchors of a sample of the passages, with 16 bits from both ends of each that tell different ones apart."""
        mixed = _mixed(words_at(self.data), [self.starts, self.stops + LENGTH - 9])
        picked = mixed % np.uint64(SAMPLED) == 0
        pairs = np.unique(np.stack([self.keys[picked], mixed[picked] >> np.uint64(48)]), axis=1)
        return pairs[0], pairs[1].astype(np.uint16).view(np.int16)

    def shared_passages(self, told: pa.Table, n_shards: int) -> Passages:
        """The passages under anchors that the shards told the block to be shared."""
        picked = np.flatnonzero(np.isin(self.keys, _told_anchors(told, "anchors", n_shards)))
        keys, starts, stops = self.keys[picked], self.starts[picked], self.stops[picked]
        single = np.isin(keys, _told_anchors(told, "crowded", n_shards))
        if single.any():
            n = np.where(single, stops - starts, 1)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            keys, starts, stops, single = (np.repeat(column, n) for column in (keys, starts, stops, single))
            starts += nth
            stops[single] = starts[single] + 1
            string = [starts[single] + place for place in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
            keys[single] = _mixed(words_at(self.data), string) % np.uint64(n_shards << 32)
        numbers: dict[bytes, int] = {}
        text = self.data.tobytes()
        found = [numbers.setdefault(text[a : b + LENGTH - 1], len(numbers)) for a, b in zip(starts.tolist(), stops.tolist())]
        ids = self.table.column("doc_id").to_numpy()[np.searchsorted(self.ends, starts, side="right")]
        return Passages(list(numbers), keys, starts, stops, ids, np.array(found, np.int64))


@dataclass
class Passages:
    """A block's distinct passages, and for each stretch its anchor, place, document and the number of its passage."""

    texts: list[bytes]
    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    ids: np.ndarray
    numbers: np.ndarray

    def first(self) -> np.ndarray:
        """Each passage's first stretch; as documents are in order of id, it has the smallest."""
        return np.unique(self.numbers, return_index=True)[1]


def _by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(shards, kind="stable")
    present, sizes = np.unique(shards, return_counts=True)
    return order, present, sizes


def list_anchors(table: pa.Table, n_shards: int) -> pa.Table:
    """A block's anchors for each shard; those in several of its documents come twice. A sample of passages is listed too."""
    block = Block.of(table, n_shards)
    docs = np.searchsorted(block.ends, block.starts, side="right")
    ids = block.table.column("doc_id").to_numpy()[docs]
    order = np.lexsort((ids, block.keys))
    keys, ids = block.keys[order], ids[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])]) if len(keys) else np.zeros(0, bool)
    keys = keys[new]
    third = np.concatenate([[False, False], (keys[2:] == keys[:-2])]) if len(keys) > 2 else np.zeros(len(keys), bool)
    keys = keys[~third]
    order, present, sizes = _by_shard((keys % np.uint64(n_shards)).astype(np.int64))
    sampled, marks = block.sampled_passages()
    # Every sampled anchor is listed as well, so its shard is among those present.
    by_shard, shards, n = _by_shard((sampled % np.uint64(n_shards)).astype(np.int64))
    n_sampled = np.zeros(len(present), np.int64)
    n_sampled[np.searchsorted(present, shards)] = n
    return _message(
        block=pa.array(np.full(len(present), table.column("block")[0].as_py()), pa.int64()),
        shard=pa.array(present, pa.int64()),
        anchors=_lists(_sent(keys[order], n_shards), sizes, pa.int32()),
        sampled=_lists(_sent(sampled[by_shard], n_shards), n_sampled, pa.int32()),
        marks=_lists(marks[by_shard], n_sampled, pa.int16()),
    )


def find_shared(table: pa.Table, crowd: int) -> pa.Table:
    """Tell each block which of its anchors other documents have too, and which of these are crowded."""
    keys = _flat(table, "anchors")
    rows = np.repeat(np.arange(table.num_rows), _sizes(table, "anchors"))
    found, where, n = np.unique(keys, return_inverse=True, return_counts=True)
    passages = np.unique(np.stack([_flat(table, "sampled"), _flat(table, "marks")]), axis=1)
    sampled, different = np.unique(passages[0], return_counts=True)
    crowded = np.isin(found, sampled[different * SAMPLED > crowd])
    once = np.unique(rows * len(found) + where, return_index=True)[1]
    shared = once[n[where[once]] > 1]
    single = shared[crowded[where[shared]]]
    return _message(
        block=table.column("block").combine_chunks(),
        shard=table.column("shard").combine_chunks(),
        anchors=_lists(keys[shared], np.bincount(rows[shared], minlength=table.num_rows), pa.int32()),
        crowded=_lists(keys[single], np.bincount(rows[single], minlength=table.num_rows), pa.int32()),
    )


def send_passages(table: pa.Table, told: pa.Table, n_shards: int) -> pa.Table:
    """A block's passages around shared anchors, each once, with the smallest id that has it."""
    if not table.num_rows or not told.num_rows:
        return _message(block=pa.array([], pa.int64()))
    block = Block.of(table, n_shards)
    found = block.shared_passages(told, n_shards)
    keys, firsts = found.keys[found.first()], found.ids[found.first()]
    order, present, sizes = _by_shard((keys % np.uint64(n_shards)).astype(np.int64))
    return _message(
        block=pa.array(np.full(len(present), table.column("block")[0].as_py()), pa.int64()),
        shard=pa.array(present, pa.int64()),
        anchors=_lists(_sent(keys[order], n_shards), sizes, pa.int32()),
        passages=_lists([found.texts[i] for i in order.tolist()], sizes, pa.binary()),
        numbers=_lists(order, sizes, pa.int32()),
        firsts=_lists(firsts[order], sizes, pa.int64()),
    )


def earliest_ids(texts: list[bytes], firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of the passages, end to end, the smallest id of a document in which it starts; and each passage's first string."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    words = words_at(data)
    order = suffix_order(data, LENGTH, words)
    groups = np.flatnonzero(~repeats_previous(order, words, LENGTH)[order])
    ids = np.repeat(firsts, sizes)
    inside = np.arange(len(data)) - np.repeat(begins, sizes) <= np.repeat(sizes, sizes) - LENGTH
    ids = np.where(inside, ids, _LATE)
    earliest = np.minimum.reduceat(ids[order], groups)
    out = np.empty(len(data), np.int64)
    out[order] = np.repeat(earliest, np.diff(np.append(groups, len(data))))
    return out, begins


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, where, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[where] > 1


def shards_for(n_blocks: int) -> int:
    """How many shards serve so many blocks."""
    return max(min(n_blocks, MANY_SHARDS), n_blocks // BLOCKS_PER_SHARD)


def compare_passages(table: pa.Table) -> pa.Table:
    """Sort a shard's suffixes and tell each block which strings of its passages start in an earlier document."""
    texts, keys = _flat(table, "passages"), _flat(table, "anchors")
    n_bytes = np.concatenate([pa.compute.binary_length(c.flatten()).to_numpy() for c in table.column("passages").chunks])
    firsts, numbers = _flat(table, "firsts").astype(np.int64), _flat(table, "numbers").astype(np.int64)
    sizes = _sizes(table, "passages")
    blocks = np.repeat(table.column("block").to_numpy(), sizes)
    rows: list[np.ndarray] = []
    order = np.argsort(keys, kind="stable")
    lengths = np.cumsum(n_bytes[order], dtype=np.int64)
    # Equal strings have equal anchors, so the shard can be sorted in parts of whole anchors.
    new_key = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    part = np.maximum.accumulate(np.where(new_key, lengths // SUFFIX_BYTES, 0))
    for members in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        distinct: dict[bytes, int] = {}
        which = np.array([distinct.setdefault(t, len(distinct)) for t in texts[members]])
        least = np.full(len(distinct), _LATE)
        np.minimum.at(least, which, firsts[members])
        shown = members[np.unique(which, return_index=True)[1]]
        strings = n_bytes[shown].astype(np.int64) - LENGTH + 1
        low, high, begins = least.copy(), least.copy(), np.zeros(len(distinct), np.int64)
        # A passage alone under its anchor has no string in common with another one.
        differing = np.flatnonzero(_repeated(keys[shown]))
        if len(differing):
            passages = list(distinct)
            earliest, begins[differing] = earliest_ids([passages[i] for i in differing.tolist()], least[differing])
            edges = np.stack([begins[differing], begins[differing] + strings[differing]], axis=1).ravel()
            edges_in = np.append(earliest, _LATE)
            low[differing] = np.minimum.reduceat(edges_in, edges)[::2]
            high[differing] = np.maximum.reduceat(edges_in, edges)[::2]
        whole = high[which] < firsts[members]
        rows.append(np.stack([members[whole], np.zeros(whole.sum(), np.int64), strings[which[whole]]], axis=1))
        for i in np.flatnonzero(~whole & (low[which] < firsts[members])):
            begin, n = begins[which[i]], strings[which[i]]
            hit = np.concatenate([[0], earliest[begin : begin + n] < firsts[members[i]], [0]]).astype(np.int8)
            a, b = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
            rows.append(np.stack([np.full(len(a), members[i]), a, b], axis=1))
    found = np.concatenate(rows)
    order, present, sizes = _by_shard(blocks[found[:, 0]])
    found = found[order]
    return _message(
        block=pa.array(present, pa.int64()),
        numbers=_lists(numbers[found[:, 0]], sizes, pa.int32()),
        lows=_lists(found[:, 1], sizes, pa.int32()),
        highs=_lists(found[:, 2], sizes, pa.int32()),
    )


def _described(ids: pa.Array, texts: list[bytes], spans: list[np.ndarray]) -> pa.Table:
    """One row per document, given the (start, end) rows of the bytes removed from it."""
    kept = []
    for text, cut in zip(texts, spans):
        edges = [0, *cut.ravel().tolist(), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
            "n_removed": pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
            "spans": pa.array([[{"start": a, "end": b} for a, b in cut.tolist()] for cut in spans], kind),
            "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        }
    )


_RESULT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string"


def cut_block(table: pa.Table, told: pa.Table, n_shards: int) -> pa.Table:
    """Remove from a block's documents every byte of a string that starts in an earlier one."""
    if not table.num_rows:
        return _described(pa.array([], pa.int64()), [], [])
    block = Block.of(table, n_shards)
    removed = np.zeros(len(block.data) + 1, np.int64)
    if told.num_rows:
        found = block.shared_passages(told, n_shards)
        starts, stops, numbers = found.starts, found.stops, found.numbers
        # A document that isn't the block's first with this passage loses all of it.
        later = found.ids > found.ids[found.first()][numbers]
        number, low, high = (_flat(told, c).astype(np.int64) for c in ("numbers", "lows", "highs"))
        order = np.argsort(number, kind="stable")
        number, low, high = number[order], low[order], high[order]
        own = np.flatnonzero(~later)
        left, right = np.searchsorted(number, numbers[own]), np.searchsorted(number, numbers[own], side="right")
        n = right - left
        base = np.repeat(starts[own], n)
        row = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(left, n)
        begin = np.concatenate([starts[later], base + low[row]])
        end = np.concatenate([stops[later], base + high[row]]) + LENGTH - 1
        np.add.at(removed, begin, 1)
        np.add.at(removed, end, -1)
    gone = np.cumsum(removed[:-1]) > 0
    texts, spans, begin = block.table.column("text").to_pylist(), [], 0
    for end in block.ends.tolist():
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone[begin:end], [0]]).astype(np.int8)))
        spans.append(edge.reshape(-1, 2))
        begin = end
    return _described(block.table.column("doc_id").combine_chunks(), texts, spans)


def _untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        yield from _described(batch.column(0), texts, [np.zeros((0, 2), np.int64)] * len(texts)).to_batches()


def remove_repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept_sha256) for every row of ``docs``.

    ``spans`` are the maximal byte ranges removed. A null text is empty. Rows
    with equal ids remove nothing from each other; a row without an id removes
    nothing and loses nothing; other columns are ignored. An anchor with more
    than ``crowd`` different passages has its strings dealt out singly, which
    changes only where they are compared.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    n = shards_for(n_blocks)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes().alias("text"))
    blocks = texts.where("doc_id IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
    listed = blocks.groupBy("block").applyInArrow(lambda t: list_anchors(t, n), _MESSAGE)
    shared = listed.groupBy("shard").applyInArrow(lambda t: find_shared(t, crowd), _MESSAGE).where(F.size("anchors") > 0)
    sent = (
        blocks.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(lambda t, told: send_passages(t, told, n), _MESSAGE)
    )
    answers = sent.groupBy("shard").applyInArrow(compare_passages, _MESSAGE)
    told = shared.unionByName(answers)
    cut = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(lambda t, told: cut_block(t, told, n), _RESULT)
    return cut.unionByName(texts.where("doc_id IS NULL").mapInArrow(_untouched, _RESULT))


def exact_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What exact substring deduplication removes from every document."""
    found = remove_repeated_strings(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")
