"""SimHash near-duplicates by multi-index hashing.

Texts whose 64-bit fingerprints differ in few bits are near-duplicates. To find
them, each fingerprint is filed in two tables, one per 32-bit half. Two that are
near each other have a half in which they differ even less, so enumerating the
small Hamming ball around each half and fetching what the tables hold there
finds every pair; the complete distance then decides.

Large groups of near copies crowd single cells of a table. The fingerprints
that meet a crowded cell are compared by balls around the complete value
instead: a ball can't hold more members than it has points, and they are linked
to its smallest, so links grow with the number of fingerprints, never with the
square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskscope.llm.text import as_bytes, checkpointed, read_table, rows_of, text_key
from maskscope.operators.components import connected_components
from maskscope.sources.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
FURTHEST = 4  # bits; balls grow too large beyond
CROWDED = 32  # fingerprints in a cell of a table, beyond which it counts as crowded
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are added up at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, ignoring the case of A-Z; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        octets = hashes[start : start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint long) for every row; ``text_key`` tells rows with one id but other texts apart."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("text_key"), as_bytes().alias("text")).mapInArrow(
        scan, f"doc_id {kind}, text_key long, fingerprint long"
    )


def _ball(value: Column, bits: int, radius: int) -> Column:
    """Array of all values that differ from ``value`` in at most ``radius`` of its lowest ``bits`` bits, nearest first."""
    flips = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    return F.transform(F.array(*[F.lit(f).cast("long") for f in signed]), lambda flip: value.bitwiseXOR(flip))


def _links_in_balls(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect near ``fingerprint`` values over the points between them.

    Two values ``max_bits`` apart have a point between them that one reaches
    within half that distance and the other within the rest. All that reach a
    point are linked to the smallest of those within half the distance.
    """
    points = values.select("fingerprint", F.explode(_ball(F.col("fingerprint"), 64, (max_bits + 1) // 2)).alias("point"))
    inner = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("point"))) <= max_bits // 2
    smallest = F.min(F.when(inner, F.col("fingerprint"))).over(Window.partitionBy("point"))
    return points.select(smallest.alias("a"), F.col("fingerprint").alias("b")).where("a <> b")


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` (0 to 4) apart."""
    if not 0 <= max_bits <= FURTHEST:
        raise ValueError(f"fingerprints are linked at 0 to {FURTHEST} differing bits")
    halves = [F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32).bitwiseOR(1 << 32)]
    # Near values differ in at most half the bits in their lower halves, or in fewer in their upper ones.
    radii = [max_bits // 2, (max_bits - 1) // 2]
    searched = [(half, radius) for half, radius in zip(halves, radii) if radius >= 0]
    table = values.select(F.explode(F.array(*[half for half, _ in searched])).alias("cell"), F.col("fingerprint").alias("a"))
    search = values.select(
        F.explode(F.concat(*[_ball(half, 32, radius) for half, radius in searched])).alias("cell"), F.col("fingerprint").alias("b")
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    sizes = table.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    # As a written table its size is known, so Spark broadcasts it if it is small and shuffles the search only once.
    crowded = stored(values.sparkSession, sizes.where(F.col("n") > CROWDED).select("cell"), "crowded-cells")
    found = search.join(table.join(crowded, "cell", "left_anti"), "cell").where("a < b").where(distance <= max_bits)
    crowd = search.join(crowded, "cell", "left_semi").select(F.col("b").alias("fingerprint")).distinct()
    return found.select("a", "b").unionByName(_links_in_balls(crowd, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_key, fingerprint, root, component_id) for every row of ``docs``.

    ``root`` is the smallest fingerprint reachable over links and
    ``component_id`` the smallest document id there (null only if all are).
    Null, empty and blank texts have fingerprint 0 and are linked like others;
    repeated rows share a fingerprint; other columns are ignored.
    """
    rows = checkpointed(fingerprints(docs, shingle_words))
    firsts = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(firsts.select("fingerprint"), max_bits))
    placed = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = placed.join(smallest, "root").select("fingerprint", "root", "component_id")
    return rows.join(components, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id (null last)."""
    found = near_duplicates(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = found.groupBy("root").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_key")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (text_key("d.text") == F.col("k.text_key"))
    stay = docs.alias("d").join(kept.alias("k"), same, "left_semi")
    return stay.dropDuplicates(["doc_id", "text"])
