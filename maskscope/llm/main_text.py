"""The main text of web pages, by comparing each page with its neighbours.

What a site wraps around its articles comes back on the next page. Pages are
put in the order of their URL paths within each host, however many tasks a host
spans. A page is aligned with the nearest one by the longest common subsequence
of their text lines, and the lines they share are deleted.

Markup goes first where it speaks clearly. Lines in menus, sidebars, adverts and the
like go even if no other page has them, as on a host's only page. Lines inside an
``article`` stay even if another page has them, as copies and common sentences do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm.markup import ARTICLE, UNKNOWN, text_lines
from maskscope.llm.ranks import ranked
from maskscope.llm.text import read_table, rows_of
from maskscope.llm.url_filter import host_and_path

_TABLE_CELLS = 1 << 26  # of an alignment, kept as bits; longer lists are halved first


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """After each item of ``a``: a number whose zero bits are where the common length grows along ``b``."""
    places: dict[int, int] = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for item in a:
        hit = row & places.get(item, 0)
        row = (row + hit | row - hit) & full
        yield row


def _growth(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and every start of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    in_a, in_b = set(a), set(b)
    left = [i for i in range(start, len(a) - end) if a[i] in in_b]
    inner_a, inner_b = [a[i] for i in left], [x for x in b[start : len(b) - end] if x in in_a]
    if len(inner_a) > 1 and len(inner_a) * len(inner_b) > _TABLE_CELLS:
        half = len(inner_a) // 2
        cut = int(np.argmax(_growth(inner_a[:half], inner_b) + _growth(inner_a[half:][::-1], inner_b[::-1])[::-1]))
        found = common_lines(inner_a[:half], inner_b[:cut]) + [half + i for i in common_lines(inner_a[half:], inner_b[cut:])]
    else:
        rows, i, j, found = list(_rows(inner_a, inner_b)), len(inner_a), len(inner_b), []
        while i and j:
            if rows[i - 1] >> (j - 1) & 1:
                j -= 1
            elif i > 1 and not rows[i - 2] >> (j - 1) & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                found.append(i)
        found.reverse()
    return [*range(start), *(left[i] for i in found), *range(len(a) - end, len(a))]


def shared_lines(path: str, lines: list[int], neighbours: list[tuple[str, list[int]]]) -> set[int]:
    """Positions of the lines that a page shares with the neighbour whose path has the most leading parts in common.

    Of two equally near ones both must have the line. A page without a line of
    its own is a copy, which says nothing about the site, so it shares none.
    """

    def nearness(other: str) -> int:
        parts = list(zip(path.split("/")[:-1], other.split("/")[:-1]))
        return next((i for i, (x, y) in enumerate(parts) if x != y), len(parts))

    near = [(nearness(other), set(common_lines(lines, theirs))) for other, theirs in neighbours]
    near = [(n, shared) for n, shared in near if len(shared) < len(lines)]
    most = max((n for n, _ in near), default=0)
    return set.intersection(*(shared for n, shared in near if n == most)) if near else set()


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches):
        lines = [[xxhash.xxh32_intdigest(text) - (1 << 31) for text, _ in text_lines(page or "")] for page in batch.column(4).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(lines, pa.list_(pa.int32()))], [*batch.schema.names[:4], "lines"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches):
        shared = []
        for row in batch.select(["path", "lines", "path_1", "lines_1", "path_2", "lines_2"]).to_pylist():
            neighbours = [(row[f"path_{i}"], row[f"lines_{i}"]) for i in (1, 2) if row[f"lines_{i}"] is not None]
            shared.append(sorted(shared_lines(row["path"], row["lines"], neighbours)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("page"), pa.array(shared, pa.list_(pa.int32()))], ["page_id", "page", "shared"]
        )


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches):
        texts = []
        for page, shared in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            lines = text_lines(page or "")
            kind = max((meaning for _, meaning in lines), default=UNKNOWN)
            gone = set() if kind == ARTICLE else set(shared or ())
            texts.append("\n\n".join(text for i, (text, meaning) in enumerate(lines) if meaning == kind >= UNKNOWN and i not in gone))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages`` (page_id, url, html).

    Blocks are parted by an empty line. A null or empty page has an empty text.
    A page whose URL is null or has no host is judged by its markup alone.
    Repeated rows are kept and get the same text; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    key: Column = F.xxhash64("page_id", "url", "html")
    pages = pages.select("page_id", "url", "html", key.alias("page"))
    kind = pages.schema["page_id"].dataType.simpleString()
    lines = pages.select("page_id", "page", F.nullif(host, F.lit("")).alias("host"), path.alias("path"), "html").mapInArrow(
        _line_rows, f"page_id {kind}, page long, host string, path string, lines array<int>"
    )
    placed = ranked(lines, "host", ["path", "page"])
    joined = placed
    for name, step in (("1", 1), ("2", -1)):
        other = placed.select("host", (F.col("rank") + step).alias("rank"), F.col("path").alias(f"path_{name}"), F.col("lines").alias(f"lines_{name}"))
        joined = joined.join(other, ["host", "rank"], "left")
    compared = joined.mapInArrow(_compare, f"page_id {kind}, page long, shared array<int>").where(F.size("shared") > 0)
    compared = compared.groupBy("page", "page_id").agg(F.first("shared").alias("shared"))
    same = (pages["page"] == compared["page"]) & pages["page_id"].eqNullSafe(compared["page_id"])
    found = pages.join(compared, same, "left").select(pages["page_id"], "url", "html", "shared")
    return found.mapInArrow(_main_text, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
