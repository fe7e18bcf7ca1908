"""Ranked lexical search: the best documents for each of a set of queries.

Every task scores its documents term at a time, a query's rarest term first.
A document gets an accumulator when a term meets it, until the terms that are
left could no longer lift a new document over the kth partial score; from then
on only the accumulators there are go on, with exact sums.

Queries are read in blocks of bounded size, each of which passes over all
documents twice: once for the counts that weigh the terms, once to score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskscope.llm.text import as_bytes, read_table, rows_of

BLOCK_TERMS = 500_000  # terms of the queries that are answered in one pass
BLOCK_POSTINGS = 2_000_000  # (document, term) pairs that a task holds at a time
_PIECE = 1 << 20
_NO_ID = np.iinfo(np.int64).max
# Digits, ASCII letters (lower-cased) and every byte of a longer character stay; the rest parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a piece at a time so that a long text isn't held as words."""
    folded, at = text.translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + _PIECE)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, and their terms as numbers into ``numbers``."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


def _query_blocks(queries: DataFrame, key: str) -> Iterator[Queries]:
    ids, terms, numbers, held = [], [], {}, 0
    for row in queries.groupBy(key).agg(F.collect_set(as_bytes()).alias("texts")).toLocalIterator():
        found = sorted({t for text in row["texts"] for piece in terms_of(bytes(text)) for t in piece})
        if not found:
            continue
        ids.append(row[key])
        terms.append(np.array([numbers.setdefault(t, len(numbers)) for t in found]))
        held += len(found)
        if held >= BLOCK_TERMS:
            yield Queries(ids, terms, numbers)
            ids, terms, numbers, held = [], [], {}, 0
    if ids:
        yield Queries(ids, terms, numbers)


def _postings(texts: list[bytes], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms per document), and document, term and occurrences of every pair whose term is in ``numbers``."""
    lengths, docs, terms, times = np.zeros(len(texts), np.int64), [], [], []
    for i, text in enumerate(texts):
        hits = []
        for piece in terms_of(text):
            lengths[i] += len(piece)
            hits.append(np.array([n for t in piece if (n := numbers.get(t)) is not None], np.int64))
        if hits:
            found, counts = np.unique(np.concatenate(hits), return_counts=True)
            docs.append(np.full(len(found), i))
            terms.append(found)
            times.append(counts)
    none = [np.zeros(0, np.int64)]
    return lengths, np.concatenate(docs or none), np.concatenate(terms or none), np.concatenate(times or none)


def _corpus_counts(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and per numbered term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(numbers) + 2, np.int64)
        for batch in rows_of(batches):
            lengths, _, terms, _ = _postings(batch.column(0).to_pylist(), numbers)
            holding[:-2] += np.bincount(terms, minlength=len(numbers))
            holding[-2:] += (np.count_nonzero(lengths), lengths.sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holding[at])], ["term", "n"])

    # One row per term of the queries' block, whatever the corpus holds.
    rows = docs.select(as_bytes().alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    total = np.zeros(len(numbers) + 2, np.int64)
    for term, n in rows:
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def best_documents(terms: list[np.ndarray], weights: list[np.ndarray], postings: dict, size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the best k for one query, and their exact scores.

    ``terms`` come rarest first with their ``weights``. ``postings`` has for a
    term the documents in order and the share of its weight that each earns.
    A document that scores less than ``least`` may be left out.
    """
    gains = [(postings[t][0], w * postings[t][1]) for t, w in zip(terms, weights) if t in postings and w > 0]
    rest = np.cumsum([0, *(int(g.max()) for _, g in reversed(gains))])[::-1]  # what the terms from each on can add
    scores, survivors = np.zeros(size, np.int64), None
    for (docs, gain), bound in zip(gains, rest):
        if survivors is None and (least > bound or np.count_nonzero(scores > bound) >= k):
            survivors = np.flatnonzero(scores)
        if survivors is None:
            scores[docs] += gain
        else:
            at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
            met = docs[at] == survivors
            scores[survivors[met]] += gain[at[met]]
    least = max(least, 1, int(np.partition(scores, -k)[-k]) if size > k else 1)
    found = np.flatnonzero(scores >= least)
    return found, scores[found]


def _search_block(docs: DataFrame, queries: Queries, key: str, key_type: pa.DataType, key_ddl: str, k: int) -> DataFrame:
    n_docs, n_terms, holding = _corpus_counts(docs, queries.numbers)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    rarest_first = [t[np.lexsort((t, holding[t]))] for t in queries.terms]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

        def score(held: list[tuple]) -> None:
            ids = np.concatenate([h[0] for h in held])
            starts = np.cumsum([0, *(len(h[0]) for h in held)])
            doc = np.concatenate([h[2] + s for h, s in zip(held, starts)])
            lengths, term, times = (np.concatenate([h[i] for h in held]) for i in (1, 3, 4))
            share = 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * lengths[doc] * n_docs // max(n_terms, 1)))
            order = np.argsort(term, kind="stable")
            present, first = np.unique(term[order], return_index=True)
            postings = dict(zip(present.tolist(), zip(np.split(doc[order], first[1:]), np.split(share[order], first[1:]))))
            for q, terms in enumerate(rarest_first):
                known, scores = best[q]
                found, new = best_documents(terms.tolist(), weight[terms], postings, len(ids), k, int(scores[-1]) if len(scores) == k else 0)
                known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, new])
                top = np.lexsort((known, -scores))[:k]
                best[q] = known[top], scores[top]

        held, pairs = [], 0
        for batch in rows_of(batches):
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            held.append((ids, *_postings(batch.column(1).to_pylist(), queries.numbers)))
            pairs += len(held[-1][2]) + len(ids)
            if pairs >= BLOCK_POSTINGS:
                score(held)
                held, pairs = [], 0
        if held:
            score(held)
        counts = [len(known) for known, _ in best]
        ids = np.concatenate([known for known, _ in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([q for q, n in zip(queries.ids, counts) for _ in range(n)], key_type),
                pa.array(ids, mask=ids == _NO_ID),
                pa.array(np.concatenate([scores for _, scores in best])),
            ],
            [key, "doc_id", "score"],
        )

    return docs.select(F.col("doc_id").cast("long"), as_bytes().alias("text")).mapInArrow(search, f"`{key}` {key_ddl}, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: (key, rank, doc_id, score).

    ``docs`` has doc_id (a whole number) and text, ``queries`` the column
    ``key`` and text. Rows of one key are one query with the terms of all. A
    null text has no terms; a query without terms, or whose terms no document
    holds, has no rows. Equal scores go by doc_id, a null one last; repeated
    documents are ranked each. Other columns are not looked at.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = queries.schema[key].dataType
    found = [_search_block(docs, block, key, to_arrow_type(kind), kind.simpleString(), k) for block in _query_blocks(queries, key)]
    if not found:
        return queries.where("false").select(key, F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return reduce(DataFrame.unionAll, found).withColumn("rank", rank).where(F.col("rank") <= k).select(key, "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item by the words they share."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
