"""Quality rules: counts of each text's shape and the perplexity of its characters decide what stays.

The language model is a modified Kneser-Ney model per declared language
(``char_lm``). It is counted over every document in ordinary typography (few
symbols, mostly lower-case letters); boilerplate in capitals, tables and markup
would otherwise teach the model to expect them. Each language has its own band
of accepted perplexity around the median of all its documents: text above it
doesn't read like the language, text below it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm.char_lm import CharModels
from maskscope.llm.text import as_bytes, checkpointed, read_table, rows_of, text_key

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
UPPER_BAND = 1.7  # times the language's median perplexity
LOWER_BAND = 0.5
NO_LANGUAGE = "und"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int32)
    for i, run in enumerate(runs):
        j = first.setdefault(run, i)
        if j != i:
            for k in (i, j):
                covered[k] += 1
                covered[min(k + window, len(words))] -= 1
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        sum(joined.count(bytes([c])) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def is_ordinary(text: bytes) -> bool:
    """Whether a text is set in ordinary typography: a symbol per ten words at most, few capitals.

    Letters outside ASCII count as small ones, so that an abbreviation in
    Latin capitals doesn't outweigh a text in another script.
    """
    data = np.frombuffer(text, np.uint8)
    kinds = np.bincount(data, minlength=256)
    words = int(kinds[[9, 10, 11, 12, 13, 32]].sum()) + 1
    capitals, small = int(kinds[65:91].sum()), int(kinds[97:123].sum() + kinds[0xC2:].sum())
    return 10 * int(kinds[list(SYMBOLS)].sum()) <= words and 4 * capitals <= small


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, the measures, base_failed, kept, language, perplexity) for every row of ``docs``.

    ``kept`` is false for documents that fail the base rules and for those
    outside their language's perplexity band. A null text has no words and
    fails; a null language is a language of its own; repeated rows are judged
    alike; other columns are ignored. ``text_key`` tells rows with one id but
    other texts apart.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("label"), as_bytes().alias("text"), text_key().alias("text_key"))
    shared = docs.sparkSession.sparkContext.broadcast(CharModels.fit(texts, is_ordinary))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in rows_of(batches):
            found = []
            for label, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found.append((*measures(text), models.cross_entropy(text, [label])[0]))
            columns = list(zip(*found)) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3)]
                + [pa.array(c, pa.int64()) for c in columns[:5]]
                + [pa.array(columns[5], pa.float64())],
                ["doc_id", "language", "text_key", *MEASURES, "entropy"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, language string, text_key long, {', '.join(f'{m} long' for m in MEASURES)}, entropy double"
    scored = checkpointed(
        texts.mapInArrow(judge, schema).withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )
    middle = scored.where(~F.col("base_failed")).groupBy("language").agg(
        F.percentile_approx("entropy", 0.5, 10000).alias("middle")
    )
    off = F.col("entropy") - F.col("middle")
    in_band = off.between(float(np.log(LOWER_BAND)), float(np.log(UPPER_BAND)))
    return scored.join(F.broadcast(middle), "language", "left").select(
        "doc_id",
        "text_key",
        *MEASURES,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(in_band, F.lit(False))).alias("kept"),
        "language",
        F.exp("entropy").alias("perplexity"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return score_documents(read_table(spark, root, "documents")).drop("text_key")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject."""
    rejected = score_documents(docs).where(~F.col("kept")).select("doc_id", "text_key", "language").distinct()
    d, r = docs.alias("d"), rejected.alias("r")
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
        & (text_key("d.text") == F.col("r.text_key"))
        & (F.coalesce("d.lang", F.lit(NO_LANGUAGE)) == F.col("r.language"))
    )
    return d.join(r, same, "left_anti")
