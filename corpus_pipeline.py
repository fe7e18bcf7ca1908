"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it
as Parquet and reads it again as the next stage's documents, so a stage that
fails can be repeated from its input and no plan grows over several stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.llm import chunks, mixing, packing, quality, simhash
from maskscope.llm.text import read_table
from maskscope.sources.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out that an earlier document has too, and count the characters left."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return chunks.drop_repeats(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source gives its share of words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all tokens in training sequences."""
    # Workers that run all stages have less memory left for known words.
    return packing.pack_documents(docs, cached_words=200_000)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
