"""Small helpers shared by the corpus operators: table input, stored results and byte-level words.

The operators work on UTF-8 bytes: white space is ASCII only (space, tab, line
feed, vertical tab, form feed, carriage return), which is what ``bytes.split``
cuts at, so a word is a run of any other characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.sources.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet datasets."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def as_bytes(column: str = "text") -> Column:
    """A text column as its UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def text_key(column: str = "text") -> Column:
    """A number for the text, to tell rows with one id but different texts apart."""
    return F.xxhash64(column)


def rows_of(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
