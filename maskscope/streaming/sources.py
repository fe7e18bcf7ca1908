"""Event tables as streams: growing folders of files under their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from maskscope.plans.stores import check_schema
from maskscope.sources.tables import EVENT_SCHEMAS


def event_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one event table's files as a stream; all files on hand make one micro-batch.

    A delivery written by several tasks has several files whose arrivals
    overlap, so only whole deliveries follow each other in ``ingest_time``
    order. ``files_per_trigger`` cuts the files on hand into smaller batches,
    oldest first; jobs that depend on arrival order need files in that order then.

    The files on hand are checked against the declared schema before the
    stream starts; the stream itself is read with the declared schema, so a
    file with other column types fails the query instead of being misread.
    """
    check_schema(spark.read.parquet(folder), table)
    reader = spark.readStream.schema(EVENT_SCHEMAS[table]).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def event_streams(spark: SparkSession, folders: Mapping[str, str], files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    return {t: event_stream(spark, f, t, files_per_trigger) for t, f in folders.items()}


@contextmanager
def at_most_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Let streams that first start inside keep their state in ``most`` partitions at most.

    A stream takes the number from the session as it starts, and from its
    checkpoint ever after, so the session gets its own setting back at once.
    """
    key = "spark.sql.shuffle.partitions"
    own = spark.conf.get(key)
    spark.conf.set(key, min(int(own), most))
    try:
        yield
    finally:
        spark.conf.set(key, own)


def run_to_end(writer, query_name: str | None = None) -> None:
    """Run a stream writer over every file present now, then stop (``availableNow``)."""
    run_all_to_end({query_name: writer})


def run_all_to_end(writers: Mapping[str | None, DataStreamWriter]) -> None:
    """Run stream writers by query name side by side, each over every file present now."""
    await_all([start_to_end(writer, name) for name, writer in writers.items()])


def start_to_end(writer: DataStreamWriter, query_name: str | None = None) -> StreamingQuery:
    """Start a stream writer that stops by itself after every file present now."""
    return (writer.queryName(query_name) if query_name else writer).trigger(availableNow=True).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function so the batch id reaches it as an int."""

    def run(df: DataFrame, batch_id: int) -> None:
        fn(df, int(batch_id))

    return run
