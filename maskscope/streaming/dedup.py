"""Drop redelivered pixel rows from the event streams, remembering ids for 48 hours.

Per table and event id the first arrival is kept; a later arrival is dropped
when it comes within the memory span (48 hours of ``ingest_time``) of the
kept one, and kept, and remembered anew, when it comes later than that.
Among arrivals at the same instant one row is kept.

The remembered ids (those kept within the last 48 hours of arrivals) are the
state, carried between micro-batches in a ``BatchState``; ids older than the
span are expired after each batch, so the state holds about two days of ids.
Inside a batch an id can be kept more than once only if the batch spans more
than 48 hours; each round of the loop below picks, per id, the first arrival
past the span of the last kept one, and the number of rounds is bounded by the
batch's arrival span, so the result is exact for any batch size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.functions.flags import MICROS_PER_HOUR
from maskscope.sources.tables import EVENT_SCHEMAS
from maskscope.streaming.lateness import stacked_streams
from maskscope.streaming.sources import event_streams, for_each_batch, run_to_end
from maskscope.streaming.state import BatchState, read_batch_outputs, write_batch_output

MEMORY_MICROS = 48 * MICROS_PER_HOUR
KEYS = ["source_table", "event_id"]
SEEN_SCHEMA = "source_table string, event_id bigint, kept_us long"
SUMMARY_SCHEMA = "source_table string, rows_in bigint, rows_kept bigint"


def kept_arrivals(
    arrivals: DataFrame, seen: DataFrame, memory_us: int, rounds: int, held: list[DataFrame] | None = None
) -> DataFrame:
    """(table, event id, arrival) of the arrivals to keep, given the ids remembered before.

    ``arrivals`` holds one row per distinct (table, event id, ``_i``) instant
    and is read twice, so the caller should have persisted it. Each round
    keeps, per id, the first arrival past the memory of the last kept one; the
    ids still pending shrink fast (most ids arrive once), so each round's
    result is persisted and the loop stops as soon as nothing is pending,
    instead of stacking ``rounds`` copies of the plan. The persisted frames are
    appended to ``held``; the caller releases them once the result has been
    used. Ids are as many as events, so they are merged where they lie and
    never collected for a broadcast.
    """
    held = held if held is not None else []
    waiting = arrivals.select(*KEYS, "_i")
    pending = waiting.join(seen.hint("merge"), KEYS, "left").withColumnRenamed("kept_us", "_last")
    kept = []
    for later_rounds in reversed(range(rounds)):
        eligible = pending.where(F.col("_last").isNull() | (F.col("_i") - F.col("_last") > F.lit(memory_us)))
        nxt = eligible.groupBy(*KEYS).agg(F.min("_i").alias("_k")).persist()
        kept.append(nxt)
        held.append(nxt)
        if not later_rounds:
            break
        # An id that waits on has just been kept, so the ids remembered before aren't joined again.
        waiting = pending = (
            waiting.join(nxt.hint("merge"), KEYS)
            .where(F.col("_i") > F.col("_k"))
            .select(*KEYS, "_i", F.col("_k").alias("_last"))
            .persist()
        )
        held.append(pending)
        if pending.isEmpty():
            break
    out = kept[0]
    for k in kept[1:]:
        out = out.unionByName(k)
    return out.withColumnRenamed("_k", "_i")


class StreamDedup:
    """The dedup stream job: kept rows, per-batch tallies and the remembered ids."""

    def __init__(self, spark: SparkSession, folder: str, memory_us: int = MEMORY_MICROS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.memory_us = memory_us
        self.seen = BatchState(spark, f"{self.folder}/state/seen", SEEN_SCHEMA)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("_i", F.unix_micros("ingest_time"))
        instant = [*KEYS, "_i"]
        # Ids and instants decide what is kept; whole rows are read once, to be written.
        # Every later step goes by id, so the instants are dealt out by id once.
        arrivals = arrived.groupBy(*instant).agg(F.count(F.lit(1)).alias("rows")).repartition(*KEYS).persist()
        tables = (
            arrivals.groupBy("source_table")
            .agg(F.sum("rows").alias("rows_in"), F.min("_i").alias("_oldest"), F.max("_i").alias("_newest"))
            .persist()
        )
        held = [arrivals, tables]
        try:
            span = tables.agg((F.max("_newest") - F.min("_oldest")).alias("span")).first()["span"]
            rounds = 1 if span is None else int(span // self.memory_us) + 1
            seen = self.seen.before(batch_id)
            keep = kept_arrivals(arrivals, seen, self.memory_us, rounds, held)
            # One row per arrival instant of an id: the first met at that instant.
            kept_rows = arrived.join(keep.hint("merge"), instant, "left_semi").dropDuplicates(instant)
            write_batch_output(kept_rows.drop("_i"), f"{self.folder}/kept", batch_id, ("source_table",))

            tally_kept = keep.groupBy("source_table").agg(F.count(F.lit(1)).alias("rows_kept"))
            write_batch_output(
                tables.join(tally_kept, "source_table", "left").select(
                    "source_table", "rows_in", F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept")
                ),
                f"{self.folder}/summary",
                batch_id,
            )

            # Remember the latest kept arrival per id; forget ids whose memory
            # ended before the newest arrival of their table in this batch.
            remembered = (
                seen.unionByName(keep.select(*KEYS, F.col("_i").alias("kept_us")))
                .groupBy(*KEYS)
                .agg(F.max("kept_us").alias("kept_us"))
                .join(tables.select("source_table", "_newest"), "source_table", "left")
                .where(F.col("_newest").isNull() | (F.col("kept_us") + F.lit(self.memory_us) >= F.col("_newest")))
                .drop("_newest")
            )
            self.seen.commit(batch_id, remembered)
        finally:
            for df in held:
                df.unpersist()

    def run(self, streams: Mapping[str, DataFrame]) -> None:
        writer = stacked_streams(streams).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(for_each_batch(self._process))
        run_to_end(writer, "dedup")

    def summary(self) -> DataFrame:
        """Rows read and rows kept per table over every processed batch."""
        return (
            read_batch_outputs(self.spark, f"{self.folder}/summary", SUMMARY_SCHEMA)
            .groupBy("source_table")
            .agg(F.sum("rows_in").cast("bigint").alias("rows_in"), F.sum("rows_kept").cast("bigint").alias("rows_kept"))
        )

    def kept(self, table: str) -> DataFrame:
        """The deduplicated rows of one table, with that table's own columns."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMAS[table].fields)
        rows = read_batch_outputs(self.spark, f"{self.folder}/kept", f"{schema}, source_table string")
        return rows.where(F.col("source_table") == table).drop("source_table")


def run_dedup(spark: SparkSession, folders: Mapping[str, str], folder: str) -> StreamDedup:
    job = StreamDedup(spark, folder)
    job.run(event_streams(spark, folders))
    return job
