"""Hourly masked rate from the event streams, with late rows routed to a quarantine.

A row is late when its ``time`` is more than the allowance (24 hours) before
the greatest ``time`` among earlier arrivals (smaller ``ingest_time``) of its
table; a row without a time is late too. Late rows are written unchanged to
the quarantine; the others are counted per table and UTC hour. An hour is
final once the greatest time seen is an allowance past its end: no row that
could still arrive for it would be on time. Final hours are emitted once,
with alerts for unusually masked ones; open hours stay in state.

Lateness is exact per row, not per micro-batch. Files arrive in
``ingest_time`` order, so everything in earlier batches arrived earlier and
is summarised by one carried maximum per table. Inside a batch, the maxima of
the minutes of arrival, scanned in order, decide almost every row. Only minutes
with a row that the minute's own arrivals could make late are ordered by
instant. And only rows that took about as long as the allowance to arrive can be
late at all; the others are counted without being compared with anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskscope.functions.flags import MICROS_PER_HOUR, masked_flag, utc_date, utc_hour_start
from maskscope.functions.ratios import ratio
from maskscope.sources.tables import EVENT_SCHEMAS
from maskscope.streaming.sources import event_streams, for_each_batch, run_to_end
from maskscope.streaming.state import BatchState, read_batch_outputs, write_batch_output

ALLOWANCE_MICROS = 24 * MICROS_PER_HOUR
MICROS_PER_MINUTE = 60_000_000
MINUTE = ["source_table", "_minute"]

# Alert thresholds: hours with at least this many events and a masked rate above the limit.
ALERT_MIN_EVENTS = 200
ALERT_MASKED_RATE = 0.5

MAXIMA_SCHEMA = "source_table string, max_time_us long"
HOURS_SCHEMA = "source_table string, window_start timestamp, events bigint, masked bigint"
ALERTS_SCHEMA = "source_table string, window_start timestamp, events bigint, masked_rate double"


def stacked_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """All event streams as one, tagged with ``source_table``; absent columns are NULL."""
    parts = [df.withColumn("source_table", F.lit(name)) for name, df in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def timed(rows: DataFrame) -> DataFrame:
    """Add the time (``_t``), the arrival and the minute of arrival as numbers."""
    arrival = F.unix_micros("ingest_time")
    return rows.withColumns(
        {"_t": F.unix_micros("time"), "_arrival": arrival, "_minute": F.floor(arrival / F.lit(MICROS_PER_MINUTE))}
    )


def is_before(newest: str, allowance_us: int) -> Column:
    """Whether a row's time is more than the allowance before ``newest``."""
    return F.coalesce(F.col("_t") < F.col(newest) - F.lit(allowance_us), F.lit(False))


def newest_by_minute(rows: DataFrame, maxima: DataFrame) -> DataFrame:
    """Per table and minute of arrival: the greatest time before it and up to its end."""
    so_far = Window.partitionBy("source_table").orderBy("_minute")
    before, through = (F.max("_newest").over(so_far.rowsBetween(Window.unboundedPreceding, end)) for end in (-1, 0))
    return (
        rows.groupBy(*MINUTE)
        .agg(F.max("_t").alias("_newest"))
        .join(maxima, "source_table", "left")
        .select(*MINUTE, F.greatest("max_time_us", before).alias("_before"), F.greatest("max_time_us", through).alias("_through"))
    )


def may_be_late(minutes: DataFrame, allowance_us: int) -> Column:
    """Whether a timed row can be late: its delay exceeds the allowance, less what the newest time is ahead of arrival at most.

    Times are hardly ever ahead of arrival. A clock that is makes more rows pass, never fewer than are late.
    """
    ahead = minutes.agg(F.max(F.col("_through") - F.col("_minute") * F.lit(MICROS_PER_MINUTE))).first()[0]
    return F.col("_t").isNull() | (F.col("_t") < F.col("_arrival") + F.lit((ahead or 0) - allowance_us))


def newest_by_instant(rows: DataFrame, suspects: DataFrame, minutes: DataFrame, allowance_us: int) -> DataFrame:
    """The greatest time before each instant of arrival, for minutes whose own arrivals could make a suspect late."""
    in_doubt = (
        suspects.join(minutes, MINUTE)
        .where(is_before("_through", allowance_us) & ~is_before("_before", allowance_us))
        .select(*MINUTE, "_before")
        .distinct()
    )
    earlier = Window.partitionBy(*MINUTE).orderBy("_arrival").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(in_doubt, MINUTE)
        .groupBy(*MINUTE, "_arrival", "_before")
        .agg(F.max("_t").alias("_newest"))
        .select("source_table", "_arrival", F.greatest("_before", F.max("_newest").over(earlier)).alias("_just_before"))
    )


def judge(rows: DataFrame, minutes: DataFrame, instants: DataFrame, allowance_us: int) -> DataFrame:
    """Add ``is_late`` to timed rows, given the greatest times before their minutes and instants of arrival."""
    return (
        rows.join(minutes, MINUTE)
        .join(instants, ["source_table", "_arrival"], "left")
        .withColumn("_before", F.coalesce("_just_before", "_before"))
        .withColumn("is_late", F.col("_t").isNull() | is_before("_before", allowance_us))
        .drop("_t", "_arrival", "_minute", "_before", "_through", "_just_before")
    )


def flag_late(batch: DataFrame, maxima: DataFrame, allowance_us: int = ALLOWANCE_MICROS) -> DataFrame:
    """Add ``is_late`` to the rows of a micro-batch, given each table's maximum time before it."""
    rows = timed(batch)
    minutes = newest_by_minute(rows, maxima)
    return judge(rows, minutes, newest_by_instant(rows, rows, minutes, allowance_us), allowance_us)


class HourlyMaskedRate:
    """The hourly stream job: final hours, alerts and the late-row quarantine under one folder."""

    def __init__(self, spark: SparkSession, folder: str, allowance_us: int = ALLOWANCE_MICROS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.allowance_us = allowance_us
        self.maxima = BatchState(spark, f"{self.folder}/state/maxima", MAXIMA_SCHEMA)
        self.open_hours = BatchState(spark, f"{self.folder}/state/open_hours", HOURS_SCHEMA)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        maxima = self.maxima.before(batch_id)
        held = []

        def hold(df: DataFrame) -> DataFrame:
            """Keep a result in memory; once it is there, Spark knows its size and joins it accordingly."""
            held.append(df.persist())
            df.count()
            return df

        try:
            # Only late rows are needed whole; all others are just counted.
            rows = hold(timed(batch.select("source_table", "time", "ingest_time", masked_flag().alias("is_masked"))))
            minutes = hold(newest_by_minute(rows, maxima))
            suspect = may_be_late(minutes, self.allowance_us)
            suspects = rows.where(suspect)
            instants = hold(newest_by_instant(rows, suspects, minutes, self.allowance_us))
            late = judge(timed(batch).where(suspect), minutes, instants, self.allowance_us).where("is_late").drop("is_late")
            write_batch_output(late, f"{self.folder}/quarantine", batch_id, ("source_table",))

            cleared = judge(suspects, minutes, instants, self.allowance_us).where(~F.col("is_late")).drop("is_late")
            on_time = rows.where(~suspect).select(cleared.columns).unionByName(cleared)
            counted = on_time.groupBy("source_table", utc_hour_start("time").alias("window_start")).agg(
                F.count(F.lit(1)).alias("events"), F.count_if("is_masked").alias("masked")
            )
            hours = (
                self.open_hours.before(batch_id)
                .unionByName(counted)
                .groupBy("source_table", "window_start")
                .agg(F.sum("events").cast("bigint").alias("events"), F.sum("masked").cast("bigint").alias("masked"))
            )
            new_max = (
                maxima.unionByName(minutes.select("source_table", F.col("_through").alias("max_time_us")))
                .groupBy("source_table")
                .agg(F.max("max_time_us").alias("max_time_us"))
            )
            closes = F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR) <= F.col("max_time_us") - F.lit(
                self.allowance_us
            )
            judged = hours.join(new_max, "source_table", "left").withColumn(
                "final", F.coalesce(closes, F.lit(False))
            ).persist()
            final = judged.where("final").select("source_table", "window_start", "events", "masked")
            write_batch_output(final, f"{self.folder}/hours", batch_id)
            write_batch_output(alerts(final), f"{self.folder}/alerts", batch_id)
            self.open_hours.commit(batch_id, judged.where(~F.col("final")))
            self.maxima.commit(batch_id, new_max)
            judged.unpersist()
        finally:
            for df in held:
                df.unpersist()

    def run(self, streams: Mapping[str, DataFrame]) -> None:
        """Process every file present now; a later call resumes from the checkpoint."""
        writer = stacked_streams(streams).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(for_each_batch(self._process))
        run_to_end(writer, "hourly_masked_rate")

    def emitted_hours(self) -> DataFrame:
        return read_batch_outputs(self.spark, f"{self.folder}/hours", HOURS_SCHEMA)

    def final_hours(self) -> DataFrame:
        """Every hour with on-time rows once input has ended: emitted hours plus those still open."""
        hours = self.emitted_hours().unionByName(self.open_hours.latest())
        return hours.select("*", ratio("masked", "events").alias("masked_rate"))

    def final_alerts(self) -> DataFrame:
        """Alerts emitted so far plus those of the hours the end of input closes."""
        emitted = read_batch_outputs(self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA)
        return emitted.unionByName(alerts(self.open_hours.latest()))

    def quarantine(self, table: str) -> DataFrame:
        """Late rows of one table, with that table's own columns."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMAS[table].fields)
        rows = read_batch_outputs(self.spark, f"{self.folder}/quarantine", f"{schema}, source_table string")
        return rows.where(F.col("source_table") == table).drop("source_table")

    def late_rows_summary(self) -> DataFrame:
        """Late rows per table and UTC arrival date, and how many of them had no time."""
        parts = [
            self.quarantine(t).select(
                F.lit(t).alias("source_table"),
                utc_date("ingest_time").alias("arrival_date"),
                F.col("time").isNull().alias("no_time"),
            )
            for t in EVENT_SCHEMAS
        ]
        return (
            reduce(DataFrame.unionByName, parts)
            .groupBy("source_table", "arrival_date")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.count_if("no_time").alias("null_time"))
        )


def alerts(hours: DataFrame) -> DataFrame:
    """Hours with enough events whose masked rate is above the alert limit."""
    rate = ratio("masked", "events")
    return hours.where((F.col("events") >= ALERT_MIN_EVENTS) & (rate > ALERT_MASKED_RATE)).select(
        "source_table", "window_start", "events", rate.alias("masked_rate")
    )


def run_hourly(spark: SparkSession, folders: Mapping[str, str], folder: str) -> HourlyMaskedRate:
    job = HourlyMaskedRate(spark, folder)
    job.run(event_streams(spark, folders))
    return job
