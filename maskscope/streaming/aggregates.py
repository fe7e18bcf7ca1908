"""Running totals kept current from the event streams: daily overview and rule counts.

Both are plain streaming aggregations: Spark keeps the running counters per
key in its checkpointed state store and, in update mode, hands each
micro-batch the keys that changed with their new totals. Those totals replace
the old ones in a published table (``BatchState``), so readers always see a
complete, consistent table, and a rerun batch replaces rather than adds.
Late rows simply update their old day; nothing is dropped.

The state holds a row per key, so it grows with clients, days and sites, not with
events. Its number of partitions is therefore bounded apart from the session's:
every task that updates state reports figures for all state partitions to the
driver, which adds up to the square of their number in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.functions.flags import masked_flag, utc_date
from maskscope.functions.ratios import COUNTER_COLUMNS, ratio
from maskscope.operators.counts import DateWindow, attach_labels, rule_slot_counts
from maskscope.operators.rules import Rule
from maskscope.streaming.sources import at_most_partitions, await_all, event_streams, for_each_batch, start_to_end
from maskscope.streaming.state import BatchState

DAILY_KEYS = ("client_id", "source_table", "event_date")
DAILY_SCHEMA = "client_id bigint, source_table string, event_date date, events bigint, masked bigint"

RULE_KEYS = ("rule_id", "dimension_id")
RULE_SCHEMA = "rule_id int, dimension_id string, " + ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)

#: State partitions of a stream that starts anew, unless the session has fewer. Raise it for very many keys.
STATE_PARTITIONS = 32


class PublishedAggregate:
    """A streaming aggregate of counters, whose current totals are published as a table after each batch."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: str, state_partitions: int = STATE_PARTITIONS
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.state_partitions = state_partitions
        self.table = BatchState(spark, f"{self.folder}/table", schema)

    def _publish(self, changed: DataFrame, batch_id: int) -> None:
        # Counters only grow, so the larger of a key's old and new total is the
        # current one. Grouping reads ``changed`` once, which matters: every read
        # runs the batch's whole aggregation. It also takes NULL keys as equal.
        totals = self.table.before(batch_id).unionByName(changed).groupBy(*self.keys)
        counters = [c for c in changed.columns if c not in self.keys]
        self.table.commit(batch_id, totals.agg(*[F.max(c).alias(c) for c in counters]))

    def run(self, aggregate: DataFrame, query_name: str | None = None) -> None:
        """Process every file present now; a later call resumes from the checkpoint."""
        writer = (
            aggregate.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(for_each_batch(self._publish))
        )
        with at_most_partitions(self.spark, self.state_partitions):
            query = start_to_end(writer, query_name)
        await_all([query])

    def current(self) -> DataFrame:
        return self.table.latest()


def daily_overview_aggregate(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Events and masked events per client, table and UTC event date, however late."""
    parts = [
        df.where(F.col("time").isNotNull()).select(
            "client_id",
            F.lit(name).alias("source_table"),
            utc_date("time").alias("event_date"),
            masked_flag().alias("is_masked"),
        )
        for name, df in streams.items()
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy(*DAILY_KEYS)
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_masked").alias("masked"))
    )


def stream_daily_overview(
    spark: SparkSession, folders: Mapping[str, str], state_folder: str, state_partitions: int = STATE_PARTITIONS
) -> DataFrame:
    """Run the daily overview over the files present and return the published table."""
    job = PublishedAggregate(spark, state_folder, DAILY_KEYS, DAILY_SCHEMA, state_partitions)
    job.run(daily_overview_aggregate(event_streams(spark, folders)), "daily_overview")
    return job.current().select(*DAILY_KEYS, "events", "masked", ratio("masked", "events").alias("masked_rate"))


def stream_rule_counts(
    spark: SparkSession,
    folders: Mapping[str, str],
    rules: Sequence[Rule],
    window: DateWindow,
    state_folder: str,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Keep the counts table of fixed rules current from the streams; return it labelled."""
    job = PublishedAggregate(spark, state_folder, RULE_KEYS, RULE_SCHEMA, state_partitions)
    streams = event_streams(spark, folders)
    counts = rule_slot_counts(streams, rules, window)
    if counts is not None:
        job.run(counts, "rule_counts")
    usable = [r for r in rules if r.active and r.table in streams]
    return attach_labels(job.current(), usable)
