"""Where the pixel logs and their reference tables come from.

A ``TableSource`` names a root folder (one Parquet dataset per table) or a
catalog database. Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan of whichever source is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The four event tables, one per kind of tracking pixel.
EVENT_TABLES: tuple[str, ...] = ("impression_log", "click_log", "page_visit_log", "conversion_log")

_SHARED = [
    T.StructField("event_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("browser_version", T.StringType()),
    T.StructField("site_id", T.LongType()),
]


def _schema(*extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(_SHARED + [T.StructField(n, t) for n, t in extra])


# Declared schema of each event table: shared columns first, then its own.
EVENT_SCHEMAS: dict[str, T.StructType] = {
    "impression_log": _schema(
        ("creative_size_id", T.LongType()),
        ("page_id", T.LongType()),
        ("placement_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("country_code", T.StringType()),
        ("referrer_url", T.StringType()),
    ),
    "click_log": _schema(
        ("creative_size_id", T.LongType()),
        ("page_id", T.LongType()),
        ("placement_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("impression_event_id", T.LongType()),
        ("landing_url", T.StringType()),
    ),
    "page_visit_log": _schema(
        ("page_id", T.LongType()),
        ("page_url", T.StringType()),
        ("referrer_url", T.StringType()),
    ),
    "conversion_log": _schema(
        ("page_id", T.LongType()),
        ("activity_type", T.StringType()),
        ("revenue", T.DoubleType()),
        ("quantity", T.IntegerType()),
        ("order_ref", T.StringType()),
    ),
}

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("pixel_type", T.StringType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("filter_expr", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSource:
    """Reads named tables from ``root/<name>.parquet`` or, without a root, the catalog.

    ``tables`` supplies DataFrames for some names directly, for inputs that
    live elsewhere: the client registry and the site lookup usually sit in a
    relational database, read with ``spark.read.jdbc`` (for a large lookup,
    with the ``query`` option so the database itself removes duplicates).
    """

    spark: SparkSession
    root: str | None = None
    database: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.root is not None:
            return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        qualified = f"{self.database}.{name}" if self.database else name
        return self.spark.read.table(qualified)

    def events(self) -> dict[str, DataFrame]:
        """The four event tables by name."""
        return {name: self.read(name) for name in EVENT_TABLES}

    def rules(self) -> DataFrame:
        return self.read("channel_rules")

    def site_lookup(self) -> DataFrame:
        return self.read("site_lookup")

    def advertiser(self) -> DataFrame:
        return self.read("advertiser")

    def advertiser_infra(self) -> DataFrame:
        return self.read("advertiser_infra")

    def infra_server(self) -> DataFrame:
        return self.read("infra_server")


def table_source(spark: SparkSession, root: str | TableSource | None) -> TableSource:
    """What a job reads from: a ready ``TableSource``, a folder of tables, or the catalog without either."""
    return root if isinstance(root, TableSource) else TableSource(spark, root)


def union_events(events: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Stack the chosen columns of several event tables, tagged with ``source_table``.

    Each branch is pruned to ``columns`` before the union, so every scan reads
    only what the caller needs.
    """
    from pyspark.sql import functions as F

    parts = [
        df.select(F.lit(name).alias("source_table"), *[F.col(c) for c in columns])
        for name, df in events.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
