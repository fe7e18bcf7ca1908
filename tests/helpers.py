"""Small hand-built inputs for unit tests.

Every row here is made up for the tests; none of it comes from real traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators.rules import Rule
from maskscope.sources.tables import EVENT_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """An aware UTC timestamp from ``YYYY-MM-DD HH:MM[:SS]``."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def events_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """An event table under its declared schema; missing columns are NULL.

    ``time`` and ``ingest_time`` may be given as text; ``ingest_time``
    defaults to ``time`` (or a fixed instant when there is no time).
    """
    schema = EVENT_SCHEMAS[table]
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("event_id", i + 1)
        r.setdefault("client_id", 1)
        for k in ("time", "ingest_time"):
            if isinstance(r.get(k), str):
                r[k] = ts(r[k])
        r.setdefault("ingest_time", r.get("time") or ts("2024-01-01 00:00"))
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def rule(
    rule_id: int,
    table: str | None,
    filter_expr: str | None,
    channel_type: str | None = "Display",
    channel: str | None = "Prospecting",
    pixel_type: str | None = "Impression",
    client_id: int = 1,
    status: str = "active",
) -> Rule:
    return Rule(rule_id, client_id, pixel_type, channel_type, channel, table, filter_expr, status)
