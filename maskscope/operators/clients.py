"""Client registry: which advertiser a code names and which server hosts it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def client_registry(advertiser: DataFrame, infra: DataFrame, servers: DataFrame) -> DataFrame:
    """Every client with each reporting server it is assigned to (inner joins).

    Clients without an infrastructure row, or assigned only to a server that is
    not registered, drop out.
    """
    return (
        advertiser.select("client_id", "client_name", "client_code")
        .join(infra.select("client_id", "server_id"), "client_id")
        .join(servers.select("server_id", "region"), "server_id")
        .select("client_id", "client_name", "client_code", "server_id", "region")
    )


def code_matches(code: str):
    """Case-insensitive, untrimmed equality of ``client_code`` with ``code``."""
    return F.lower(F.col("client_code")) == F.lit(code.lower())


def resolve_client(
    advertiser: DataFrame, infra: DataFrame, servers: DataFrame, code: str
) -> DataFrame:
    """The one client (and its server) a code names: the lowest (client_id, server_id).

    Returns no row when nothing matches.
    """
    return (
        client_registry(advertiser.where(code_matches(code)), infra, servers)
        .orderBy("client_id", "server_id")
        .limit(1)
        .select("client_id", "client_name", "server_id", "region")
    )


def client_id_for_code(advertiser: DataFrame, code: str) -> int | None:
    """The lowest advertiser ``client_id`` whose code matches, ignoring case; None if none."""
    row = advertiser.where(code_matches(code)).agg(F.min("client_id").alias("id")).first()
    return None if row is None or row["id"] is None else int(row["id"])


def client_code_collisions(advertiser: DataFrame) -> DataFrame:
    """Codes the case-insensitive lookup cannot tell apart, or that only match after trimming.

    The key of a code is its lower-cased, trimmed form. A key is listed when two
    or more advertiser rows share it, or when any of its rows carries spaces
    around the code.
    """
    keyed = advertiser.where(F.col("client_code").isNotNull()).select(
        F.lower(F.trim("client_code")).alias("code_key"),
        "client_id",
        "client_code",
        (F.col("client_code") != F.trim("client_code")).alias("padded"),
    )
    grouped = keyed.groupBy("code_key").agg(
        F.array_sort(F.collect_list(F.struct("client_id", "client_code"))).alias("rows"),
        F.max(F.col("padded").cast("int")).alias("padded"),
    )
    return grouped.where((F.size("rows") >= 2) | (F.col("padded") == 1)).select(
        "code_key",
        F.col("rows.client_id").alias("client_ids"),
        F.col("rows.client_code").alias("codes"),
    )
