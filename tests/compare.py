"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("num", round(v, 9))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
        return ("ts", v.isoformat())
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt

            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    return ("str", str(v))


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    a, b = rows_of(s_rows), rows_of(d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va[0] == "num" and vb[0] == "num":
                assert math.isclose(va[1], vb[1], rel_tol=tol, abs_tol=tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)
