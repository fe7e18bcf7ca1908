"""Column expressions that classify one pixel event.

Every function returns a built-in Spark ``Column``: nothing here runs Python per
row, so the expressions stay inside whole-stage code generation and Catalyst can
reuse common sub-expressions such as ``lower(browser_version)``.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from maskscope.functions.definitions import BROWSER_TOKENS, STANDARD, Definitions

NAMED_BUCKETS: tuple[str, ...] = tuple(BROWSER_TOKENS)

# All nine buckets in report order: the named ones, then "others" (a browser
# string that matches no token) and "no_browser" (NULL or empty string).
BUCKETS: tuple[str, ...] = NAMED_BUCKETS + ("others", "no_browser")

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conds: list[Column]) -> Column:
    return reduce(operator.or_, conds)


def masked_flag(user_id: str | Column = "user_id", definitions: Definitions = STANDARD) -> Column:
    """True when the cookie id starts with a mask prefix; NULL ids are not masked."""
    return F.coalesce(_any([_col(user_id).startswith(p) for p in definitions.mask_prefixes]), F.lit(False))


def bucket_flags(browser: str | Column = "browser_version", definitions: Definitions = STANDARD) -> dict[str, Column]:
    """Nine non-NULL booleans, one per bucket, keyed by bucket name.

    The "others" flag negates the OR of all named tokens *before* NULL is turned
    into false, so a NULL browser is in no_browser only, while ``''`` is in both
    others and no_browser and ``' '`` is in others only.
    """
    b = _col(browser)
    low = F.lower(b)
    named = {name: _any([low.contains(t) for t in definitions.browser_tokens[name]]) for name in NAMED_BUCKETS}
    flags = {name: F.coalesce(cond, F.lit(False)) for name, cond in named.items()}
    flags["others"] = F.coalesce(~_any(list(named.values())), F.lit(False))
    flags["no_browser"] = b.isNull() | (F.length(b) == 0)
    return flags


def bucket_names(browser: str | Column = "browser_version") -> Column:
    """Array of the bucket names a browser string falls into, in report order."""
    flags = bucket_flags(browser)
    return F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in BUCKETS]),
        lambda x: x.isNotNull(),
    )


def is_blank(c: str | Column) -> Column:
    """True for NULL or a string of white space only."""
    col = _col(c)
    return col.isNull() | col.rlike(r"^\s*$")


def utc_date(ts: str | Column = "time") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column = "time") -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: str | Column = "time") -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
