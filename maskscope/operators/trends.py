"""Daily masked-rate series: day-over-day change, rolling rate, anomalies, forecast.

Every series starts as a grouped count per (table, day), so the windows below
run over one row per day, never over events. Their partitions hold one table's
(or one client's table's) days: their size follows the time span, not the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskscope.functions.flags import masked_flag, utc_date
from maskscope.functions.ratios import ratio
from maskscope.operators.breakdowns import per_table


def daily_counts(events: dict[str, DataFrame], by_client: bool = False) -> DataFrame:
    """Rows and masked rows per (client,) table and UTC day, NULL times left out."""
    keys = ["client_id"] if by_client else []

    def build(name: str, df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("time").isNotNull())
            .select(*keys, F.lit(name).alias("source_table"), utc_date("time").alias("event_date"), masked_flag().alias("m"))
            .groupBy(*keys, "source_table", "event_date")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("m").alias("masked"))
        )

    return per_table(events, build)


def masked_rate_daily_change(events: dict[str, DataFrame], jump: float = 0.10) -> DataFrame:
    """Day-over-day change of the masked rate per client and table, flagging jumps."""
    daily = daily_counts(events, by_client=True).withColumn("masked_rate", ratio("masked", "events"))
    w = Window.partitionBy("client_id", "source_table").orderBy("event_date")
    return (
        daily.withColumn("prev_date", F.lag("event_date").over(w))
        .withColumn("prev_rate", F.lag("masked_rate").over(w))
        .where(F.col("prev_date") == F.date_sub("event_date", 1))
        .select(
            "client_id",
            "source_table",
            "event_date",
            "masked_rate",
            (F.col("masked_rate") - F.col("prev_rate")).alias("change"),
            (F.abs(F.col("masked_rate") - F.col("prev_rate")) >= F.lit(jump)).alias("jump"),
        )
    )


def masked_rate_rolling_7d(
    events: dict[str, DataFrame], days: int = 7, daily: DataFrame | None = None
) -> DataFrame:
    """Rolling ``days``-day masked rate per table, for every date of its span.

    ``daily`` may hold ``daily_counts(events)`` already computed (stored).
    """
    daily = daily if daily is not None else daily_counts(events)
    spans = daily.groupBy("source_table").agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    calendar = spans.select("source_table", F.explode(F.sequence("lo", "hi")).alias("event_date"))
    filled = calendar.join(daily, ["source_table", "event_date"], "left").select(
        "source_table",
        "event_date",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("masked", F.lit(0)).alias("masked"),
    )
    w = Window.partitionBy("source_table").orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    return filled.select(
        "source_table",
        "event_date",
        F.sum("events").over(w).cast("bigint").alias("events_7d"),
        F.sum("masked").over(w).cast("bigint").alias("masked_7d"),
    ).withColumn("rate_7d", ratio("masked_7d", "events_7d"))


def masked_rate_anomaly_days(
    events: dict[str, DataFrame], threshold: float = 3.0, daily: DataFrame | None = None
) -> DataFrame:
    """Days whose masked rate is more than ``threshold`` population deviations from the table mean."""
    daily = (daily if daily is not None else daily_counts(events)).withColumn("rate", ratio("masked", "events"))
    stats = daily.groupBy("source_table").agg(
        F.avg("rate").alias("mean"), F.stddev_pop("rate").alias("sd")
    )
    # One row per table: bounded by the number of event tables.
    return (
        daily.join(F.broadcast(stats), "source_table")
        .where((F.col("sd") > 0) & (F.abs(F.col("rate") - F.col("mean")) > F.lit(threshold) * F.col("sd")))
        .select("source_table", "event_date", "rate", ((F.col("rate") - F.col("mean")) / F.col("sd")).alias("z"))
    )


def masked_rate_forecast(
    events: dict[str, DataFrame], horizon: int = 7, history: int = 28, daily: DataFrame | None = None
) -> DataFrame:
    """Forecast each table's daily masked rate for the ``horizon`` days after its last day.

    Model: over the last ``history`` days, a least-squares linear trend of the
    daily rate (weighted by nothing, one point per day) plus the mean residual
    of each weekday. Fitted with plain aggregates (sums of x, y, xy, xx), so it
    runs as two small grouped aggregates; forecasts are clipped to [0, 1].
    Also reports the residual standard deviation as a rough error band.
    ``daily`` may hold ``daily_counts(events)`` already computed (stored).
    """
    daily = (daily if daily is not None else daily_counts(events)).withColumn("rate", ratio("masked", "events"))
    last = daily.groupBy("source_table").agg(F.max("event_date").alias("last_date"))
    recent = (
        daily.join(F.broadcast(last), "source_table")
        .where(F.col("event_date") > F.date_sub("last_date", history))
        .withColumn("x", F.datediff("event_date", "last_date").cast("double"))
    )
    fit = recent.groupBy("source_table", "last_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("rate").alias("my"),
        F.covar_pop("x", "rate").alias("cxy"),
        F.var_pop("x").alias("vx"),
    )
    fit = fit.withColumn(
        "slope", F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    ).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    resid = (
        recent.join(F.broadcast(fit.select("source_table", "slope", "intercept")), "source_table")
        .withColumn("resid", F.col("rate") - (F.col("intercept") + F.col("slope") * F.col("x")))
        .withColumn("dow", F.dayofweek("event_date"))
    )
    weekday = resid.groupBy("source_table", "dow").agg(F.avg("resid").alias("season"))
    spread = resid.groupBy("source_table").agg(F.stddev_pop("resid").alias("resid_sd"))
    future = fit.select(
        "source_table",
        "slope",
        "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("x"),
        "last_date",
    ).withColumn("forecast_date", F.date_add("last_date", F.col("x"))).withColumn("dow", F.dayofweek("forecast_date"))
    raw = F.col("intercept") + F.col("slope") * F.col("x") + F.coalesce(F.col("season"), F.lit(0.0))
    return (
        future.join(weekday, ["source_table", "dow"], "left")
        .join(spread, "source_table", "left")
        .select(
            "source_table",
            "forecast_date",
            F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)).alias("masked_rate_forecast"),
            F.coalesce(F.col("resid_sd"), F.lit(0.0)).alias("residual_sd"),
        )
    )
