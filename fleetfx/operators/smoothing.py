"""Smoothing, cleaning and forecasting of rate series.

The EWMA recursion runs per code in pandas through ``applyInPandas`` on the
small per-day table of closes; clipping and forecasting are built-in Spark
aggregates.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from fleetfx.operators.quotes import daily_closes, usable

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)


def close_rate_ewma(quotes: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted moving average of each code's daily closes.

    On a code's first date the average is the close; afterwards
    ``alpha * close + (1 - alpha) * previous``.  One group is one code's
    daily closes, a few hundred rows per year of history.
    """
    closes = daily_closes(quotes).select("code", "date", "close_rate")

    def ewma(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        out = pdf["close_rate"].ewm(alpha=alpha, adjust=False).mean()
        return pd.DataFrame(
            {"code": pdf["code"], "date": pdf["date"], "close_rate": pdf["close_rate"], "ewma": out}
        )

    return closes.groupBy("code").applyInPandas(
        ewma, "code string, date date, close_rate double, ewma double"
    )


def rate_outlier_filter(quotes: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Repeated ``sigmas``-sigma clipping of each code's quotes per day.

    Each round computes the mean and population standard deviation of the
    remaining rates and removes every rate further than ``sigmas`` deviations
    from the mean, until a round removes nothing.  Copies of one quote_id
    count once.

    The quotes are hash-partitioned by (code, date) once; every round is a
    window aggregate over that same partitioning, so rounds add no shuffle.
    Rounds stop when no group changes (checked with one count per round);
    groups that converged early simply stop changing.
    """
    rows = (
        usable(quotes)
        .groupBy("code", "date", "quote_id")
        .agg(F.first("rate").alias("rate"))
        .withColumn("kept", F.lit(True))
    )
    group = Window.partitionBy("code", "date")
    spark = quotes.sparkSession
    reliable = spark.sparkContext.getCheckpointDir() is not None
    current = rows.persist()
    for round_no in itertools.count(1):
        kept_rate = F.when(F.col("kept"), F.col("rate"))
        # Two passes: deviations are taken around the very mean each rate is
        # compared with, so a group of equal rates never loses one to rounding.
        with_mean = current.withColumn("_mean", F.avg(kept_rate).over(group))
        sq_dev = F.when(F.col("kept"), F.pow(F.col("rate") - F.col("_mean"), 2))
        with_std = with_mean.withColumn("_std", F.sqrt(F.avg(sq_dev).over(group)))
        stays = F.col("kept") & ~(
            F.abs(F.col("rate") - F.col("_mean")) > F.lit(sigmas) * F.col("_std")
        )
        nxt = (
            with_std.withColumn("_was", F.col("kept"))
            .withColumn("kept", stays)
            .drop("_mean", "_std")
        )
        if reliable and round_no % 8 == 0:
            nxt = nxt.checkpoint(eager=True)
        else:
            nxt = nxt.persist()
        changed = nxt.where(F.col("_was") & ~F.col("kept")).limit(1).count()
        current.unpersist()
        current = nxt.drop("_was")
        if changed == 0:
            break
    kept_rate = F.when(F.col("kept"), F.col("rate"))
    final = current.withColumn("_mean", F.avg(kept_rate).over(group))
    sq_dev = F.when(F.col("kept"), F.pow(F.col("rate") - F.col("_mean"), 2))
    return final.groupBy("code", "date").agg(
        F.count_if(F.col("kept")).cast("bigint").alias("n_kept"),
        F.count_if(~F.col("kept")).cast("bigint").alias("n_removed"),
        F.first("_mean").alias("clean_mean"),
        F.sqrt(F.avg(sq_dev)).alias("clean_std"),
    )


def rate_forecast_next_close(quotes: DataFrame, lookback: int = 30) -> DataFrame:
    """Next-day close of each code from a least-squares line through its last closes.

    The line is fitted to the last ``lookback`` closes against their day
    offset from the latest close and read one day later; with a single close
    the forecast is that close.  Everything is built-in aggregation.
    """
    closes = daily_closes(quotes).select("code", "date", "close_rate")
    w = Window.partitionBy("code").orderBy(F.desc("date"))
    recent = closes.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= lookback)
    last_date = F.max("date").over(Window.partitionBy("code"))
    points = recent.select(
        "code", "date", "close_rate", F.datediff("date", last_date).cast("double").alias("x")
    )
    fit = points.groupBy("code").agg(
        F.max("date").alias("last_date"),
        F.max_by("close_rate", "date").alias("last_close"),
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.regr_slope("close_rate", "x").alias("slope"),
        F.regr_intercept("close_rate", "x").alias("intercept"),
    )
    forecast = F.when(
        F.col("slope").isNotNull(), F.col("intercept") + F.col("slope")
    ).otherwise(F.col("last_close"))
    return fit.select(
        "code",
        "last_date",
        "last_close",
        F.date_add("last_date", 1).alias("forecast_date"),
        forecast.alias("forecast_close"),
        "n_points",
    )
