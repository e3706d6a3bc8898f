"""One gapless table of daily rates from intraday quotes and daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfx.operators.as_of import is_positive_rate
from fleetfx.session import fresh_dir


def day_rates(quotes: DataFrame, snapshot_rates: DataFrame) -> DataFrame:
    """(code, date, day) with the day's rate as a struct that says whether it is from a quote.

    The last quote of a day goes before its last snapshot; among snapshots of
    one moment the highest rate counts.
    """
    fields = lambda is_quote, at, quote_id: F.struct(F.lit(is_quote).alias("is_quote"), F.col(at).alias("at"), quote_id.alias("quote_id"), "rate")
    from_quotes = quotes.select("code", "date", "rate", fields(True, "quoted_at", F.col("quote_id")).alias("day"))
    from_snapshots = snapshot_rates.select("code", "date", "rate", fields(False, "fetched_at", F.lit(None).cast("long")).alias("day"))
    rows = from_quotes.unionByName(from_snapshots).where(F.col("code").isNotNull() & F.col("date").isNotNull() & is_positive_rate())
    return rows.groupBy("code", "date").agg(F.max("day").alias("day"))


def daily_rate_table(currencies: DataFrame, quotes: DataFrame, snapshot_rates: DataFrame) -> DataFrame:
    """Each listed code's rate on every date between the first and last date of any rate.

    ``origin`` tells whether it is the day's 'quote', else its 'snapshot', or
    'carried' over from ``rate_date``; all three are null before the code's
    first rate.  Rates that aren't positive and finite don't count.
    """
    spark = quotes.sparkSession
    found = day_rates(quotes, snapshot_rates)
    # Read three times below; snapshot bodies are decoded once.
    folder = fresh_dir(spark, "day-rates")
    found.write.parquet(folder)
    days = spark.read.schema(found.schema).parquet(folder)
    dates = F.sequence(days.agg(F.min("date")).scalar(), days.agg(F.max("date")).scalar())
    grid = currencies.select("code").where("code is not null").distinct().withColumn("date", F.explode(dates))
    history = Window.partitionBy("code").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.last(F.when(F.col("day").isNotNull(), F.struct("date", "day.rate")), ignorenulls=True).over(history)
    own = F.when(F.col("day.is_quote"), "quote").when(F.col("day").isNotNull(), "snapshot")
    return grid.join(days, ["code", "date"], "left").withColumn("_known", known).select(
        "code", "date", F.col("_known.rate").alias("rate"),
        F.coalesce(own, F.when(F.col("_known").isNotNull(), "carried")).alias("origin"), F.col("_known.date").alias("rate_date"),
    )
