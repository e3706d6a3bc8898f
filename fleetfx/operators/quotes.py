"""Daily statistics over the intraday quote history.

Quotes are rates in units of the currency per US dollar.  A quote is *usable*
when it has a code, a date and a rate that is neither null nor NaN.  The
*close* of a code on a date is the rate of its usable quote with the greatest
``quoted_at``, ties by the greatest ``quote_id``; redelivered copies of a quote
(same ``quote_id``) are identical rows, so they never change a close, a low or
a high.

Closes are one partial aggregation on (code, date); every later step works
on that small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfx.operators.as_of import is_positive_rate


def usable(quotes: DataFrame) -> DataFrame:
    """Quotes with a code, a date and a rate that is neither null nor NaN."""
    return quotes.where(
        F.col("code").isNotNull()
        & F.col("date").isNotNull()
        & F.col("rate").isNotNull()
        & ~F.isnan("rate")
    )


def latest_usable_date(quotes: DataFrame) -> Column:
    """Scalar subquery: the latest date among usable quotes (never the clock)."""
    return usable(quotes).select(F.max("date")).scalar()


def daily_closes(quotes: DataFrame) -> DataFrame:
    """code, date, close_rate, close_quote_id: the last usable quote per code and day."""
    last = F.max_by(F.struct("rate", "quote_id"), F.struct("quoted_at", "quote_id"))
    return (
        usable(quotes)
        .groupBy("code", "date")
        .agg(last.alias("c"))
        .select(
            "code",
            "date",
            F.col("c.rate").alias("close_rate"),
            F.col("c.quote_id").alias("close_quote_id"),
        )
    )


def weekly_close_rates(quotes: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Closes of every code on the ``days`` dates ending at ``as_of``.

    ``as_of`` defaults to the latest usable date in the data, never the
    clock, so a rerun over the same history gives the same week.
    """
    if as_of is None:
        as_of = latest_usable_date(quotes)
    else:
        as_of = F.lit(as_of).cast("date")
    recent = quotes.where((F.col("date") >= F.date_sub(as_of, days - 1)) & (F.col("date") <= as_of))
    return daily_closes(recent).select("code", "date", "close_rate")


def weekly_top_currencies(quotes: DataFrame, n: int = 10, days: int = 7, as_of=None) -> DataFrame:
    """The ``n`` codes with the highest latest close over the week ending at ``as_of``."""
    weekly = weekly_close_rates(quotes, days, as_of)
    latest = weekly.groupBy("code").agg(
        F.max_by(F.struct("date", "close_rate"), "date").alias("c")
    )
    ranked = latest.select(
        "code", F.col("c.date").alias("close_date"), F.col("c.close_rate").alias("close_rate")
    )
    order = [F.desc("close_rate"), F.asc("code")]
    top = ranked.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "code", "close_date", "close_rate"
    )


def daily_ranges(quotes: DataFrame) -> DataFrame:
    """code, date, low, high of usable quotes."""
    return usable(quotes).groupBy("code", "date").agg(
        F.min("rate").alias("low"), F.max("rate").alias("high")
    )


def biggest_intraday_move(quotes: DataFrame, relative: bool = False) -> DataFrame:
    """Per date, the code whose rate moved most within the day.

    The move is high minus low in units per dollar, or relative to the low
    when ``relative`` (null when the low is 0; null ranks lowest).  Ties go to
    the smallest code.  The per-date ranking keeps one row per date, so Spark
    applies the group limit before the shuffle.
    """
    ranges = daily_ranges(quotes)
    if relative:
        move = F.try_divide(F.col("high") - F.col("low"), F.col("low"))
        name = "spread_rel"
        move = F.when(F.col("low") != 0, move)
    else:
        move = F.col("high") - F.col("low")
        name = "spread"
    ranges = ranges.withColumn(name, move)
    w = Window.partitionBy("date").orderBy(F.desc_nulls_last(name), F.asc("code"))
    return (
        ranges.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("date", "code", "low", "high", name)
    )


def daily_ohlc(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and distinct quote count per code and day."""
    first = F.min_by("rate", F.struct("quoted_at", "quote_id"))
    last = F.max_by("rate", F.struct("quoted_at", "quote_id"))
    return (
        usable(quotes)
        .groupBy("code", "date")
        .agg(
            first.alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            last.alias("close_rate"),
            F.count_distinct("quote_id").cast("bigint").alias("n_quotes"),
        )
    )


def cross_rates(quotes: DataFrame, base_code: str | Column) -> DataFrame:
    """Daily closes of every other code divided by the close of ``base_code``.

    ``base_code`` is a code or a column expression (such as a scalar subquery).
    """
    base_code = F.lit(base_code) if isinstance(base_code, str) else base_code
    closes = daily_closes(quotes).select("code", "date", "close_rate")
    base = closes.where(F.col("code") == base_code).select(
        "date", F.col("close_rate").alias("base_close")
    )
    others = closes.where(F.col("code") != base_code)
    joined = others.join(base, "date")
    return joined.select(
        "date",
        "code",
        base_code.alias("base_code"),
        F.when(F.col("base_close") != 0, F.col("close_rate") / F.col("base_close")).alias(
            "cross_rate"
        ),
    )


def _with_previous_close(closes: DataFrame) -> DataFrame:
    w = Window.partitionBy("code").orderBy("date")
    return closes.select(
        "code",
        "date",
        "close_rate",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("close_rate").over(w).alias("prev_close"),
    )


def close_change_day_over_day(quotes: DataFrame) -> DataFrame:
    """Each close against the code's previous quoted day."""
    closes = daily_closes(quotes).select("code", "date", "close_rate")
    prev = _with_previous_close(closes)
    change = F.col("close_rate") - F.col("prev_close")
    return prev.select(
        "code",
        "date",
        "close_rate",
        "prev_date",
        "prev_close",
        change.alias("change"),
        F.when(F.col("prev_close") != 0, change / F.col("prev_close")).alias("pct_change"),
    )


def currency_volatility_monthly(quotes: DataFrame) -> DataFrame:
    """Sample standard deviation of day-to-day log changes of the close, per code and month."""
    prev = _with_previous_close(daily_closes(quotes).select("code", "date", "close_rate"))
    positive = (F.col("close_rate") > 0) & (F.col("prev_close") > 0)
    returns = prev.where(F.col("prev_close").isNotNull() & positive).select(
        "code",
        F.date_format("date", "yyyy-MM").alias("month"),
        F.log(F.col("close_rate") / F.col("prev_close")).alias("ret"),
    )
    return (
        returns.groupBy("code", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_returns"),
            F.stddev_samp("ret").alias("volatility"),
        )
        .where(F.col("n_returns") >= 2)
    )


def stale_currencies(currencies: DataFrame, quotes: DataFrame, days: int = 3) -> DataFrame:
    """Listed currencies whose last usable quote is older than the last ``days`` dates."""
    use = usable(quotes)
    as_of = use.select(F.max("date")).scalar()
    last = use.groupBy("code").agg(F.max("date").alias("last_date"))
    listed = currencies.select("code").join(last, "code", "left")
    stale = F.col("last_date").isNull() | (F.col("last_date") < F.date_sub(as_of, days - 1))
    return listed.where(stale).select(
        "code", "last_date", F.datediff(as_of, F.col("last_date")).alias("days_stale")
    )


def missing_quote_days(currencies: DataFrame, quotes: DataFrame) -> DataFrame:
    """(code, date) pairs of listed codes with no usable quote, within the history's span.

    The calendar is generated per listed code from the span's two scalar
    bounds; the check is an anti join against the distinct quoted days.
    """
    use = usable(quotes)
    first = use.select(F.min("date")).scalar()
    last = use.select(F.max("date")).scalar()
    calendar = currencies.select("code", F.explode(F.sequence(first, last)).alias("date"))
    quoted = use.select("code", "date").distinct()
    return calendar.join(quoted, ["code", "date"], "left_anti")


def feed_source_disagreement(quotes: DataFrame) -> DataFrame:
    """Codes and days whose closes differ between feed sources."""
    last = F.max_by("rate", F.struct("quoted_at", "quote_id"))
    per_source = usable(quotes).groupBy("code", "date", "source").agg(last.alias("close"))
    agg = per_source.groupBy("code", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sources"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return agg.where(F.col("n_sources") >= 2).withColumn(
        "rel_gap",
        F.when(
            F.col("min_close") != 0,
            (F.col("max_close") - F.col("min_close")) / F.col("min_close"),
        ),
    )


def peg_deviation_check(currencies: DataFrame, quotes: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Daily ratio of each pegged currency's close to its anchor's, flagging moves."""
    closes = daily_closes(quotes).select("code", "date", "close_rate")
    pegged = currencies.where(F.col("peg_code").isNotNull()).select("code", "peg_code")
    own = closes.join(pegged, "code")
    anchor = closes.select(
        F.col("code").alias("peg_code"), "date", F.col("close_rate").alias("anchor_close")
    )
    with_anchor = own.join(anchor, ["peg_code", "date"], "left").withColumn(
        "anchor_close",
        F.when(F.col("peg_code") == F.lit("USD"), F.lit(1.0)).otherwise(F.col("anchor_close")),
    )
    both = with_anchor.where(F.col("anchor_close").isNotNull())
    ratio = F.when(F.col("anchor_close") != 0, F.col("close_rate") / F.col("anchor_close"))
    w = Window.partitionBy("code").orderBy("date")
    with_ratio = both.select("code", "peg_code", "date", ratio.alias("ratio"))
    prev = F.lag("ratio").over(w)
    moved = F.coalesce(
        F.abs(F.col("ratio") - prev) > F.lit(tolerance) * F.abs(prev), F.lit(False)
    )
    return with_ratio.select("code", "peg_code", "date", "ratio", moved.alias("moved"))


def quote_dedup(quotes: DataFrame) -> DataFrame:
    """One row per distinct quote_id, all columns unchanged."""
    cols = [
        "quote_id", "currency", "code", "rate", "date", "name", "quoted_at", "source", "received_at",
    ]
    return quotes.dropDuplicates(["quote_id"]).select(*cols)


def delay_micros() -> Column:
    """received_at - quoted_at in microseconds (negative under clock skew)."""
    return F.unix_micros("received_at") - F.unix_micros("quoted_at")


def late_quote_report(quotes: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per code and day: distinct quotes, late quotes and the worst delay in milliseconds."""
    # Rows sharing a quote_id are copies, so a hash distinct on the few
    # columns used keeps one row per quote.
    once = quotes.select("quote_id", "code", "date", "quoted_at", "received_at").distinct()
    delay = delay_micros()
    return once.groupBy("code", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
        F.count_if(delay > F.lit(late_after_hours * 3_600_000_000)).cast("bigint").alias("n_late"),
        F.max(F.expr("(unix_micros(received_at) - unix_micros(quoted_at)) div 1000")).alias(
            "max_delay_ms"
        ),
    )


def invalid_rate_counts(quotes: DataFrame) -> DataFrame:
    """Per source and currency with a bad rate: nulls, NaNs, non-positive numbers, all rows."""
    rate = F.col("rate")
    agg = quotes.groupBy("source", "currency").agg(
        F.count_if(rate.isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.isnan(rate)).cast("bigint").alias("n_nan"),
        F.count_if(~F.isnan(rate) & (rate <= 0)).cast("bigint").alias("n_nonpositive"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
    return agg.where((F.col("n_null") + F.col("n_nan") + F.col("n_nonpositive")) > 0)


def unknown_currency_codes(quotes: DataFrame, currencies: DataFrame) -> DataFrame:
    """Quoted codes with no exactly equal listed code, with their row count and first quote."""
    per_code = (
        quotes.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("quoted_at").alias("first_quoted_at"),
        )
    )
    return per_code.join(currencies.select("code"), "code", "left_anti")


def rate_quantiles_approx(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of each code's rates.

    ``percentile_approx`` keeps a mergeable quantile summary per code, so a
    code holding a fifth of all quotes costs a bounded summary per task.
    """
    valid = quotes.where(F.col("code").isNotNull() & F.col("rate").isNotNull() & ~F.isnan("rate"))
    agg = valid.groupBy("code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rates"),
        F.percentile_approx("rate", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("code", "n_rates", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def quote_gap_runs(currencies: DataFrame, quotes: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive dates on which a listed code had no usable quote.

    Missing (code, date) pairs come from :func:`missing_quote_days`; dates of
    one run share ``date - row_number`` within their code (gaps and islands).
    One row per run of at least ``min_days`` dates: code, first and last
    date, and length.  The window holds one code's missing dates, at most
    the days of the history.
    """
    missing = missing_quote_days(currencies, quotes)
    w = Window.partitionBy("code").orderBy("date")
    islands = missing.withColumn("_run", F.date_sub("date", F.row_number().over(w)))
    runs = islands.groupBy("code", "_run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
    )
    return runs.where(F.col("n_days") >= min_days).drop("_run")


def currency_correlations(currencies: DataFrame, quotes: DataFrame, min_days: int = 3) -> DataFrame:
    """Correlation of daily log changes of the close for every pair of listed codes.

    A change exists where a code has a positive, finite close on two calendar
    days in a row; pairs with fewer than ``min_days`` common changes are left out.
    ``correlation`` is null for a code whose rate doesn't move on those days.
    Only the table of closes, one row per code and day, is joined with itself.
    """
    listed = currencies.select("code").distinct()
    closes = daily_closes(quotes.where(is_positive_rate())).join(listed, "code", "left_semi")
    w = Window.partitionBy("code").orderBy("date")
    change = F.when(F.lag("date").over(w) == F.date_sub("date", 1), F.log(F.col("close_rate") / F.lag("close_rate").over(w)))
    changes = closes.select("date", "code", change.alias("change")).where("change is not null")
    a, b = (changes.toDF("date", f"code_{side}", side) for side in "ab")
    moves = (F.stddev_pop("a") >= 1e-12) & (F.stddev_pop("b") >= 1e-12)
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        a.join(b, "date")
        .where("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("n_days"), F.when(moves, correlation).alias("correlation"))
        .where(F.col("n_days") >= min_days)
    )
