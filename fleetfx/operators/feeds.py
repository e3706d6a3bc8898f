"""Feed health: repeated bodies, endpoint answers and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfx.operators.quotes import delay_micros
from fleetfx.sources.snapshots import decode_snapshots, usable_body


def snapshot_duplicates(snapshots: DataFrame) -> DataFrame:
    """Bodies stored at least twice, keyed by the SHA-256 of their UTF-8 bytes.

    Grouping on the 64-character digest instead of the body keeps the
    shuffle small however large the bodies are.
    """
    return (
        snapshots.where(F.col("body").isNotNull())
        .select(F.sha2("body", 256).alias("body_sha256"), "source", "fetched_at")
        .groupBy("body_sha256")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("source").cast("bigint").alias("n_sources"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def feed_endpoint_health(endpoints: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per endpoint: snapshots fetched, unusable bodies, last answer and last good answer.

    Snapshots are reduced to one row per source before meeting the small
    endpoint list, so the join never sees the bodies.
    """
    decoded = decode_snapshots(snapshots.select("source", "fetched_at", "body"))
    good = usable_body(F.col("status"), F.col("entries"))
    per_source = decoded.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_snapshots"),
        F.count_if(~good).cast("bigint").alias("n_unusable"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_good_at"),
    )
    joined = endpoints.join(per_source, endpoints["url"] == per_source["source"], "left")
    return joined.select(
        "endpoint_id",
        "url",
        "active",
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        F.coalesce("n_unusable", F.lit(0)).cast("bigint").alias("n_unusable"),
        "last_fetched_at",
        "last_good_at",
    )


def _log_bucket(value):
    """Monotone bucket of a signed integer: 64 buckets per doubling of the magnitude."""
    mag = F.floor(F.log2(F.abs(value).cast("double") + F.lit(1.0)) * F.lit(64.0)).cast("bigint")
    return F.when(value >= 0, mag).otherwise(-mag - F.lit(1))


def _locate(hist: DataFrame, keys: list[str]) -> DataFrame:
    """From per-bucket counts (keys..., b, c, lo, hi, k) keep the bucket holding rank k.

    ``k`` is the wanted rank within the current range; the result carries the
    rank within the chosen bucket, its count and its exact value bounds.
    """
    w = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("c").over(w))
    chosen = cum.where((F.col("_cum") >= F.col("k")) & (F.col("_cum") - F.col("c") < F.col("k")))
    return chosen.select(
        *keys,
        (F.col("k") - (F.col("_cum") - F.col("c"))).alias("k"),
        "c",
        "lo",
        "hi",
    )


def exact_percentiles(
    values: DataFrame,
    group: str,
    value: str,
    percents: list[int],
    sub_buckets: int = 4096,
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    The p-th percentile is the smallest value v with at least p percent of the
    group's values <= v, i.e. the value of rank ceil(p * n / 100).  No group
    is sorted or gathered whole:

    1. rows are reduced to one per group and value, with its count;
    2. a histogram over (group, log-bucket) with each bucket's count and
       exact minimum and maximum locates the bucket holding each target rank;
    3. until every target bucket holds a single value, its value range is
       split into ``sub_buckets`` equal buckets and the histogram repeated on
       the values of that range only.

    Each round reads only the rows inside the targets' ranges; the targets
    table has one row per group and percentile, and adaptive execution
    broadcasts it once its measured size is known to be small.  Groups are matched by
    equality, so a null group key is left out.
    """
    data = (
        values.select(F.col(group).alias("g"), F.col(value).cast("bigint").alias("v"))
        .groupBy("g", "v")
        .agg(F.count(F.lit(1)).alias("rows"))
        .persist()
    )
    bucket = [F.sum("rows").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")]
    hist = data.withColumn("b", _log_bucket(F.col("v"))).groupBy("g", "b").agg(*bucket).persist()
    counts = hist.groupBy("g").agg(F.sum("c").alias("n"))
    ranks = counts.select(
        "g", "n", F.explode(F.array(*[F.lit(p) for p in percents])).alias("p")
    ).withColumn("k", F.expr("(p * n + 99) div 100"))
    targets = _locate(hist.join(ranks, "g"), ["g", "n", "p"]).persist()
    while targets.where("lo < hi").limit(1).count():
        wide = targets.where("lo < hi").select("g", "n", "p", "k", "lo", "hi")
        rows = data.join(wide, "g").where(F.col("v").between(F.col("lo"), F.col("hi")))
        sub = F.expr(f"(v - lo) div ((hi - lo) div {sub_buckets} + 1)")
        refined = _locate(rows.withColumn("b", sub).groupBy("g", "n", "p", "k", "b").agg(*bucket), ["g", "n", "p"])
        nxt = targets.where("lo = hi").unionByName(refined.select(*targets.columns)).persist()
        nxt.count()
        targets.unpersist()
        targets = nxt
    hist.unpersist()
    data.unpersist()
    answers = targets.select("g", "n", "p", F.col("lo").alias("v"))
    result = answers.groupBy("g", "n").pivot("p", percents).agg(F.first("v"))
    return result.select(
        F.col("g").alias(group),
        F.col("n").cast("bigint").alias("n"),
        *[F.col(str(p)).alias(f"p{p}") for p in percents],
    )


def quote_latency_percentiles(quotes: DataFrame) -> DataFrame:
    """Exact median and 99th-percentile delivery delay (microseconds) per source."""
    once = quotes.select("quote_id", "source", "quoted_at", "received_at").distinct()
    delays = once.select("source", delay_micros().alias("delay_us"))
    pct = exact_percentiles(delays, "source", "delay_us", [50, 99])
    return pct.select(
        "source",
        F.col("n").alias("n_quotes"),
        F.col("p50").cast("bigint").alias("p50_delay_us"),
        F.col("p99").cast("bigint").alias("p99_delay_us"),
    )


def snapshot_coverage(snapshots: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per decodable snapshot: listed currencies whose key is absent from the body.

    The reference list is a scalar subquery producing one sorted array, so
    each snapshot is checked with array functions and nothing is joined.
    Keys are compared exactly, so an upper-case key does not cover its
    currency.
    """
    listed = currencies.select(F.sort_array(F.collect_set("currency"))).scalar()
    decoded = decode_snapshots(snapshots.select("source", "fetched_at", "body"))
    keyed = decoded.where(F.col("entries").isNotNull()).select(
        "source", "fetched_at", F.col("entries.currency").alias("present")
    )
    missing = F.sort_array(F.array_except(listed, F.col("present")))
    return keyed.select(
        "source",
        "fetched_at",
        F.size("present").cast("bigint").alias("n_entries"),
        F.size(missing).cast("bigint").alias("n_missing"),
        missing.alias("missing"),
    )


def feed_lag_daily(quotes: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per source and quote date: distinct quotes, late ones and their share."""
    once = quotes.select("quote_id", "source", "date", "quoted_at", "received_at").distinct()
    late = delay_micros() > F.lit(late_after_hours * 3_600_000_000)
    agg = once.groupBy("source", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
        F.count_if(late).cast("bigint").alias("n_late"),
    )
    return agg.withColumn("late_share", F.col("n_late") / F.col("n_quotes"))
