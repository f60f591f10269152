"""The price in force at a moment: an as-of join of requests and odds history.

A request takes the last quote of its pair before it.  Quotes and requests of a
pair are put in one line by time, cut into buckets of ``BUCKET_SECONDS``, so that
a marquee bout quoted and asked for all the time is many small groups, not one.
Inside a bucket the last quote is carried forward; a request without one takes
the last quote of the buckets before, of which there is one row per bucket.

A quote holds only until its bout starts.  Start times change now and then, so a
pair is followed once per start time it was listed with; requests after it don't
see those quotes, and the latest of the remaining ones counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutlake.operators.names import spelling

BUCKET_SECONDS = 6 * 3600
QUOTE = ["fetched_at", "event_id", "price_lo", "price_hi", "market_lo", "market_hi"]


def _paired(df: DataFrame) -> DataFrame:
    """Rows that name two different fighters, with the names ``lo`` and ``hi``
    in order and whether ``fighter_a`` is ``lo``."""
    a, b = spelling(F.col("fighter_a")), spelling(F.col("fighter_b"))
    return df.where((a != "") & (b != "") & (a != b)).withColumns({"lo": F.least(a, b), "hi": F.greatest(a, b), "a_is_lo": a < b})


def quotes_by_pair(normalised: DataFrame) -> DataFrame:
    """Normalised odds keyed by fighter pair, with prices in the pair's order."""
    side = lambda lo, hi: F.when(F.col("a_is_lo"), F.col(lo)).otherwise(F.col(hi))
    return _paired(normalised).select(
        "lo", "hi", "commence_time", "fetched_at", "event_id", side("odds_a", "odds_b").alias("price_lo"), side("odds_b", "odds_a").alias("price_hi"),
        side("no_vig_a", "no_vig_b").alias("market_lo"), side("no_vig_b", "no_vig_a").alias("market_hi"),
    )


def line_up(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Requests and quotes in one table, by pair, start time and bucket."""
    bucket = lambda at: F.floor(F.unix_seconds(at) / BUCKET_SECONDS).alias("bucket")
    starts = quotes.select("lo", "hi", "commence_time").distinct()
    open_bouts = _paired(requests).join(starts, ["lo", "hi"]).where(F.col("commence_time").isNull() | (F.col("commence_time") >= F.col("requested_at")))
    asked = open_bouts.select("lo", "hi", "commence_time", bucket(F.col("requested_at")), F.col("requested_at").alias("at"), "request_id", "a_is_lo")
    quoted = quotes.select("lo", "hi", "commence_time", bucket(F.col("fetched_at")), F.col("fetched_at").alias("at"), F.struct(*QUOTE).alias("quote"))
    return asked.unionByName(quoted, allowMissingColumns=True)


def price_in_force(lined_up: DataFrame) -> DataFrame:
    """``request_id`` and the quote in force then, turned to the request's order
    of fighters, for every request that has one.  ``lined_up`` is read twice, so
    it should be a written table."""
    bout = ["lo", "hi", "commence_time"]
    # At one moment quotes come before requests, the greatest event id last.
    order = [F.col("at"), F.col("request_id").isNotNull(), F.col("quote.event_id")]
    inside = Window.partitionBy(*bout, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = lined_up.withColumn("last", F.last("quote", ignorenulls=True).over(inside)).where(F.col("request_id").isNotNull())
    before = Window.partitionBy(*bout).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = lined_up.groupBy(*bout, "bucket").agg(F.max("quote").alias("end"))
    carried = ends.select(*[F.col(c).alias(f"_{c}") for c in (*bout, "bucket")], F.last("end", ignorenulls=True).over(before).alias("carried"))
    same = F.lit(True)
    for c in (*bout, "bucket"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    found = asked.join(carried, same).select("request_id", "a_is_lo", F.coalesce("last", "carried").alias("quote"))
    best = found.groupBy("request_id").agg(F.max("quote").alias("q"), F.first("a_is_lo").alias("a_is_lo")).where(F.col("q").isNotNull())
    side = lambda lo, hi: F.when(F.col("a_is_lo"), F.col(f"q.{lo}")).otherwise(F.col(f"q.{hi}"))
    return best.select(
        "request_id", "q.event_id", F.col("q.fetched_at").alias("quoted_at"), side("price_lo", "price_hi").alias("odds_a"),
        side("price_hi", "price_lo").alias("odds_b"), side("market_lo", "market_hi").alias("market_a"),
    )
