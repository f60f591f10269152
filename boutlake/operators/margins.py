"""Daily summaries of bookmakers' margins that merge over any span of dates.

A day's margins of one bookmaker become one row: their number, their sum, a
sketch of the distinct events and a sketch of the margins' distribution.  Both
sketches merge without loss of accuracy, so a week, a month or any other span is
answered from a few rows per bookmaker, never from the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 counters keep a distinct count within about 1 %.
EVENT_SKETCH_BITS = 14
#: Size of the quantile sketch; its ranks are off by about 0.3 %.
QUANTILE_SKETCH_SIZE = 1000


def daily_margins(margins: DataFrame) -> DataFrame:
    """One summary per ``bookmaker`` and ``date`` over margin rows (``vig``,
    ``event_id``)."""
    return margins.groupBy("bookmaker", "date").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.sum("vig").alias("total_vig"),
        F.hll_sketch_agg("event_id", EVENT_SKETCH_BITS).alias("events"),
        F.kll_sketch_agg_double("vig", QUANTILE_SKETCH_SIZE).alias("vigs"),
    )


def margins_over_spans(daily: DataFrame, days: int) -> DataFrame:
    """For every summary's bookmaker and date, the span of ``days`` dates that
    ends there: markets, distinct events, mean and median margin."""
    given = daily.select(F.col("bookmaker").alias("_bookmaker"), F.col("date").alias("_date"))
    # A day counts in every span that reaches back to it.
    ends = F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("end")
    spread = daily.select("bookmaker", ends, "n_markets", "total_vig", "events", "vigs")
    wanted = F.col("bookmaker").eqNullSafe(F.col("_bookmaker")) & (F.col("end") == F.col("_date"))
    spans = spread.join(given, wanted, "left_semi").groupBy("bookmaker", F.col("end").alias("date")).agg(
        F.sum("n_markets").alias("n_markets"), F.sum("total_vig").alias("total_vig"),
        F.hll_union_agg("events").alias("events"), F.kll_merge_agg_double("vigs", QUANTILE_SKETCH_SIZE).alias("vigs"),
    )
    return spans.select(
        "bookmaker", "date", "n_markets", F.hll_sketch_estimate("events").alias("n_events"), (F.col("total_vig") / F.col("n_markets")).alias("mean_vig"),
        F.kll_sketch_get_quantile_double("vigs", F.lit(0.5)).alias("median_vig"),
    )
