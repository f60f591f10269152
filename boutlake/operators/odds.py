"""Bookmaker odds: from nested archived payloads to one clean row per event.

An archive row is one event of one saved fetch (``snapshot_file``), carrying
``bookmakers -> markets -> outcomes`` as nested arrays.  The sharpest
bookmaker (lowest margin on the who-wins ``h2h`` market) is chosen inside
each row with higher-order functions (``transform``/``filter``/
``array_min``), so choosing and normalising never shuffle: the work is a
narrow projection however large the archive or however hot one event is.
Only de-duplication of twice-archived files and per-event history
aggregates (closing lines) shuffle, and those aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutlake.functions import decimal_odds, implied_prob, no_vig_pair, round_half_even, strip_lower, utc_date

# Name of an archived payload file, carrying the fetch time in UTC.
SNAPSHOT_NAME = r"^odds_(\d{8}T\d{6}Z)\.json$"
SNAPSHOT_TIME_FORMAT = "yyyyMMdd'T'HHmmssX"

NORMALISED_COLUMNS = [
    "snapshot_file", "event_id", "fighter_a", "fighter_b", "odds_a", "odds_b", "imp_prob_a", "imp_prob_b",
    "no_vig_a", "no_vig_b", "bookmaker", "vig", "commence_time", "fetched_at",
]

# The columns of the published current-odds file.
CURRENT_ODDS_CSV_COLUMNS = [
    "fighter_a", "fighter_b", "odds_a", "odds_b", "imp_prob_a", "imp_prob_b", "no_vig_a", "no_vig_b",
    "bookmaker", "vig", "commence_time", "fetched_at",
]


def snapshot_time(file_name: Column, strict: bool = True) -> Column:
    """UTC fetch time in a snapshot file name.  ``strict`` fails the job on a
    name that does not parse; otherwise such a name gives NULL."""
    text = F.regexp_extract(file_name, SNAPSHOT_NAME, 1)
    ts = F.try_to_timestamp(F.when(text != "", text), F.lit(SNAPSHOT_TIME_FORMAT))
    if not strict:
        return ts
    return F.when(ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("snapshot file name does not parse: "), F.coalesce(file_name, F.lit("NULL"))))
    )


def parse_iso_time(c: Column) -> Column:
    """ISO-8601 text (``2025-03-08T02:00:00Z``) as a timestamp; bad text is NULL."""
    return c.try_cast("timestamp")


def _market_candidates() -> Column:
    """Per event row: every ``h2h`` market with at least 2 outcomes, with its
    positions, bookmaker key, outcome counts, margin and outcomes."""

    def market(b: Column, i: Column):
        def one(m: Column, j: Column) -> Column:
            outcomes = F.coalesce(m["outcomes"], F.array())
            priced = F.filter(outcomes, lambda o: o["price"].isNotNull())
            n_priced = F.size(priced)
            total = F.aggregate(priced, F.lit(0.0), lambda acc, o: acc + implied_prob(o["price"]))
            return F.struct(
                i.cast("int").alias("book_pos"),
                j.cast("int").alias("market_pos"),
                b["key"].alias("bookmaker"),
                m["key"].alias("market"),
                F.size(outcomes).cast("int").alias("n_outcomes"),
                n_priced.cast("int").alias("n_priced"),
                F.when(n_priced > 0, total - 1.0).alias("vig"),
                outcomes.alias("outcomes"),
            )

        markets = F.transform(F.coalesce(b["markets"], F.array()), one)
        return F.filter(markets, lambda x: (x["market"] == "h2h") & (x["n_outcomes"] >= 2))

    return F.flatten(F.transform(F.coalesce(F.col("bookmakers"), F.array()), market))


def with_market_analysis(events: DataFrame) -> DataFrame:
    """Add ``_cands`` (h2h market candidates) and ``_best`` (the eligible
    market with the smallest margin; ties to the smallest positions)."""
    cands = _market_candidates()
    df = events.withColumn("_cands", cands)
    eligible = F.filter(F.col("_cands"), lambda x: x["n_priced"] >= 2)
    ranked = F.transform(
        eligible,
        lambda x: F.struct(
            x["vig"].alias("vig"), x["book_pos"].alias("book_pos"), x["market_pos"].alias("market_pos"),
            x["bookmaker"].alias("bookmaker"), x["outcomes"].alias("outcomes"),
        ),
    )
    return df.withColumn("_best", F.array_min(ranked))


def price_conversion(events: DataFrame) -> DataFrame:
    """One row per quoted outcome with implied probability and decimal odds."""
    b = events.select(
        "snapshot_file", F.col("id").alias("event_id"),
        F.posexplode(F.col("bookmakers")).alias("book_pos", "bk"),
    )
    m = b.select(
        "snapshot_file", "event_id", "book_pos", F.col("bk.key").alias("bookmaker"),
        F.posexplode(F.col("bk.markets")).alias("market_pos", "mk"),
    )
    o = m.select(
        "snapshot_file", "event_id", "book_pos", "market_pos", "bookmaker", F.col("mk.key").alias("market"),
        F.posexplode(F.col("mk.outcomes")).alias("outcome_pos", "oc"),
    )
    price = F.col("oc.price")
    return o.select(
        "snapshot_file", "event_id",
        F.col("book_pos").cast("int").alias("book_pos"),
        F.col("market_pos").cast("int").alias("market_pos"),
        F.col("outcome_pos").cast("int").alias("outcome_pos"),
        "bookmaker", "market", F.col("oc.name").alias("name"), price.alias("price"),
        implied_prob(price).alias("implied"), decimal_odds(price).alias("decimal"),
    )


def bookmaker_margins(events: DataFrame) -> DataFrame:
    """Margin of every ``h2h`` market with at least 2 outcomes; ``eligible``
    markets (2 or more priced outcomes) compete for the sharpest book."""
    c = events.select("snapshot_file", F.col("id").alias("event_id"), F.explode(_market_candidates()).alias("c"))
    return c.select(
        "snapshot_file", "event_id", "c.book_pos", "c.market_pos", "c.bookmaker", "c.n_outcomes", "c.n_priced",
        "c.vig", (F.col("c.n_priced") >= 2).alias("eligible"),
    )


def distinct_margins(events: DataFrame) -> DataFrame:
    """The rows of ``bookmaker_margins``, once each.

    Hardly any row has a copy, so looking for copies where the archive is read
    would hold all margins of a file there.  Each event's margins are sent off in
    one row instead, and copies are dropped where those of an event meet."""
    small = F.transform(
        _market_candidates(),
        lambda x: F.struct(*[x[c].alias(c) for c in ("book_pos", "market_pos", "bookmaker", "n_outcomes", "n_priced", "vig")], (x["n_priced"] >= 2).alias("eligible")),
    )
    sent = events.select("snapshot_file", F.col("id").alias("event_id"), small.alias("markets")).repartition("snapshot_file", "event_id")
    # An outer inline, so that Spark doesn't work out the margins once more to
    # look for events without any.
    return sent.select("snapshot_file", "event_id", F.inline_outer("markets")).where(F.col("book_pos").isNotNull()).distinct()


def sharpest_bookmaker(events: DataFrame) -> DataFrame:
    """The lowest-margin eligible ``h2h`` market of each event row."""
    a = with_market_analysis(events).where(F.col("_best").isNotNull())
    return a.select(
        "snapshot_file", F.col("id").alias("event_id"), "_best.book_pos", "_best.market_pos", "_best.bookmaker",
        "_best.vig",
    )


def _normalised_select(a: DataFrame, extra: list[str]) -> DataFrame:
    best = F.col("_best")
    # Priced outcomes sorted by implied probability, descending; ties keep
    # their stored order (the position is the second sort field).
    ranked = F.array_sort(
        F.filter(
            F.transform(
                best["outcomes"],
                lambda o, k: F.struct(
                    (-implied_prob(o["price"])).alias("neg_implied"), k.alias("pos"),
                    o["name"].alias("name"), o["price"].alias("price"),
                ),
            ),
            lambda x: x["price"].isNotNull(),
        )
    )
    pair = a.withColumn("_ranked", ranked).select(
        "*", F.get(F.col("_ranked"), 0).alias("_fa"), F.get(F.col("_ranked"), 1).alias("_fb")
    ).select(
        "*", (-F.col("_fa.neg_implied")).alias("_ia"), (-F.col("_fb.neg_implied")).alias("_ib")
    )
    nv_a, nv_b = no_vig_pair(F.col("_ia"), F.col("_ib"))
    return pair.select(
        "snapshot_file",
        F.col("id").alias("event_id"),
        F.col("_fa.name").alias("fighter_a"),
        F.col("_fb.name").alias("fighter_b"),
        F.col("_fa.price").alias("odds_a"),
        F.col("_fb.price").alias("odds_b"),
        round_half_even(F.col("_ia"), 4).alias("imp_prob_a"),
        round_half_even(F.col("_ib"), 4).alias("imp_prob_b"),
        round_half_even(nv_a, 4).alias("no_vig_a"),
        round_half_even(nv_b, 4).alias("no_vig_b"),
        best["bookmaker"].alias("bookmaker"),
        round_half_even(best["vig"], 4).alias("vig"),
        parse_iso_time(F.col("commence_time")).alias("commence_time"),
        snapshot_time(F.col("snapshot_file"), strict=False).alias("fetched_at"),
        *extra,
    )


def normalise_odds(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per event row with a usable market: favourite (A) and
    underdog (B) names and prices, implied and margin-free probabilities,
    bookmaker and margin; probabilities and margin rounded to 4 places.
    ``fetched_at`` is the time in the file name, not the arrival time."""
    a = with_market_analysis(events).where(F.col("_best").isNotNull())
    return _normalised_select(a, extra or [])


def odds_dropped_events(events: DataFrame) -> DataFrame:
    """Event rows that yield no normalised row, with the first reason."""
    a = with_market_analysis(events).where(F.col("_best").isNull())
    reason = (
        F.when(F.coalesce(F.size("bookmakers"), F.lit(0)) == 0, "no_bookmakers")
        .when(F.size("_cands") == 0, "no_h2h_market")
        .otherwise("too_few_prices")
    )
    return a.select("snapshot_file", F.col("id").alias("event_id"), reason.alias("reason"))


def snapshot_scan(events: DataFrame) -> DataFrame:
    """Each distinct event row stamped with its snapshot time (failing on a
    file name that does not parse), with bookmaker and h2h market counts."""
    n_h2h = F.aggregate(
        F.coalesce(F.col("bookmakers"), F.array()),
        F.lit(0),
        lambda acc, b: acc + F.size(F.filter(F.coalesce(b["markets"], F.array()), lambda m: m["key"] == "h2h")),
    )
    return events.select(
        "snapshot_file",
        F.col("id").alias("event_id"),
        snapshot_time(F.col("snapshot_file")).alias("snapshot_ts"),
        "received_at",
        parse_iso_time(F.col("commence_time")).alias("commence_time"),
        "home_team",
        "away_team",
        F.coalesce(F.size("bookmakers"), F.lit(0)).cast("int").alias("n_bookmakers"),
        n_h2h.cast("int").alias("n_h2h"),
    )


def snapshot_listing(archive: DataFrame) -> DataFrame:
    """One row per snapshot file, in time order: events, stored rows,
    arrival range and whether it arrived more than an hour late.

    Two plain aggregates (per file and event, then per file) instead of a
    distinct count next to other aggregates, which would expand every row.
    """
    per_event = archive.groupBy("snapshot_file", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    g = per_event.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("_rows").alias("n_rows"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
    )
    g = g.withColumn("snapshot_ts", snapshot_time(F.col("snapshot_file")))
    return g.select(
        "snapshot_file", "snapshot_ts", utc_date(F.col("snapshot_ts")).alias("snapshot_date"), "n_events",
        F.col("n_rows").cast("bigint").alias("n_rows"), "first_received_at", "last_received_at",
        (F.col("first_received_at") > F.col("snapshot_ts") + F.expr("INTERVAL 1 HOUR")).alias("late"),
    ).orderBy("snapshot_ts")


def latest_snapshot(normalised: DataFrame) -> DataFrame:
    """Rows of the snapshot with the greatest fetch time among those that
    yield any normalised row (arrival order plays no part)."""
    newest = normalised.agg(F.max("fetched_at").alias("_newest"))
    return normalised.join(F.broadcast(newest), F.col("fetched_at") == F.col("_newest"), "left_semi")


def closing_lines(normalised: DataFrame) -> DataFrame:
    """Opening and closing market of each event before it starts, aligned by
    fighter name so a change of favourite is handled.

    ``normalised`` must carry ``home_team`` and ``away_team``.  One
    aggregate per event with ``min_by``/``max_by``, combined on the map side,
    so the marquee event that appears in every fetch is not a hot task.
    """
    h, a = strip_lower(F.col("home_team")), strip_lower(F.col("away_team"))
    swap = h > a
    name_1 = F.when(swap, F.col("away_team")).otherwise(F.col("home_team"))
    name_2 = F.when(swap, F.col("home_team")).otherwise(F.col("away_team"))
    k1, k2 = F.least(h, a), F.greatest(h, a)
    fa, fb = strip_lower(F.col("fighter_a")), strip_lower(F.col("fighter_b"))
    a_is_1 = (fa == k1) & (fb == k2)
    b_is_1 = (fb == k1) & (fa == k2)
    rows = normalised.where(
        F.col("commence_time").isNotNull() & (F.col("fetched_at") <= F.col("commence_time")) & (a_is_1 | b_is_1)
    ).select(
        "event_id", "fetched_at", "commence_time",
        name_1.alias("name_1"), name_2.alias("name_2"),
        F.when(a_is_1, F.col("odds_a")).otherwise(F.col("odds_b")).alias("price_1"),
        F.when(a_is_1, F.col("odds_b")).otherwise(F.col("odds_a")).alias("price_2"),
        F.when(a_is_1, F.col("no_vig_a")).otherwise(F.col("no_vig_b")).alias("no_vig_1"),
    )
    snap = F.struct("fetched_at", "price_1", "price_2", "no_vig_1", "name_1", "name_2", "commence_time")
    g = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min_by(snap, F.col("fetched_at")).alias("o"),
        F.max_by(snap, F.col("fetched_at")).alias("c"),
    )
    return g.select(
        "event_id",
        F.col("o.name_1").alias("name_1"),
        F.col("o.name_2").alias("name_2"),
        F.col("c.commence_time").alias("commence_time"),
        "n_snapshots",
        F.col("o.fetched_at").alias("open_ts"),
        F.col("c.fetched_at").alias("close_ts"),
        F.col("o.price_1").alias("open_price_1"),
        F.col("o.price_2").alias("open_price_2"),
        F.col("c.price_1").alias("close_price_1"),
        F.col("c.price_2").alias("close_price_2"),
        F.col("o.no_vig_1").alias("open_no_vig_1"),
        F.col("c.no_vig_1").alias("close_no_vig_1"),
        (F.col("c.no_vig_1") - F.col("o.no_vig_1")).alias("move_1"),
    )


def bookmaker_margin_summary(margins: DataFrame, sharpest: DataFrame) -> DataFrame:
    """Per bookmaker: archived events it priced on the who-wins market with
    two or more prices, its mean and lowest margin there, and how many of
    those events it was the sharpest book for (and what share).

    One aggregate per bookmaker over the margin rows (combined on the map
    side) joined to one per bookmaker over the sharpest choices.
    """
    eligible = margins.where(F.col("eligible"))
    # Per bookmaker and event first, then per bookmaker: no row expansion
    # for the distinct event count.
    per_event = eligible.groupBy("bookmaker", "snapshot_file", "event_id").agg(
        F.sum("vig").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.min("vig").alias("_min")
    )
    per_book = per_event.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_vig"),
        F.min("_min").alias("min_vig"),
    )
    wins = sharpest.groupBy("bookmaker").agg(F.count(F.lit(1)).alias("n_sharpest"))
    return per_book.join(wins, "bookmaker", "left").select(
        "bookmaker",
        "n_events",
        "mean_vig",
        "min_vig",
        F.coalesce(F.col("n_sharpest"), F.lit(0)).cast("bigint").alias("n_sharpest"),
        (F.coalesce(F.col("n_sharpest"), F.lit(0)) / F.col("n_events")).alias("sharpest_share"),
    )


ODDS_LIFETIME_SECONDS = 30 * 60


def fresh_snapshot(archive: DataFrame, as_of: Column) -> DataFrame:
    """The newest snapshot received by ``as_of`` (greatest file-name time at
    or before it) with its age in whole seconds and whether it is younger
    than the 30-minute odds lifetime.  No row when there is none."""
    ts = snapshot_time(F.col("snapshot_file"), strict=False)
    cands = archive.where(F.col("received_at") <= as_of).select("snapshot_file", ts.alias("ts"))
    best = cands.where(F.col("ts") <= as_of).agg(
        F.max_by("snapshot_file", "ts").alias("snapshot_file"), F.max("ts").alias("snapshot_ts")
    )
    age = (F.unix_seconds(as_of) - F.unix_seconds(F.col("snapshot_ts"))).cast("bigint")
    return best.where(F.col("snapshot_ts").isNotNull()).select(
        "snapshot_file", "snapshot_ts", age.alias("age_seconds"), (age < ODDS_LIFETIME_SECONDS).alias("fresh")
    )


def best_price_total(events: DataFrame) -> Column:
    """Lowest implied probability of one fighter plus the lowest of the other,
    over the ``h2h`` markets that price these two only; NULL if either has no
    price.  Names match whatever their case and spacing."""
    spelled = lambda name: F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
    home, away = spelled(F.col("home_team")), spelled(F.col("away_team"))
    markets = F.flatten(F.transform(F.coalesce(F.col("bookmakers"), F.array()), lambda b: F.coalesce(b["markets"], F.array())))
    usable = F.filter(
        markets, lambda m: (m["key"] == "h2h") & F.forall(F.coalesce(m["outcomes"], F.array()), lambda o: F.coalesce(spelled(o["name"]).isin(home, away), F.lit(False)))
    )
    quotes = F.filter(F.flatten(F.transform(usable, lambda m: F.coalesce(m["outcomes"], F.array()))), lambda o: o["price"] != 0)
    lowest = lambda name: F.array_min(F.transform(F.filter(quotes, lambda o: spelled(o["name"]) == name), lambda o: implied_prob(o["price"])))
    return lowest(home) + lowest(away)


def best_totals(events: DataFrame) -> DataFrame:
    """What backing both fighters at their best prices costs per unit paid, once
    per event and snapshot, and whether that is a sure profit."""
    rows = events.select(
        F.col("id").alias("event_id"), snapshot_time(F.col("snapshot_file")).alias("at"), best_price_total(events).alias("total")
    ).distinct()
    # Prices such as +110 and -110 add up to one exactly, but not in binary.
    return rows.withColumn("pays", F.coalesce(F.round("total", 12) < 1, F.lit(False)))


def arbitrage_windows(events: DataFrame) -> DataFrame:
    """Longest unbroken runs of snapshots in which backing both fighters at
    their best prices pays more than it costs, per event."""
    so_far = Window.partitionBy("event_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = best_totals(events).withColumn("breaks", F.count(F.when(~F.col("pays"), 1)).over(so_far)).where("pays")
    return runs.groupBy("event_id", "breaks").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("n_snapshots"),
        (F.lit(1.0) / F.min("total") - 1).alias("best_return"),
    ).drop("breaks")


def daily_arbitrage(totals: DataFrame) -> DataFrame:
    """The runs of profitable snapshots inside each event's days, from rows of
    ``best_totals`` with their ``snapshot_date``.

    ``from_start`` and ``to_end`` tell whether a run holds the day's first and
    last snapshot of the event, so that it may go on in the day beside it.  A day
    that ends without profit also has a row with no snapshots."""
    day = Window.partitionBy("event_id", "snapshot_date")
    so_far = day.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loses = F.count(F.when(~F.col("pays"), 1))
    marked = totals.withColumn("breaks", loses.over(so_far)).withColumn("to_end", F.col("breaks") == loses.over(day))
    of_profit = lambda c: F.when(F.col("pays"), F.col(c))
    return marked.groupBy("event_id", "snapshot_date", "breaks", "to_end").agg(
        F.min(of_profit("at")).alias("started_at"), F.max(of_profit("at")).alias("ended_at"),
        F.count(of_profit("at")).alias("n_snapshots"), F.min(of_profit("total")).alias("total"),
    ).where("to_end OR n_snapshots > 0").withColumn("from_start", F.col("breaks") == 0)


def joined_arbitrage(days: DataFrame) -> DataFrame:
    """Whole periods of guaranteed profit from the rows of ``daily_arbitrage``:
    runs that meet at midnight become one.  ``is_open`` marks the period that
    holds the event's newest snapshot."""
    event = Window.partitionBy("event_id").orderBy("snapshot_date", "breaks")
    profit_to_end = F.col("to_end") & (F.col("n_snapshots") > 0)
    goes_on = F.col("from_start") & F.coalesce(F.lag(profit_to_end).over(event), F.lit(False))
    rows = days.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("newest", F.lead("breaks").over(event).isNull())
    periods = rows.withColumn("period", F.sum("starts").over(event)).where("n_snapshots > 0")
    return periods.groupBy("event_id", "period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_snapshots").alias("n_snapshots"),
        (F.lit(1.0) / F.min("total") - 1).alias("best_return"), F.max(F.col("newest") & F.col("to_end")).alias("is_open"),
    ).drop("period")
