"""Jobs that check tables against each other: names across sources, and
references to rows that no longer exist."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.operators import features as feat
from boutlake.operators.evaluation import strategy_returns
from boutlake.plans import history, pages, predict
from boutlake.plans import odds as odds_plans
from boutlake.sources.store import FightStore, stage
from boutlake.sources.tables import new_workspace


def fighter_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fighter name in the history, the odds, the roster and the requests:
    how often each source knows it, how many ways it is written, and how many
    requests fail because they write it unlike any fight does."""
    fights = history.load_fights(spark, data_dir)
    events = odds_plans.archive(spark, data_dir)
    requests = predict.requests(spark, data_dir)
    roster = pages.extract_roster(spark, data_dir)

    def named(df: DataFrame, source: str, row_id: str, *columns: str) -> DataFrame:
        names = F.explode(F.array(*[F.col(c) for c in columns])).alias("name")
        return df.select(F.lit(source).alias("source"), F.col(row_id).cast("string").alias("id"), names)

    rows = (
        named(fights, "fights", "fight_id", "red_fighter", "blue_fighter")
        .union(named(events, "events", "id", "home_team", "away_team"))
        .union(named(roster, "links", "profile_url", "name"))
        .union(named(requests, "requests", "request_id", "fighter_a", "fighter_b"))
        .withColumn("name_key", F.lower(F.trim(F.regexp_replace("name", r"(?U)\s+", " "))))
        .where(F.col("name_key") != "")
    )
    # Copies go before anything else, so a popular fighter's rows shrink first.
    rows = stage(spark, rows.distinct(), os.path.join(new_workspace(spark, "fighter_directory"), "names"))
    known = rows.where("source = 'fights'").select(F.lower("name").alias("known")).distinct()
    written = rows.join(known, F.lower("name") == F.col("known"), "left")
    each = written.groupBy("name_key", "source", "id").agg(F.max(F.col("known").isNull()).alias("unlike"))
    counts = each.groupBy("name_key").agg(
        *[F.count(F.when(F.col("source") == s, 1)).alias(f"n_{s}") for s in ("fights", "events", "links", "requests")],
        F.count(F.when((F.col("source") == "requests") & F.col("unlike"), 1)).alias("failed_requests"),
    )
    spellings = rows.select("name_key", "name").distinct().groupBy("name_key").agg(F.count("name").alias("n_spellings"))
    return counts.join(spellings, "name_key").select(
        "name_key", "n_fights", "n_events", "n_links", "n_requests", "n_spellings", "failed_requests"
    )


def foreign_key_audit(spark: SparkSession, data_dir: str, as_of: str = pages.DEFAULT_AS_OF) -> DataFrame:
    """Feature, prediction and backtest rows written at ``as_of`` whose fight or
    model run is gone after the next day's card refresh.  No model run is on
    record, since the fixed-weight model has none.

    Both days share one history, one table of current odds and one ledger."""
    folder = new_workspace(spark, "foreign_key_audit")
    next_day = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")) + dt.timedelta(days=1)
    store = pages.store_with_history(spark, data_dir, "foreign_key_audit", os.path.join(folder, "first_day"))
    next_store = FightStore(spark, os.path.join(folder, "next_day"), store.root)
    current = pages.staged_current_odds(spark, data_dir, os.path.join(folder, "current_odds"))

    def replaced(day: FightStore, at: str) -> DataFrame:
        context = pages.CardContext(spark, data_dir, at, day.path("card_inputs"))
        rows = stage(spark, pages.card_upcoming_rows(spark, data_dir, context, current), day.path("card"))
        pages.replace_in_store(day, rows)
        return rows

    upcoming = replaced(store, as_of)
    replaced(next_store, next_day.strftime("%Y-%m-%dT%H:%M:%SZ"))
    fights, later = store.fights(), next_store.fights().select("fight_id")
    ledger = stage(spark, predict.prediction_ledger(spark, store.root), os.path.join(folder, "ledger"))
    card = predict.predicted_card(upcoming, store.history())[0].where(F.col("status") == "ok").select("fight_id")
    predictions = stage(spark, ledger.select("fight_id").union(card), os.path.join(folder, "predictions"))
    returns = strategy_returns(ledger, store.history(), "stat")

    def missing(children: DataFrame, table: str, column: str, parents: DataFrame | None) -> DataFrame:
        held = children.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
        gone = held if parents is None else held.join(parents.select(F.col(column).alias("key")).hint("merge"), "key", "left_anti")
        return gone.select(F.lit(table).alias("table_name"), F.lit(f"foreign_key:{column}").alias("rule"), "key", "n_rows")

    return (
        missing(feat.all_features(fights), "features", "fight_id", later)
        .union(missing(predictions, "predictions", "fight_id", later))
        .union(missing(predictions.withColumn("run_id", F.lit("stat")), "predictions", "run_id", None))
        .union(missing(returns, "backtest_results", "run_id", None))
    )
