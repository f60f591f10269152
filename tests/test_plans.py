"""Checks of physical plans: where shuffles and Python evaluation happen."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from boutlake.functions import html
from boutlake.operators import features as feat
from boutlake.operators import odds as O
from boutlake.operators import fighters, names
from boutlake.operators import history as hist
from boutlake.plans import history, odds, pages, predict
from boutlake.sources.tables import ODDS_SNAPSHOT_SCHEMA, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_are_one_projection(spark, small_dir):
    # Features over stored fights: no exchange and no Python between the scan and the result.
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "plan_fights")
    history.load_fights(spark, small_dir).write.mode("overwrite").parquet(folder)
    plan = plan_text(feat.all_features(spark.read.parquet(folder)))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_odds_normalisation_does_not_shuffle(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "odds_snapshots.parquet"))
    for df in (O.normalise_odds(raw), O.sharpest_bookmaker(raw), O.odds_dropped_events(raw)):
        plan = plan_text(df)
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_python_only_in_page_parsing(spark, small_dir):
    for df in (history.recent_fights(spark, small_dir), predict.matchup_scores(spark, small_dir)):
        assert "ArrowEvalPython" not in plan_text(df) and "BatchEvalPython" not in plan_text(df)


def test_top_ten_per_fighter_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(history.fighter_recent_results(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_narrow_query_reads_few_columns(spark, small_dir):
    raw = read_table(spark, small_dir, "fight_history_raw")
    df = hist.history_load(raw).select("fight_id", "weight_class")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("RedAvgSigStrLanded" not in line and "BlueStance" not in line for line in scans)


def test_page_jobs_do_not_move_pages(spark, small_dir):
    for job in (pages.extract_roster, pages.extract_profiles, pages.recent_form):
        plan = plan_text(job(spark, small_dir))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        # Copies are dropped after parsing: the page is gone before the only shuffle.
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.index("Exchange hashpartitioning") < plan.index("ArrowEvalPython")


def test_ratings_by_day_are_not_sent_to_every_task(spark, small_dir, tmp_path):
    history.load_fights(spark, small_dir).write.parquet(str(tmp_path / "fights"))
    fights = spark.read.parquet(str(tmp_path / "fights"))
    ratings = fighters.fighter_ratings_before(fighters.fight_appearances(fights))
    plan = plan_text(predict.score_fights(fights.select("fight_id", "event_date", "red_fighter", "blue_fighter"), ratings, at=("event_date",)))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_variants_of_names_are_not_sent_to_every_task(spark, tmp_path):
    spark.range(99).select(F.col("id").cast("string").alias("name_key"), F.lit(1).alias("weight")).write.parquet(str(tmp_path / "names"))
    known = spark.read.parquet(str(tmp_path / "names"))
    plan = plan_text(names.nearest_names(known.withColumnRenamed("name_key", "name_text"), known, 2))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_pages_are_parsed_a_few_at_a_time():
    pages = pd.Series([f"page {i}" for i in range(2 * html.PIECE + 1)])
    pieces = list(html._in_pieces(iter([pages, pages[:0]]), lambda part: part))
    assert max(map(len, pieces)) <= html.PIECE and list(pd.concat(pieces)) == list(pages)


def test_margins_look_for_copies_after_the_shuffle_only(spark, small_dir):
    raw = read_table(spark, small_dir, "odds_snapshots")
    plan = plan_text(O.distinct_margins(raw.union(raw)))
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert O.distinct_margins(raw.union(raw)).exceptAll(O.bookmaker_margins(raw).distinct()).count() == 0
    assert O.distinct_margins(raw.union(raw)).count() == O.bookmaker_margins(raw).distinct().count()


def test_only_quotes_of_copied_files_are_compared(spark, tmp_path):
    # Made-up payloads: repeated, without an id or a file name, and without prices.
    def event(name, key, *prices):
        outcomes = [(f"Fighter {i}", price) for i, price in enumerate(prices)]
        return (name, None, key, None, None, None, "A", "B", [("book", None, None, [("h2h", None, outcomes), ("lay", None, None)])] if prices else None)

    events = [event("once", "a", 110.0, -120.0), event("once", "b", None, 0.0), event("once", "c"), event("twice", "a", 150.0), event("twice", "a", 150.0), event("twice", "b", 105.0),
              event("unnamed", None, 200.0, 100.0), event("unnamed", None, 200.0, -300.0), event(None, "a", 130.0), event(None, "a", 130.0)]
    spark.createDataFrame(events, ODDS_SNAPSHOT_SCHEMA).write.parquet(str(tmp_path / "odds_snapshots.parquet"))
    found = odds.price_conversion(spark, str(tmp_path))
    above, below = plan_text(found).split("LeftAnti")
    assert "Exchange" not in above and below.count("Exchange hashpartitioning") == 1
    wanted = O.price_conversion(odds.archive(spark, str(tmp_path))).distinct()
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect())) and found.count() == 10
