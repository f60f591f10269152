"""Worked cases of the jobs that answer users or check tables against each other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from boutlake.operators import odds as O
from boutlake.plans import audits, history, odds, pages
from boutlake.sources.store import without_settled
from boutlake.sources.tables import ODDS_SNAPSHOT_SCHEMA


def _event(minute: int, *books: tuple, home: str = "Ana Cruz", away: str = "Bo Lind") -> tuple:
    """An invented event row; a book is its (name, price) outcomes."""
    quoted = [{"key": f"b{i}", "title": None, "last_update": None, "markets": [{"key": "h2h", "last_update": None, "outcomes": [{"name": n, "price": p} for n, p in book]}]} for i, book in enumerate(books)]
    return f"odds_20250101T00{minute:02}00Z.json", None, "e1", "mma", "MMA", None, home, away, quoted


def test_arbitrage_runs_break_at_missing_prices_and_exact_ones(spark):
    good = [("ana  CRUZ ", 150.0), ("Bo Lind", -200.0)], [("Ana Cruz", -300.0), ("Bo Lind", 120.0)]
    rows = [
        _event(1, *good), _event(1, *good), _event(2, *good),
        _event(3, [("Ana Cruz", 110.0), ("Bo Lind", -110.0)]),  # costs exactly what it pays
        _event(4, *good),
        _event(5, [("Ana Cruz", 500.0), ("Bo Lind", None)]),  # no price for one fighter
        _event(6, [("Ana Cruz", 500.0), ("Bo Lind", 500.0), ("Draw", 900.0)]),  # prices a draw too
        _event(7, *good),
    ]
    found = O.arbitrage_windows(spark.createDataFrame(rows, ODDS_SNAPSHOT_SCHEMA)).orderBy("started_at").collect()
    assert [(r.started_at.minute, r.ended_at.minute, r.n_snapshots) for r in found] == [(1, 2, 2), (4, 4, 1), (7, 7, 1)]
    assert abs(found[0].best_return - (1 / (100 / 250 + 100 / 220) - 1)) < 1e-12


def test_archive_load_reports_add_up(spark, mid_dir, tmp_path):
    raw = odds.archive(spark, mid_dir)
    report = odds.odds_archive_load(spark, mid_dir, str(tmp_path))
    second = report.where("run = 2").agg(F.sum(F.col("events_added") + F.col("rows_skipped")), F.sum("events_stored")).first()
    assert tuple(second) == (raw.count(), raw.select("snapshot_file", "id").distinct().count())
    again = odds.odds_archive_load(spark, mid_dir, str(tmp_path))
    assert again.agg(F.sum("events_added")).first()[0] == 0


def test_card_answer_prefers_the_stored_card(spark, mid_dir):
    stored, captured = pages.card_answer(spark, mid_dir).collect(), pages.card_answer(spark, mid_dir, use_stored=False).collect()
    assert {r.source for r in stored} == {"stored"} and {r.source for r in captured} == {"primary"}
    for rows in (stored, captured):
        titles = [bool(r.title_bout) for r in rows]
        assert titles == sorted(titles, reverse=True) and titles
    assert all(r.fight_id is None and r.red_odds is None for r in captured)


def test_fighter_page_is_the_same_for_one_and_for_all(spark, mid_dir):
    everyone = {r.name_key: r for r in history.fighter_page(spark, mid_dir).collect()}
    name = max(everyone, key=lambda k: everyone[k].total_fights)
    assert history.fighter_page(spark, mid_dir, name=name.upper()).collect() == [everyone[name]]
    assert history.fighter_page(spark, mid_dir, name="nobody at all").count() == 0
    dates = [r.event_date for r in everyone[name].recent]
    assert len(dates) == 10 and dates == sorted(dates, reverse=True)


def test_directory_counts_by_brute_force(spark, mid_dir):
    found = {r.name_key: r for r in audits.fighter_directory(spark, mid_dir).collect()}
    key = lambda name: " ".join((name or "").split()).lower()
    fights = history.load_fights(spark, mid_dir).select("red_fighter", "blue_fighter").collect()
    requests = spark.read.parquet(os.path.join(mid_dir, "matchup_requests.parquet")).select("fighter_a", "fighter_b").collect()
    known = {n.lower() for r in fights for n in r if n}
    for k in list(found)[:60]:
        assert found[k].n_fights == sum(k in map(key, r) for r in fights)
        asked = [[n for n in r if key(n) == k] for r in requests]
        assert found[k].n_requests == sum(map(bool, asked))
        assert found[k].failed_requests == sum(any(n.lower() not in known for n in names) for names in asked)
    assert not any(found[k].failed_requests != found[k].n_requests for k in found if not found[k].n_fights)


def test_foreign_keys_break_only_for_the_old_card(spark, mid_dir):
    rows = audits.foreign_key_audit(spark, mid_dir).collect()
    settled = {r[0] for r in history.load_fights(spark, mid_dir).where("label != -1").select("fight_id").collect()}
    gone = [r for r in rows if r.rule == "foreign_key:fight_id"]
    assert gone and not {r.key for r in gone} & settled
    assert {(r.table_name, r.key) for r in rows if r.rule == "foreign_key:run_id"} == {("predictions", "stat"), ("backtest_results", "stat")}


def test_the_foreign_key_audit_loads_the_history_once(spark, small_dir, monkeypatch):
    loads, load = [], history.hist.history_load
    monkeypatch.setattr(history.hist, "history_load", lambda *given, **options: loads.append(1) or load(*given, **options))
    audits.foreign_key_audit(spark, small_dir)
    assert len(loads) == 1


def test_upcoming_fights_give_way_to_settled_ones(spark):
    upcoming = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "fight_id string, n int")
    settled = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "fight_id string")
    assert sorted(r.n for r in without_settled(upcoming, settled).collect()) == [2, 3, 4]
