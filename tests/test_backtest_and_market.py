"""Walk-forward backtest, prices in force, name suggestions, overlapping periods,
margin summaries and subtotals, each against a direct computation."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from boutlake.operators import as_of, fighters, intervals, names
from boutlake.operators import evaluation as E
from boutlake.operators.features import FEATURE_COLUMNS
from boutlake.operators.scoring import WEIGHTS
from boutlake.plans import history, models, odds, predict

FILLS = {name: (column, fill) for name, column, fill in fighters.RATING_MEANS}


def rating(rows: list[tuple[str, dict]]) -> dict | None:
    """Rating inputs from (corner, fight) rows, worked out one by one."""
    red, blue = ([f for c, f in rows if c == corner] for corner in ("red", "blue"))
    corner, mine = ("red", red) if red or not blue else ("blue", blue)
    if not mine:
        return None
    won = sum(f["label"] == (corner == "red") for f in mine)
    out = {name: fmean(fill if f[f"{corner}_{column}"] is None else f[f"{corner}_{column}"] for f in mine) for name, (column, fill) in FILLS.items()}
    return out | {"win_rate": won / len(mine), "win_streak": max(f[f"{corner}_current_win_streak"] or 0 for f in mine)}


def test_walk_forward_scores_equal_a_fight_by_fight_computation(spark, mid_dir):
    fights = history.load_fights(spark, mid_dir)
    ratings = fighters.fighter_ratings_before(fighters.fight_appearances(fights))
    wanted = ["fight_id", "event_date", "label", "red_fighter", "blue_fighter"]
    scored = predict.score_fights(E.settled_two_sided(fights).select(*wanted), ratings, at=("event_date",))
    got = {r["fight_id"]: r for r in scored.collect()}
    rows = sorted((r.asDict() for r in fights.collect()), key=lambda f: f["event_date"])
    past = defaultdict(list)
    for fight in rows:
        for corner in ("red", "blue"):
            past[fight[f"{corner}_fighter"].lower()].append((corner, fight))
    checked = 0
    for fight in rows[:: 7]:
        if fight["fight_id"] not in got or fight["red_fighter"].lower() == fight["blue_fighter"].lower():
            continue
        a, b = (rating([x for x in past[fight[f"{c}_fighter"].lower()] if x[1]["event_date"] < fight["event_date"]]) for c in ("red", "blue"))
        found = got[fight["fight_id"]]
        assert found["status"] == ("ok" if a and b else "unknown_fighter")
        if a and b:
            score = sum(w * (a[n] - b[n]) for n, w in WEIGHTS)
            assert found["prob_a"] == pytest.approx(1 / (1 + math.exp(-2 * score)), abs=1.01e-4)
            checked += 1
    assert checked > 50


def test_later_fights_never_change_an_earlier_year(spark, mid_dir):
    whole = {r["year"]: r for r in predict.walk_forward_backtest(spark, mid_dir).collect()}
    early = history.load_fights(spark, mid_dir).where("event_date < '2018-07-01'")
    ratings = fighters.fighter_ratings_before(fighters.fight_appearances(early))
    scored = predict.score_fights(E.settled_two_sided(early), ratings, at=("event_date",))
    part = {r["year"]: r for r in E.yearly_backtest(scored).collect()}
    years = [y for y in part if y < 2018]
    assert len(years) > 2
    for year in years:
        assert list(part[year]) == pytest.approx(list(whole[year]), abs=1e-9)


def test_yearly_backtest_bets_on_the_better_side(spark):
    rows = [
        ("ok", "2020-01-01", 1, 0.6, 0.4, 100.0, -120.0, 0.5),  # red is worth 1.2: won
        ("ok", "2020-02-01", 1, 0.4, 0.6, 100.0, 100.0, 0.4),  # blue is worth 1.2: lost
        ("ok", "2020-03-01", 0, 0.5, 0.5, -110.0, -110.0, None),  # neither is
        ("ok", "2021-03-01", 0, 0.5, 0.5, None, 0.0, None),
        ("unknown_fighter", "2022-03-01", 0, None, None, 100.0, 100.0, 0.5),
    ]
    scored = spark.createDataFrame(rows, "status string, day string, label int, prob_a double, prob_b double, red_odds double, blue_odds double, red_imp_prob double")
    found = {r["year"]: r for r in E.yearly_backtest(scored.withColumn("event_date", F.to_date("day"))).collect()}
    assert set(found) == {2020, 2021}
    r = found[2020]
    assert (r.n_fights, r.market_n, r.market_accuracy, r.n_bets, r.n_wins, r.total_return, r.roi) == (3, 2, 0.5, 2, 1, 2.0, 0.0)
    assert r.accuracy == pytest.approx(1 / 3) and r.log_loss == pytest.approx(-(math.log(0.6) + math.log(0.4) + math.log(0.5)) / 3)
    assert (found[2021].n_bets, found[2021].total_return, found[2021].roi, found[2021].market_accuracy) == (0, 0.0, None, None)


def spelled(name: str | None) -> str:
    return " ".join((name or "").split()).lower()


@pytest.mark.parametrize("bucket", [as_of.BUCKET_SECONDS, 900])
def test_price_in_force_equals_a_search_of_all_quotes(spark, mid_dir, monkeypatch, bucket):
    monkeypatch.setattr(as_of, "BUCKET_SECONDS", bucket)
    quotes = defaultdict(list)
    for q in odds.normalise_odds(spark, mid_dir).collect():
        quotes[frozenset((spelled(q.fighter_a), spelled(q.fighter_b)))].append(q)
    found = {r.request_id: r for r in predict.request_market_edges(spark, mid_dir).collect()}
    log = predict.requests(spark, mid_dir).collect()
    assert len(found) == len(log)
    priced = 0
    for r in log:
        a, b = spelled(r.fighter_a), spelled(r.fighter_b)
        open_quotes = [
            q for q in quotes[frozenset((a, b))]
            if a and b and a != b and q.fetched_at <= r.requested_at and (q.commence_time is None or q.commence_time >= r.requested_at)
        ]
        got = found[r.request_id]
        if not open_quotes:
            assert (got.event_id, got.quoted_at, got.odds_a, got.market_a, got.edge_a) == (None,) * 5
            continue
        q = max(open_quotes, key=lambda q: (q.fetched_at, q.event_id))
        mine, other, market = (q.odds_a, q.odds_b, q.no_vig_a) if spelled(q.fighter_a) == a else (q.odds_b, q.odds_a, q.no_vig_b)
        assert (got.event_id, got.quoted_at, got.odds_a, got.odds_b, got.market_a) == (q.event_id, q.fetched_at, mine, other, market)
        assert got.edge_a == (None if got.prob_a is None else got.prob_a - market)
        priced += 1
    assert priced > 100


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("reach", [1, 2, 3])
def test_nearest_names_equal_all_distances(spark, reach):
    rng = random.Random(reach)
    letters = "abcdé 漢"
    known = sorted({"".join(rng.choices(letters, k=rng.choice([1, 2, 3, 5, 9, 16, 24]))) for _ in range(150)})
    known = [k for k in known if k.strip()]

    def misspell(name: str) -> str:
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "x", "a"]) + name[at + rng.randint(0, 1) :]
        return name or "q"

    asked = sorted({misspell(rng.choice(known)) for _ in range(200)} | {"x" * 300, "zz  zz"})
    weight = {k: i % 4 for i, k in enumerate(known)}
    found = names.nearest_names(
        spark.createDataFrame([(a,) for a in asked], "name_text string"), spark.createDataFrame(list(weight.items()), "name_key string, weight long"), reach
    )
    got = {r.name_text: (r.distance, r.suggestion) for r in found.collect()}
    for a in asked:
        best = min((edits(spelled(a), spelled(k)), -weight[k], k) for k in known)
        assert got.get(a) == ((best[0], best[2]) if best[0] <= reach else None)


def test_suggestions_cover_every_failing_name(spark, mid_dir):
    known = {r.name_key for r in history.fighter_ratings(spark, mid_dir).select("name_key").collect()}
    counts = defaultdict(int)
    for r in predict.requests(spark, mid_dir).collect():
        for n in {(r.fighter_a or "").lower(), (r.fighter_b or "").lower()}:
            counts[n] += bool(n.strip()) and n not in known
    found = predict.request_name_suggestions(spark, mid_dir).collect()
    assert {r.name_text: r.n_requests for r in found} == {n: c for n, c in counts.items() if c}
    assert {r.suggestion for r in found} - {None} <= known and any(r.distance == 0 for r in found)


def test_overlapping_periods_equal_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    periods = []
    for i in range(250):
        at = start + dt.timedelta(seconds=rng.randint(0, 4000))
        length = rng.choice([0, 0, 1, 7, 300, 3000, 40_000_000 if i % 50 == 0 else 2])
        periods.append((f"e{i % 90}", at, at + dt.timedelta(seconds=length)))
    periods = sorted(set(periods))
    found = intervals.overlapping_pairs(spark.createDataFrame(periods, "id string, a timestamp, b timestamp"), "a", "b", "id")
    got = [frozenset((tuple(r.earlier), tuple(r.later))) for r in found.collect()]
    every = {frozenset((p, q)) for p in periods for q in periods if p[0] != q[0] and p[1] <= q[2] and q[1] <= p[2]}
    assert len(got) == len(set(got)) and set(got) == every


def test_posted_periods_are_not_sent_to_every_task(spark, tmp_path):
    periods = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.timestamp_seconds("id").alias("a"), F.timestamp_seconds(F.col("id") + 9).alias("b"))
    periods.write.parquet(str(tmp_path / "periods"))
    found = intervals.overlapping_pairs(spark.read.parquet(str(tmp_path / "periods")), "a", "b", "id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_concurrent_arbitrage_equals_all_pairs_of_periods(spark, mid_dir):
    periods = odds.arbitrage_windows(spark, mid_dir).collect()
    got = {tuple(r) for r in odds.concurrent_arbitrage(spark, mid_dir).collect()}
    assert got == {
        (p.event_id, p.started_at, q.event_id, q.started_at, max(p.started_at, q.started_at), min(p.ended_at, q.ended_at), p.best_return, q.best_return)
        for p in periods for q in periods if p.event_id < q.event_id and p.started_at <= q.ended_at and q.started_at <= p.ended_at
    }


@pytest.mark.parametrize("days", [1, 7, 40])
def test_margin_trend_stays_within_its_error(spark, mid_dir, days):
    rows = defaultdict(list)
    for r in odds.bookmaker_margins(spark, mid_dir).where("eligible").collect():
        rows[r.bookmaker, dt.datetime.strptime(r.snapshot_file[5:13], "%Y%m%d").date()].append(r)
    found = odds.margin_trend(spark, mid_dir, days=days).collect()
    assert {(r.bookmaker, r.date) for r in found} == set(rows) and len(found) == len(rows)
    for r in found:
        span = [x for k in range(days) for x in rows.get((r.bookmaker, r.date - dt.timedelta(days=k)), [])]
        assert r.n_markets == len(span) and r.mean_vig == pytest.approx(fmean(x.vig for x in span))
        events = len({x.event_id for x in span})
        assert abs(r.n_events - events) <= 0.05 * events
        assert sum(x.vig < r.median_vig for x in span) <= max(0.51 * len(span), 1) and sum(x.vig > r.median_vig for x in span) <= 0.51 * len(span)


def test_margin_days_are_added_once_and_late_files_on_request(spark, mid_dir, tmp_path):
    day = dt.date(2025, 1, 20)
    late = F.col("snapshot_file").startswith("odds_20250120T1")
    archive = odds.archive(spark, mid_dir)
    archive.where(~late & (F.col("snapshot_file") < "odds_20250201")).write.parquet(str(tmp_path / "first/odds_snapshots.parquet"))
    root = str(tmp_path / "store")
    rows = lambda: {tuple(r) for r in odds.margin_trend(spark, str(tmp_path / "first"), store_root=root).collect()}
    before = rows()
    assert rows() == before
    odds.add_margin_days(spark, mid_dir, root)  # the later days; 20 January is held already
    held = odds.margins.margins_over_spans(spark.read.parquet(os.path.join(root, "daily_margins")), 7)
    assert held.count() > len(before)
    odds.add_margin_days(spark, mid_dir, root, dates=[day])
    exact = lambda df: {(r.bookmaker, r.date, r.n_markets, r.n_events) for r in df.collect()}
    held = odds.margins.margins_over_spans(spark.read.parquet(os.path.join(root, "daily_margins")), 7)
    assert exact(held) == exact(odds.margin_trend(spark, mid_dir))


def test_feature_rows_hold_the_features_and_the_prices_asked_for(spark, small_dir):
    rows = models.feature_rows(history.load_fights(spark, small_dir), "red_odds")
    assert rows.columns == ["fight_id", "event_date", "label", "red_odds", *FEATURE_COLUMNS]
    assert {t for c, t in rows.dtypes if c in FEATURE_COLUMNS} == {"double"}


def test_bets_are_worked_out_once_for_totals_and_drawdown(spark):
    # Red is always the better side; one fight has no date, two share a day, one has no market probability.
    day = dt.date(2024, 5, 4)
    fights = [("a", None, 1, 100.0, 0.5), ("b", day, 0, 150.0, 0.4), ("c", day, 0, 100.0, None), ("d", day + dt.timedelta(1), 1, 300.0, 0.3), ("e", day + dt.timedelta(2), 0, 100.0, 0.45)]
    ledger = spark.createDataFrame([(k, label, 0.6, 0.4) for k, _, label, _, _ in fights], "fight_id string, actual_label int, prob_red_wins double, prob_blue_wins double")
    prices = spark.createDataFrame(
        [(k, date, odds, -200.0, market, None) for k, date, _, odds, market in fights],
        "fight_id string, event_date date, red_odds double, blue_odds double, red_imp_prob double, blue_imp_prob double",
    )
    returns = E.strategy_returns(ledger, prices, "run")
    assert returns._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
    flat = returns.where("strategy = 'flat'").first()
    assert (flat.n_bets, flat.n_wins, flat.total_staked, flat.total_return) == (5, 2, 5.0, 6.0)
    # Profits by day: +1, -2, +3, -1.
    assert flat.max_drawdown == 2.0 and flat.avg_clv == pytest.approx((0.1 + 0.2 + 0.3 + 0.15) / 4)
    unpriced = E.strategy_returns(ledger, prices.withColumn("red_imp_prob", F.lit(None).cast("double")), "run")
    assert [r.avg_clv for r in unpriced.collect()] == [None] * 3
    assert E.strategy_returns(ledger.limit(0), prices, "run").collect() == []
