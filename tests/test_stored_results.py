"""What jobs keep between runs: streams stopped half-way, stored cards, saved models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boutlake.operators import odds as O
from boutlake.plans import models, odds, pages


class Stopped(Exception):
    pass


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def batches(spark, data_dir):
    """The archive's last two days in three parts, the newest in the middle."""
    raw = odds.archive(spark, data_dir).where(F.col("snapshot_file") >= "odds_20250305")
    name = F.col("snapshot_file")
    return raw, [raw.where(name < "odds_20250306T06"), raw.where(name >= "odds_20250306T16"), raw.where((name >= "odds_20250306T06") & (name < "odds_20250306T16"))]


def test_newest_odds_pass_over_snapshots_without_prices(spark, mid_dir):
    raw = odds.archive(spark, mid_dir)
    last = [r[0] for r in raw.select("snapshot_file").distinct().orderBy(F.desc("snapshot_file")).limit(7).collect()]
    unpriced = raw.withColumn("bookmakers", F.when(~F.col("snapshot_file").isin(last), F.col("bookmakers")))
    assert rows(odds.newest_odds(unpriced)) == rows(O.latest_snapshot(O.normalise_odds(unpriced).distinct()).select(*O.NORMALISED_COLUMNS))
    assert odds.newest_odds(raw.withColumn("bookmakers", F.lit(None).cast(raw.schema["bookmakers"].dataType)).limit(50)).count() == 0


def test_a_stored_card_outlives_newer_pages(spark, mid_dir, tmp_path):
    root = str(tmp_path)
    report = pages.card_refresh(spark, mid_dir, as_of="2025-03-05T00:00:00Z", store_root=root).first()
    stored = rows(pages.upcoming_card(spark, mid_dir, store_root=root))
    assert len(stored) == report.rows_upserted > 0
    answer = pages.card_answer(spark, mid_dir, as_of="2025-03-07T00:00:00Z", store_root=root)
    assert {r.fight_id for r in answer.collect()} == {r[0] for r in stored}
    pages.card_refresh(spark, mid_dir, as_of="2025-03-07T00:00:00Z", store_root=root)
    later = rows(pages.upcoming_card(spark, mid_dir, store_root=root))
    assert not {r[0] for r in later} & {r[0] for r in stored}  # the key holds the card's date


def test_a_saved_model_predicts_like_a_fresh_one(spark, mid_dir, tmp_path):
    folder = str(tmp_path / "models")
    models.save_calibrated_models(models.training_rows(spark, mid_dir)[0], ["lr"], folder)
    saved = models.card_model_predictions(spark, mid_dir, model="lr", model_dir=folder).collect()
    fresh = {r.fight_id: r for r in models.card_model_predictions(spark, mid_dir, model="lr").collect()}
    assert {r.fight_id for r in saved} == {r[0] for r in pages.upcoming_card(spark, mid_dir).select("fight_id").collect()}
    for r in saved:
        assert r.prob_red == pytest.approx(fresh[r.fight_id].prob_red, abs=1e-9) and r.prob_red + r.prob_blue == pytest.approx(1)
        assert r.predicted_winner == (r.red_fighter if r.prob_red >= 0.5 else r.blue_fighter)
    priced = [(r.prob_red, r.market_red) for r in saved if r.market_red is not None]
    mean_p, mean_m = (sum(x) / len(priced) for x in zip(*priced))
    assert sum((p - mean_p) * (m - mean_m) for p, m in priced) > 0
    with pytest.raises(ValueError):
        models.card_model_predictions(spark, mid_dir, model="xgb")


def test_backtest_of_a_model_follows_its_strategies(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(models, "MODEL_TYPES", ["lr"])  # the ensemble of one model is that model
    found = {(r.model_type, r.strategy): r for r in models.model_backtest(spark, mid_dir).collect()}
    assert set(found) == {(m, s) for m in ("lr", "ensemble") for s in ("flat", "kelly", "half_kelly")}
    flat, kelly, half = (found["lr", s] for s in ("flat", "kelly", "half_kelly"))
    assert flat.n_bets == flat.total_staked == kelly.n_bets == half.n_bets and flat.accuracy > 0.55
    for column in ("total_staked", "total_return", "max_drawdown"):
        assert getattr(half, column) == pytest.approx(getattr(kelly, column) / 2)
    assert half.roi == pytest.approx(kelly.roi) and found["ensemble", "flat"].n_wins == flat.n_wins
