"""Whole jobs: repeatability of loads and replacements, streaming against
batch, restarts and late files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from boutlake.plans import history, models, pages, predict
from boutlake.plans import odds as odds_plans
from boutlake.sources.store import FightStore, count_rows
from boutlake.sources.tables import new_workspace


def test_append_twice_adds_nothing(spark, small_dir):
    store = FightStore(spark, new_workspace(spark, "test_append"))
    full = history.load_fights(spark, small_dir)
    first = history.append_history(store, full)
    assert first == count_rows(full)
    assert history.append_history(store, full) == 0
    assert count_rows(store.history()) == first


def test_history_append_new_only_adds_later_fights(spark, small_dir):
    out = history.history_append_new(spark, small_dir)
    assert out.where(F.col("event_date") < F.lit("2020-01-01").cast("date")).count() == 0
    assert out.select("fight_id").distinct().count() == out.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = history.fighter_profiles(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "fight_history_raw.parquet")).repartition(7)
    from boutlake.operators import fighters
    from boutlake.operators import history as hist

    b = fighters.fighter_profiles(fighters.fight_appearances(hist.history_load(raw)))

    def rounded(df):
        # Sums of doubles may differ in the last bits with the summation order.
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    assert rounded(a).exceptAll(rounded(b)).count() == 0 and rounded(b).exceptAll(rounded(a)).count() == 0


def test_replace_upcoming_is_repeatable_and_keeps_history(spark, mid_dir):
    store = FightStore(spark, new_workspace(spark, "test_replace"))
    store.write(history.load_fights(spark, mid_dir), "history")
    before = count_rows(store.history())
    ctx = pages.CardContext(spark, mid_dir, pages.DEFAULT_AS_OF, store.path("inputs"))
    rows = pages.card_upcoming_rows(spark, mid_dir, ctx)
    n1 = pages.replace_in_store(store, rows)
    snap1 = sorted(r.fight_id for r in store.upcoming().collect())
    n2 = pages.replace_in_store(store, rows)
    snap2 = sorted(r.fight_id for r in store.upcoming().collect())
    assert n1 == n2 and snap1 == snap2 and n1 > 0
    assert count_rows(store.history()) == before
    # An empty new card leaves the upcoming rows as they were.
    assert pages.replace_in_store(store, rows.limit(0)) == 0
    assert sorted(r.fight_id for r in store.upcoming().collect()) == snap1


def _files(spark):
    return {os.path.join(d, f) for d, _, names in os.walk(spark.conf.get("spark.checkpoint.dir")) for f in names}


def test_card_refresh_dry_run_writes_nothing(spark, mid_dir):
    before = _files(spark)
    row = pages.card_refresh(spark, mid_dir, dry_run=True).first()
    assert row.feature_rows == 0 and row.errors == [] and row.matchups > 0 and row.rows_upserted > 0
    assert pages.card_profiles_export(spark, mid_dir, dry_run=True).count() > 0
    assert _files(spark) == before


def test_card_refresh_without_odds_stores_the_card_and_rebuilds_features(spark, mid_dir, tmp_path):
    for table in ("fight_history_raw", "captured_pages"):
        os.symlink(os.path.join(mid_dir, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    row = pages.card_refresh(spark, str(tmp_path)).first()
    assert [e.split(":")[0] for e in row.errors] == ["odds"] and not row.odds_fetched
    assert row.rows_upserted > 0 and row.feature_rows > 0
    assert pages.card_refresh(spark, str(tmp_path), fetch_odds=False).first().errors == []


def test_archive_keeps_each_snapshot_once_over_runs(spark, mid_dir, tmp_path):
    raw = odds_plans.archive(spark, mid_dir)
    first = odds_plans.write_archive(spark, raw, str(tmp_path / "a")).count()
    assert first == raw.select("snapshot_file", "id").distinct().count()
    assert odds_plans.write_archive(spark, raw, str(tmp_path / "a")).count() == first
    refreshed = [sorted(odds_plans.odds_refresh(spark, mid_dir, str(tmp_path / "b")).collect()) for _ in range(2)]
    assert refreshed[0] == refreshed[1] and refreshed[0]


def test_one_fighter_equals_their_row_among_all(spark, mid_dir):
    name = history.fighter_profiles(spark, mid_dir).orderBy(F.desc("name")).first()["name"]
    for job in (history.fighter_profiles, history.fighter_recent_results, history.fighter_ratings):
        one = sorted(job(spark, mid_dir, name=f"{name.upper()}").collect(), key=str)
        everyone = job(spark, mid_dir)
        key = "name_key" if "name_key" in everyone.columns else "name"
        assert one == sorted(everyone.where(F.lower(key) == name.lower()).collect(), key=str)


def _write_parquet(rows, folder, name):
    arrow_schema = pa.schema(
        [
            ("snapshot_file", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")), ("id", pa.string()),
            ("sport_key", pa.string()), ("sport_title", pa.string()), ("commence_time", pa.string()),
            ("home_team", pa.string()), ("away_team", pa.string()),
            ("bookmakers", pa.list_(pa.struct([
                ("key", pa.string()), ("title", pa.string()), ("last_update", pa.string()),
                ("markets", pa.list_(pa.struct([
                    ("key", pa.string()), ("last_update", pa.string()),
                    ("outcomes", pa.list_(pa.struct([("name", pa.string()), ("price", pa.float64())]))),
                ]))),
            ]))),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), os.path.join(folder, name))


def _snapshot(ts, eid, a_price, b_price, received):
    book = {"key": "b1", "title": "b1", "last_update": None, "markets": [
        {"key": "h2h", "last_update": None, "outcomes": [{"name": "Ana", "price": a_price}, {"name": "Bo", "price": b_price}]}]}
    return {"snapshot_file": f"odds_{ts}.json", "received_at": received, "id": eid, "sport_key": "mma", "sport_title": "MMA",
            "commence_time": "2025-03-20T02:00:00Z", "home_team": "Ana", "away_team": "Bo", "bookmakers": [book]}


def test_ledger_scores_only_later_two_sided_fights(spark, small_dir):
    ledger = predict.prediction_ledger(spark, small_dir)
    f = history.load_fights(spark, small_dir).select("fight_id", "event_date", "winner")
    j = ledger.join(f, "fight_id")
    assert j.where(F.col("event_date") < F.lit("2023-01-01").cast("date")).count() == 0
    assert j.where(~F.lower(F.trim("winner")).isin("red", "blue")).count() == 0
    rel = predict.reliability_table(spark, small_dir)
    assert sum(r.n for r in rel.collect()) == ledger.count()


def test_classifier_routing_and_fallback(spark):
    # Made-up ratings, requests and training rows.
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from boutlake.operators import scoring as S
    from boutlake.plans.models import score_with_models

    schema = "name_key string, " + ", ".join(f"{n} double" for n, _ in S.WEIGHTS)
    ratings = spark.createDataFrame([("ann", *[0.6] * 8), ("bea", *[0.4] * 8)], schema)
    reqs = spark.createDataFrame(
        [(1, "Ann", "Bea", "lr"), (2, "Ann", "Bea", "xgb"), (3, "Ann", "Bea", None), (4, "Ann", "Zed", "lr"), (5, "Ann", "Bea", "ensemble")],
        "request_id long, fighter_a string, fighter_b string, model string",
    ).withColumn("requested_at", F.current_timestamp())
    train = spark.createDataFrame(
        [tuple([float(i % 2)] + [((i % 2) - 0.5) * (k + 1) / 10 for k in range(8)]) for i in range(40)],
        "label double, " + ", ".join(f"{c} double" for c in S.DIFF_COLUMNS),
    )
    lr = Pipeline(stages=[VectorAssembler(inputCols=S.DIFF_COLUMNS, outputCol="features"),
                          LogisticRegression(featuresCol="features", labelCol="label")]).fit(train)
    out = {r.request_id: r for r in score_with_models(S.score_requests(reqs, ratings), {"lr": lr}).collect()}
    assert out[1].model_used == "lr" and out[1].prob_a > 0.5 and out[1].predicted_winner == "Ann"
    assert out[2].model_used == "stat" and out[3].model_used == "stat"
    assert out[4].status == "unknown_fighter" and out[4].model_used is None and out[4].prob_a is None
    assert out[5].model_used == "ensemble" and out[5].prob_a == out[1].prob_a
    assert abs(out[1].prob_a + out[1].prob_b - 1) < 1e-9


def test_feature_build_replace_and_append(spark, small_dir):
    store = FightStore(spark, new_workspace(spark, "test_features"))
    store.write(history.load_fights(spark, small_dir), "history")
    n = history.build_feature_table(store, replace=True)
    assert n == count_rows(store.history())
    assert history.build_feature_table(store, replace=False) == 0
    assert count_rows(store.read("features")) == n
    assert history.build_feature_table(store, replace=True) == n


def test_features_need_a_settled_or_an_upcoming_fight(spark, small_dir, monkeypatch):
    store = FightStore(spark, new_workspace(spark, "test_no_features"))
    fights = history.load_fights(spark, small_dir).limit(2)
    store.write(fights.limit(0), "history")
    with pytest.raises(ValueError):
        history.build_feature_table(store)
    store.write(fights.limit(0), "upcoming")
    # The stored parts tell: settled and upcoming fights are not joined for it.
    with monkeypatch.context() as m, pytest.raises(ValueError):
        m.setattr(store, "fights", lambda: None)
        history.build_feature_table(store)
    store.write(fights, "upcoming")
    assert history.build_feature_table(store) == 2


def test_approximate_medians_within_rank_tolerance(spark, mid_dir):
    from boutlake.operators import features as feat

    f = feat.all_features(history.load_fights(spark, mid_dir))
    dbl = f.select(*[F.col(c).cast("double").alias(c) for c in feat.FEATURE_COLUMNS])
    approx = feat.column_medians(dbl, feat.FEATURE_COLUMNS, exact=False)
    pdf = dbl.toPandas()
    for c in feat.FEATURE_COLUMNS:
        vals = sorted(v for v in pdf[c].tolist() if v == v)
        if not vals:
            assert approx[c] is None
            continue
        n = len(vals)
        assert approx[c] in vals
        # Some rank (1-based) holding the fill value lies within 0.01 n of n / 2.
        ranks = [i + 1 for i, v in enumerate(vals) if v == approx[c]]
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n


def test_calibration_is_judged_on_later_folds(spark, mid_dir):
    rows = models.probability_calibration(spark, mid_dir).collect()
    _, n = models.training_rows(spark, mid_dir)
    assert 0 < sum(r.n for r in rows) < 0.7 * n
    calibrated = [r.mean_calibrated for r in rows]
    assert calibrated == sorted(calibrated) and all(0 <= c <= 1 for c in calibrated)
