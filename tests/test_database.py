"""The lasting database over several runs: growing results, changing cards."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from boutlake.plans import database, history, models, predict
from boutlake.sources.store import FightStore


def report(df) -> dict:
    rows = df.collect()
    assert all(r.n_rows == r.n_keys and r.n_orphans == 0 for r in rows), rows
    return {r.table_name: r.n_rows for r in rows}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_later_runs_add_fights_and_replace_only_the_card(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "MODEL_TYPES", ["lr"])
    monkeypatch.setattr(models, "N_BLOCKS", 2)
    root, early = str(tmp_path / "database"), tmp_path / "early"
    early.mkdir()
    for table in ("odds_snapshots", "captured_pages"):
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), early / f"{table}.parquet")
    raw = history.raw_history(spark, small_dir)
    raw.where("Date < '2024-01-01'").write.parquet(str(early / "fight_history_raw.parquet"))
    store = FightStore(spark, root)

    first = report(database.database_build(spark, str(early), store_root=root))
    stored, card = rows(store.history()), rows(store.upcoming())
    assert card and first["model_runs"] == 3 and first["features"] == first["fights"] == len(stored) + len(card)

    # The next day's export holds more fights; the same card gets another date.
    second = report(database.database_build(spark, small_dir, "2025-03-08T00:00:00Z", root))
    assert set(stored) < set(rows(store.history()))
    assert store.history().count() == history.load_fights(spark, small_dir).count()
    assert not {r[0] for r in card} & {r.fight_id for r in store.upcoming().collect()}
    assert second["model_runs"] == 5
    past = store.read("predictions").where("actual_label is not null").drop("predicted_at")
    assert rows(past) == rows(predict.prediction_ledger(spark, small_dir).drop("predicted_at"))

    # No page was captured yet at this time: the stored card stays, and nothing is trained again.
    card = rows(store.upcoming())
    assert report(database.database_build(spark, small_dir, "2000-01-01T00:00:00Z", root)) == second
    assert rows(store.upcoming()) == card

    # Queries over fights give the same answers from the store as from the export.
    for query in (history.recent_fights, history.fighter_recent_results, history.weight_class_breakdown):
        assert rows(query(spark, root)) == rows(query(spark, small_dir))


def test_report_counts_repeats_and_dangling_references(spark, tmp_path):
    store = FightStore(spark, str(tmp_path / "database"))
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "fight_id string")
    store.write(ids("a", "b"), "history")
    store.write(ids("a", "a", "gone"), "features")
    store.write(spark.createDataFrame([("stat",)], "run_id string"), "model_runs")
    store.write(ids("b", "gone").select("fight_id", F.lit("stat").alias("run_id"), F.col("fight_id").alias("pred_id")), "predictions")
    store.write(spark.createDataFrame([("x:flat", "x")], "bt_id string, run_id string"), "backtest_results")
    found = {r[0]: tuple(r)[1:] for r in database.database_report(store).collect()}
    assert found == {"fights": (2, 2, 0), "features": (3, 2, 1), "model_runs": (1, 1, 0), "predictions": (2, 2, 1), "backtest_results": (1, 1, 1)}
