"""The lasting database: fights, features, model runs, predictions and backtest
results, kept in one store and consistent with each other.

Everything but the settled fights is worked out from the stored fights.  A run
that was stopped half-way is mended by the next one, which repeats those steps.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.operators import evaluation as E
from boutlake.operators import scoring as S
from boutlake.plans import history as HP
from boutlake.plans import models as MP
from boutlake.plans import pages as PP
from boutlake.plans import predict as PR
from boutlake.sources.store import FightStore

#: The run that every prediction of the fixed-weight model belongs to.
FIXED_RUN = "stat"


def database_build(spark: SparkSession, data_dir: str, as_of: str = PP.DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Bring the database at ``store_root`` (or in a folder of this run) up to date
    with the raw tables and report rows, distinct keys and dangling references of
    each of its tables.

    Fights new to the export are appended and stored ones stay as they are.  The
    card captured at ``as_of`` replaces the upcoming fights; without one the stored
    card stays.  Features, predictions and backtest results follow the fights.
    Models are trained when the number of fights to learn from has changed, and
    their runs are added to the earlier ones.

    The store can be given in place of ``data_dir`` to every query that reads
    fights only."""
    held = store_root is not None and FightStore(spark, store_root).exists("history")
    store = PP.store_with_history(spark, data_dir, "database_build", store_root)
    if held:
        HP.append_history(store, HP.load_fights(spark, data_dir))
    card = PP.CardContext(spark, data_dir, as_of, store.path("card_inputs"))
    PP.replace_in_store(store, PP.card_upcoming_rows(spark, data_dir, card))
    HP.build_feature_table(store)
    record_models(store)
    record_predictions(store)
    return database_report(store)


def record_models(store: FightStore) -> None:
    """Train on the stored fights unless the recorded runs learned from as many."""
    settled = E.settled_two_sided(store.history())
    runs = store.read("model_runs")
    if runs is not None and runs.where(F.col("n_samples") == settled.count()).limit(1).count():
        return
    new = MP.train_models(MP.numbered_rows(settled)[0], store.path("models"))
    if runs is None:
        weights = json.dumps(dict(S.WEIGHTS))
        new = new.union(MP.run_rows(store.spark, [(FIXED_RUN, FIXED_RUN, None, len(S.WEIGHTS), None, None, None, weights, None)]))
    new.write.mode("append").parquet(store.path("model_runs"))


def record_predictions(store: FightStore) -> None:
    """Predict past fights out of time and the upcoming ones from all results, and
    work out what betting on the past predictions returned."""
    settled = store.history()
    upcoming = store.fights().where(F.col("label") == -1)
    card = upcoming.select("fight_id", "red_fighter", "blue_fighter", F.lit(None).cast("tinyint").alias("label"), "red_imp_prob")
    ahead = E.prediction_ledger(PR.score_fights(card, PR.ratings_of(settled)), FIXED_RUN)
    predictions = store.write(PR.ledger_of(settled, run_id=FIXED_RUN).unionByName(ahead), "predictions")
    past = predictions.where(F.col("actual_label").isNotNull())
    store.write(E.strategy_returns(past, settled, FIXED_RUN), "backtest_results")


def database_report(store: FightStore) -> DataFrame:
    """One row per table of the database: its rows, its distinct primary keys, and
    its rows whose fight or model run is not in the database."""
    fights, runs = store.fights(), store.read("model_runs")
    parents = {"fight_id": fights, "run_id": runs}

    def report(name: str, rows: DataFrame, key: str, *references: str) -> DataFrame:
        rows = rows.select(*{key, *references})
        for column in references:
            known = parents[column].select(column).distinct().withColumn(f"known_{column}", F.lit(True))
            rows = rows.join(known, column, "left")
        dangling = reduce(lambda a, b: a | b, [F.col(f"known_{c}").isNull() for c in references], F.lit(False))
        return rows.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys"), F.count_if(dangling).alias("n_orphans")
        )

    return reduce(DataFrame.union, [
        report("fights", fights, "fight_id"),
        report("features", store.read("features"), "fight_id", "fight_id"),
        report("model_runs", runs, "run_id"),
        report("predictions", store.read("predictions"), "pred_id", "fight_id", "run_id"),
        report("backtest_results", store.read("backtest_results"), "bt_id", "run_id"),
    ])
