"""Trained win classifiers: date-ordered cross-validation, probability
calibration and scoring requests with a saved model.

Models are MLlib pipelines.  Missing feature values are filled with medians
fitted on the training rows only, by a ``SQLTransformer`` stage, so every
saved pipeline carries its own input columns and fill values.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from boutlake.functions import round_half_even
from boutlake.operators import evaluation as E
from boutlake.operators import features as feat
from boutlake.operators import scoring as S
from boutlake.operators.ranking import global_row_number
from boutlake.plans import history as HP
from boutlake.plans import pages as PP
from boutlake.plans import predict as PR
from boutlake.sources.store import stage
from boutlake.sources.tables import ensure_checkpoint_dir, new_workspace, path_exists

SEED = 42
N_BLOCKS = 6
MODEL_TYPES = ["lr", "rf", "gbt"]
EPS = 1e-15
#: Models fitted side by side; each keeps its own copy of the training rows.
FITS_AT_ONCE = 4


def model_params() -> dict:
    return {
        "lr": {"maxIter": 100, "regParam": 0.01},
        "rf": {"numTrees": 60, "maxDepth": 6, "seed": SEED},
        "gbt": {"maxIter": 30, "maxDepth": 3, "seed": SEED},
    }


def _estimator(kind: str):
    p = model_params()[kind]
    if kind == "lr":
        return LogisticRegression(featuresCol="features", labelCol="label", **p)
    if kind == "rf":
        return RandomForestClassifier(featuresCol="features", labelCol="label", **p)
    if kind == "gbt":
        return GBTClassifier(featuresCol="features", labelCol="label", **p)
    raise ValueError(kind)


def fill_stage(columns: list[str], fills: dict) -> SQLTransformer:
    """A pipeline stage replacing NULLs of each column by its fitted median."""
    parts = []
    for c in columns:
        v = fills.get(c)
        val = "CAST(NULL AS DOUBLE)" if v is None else repr(float(v))
        parts.append(f"COALESCE(CAST(`{c}` AS DOUBLE), {val}) AS `_f_{c}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def build_pipeline(kind: str, columns: list[str], fills: dict) -> Pipeline:
    # A column with no value at all in training has no median; it enters the
    # model as 0.
    zero_null = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"COALESCE(`_f_{c}`, 0.0) AS `_z_{c}`" for c in columns) + " FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=[f"_z_{c}" for c in columns], outputCol="features")
    return Pipeline(stages=[fill_stage(columns, fills), zero_null, assembler, _estimator(kind)])


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Training rows of all settled fights, and how many there are."""
    return numbered_rows(HP.load_fights(spark, data_dir))


def feature_rows(fights_df: DataFrame, *kept: str) -> DataFrame:
    """Settled fights won by a corner: key, date, label and the 32 features as
    doubles, beside the columns ``kept``."""
    rows = E.settled_two_sided(fights_df).select("fight_id", "event_date", F.col("label").cast("double").alias("label"), *kept, *feat.feature_columns())
    return rows.select("fight_id", "event_date", "label", *kept, *[F.col(c).cast("double").alias(c) for c in feat.FEATURE_COLUMNS])


def numbered_rows(fights_df: DataFrame) -> tuple[DataFrame, int]:
    """``in_blocks`` of the ``feature_rows`` of a fights table."""
    return in_blocks(feature_rows(fights_df))


def in_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows of ``feature_rows`` cut in date order into ``N_BLOCKS`` contiguous
    blocks, and how many there are.

    The rows of every block are spread over all partitions, so a model fitted on
    a few blocks keeps as many tasks busy as one fitted on all of them.  They are
    sorted there, since forests draw their samples in the order of the rows."""
    # Every fold and every iteration of every model reads these rows; cut
    # the lineage so they are computed once.
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.repartition("fight_id").sortWithinPartitions("event_date", "fight_id").checkpoint(eager=True)
    n = rows.count()
    # Only the keys are put in order; the first key of each block then places every row.
    order = [F.col("event_date").asc_nulls_first(), F.col("fight_id").asc()]
    starts = [-(-k * n // N_BLOCKS) for k in range(1, N_BLOCKS)]
    numbered = global_row_number(rows.select("event_date", "fight_id"), order, name="_rn")
    firsts = {r["_rn"]: r for r in numbered.where(F.col("_rn").isin(starts)).collect()}
    block = F.lit(0)
    for first in [firsts[at] for at in starts if at in firsts]:
        start = F.struct(F.lit(first["event_date"]).cast("date").alias("event_date"), F.lit(first["fight_id"]).alias("fight_id"))
        block = block + (F.struct("event_date", "fight_id") >= start).cast("int")
    return rows.withColumn("block", block), n


def with_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the model's probability of class 1 in column ``name``.
    Columns the model adds are dropped, so several models chain without a join."""
    return model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias(name))


def _fold_metrics(pred: DataFrame) -> dict:
    """Accuracy at 0.5, ROC AUC and log loss of probabilities ``p``."""
    p = F.least(F.greatest(F.col("p"), F.lit(EPS)), F.lit(1.0 - EPS))
    row = pred.agg(
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
        F.avg(-(F.col("label") * F.log(p) + (1.0 - F.col("label")) * F.log(1.0 - p))).alias("ll"),
    ).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC").evaluate(pred)
    return {"acc": row["acc"], "auc": auc, "ll": row["ll"]}


def fit_models(rows: DataFrame, kinds: list[str], ends: Iterable[int]) -> dict[tuple[int, str], PipelineModel]:
    """For each of ``ends`` and each model type, the model fitted on the blocks
    before that end; ``N_BLOCKS`` stands for all rows.

    A fit is a long row of short jobs that seldom keep a cluster busy, so
    ``FITS_AT_ONCE`` of them run side by side."""
    cols, ends = feat.FEATURE_COLUMNS, list(ends)
    fills = dict(zip(ends, feat.medians_of_parts(rows, cols, [F.col("block") < k for k in ends])))
    wanted = [(k, kind) for k in reversed(ends) for kind in kinds]  # the longest first

    def fit(k: int, kind: str) -> PipelineModel:
        return build_pipeline(kind, cols, fills[k]).fit(rows.where(F.col("block") < k))

    tasks = [inheritable_thread_target(rows.sparkSession)(partial(fit, *task)) for task in wanted]
    with ThreadPool(FITS_AT_ONCE) as pool:
        return dict(zip(wanted, pool.map(lambda task: task(), tasks, chunksize=1)))


def fold_predictions(rows: DataFrame, kinds: list[str], models: dict[tuple[int, str], PipelineModel], first: int = 1) -> Iterator[DataFrame]:
    """Date-ordered folds from ``first`` on: ``models`` (of ``fit_models``) fitted on
    the blocks before k predict block k.  Each fold's rows carry ``fold``, ``label``,
    one probability ``p_<kind>`` per model type and their mean ``p_ensemble``."""
    for k in range(first, N_BLOCKS):
        found = rows.where(F.col("block") == k)
        for kind in kinds:
            found = with_probability(models[k, kind], found, f"p_{kind}")
        mean = sum(F.col(f"p_{kind}") for kind in kinds) / len(kinds)
        kept = found.select("fight_id", "label", F.lit(k).alias("fold"), *[f"p_{kind}" for kind in kinds], mean.alias("p_ensemble"))
        yield kept.checkpoint(eager=True)


def cross_validate(rows: DataFrame, kinds: list[str], models: dict[tuple[int, str], PipelineModel]) -> tuple[dict, DataFrame]:
    """Mean metrics over the date-ordered folds per model type (and the
    ensemble), and the out-of-fold predictions."""
    per = {k: [] for k in [*kinds, "ensemble"]}
    folds = []
    for fold in fold_predictions(rows, kinds, models):
        for kind in per:
            per[kind].append(_fold_metrics(fold.select("label", F.col(f"p_{kind}").alias("p"))))
        folds.append(fold)
    means = {
        m: {key: sum(f[key] for f in found) / len(found) for key in ("acc", "auc", "ll")} for m, found in per.items()
    }
    return means, reduce(DataFrame.unionByName, folds)


def train_models(rows: DataFrame, folder: str) -> DataFrame:
    """Cross-validate every model type (and the mean of their probabilities) on
    ``rows`` (of ``numbered_rows``), save the final models with their input columns
    below ``folder`` and return one run row per model type.  Each call saves to a
    folder of its own, which the ensemble's row names."""
    models = fit_models(rows, MODEL_TYPES, range(1, N_BLOCKS + 1))
    means, _ = cross_validate(rows, MODEL_TYPES, models)
    cols = feat.FEATURE_COLUMNS
    n, saved = rows.count(), os.path.join(folder, uuid.uuid4().hex)
    runs = []
    for kind in MODEL_TYPES + ["ensemble"]:
        path = saved if kind == "ensemble" else os.path.join(saved, kind)
        if kind != "ensemble":
            models[N_BLOCKS, kind].write().save(path)
        params = model_params().get(kind, {"members": MODEL_TYPES, "combine": "mean_probability"})
        runs.append((uuid.uuid4().hex, kind, n, len(cols), means[kind]["acc"], means[kind]["auc"], means[kind]["ll"],
                     json.dumps({**params, "inputs": cols}), path))
    return run_rows(rows.sparkSession, runs)


def run_rows(spark: SparkSession, runs: list[tuple]) -> DataFrame:
    """Rows of the table of model runs, trained now."""
    schema = ("run_id string, model_type string, n_samples int, n_features int, cv_accuracy double, "
              "cv_roc_auc double, cv_log_loss double, params string, artifact_path string")
    return spark.createDataFrame(runs, schema).select(
        "run_id", "model_type", F.current_timestamp().alias("trained_at"), "n_samples", "n_features", "cv_accuracy",
        "cv_roc_auc", "cv_log_loss", "params", "artifact_path",
    )


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression, random forest and boosted trees (and their
    mean-probability ensemble) with date-ordered cross-validation; save each
    final model with its input columns and append one run row per model
    type to the runs table."""
    ws = new_workspace(spark, "model_training")
    out = train_models(training_rows(spark, data_dir)[0], os.path.join(ws, "models"))
    out.write.mode("append").parquet(os.path.join(ws, "model_runs"))
    return spark.read.parquet(os.path.join(ws, "model_runs"))


def fit_calibrator(held: DataFrame) -> IsotonicRegressionModel:
    """Isotonic calibrator of predictions (``p``, ``label``) for fights that the
    predicting model had not seen.  It learns from the win rate in each of
    ``CALIBRATION_POINTS`` narrow ranges of probability, so the fit stays small
    for any number of fights."""
    point = F.floor(F.col("p") * CALIBRATION_POINTS)
    points = held.groupBy(point.alias("point")).agg(F.avg("p").alias("p"), F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    return IsotonicRegression(featuresCol="p", labelCol="label", weightCol="n", predictionCol="p_cal", isotonic=True).fit(points)


def probability_calibration(spark: SparkSession, data_dir: str, kind: str = "lr", bins: int = 10) -> DataFrame:
    """Isotonic calibration of a model's out-of-fold win probabilities,
    reported as a reliability table: per probability bin, the count, mean
    raw and calibrated probability and the observed win rate.

    The calibrator is fitted on the earlier folds, saved, and judged on the
    later ones, which it has not seen."""
    rows, _ = training_rows(spark, data_dir)
    _, oof = cross_validate(rows, [kind], fit_models(rows, [kind], range(1, N_BLOCKS)))
    held = oof.select("fold", "label", F.col(f"p_{kind}").alias("p"))
    earlier = F.col("fold") <= (N_BLOCKS - 1) // 2
    iso = fit_calibrator(held.where(earlier))
    iso.write().save(os.path.join(new_workspace(spark, "probability_calibration"), "calibrator"))
    cal = iso.transform(held.where(~earlier))
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return (
        cal.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("p").alias("mean_pred"),
            F.avg("p_cal").alias("mean_calibrated"),
            F.avg("label").alias("observed_rate"),
        )
        .orderBy("bin")
    )


def rating_difference_rows(spark: SparkSession, data_dir: str, cutoff: str = PR.DEFAULT_CUTOFF) -> DataFrame:
    """Training rows of the request classifier: settled fights after
    ``cutoff`` with the eight rounded rating differences of ratings taken
    before it (no rating uses the fight it labels)."""
    fights_df = HP.load_fights(spark, data_dir)
    cut = F.lit(cutoff).cast("date")
    ratings = PR.ratings_of(fights_df.where(F.col("event_date") < cut))
    later = E.settled_two_sided(fights_df.where(F.col("event_date") >= cut))
    scored = PR.score_fights(later.select("fight_id", "red_fighter", "blue_fighter", "label"), ratings)
    return scored.where(F.col("status") == "ok").select(
        "fight_id", F.col("label").cast("double").alias("label"), *S.rating_differences(scored)
    )


CALIBRATION_POINTS = 1000
REQUEST_MODEL_TYPES = ["lr", "rf", "gbt"]


def train_request_classifiers(spark: SparkSession, data_dir: str, folder: str) -> dict:
    """Fit and save the request classifiers (one per model type) on the
    eight rating differences; each saved pipeline names its input columns."""
    ensure_checkpoint_dir(spark)
    rows = rating_difference_rows(spark, data_dir).checkpoint(eager=True)
    models = {}
    for kind in REQUEST_MODEL_TYPES:
        pipe = Pipeline(stages=[VectorAssembler(inputCols=S.DIFF_COLUMNS, outputCol="features"), _estimator(kind)])
        path = os.path.join(folder, kind)
        pipe.fit(rows).write().overwrite().save(path)
        models[kind] = PipelineModel.load(path)
    return models


def score_with_models(scored: DataFrame, models: dict) -> DataFrame:
    """Request predictions with the classifier named in each request's
    ``model`` column when it is available (``ensemble`` is the mean
    probability of all available classifiers), else the fixed-weight score;
    ``model_used`` says which.  Class 1 means fighter A wins.

    Every classifier adds its probability to the request's own row, so the log
    passes through all of them without a shuffle."""
    kept = ["request_id", "requested_at", "fighter_a", "fighter_b", "status", "model", "prob_a", "prob_b"]
    rows = scored.select(*kept, *S.rating_differences(scored))
    for name, model in models.items():
        rows = with_probability(model, rows, f"_p_{name}")
    chosen = F.lit(None).cast("double")
    if models:
        chosen = F.when(F.col("model") == "ensemble", sum(F.col(f"_p_{name}") for name in models) / len(models))
        for name in models:
            chosen = chosen.when(F.col("model") == name, F.col(f"_p_{name}"))
    ok = F.col("status") == "ok"
    rows = rows.withColumn("_chosen", F.when(ok, chosen))
    by_model = F.col("_chosen").isNotNull()
    out = rows.select(
        "request_id", "requested_at", "fighter_a", "fighter_b", "status", "model",
        F.when(by_model, F.col("model")).when(ok, "stat").alias("model_used"),
        F.when(by_model, round_half_even(F.col("_chosen"), 4)).otherwise(F.col("prob_a")).alias("prob_a"),
        F.when(by_model, round_half_even(F.lit(1.0) - F.col("_chosen"), 4)).otherwise(F.col("prob_b")).alias("prob_b"),
    )
    return out.select(
        "request_id", "requested_at", "status", F.col("model").alias("model_requested"), "model_used", "prob_a",
        "prob_b", *S.verdict_columns(F.col("fighter_a"), F.col("fighter_b")),
    )


def model_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the request log with saved classifiers where a request asks for
    an available one (lr, rf, gbt, or their ensemble), and with the fixed-weight
    model otherwise.  ``model_dir`` is a folder of classifiers saved by
    ``train_request_classifiers``; models missing there are not available.
    Without it, they are trained first, out of time on rating differences."""
    if model_dir is None:
        models = train_request_classifiers(spark, data_dir, os.path.join(new_workspace(spark, "model_scoring"), "models"))
    else:
        paths = {kind: os.path.join(model_dir, kind) for kind in REQUEST_MODEL_TYPES}
        models = {kind: PipelineModel.load(path) for kind, path in paths.items() if path_exists(spark, path)}
    return score_with_models(PR.scored_requests(spark, data_dir), models)


#: Folds whose predictions calibrate a saved model: from this one on, so that
#: the predicting models have seen at least half of the fights.
CALIBRATION_FOLD = N_BLOCKS // 2


def save_calibrated_models(rows: DataFrame, kinds: list[str], folder: str) -> None:
    """Fit one classifier per model type on ``rows`` (of ``numbered_rows``) and
    save it below ``folder``, with a calibrator for each and for their mean.
    Calibrators learn from fights that the predicting models had not seen."""
    models = fit_models(rows, kinds, range(CALIBRATION_FOLD, N_BLOCKS + 1))
    held = reduce(DataFrame.unionByName, fold_predictions(rows, kinds, models, CALIBRATION_FOLD))
    for kind in kinds:
        models[N_BLOCKS, kind].write().overwrite().save(os.path.join(folder, kind))
    for name in [*kinds, "ensemble"]:
        fit_calibrator(held.select("label", F.col(f"p_{name}").alias("p"))).write().overwrite().save(os.path.join(folder, f"{name}_calibrator"))


def calibrated_probabilities(features: DataFrame, folder: str, names: list[str]) -> DataFrame:
    """``features`` with the calibrated win probability ``p_<name>`` of each of
    ``names`` (model types or ``ensemble``), by the models saved in ``folder``."""
    spark = features.sparkSession
    kinds = [k for k in MODEL_TYPES if path_exists(spark, os.path.join(folder, k))] if "ensemble" in names else names
    doubles = [F.col(c).cast("double").alias(c) for c in feat.FEATURE_COLUMNS]
    found = features.select(*[c for c in features.columns if c not in feat.FEATURE_COLUMNS], *doubles)
    for kind in kinds:
        found = with_probability(PipelineModel.load(os.path.join(folder, kind)), found, f"raw_{kind}")
    found = found.withColumn("raw_ensemble", sum(F.col(f"raw_{k}") for k in kinds) / len(kinds))
    for name in names:
        calibrator = IsotonicRegressionModel.load(os.path.join(folder, f"{name}_calibrator"))
        given = found.withColumn("p", F.col(f"raw_{name}"))
        sure = F.least(F.greatest(F.col("p_cal"), F.lit(0.0)), F.lit(1.0))
        found = calibrator.transform(given).select(*found.columns, sure.alias(f"p_{name}"))
    return found.drop(*feat.FEATURE_COLUMNS, *[c for c in found.columns if c.startswith("raw_")])


def card_model_predictions(
    spark: SparkSession, data_dir: str, as_of: str = PP.DEFAULT_AS_OF, model: str = "ensemble", model_dir: str | None = None
) -> DataFrame:
    """The upcoming card predicted by a trained classifier (``lr``, ``rf``,
    ``gbt`` or their ``ensemble``) with calibrated probabilities, beside the
    market.  ``model_dir`` names models saved by an earlier run; without it, they
    are fitted on all settled fights and saved first."""
    if model not in (*MODEL_TYPES, "ensemble"):
        raise ValueError(f"unknown model {model!r}; choose one of {', '.join(MODEL_TYPES)} or ensemble")
    folder = new_workspace(spark, "card_model_predictions")
    if model_dir is None:
        model_dir = os.path.join(folder, "models")
        save_calibrated_models(training_rows(spark, data_dir)[0], MODEL_TYPES if model == "ensemble" else [model], model_dir)
    upcoming = PP.fights_after_replace(spark, data_dir, as_of, "card_model_predictions").where(F.col("label") == -1)
    shown = upcoming.select("fight_id", "red_fighter", "blue_fighter", F.col("red_imp_prob").alias("market_red"))
    scored = calibrated_probabilities(feat.all_features(upcoming), model_dir, [model])
    p = F.col(f"p_{model}")
    out = scored.join(shown, "fight_id").select(
        "fight_id", "red_fighter", "blue_fighter", F.lit(model).alias("model_used"), p.alias("prob_red"), (1 - p).alias("prob_blue"), "market_red",
        F.when(p >= 0.5, F.col("red_fighter")).otherwise(F.col("blue_fighter")).alias("predicted_winner"),
    )
    return stage(spark, out, os.path.join(folder, "predictions"))


def model_backtest(spark: SparkSession, data_dir: str, cutoff: str = PR.DEFAULT_CUTOFF) -> DataFrame:
    """What betting on the trained classifiers would have returned: models are
    fitted and calibrated on fights before ``cutoff``, predict every later one, and
    each strategy's returns are worked out per model.  Models, predictions and
    results are written.

    Of the export's many columns only the features and prices are worked out,
    once for training, predicting and betting."""
    folder = new_workspace(spark, "model_backtest")
    prices = ["red_odds", "blue_odds", "red_imp_prob", "blue_imp_prob"]
    fights_df = stage(spark, feature_rows(HP.load_fights(spark, data_dir), *prices), os.path.join(folder, "fights"))
    cut = F.lit(cutoff).cast("date")
    models, names = os.path.join(folder, "models"), [*MODEL_TYPES, "ensemble"]
    earlier = fights_df.where(F.col("event_date") < cut).drop(*prices)
    save_calibrated_models(in_blocks(earlier)[0], MODEL_TYPES, models)
    later = fights_df.where(F.col("event_date") >= cut).select("fight_id", F.col("label").cast("tinyint").alias("label"), *feat.FEATURE_COLUMNS)
    scored = calibrated_probabilities(later, models, names)
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("model_type"), F.col(f"p_{n}").alias("prob_red_wins")) for n in names])).alias("m")
    predictions = scored.select("fight_id", F.col("label").alias("actual_label"), each).select("fight_id", "actual_label", "m.*")
    predictions = stage(spark, predictions.withColumn("prob_blue_wins", 1 - F.col("prob_red_wins")), os.path.join(folder, "predictions"))
    right = ((F.col("prob_red_wins") >= 0.5).cast("int") == F.col("actual_label")).cast("double")
    quality = predictions.groupBy("model_type").agg(F.count(F.lit(1)).alias("n_fights"), F.avg(right).alias("accuracy"))
    wanted = quality.withColumn("strategy", F.explode(F.array(*[F.lit(s) for s in E.STRATEGIES])))
    run = uuid.uuid4().hex
    returns = [E.strategy_returns(predictions.where(F.col("model_type") == n), fights_df, f"{run}:{n}").withColumn("model_type", F.lit(n)) for n in names]
    found = wanted.join(reduce(DataFrame.unionByName, returns).drop("run_id", "bt_id", "computed_at"), ["model_type", "strategy"], "left")
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    out = found.select(
        F.concat(F.lit(f"{run}:"), "model_type").alias("run_id"), "model_type", "strategy", "n_fights", "accuracy", zero("n_bets", "int"), zero("n_wins", "int"),
        "win_rate", zero("total_staked", "double"), zero("total_return", "double"), "roi", "avg_clv", zero("max_drawdown", "double"),
    )
    return stage(spark, out, os.path.join(folder, "backtest_results"))
