"""Prediction jobs: scoring request logs and the upcoming card, and the
out-of-time ledger with its metrics and betting returns.

Fighters are rated once per job (one aggregate over the fights table) and
every pair is scored against those ratings with joins; nothing is looked up
per request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.functions import utc_date
from boutlake.operators import evaluation as E
from boutlake.operators import as_of, fighters, names
from boutlake.operators import scoring as S
from boutlake.plans import history as HP
from boutlake.plans import odds as OP
from boutlake.plans import pages as PP
from boutlake.sources.store import stage
from boutlake.sources.tables import new_workspace, read_table

DEFAULT_CUTOFF = "2023-01-01"


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matchup request log in ``data_dir``."""
    return read_table(spark, data_dir, "matchup_requests")


def ratings_of(fights_df: DataFrame) -> DataFrame:
    """Rating inputs of every fighter of ``fights_df`` (one aggregate)."""
    return fighters.fighter_ratings(fighters.fight_appearances(fights_df))


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its ratings, status and fixed-weight score."""
    return S.score_requests(requests(spark, data_dir), ratings_of(HP.load_fights(spark, data_dir)))


def matchup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-weight win probability of every requested pair."""
    return S.matchup_scores(scored_requests(spark, data_dir))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested pair and rating input: both values, difference and
    weighted contribution."""
    return S.score_contributions(scored_requests(spark, data_dir))


def matchup_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted winner and confidence band of every requested pair."""
    return S.matchup_verdicts(scored_requests(spark, data_dir))


PREDICTION_COLUMNS = [
    "request_id", "requested_at", "status", "model_used", "prob_a", "prob_b", "predicted_winner", "confidence",
]


def predictions_with_stat(scored: DataFrame) -> DataFrame:
    """Request predictions from the fixed-weight model."""
    ok = F.col("status") == "ok"
    return scored.select(
        "request_id", "requested_at", "status",
        F.when(ok, F.lit("stat")).alias("model_used"),
        "prob_a", "prob_b", *S.verdict_columns(F.col("fighter_a"), F.col("fighter_b")),
    ).select(*PREDICTION_COLUMNS)


def request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole request log (fighters rated once) and write the
    predictions partitioned by request date."""
    out = predictions_with_stat(scored_requests(spark, data_dir))
    folder = os.path.join(new_workspace(spark, "request_predictions"), "predictions")
    out.withColumn("request_date", utc_date(F.col("requested_at"))).write.mode("overwrite").partitionBy(
        "request_date"
    ).parquet(folder)
    return spark.read.parquet(folder).select(*PREDICTION_COLUMNS)


def score_fights(fights_df: DataFrame, ratings: DataFrame, at: tuple[str, ...] = ()) -> DataFrame:
    """Score fights as red (A) against blue (B); ``at`` as in ``score_requests``."""
    reqs = fights_df.select(
        "fight_id", F.col("red_fighter").alias("fighter_a"), F.col("blue_fighter").alias("fighter_b"),
        *[c for c in fights_df.columns if c not in ("fight_id", "red_fighter", "blue_fighter")],
    )
    return S.score_requests(reqs, ratings, at)


def card_predictions_df(spark: SparkSession, data_dir: str, ws: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    ctx = PP.CardContext(spark, data_dir, as_of, os.path.join(ws, "card_inputs"))
    upcoming = stage(spark, PP.card_upcoming_rows(spark, data_dir, ctx), os.path.join(ws, "upcoming"))
    return predicted_card(upcoming, HP.load_fights(spark, data_dir))


def predicted_card(upcoming: DataFrame, fights_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fixed-weight predictions for the card's rows ``upcoming``, from ratings over
    ``fights_df``, and the row of each bout that was scored."""
    first = upcoming.groupBy("fight_id").agg(F.min("bout_pos").alias("bout_pos"))
    bouts = upcoming.join(first, ["fight_id", "bout_pos"], "left_semi")
    scored = score_fights(bouts.select("fight_id", "red_fighter", "blue_fighter"), ratings_of(fights_df))
    preds = scored.select(
        "fight_id", F.col("fighter_a").alias("red_fighter"), F.col("fighter_b").alias("blue_fighter"), "status",
        F.col("prob_a").alias("prob_red"), F.col("prob_b").alias("prob_blue"),
        *S.verdict_columns(F.col("fighter_a"), F.col("fighter_b")),
    )
    return preds, bouts


def card_predictions(spark: SparkSession, data_dir: str, as_of: str = PP.DEFAULT_AS_OF) -> DataFrame:
    """Fixed-weight predictions for every bout of the upcoming card."""
    preds, _ = card_predictions_df(spark, data_dir, new_workspace(spark, "card_predictions"), as_of)
    return preds


def card_market_edges(spark: SparkSession, data_dir: str, as_of: str = PP.DEFAULT_AS_OF) -> DataFrame:
    """Model against market on the upcoming card, with the side worth backing."""
    preds, bouts = card_predictions_df(spark, data_dir, new_workspace(spark, "card_market_edges"), as_of)
    return E.card_market_edges(preds, bouts)


def card_closing_value(spark: SparkSession, data_dir: str, as_of: str = PP.DEFAULT_AS_OF) -> DataFrame:
    """Model probability on the card against the market's open and close."""
    preds, _ = card_predictions_df(spark, data_dir, new_workspace(spark, "card_closing_value"), as_of)
    closing = OP.closing_lines(spark, data_dir)
    return E.card_closing_value(preds, closing)


def ledger_df(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, run_id: str = "stat") -> tuple[DataFrame, DataFrame]:
    fights_df = HP.load_fights(spark, data_dir)
    return ledger_of(fights_df, cutoff, run_id), fights_df


def ledger_of(fights_df: DataFrame, cutoff: str = DEFAULT_CUTOFF, run_id: str = "stat") -> DataFrame:
    """Settled fights from ``cutoff`` on, predicted from ratings taken before it."""
    cut = F.lit(cutoff).cast("date")
    ratings = ratings_of(fights_df.where(F.col("event_date") < cut))
    later = E.settled_two_sided(fights_df.where(F.col("event_date") >= cut))
    scored = score_fights(later.select("fight_id", "red_fighter", "blue_fighter", "label", "red_imp_prob"), ratings)
    return E.prediction_ledger(scored, run_id)


def prediction_ledger(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, run_id: str = "stat") -> DataFrame:
    """Out-of-time ledger: rate on fights before ``cutoff``, score the settled
    fights after it, compare with results and the market."""
    return ledger_df(spark, data_dir, cutoff, run_id)[0]


def ledger_metrics(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, run_id: str = "stat") -> DataFrame:
    """Accuracy, log loss, Brier score and CLV of the ledger, beside the market."""
    ledger, fights_df = ledger_df(spark, data_dir, cutoff, run_id)
    return E.ledger_metrics(ledger, fights_df)


def reliability_table(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, run_id: str = "stat") -> DataFrame:
    """Reliability of the ledger's red-win probabilities in ten bins."""
    return E.reliability_table(ledger_df(spark, data_dir, cutoff, run_id)[0])


def strategy_returns(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, run_id: str = "stat") -> DataFrame:
    """Returns of flat, Kelly and half-Kelly betting on the ledger.  The
    ledger is staged once, since the totals and the drawdown both read it."""
    ledger, fights_df = ledger_df(spark, data_dir, cutoff, run_id)
    staged = stage(spark, ledger, os.path.join(new_workspace(spark, "strategy_returns"), "ledger"))
    return E.strategy_returns(staged, fights_df, run_id)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-weight model year by year, every fight scored from the fights
    before its day only, beside the market and flat betting at its prices."""
    fights_df = HP.load_fights(spark, data_dir)
    columns = ["fight_id", "event_date", "label", "winner", "red_fighter", "blue_fighter", "red_odds", "blue_odds", "red_imp_prob"]
    ratings = fighters.fighter_ratings_before(fighters.fight_appearances(fights_df))
    scored = score_fights(E.settled_two_sided(fights_df).select(*columns), ratings, at=("event_date",))
    return E.yearly_backtest(scored)


def request_name_suggestions(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Requested names that fail the lookup, how many requests hold each, and
    the known fighter whose spelling is nearest, at most ``max_distance``
    characters away (NULL if there is none)."""
    folder = new_workspace(spark, "request_name_suggestions")
    known = stage(spark, names.fights_per_name(fighters.fight_appearances(HP.load_fights(spark, data_dir))), os.path.join(folder, "known"))
    failing = stage(spark, names.failed_lookups(requests(spark, data_dir), known), os.path.join(folder, "failing"))
    return failing.join(names.nearest_names(failing, known, max_distance), "name_text", "left")


def request_market_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's model probability beside the price in force when it was
    made, and the difference between model and market."""
    folder = new_workspace(spark, "request_market_edges")
    quotes = stage(spark, as_of.quotes_by_pair(OP.normalised(spark, data_dir)), os.path.join(folder, "quotes"))
    log = requests(spark, data_dir).select("request_id", "requested_at", "fighter_a", "fighter_b")
    prices = as_of.price_in_force(stage(spark, as_of.line_up(log, quotes), os.path.join(folder, "by_time")))
    scored = scored_requests(spark, data_dir).select("request_id", "requested_at", "status", "prob_a")
    return scored.join(prices, "request_id", "left").select(
        "request_id", "requested_at", "status", "event_id", "quoted_at", "odds_a", "odds_b", "prob_a", "market_a",
        (F.col("prob_a") - F.col("market_a")).alias("edge_a"),
    )
