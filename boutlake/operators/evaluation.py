"""Measuring predictions against results and the market.

The ledger holds one out-of-time prediction per settled fight; metrics,
the reliability table and strategy returns aggregate it.  Running totals
for drawdown are taken over profits pre-aggregated by day, so the window
per strategy holds one row per calendar day, not one per bet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutlake.functions import decimal_odds, strip_lower

EPS = 1e-15
STRATEGIES = ["flat", "kelly", "half_kelly"]


def prediction_ledger(scored_fights: DataFrame, run_id: str, predicted_at: Column | None = None) -> DataFrame:
    """Ledger rows of scored fights with status ok: probabilities, predicted
    and actual labels, correctness and closing-line value against the
    market's margin-free red probability."""
    ok = scored_fights.where(F.col("status") == "ok")
    pred = F.when(F.col("prob_a") >= 0.5, 1).otherwise(0).cast("tinyint")
    ts = predicted_at if predicted_at is not None else F.current_timestamp()
    return ok.select(
        F.concat(F.lit(f"{run_id}:"), F.col("fight_id")).alias("pred_id"),
        F.lit(run_id).alias("run_id"),
        "fight_id",
        ts.alias("predicted_at"),
        F.col("prob_a").alias("prob_red_wins"),
        F.col("prob_b").alias("prob_blue_wins"),
        (F.col("prob_a") - F.col("red_imp_prob")).alias("clv_red"),
        pred.alias("predicted_label"),
        F.col("label").cast("tinyint").alias("actual_label"),
        (pred == F.col("label")).alias("correct"),
    )


def _log_loss_term(p_red: Column, actual: Column, p_blue: Column | None = None) -> Column:
    """-ln of the probability given to the actual winner, clipped to
    [1e-15, 1 - 1e-15]; the blue probability is ``1 - p_red`` unless given."""
    blue = p_blue if p_blue is not None else F.lit(1.0) - p_red
    p = F.when(actual == 1, p_red).otherwise(blue)
    return -F.log(F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS)))


def ledger_metrics(ledger: DataFrame, fights: DataFrame) -> DataFrame:
    """Accuracy, log loss, Brier score and mean CLV per run, beside the
    market's accuracy and log loss on the rows it priced."""
    j = ledger.join(fights.select("fight_id", "red_imp_prob"), "fight_id", "left")
    m = F.col("red_imp_prob")
    actual = F.col("actual_label")
    has_m = m.isNotNull()
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg(_log_loss_term(F.col("prob_red_wins"), actual, F.col("prob_blue_wins"))).alias("log_loss"),
        F.avg(F.pow(F.col("prob_red_wins") - actual, 2)).alias("brier"),
        F.avg("clv_red").alias("mean_clv"),
        F.count(F.when(has_m, 1)).alias("market_n"),
        F.avg(F.when(has_m, ((m >= 0.5).cast("int") == actual).cast("double"))).alias("market_accuracy"),
        F.avg(F.when(has_m, _log_loss_term(m, actual))).alias("market_log_loss"),
    )


def reliability_table(ledger: DataFrame, bins: int = 10) -> DataFrame:
    """Observed red-win rate against mean predicted probability in
    equal-width bins; empty bins are absent."""
    b = F.least(F.floor(F.col("prob_red_wins") * bins), F.lit(bins - 1)).cast("int")
    return (
        ledger.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("prob_red_wins").alias("mean_pred"),
            F.avg(F.col("actual_label").cast("double")).alias("observed_rate"),
        )
        .orderBy("bin")
    )


def bets(ledger: DataFrame, fights: DataFrame) -> DataFrame:
    """At most one bet per ledger fight: the side whose probability times
    decimal odds exceeds 1 by more (red on a tie), with its outcome and the
    stake of each strategy.  Ledgers grow with the fights, so the two are merged
    and neither is sent to every task."""
    prices = fights.select("fight_id", "event_date", "red_odds", "blue_odds", "red_imp_prob", "blue_imp_prob")
    j = ledger.join(prices.hint("merge"), "fight_id")
    d_r, d_b = decimal_odds(F.col("red_odds")), decimal_odds(F.col("blue_odds"))
    ev_r, ev_b = F.col("prob_red_wins") * d_r, F.col("prob_blue_wins") * d_b
    red_ok, blue_ok = F.coalesce(ev_r > 1, F.lit(False)), F.coalesce(ev_b > 1, F.lit(False))
    side = F.when(red_ok & (~blue_ok | (ev_r >= ev_b)), "red").when(blue_ok, "blue")
    x = j.select("fight_id", "event_date", "actual_label", side.alias("side"), d_r.alias("d_r"), d_b.alias("d_b"),
                 (F.col("prob_red_wins") - F.col("red_imp_prob")).alias("clv_r"),
                 (F.col("prob_blue_wins") - F.col("blue_imp_prob")).alias("clv_b"),
                 "prob_red_wins", "prob_blue_wins").where(F.col("side").isNotNull())
    is_red = F.col("side") == "red"
    p = F.when(is_red, F.col("prob_red_wins")).otherwise(F.col("prob_blue_wins"))
    d = F.when(is_red, F.col("d_r")).otherwise(F.col("d_b"))
    won = F.when(is_red, F.col("actual_label") == 1).otherwise(F.col("actual_label") == 0)
    kelly = (p * d - 1.0) / (d - 1.0)
    return x.select(
        "fight_id", "event_date", "side", p.alias("p"), d.alias("d"), won.alias("won"),
        F.when(is_red, F.col("clv_r")).otherwise(F.col("clv_b")).alias("clv"),
        F.inline(
            F.array(
                F.struct(F.lit("flat").alias("strategy"), F.lit(1.0).alias("stake")),
                F.struct(F.lit("kelly").alias("strategy"), kelly.alias("stake")),
                F.struct(F.lit("half_kelly").alias("strategy"), (kelly / 2.0).alias("stake")),
            )
        ),
    )


def strategy_returns(ledger: DataFrame, fights: DataFrame, run_id: str, computed_at: Column | None = None) -> DataFrame:
    """Bets, wins, stakes, returns, ROI, mean CLV and maximum drawdown of
    flat, Kelly and half-Kelly staking on a fixed bankroll of 1."""
    b = bets(ledger, fights).withColumn("ret", F.when(F.col("won"), F.col("stake") * F.col("d")).otherwise(F.lit(0.0)))
    # Bets are worked out once: totals and drawdown both come from the sums of each day.
    daily = b.groupBy("strategy", "event_date").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.sum("stake").alias("staked"),
        F.sum("ret").alias("returned"),
        F.sum("clv").alias("clv"),
        F.count("clv").alias("with_clv"),
        F.sum(F.col("ret") - F.col("stake")).alias("profit"),
    )
    w = Window.partitionBy("strategy").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.withColumn("cum", F.sum("profit").over(w))
    cum = cum.withColumn("peak", F.greatest(F.max("cum").over(w), F.lit(0.0)))
    totals = cum.groupBy("strategy").agg(
        F.sum("bets").cast("int").alias("n_bets"),
        F.sum("wins").cast("int").alias("n_wins"),
        F.sum("staked").alias("total_staked"),
        F.sum("returned").alias("total_return"),
        F.try_divide(F.sum("clv"), F.sum("with_clv")).alias("avg_clv"),
        F.max(F.col("peak") - F.col("cum")).alias("max_drawdown"),
    )
    ts = computed_at if computed_at is not None else F.current_timestamp()
    return totals.select(
        F.concat(F.lit(f"{run_id}:"), F.col("strategy")).alias("bt_id"),
        F.lit(run_id).alias("run_id"),
        "strategy",
        ts.alias("computed_at"),
        "n_bets",
        "n_wins",
        (F.col("n_wins") / F.col("n_bets")).alias("win_rate"),
        "total_staked",
        "total_return",
        ((F.col("total_return") - F.col("total_staked")) / F.col("total_staked")).alias("roi"),
        "avg_clv",
        "max_drawdown",
    )


def yearly_backtest(scored: DataFrame) -> DataFrame:
    """Per calendar year of ``event_date``: how well the scored fights (status
    ok) were predicted, how well the market did on those it priced, and what
    staking 1 on every side worth more than its price returned."""
    ok = scored.where(F.col("status") == "ok")
    d_r, d_b = decimal_odds(F.col("red_odds")), decimal_odds(F.col("blue_odds"))
    value_r, value_b = (F.coalesce(p * d, F.lit(0.0)) for p, d in ((F.col("prob_a"), d_r), (F.col("prob_b"), d_b)))
    red = value_r >= value_b
    bet = F.greatest(value_r, value_b) > 1
    won = bet & (F.col("label") == F.when(red, 1).otherwise(0))
    market = F.col("red_imp_prob")
    right = lambda p: ((p >= 0.5).cast("int") == F.col("label")).cast("double")
    years = ok.groupBy(F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_fights"),
        F.avg(right(F.col("prob_a"))).alias("accuracy"),
        F.avg(_log_loss_term(F.col("prob_a"), F.col("label"), F.col("prob_b"))).alias("log_loss"),
        F.count(market).alias("market_n"),
        F.avg(F.when(market.isNotNull(), right(market))).alias("market_accuracy"),
        F.count(F.when(bet, 1)).alias("n_bets"),
        F.count(F.when(won, 1)).alias("n_wins"),
        F.coalesce(F.sum(F.when(won, F.when(red, d_r).otherwise(d_b))), F.lit(0.0)).alias("total_return"),
    )
    return years.withColumn("roi", F.try_divide(F.col("total_return") - F.col("n_bets"), F.col("n_bets")))


def card_market_edges(card_preds: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Model minus margin-free market probability for each scored card bout,
    and the side worth backing at the quoted prices."""
    j = card_preds.where(F.col("status") == "ok").join(
        upcoming.select("fight_id", "red_imp_prob", "red_odds", "blue_odds"), "fight_id", "left"
    )
    d_r, d_b = decimal_odds(F.col("red_odds")), decimal_odds(F.col("blue_odds"))
    ev_r, ev_b = F.col("prob_red") * d_r, F.col("prob_blue") * d_b
    red_ok, blue_ok = F.coalesce(ev_r > 1, F.lit(False)), F.coalesce(ev_b > 1, F.lit(False))
    side = F.when(red_ok & (~blue_ok | (ev_r >= ev_b)), "red").when(blue_ok, "blue")
    return j.select(
        "fight_id", "prob_red", F.col("red_imp_prob").alias("market_red"),
        (F.col("prob_red") - F.col("red_imp_prob")).alias("edge_red"),
        d_r.alias("red_decimal"), d_b.alias("blue_decimal"), side.alias("bet_side"),
    )


def card_closing_value(card_preds: DataFrame, closing: DataFrame) -> DataFrame:
    """Model probability on each card bout against the market's opening and
    closing margin-free probability of the matching event."""
    ok = card_preds.where(F.col("status") == "ok")
    r, b = strip_lower(F.col("red_fighter")), strip_lower(F.col("blue_fighter"))
    c = closing.select(
        "event_id", strip_lower(F.col("name_1")).alias("_n1"), strip_lower(F.col("name_2")).alias("_n2"),
        "open_no_vig_1", "close_no_vig_1",
    )
    cand = ok.select("fight_id", "prob_red", r.alias("_r"), b.alias("_b"))
    # Key both sides by the unordered name pair so the join is an equi-join.
    left = cand.withColumn("_lo", F.least("_r", "_b")).withColumn("_hi", F.greatest("_r", "_b"))
    right = c.withColumn("_lo", F.least("_n1", "_n2")).withColumn("_hi", F.greatest("_n1", "_n2"))
    j = left.join(right, ["_lo", "_hi"]).where(
        ((F.col("_n1") == F.col("_r")) & (F.col("_n2") == F.col("_b"))) | ((F.col("_n1") == F.col("_b")) & (F.col("_n2") == F.col("_r")))
    )
    red_first = F.col("_n1") == F.col("_r")
    best = j.groupBy("fight_id").agg(
        F.min_by(F.struct("event_id", "prob_red", red_first.alias("rf"), "open_no_vig_1", "close_no_vig_1"), F.col("event_id")).alias("m")
    )
    open_red = F.when(F.col("m.rf"), F.col("m.open_no_vig_1")).otherwise(F.lit(1.0) - F.col("m.open_no_vig_1"))
    close_red = F.when(F.col("m.rf"), F.col("m.close_no_vig_1")).otherwise(F.lit(1.0) - F.col("m.close_no_vig_1"))
    return best.select(
        "fight_id", F.col("m.event_id").alias("event_id"), F.col("m.prob_red").alias("prob_red"),
        open_red.alias("open_red"), close_red.alias("close_red"), (F.col("m.prob_red") - close_red).alias("clv_close_red"),
    )


def settled_two_sided(fights: DataFrame) -> DataFrame:
    """Settled fights won by a corner (draws and no contests excluded)."""
    return fights.where((F.col("label") != -1) & strip_lower(F.col("winner")).isin("red", "blue"))
