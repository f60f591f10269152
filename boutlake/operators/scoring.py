"""Fixed-weight logistic scoring of fighter pairs, for whole tables of pairs.

Each fighter is rated once (``fighters.fighter_ratings``); a pair's score is
the weighted sum of rating differences and its probability a logistic of
twice the score.

Scale notes: request logs are heavily skewed (one marquee pair can be a
tenth of all requests).  Requests meet the ratings in two joins against a table
of one row per fighter; Spark sends that table to every task while it is small,
and splits a popular fighter's requests over several tasks otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutlake.functions import name_key, round_half_even

# Rating inputs and their weights, in the order they are summed.
WEIGHTS = [
    ("win_rate", 3.0),
    ("slpm", 1.5),
    ("str_acc", 1.0),
    ("td_avg", 0.8),
    ("td_acc", 0.6),
    ("sub_avg", 0.5),
    ("reach", 0.3),
    ("win_streak", 0.7),
]

# Confidence bands on the larger rounded probability.
HIGH_CONFIDENCE = 0.70
MODERATE_CONFIDENCE = 0.60


def _rated(ratings: DataFrame, side: str, at: tuple[str, ...]) -> DataFrame:
    return ratings.select(
        *at,
        F.col("name_key").alias(f"_k{side}"),
        F.lit(True).alias(f"_has_{side}"),
        *[F.col(n).cast("double").alias(f"{side}_{n}") for n, _ in WEIGHTS],
    )


def with_pair_keys(requests: DataFrame, a: str = "fighter_a", b: str = "fighter_b") -> DataFrame:
    return requests.withColumn("_ka", name_key(F.col(a))).withColumn("_kb", name_key(F.col(b)))


def score_requests(requests: DataFrame, ratings: DataFrame, at: tuple[str, ...] = ()) -> DataFrame:
    """``requests`` (``fighter_a`` against ``fighter_b``) with their status,
    unrounded ratings and the rounded score and probabilities.

    Each request meets the ratings table twice, once per fighter.  Ratings hold
    one row per fighter, so no join multiplies rows; Spark sends them to every
    task when they are small enough, and splits a popular fighter's requests
    over several tasks otherwise.  Ratings with one row per fighter and value of
    the columns ``at`` (such as a date) are met at the request's own values; they
    are about as many as the fights, so they are merged and never sent around."""
    keyed = with_pair_keys(requests)
    if at:
        ratings = ratings.hint("merge")
    j = keyed.join(_rated(ratings, "a", at), ["_ka", *at], "left").join(_rated(ratings, "b", at), ["_kb", *at], "left")
    score = F.lit(0.0)
    for n, w in WEIGHTS:
        score = score + F.lit(w) * (F.col(f"a_{n}") - F.col(f"b_{n}"))
    same = F.coalesce(F.col("_ka") == F.col("_kb"), F.lit(False))
    known = (
        F.col("_ka").isNotNull() & (F.col("_ka") != "") & F.col("_kb").isNotNull() & (F.col("_kb") != "")
        & F.col("_has_a").isNotNull() & F.col("_has_b").isNotNull()
    )
    status = F.when(same, "same_fighter").when(~known, "unknown_fighter").otherwise("ok")
    ok = status == "ok"
    prob_a = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * score))
    return j.select(
        *keyed.columns, status.alias("status"),
        *[F.col(f"{s}_{n}") for s in ("a", "b") for n, _ in WEIGHTS],
        F.when(ok, round_half_even(score, 4)).alias("score"),
        F.when(ok, round_half_even(prob_a, 4)).alias("prob_a"),
        F.when(ok, round_half_even(F.lit(1.0) - prob_a, 4)).alias("prob_b"),
    )


def matchup_scores(scored: DataFrame) -> DataFrame:
    return scored.select("request_id", "fighter_a", "fighter_b", "status", "score", "prob_a", "prob_b")


def score_contributions(scored: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Eight rows per scored pair: both ratings, difference and weighted
    difference, each rounded to 3 places."""
    parts = F.array(
        *[
            F.struct(
                F.lit(n).alias("input"),
                F.col(f"a_{n}").alias("a"),
                F.col(f"b_{n}").alias("b"),
                (F.col(f"a_{n}") - F.col(f"b_{n}")).alias("diff"),
                (F.lit(w) * (F.col(f"a_{n}") - F.col(f"b_{n}"))).alias("weighted"),
            )
            for n, w in WEIGHTS
        ]
    )
    rows = scored.where(F.col("status") == "ok").select(id_col, F.inline(parts))
    return rows.select(
        id_col, "input",
        *[round_half_even(F.col(c), 3).alias(c) for c in ("a", "b", "diff", "weighted")],
    )


def confidence(prob_a: Column, prob_b: Column) -> Column:
    top = F.greatest(prob_a, prob_b)
    return F.when(top >= HIGH_CONFIDENCE, "high").when(top >= MODERATE_CONFIDENCE, "moderate").otherwise("low")


def verdict_columns(a_name: Column, b_name: Column) -> list[Column]:
    ok = F.col("status") == "ok"
    return [
        F.when(ok, F.when(F.col("prob_a") >= 0.5, a_name).otherwise(b_name)).alias("predicted_winner"),
        F.when(ok, confidence(F.col("prob_a"), F.col("prob_b"))).alias("confidence"),
    ]


def matchup_verdicts(scored: DataFrame) -> DataFrame:
    """Predicted winner and confidence band per request; rejected pairs get
    NULLs."""
    return scored.select(
        "request_id", "status", *verdict_columns(F.col("fighter_a"), F.col("fighter_b"))[:1],
        "prob_a", "prob_b", *verdict_columns(F.col("fighter_a"), F.col("fighter_b"))[1:],
    )


def rating_differences(scored: DataFrame) -> list[Column]:
    """The eight rounded rating differences a saved classifier reads, named
    ``diff_<input>``, missing as 0."""
    return [
        F.coalesce(round_half_even(F.col(f"a_{n}") - F.col(f"b_{n}"), 3), F.lit(0.0)).alias(f"diff_{n}")
        for n, _ in WEIGHTS
    ]


DIFF_COLUMNS = [f"diff_{n}" for n, _ in WEIGHTS]
