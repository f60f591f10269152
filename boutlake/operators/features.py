"""The 32 matchup features of a fight, as one projection of the fights table.

Differences are red minus blue.  ``z(x)`` is ``x`` with NULL as 0; where a
formula has no ``z`` a NULL input gives a NULL feature.  Every group below is
a list of named column expressions, so the groups fuse into a single
``select`` with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutlake.functions import implied_prob, no_vig_pair
from boutlake.operators.ranking import running_totals

# Fixed stance codes; anything else (other case, unknown, NULL) is -1.
STANCE_CODES = [("Orthodox", 0), ("Southpaw", 1), ("Switch", 2), ("Open Stance", 3)]


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def market_features() -> list[Column]:
    red, blue = no_vig_pair(implied_prob("red_odds"), implied_prob("blue_odds"))
    ratio = F.log(F.when((red > 0) & (blue > 0), red / blue))
    return [
        red.alias("red_imp_prob_novigml"),
        blue.alias("blue_imp_prob_novigml"),
        (red - blue).alias("odds_edge"),
        ratio.alias("log_odds_ratio"),
    ]


def physical_features() -> list[Column]:
    return [
        (F.col("red_height_cms") - F.col("blue_height_cms")).alias("height_dif_cm"),
        (F.col("red_reach_cms") - F.col("blue_reach_cms")).alias("reach_dif_cm"),
        (F.col("red_age") - F.col("blue_age")).alias("age_dif_yrs"),
    ]


def _total(side: str) -> Column:
    return F.greatest(_z(f"{side}_wins").cast("int") + _z(f"{side}_losses").cast("int"), F.lit(1))


def record_features() -> list[Column]:
    def rate(side: str) -> Column:
        return _z(f"{side}_wins").cast("double") / _total(side)

    return [
        (rate("red") - rate("blue")).alias("win_rate_dif"),
        (_total("red") - _total("blue")).cast("int").alias("experience_dif"),
        (_z("red_current_win_streak") - _z("blue_current_win_streak")).cast("smallint").alias("win_streak_dif"),
        (_z("red_current_lose_streak") - _z("blue_current_lose_streak")).cast("smallint").alias("lose_streak_dif"),
    ]


def striking_features() -> list[Column]:
    def score(side: str) -> Column:
        return _z(f"{side}_avg_sig_str_landed") * _z(f"{side}_avg_sig_str_pct")

    return [
        (F.col("red_avg_sig_str_landed") - F.col("blue_avg_sig_str_landed")).alias("sig_str_landed_dif"),
        (F.col("red_avg_sig_str_pct") - F.col("blue_avg_sig_str_pct")).alias("sig_str_pct_dif"),
        (score("red") - score("blue")).cast("double").alias("sig_str_output_score_dif"),
    ]


def grappling_features() -> list[Column]:
    return [
        (F.col("red_avg_td_landed") - F.col("blue_avg_td_landed")).alias("td_landed_dif"),
        (F.col("red_avg_td_pct") - F.col("blue_avg_td_pct")).alias("td_pct_dif"),
        (F.col("red_avg_sub_att") - F.col("blue_avg_sub_att")).alias("sub_att_dif"),
    ]


def win_method_features() -> list[Column]:
    out = []
    for s in ("red", "blue"):
        w = F.col(f"{s}_wins")
        dec = _z(f"{s}_wins_dec_majority") + _z(f"{s}_wins_dec_split") + _z(f"{s}_wins_dec_unanimous")
        out += [
            F.when(w > 0, _z(f"{s}_wins_ko").cast("double") / w).alias(f"{s}_ko_rate"),
            F.when(w > 0, _z(f"{s}_wins_sub").cast("double") / w).alias(f"{s}_sub_rate"),
            F.when(w > 0, dec.cast("double") / w).alias(f"{s}_dec_rate"),
        ]
    return out


def stance_code(c: Column) -> Column:
    """Fixed code of a stance by exact match, -1 for anything else."""
    expr = F.lit(-1)
    for name, code in reversed(STANCE_CODES):
        expr = F.when(c == name, F.lit(code)).otherwise(expr)
    return expr.cast("smallint")


def stance_features() -> list[Column]:
    r, b = stance_code(F.col("red_stance")), stance_code(F.col("blue_stance"))
    return [
        r.alias("red_stance_enc"),
        b.alias("blue_stance_enc"),
        (((r == 0) & (b == 1)) | ((r == 1) & (b == 0))).alias("ortho_vs_southpaw"),
    ]


def context_features() -> list[Column]:
    return [
        F.coalesce(F.col("title_bout"), F.lit(False)).alias("title_bout"),
        F.col("number_of_rounds").eqNullSafe(5).alias("is_5_round"),
        F.coalesce(F.col("empty_arena"), F.lit(False)).alias("empty_arena"),
    ]


def ranking_features() -> list[Column]:
    r, b = F.col("r_match_wc_rank"), F.col("b_match_wc_rank")
    return [
        r.isNotNull().alias("red_ranked"),
        b.isNotNull().alias("blue_ranked"),
        F.when(r.isNotNull() & b.isNotNull(), r - b).cast("smallint").alias("rank_dif"),
    ]


FEATURE_GROUPS = {
    "market": market_features,
    "physical": physical_features,
    "record": record_features,
    "striking": striking_features,
    "grappling": grappling_features,
    "win_methods": win_method_features,
    "stance": stance_features,
    "context": context_features,
    "ranking": ranking_features,
}

# Stored order of the 32 features.
FEATURE_COLUMNS = [
    "red_imp_prob_novigml", "blue_imp_prob_novigml", "odds_edge", "log_odds_ratio",
    "height_dif_cm", "reach_dif_cm", "age_dif_yrs",
    "win_rate_dif", "experience_dif", "win_streak_dif", "lose_streak_dif",
    "sig_str_landed_dif", "sig_str_pct_dif", "sig_str_output_score_dif",
    "td_landed_dif", "td_pct_dif", "sub_att_dif",
    "red_ko_rate", "red_sub_rate", "red_dec_rate", "blue_ko_rate", "blue_sub_rate", "blue_dec_rate",
    "red_stance_enc", "blue_stance_enc", "ortho_vs_southpaw",
    "title_bout", "is_5_round", "empty_arena",
    "red_ranked", "blue_ranked", "rank_dif",
]


def feature_group(fights: DataFrame, group: str) -> DataFrame:
    """``fight_id`` and the features of one group, one row per fight."""
    return fights.select("fight_id", *FEATURE_GROUPS[group]())


def feature_columns() -> list[Column]:
    """The 32 features as named expressions over the fights table."""
    return [c for group in FEATURE_GROUPS.values() for c in group()]


def all_features(fights: DataFrame, built_at: Column | None = None) -> DataFrame:
    """Every fight's id, label, build time and 32 features, in stored order."""
    ts = built_at if built_at is not None else F.current_timestamp()
    df = fights.select("fight_id", F.col("label").cast("tinyint").alias("label"), ts.alias("built_at"), *feature_columns())
    return df.select("fight_id", "label", "built_at", *FEATURE_COLUMNS)


def feature_matrix(features: DataFrame, settled_only: bool = False, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Model-ready matrix: the 32 features as doubles, NULLs filled with their
    column's median, plus the label, ordered by ``fight_id``.

    The medians come back as one number per column, which the fill then uses as
    literals.  ``exact=False`` uses ``percentile_approx``, a single pass with a
    rank error of at most ``1/accuracy`` of the count.
    """
    df = features
    if settled_only:
        df = df.where(F.col("label") != -1)
    dbl = df.select(
        "fight_id",
        F.col("label").cast("int").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
    )
    fills = column_medians(dbl, FEATURE_COLUMNS, exact, accuracy)
    return fill_nulls(dbl, fills).orderBy("fight_id")


def column_medians(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> dict:
    """Median of each column over its non-NULL values (NULL when it has
    none): exact (mean of the two middle values for an even count) or, with
    ``exact=False``, ``percentile_approx`` with a rank error of at most
    ``1/accuracy`` of the count.  Returns one number per column."""
    if exact:
        return exact_medians(df, columns)
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def exact_medians(df: DataFrame, columns: list[str]) -> dict:
    """Exact medians without gathering a column into one task."""
    return medians_of_parts(df, columns, [F.lit(True)])[0]


def medians_of_parts(df: DataFrame, columns: list[str], parts: list[Column]) -> list[dict]:
    """Exact medians of the rows that meet each condition of ``parts``, which may
    overlap, from one pass over the rows.

    Equal values of a column are counted first, so a value that most rows
    share is a single row from then on.  The counts are added up in
    ``(column, value)`` order across range partitions; a column's median lies
    where its running total passes the middle ranks.
    """
    each = range(len(parts))
    cells = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    long = df.select(F.explode(cells).alias("x"), *[part.alias(f"in_{k}") for k, part in enumerate(parts)])
    counts = long.select("x.*", *[f"in_{k}" for k in each]).where(F.col("v").isNotNull()).groupBy("c", "v").agg(
        *[F.count_if(f"in_{k}").alias(f"n_{k}") for k in each]
    )
    ranked = running_totals(counts, [F.col("c"), F.col("v")], {f"end_{k}": F.col(f"n_{k}") for k in each})
    bounds = ranked.groupBy("c").agg(
        *[F.min(F.col(f"end_{k}") - F.col(f"n_{k}")).alias(f"lo_{k}") for k in each], *[F.sum(f"n_{k}").alias(f"total_{k}") for k in each]
    )

    def value_at(k: int, rank: Column) -> Column:
        end = F.col(f"end_{k}") - F.col(f"lo_{k}")
        return F.max(F.when((rank >= end - F.col(f"n_{k}")) & (rank < end), F.col("v")))

    middle = [(value_at(k, F.floor((F.col(f"total_{k}") - 1) / 2)) + value_at(k, F.floor(F.col(f"total_{k}") / 2))) / 2 for k in each]
    found = ranked.join(F.broadcast(bounds), "c").groupBy("c").agg(*[m.alias(f"median_{k}") for k, m in enumerate(middle)])
    medians = {r["c"]: r for r in found.collect()}
    return [{c: medians[i][f"median_{k}"] if i in medians else None for i, c in enumerate(columns)} for k in each]


def fill_nulls(df: DataFrame, fills: dict) -> DataFrame:
    """Replace NULLs of each column by its fill value, as a double."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(fills[c]).cast("double")).alias(c) if c in fills else F.col(c)
            for c in df.columns
        ]
    )
