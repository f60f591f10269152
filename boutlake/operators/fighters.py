"""Per-fighter views of the fights table, computed for every fighter at once.

A fight has two corners; ``fight_appearances`` turns each fight into two rows
(one per corner) with unprefixed statistics, which every per-fighter job
reads.  Names are looked up by ``name_key``: the stored name lower-cased but
not stripped.

Scale notes: every aggregate here is one ``groupBy(name_key)`` with partial
(map-side) aggregation, so a fighter present in a third of all fights costs
one combined row per map task, not a hot task.  The per-fighter top-10 uses a
ranking window with ``row_number() <= k``, which Spark plans with a
group-limit before the shuffle, so each map task forwards at most ``k`` rows
per fighter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutlake.functions import name_key, round_half_even

# Unprefixed per-corner statistics carried by the long view.
APPEARANCE_STATS = [
    "wins",
    "losses",
    "current_win_streak",
    "wins_ko",
    "wins_sub",
    "avg_sig_str_landed",
    "avg_sig_str_pct",
    "avg_td_landed",
    "avg_td_pct",
    "avg_sub_att",
    "height_cms",
    "reach_cms",
    "age",
    "stance",
]


def _corner_struct(fights: DataFrame, corner: str, other: str) -> Column:
    label = F.col("label")
    won = F.when(label == -1, F.lit(None).cast("boolean")).otherwise(label == (1 if corner == "red" else 0))
    return F.struct(
        F.lit(corner).alias("corner"),
        F.col(f"{corner}_fighter").alias("name"),
        name_key(F.col(f"{corner}_fighter")).alias("name_key"),
        F.col(f"{other}_fighter").alias("opponent"),
        won.alias("won"),
        *[F.col(f"{corner}_{s}").alias(s) for s in APPEARANCE_STATS],
    )


def fight_appearances(fights: DataFrame) -> DataFrame:
    """Two rows per fight, one per corner: name, name key, opponent, result
    and that corner's statistics.  ``won`` is NULL for an upcoming fight."""
    both = F.array(_corner_struct(fights, "red", "blue"), _corner_struct(fights, "blue", "red"))
    return fights.select(
        "fight_id", "event_date", "label", "finish", "finish_round", F.inline(both)
    ).select(
        "fight_id", "corner", "name", "name_key", "opponent", "event_date", "label", "won",
        "finish", "finish_round", *APPEARANCE_STATS,
    )


def _is_win(corner: Column) -> Column:
    return ((corner == "red") & (F.col("label") == 1)) | ((corner == "blue") & (F.col("label") == 0))


def _is_loss(corner: Column) -> Column:
    return ((corner == "red") & (F.col("label") == 0)) | ((corner == "blue") & (F.col("label") == 1))


def _by_corner(agg, corner: str, value: Column) -> Column:
    return agg(F.when(F.col("corner") == corner, value))


def fighter_profiles(appearances: DataFrame) -> DataFrame:
    """Career summary per ``name_key`` from one corner's rows: red when the
    name ever fought in red, else blue (upcoming rows included).

    Both corners are aggregated in a single pass and the chosen corner's
    values are picked afterwards, so there is one shuffle.
    """
    means = [
        ("avg_slpm", "avg_sig_str_landed"),
        ("avg_str_acc", "avg_sig_str_pct"),
        ("avg_td", "avg_td_landed"),
        ("avg_td_acc", "avg_td_pct"),
        ("avg_sub", "avg_sub_att"),
        ("height_cms", "height_cms"),
        ("reach_cms", "reach_cms"),
        ("age", "age"),
    ]
    aggs = []
    for c in ("red", "blue"):
        corner = F.col("corner")
        aggs += [
            F.count(F.when(corner == c, 1)).alias(f"{c}_n"),
            _by_corner(F.min, c, F.col("name")).alias(f"{c}_name"),
            F.count(F.when((corner == c) & _is_win(corner), 1)).alias(f"{c}_wins"),
            F.count(F.when((corner == c) & _is_loss(corner), 1)).alias(f"{c}_losses"),
            _by_corner(F.max, c, F.col("stance")).alias(f"{c}_stance"),
            _by_corner(F.max, c, F.col("wins_ko")).alias(f"{c}_wins_ko"),
            _by_corner(F.max, c, F.col("wins_sub")).alias(f"{c}_wins_sub"),
        ]
        aggs += [_by_corner(F.avg, c, F.col(src)).alias(f"{c}_{out}") for out, src in means]
    g = appearances.groupBy("name_key").agg(*aggs)
    use_red = F.col("red_n") > 0

    def pick(name: str) -> Column:
        return F.when(use_red, F.col(f"red_{name}")).otherwise(F.col(f"blue_{name}"))

    wins, losses = pick("wins"), pick("losses")
    return g.select(
        "name_key",
        pick("name").alias("name"),
        F.when(use_red, "red").otherwise("blue").alias("corner"),
        pick("n").cast("bigint").alias("total_fights"),
        wins.cast("bigint").alias("wins"),
        losses.cast("bigint").alias("losses"),
        pick("avg_slpm").alias("avg_slpm"),
        pick("avg_str_acc").alias("avg_str_acc"),
        pick("avg_td").alias("avg_td"),
        pick("avg_td_acc").alias("avg_td_acc"),
        pick("avg_sub").alias("avg_sub"),
        pick("stance").alias("stance"),
        pick("height_cms").alias("height_cms"),
        pick("reach_cms").alias("reach_cms"),
        pick("age").alias("age"),
        pick("wins_ko").cast("smallint").alias("wins_ko"),
        pick("wins_sub").cast("smallint").alias("wins_sub"),
        F.when(wins + losses > 0, round_half_even(wins / (wins + losses), 3)).alias("win_rate"),
    )


def fighter_recent_results(appearances: DataFrame, k: int = 10) -> DataFrame:
    """Each fighter's last ``k`` settled fights from both corners, newest
    first (ties by ``fight_id``).  A fight where both corners carry the same
    name key counts once, as red.  Draws and no contests are a win for blue."""
    settled = appearances.where(F.col("label") != -1)
    self_bout = name_key(F.col("opponent")) == F.col("name_key")
    once = settled.where(~((F.col("corner") == "blue") & self_bout))
    w = Window.partitionBy("name_key").orderBy(F.col("event_date").desc_nulls_last(), F.col("fight_id").asc())
    ranked = once.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    result = F.when(_is_win(F.col("corner")), "W").otherwise("L")
    return ranked.select(
        "name_key", F.col("rank").cast("int").alias("rank"), "fight_id", "event_date", "opponent",
        result.alias("result"), "finish", "finish_round",
    )


# Fill values for a fighter's missing statistics before averaging, and the
# rating each produces: (rating, source column, fill).
RATING_MEANS = [
    ("slpm", "avg_sig_str_landed", 0.0),
    ("str_acc", "avg_sig_str_pct", 0.45),
    ("td_avg", "avg_td_landed", 0.0),
    ("td_acc", "avg_td_pct", 0.4),
    ("sub_avg", "avg_sub_att", 0.0),
    ("height", "height_cms", 178.0),
    ("reach", "reach_cms", 180.0),
    ("age", "age", 29.0),
]


def fighter_ratings(appearances: DataFrame) -> DataFrame:
    """Rating inputs per ``name_key`` from one corner's rows (upcoming rows
    included): red when its rows hold any result or there are no blue rows,
    otherwise blue.  Means are taken after filling each row's NULLs."""
    aggs = []
    corner = F.col("corner")
    for c in ("red", "blue"):
        aggs += [
            F.count(F.when(corner == c, 1)).alias(f"{c}_n"),
            F.count(F.when((corner == c) & _is_win(corner), 1)).alias(f"{c}_wins"),
            F.count(F.when((corner == c) & _is_loss(corner), 1)).alias(f"{c}_losses"),
            _by_corner(F.max, c, F.coalesce(F.col("current_win_streak").cast("int"), F.lit(0))).alias(f"{c}_win_streak"),
            _by_corner(F.max, c, F.coalesce(F.col("wins_ko").cast("int"), F.lit(0))).alias(f"{c}_wins_ko"),
        ]
        aggs += [
            _by_corner(F.avg, c, F.coalesce(F.col(src).cast("double"), F.lit(fill))).alias(f"{c}_{name}")
            for name, src, fill in RATING_MEANS
        ]
    return _rated_corner(appearances.groupBy("name_key").agg(*aggs), "name_key")


def _rated_corner(g: DataFrame, *keys: str) -> DataFrame:
    """Rating inputs of the corner that counts, from both corners' totals."""
    use_red = ((F.col("red_wins") + F.col("red_losses")) > 0) | (F.col("blue_n") == 0)

    def pick(name: str) -> Column:
        return F.when(use_red, F.col(f"red_{name}")).otherwise(F.col(f"blue_{name}"))

    wins, losses = pick("wins").cast("bigint"), pick("losses").cast("bigint")
    return g.select(
        *keys,
        F.when(use_red, "red").otherwise("blue").alias("corner"),
        *[pick(name).alias(name) for name, _, _ in RATING_MEANS],
        wins.alias("wins"),
        losses.alias("losses"),
        pick("win_streak").cast("int").alias("win_streak"),
        pick("wins_ko").cast("int").alias("wins_ko"),
        F.when(wins + losses > 0, wins / (wins + losses)).otherwise(F.lit(0.5)).alias("win_rate"),
    )


def fighter_ratings_before(appearances: DataFrame) -> DataFrame:
    """Rating inputs per ``name_key`` and ``event_date`` of a fight, from the
    fighter's earlier dates only: what ``fighter_ratings`` would have said on the
    eve of that day.  Fighters have no row for the day of their first fight.

    Rows are added up per fighter and day first, so the running totals pass over
    one row per day however many rows a popular fighter has."""
    corner = F.col("corner")
    day = []
    for c in ("red", "blue"):
        mine = corner == c
        day += [
            F.count(F.when(mine, 1)).alias(f"{c}_n"),
            F.count(F.when(mine & _is_win(corner), 1)).alias(f"{c}_wins"),
            F.count(F.when(mine & _is_loss(corner), 1)).alias(f"{c}_losses"),
            _by_corner(F.max, c, F.coalesce(F.col("current_win_streak").cast("int"), F.lit(0))).alias(f"{c}_win_streak"),
            _by_corner(F.max, c, F.coalesce(F.col("wins_ko").cast("int"), F.lit(0))).alias(f"{c}_wins_ko"),
        ]
        day += [
            F.coalesce(_by_corner(F.sum, c, F.coalesce(F.col(src).cast("double"), F.lit(fill))), F.lit(0.0)).alias(f"{c}_{name}")
            for name, src, fill in RATING_MEANS
        ]
    days = appearances.where(F.col("event_date").isNotNull()).groupBy("name_key", "event_date").agg(*day)
    earlier = Window.partitionBy("name_key").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = [F.sum(f"{c}_{x}").over(earlier).alias(f"{c}_{x}") for c in ("red", "blue") for x in ("n", "wins", "losses")]
    so_far += [F.max(f"{c}_{x}").over(earlier).alias(f"{c}_{x}") for c in ("red", "blue") for x in ("win_streak", "wins_ko")]
    so_far += [F.sum(f"{c}_{x}").over(earlier).alias(f"{c}_{x}") for c in ("red", "blue") for x, _, _ in RATING_MEANS]
    totals = days.select("name_key", "event_date", *so_far).where(F.col("red_n") + F.col("blue_n") > 0)
    means = [F.try_divide(F.col(f"{c}_{x}"), F.col(f"{c}_n")).alias(f"{c}_{x}") for c in ("red", "blue") for x, _, _ in RATING_MEANS]
    kept = [f"{c}_{x}" for c in ("red", "blue") for x in ("n", "wins", "losses", "win_streak", "wins_ko")]
    return _rated_corner(totals.select("name_key", "event_date", *kept, *means), "name_key", "event_date")
