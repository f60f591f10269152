"""Read-side queries over the fights and features tables.

"Settled" means ``label != -1``; upcoming fights carry label -1.  Every
sorted limit breaks ties on a key column so results are deterministic, and
Spark plans each ``orderBy().limit()`` as a top-k (``TakeOrderedAndProject``)
rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutlake.operators.features import FEATURE_COLUMNS

UPCOMING_COLUMNS = [
    "fight_id", "red_fighter", "blue_fighter", "weight_class", "title_bout",
    "red_odds", "blue_odds", "red_imp_prob", "blue_imp_prob",
]

RECENT_COLUMNS = [
    "fight_id", "event_date", "red_fighter", "blue_fighter", "winner", "weight_class", "finish",
    "finish_round", "red_odds", "blue_odds", "red_imp_prob", "blue_imp_prob", "title_bout",
]


def _check_range(name: str, value: int, lo: int, hi: int) -> None:
    if not isinstance(value, int) or not lo <= value <= hi:
        raise ValueError(f"{name} must be an integer from {lo} to {hi}, got {value!r}")


def settled(fights: DataFrame) -> DataFrame:
    return fights.where(F.col("label") != -1)


def upcoming_card(fights: DataFrame) -> DataFrame:
    """Upcoming fights (label -1), title bouts first, then by ``fight_id``."""
    return (
        fights.where(F.col("label") == -1)
        .select(*UPCOMING_COLUMNS)
        .orderBy(F.col("title_bout").desc_nulls_last(), F.col("fight_id").asc())
    )


def recent_fights(fights: DataFrame, n: int = 20, weight_class: str | None = None, finish: str | None = None) -> DataFrame:
    """The newest ``n`` settled fights (1 to 200), optionally for one exact
    weight class and one finish matched ignoring case."""
    _check_range("n", n, 1, 200)
    df = settled(fights)
    if weight_class is not None:
        df = df.where(F.col("weight_class") == F.lit(weight_class))
    if finish is not None:
        df = df.where(F.lower(F.col("finish")) == F.lit(finish.lower()))
    return (
        df.select(*RECENT_COLUMNS)
        .orderBy(F.col("event_date").desc_nulls_last(), F.col("fight_id").asc())
        .limit(n)
    )


def weight_classes(fights: DataFrame) -> DataFrame:
    """Distinct stored weight classes, upcoming included, in code-point order."""
    return fights.where(F.col("weight_class").isNotNull()).select("weight_class").distinct().orderBy("weight_class")


def like_contains(q: str) -> str:
    """LIKE pattern matching text that contains ``q`` lower-cased.  ``%`` and
    ``_`` in ``q`` stay wildcards; backslashes are made literal."""
    return "%" + q.lower().replace("\\", "\\\\") + "%"


def fighter_search(fights: DataFrame, q: str = "mor", limit: int = 20) -> DataFrame:
    """Up to ``limit`` distinct stored names from either corner whose
    lower-cased text contains ``q`` (at least 2 characters), by name."""
    if q is None or len(q) < 2:
        raise ValueError("q needs at least 2 characters")
    pattern = like_contains(q)
    names = fights.select(F.col("red_fighter").alias("name")).union(fights.select(F.col("blue_fighter").alias("name")))
    return (
        names.where(F.lower(F.col("name")).like(pattern))
        .distinct()
        .orderBy("name")
        .limit(limit)
    )


def dataset_summary(fights: DataFrame, features: DataFrame) -> DataFrame:
    """Count and date range of settled fights, and the feature row count."""
    s = settled(fights).agg(
        F.count(F.lit(1)).alias("total_fights"),
        F.min("event_date").alias("date_min"),
        F.max("event_date").alias("date_max"),
    )
    f = features.agg(F.count(F.lit(1)).alias("total_features"))
    # Two one-row aggregates stacked and folded into one row.
    return s.unionByName(f, allowMissingColumns=True).agg(
        F.max("total_fights").alias("total_fights"),
        F.max("total_features").alias("total_features"),
        F.max("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
    )


def weight_class_breakdown(fights: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` weight classes by number of settled fights."""
    return (
        settled(fights)
        .groupBy("weight_class")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("weight_class").asc())
        .limit(top)
    )


def feature_sample(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows (1 to 100) by ``fight_id``, with NaN and
    infinite doubles shown as NULL and the build time left out."""
    _check_range("n", n, 1, 100)
    dtypes = dict(features.dtypes)

    def finite(c: str):
        if dtypes[c] == "double":
            col = F.col(c)
            return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col).alias(c)
        return F.col(c)

    return features.select("fight_id", "label", *[finite(c) for c in FEATURE_COLUMNS]).orderBy("fight_id").limit(n)


BREAKDOWN = {"year": "all_years", "weight_class": "all_classes", "gender": "all_genders", "finish": "all_finishes"}


def finish_breakdown(fights: DataFrame) -> DataFrame:
    """Settled fights by year, weight class, gender and finish, with every
    subtotal.  A column that is summed over is NULL and its flag true; a NULL
    with a false flag is a value like any other.  ``share`` compares a finish
    with all fights of its group.

    Fights are counted per group first, so only those few rows are repeated for
    the subtotals."""
    groups = fights.where(F.col("label") != -1).groupBy(F.year("event_date").alias("year"), "weight_class", "gender", F.upper("finish").alias("finish"))
    counts = groups.agg(F.count(F.lit(1)).alias("n"))
    sums = counts.cube(*BREAKDOWN).agg(F.sum("n").alias("n_fights"), *[(F.grouping(c) == 1).alias(flag) for c, flag in BREAKDOWN.items()])
    others = [x for x in (*BREAKDOWN, *BREAKDOWN.values()) if x not in ("finish", "all_finishes")]
    whole = F.max(F.when(F.col("all_finishes"), F.col("n_fights"))).over(Window.partitionBy(*others))
    found = sums.withColumn("share", F.col("n_fights") / whole).where(F.col("n_fights") > 0)
    return found.select(*BREAKDOWN, *BREAKDOWN.values(), "n_fights", "share")
