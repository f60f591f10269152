"""Ingest of the historical results export into the ``fights`` table.

The export arrives as text in every cell.  ``conform_columns`` renames and
types it in one projection; ``fight_keys`` derives the stable bout key;
``history_rejects`` quarantines rows that cannot be stored; ``dedupe_fights``
keeps the first row of each key in file order.  ``history_load`` chains them
into the ``fights`` table, and ``append_new_fights`` adds only unseen keys to
an existing table.

Scale notes: conforming is a narrow projection (no shuffle).  Deduplication is
an aggregate of ``(fight_id, line_no)`` with a map-side combine, so a key
repeated in a third of the rows still reduces to one row per map task before
the exchange, followed by a semi join on the unique ``line_no`` (never a hot
key), which keeps column pruning intact down to the Parquet scan.  The
incremental load is an anti join on the key column only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutlake.functions import (
    implied_prob,
    no_vig_pair,
    parse_bool_flag,
    parse_event_date,
    strip,
    strip_lower,
)
from boutlake.functions.text import sql_blank_to_null, sql_parse_american, sql_parse_double, sql_parse_int

# Bout-level columns of the export: (CSV header, stored column, stored type).
# Types: "text" is kept as stored, "name" is text with blanks as NULL,
# "price" is an American price, "int"/"smallint" are integer text, "double"
# is numeric text.
BOUT_COLUMNS = [
    ("Location", "location", "text"),
    ("Country", "country", "text"),
    ("WeightClass", "weight_class", "name"),
    ("Gender", "gender", "name"),
    ("NumberOfRounds", "number_of_rounds", "int"),
    ("RedFighter", "red_fighter", "name"),
    ("BlueFighter", "blue_fighter", "name"),
    ("RedOdds", "red_odds", "price"),
    ("BlueOdds", "blue_odds", "price"),
    ("RedDecOdds", "red_dec_odds", "price"),
    ("BlueDecOdds", "blue_dec_odds", "price"),
    ("RSubOdds", "r_sub_odds", "price"),
    ("BSubOdds", "b_sub_odds", "price"),
    ("RKOOdds", "r_ko_odds", "price"),
    ("BKOOdds", "b_ko_odds", "price"),
    ("Finish", "finish", "text"),
    ("FinishDetails", "finish_details", "text"),
    ("FinishRound", "finish_round", "smallint"),
    ("FinishRoundTime", "finish_round_time", "text"),
    ("TotalFightTimeSecs", "total_fight_time_secs", "int"),
    ("LoseStreakDif", "lose_streak_dif", "smallint"),
    ("WinStreakDif", "win_streak_dif", "smallint"),
    ("LongestWinStreakDif", "longest_win_streak_dif", "smallint"),
    ("WinDif", "win_dif", "smallint"),
    ("LossDif", "loss_dif", "smallint"),
    ("TotalRoundDif", "total_round_dif", "smallint"),
    ("TotalTitleBoutDif", "total_title_bout_dif", "smallint"),
    ("KODif", "ko_dif", "smallint"),
    ("SubDif", "sub_dif", "smallint"),
    ("HeightDif", "height_dif", "double"),
    ("ReachDif", "reach_dif", "double"),
    ("AgeDif", "age_dif", "double"),
    ("SigStrDif", "sig_str_dif", "double"),
    ("AvgSubAttDif", "avg_sub_att_dif", "double"),
    ("AvgTDDif", "avg_td_dif", "double"),
    ("RMatchWCRank", "r_match_wc_rank", "smallint"),
    ("BMatchWCRank", "b_match_wc_rank", "smallint"),
    ("BetterRank", "better_rank", "text"),
]

# Per-corner columns: (header suffix after Red/Blue, column suffix after
# red_/blue_, stored type).
CORNER_COLUMNS = [
    ("Wins", "wins", "smallint"),
    ("Losses", "losses", "smallint"),
    ("Draws", "draws", "smallint"),
    ("CurrentWinStreak", "current_win_streak", "smallint"),
    ("CurrentLoseStreak", "current_lose_streak", "smallint"),
    ("LongestWinStreak", "longest_win_streak", "smallint"),
    ("TotalRoundsFought", "total_rounds_fought", "smallint"),
    ("TotalTitleBouts", "total_title_bouts", "smallint"),
    ("WinsByDecisionMajority", "wins_dec_majority", "smallint"),
    ("WinsByDecisionSplit", "wins_dec_split", "smallint"),
    ("WinsByDecisionUnanimous", "wins_dec_unanimous", "smallint"),
    ("WinsByKO", "wins_ko", "smallint"),
    ("WinsBySubmission", "wins_sub", "smallint"),
    ("WinsByTKODoctorStoppage", "wins_tko_doc", "smallint"),
    ("AvgSigStrLanded", "avg_sig_str_landed", "double"),
    ("AvgSigStrPct", "avg_sig_str_pct", "double"),
    ("AvgSubAtt", "avg_sub_att", "double"),
    ("AvgTDLanded", "avg_td_landed", "double"),
    ("AvgTDPct", "avg_td_pct", "double"),
    ("HeightCms", "height_cms", "double"),
    ("ReachCms", "reach_cms", "double"),
    ("WeightLbs", "weight_lbs", "double"),
    ("Age", "age", "double"),
    ("Stance", "stance", "text"),
]

CORNERS = (("Red", "red"), ("Blue", "blue"))

# Columns every stored fight must have; a raw row missing one is rejected.
REJECT_RULES = [
    ("bad_date", "event_date"),
    ("missing_red", "red_fighter"),
    ("missing_blue", "blue_fighter"),
    ("missing_winner", "winner"),
    ("missing_weight_class", "weight_class"),
    ("missing_rounds", "number_of_rounds"),
]

# NOT NULL columns of the fights table, in table order.
NOT_NULL_COLUMNS = [
    "fight_id",
    "event_date",
    "weight_class",
    "gender",
    "number_of_rounds",
    "red_fighter",
    "blue_fighter",
    "winner",
]

DEFAULT_KEY_DIGITS = 12


_SQL_TYPES = {"text": "string", "name": "string", "price": "double", "double": "double", "int": "int", "smallint": "smallint"}


def _typed(df: DataFrame, header: str, kind: str) -> Column:
    """The typed value of one raw column, built as a single SQL expression
    (one call into the JVM per column of a wide projection)."""
    if header not in df.columns:
        return F.lit(None).cast(_SQL_TYPES[kind])
    x = f"`{header}`"
    if kind == "text":
        return F.col(x)
    if kind == "name":
        return F.expr(sql_blank_to_null(x))
    if kind == "price":
        return F.expr(sql_parse_american(x))
    if kind == "double":
        return F.expr(sql_parse_double(x))
    if kind in ("int", "smallint"):
        return F.expr(sql_parse_int(x, kind))
    raise ValueError(kind)


def _raw(df: DataFrame, header: str) -> Column:
    """The raw cell column, or a NULL text literal when the export lacks it."""
    return F.col(f"`{header}`") if header in df.columns else F.lit(None).cast("string")


def fight_key(date_text: Column, red: Column, blue: Column, digits: int = DEFAULT_KEY_DIGITS) -> Column:
    """First ``digits`` hex digits of MD5 over ``date|red|blue``: the date as
    stored, names stripped and lower-cased.  A NULL part gives a NULL key."""
    if not 1 <= digits <= 32:
        raise ValueError("digits must be between 1 and 32")
    text = F.concat(date_text, F.lit("|"), strip_lower(red), F.lit("|"), strip_lower(blue))
    return F.substring(F.md5(F.encode(text, "UTF-8")), 1, digits)


def fight_keys(raw: DataFrame, digits: int = DEFAULT_KEY_DIGITS) -> DataFrame:
    """``(line_no, fight_id)`` for every raw row."""
    return raw.select(
        "line_no", fight_key(F.col("Date"), F.col("RedFighter"), F.col("BlueFighter"), digits).alias("fight_id")
    )


def label_of(winner: Column) -> Column:
    """1 when the winner is the red corner, else 0 (draws and no contests
    included)."""
    return F.when(strip_lower(winner) == "red", 1).otherwise(0).cast("tinyint")


def labels_and_flags(raw: DataFrame) -> DataFrame:
    """Binary label, title and empty-arena flags, parsed date and cleaned
    winner of every raw row."""
    return raw.select(
        "line_no",
        label_of(F.col("Winner")).alias("label"),
        parse_bool_flag(F.col("TitleBout")).alias("title_bout"),
        parse_bool_flag(_raw(raw, "EmptyArena")).alias("empty_arena"),
        parse_event_date(F.col("Date")).alias("event_date"),
        F.when(strip(F.col("Winner")) != "", strip(F.col("Winner"))).alias("winner"),
    )


def conform_columns(raw: DataFrame, digits: int = DEFAULT_KEY_DIGITS) -> DataFrame:
    """Rename and type every raw row into the ``fights`` layout, in one
    projection.

    Derives ``fight_id``, ``label`` and the margin-free ``red_imp_prob`` and
    ``blue_imp_prob``.  The two expected-value columns of the export are not
    kept.  Optional columns absent from the export become NULL; ``gender``
    defaults to MALE.  ``line_no`` (the export's row position) is kept as the
    ordinal that decides which duplicate survives.
    """
    winner = strip(F.col("Winner"))
    cols: list[Column] = [
        F.col("line_no").cast("bigint").alias("line_no"),
        fight_key(F.col("Date"), F.col("RedFighter"), F.col("BlueFighter"), digits).alias("fight_id"),
        parse_event_date(F.col("Date")).alias("event_date"),
    ]
    typed = {}
    for header, name, kind in BOUT_COLUMNS:
        typed[name] = _typed(raw, header, kind)
    typed["gender"] = F.coalesce(typed["gender"], F.lit("MALE"))
    for header_prefix, col_prefix in CORNERS:
        for suffix, name, kind in CORNER_COLUMNS:
            typed[f"{col_prefix}_{name}"] = _typed(raw, header_prefix + suffix, kind)
    red_nv, blue_nv = no_vig_pair(implied_prob(typed["red_odds"]), implied_prob(typed["blue_odds"]))
    cols += [c.alias(n) for n, c in typed.items()]
    cols += [
        F.when(winner != "", winner).alias("winner"),
        label_of(F.col("Winner")).alias("label"),
        parse_bool_flag(_raw(raw, "TitleBout")).alias("title_bout"),
        parse_bool_flag(_raw(raw, "EmptyArena")).alias("empty_arena"),
        red_nv.alias("red_imp_prob"),
        blue_nv.alias("blue_imp_prob"),
    ]
    return raw.select(*cols)


def _reasons(df: DataFrame) -> Column:
    codes = [F.when(F.col(c).isNull(), F.lit(code)) for code, c in REJECT_RULES]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def history_rejects(conformed: DataFrame) -> DataFrame:
    """``(line_no, reasons)`` for each conformed row that cannot be stored;
    ``reasons`` lists every failed rule, sorted."""
    return (
        conformed.select("line_no", _reasons(conformed).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def passing_rows(conformed: DataFrame) -> DataFrame:
    """Conformed rows that satisfy every storage rule."""
    cond = F.lit(True)
    for _, c in REJECT_RULES:
        cond = cond & F.col(c).isNotNull()
    return conformed.where(cond)


def dedupe_fights(passing: DataFrame) -> DataFrame:
    """One row per ``fight_id``: the smallest ``line_no`` and how many other
    rows carried the key."""
    return passing.groupBy("fight_id").agg(
        F.min("line_no").alias("line_no"), (F.count(F.lit(1)) - 1).alias("n_dropped")
    )


def history_load(raw: DataFrame, ingested_at: Column | None = None, strict: bool = False) -> DataFrame:
    """The ``fights`` table from a raw export: conform, drop rejected rows,
    keep the first row (in file order) of each fight key.

    The first ``line_no`` of each key comes from a two-column aggregate
    (combined on the map side, so a key repeated in a large share of rows
    is no hot spot).  Only the keys that repeat, which are few, meet the rows
    again, to drop those after the first.  Because nothing packs whole rows, a query that needs a few
    columns of ``fights`` reads only those (and the key and rule columns)
    from the export.

    With ``strict`` the load fails instead when any row is rejected.  The
    check is one pass over the conformed rows that stops at the first reject.
    """
    conformed = conform_columns(raw)
    if strict:
        bad = history_rejects(conformed).limit(1).collect()
        if bad:
            raise ValueError(f"rejected rows in the export, e.g. line {bad[0]['line_no']}: {bad[0]['reasons']}")
    passing = passing_rows(conformed)
    repeated = dedupe_fights(passing).where(F.col("n_dropped") > 0).select(F.col("fight_id").alias("_key"), F.col("line_no").alias("_first"))
    later = (F.col("fight_id") == F.col("_key")) & (F.col("line_no") > F.col("_first"))
    fights = passing.where(F.col("line_no").isNotNull()).join(repeated, later, "left_anti")
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    return fights.withColumn("ingested_at", ts)


def constraint_audit(conformed: DataFrame) -> DataFrame:
    """Every NOT NULL, primary-key and key-collision violation of the conformed
    rows before deduplication, as ``(table_name, rule, key)``.

    A collision is one key shared by rows whose date or stripped lower-cased
    names differ, which a 48-bit key makes likely at tens of millions of
    fights.  The missing values are found in one pass over the rows, and both key
    checks in one aggregate per key with a map-side combine.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL_COLUMNS]))
    nulls = conformed.select(F.explode(missing).alias("rule"), F.col("line_no").cast("string").alias("key")).distinct()
    # A key's rows collide when they disagree on the date (NULL counts as a
    # value of its own) or on a stripped, lower-cased name: their smallest and
    # largest values differ.  (A non-NULL key implies non-NULL names.)
    parts = {
        "date": F.coalesce(F.col("event_date").cast("string"), F.lit("NULL")),
        "red": strip_lower(F.col("red_fighter")),
        "blue": strip_lower(F.col("blue_fighter")),
    }
    aggs = [F.count(F.lit(1)).alias("n")]
    differs = F.lit(False)
    for name, value in parts.items():
        aggs += [F.min(value).alias(f"lo_{name}"), F.max(value).alias(f"hi_{name}")]
        differs = differs | (F.col(f"lo_{name}") != F.col(f"hi_{name}"))
    per_key = conformed.where(F.col("fight_id").isNotNull()).groupBy("fight_id").agg(*aggs)
    broken = F.array_compact(F.array(F.when(F.col("n") > 1, F.lit("duplicate_key")), F.when(differs, F.lit("key_collision"))))
    keys = per_key.select(F.explode(broken).alias("rule"), F.col("fight_id").alias("key"))
    return nulls.unionByName(keys).select(F.lit("fights").alias("table_name"), "rule", "key")


def append_new_fights(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose ``fight_id`` is absent from the settled rows
    of ``existing``; existing rows are never changed.  Upcoming rows (label
    -1) do not block a settled fight with the same key."""
    keys = existing.where(F.col("label") != -1).select("fight_id")
    return incoming.join(keys, "fight_id", "left_anti").select(*incoming.columns)
