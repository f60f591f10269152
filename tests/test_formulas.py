"""Hand-computed cases for the odds arithmetic, keys, labels, features and
fixed-weight scoring, on small rows built here (names are made up)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from boutlake.functions import decimal_odds, implied_prob, no_vig_pair, parse_american, parse_event_date, round_half_even
from boutlake.operators import features as feat
from boutlake.operators import history as hist
from boutlake.operators import scoring as S
from boutlake.plans import models


def test_price_conversion_and_no_vig(spark):
    df = spark.createDataFrame([(1, -200.0, 150.0), (2, 0.0, 150.0), (3, None, 150.0)], "k int, r double, b double")
    nr, nb = no_vig_pair(implied_prob("r"), implied_prob("b"))
    rows = {
        r.k: r
        for r in df.select("k", implied_prob("r").alias("ir"), implied_prob("b").alias("ib"), decimal_odds("r").alias("dr"),
                           decimal_odds("b").alias("db"), nr.alias("nr"), nb.alias("nb")).collect()
    }
    assert rows[1].ir == pytest.approx(2 / 3) and rows[1].ib == pytest.approx(0.4)
    assert rows[1].dr == pytest.approx(1.5) and rows[1].db == pytest.approx(2.5)
    assert rows[1].nr == pytest.approx(0.625) and rows[1].nb == pytest.approx(0.375)
    assert rows[2].ir == 0 and rows[2].dr is None
    assert rows[2].nr == 0 and rows[2].nb == 1
    assert rows[3].nr is None and rows[3].nb is None


def test_market_features(spark):
    df = spark.createDataFrame(
        [("a", -200.0, 150.0), ("b", 0.0, 150.0), ("c", None, 150.0)], "fight_id string, red_odds double, blue_odds double"
    )
    rows = {r.fight_id: r for r in feat.feature_group(df, "market").collect()}
    assert rows["a"].odds_edge == pytest.approx(0.25)
    assert rows["a"].log_odds_ratio == pytest.approx(0.510826, abs=1e-6)
    assert (rows["b"].red_imp_prob_novigml, rows["b"].blue_imp_prob_novigml, rows["b"].odds_edge) == (0, 1, -1)
    assert rows["b"].log_odds_ratio is None
    assert all(v is None for v in (rows["c"].red_imp_prob_novigml, rows["c"].odds_edge, rows["c"].log_odds_ratio))


def test_fight_key_example(spark):
    df = spark.createDataFrame([(1, "2024-03-09", "Ana Cruz", "BO LIND"), (2, None, "Ana Cruz", "BO LIND"),
                                (3, "2024-03-09", "  ana cruz ", "bo lind")], "line_no long, Date string, RedFighter string, BlueFighter string")
    keys = {r.line_no: r.fight_id for r in hist.fight_keys(df).collect()}
    assert keys[1] == "c82e8924ada1"
    assert keys[2] is None
    assert keys[3] == keys[1]


def test_labels_flags_and_dates(spark):
    rows = [
        (1, "RED", "true", "1", "2024-03-09"),
        (2, "Blue", "False", None, "3/9/2024"),
        (3, "No Contest", None, "TRUE ", "TBD"),
        (4, " red ", "yes", "0", "2024-02-30"),
        (5, None, "1.0", "false", None),
    ]
    df = spark.createDataFrame(rows, "line_no long, Winner string, TitleBout string, EmptyArena string, Date string")
    out = {r.line_no: r for r in hist.labels_and_flags(df).collect()}
    assert [out[i].label for i in range(1, 6)] == [1, 0, 0, 1, 0]
    assert [out[i].title_bout for i in range(1, 6)] == [True, False, False, False, False]
    assert [out[i].empty_arena for i in range(1, 6)] == [True, False, True, False, False]
    assert str(out[1].event_date) == "2024-03-09" and str(out[2].event_date) == "2024-03-09"
    assert out[3].event_date is None and out[4].event_date is None and out[5].event_date is None
    assert out[4].winner == "red" and out[5].winner is None


def test_numeric_text(spark):
    df = spark.createDataFrame([("+150",), ("-200",), ("0",), ("abc",), (None,)], "p string")
    got = [r[0] for r in df.select(parse_american(F.col("p"))).collect()]
    assert got == [150.0, -200.0, 0.0, None, None]
    d = spark.createDataFrame([("7/4/2019",), ("2019-07-04",), ("2019-7-4",)], "d string")
    dates = [str(r[0]) if r[0] else None for r in d.select(parse_event_date(F.col("d"))).collect()]
    assert dates == ["2019-07-04", "2019-07-04", None]


def test_rounding_is_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.38, 2.68]


def test_record_and_win_method_features(spark):
    schema = "fight_id string, red_wins smallint, red_losses smallint, blue_wins smallint, blue_losses smallint, red_current_win_streak smallint, blue_current_win_streak smallint, red_current_lose_streak smallint, blue_current_lose_streak smallint, red_wins_ko smallint, blue_wins_ko smallint, red_wins_sub smallint, blue_wins_sub smallint, red_wins_dec_majority smallint, red_wins_dec_split smallint, red_wins_dec_unanimous smallint, blue_wins_dec_majority smallint, blue_wins_dec_split smallint, blue_wins_dec_unanimous smallint"
    df = spark.createDataFrame([("f", 0, 0, 8, 2, None, 3, 1, None, None, 4, None, 1, None, None, None, 1, 1, 1)], schema)
    rec = feat.feature_group(df, "record").first()
    assert rec.win_rate_dif == pytest.approx(-0.8) and rec.experience_dif == -9
    assert rec.win_streak_dif == -3 and rec.lose_streak_dif == 1
    wm = feat.feature_group(df, "win_methods").first()
    assert wm.red_ko_rate is None and wm.blue_ko_rate == pytest.approx(0.5)
    assert wm.blue_sub_rate == pytest.approx(1 / 8) and wm.blue_dec_rate == pytest.approx(3 / 8)


def test_stance_context_and_ranking(spark):
    df = spark.createDataFrame(
        [("a", "Orthodox", "Open Stance", None, 5, True, None, 0, 3), ("b", "orthodox", None, None, None, None, True, None, 2),
         ("c", "Southpaw", "Orthodox", 1, 3, False, False, 4, 1)],
        "fight_id string, red_stance string, blue_stance string, x int, number_of_rounds int, title_bout boolean, empty_arena boolean, r_match_wc_rank smallint, b_match_wc_rank smallint",
    )
    st = {r.fight_id: r for r in feat.feature_group(df, "stance").collect()}
    assert (st["a"].red_stance_enc, st["a"].blue_stance_enc) == (0, 3)
    assert (st["b"].red_stance_enc, st["b"].blue_stance_enc) == (-1, -1)
    assert st["c"].ortho_vs_southpaw and not st["a"].ortho_vs_southpaw
    ctx = {r.fight_id: r for r in feat.feature_group(df, "context").collect()}
    assert (ctx["a"].title_bout, ctx["a"].is_5_round, ctx["a"].empty_arena) == (True, True, False)
    assert (ctx["b"].title_bout, ctx["b"].is_5_round, ctx["b"].empty_arena) == (False, False, True)
    rk = {r.fight_id: r for r in feat.feature_group(df, "ranking").collect()}
    assert rk["a"].red_ranked and rk["a"].rank_dif == -3
    assert not rk["b"].red_ranked and rk["b"].rank_dif is None


def test_median_fill(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0), ("e", None)], "fight_id string, x double")
    fills = feat.column_medians(df, ["x"])
    assert fills["x"] == pytest.approx(2.5)
    assert feat.exact_medians(df, ["x"])["x"] == pytest.approx(2.5)
    got = {r.fight_id: r.x for r in feat.fill_nulls(df, fills).collect()}
    assert got["e"] == pytest.approx(2.5) and got["d"] == 10.0


def test_medians_of_overlapping_parts(spark):
    df = spark.createDataFrame([(0, 1.0, None), (0, 5.0, None), (1, 2.0, 4.0), (2, 9.0, 4.0), (2, 9.0, 6.0)], "block int, x double, y double")
    found = feat.medians_of_parts(df, ["x", "y"], [F.col("block") < k for k in (1, 2, 3)])
    assert found == [{"x": 3.0, "y": None}, {"x": 2.0, "y": 4.0}, {"x": 5.0, "y": 4.0}]


def test_models_fitted_side_by_side_equal_single_fits(spark):
    columns = [F.when(F.rand(i) < 0.9, F.rand(i + 100)).alias(c) for i, c in enumerate(feat.FEATURE_COLUMNS)]
    rows = spark.range(0, 600, 1, 2).select((F.col("id") % models.N_BLOCKS).cast("int").alias("block"), F.round(F.rand(7)).alias("label"), *columns).localCheckpoint()
    found = models.fit_models(rows, ["lr"], [2, models.N_BLOCKS])
    assert set(found) == {(2, "lr"), (models.N_BLOCKS, "lr")}
    for (end, kind), model in found.items():
        train = rows.where(F.col("block") < end)
        alone = models.build_pipeline(kind, feat.FEATURE_COLUMNS, feat.column_medians(train, feat.FEATURE_COLUMNS)).fit(train)
        assert model.stages[-1].coefficients.toArray() == pytest.approx(alone.stages[-1].coefficients.toArray())


def test_training_blocks_follow_the_dates_and_fill_every_partition(spark):
    n = 600
    raw = spark.range(0, n, 1, 4).select(
        F.col("id").alias("line_no"), F.date_add(F.lit("2020-01-01"), (F.col("id") / 3).cast("int")).cast("string").alias("Date"),
        F.format_string("Red %d", "id").alias("RedFighter"), F.format_string("Blue %d", "id").alias("BlueFighter"),
        F.when(F.col("id") % 2 == 0, "Red").otherwise("Blue").alias("Winner"), F.lit("false").alias("TitleBout"),
        F.lit("Lightweight").alias("WeightClass"), F.lit("3").alias("NumberOfRounds"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart, as large ones do
    try:
        rows, count = models.numbered_rows(hist.history_load(raw))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = sorted(rows.select("event_date", "fight_id", "block", F.spark_partition_id().alias("at")).collect())
    assert count == n and [r.block for r in found] == [i * models.N_BLOCKS // n for i in range(n)]
    everywhere = {r["at"] for r in found}
    assert all({r["at"] for r in found if r.block == k} == everywhere for k in range(models.N_BLOCKS))
    for few in (0, 1, 3):
        rows, count = models.numbered_rows(hist.history_load(raw.where(F.col("line_no") < few)))
        assert count == few and sorted(r.block for r in rows.collect()) == [i * models.N_BLOCKS // few for i in range(few)]


def _ratings(spark, rows):
    schema = "name_key string, " + ", ".join(f"{n} double" for n, _ in S.WEIGHTS)
    return spark.createDataFrame(rows, schema)


def test_fixed_weight_score_examples(spark):
    zero = [0.0] * 8
    a = [0.6, 0.2, 0.05, 0.0, 0.0, 0.0, 1.0, 0.0]
    b = [0.5, 0.0, 0.0, 0.5, 0.0, 0.0, 0.0, 0.0]
    ratings = _ratings(spark, [("ann", *a), ("bea", *b), ("cy", *zero), ("dee", *zero)])
    reqs = spark.createDataFrame(
        [(1, "Ann", "Bea"), (2, "cy", "dee"), (3, "Ann", "ANN"), (4, "Ann", None), (5, "Ann", "nobody"), (6, "Bea", "Ann")],
        "request_id long, fighter_a string, fighter_b string",
    )
    scored = S.score_requests(reqs, ratings)
    rows = {r.request_id: r for r in S.matchup_verdicts(scored).collect()}
    sc = {r.request_id: r for r in S.matchup_scores(scored).collect()}
    assert sc[1].score == pytest.approx(0.55) and rows[1].prob_a == pytest.approx(0.7503) and rows[1].prob_b == pytest.approx(0.2497)
    assert rows[1].predicted_winner == "Ann" and rows[1].confidence == "high"
    assert rows[2].prob_a == 0.5 and rows[2].predicted_winner == "cy" and rows[2].confidence == "low"
    assert rows[3].status == "same_fighter" and rows[3].prob_a is None
    assert rows[4].status == "unknown_fighter" and rows[5].status == "unknown_fighter"
    assert sc[6].score == pytest.approx(-0.55) and rows[6].prob_a == pytest.approx(0.2497)
    contrib = S.score_contributions(scored).where("request_id = 1").collect()
    assert len(contrib) == 8
    assert sum(r.weighted for r in contrib) == pytest.approx(0.55, abs=0.005)
    assert math.isclose(1 / (1 + math.exp(-2 * 0.55)), 0.7503, abs_tol=5e-5)


def test_sql_forms_match_column_forms(spark):
    from boutlake.functions import parse_double, parse_int, strip
    from boutlake.functions.text import sql_parse_american, sql_parse_double, sql_parse_int, sql_strip

    vals = [" 3.0 ", "\t5\n", "+150", " -200 ", "abc", None, "", "NaN", "Infinity", "2.5", " 7　", "1e3", "99999"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = df.select(
        strip("x").alias("a1"), F.expr(sql_strip("x")).alias("a2"),
        parse_double("x").alias("b1"), F.expr(sql_parse_double("x")).alias("b2"),
        parse_int("x").alias("c1"), F.expr(sql_parse_int("x")).alias("c2"),
        parse_american("x").alias("d1"), F.expr(sql_parse_american("x")).alias("d2"),
    ).collect()
    for r in got:
        assert (r.a1, r.b1, r.c1, r.d1) == (r.a2, r.b2, r.c2, r.d2)
    assert [r.d1 for r in got][:4] == [3.0, 5.0, 150.0, -200.0]


def test_distributed_medians_match_one_task_median(spark):
    df = spark.range(0, 2001).select(
        ((F.col("id") * 7919) % 2003).cast("double").alias("a"),
        (F.col("id") % 5).cast("double").alias("b"),
        F.when(F.col("id") % 2 == 0, F.col("id").cast("double")).alias("c"),
        F.lit(None).cast("double").alias("d"),
    )
    exact = feat.exact_medians(df, ["a", "b", "c", "d"])
    row = df.agg(*[F.median(c).alias(c) for c in "abcd"]).first()
    assert exact == {c: row[c] for c in "abcd"}


def test_utc_date_ignores_session_zone(spark):
    from boutlake.functions import utc_date

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2025-03-07T00:00:00Z",), ("2025-03-06T23:59:59Z",)], "t string")
        got = [str(r[0]) for r in df.select(utc_date(F.col("t").try_cast("timestamp"))).collect()]
        assert got == ["2025-03-07", "2025-03-06"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rejects_and_dedupe_rules(spark):
    # Made-up export rows: repeats differing in name case and padding, another
    # date spelling of the same bout, and rows failing several rules.
    cols = "line_no long, Date string, RedFighter string, BlueFighter string, Winner string, WeightClass string, NumberOfRounds string, TitleBout string, Gender string"
    rows = [
        (1, "2024-03-09", "Ana Cruz", "Bo Lind", "Red", "Lightweight", "3", "False", "MALE"),
        (2, "2024-03-09", " ANA CRUZ", "bo lind ", "Red", "Lightweight", "3.0", "False", "MALE"),
        (3, "3/9/2024", "Ana Cruz", "Bo Lind", "Red", "Lightweight", "3", "False", "MALE"),
        (4, "TBD", "  ", "Cy", None, " ", "x", None, "MALE"),
        (5, None, "Dee", "Eve", "Blue", "Flyweight", "5", "True", "FEMALE"),
    ]
    raw = spark.createDataFrame(rows, cols)
    conformed = hist.conform_columns(raw)
    rejects = {r.line_no: r.reasons for r in hist.history_rejects(conformed).collect()}
    assert rejects == {
        4: ["bad_date", "missing_red", "missing_rounds", "missing_weight_class", "missing_winner"],
        5: ["bad_date"],
    }
    kept = {r.line_no: r.n_dropped for r in hist.dedupe_fights(hist.passing_rows(conformed)).collect()}
    assert kept == {1: 1, 3: 0}
    fights = hist.history_load(raw).collect()
    assert sorted(r.line_no for r in fights) == [1, 3]
    assert all(r.number_of_rounds == 3 and r.label == 1 for r in fights)


def test_numbers_are_read_the_same_with_or_without_cleaning(spark):
    from boutlake.functions import parse_double
    from boutlake.functions.text import sql_parse_american, sql_parse_double

    cells = ["5", " 5\t", "\u00855", "\u00015", "+5", "+ 5", "++5", "-1e3", "1e999", "NaN", " inf", "", " ", "5 5", None]  # made up for the test
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = df.select("i", parse_double("c"), F.expr(sql_parse_double("c")), parse_american("c"), F.expr(sql_parse_american("c"))).orderBy("i").collect()
    assert [r[1] for r in got] == [r[2] for r in got] and [r[3] for r in got] == [r[4] for r in got]
    assert [r[2] for r in got][:5] == [5.0] * 5 and got[5][4] == 5.0 and got[8][2] is None
