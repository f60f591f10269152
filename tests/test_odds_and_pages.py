"""Odds normalisation and page extraction on small inputs built here.

Bookmaker names, fighters and pages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boutlake.operators import odds as O
from boutlake.operators import pages as P
from boutlake.sources.tables import ODDS_SNAPSHOT_SCHEMA

UTC = dt.timezone.utc


def _book(key, *outcomes, market="h2h"):
    return {"key": key, "title": key, "last_update": None,
            "markets": [{"key": market, "last_update": None, "outcomes": [{"name": n, "price": p} for n, p in outcomes]}]}


def _event(file, eid, books, home="Ana", away="Bo"):
    return {"snapshot_file": file, "received_at": dt.datetime(2025, 3, 15, 12, 0, 5, tzinfo=UTC), "id": eid,
            "sport_key": "mma", "sport_title": "MMA", "commence_time": "2025-03-16T02:00:00Z",
            "home_team": home, "away_team": away, "bookmakers": books}


@pytest.fixture(scope="module")
def events(spark):
    f = "odds_20250315T120000Z.json"
    rows = [
        _event(f, "e1", [_book("b1", ("Ana", -200.0), ("Bo", 150.0)), _book("b2", ("Bo", 170.0), ("Ana", -190.0))]),
        _event(f, "e2", [_book("b1", ("Ana", -110.0), ("Bo", -110.0)), _book("b2", ("Bo", -110.0), ("Ana", -110.0))]),
        _event(f, "e3", [_book("b1", ("Ana", None), ("Bo", 120.0)), _book("b2", ("Ana", -150.0), ("Bo", 130.0))]),
        _event(f, "e4", []),
        _event(f, "e5", [_book("b1", ("Over", -110.0), ("Under", -110.0), market="totals")]),
        _event(f, "e6", [_book("b1", ("Ana", None), ("Bo", 120.0))]),
        _event(f, "e7", None),
    ]
    return spark.createDataFrame(rows, ODDS_SNAPSHOT_SCHEMA)


def test_normalise_worked_example(events):
    rows = {r.event_id: r for r in O.normalise_odds(events).collect()}
    e1 = rows["e1"]
    assert e1.bookmaker == "b2" and e1.fighter_a == "Ana" and e1.fighter_b == "Bo"
    assert (e1.imp_prob_a, e1.imp_prob_b, e1.no_vig_a, e1.no_vig_b, e1.vig) == (0.6552, 0.3704, 0.6389, 0.3611, 0.0255)
    assert e1.fetched_at == dt.datetime(2025, 3, 15, 12, 0, 0)
    e2 = rows["e2"]
    assert e2.bookmaker == "b1" and e2.fighter_a == "Ana" and e2.vig == 0.0476
    assert rows["e3"].bookmaker == "b2"
    assert set(rows) == {"e1", "e2", "e3"}


def test_dropped_events_cover_the_rest(events):
    dropped = {r.event_id: r.reason for r in O.odds_dropped_events(events).collect()}
    assert dropped == {"e4": "no_bookmakers", "e5": "no_h2h_market", "e6": "too_few_prices", "e7": "no_bookmakers"}


def test_margins_and_conversion(events):
    m = {(r.event_id, r.book_pos): r for r in O.bookmaker_margins(events).collect()}
    assert m[("e1", 0)].vig == pytest.approx(2 / 3 + 0.4 - 1)
    assert m[("e6", 0)].eligible is False and m[("e6", 0)].n_priced == 1
    conv = O.price_conversion(events).where("event_id = 'e1' and book_pos = 1 and outcome_pos = 0").first()
    assert conv.name == "Bo" and conv.decimal == pytest.approx(2.7) and conv.implied == pytest.approx(100 / 270)


def test_bad_snapshot_name_fails(spark):
    df = spark.createDataFrame([("odds_bad.json",)], "snapshot_file string")
    with pytest.raises(Exception):
        df.select(O.snapshot_time(F.col("snapshot_file"))).collect()


def test_closing_lines_follow_names(spark):
    rows = []
    for i, (fa, pa, fb, pb) in enumerate([("Ana", -150.0, "Bo", 130.0), ("Bo", -120.0, "ana", 100.0), ("Ana", -300.0, "Bo", 250.0)]):
        ts = f"2025031{5 + i}T120000Z"
        when = "2025-03-20T02:00:00Z" if i < 2 else "2025-03-17T02:00:00Z"
        e = _event(f"odds_{ts}.json", "e1", [_book("b1", (fa, pa), (fb, pb))], home="Bo", away="Ana")
        e["commence_time"] = when
        rows.append(e)
    ev = spark.createDataFrame(rows, ODDS_SNAPSHOT_SCHEMA)
    cl = O.closing_lines(O.normalise_odds(ev, ["home_team", "away_team"])).first()
    assert cl.name_1 == "Ana" and cl.name_2 == "Bo" and cl.n_snapshots == 2
    assert cl.open_price_1 == -150.0 and cl.close_price_1 == 100.0
    assert cl.move_1 == pytest.approx(cl.close_no_vig_1 - cl.open_no_vig_1)


# --- pages ------------------------------------------------------------------------------

PROFILE = """<html><body>
<span class="b-content__title-highlight">
   Ana Cruz
</span><span class="b-content__title-record"> Record: 20-3-1 </span>
<ul class="b-list__box-list">
<li class="b-list__box-list-item"><i>Height:</i> 6' 1" </li>
<li class="b-list__box-list-item"><i>Weight:</i> 155 lbs. </li>
<li class="b-list__box-list-item"><i>Reach:</i> 72.0" </li>
<li class="b-list__box-list-item"><i>STANCE:</i> Orthodox </li>
<li class="b-list__box-list-item"><i>DOB:</i> Jul 19, 1987 </li>
<li class="b-list__box-list-item"><i>Str. Acc.:</i> 64% </li>
<li class="b-list__box-list-item"><i>Str. Acc.:</i> 50% </li>
<li class="b-list__box-list-item"><i>SLpM:</i> -- </li>
<li class="b-list__box-list-item"><i>Empty:</i></li>
</ul>
<table class="b-fight-details__table"><tbody>
<tr><td>win</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>TKO - Doctor's Stoppage</td></tr>
<tr><td>loss</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>KO/TKO</td></tr>
<tr></tr>
<tr><td>win</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>KO/TKO</td></tr>
<tr><td>draw</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>Decision - Split</td></tr>
<tr><td>win</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>Decision - Split</td></tr>
<tr><td>WIN</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>S-DEC</td></tr>
<tr><td>win</td><td>x</td><td></td><td></td><td></td><td></td><td></td><td>DQ</td></tr>
<tr><td>win</td><td>short row</td></tr>
</tbody></table></body></html>"""

ROSTER = """<html><body><table class="b-statistics__table"><tbody>
<tr><td><a href=" http://h.example/fighter-details/aa ">Ana</a></td><td><a href="x">Cruz</a></td></tr>
<tr><td>no link</td></tr>
<tr><td><a href="http://h.example/fighter-details/bb">Bo</a></td></tr>
</tbody></table></body></html>"""

BACKUP = """<html><body><section class="promotion"><h2>Other League</h2><ul>
<li class="event"><span class="name">X</span> vs <span class="name">Y</span></li></ul></section>
<section class="promotion"><h2>UFC Fight Night</h2><ul>
<li class="event"><span class="name">Ana Cruz</span> vs <span class="name">Bo Lind</span><span class="weight">Lightweight</span> <em>Title fight</em></li>
<li class="event"><span class="name">Solo</span></li>
<li class="event"><span class="name">Cy</span> vs <span class="name">Dee</span></li>
</ul></section></body></html>"""


@pytest.fixture(scope="module")
def current(spark):
    t = dt.datetime(2025, 3, 15, 0, 0, tzinfo=UTC)
    rows = [
        ("http://h.example/fighter-details/aa", PROFILE, t),
        ("http://h.example/statistics/fighters?char=a&page=1", ROSTER, t),
        ("https://b.example/fightcenter", BACKUP, t),
    ]
    return spark.createDataFrame(rows, "url string, html string, fetched_at timestamp")


def test_profile_extraction(current):
    as_of = F.lit("2025-03-15T00:00:00Z").try_cast("timestamp")
    p = P.extract_profiles(current, as_of).first()
    assert p.name == "Ana Cruz" and (p.wins, p.losses, p.draws) == (20, 3, 1)
    assert p.height_cms == 185.42 and p.reach_cms == 182.88 and p.weight_lbs == 155.0
    assert p.avg_sig_str_pct == 0.5 and p.avg_sig_str_landed is None
    assert p.age == 37.7 and p.stance == "Orthodox"
    assert (p.wins_tko_doc, p.wins_ko, p.wins_dec_split, p.wins_dec_unanimous, p.wins_sub) == (1, 1, 1, 1, 0)
    # Newest five rows: win, loss, (empty), win, draw -> 2 wins of 4 counted.
    assert (p.recent_wins, p.recent_losses, p.recent_form_pct) == (2, 2, 0.5)


def test_recent_form_example(spark):
    hist = [["win"], ["loss"], ["win"], ["draw"], ["win"], ["win"]]
    df = spark.createDataFrame([("u", hist)], "profile_url string, history array<array<string>>")
    r = P.recent_form(df).first()
    assert (r.recent_wins, r.recent_losses, r.recent_form_pct) == (3, 2, 0.6)


def test_roster_and_backup_card(current):
    roster = P.extract_roster(current).orderBy("row_pos").collect()
    assert [(r.row_pos, r.name, r.profile_url, r.letter, r.page) for r in roster] == [
        (0, "Ana", "http://h.example/fighter-details/aa", "a", 1),
        (2, "Bo", "http://h.example/fighter-details/bb", "a", 1),
    ]
    card = P.extract_backup_card(current).orderBy("bout_pos").collect()
    assert [(c.bout_pos, c.fighter_a, c.fighter_b, c.weight_class, c.title_bout) for c in card] == [
        (0, "Ana Cruz", "Bo Lind", "Lightweight", True),
        (1, "Cy", "Dee", "", False),
    ]


def test_fresh_captures_lifetime(spark):
    as_of = dt.datetime(2025, 3, 7, 0, 0, tzinfo=UTC)
    rows = [
        ("u1", "<html>old</html>", as_of - dt.timedelta(hours=8)),
        ("u1", "<html>new</html>", as_of - dt.timedelta(hours=6)),
        ("u1", "  ", as_of - dt.timedelta(hours=1)),
        ("u2", "<html>x</html>", as_of - dt.timedelta(hours=5, minutes=59)),
        ("u3", "<html>future</html>", as_of + dt.timedelta(hours=1)),
    ]
    df = spark.createDataFrame(rows, "url string, html string, fetched_at timestamp")
    got = {r.url: r for r in P.fresh_captures(df, F.lit("2025-03-07T00:00:00Z").try_cast("timestamp")).collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"].html == "<html>new</html>" and got["u1"].fresh is False and got["u1"].age_seconds == 21600
    assert got["u2"].fresh is True


def _brute_resolve(queries, roster):
    out = {}
    for q in queries:
        ql = q.lower()
        cands = [r for r in roster if ql in r[0].lower()]
        cands.sort(key=lambda r: (r[1] != ql[:1], r[1], r[2], r[3]))
        out[q] = cands[0][4] if cands else None
    return out


def test_resolve_urls_matches_brute_force(spark):
    roster = [
        ("Ana Cruz", "c", 1, 0, "u-c-ana"),
        ("Anastasia Cruzado", "c", 1, 1, "u-c-anastasia"),
        ("Bo Lind", "l", 1, 0, "u-l-bo"),
        ("Ana Cruz", "a", 2, 5, "u-a-ana"),
        ("Li", "l", 1, 3, "u-l-li"),
        ("Eli Stone", "s", 1, 0, "u-s-eli"),
    ]
    queries = ["Ana Cruz", "cruz", "li", "Nobody", "BO", "An"]
    rdf = spark.createDataFrame(roster, "name string, letter string, page int, row_pos int, profile_url string")
    qdf = spark.createDataFrame([(q,) for q in queries], "query_name string")
    got = {r.query_name: r.profile_url for r in P.resolve_fighter_urls(qdf, rdf).collect()}
    assert got == _brute_resolve(queries, roster)


def test_capture_audit_reasons(spark):
    # Made-up captures: missing, blank, an error page, a cut-off page and a good one.
    t = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        ("u1", None, t),
        ("u2", "  \n ", t),
        ("u3", "<html><body><h1> 404 Not Found</h1></body></html>", t),
        ("u4", "<html><body><table><tr><td>cut", t),
        ("u5", "<html><body><h1>Fight Night 404</h1></body></HTML>", t),
        ("u6", "<HTML><body><h1><b>503</b> Service</h1></body></html>", t),
        ("u3", "<html><body><h1> 404 Not Found</h1></body></html>", t),
    ]
    df = spark.createDataFrame(rows, "url string, html string, fetched_at timestamp")
    got = {r.url: r.problem for r in P.page_capture_audit(df).collect()}
    # u6's heading text is "503Service" (text nodes joined without a separator), so it is not an error page.
    assert got == {"u1": "null_html", "u2": "empty_html", "u3": "http_error", "u4": "truncated"}


def test_fresh_odds_snapshot_rules(spark):
    from boutlake.plans import odds as OP

    as_of = OP.as_of_ts("2025-03-07T00:00:00Z")
    files = [
        ("odds_20250306T233500Z.json", dt.datetime(2025, 3, 6, 23, 35, 10, tzinfo=UTC)),
        ("odds_20250306T234000Z.json", dt.datetime(2025, 3, 7, 2, 0, tzinfo=UTC)),
        ("odds_20250307T010000Z.json", dt.datetime(2025, 3, 6, 23, 0, tzinfo=UTC)),
    ]
    df = spark.createDataFrame([(f, r, "e1") for f, r in files], "snapshot_file string, received_at timestamp, id string")
    rows = O.fresh_snapshot(df, as_of).collect()
    # The late file (received after as_of) and the future-named file do not count.
    assert [(r.snapshot_file, r.age_seconds, r.fresh) for r in rows] == [("odds_20250306T233500Z.json", 1500, True)]
    old = O.fresh_snapshot(df, OP.as_of_ts("2025-03-07T00:05:00Z")).first()
    assert old.age_seconds == 1800 and old.fresh is False
