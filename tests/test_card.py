"""Card assembly on small pages and tables built here (all names, hosts and
prices are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from boutlake.operators import pages as P

UTC = dt.timezone.utc
AS_OF_TEXT = "2025-03-07T00:00:00Z"
CARD_SCHEMA = (
    "bout_pos int, fighter_a string, fighter_b string, url_a string, url_b string, weight_class string, "
    "title_bout boolean, event_name string, event_url string, source string"
)

LISTING = """<html><body><table class="b-statistics__table"><tbody>
<tr><td><i><a href="http://h.example/event-details/e1">Fight Night 1</a></i></td></tr>
<tr><td><a href="http://h.example/event-details/e2">Fight Night 2</a></td></tr>
</tbody></table></body></html>"""

EVENT = """<html><body><table><tbody>
<tr class="b-fight-details__table-row"><td><a href="http://h.example/fighter-details/a1">Ana Cruz</a><a href="http://h.example/fighter-details/b1">Bo Lind</a></td>
<td></td><td></td><td></td><td></td><td></td><td><p>Lightweight Title Bout</p></td></tr>
<tr class="b-fight-details__table-row"><td><a href="http://h.example/fighter-details/c1">Cy Moss</a></td><td></td></tr>
<tr class="b-fight-details__table-row"><td><a href="http://h.example/fighter-details/c1">Cy Moss</a><a href="http://h.example/fighter-details/zz">Dee Fox</a></td></tr>
</tbody></table></body></html>"""


def _primary_card(current):
    event = P.next_event(current).first()
    page = current.where(F.col("url") == event["event_url"]) if event else current.limit(0)
    return P.extract_primary_card(page, event["event_name"] if event else None)


def _profile(name, wins, losses):
    return f"""<html><body><span class="b-content__title-highlight">{name}</span>
<span class="b-content__title-record">Record: {wins}-{losses}-0</span></body></html>"""


def _pages(spark, with_event=True):
    t = dt.datetime(2025, 3, 6, tzinfo=UTC)
    rows = [
        ("http://h.example/statistics/events/upcoming", LISTING, t),
        ("http://h.example/fighter-details/a1", _profile("Ana Cruz", 10, 2), t),
        ("http://h.example/fighter-details/b1", _profile("Bo Lind", 7, 7), t),
        ("http://h.example/fighter-details/c1", _profile("Cy Moss", 3, 1), t),
        ("https://b.example/fightcenter", """<html><body><section class="promotion"><h2>UFC 1</h2><ul>
<li class="event"><span class="name">Eve Rowe</span><span class="name">Fay Dunn</span></li></ul></section></body></html>""", t),
    ]
    if with_event:
        rows.append(("http://h.example/event-details/e1", EVENT, t))
    return spark.createDataFrame(rows, "url string, html string, fetched_at timestamp")


def test_primary_card_and_fallback(spark):
    cur = P.fresh_captures(_pages(spark), F.lit(AS_OF_TEXT).try_cast("timestamp"))
    primary = _primary_card(cur).orderBy("bout_pos").collect()
    assert [(r.bout_pos, r.fighter_a, r.fighter_b, r.weight_class, r.title_bout) for r in primary] == [
        (0, "Ana Cruz", "Bo Lind", "Lightweight Title Bout", True),
        (1, "Cy Moss", "Dee Fox", "", False),
    ]
    assert primary[0].event_name == "Fight Night 1" and primary[0].source == "primary"
    chosen = P.card_source_fallback(_primary_card(cur), P.extract_backup_card(cur)).collect()
    assert {r.source for r in chosen} == {"primary"}
    # Without the event page the primary card is empty and the backup is used whole.
    cur2 = P.fresh_captures(_pages(spark, with_event=False), F.lit(AS_OF_TEXT).try_cast("timestamp"))
    chosen2 = P.card_source_fallback(_primary_card(cur2), P.extract_backup_card(cur2)).collect()
    assert [(r.source, r.fighter_a, r.fighter_b) for r in chosen2] == [("backup", "Eve Rowe", "Fay Dunn")]


def test_participants_and_unresolved(spark):
    cur = P.fresh_captures(_pages(spark), F.lit(AS_OF_TEXT).try_cast("timestamp"))
    card = P.card_source_fallback(_primary_card(cur), P.extract_backup_card(cur))
    roster = spark.createDataFrame([], "roster_url string, letter string, page int, row_pos int, name string, profile_url string")
    links = P.card_links(card, roster)
    profiles = P.extract_profiles(cur, F.lit(AS_OF_TEXT).try_cast("timestamp"))
    parts = {r.card_name: r for r in P.card_participants(links, profiles).collect()}
    assert set(parts) == {"Ana Cruz", "Bo Lind", "Cy Moss"}
    assert parts["Cy Moss"].first_pos == 2 and parts["Ana Cruz"].first_pos == 0
    missing = {r.card_name: r.reason for r in P.card_unresolved_fighters(links, profiles).collect()}
    assert missing == {"Dee Fox": "no_page"}
