"""Results on small tables built here (names, hosts and figures are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from boutlake.functions.text import utc_date
from boutlake.operators import features as feat
from boutlake.operators import fights as FQ
from boutlake.operators import history as hist
from boutlake.plans import history, odds, pages
from boutlake.sources.tables import ODDS_SNAPSHOT_SCHEMA, new_workspace

DAY = dt.date(2024, 3, 9)


def test_constraint_audit_names_every_broken_rule(spark):
    columns = "line_no long, fight_id string, event_date date, weight_class string, gender string, number_of_rounds int, red_fighter string, blue_fighter string, winner string"
    full = ("Lightweight", "MALE", 3, "Ana Cruz", "Bo Lind", "Red")
    rows = [
        (1, "k1", DAY, *full), (2, "k1", DAY, "Lightweight", "MALE", 3, " ana cruz", "BO LIND", "Red"),  # the same fight twice
        (3, "k2", DAY, *full), (4, "k2", None, *full),  # a missing date is another date
        (5, None, DAY, None, "MALE", None, "Cy Moss", None, "Red"),
        (6, "k3", DAY, *full), (5, None, DAY, None, "MALE", None, "Cy Moss", None, "Red"),
    ]
    audit = hist.constraint_audit(spark.createDataFrame(rows, columns))
    assert sorted((r.rule, r.key) for r in audit.collect()) == [
        ("duplicate_key", "k1"), ("duplicate_key", "k2"), ("key_collision", "k2"), ("not_null:blue_fighter", "5"),
        ("not_null:event_date", "4"), ("not_null:fight_id", "5"), ("not_null:number_of_rounds", "5"), ("not_null:weight_class", "5"),
    ]
    assert {r.table_name for r in audit.collect()} == {"fights"}


def test_striking_and_grappling_differences(spark):
    names = ["avg_sig_str_landed", "avg_sig_str_pct", "avg_td_landed", "avg_td_pct", "avg_sub_att"]
    columns = ", ".join(["fight_id string"] + [f"{side}_{n} double" for side in ("red", "blue") for n in names])
    rows = [("a", 5.0, 0.5, 2.0, 0.25, 1.0, 3.0, 0.25, 3.0, 0.5, 0.5), ("b", None, 0.5, None, 0.25, 1.0, 4.0, 0.5, 3.0, None, None)]
    df = spark.createDataFrame(rows, columns)
    striking = {r.fight_id: tuple(r)[1:] for r in feat.feature_group(df, "striking").collect()}
    assert striking == {"a": (2.0, 0.25, 1.75), "b": (None, 0.0, -2.0)}
    grappling = {r.fight_id: tuple(r)[1:] for r in feat.feature_group(df, "grappling").collect()}
    assert grappling == {"a": (-1.0, -0.25, 0.5), "b": (None, None, None)}


def test_feature_matrix_and_sample(spark, small_dir):
    """Against medians and an order worked out here from all feature rows."""
    table = {r.fight_id: r for r in feat.all_features(history.load_fights(spark, small_dir)).collect()}
    matrix = history.feature_matrix(spark, small_dir).collect()
    assert [r.fight_id for r in matrix] == sorted(table)
    for c in feat.FEATURE_COLUMNS:
        known = sorted(float(r[c]) for r in table.values() if r[c] is not None)
        middle = (known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2 if known else None
        assert all(r[c] == (middle if table[r.fight_id][c] is None else float(table[r.fight_id][c])) for r in matrix), c
    sample = history.feature_sample(spark, small_dir, 7).collect()
    assert [tuple(r) for r in sample] == [tuple(table[k][c] for c in sample[0].__fields__) for k in sorted(table)[:7]]


def test_feature_sample_hides_numbers_that_are_not_finite(spark):
    values = {c: F.lit(None).cast("double") for c in feat.FEATURE_COLUMNS} | {"odds_edge": F.lit(float("nan")), "log_odds_ratio": F.lit(float("-inf")), "reach_dif_cm": F.lit(2.5)}
    rows = spark.range(1).select(F.lit("k").alias("fight_id"), F.lit(1).alias("label"), *[v.alias(c) for c, v in values.items()])
    shown = FQ.feature_sample(rows, 1).first()
    assert (shown.odds_edge, shown.log_odds_ratio, shown.reach_dif_cm) == (None, None, 2.5)


def _payload(minute: int, arrived: int, event: str, markets: list[str]) -> tuple:
    books = [{"key": "b", "title": None, "last_update": None, "markets": [{"key": m, "last_update": None, "outcomes": []} for m in markets]}]
    at = dt.datetime(2025, 1, 1, arrived, tzinfo=dt.timezone.utc)
    return f"odds_20250101T00{minute:02}00Z.json", at, event, "mma", "MMA", "2025-01-02T00:00:00Z", "Ana Cruz", None, books


def test_snapshot_scan_counts_and_copies(spark, tmp_path):
    rows = [_payload(1, 5, "e1", ["h2h", "totals", "h2h"]), _payload(1, 3, "e1", ["h2h", "totals", "h2h"]), _payload(2, 4, "e1", []), _payload(1, 5, "e2", ["h2h"])]
    spark.createDataFrame(rows, ODDS_SNAPSHOT_SCHEMA).write.parquet(str(tmp_path / "odds_snapshots.parquet"))
    found = odds.odds_snapshot_scan(spark, str(tmp_path)).orderBy("event_id", "snapshot_file").collect()
    assert [(r.event_id, r.snapshot_ts.minute, r.received_at.hour, r.n_bookmakers, r.n_h2h) for r in found] == [("e1", 1, 3, 1, 2), ("e1", 2, 4, 1, 0), ("e2", 1, 5, 1, 1)]


def test_archive_write_adds_only_new_events_of_a_date(spark):
    folder = os.path.join(new_workspace(spark, "test_archive"), "archive")
    first = spark.createDataFrame([_payload(1, 5, "e1", ["h2h"]), _payload(2, 5, "e1", ["h2h"])], ODDS_SNAPSHOT_SCHEMA)
    odds.write_archive(spark, first, folder)
    later = first.union(spark.createDataFrame([_payload(2, 7, "e2", [])], ODDS_SNAPSHOT_SCHEMA))
    stored = odds.write_archive(spark, later, folder)
    assert sorted((r.snapshot_ts.minute, r.id) for r in stored.collect()) == [(1, "e1"), (2, "e1"), (2, "e2")]
    assert stored.where(F.col("snapshot_date") != utc_date(F.col("snapshot_ts"))).count() == 0


def test_payloads_are_not_sorted_to_find_what_to_store(spark, tmp_path):
    # Made-up payloads: copied ones, ones without an id, and one that the archive holds already.
    folder, unnamed = str(tmp_path / "archive"), _payload(3, 5, None, ["h2h"])
    odds.write_archive(spark, spark.createDataFrame([_payload(1, 5, "e1", ["h2h"]), unnamed], ODDS_SNAPSHOT_SCHEMA), folder)
    given = [_payload(1, 6, "e1", ["h2h"]), _payload(1, 6, "e2", []), _payload(2, 6, "e1", ["h2h"]), _payload(2, 7, "e1", ["h2h"]), _payload(4, 6, "e1", []), unnamed, unnamed]
    new = odds.rows_to_store(spark, spark.createDataFrame(given, ODDS_SNAPSHOT_SCHEMA), folder)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    above, below = plan.split("Union")
    assert "Sort" not in above and "Sort" not in below.split("LeftAnti")[0]
    # A missing id equals no stored one, so such a row is stored by every run.
    assert sorted((r.snapshot_ts.minute, r.id or "") for r in new.collect()) == [(1, "e2"), (2, "e1"), (3, ""), (4, "e1")]


ROSTER = """<html><body><table class="b-statistics__table"><tbody>
<tr class="b-statistics__table-row"><td><a href="http://h.example/fighter-details/a1">Ana</a></td><td><a href="http://h.example/fighter-details/a1">Cruz</a></td></tr>
<tr class="b-statistics__table-row"><td><a href="http://h.example/fighter-details/zz">Dee</a></td><td><a href="http://h.example/fighter-details/zz">Fox</a></td></tr>
</tbody></table></body></html>"""


def _profile(wins: int) -> str:
    return f"""<html><body><span class="b-content__title-highlight">Ana Cruz</span>
<span class="b-content__title-record">Record: {wins}-2-0</span></body></html>"""


def test_roster_export_takes_linked_profiles_once(spark, tmp_path):
    old, new = (dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) for day in (1, 5))
    ana, bo = "http://h.example/fighter-details/a1", "http://h.example/fighter-details/b1"
    rows = [("http://h.example/statistics/fighters?char=a&page=all", ROSTER, new)] * 2 + [(ana, _profile(9), old), (ana, _profile(10), new), (ana, _profile(10), new), (ana, " ", new), (bo, _profile(3), new)]
    data, store = tmp_path / "data", str(tmp_path / "store")
    spark.createDataFrame(rows, "url string, html string, fetched_at timestamp").write.parquet(str(data / "captured_pages.parquet"))
    links = pages.extract_roster(spark, str(data))
    assert links.count() == links.select("roster_url", "row_pos").distinct().count() > 0
    exported = pages.roster_profile_export(spark, str(data), store_root=store).collect()
    assert [(r.profile_url, r.wins, r.losses) for r in exported] == [(ana, 10, 2)]
    assert [(r.job, r.rows) for r in spark.read.parquet(os.path.join(store, "run_reports")).collect()] == [("roster_profile_export", 1)]


def test_runs_report_the_rows_they_wrote(spark, small_dir, tmp_path):
    added = history.history_append_new(spark, small_dir, store_root=str(tmp_path)).count()
    built = history.feature_table_build(spark, small_dir, store_root=str(tmp_path)).count()
    reports = spark.read.parquet(str(tmp_path / "run_reports")).orderBy("finished_at").collect()
    assert [(r.job, r.rows) for r in reports] == [("history_append_new", added), ("history_append_new", 0), ("feature_table_build", built)]
