"""Jobs against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from boutlake.plans import history, odds, predict
from boutlake.plans.oracles import ORACLE_QUERIES, ROUNDING_TOLERANT_QUERIES, RUN_TIME_COLUMNS, oracle_sql

JOBS = {
    "fight_keys": history.fight_keys,
    "labels_and_flags": history.labels_and_flags,
    "no_vig_probabilities": history.no_vig_probabilities,
    "dedupe_fights": history.dedupe_fights,
    "weight_class_breakdown": history.weight_class_breakdown,
    "recent_fights": history.recent_fights,
    "weight_classes": history.weight_classes,
    "finish_breakdown": history.finish_breakdown,
    "features_market": history.features_market,
    "features_physical": history.features_physical,
    "features_record": history.features_record,
    "features_win_methods": history.features_win_methods,
    "features_stance": history.features_stance,
    "features_context": history.features_context,
    "features_ranking": history.features_ranking,
    "dataset_summary": history.dataset_summary,
    "fighter_profiles": history.fighter_profiles,
    "fighter_ratings": history.fighter_ratings,
    "fighter_recent_results": history.fighter_recent_results,
    "fighter_search": history.fighter_search,
    "price_conversion": odds.price_conversion,
    "bookmaker_margins": odds.bookmaker_margins,
    "sharpest_bookmaker": odds.sharpest_bookmaker,
    "normalise_odds": odds.normalise_odds,
    "odds_dropped_events": odds.odds_dropped_events,
    "snapshot_listing": odds.snapshot_listing,
    "bookmaker_margin_summary": odds.bookmaker_margin_summary,
    "matchup_scores": predict.matchup_scores,
    "matchup_verdicts": predict.matchup_verdicts,
    "score_contributions": predict.score_contributions,
    "prediction_ledger": predict.prediction_ledger,
    "ledger_metrics": predict.ledger_metrics,
    "reliability_table": predict.reliability_table,
    "strategy_returns": predict.strategy_returns,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _connect(d):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("fight_history_raw", "odds_snapshots", "matchup_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{d}/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, dataset):
    from conftest import data_root

    d = os.path.join(data_root(), dataset)
    expected = _rows(_connect(d).execute(oracle_sql(name)).fetchall())
    got = _rows(JOBS[name](spark, d).collect())
    assert len(got) == len(expected)
    assert got == expected


def _key(row):
    return repr(tuple(v for v in row if not isinstance(v, float)))


@pytest.mark.parametrize("name", sorted(ROUNDING_TOLERANT_QUERIES))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_sql_within_rounding(spark, name, dataset):
    from conftest import data_root

    d = os.path.join(data_root(), dataset)
    tol = ROUNDING_TOLERANT_QUERIES[name] * 1.0001
    expected = sorted((tuple(r) for r in _connect(d).execute(oracle_sql(name)).fetchall()), key=_key)
    job = JOBS[name](spark, d)
    job = job.select(*[c for c in job.columns if c not in RUN_TIME_COLUMNS])
    got = sorted((tuple(r) for r in job.collect()), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _key(g) == _key(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a == pytest.approx(b, abs=tol)
