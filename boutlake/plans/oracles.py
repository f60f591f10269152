"""SQL statements (DuckDB dialect) that state what some jobs return, over
the raw tables registered as views under their own names.  They live beside
the jobs as ``sql/<name>.sql`` and serve as independent checks of them."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Queries with a stated SQL result.
ORACLE_QUERIES = [
    "fight_keys", "labels_and_flags", "no_vig_probabilities", "dedupe_fights", "weight_class_breakdown",
    "recent_fights", "weight_classes", "features_market", "features_physical", "features_record",
    "features_win_methods", "features_stance", "features_context", "features_ranking", "dataset_summary",
    "fighter_profiles", "fighter_ratings", "fighter_recent_results", "fighter_search",
    "price_conversion", "bookmaker_margins", "sharpest_bookmaker", "normalise_odds", "odds_dropped_events",
    "snapshot_listing", "bookmaker_margin_summary", "finish_breakdown",
]

# Queries whose SQL agrees up to one unit in the last rounded place: their
# rounded numbers come from means of doubles, and a mean that lands within
# rounding error of a tie can round either way depending on summation order.
ROUNDING_TOLERANT_QUERIES = {
    "matchup_scores": 1e-4, "matchup_verdicts": 1e-4, "score_contributions": 1e-3,
    "prediction_ledger": 1e-4, "ledger_metrics": 1e-4, "reliability_table": 1e-4, "strategy_returns": 1e-4,
}

# Columns stamped with the run time, left out of the comparison.
RUN_TIME_COLUMNS = {"predicted_at", "computed_at"}

# Shared parts, filled into the statements that name them.
SHARED_PARTS = [
    "fighter_appearances", "history_fights", "history_passing", "odds_outcomes", "bookmaker_margins",
    "sharpest_bookmaker", "fighter_ratings", "scored_requests", "matchup_scores", "ledger_scored",
]


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def oracle_sql(name: str) -> str:
    """The SQL of one query, with shared parts filled in."""
    text = _read(name)
    for part in SHARED_PARTS:
        placeholder = "{" + part + "}"
        if placeholder in text:
            text = text.replace(placeholder, oracle_sql(part))
    return text


def all_oracle_sql() -> dict[str, str]:
    return {n: oracle_sql(n) for n in ORACLE_QUERIES}
