"""Column expressions shared by every job: text cleaning, typed parsing and odds math.

Everything here builds a ``pyspark.sql.Column`` so it stays inside whole-stage
codegen; nothing evaluates rows in Python.
"""

from boutlake.functions.odds import (
    decimal_odds,
    implied_prob,
    no_vig_pair,
    round_half_even,
)
from boutlake.functions.text import (
    blank_to_null,
    name_key,
    parse_american,
    parse_bool_flag,
    parse_double,
    parse_event_date,
    parse_int,
    strip,
    strip_lower,
    utc_date,
)

__all__ = [
    "blank_to_null",
    "decimal_odds",
    "implied_prob",
    "name_key",
    "no_vig_pair",
    "parse_american",
    "parse_bool_flag",
    "parse_double",
    "parse_event_date",
    "parse_int",
    "round_half_even",
    "strip",
    "strip_lower",
    "utc_date",
]
