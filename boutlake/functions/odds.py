"""Odds arithmetic on American prices, as column expressions.

An American price ``o`` below zero means "stake |o| to win 100"; above zero,
"stake 100 to win o".  The implied probability is the stake's share of the
total payout; the bookmaker's margin (vig) makes the two sides of a market
sum to more than 1, and dividing each side by that sum removes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def implied_prob(price: Column | str) -> Column:
    """100/(o+100) for o > 0, else |o|/(|o|+100); a price of 0 gives 0 and
    NULL stays NULL."""
    o = _col(price)
    a = F.abs(o)
    return F.when(o > 0, F.lit(100.0) / (o + 100.0)).otherwise(a / (a + 100.0))


def decimal_odds(price: Column | str) -> Column:
    """European decimal odds (total return per unit staked): o/100 + 1 for
    o > 0, 100/|o| + 1 for o < 0, NULL for 0 or NULL."""
    o = _col(price)
    return F.when(o > 0, o / 100.0 + 1.0).when(o < 0, F.lit(100.0) / F.abs(o) + 1.0)


def no_vig_pair(p_a: Column | str, p_b: Column | str) -> tuple[Column, Column]:
    """Both probabilities divided by their sum; both NULL when either is NULL
    or the sum is not above 0."""
    a, b = _col(p_a), _col(p_b)
    total = a + b
    ok = total > 0
    return F.when(ok, a / total), F.when(ok, b / total)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, by scaling first.

    Scaling by 10**places and rounding to an integer with ``rint`` agrees
    with the usual SQL engines on values whose binary form sits just beside
    a tie, where ``round``/``bround`` on the unscaled value can differ.
    """
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale
