"""Text cleaning and typed parsing of raw cell text.

Raw exports hold every value as text: padded names, ``5.0`` where an integer
is meant, ``+150`` prices and dates in more than one spelling.  These helpers
turn such text into typed columns and map anything unparseable to NULL, so a
single bad cell never fails a whole job (ANSI mode is on, so plain casts
would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.strip()`` removes (``trim`` alone leaves
# tabs, newlines and non-breaking spaces).  Derived from ``str.isspace`` over
# the Basic Multilingual Plane's low range, which holds all of them.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space of any kind from both ends (a character-set trim,
    no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_lower(c: Column | str) -> Column:
    """Stripped and lower-cased text: the comparison form of a name."""
    return F.lower(strip(c))


def name_key(c: Column | str) -> Column:
    """Lookup key of a stored name: lower-cased but not stripped."""
    return F.lower(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Keep the text as stored, but NULL when it is empty or only white space."""
    c = _col(c)
    return F.when(strip(c) != "", c)


def parse_double(c: Column | str) -> Column:
    """Stripped text as a double; bad text, NaN and infinities become NULL."""
    v = strip(c).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_int(c: Column | str, to: str = "smallint") -> Column:
    """Integer text such as ``3`` or ``3.0``: parsed as a double, rounded half
    up, then narrowed; values outside the target type become NULL."""
    v = F.round(parse_double(c), 0)
    return v.try_cast(to)


def parse_american(c: Column | str) -> Column:
    """An American price such as ``-200``, ``150`` or ``+150`` as a double."""
    return parse_double(F.regexp_replace(strip(c), r"^\+", ""))


def parse_bool_flag(c: Column | str) -> Column:
    """True when the stripped text is ``true`` or ``1`` ignoring case; anything
    else, including NULL, is false."""
    return F.coalesce(strip_lower(c).isin("true", "1"), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone
    (``to_date`` would use the session's zone)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def parse_event_date(c: Column | str) -> Column:
    """A bout date written ``YYYY-MM-DD`` or ``M/D/YYYY`` (leading zeros
    optional).  Other text, impossible dates and NULL give NULL."""
    s = strip(c)
    iso = F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    )
    us = F.when(
        s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_timestamp(s, F.lit("M/d/yyyy"))
    )
    return F.to_date(F.coalesce(iso, us))


# --- the same rules as SQL text -------------------------------------------------
#
# Wide projections (the export has about a hundred text columns) are cheaper
# to build from one SQL expression per column than from chains of Column
# calls, each of which is a round trip to the JVM.  These return SQL text for
# a column reference such as ``RedOdds`` (quoted with backticks); tests check them against the
# Column forms above.

WHITE_SPACE_SQL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITE_SPACE) + "'"


def sql_strip(x: str) -> str:
    return f"btrim({x}, {WHITE_SPACE_SQL})"


def sql_blank_to_null(x: str) -> str:
    return f"CASE WHEN {sql_strip(x)} != '' THEN {x} END"


def _sql_finite_number(x: str, cleaned: str) -> str:
    # Almost every cell is a number as it stands, and cleaning costs more than the
    # cast; a number keeps its value when cleaned, so only other text needs that.
    v = f"COALESCE(try_cast({x} AS DOUBLE), try_cast({cleaned} AS DOUBLE))"
    return f"CASE WHEN isnan({v}) OR abs({v}) = double('Infinity') THEN NULL ELSE {v} END"


def sql_parse_double(x: str) -> str:
    return _sql_finite_number(x, sql_strip(x))


def sql_parse_int(x: str, to: str = "smallint") -> str:
    return f"try_cast(round({sql_parse_double(x)}, 0) AS {to})"


def sql_parse_american(x: str) -> str:
    return _sql_finite_number(x, sql_strip(f"regexp_replace({sql_strip(x)}, '^\\\\+', '')"))
