"""Jobs over captured web pages ``(url, html, fetched_at)``.

Every extraction reads the *current* pages: the newest usable capture of
each URL as of a time.  Python touches a page once, in an Arrow-batched UDF
that returns raw strings and positions (see ``boutlake.functions.html``);
label matching, typing, win-method counts and recent form are Spark
expressions over those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutlake.functions import parse_double, round_half_even, strip, utc_date
from boutlake.functions import html as H

PAGE_LIFETIME_SECONDS = 6 * 3600

# Profile labels matched exactly (after lower-casing and dropping trailing
# colons), then labels matched as substrings, first match wins, in order.
EXACT_LABELS = ["height", "weight", "reach", "stance", "dob"]
SUBSTRING_LABELS = [
    ("slpm", "slpm"),
    ("str. acc", "str_acc"),
    ("sapm", "sapm"),
    ("str. def", "str_def"),
    ("td avg", "td_avg"),
    ("td acc", "td_acc"),
    ("td def", "td_def"),
    ("sub. avg", "sub_avg"),
]

# Win methods by the upper-cased method cell; the first rule that matches
# decides.  Each rule lists substrings that must all be present.
WIN_METHOD_RULES = [
    ("wins_tko_doc", ["TKO", "DOCTOR"]),
    ("wins_ko", ["KO"]),
    ("wins_sub", ["SUB"]),
    ("wins_dec_majority", ["MAJORITY"]),
    ("wins_dec_split", ["SPLIT"]),
    ("wins_dec_unanimous", ["DEC"]),
    ("wins_dec_unanimous", ["UNANIMOUS"]),
]
WIN_METHODS = ["wins_ko", "wins_sub", "wins_dec_unanimous", "wins_dec_split", "wins_dec_majority", "wins_tko_doc"]

CARD_COLUMNS = [
    "bout_pos", "fighter_a", "fighter_b", "url_a", "url_b", "weight_class", "title_bout", "event_name",
    "event_url", "source",
]


# --- captures ------------------------------------------------------------------


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def usable_captures(pages: DataFrame, as_of: Column) -> DataFrame:
    """Captures with a non-blank html, fetched at or before ``as_of``."""
    return pages.where(F.col("html").isNotNull() & (strip(F.col("html")) != "") & (F.col("fetched_at") <= as_of))


def newest_times(usable: DataFrame) -> DataFrame:
    """The newest time of every URL: a small aggregate without the pages."""
    return usable.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))


def fresh_captures(pages: DataFrame, as_of: Column) -> DataFrame:
    """Newest usable capture of every URL, flagged fresh when strictly younger
    than 6 hours.  Exact copies of a capture count once."""
    usable = usable_captures(pages, as_of)
    newest = usable.select("url", "fetched_at", "html").join(newest_times(usable), ["url", "fetched_at"], "left_semi")
    latest = newest.dropDuplicates(["url", "fetched_at"])
    age = _micros_between(as_of, F.col("fetched_at"))
    return latest.select(
        "url",
        "fetched_at",
        "html",
        (age < F.lit(PAGE_LIFETIME_SECONDS * 1_000_000)).alias("fresh"),
        F.floor(age / 1_000_000).cast("bigint").alias("age_seconds"),
    )


def _element_texts(html: Column, tag: str) -> Column:
    """Text of every ``tag`` element found by a regular expression (stripped
    text nodes joined with no separator)."""
    inner = F.regexp_extract_all(html, F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"), F.lit(1))
    return F.transform(
        inner,
        lambda s: F.array_join(F.transform(F.split(F.regexp_replace(s, "<[^>]*>", "\u0001"), "\u0001"), lambda t: strip(t)), ""),
    )


def page_capture_audit(pages: DataFrame) -> DataFrame:
    """Failed or damaged captures with the first problem found: missing
    body, blank body, an error heading (``<h1>`` text starting with a
    three-digit status and a space) or no closing ``</html>``."""
    html = F.col("html")
    err = F.exists(_element_texts(html, "h1"), lambda t: t.rlike(r"^\d{3} "))
    problem = (
        F.when(html.isNull(), "null_html")
        .when(strip(html) == "", "empty_html")
        .when(err, "http_error")
        .when(~html.rlike(r"(?i)</html\s*>"), "truncated")
    )
    return (
        pages.select("url", "fetched_at", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .dropDuplicates(["url", "fetched_at"])
    )


# --- roster ----------------------------------------------------------------------


def extract_roster(current: DataFrame) -> DataFrame:
    """Every fighter link of the roster pages with page letter and row position."""
    roster = current.where(F.col("url").contains("/statistics/fighters?") & F.col("url").rlike(r"[?&]char="))
    rows = roster.select(
        F.col("url").alias("roster_url"),
        F.regexp_extract("url", r"[?&]char=([^&#]*)", 1).alias("letter"),
        F.regexp_extract("url", r"[?&]page=([^&#]*)", 1).try_cast("int").alias("page"),
        F.explode(H.roster_rows_udf(F.col("html"))).alias("r"),
    )
    return rows.select(
        "roster_url", "letter", "page", F.col("r.row_pos").alias("row_pos"), F.col("r.name").alias("name"),
        F.col("r.href").alias("profile_url"),
    )


# --- profiles --------------------------------------------------------------------


def _field_of(label: Column) -> Column:
    expr = None
    for name in EXACT_LABELS:
        cond = label == name
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for sub, name in SUBSTRING_LABELS:
        expr = expr.when(label.contains(sub), F.lit(name))
    return expr


def _last_value(items: Column, field: str) -> Column:
    return F.try_element_at(F.filter(items, lambda x: x["field"] == field), F.lit(-1))["value"]


def profile_raw(current: DataFrame) -> DataFrame:
    """Raw parts of every profile page: name, record numbers, the last text
    value of each known label and the bout-history rows."""
    prof = current.where(F.col("url").contains("/fighter-details/"))
    p = prof.select(
        F.col("url").alias("profile_url"), F.col("fetched_at").alias("scraped_at"),
        H.profile_parts_udf(F.col("html")).alias("p"),
    )
    items = F.transform(F.col("p.items"), lambda i: F.struct(_field_of(i["label"]).alias("field"), i["value"].alias("value")))
    record = strip(F.regexp_replace(F.col("p.record"), "Record:", ""))
    rec = r"^(\d+)-(\d+)-(\d+)"
    has_rec = record.rlike(rec)
    fields = EXACT_LABELS + [n for _, n in SUBSTRING_LABELS]
    return p.select(
        "profile_url",
        F.col("p.name").alias("name"),
        *[
            F.when(has_rec, F.regexp_extract(record, rec, i)).try_cast("int").alias(n)
            for i, n in ((1, "wins"), (2, "losses"), (3, "draws"))
        ],
        *[_last_value(items, f).alias(f"raw_{f}") for f in fields],
        F.col("p.history").alias("history"),
        "scraped_at",
    )


def height_cm(c: Column) -> Column:
    """``6' 1"`` -> 185.42: feet and inches to centimetres, 2 places."""
    s = strip(c)
    pat = r"""^(\d+)'\s*(\d+)\""""
    ft = F.regexp_extract(s, pat, 1).try_cast("int")
    inch = F.regexp_extract(s, pat, 2).try_cast("int")
    return F.when(s.rlike(pat), round_half_even((ft * 12 + inch) * 2.54, 2))


def reach_cm(c: Column) -> Column:
    """``72.0"`` -> 182.88: inches to centimetres, 2 places."""
    v = parse_double(F.regexp_replace(strip(c), "[\"']", ""))
    return round_half_even(v * 2.54, 2)


def pct(c: Column) -> Column:
    """``64%`` -> 0.64."""
    return parse_double(F.regexp_replace(strip(c), "%", "")) / 100.0


def weight_lbs(c: Column) -> Column:
    """``155 lbs.`` -> 155."""
    return parse_double(F.regexp_replace(F.regexp_replace(strip(c), r"lbs\.", ""), "lbs", ""))


def dob_date(c: Column) -> Column:
    """Birth date written ``Jul 19, 1987``, ``1987-07-19`` or ``7/19/1987``."""
    s = strip(c)
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("MMM d, yyyy")),
        F.try_to_timestamp(s, F.lit("yyyy-M-d")),
        F.try_to_timestamp(s, F.lit("M/d/yyyy")),
    ).cast("date")


def age_years(dob: Column, as_of: Column) -> Column:
    """Whole days from birth to ``as_of`` over 365.25, 1 place."""
    return round_half_even(F.datediff(utc_date(as_of), dob) / 365.25, 1)


def standardise_measures(raw: DataFrame, as_of: Column) -> DataFrame:
    """Typed measures of each profile from its raw label values."""
    dob = dob_date(F.col("raw_dob"))
    return raw.select(
        "profile_url",
        height_cm(F.col("raw_height")).alias("height_cms"),
        reach_cm(F.col("raw_reach")).alias("reach_cms"),
        weight_lbs(F.col("raw_weight")).alias("weight_lbs"),
        dob.alias("dob_date"),
        age_years(dob, as_of).alias("age"),
        pct(F.col("raw_str_acc")).alias("avg_sig_str_pct"),
        pct(F.col("raw_str_def")).alias("str_def_pct"),
        pct(F.col("raw_td_acc")).alias("avg_td_pct"),
        pct(F.col("raw_td_def")).alias("td_def_pct"),
    )


def _method_of(cell: Column) -> Column:
    expr = None
    for name, subs in WIN_METHOD_RULES:
        cond = F.lit(True)
        for s in subs:
            cond = cond & cell.contains(s)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _win_method_columns() -> list[Column]:
    wins = F.filter(
        F.coalesce(F.col("history"), F.array()),
        lambda r: (F.size(r) >= 8) & (F.upper(F.get(r, 0)) == "WIN"),
    )
    methods = F.transform(wins, lambda r: _method_of(F.upper(F.get(r, 7))))
    return [F.size(F.filter(methods, _equals(n))).cast("int").alias(n) for n in WIN_METHODS]


def _equals(value: str):
    return lambda x: x == value


def _recent_form_columns(n: int = 5) -> list[Column]:
    rows = F.filter(F.slice(F.coalesce(F.col("history"), F.array()), 1, n), lambda r: F.size(r) > 0)
    wins = F.size(F.filter(rows, lambda r: F.upper(F.get(r, 0)) == "WIN"))
    total = F.size(rows)
    return [
        wins.cast("int").alias("recent_wins"),
        (total - wins).cast("int").alias("recent_losses"),
        F.when(total > 0, round_half_even(wins / total, 3)).alias("recent_form_pct"),
    ]


def win_method_counts(raw: DataFrame) -> DataFrame:
    """Wins by method from the profile's bout history: rows with at least 8
    cells and result WIN, classified by the upper-cased method cell."""
    return raw.select("profile_url", *_win_method_columns())


def recent_form(raw: DataFrame, n: int = 5) -> DataFrame:
    """Wins and non-wins among the newest ``n`` history rows (rows without
    cells use up a place but do not count)."""
    return raw.select("profile_url", *_recent_form_columns(n))


PROFILE_COLUMNS = [
    "profile_url", "name", "wins", "losses", "draws", "stance", "dob", "height_cms", "weight_lbs", "reach_cms",
    "age", "avg_sig_str_landed", "avg_sig_str_pct", "sapm", "str_def_pct", "avg_td_landed", "avg_td_pct",
    "td_def_pct", "avg_sub_att", "wins_ko", "wins_sub", "wins_dec_unanimous", "wins_dec_split",
    "wins_dec_majority", "wins_tko_doc", "recent_wins", "recent_losses", "recent_form_pct", "scraped_at",
]


def extract_profiles(current: DataFrame, as_of: Column) -> DataFrame:
    """A typed profile for every current profile page: record, measures,
    career rates, win methods and recent form, in one projection over the
    page's raw parts (the page is parsed once)."""
    raw = profile_raw(current)
    dob = dob_date(F.col("raw_dob"))
    return raw.select(
        "profile_url",
        "name",
        "wins",
        "losses",
        "draws",
        F.col("raw_stance").alias("stance"),
        F.col("raw_dob").alias("dob"),
        height_cm(F.col("raw_height")).alias("height_cms"),
        weight_lbs(F.col("raw_weight")).alias("weight_lbs"),
        reach_cm(F.col("raw_reach")).alias("reach_cms"),
        age_years(dob, as_of).alias("age"),
        parse_double(F.col("raw_slpm")).alias("avg_sig_str_landed"),
        pct(F.col("raw_str_acc")).alias("avg_sig_str_pct"),
        parse_double(F.col("raw_sapm")).alias("sapm"),
        pct(F.col("raw_str_def")).alias("str_def_pct"),
        parse_double(F.col("raw_td_avg")).alias("avg_td_landed"),
        pct(F.col("raw_td_acc")).alias("avg_td_pct"),
        pct(F.col("raw_td_def")).alias("td_def_pct"),
        parse_double(F.col("raw_sub_avg")).alias("avg_sub_att"),
        *_win_method_columns(),
        *_recent_form_columns(),
        "scraped_at",
    ).select(*PROFILE_COLUMNS)


# --- cards -----------------------------------------------------------------------


def _bouts(df: DataFrame, arr: Column, source: str, event_name: Column, event_url: Column) -> DataFrame:
    b = df.select(F.posexplode(arr).alias("bout_pos", "b"), event_name.alias("_en"), event_url.alias("_eu"))
    return b.select(
        F.col("bout_pos").cast("int").alias("bout_pos"),
        F.col("b.fighter_a").alias("fighter_a"),
        F.col("b.fighter_b").alias("fighter_b"),
        F.col("b.url_a").alias("url_a"),
        F.col("b.url_b").alias("url_b"),
        F.col("b.weight_class").alias("weight_class"),
        F.lower(F.col("b.title_text")).contains("title").alias("title_bout"),
        F.col("_en").alias("event_name"),
        F.col("_eu").alias("event_url"),
        F.lit(source).alias("source"),
    )


def next_event(current: DataFrame) -> DataFrame:
    """The first event link of the upcoming-events listing: one row
    ``(event_url, event_name)``, or none."""
    return (
        current.where(F.col("url").endswith("/statistics/events/upcoming"))
        .select("url", H.first_listing_link_udf(F.col("html")).alias("l"))
        .where(F.col("l.href").isNotNull())
        .agg(F.min_by("l", "url").alias("l"))
        .where(F.col("l").isNotNull())
        .select(F.col("l.href").alias("event_url"), F.col("l.text").alias("event_name"))
    )


def extract_primary_card(event_page: DataFrame, event_name: str | None) -> DataFrame:
    """Every bout row of the next event's page."""
    return _bouts(event_page, H.event_bouts_udf(F.col("html")), "primary", F.lit(event_name), F.col("url"))


def extract_backup_card(current: DataFrame) -> DataFrame:
    """The card of the backup fight-center page: bouts of the sections
    whose heading names the promotion, numbered across sections."""
    page = current.where(F.col("url").endswith("/fightcenter")).agg(F.min_by("html", "url").alias("html"))
    bouts = F.filter(H.backup_bouts_udf(F.col("html")), lambda b: F.lower(b["event_name"]).contains("ufc"))
    b = page.where(F.col("html").isNotNull()).select(bouts.alias("arr"))
    out = b.select(F.posexplode("arr").alias("bout_pos", "b"))
    return out.select(
        F.col("bout_pos").cast("int").alias("bout_pos"),
        F.col("b.fighter_a").alias("fighter_a"),
        F.col("b.fighter_b").alias("fighter_b"),
        F.lit("").alias("url_a"),
        F.lit("").alias("url_b"),
        F.col("b.weight_class").alias("weight_class"),
        F.lower(F.col("b.title_text")).contains("title").alias("title_bout"),
        F.col("b.event_name").alias("event_name"),
        F.lit("").alias("event_url"),
        F.lit("backup").alias("source"),
    )


def card_source_fallback(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """The primary card whole, or the backup card when the primary is empty;
    sources never mix."""
    both = primary.select(*CARD_COLUMNS, F.lit(0).alias("_prio")).unionByName(
        backup.select(*CARD_COLUMNS, F.lit(1).alias("_prio"))
    )
    chosen = both.agg(F.min("_prio").alias("_prio"))
    return both.join(F.broadcast(chosen), "_prio", "left_semi").select(*CARD_COLUMNS)


def resolve_fighter_urls(queries: DataFrame, roster: DataFrame) -> DataFrame:
    """Profile link for each ``query_name`` by substring search of the
    roster, ignoring case: pages of the query's first letter first, then by
    letter, page and row.  NULL when nothing matches.

    The containment join is exact and never pairs every name with every
    roster row: a query of 3 or more characters joins on its first
    trigram against an index of every trigram of each roster name; shorter
    queries (at most a few hundred distinct ones) use a broadcast
    nested-loop join.
    """
    q = queries.select("query_name").where(F.col("query_name").isNotNull() & (F.col("query_name") != "")).distinct()
    q = q.withColumn("_q", F.lower("query_name"))
    r = roster.select(
        F.lower("name").alias("_n"), "letter", "page", "row_pos", "profile_url"
    ).where(F.col("_n").isNotNull())
    grams = r.select(
        "*",
        F.explode(
            F.array_distinct(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length("_n") - 2, F.lit(1))),
                    lambda i: F.substring(F.col("_n"), i, 3),
                )
            )
        ).alias("_g"),
    ).where(F.length("_g") == 3)
    long_q = q.where(F.length("_q") >= 3).withColumn("_g", F.substring("_q", 1, 3))
    long_hits = long_q.join(grams, "_g").where(F.col("_n").contains(F.col("_q"))).drop("_g")
    short_q = q.where(F.length("_q") < 3)
    short_hits = r.join(F.broadcast(short_q), F.col("_n").contains(F.col("_q")))
    hits = long_hits.unionByName(short_hits)
    order = F.struct(
        (F.col("letter") != F.substring("_q", 1, 1)).alias("other_letter"),
        F.col("letter"), F.col("page"), F.col("row_pos"),
    )
    best = hits.groupBy("query_name").agg(F.min_by("profile_url", order).alias("profile_url"))
    return q.select("query_name").join(best, "query_name", "left")


def card_candidates(card: DataFrame) -> DataFrame:
    """Names on the card in order (fighter_a then fighter_b of each bout),
    compared exactly; the first occurrence of each name with its link."""
    sides = card.select(
        F.inline(
            F.array(
                F.struct((F.col("bout_pos") * 2).alias("pos"), F.col("fighter_a").alias("card_name"), F.col("url_a").alias("url")),
                F.struct((F.col("bout_pos") * 2 + 1).alias("pos"), F.col("fighter_b").alias("card_name"), F.col("url_b").alias("url")),
            )
        )
    ).where(F.col("card_name").isNotNull() & (strip(F.col("card_name")) != ""))
    return sides.groupBy("card_name").agg(
        F.min("pos").cast("int").alias("first_pos"),
        F.min_by(F.coalesce(strip(F.col("url")), F.lit("")), F.col("pos")).alias("given_url"),
    )


def card_links(card: DataFrame, roster: DataFrame) -> DataFrame:
    """Each card name with its given link, or the roster link found for its
    stripped name when none was given."""
    cands = card_candidates(card)
    need = cands.where(F.col("given_url") == "").select(strip(F.col("card_name")).alias("query_name"))
    resolved = resolve_fighter_urls(need, roster)
    return cands.join(resolved, strip(cands["card_name"]) == resolved["query_name"], "left").select(
        "card_name", "first_pos", "given_url",
        F.when(F.col("given_url") != "", F.col("given_url")).otherwise(resolved["profile_url"]).alias("profile_url"),
    )


def card_participants(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Card names with a resolved link to a current profile page."""
    p = profiles.select(F.col("profile_url").alias("_pu"), F.col("name").alias("profile_name"))
    return links.join(p, links["profile_url"] == p["_pu"], "inner").select(
        "card_name", "first_pos", "profile_url", "profile_name"
    )


def card_unresolved_fighters(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Card names left without a profile: no link found, or no current page."""
    p = profiles.select(F.col("profile_url").alias("_pu"))
    missing = links.join(p, links["profile_url"] == p["_pu"], "left_anti")
    reason = F.when(F.col("profile_url").isNull(), "no_url").otherwise("no_page")
    return missing.select("card_name", "profile_url", reason.alias("reason"))
