"""Jobs over captured pages: captures, roster and profile extraction, the
upcoming card, and the card refresh that rewrites upcoming fights.

Extraction jobs read the current pages as of ``as_of`` (default
``2025-03-07T00:00:00Z``).  Jobs that use parsed profiles more than once
stage them to the workspace first, so pages are parsed once per run and a
lost executor re-reads files instead of re-parsing HTML.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.functions import strip
from boutlake.operators import card as C
from boutlake.operators import fights as FQ
from boutlake.operators import pages as P
from boutlake.plans import history as HP
from boutlake.plans import odds as OP
from boutlake.sources.files import write_csv
from boutlake.sources.store import FightStore, count_rows, report_run, stage
from boutlake.sources.tables import new_workspace, read_table

DEFAULT_AS_OF = "2025-03-07T00:00:00Z"


def captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured page in ``data_dir``."""
    return read_table(spark, data_dir, "captured_pages")


def current_pages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, only: Column | None = None) -> DataFrame:
    """The newest usable capture of every URL as of ``as_of``.  ``only`` is a
    condition on ``url``; it is applied to the captures themselves, so other
    pages are neither compared nor moved."""
    pages = captured(spark, data_dir)
    return P.fresh_captures(pages if only is None else pages.where(only), OP.as_of_ts(as_of))


def fresh_captures(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest usable capture of every URL as of ``as_of``, with freshness."""
    return current_pages(spark, data_dir, as_of)


def page_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed or damaged page captures with the problem found."""
    return P.page_capture_audit(captured(spark, data_dir))


def pages_to_parse(spark: SparkSession, data_dir: str, as_of: str, only: Column) -> DataFrame:
    """As ``current_pages``, for jobs over a whole crawl, which keep the pages
    where they are read.  The newest times are written first: Spark then knows
    their size and, unless they are many, sends them to the pages.  Copies of a
    capture stay, and the small rows parsed from them are dropped instead."""
    usable = P.usable_captures(captured(spark, data_dir).where(only), OP.as_of_ts(as_of))
    newest = stage(spark, P.newest_times(usable), new_workspace(spark, "newest_captures"))
    return usable.join(newest, ["url", "fetched_at"], "left_semi")


def profile_pages(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return pages_to_parse(spark, data_dir, as_of, F.col("url").contains("/fighter-details/"))


def extract_roster(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every fighter link of the current roster pages."""
    pages = pages_to_parse(spark, data_dir, as_of, F.col("url").contains("/statistics/fighters?"))
    return P.extract_roster(pages).dropDuplicates(["roster_url", "row_pos"])


def extract_profiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A typed profile from every current profile page."""
    return P.extract_profiles(profile_pages(spark, data_dir, as_of), OP.as_of_ts(as_of)).dropDuplicates(["profile_url"])


def standardise_measures(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed measures of every current profile page."""
    raw = P.profile_raw(profile_pages(spark, data_dir, as_of))
    return P.standardise_measures(raw, OP.as_of_ts(as_of)).dropDuplicates(["profile_url"])


def win_method_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Wins by method from each profile page's bout history."""
    return P.win_method_counts(P.profile_raw(profile_pages(spark, data_dir, as_of))).dropDuplicates(["profile_url"])


def recent_form(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Wins and non-wins among each profile's newest five bouts."""
    return P.recent_form(P.profile_raw(profile_pages(spark, data_dir, as_of))).dropDuplicates(["profile_url"])


def extract_primary_card(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The next event's card from the events listing and its event page."""
    url = F.col("url")
    event = P.next_event(current_pages(spark, data_dir, as_of, url.endswith("/statistics/events/upcoming"))).first()
    # Without a listed event no page is read, and the card is empty.
    page = current_pages(spark, data_dir, as_of, url == event["event_url"] if event else F.lit(False))
    return P.extract_primary_card(page, event["event_name"] if event else None)


def extract_backup_card(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The upcoming card from the backup fight-center page."""
    return P.extract_backup_card(current_pages(spark, data_dir, as_of, F.col("url").endswith("/fightcenter")))


def resolve_fighter_urls(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profile links for the backup card's names, found in the roster."""
    backup = extract_backup_card(spark, data_dir, as_of)
    names = backup.select(F.explode(F.array(strip(F.col("fighter_a")), strip(F.col("fighter_b")))).alias("query_name"))
    return P.resolve_fighter_urls(names, extract_roster(spark, data_dir, as_of))


class CardContext:
    """The inputs of one card job: the chosen card, its fighters' links and their
    profiles.  Only the pages a card needs are read: the listing and the event
    page, the roster if some fighter has no link, and the linked profiles.

    Each part is written to ``workspace`` once and read from there; without a
    workspace (a dry run) nothing is written."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str, workspace: str | None):
        self.spark = spark
        self.as_of = as_of
        self.ts = OP.as_of_ts(as_of)
        self.ws = workspace
        self.card = self.keep(card_source_fallback(spark, data_dir, as_of), "card")
        linked = P.card_candidates(self.card)
        # Nobody to look up: the roster pages stay unread.
        unlinked = linked.where(F.col("given_url") == "").limit(1).count() > 0
        pages = F.col("url").contains("/statistics/fighters?") if unlinked else F.lit(False)
        roster = P.extract_roster(current_pages(spark, data_dir, as_of, pages))
        self.links = self.keep(P.card_links(self.card, roster), "links")
        # A card has a few dozen fighters, so their links fit in a filter.
        urls = [r["profile_url"] for r in self.links.where(F.col("profile_url").isNotNull()).select("profile_url").distinct().collect()]
        self.profiles = self.keep(P.extract_profiles(current_pages(spark, data_dir, as_of, F.col("url").isin(urls)), self.ts), "profiles")
        self.participants = P.card_participants(self.links, self.profiles)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return stage(self.spark, df, os.path.join(self.ws, name)) if self.ws else df


def _context(spark: SparkSession, data_dir: str, as_of: str, job: str) -> CardContext:
    return CardContext(spark, data_dir, as_of, new_workspace(spark, job))


def card_source_fallback(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The chosen upcoming card: primary if it has bouts, else backup."""
    return P.card_source_fallback(extract_primary_card(spark, data_dir, as_of), extract_backup_card(spark, data_dir, as_of))


def card_participants(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct card fighters with a resolved link and a current profile."""
    return _context(spark, data_dir, as_of, "card_participants").participants


def card_unresolved_fighters(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Card fighters left without a profile, and why."""
    ctx = _context(spark, data_dir, as_of, "card_unresolved_fighters")
    return P.card_unresolved_fighters(ctx.links, ctx.profiles)


CARD_PROFILE_COLUMNS = [
    "card_name", "profile_url", "name", "wins", "losses", "draws", "stance", "height_cms", "reach_cms",
    "weight_lbs", "age", "avg_sig_str_landed", "avg_sig_str_pct", "avg_td_landed", "avg_td_pct", "avg_sub_att",
    "wins_ko", "wins_sub", "recent_wins", "recent_form_pct", "scraped_at",
]


def card_profile_rows(ctx: CardContext) -> DataFrame:
    return ctx.participants.select("card_name", "profile_url").join(ctx.profiles, "profile_url").select(*CARD_PROFILE_COLUMNS)


def card_profiles_export(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, dry_run: bool = False) -> DataFrame:
    """Profiles of every fighter on the chosen card, exported as a headed CSV
    (nothing is written in a dry run)."""
    if dry_run:
        return card_profile_rows(CardContext(spark, data_dir, as_of, None))
    ctx = _context(spark, data_dir, as_of, "card_profiles_export")
    rows = card_profile_rows(ctx)
    staged = stage(spark, rows, os.path.join(ctx.ws, "card_profiles"))
    write_csv(staged, os.path.join(ctx.ws, "card_profiles_csv"))
    return staged


ROSTER_EXPORT_COLUMNS = [
    "profile_url", "name", "wins", "losses", "height_cms", "reach_cms", "stance", "age", "avg_sig_str_landed",
    "avg_sig_str_pct", "avg_td_landed", "avg_td_pct", "avg_sub_att", "wins_ko", "wins_sub",
    "wins_dec_unanimous", "wins_dec_split", "wins_dec_majority", "recent_form_pct", "scraped_at",
]


def roster_profile_export(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Whole-roster job: every roster link with a current profile page,
    exported as one profile row per fighter to a headed CSV.  The files are kept
    below ``store_root``, or in a folder of this run, with a report of the fighters
    exported."""
    ws = store_root or new_workspace(spark, "roster_profile_export")
    links = extract_roster(spark, data_dir, as_of).select("profile_url")
    rows = extract_profiles(spark, data_dir, as_of).join(links, "profile_url", "left_semi").select(*ROSTER_EXPORT_COLUMNS)
    staged = stage(spark, rows, os.path.join(ws, "profiles"))
    write_csv(staged, os.path.join(ws, "profiles_csv"), one_file=False)
    report_run(spark, ws, "roster_profile_export", count_rows(staged))
    return staged


def attach_profiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each card bout's corners with their profile statistics."""
    ctx = _context(spark, data_dir, as_of, "attach_profiles")
    return C.attach_profiles(ctx.card, ctx.participants, ctx.profiles)


def attach_odds(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each card bout's current prices, matched by fighter pair."""
    card = card_source_fallback(spark, data_dir, as_of)
    return C.attach_odds(card, OP.newest_odds(OP.archive(spark, data_dir)))


def staged_current_odds(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The current odds (newest snapshot that yields rows), staged once per job."""
    return stage(spark, OP.newest_odds(OP.archive(spark, data_dir)), folder)


def card_upcoming_rows(spark: SparkSession, data_dir: str, ctx: CardContext, current: DataFrame | None = None) -> DataFrame:
    """Upcoming fights rows for the context's card, priced from ``current``
    (staged here when not given; no prices when it is empty)."""
    profiled = C.attach_profiles(ctx.card, ctx.participants, ctx.profiles)
    if current is None:
        current = staged_current_odds(spark, data_dir, os.path.join(ctx.ws, "current_odds"))
    priced = C.attach_odds(ctx.card, current)
    return C.upcoming_fight_rows(ctx.card, ctx.participants, profiled, priced, ctx.ts)


def upcoming_fight_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fights rows (label -1) for the upcoming card, with profiles and prices."""
    ctx = _context(spark, data_dir, as_of, "upcoming_fight_rows")
    return card_upcoming_rows(spark, data_dir, ctx).drop("bout_pos")


def replace_in_store(store: FightStore, new_rows: DataFrame) -> int:
    """Replace the store's upcoming dataset with ``new_rows`` (minus keys that
    history holds, one row per key).  Empty new rows change nothing.  Only the
    upcoming dataset is rewritten; history is never touched.  Returns the
    number of upcoming rows written."""
    staged = stage(store.spark, new_rows, store.path("_staging_card"))
    if count_rows(staged) == 0:
        return 0
    hist = store.history()
    keys = hist.select("fight_id") if hist is not None else staged.select("fight_id").limit(0)
    upcoming = C.replace_upcoming(keys, staged).drop("bout_pos")
    store.write(upcoming, "upcoming")
    return count_rows(store.upcoming())


def store_with_history(spark: SparkSession, data_dir: str, job: str, root: str | None = None) -> FightStore:
    """The fights store at ``root`` (or in a folder of this run).  The results
    export fills it once; later runs read the stored fights."""
    store = FightStore(spark, root or new_workspace(spark, job))
    if not store.exists("history"):
        store.write(HP.load_fights(spark, data_dir), "history")
    return store


def replace_upcoming(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace the upcoming fights with the new card's rows; returns the
    upcoming rows after the replacement.  A second identical run leaves the
    same table."""
    store = store_with_history(spark, data_dir, "replace_upcoming")
    ctx = CardContext(spark, data_dir, as_of, store.path("card_inputs"))
    rows = card_upcoming_rows(spark, data_dir, ctx)
    replace_in_store(store, rows)
    replace_in_store(store, rows)
    return store.fights().where(F.col("label") == -1).select("fight_id", "red_fighter", "blue_fighter", "event_date", "label")


def refresh_store(spark: SparkSession, data_dir: str, store: FightStore | None, as_of: str, fetch_odds: bool) -> dict:
    """Card, profiles, optional odds, upcoming replacement and a full feature
    rebuild.  Each step's error is recorded and the later steps still run: without
    usable odds the card is stored unpriced, and features are always rebuilt.
    Without a store (a dry run) everything is worked out and nothing written."""
    errors: list[str] = []
    report = {"matchups": 0, "fighters": 0, "odds_fetched": False, "rows_upserted": 0, "feature_rows": 0, "errors": errors}

    def attempt(step: str, work):
        try:
            return work()
        except Exception as e:
            errors.append(f"{step}: {e}")
            return None

    def card() -> CardContext:
        ctx = CardContext(spark, data_dir, as_of, store.path("card_inputs") if store else None)
        report["matchups"], report["fighters"] = count_rows(ctx.card), count_rows(ctx.participants)
        if store:
            write_csv(card_profile_rows(ctx), store.path("card_profiles_csv"))
        return ctx

    def prices() -> DataFrame:
        current = OP.newest_odds(OP.archive(spark, data_dir))
        current = stage(spark, current, store.path("current_odds")) if store else current
        report["odds_fetched"] = current.limit(1).count() > 0
        return current

    def upsert(current: DataFrame) -> None:
        rows = card_upcoming_rows(spark, data_dir, ctx, current)
        rows = stage(spark, rows, store.path("_new_upcoming")) if store else rows
        n = count_rows(rows)
        if store:
            replace_in_store(store, rows)
        report["rows_upserted"] = n

    ctx = attempt("card", card)
    current = attempt("odds", prices) if fetch_odds else None
    if ctx is not None:
        attempt("upsert", lambda: upsert(current if current is not None else OP.no_odds(spark)))
    if store:
        report["feature_rows"] = attempt("features", lambda: HP.build_feature_table(store, replace=True)) or 0
    return report


def card_refresh(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, fetch_odds: bool = True, dry_run: bool = False, store_root: str | None = None
) -> DataFrame:
    """Refresh job over the fights store at ``store_root``, or one built from the
    export for this run: returns its one-row report (matchups, fighters,
    odds_fetched, rows_upserted, feature_rows, errors)."""
    store = None if dry_run else store_with_history(spark, data_dir, "card_refresh", store_root)
    r = refresh_store(spark, data_dir, store, as_of, fetch_odds)
    schema = "matchups int, fighters int, odds_fetched boolean, rows_upserted int, feature_rows bigint, errors array<string>"
    return spark.createDataFrame(
        [(r["matchups"], r["fighters"], r["odds_fetched"], r["rows_upserted"], r["feature_rows"], r["errors"])], schema
    )


def fights_after_replace(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, job: str = "replace") -> DataFrame:
    """The fights table: history plus the upcoming card that replaced the
    previous upcoming rows."""
    store = store_with_history(spark, data_dir, job)
    ctx = CardContext(spark, data_dir, as_of, store.path("card_inputs"))
    replace_in_store(store, card_upcoming_rows(spark, data_dir, ctx))
    return store.fights()


def stored_fights(spark: SparkSession, data_dir: str, as_of: str, job: str, root: str | None) -> DataFrame:
    """The fights kept at ``root`` as they are.  A store that never held a card
    gets the captured one first."""
    store = store_with_history(spark, data_dir, job, root)
    if not store.exists("upcoming"):
        ctx = CardContext(spark, data_dir, as_of, store.path("card_inputs"))
        replace_in_store(store, card_upcoming_rows(spark, data_dir, ctx))
    return store.fights()


def upcoming_card(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Upcoming fights of the fights table, title bouts first.  ``store_root``
    names a store kept by earlier runs, such as that of ``card_refresh``."""
    return FQ.upcoming_card(stored_fights(spark, data_dir, as_of, "upcoming_card", store_root))


def card_answer(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, use_stored: bool = True, store_root: str | None = None
) -> DataFrame:
    """The upcoming card from the first source that has one: the stored fights,
    the captured primary card, the captured backup card.  A card already stored at
    ``store_root`` is answered as it is, even when a newer page was captured."""
    priced = ["fight_id", "red_odds", "blue_odds", "red_imp_prob", "blue_imp_prob"]
    shown = ["source", "fight_id", "fighter_a", "fighter_b", "weight_class", "title_bout", "red_odds", "blue_odds", "red_imp_prob", "blue_imp_prob"]
    if use_stored:
        rows = stored_fights(spark, data_dir, as_of, "card_answer", store_root).where(F.col("label") == -1)
        answer = rows.select(
            F.lit("stored").alias("source"), F.col("red_fighter").alias("fighter_a"), F.col("blue_fighter").alias("fighter_b"), "weight_class",
            F.col("title_bout").cast("boolean").alias("title_bout"), "fight_id", *[F.col(c).cast("double").alias(c) for c in priced[1:]],
        )
        if answer.limit(1).count():
            return answer.select(*shown).orderBy(F.col("title_bout").desc_nulls_last(), "fight_id")
    captured_card = card_source_fallback(spark, data_dir, as_of)
    empty = [F.lit(None).cast("string" if c == "fight_id" else "double").alias(c) for c in priced]
    return captured_card.select("*", *empty).orderBy(F.col("title_bout").desc_nulls_last(), "bout_pos").select(*shown)
