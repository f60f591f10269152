"""Jobs over the historical results export: load, audit, features and the
read-side queries of the fights table.

Every public function takes ``(spark, data_dir, ...)``: ``data_dir`` is the
folder holding the raw tables, and keyword parameters carry the job's
options with their defaults.  Jobs that write put their tables below a fresh
workspace in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.functions import implied_prob, name_key, no_vig_pair, parse_american, parse_event_date
from boutlake.operators import features as feat
from boutlake.operators import fighters, fights
from boutlake.operators import history as hist
from boutlake.sources.store import FightStore, count_rows, report_run, stage
from boutlake.sources.tables import new_workspace, read_table


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw results export (all text) in ``data_dir``."""
    return read_table(spark, data_dir, "fight_history_raw")


def load_fights(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The fights table built from the export in ``data_dir``.  When ``data_dir``
    is a fights store instead, its settled fights are read as they are stored, so
    every query over fights also runs on a store and types nothing again."""
    stored = FightStore(spark, data_dir).history()
    return hist.history_load(raw_history(spark, data_dir), strict=strict) if stored is None else stored


# --- ingest and audit -------------------------------------------------------


def fight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 12-hex-digit key of every raw bout row."""
    return hist.fight_keys(raw_history(spark, data_dir))


def labels_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label, flags, parsed date and cleaned winner of every raw row."""
    return hist.labels_and_flags(raw_history(spark, data_dir))


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be stored, with every reason."""
    return hist.history_rejects(hist.conform_columns(raw_history(spark, data_dir)))


def dedupe_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving (first) row of each fight key and how many repeats were dropped."""
    conformed = hist.conform_columns(raw_history(spark, data_dir))
    return hist.dedupe_fights(hist.passing_rows(conformed))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, duplicate-key and key-collision violations before deduplication."""
    return hist.constraint_audit(hist.conform_columns(raw_history(spark, data_dir)))


def no_vig_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied and margin-free red/blue probabilities of every raw row."""
    raw = raw_history(spark, data_dir)
    r, b = implied_prob(parse_american(F.col("RedOdds"))), implied_prob(parse_american(F.col("BlueOdds")))
    nr, nb = no_vig_pair(r, b)
    return raw.select(
        "line_no", r.alias("red_implied"), b.alias("blue_implied"), nr.alias("red_no_vig"), nb.alias("blue_no_vig")
    )


APPEND_COLUMNS = ["fight_id", "line_no", "event_date", "red_fighter", "blue_fighter", "label"]


def append_history(store: FightStore, incoming: DataFrame) -> int:
    """Append to the store's history only fights whose key it lacks; returns
    the number of rows appended.  The new rows are staged before the append
    so the anti join never reads the folder it writes to."""
    existing = store.history()
    new_rows = incoming if existing is None else hist.append_new_fights(existing, incoming)
    staged = stage(store.spark, new_rows, store.path("_staging_append"))
    n = count_rows(staged)
    if n:
        staged.write.mode("append").parquet(store.path("history"))
    return n


def history_append_new(spark: SparkSession, data_dir: str, split_date: str = "2020-01-01", store_root: str | None = None) -> DataFrame:
    """Incremental load: a store of fights receives the whole export in append
    mode; returns the appended fights.  A store without fights first gets those
    dated before ``split_date``.

    A second append of the same export adds nothing.  The store is kept at
    ``store_root``, or in a folder of this run, with a report of the rows that each
    append inserted."""
    store = FightStore(spark, store_root or new_workspace(spark, "history_append_new"))
    raw = raw_history(spark, data_dir)
    if store.history() is None:
        before = hist.history_load(raw.where(parse_event_date(F.col("Date")) < F.lit(split_date).cast("date")))
        store.write(before, "history")
    pre = store.history().select("fight_id")
    full = hist.history_load(raw)
    report_run(spark, store.root, "history_append_new", append_history(store, full))
    again = append_history(store, full)
    report_run(spark, store.root, "history_append_new", again)
    if again:
        raise RuntimeError(f"a second append added {again} rows")
    return store.history().join(pre, "fight_id", "left_anti").select(*APPEND_COLUMNS)


def load_history_csv(spark: SparkSession, csv_path: str, store_root: str, replace: bool = False, strict: bool = False) -> int:
    """Ingest a headed CSV export into the fights store at ``store_root``:
    conform, reject, de-duplicate, then either replace the history or append
    only fights whose key it lacks.  Returns the number of rows inserted; a
    second load of the same export inserts nothing."""
    from boutlake.sources.files import read_history_csv

    fights_df = hist.history_load(read_history_csv(spark, csv_path), strict=strict)
    store = FightStore(spark, store_root)
    if replace or store.history() is None:
        staged = stage(spark, fights_df, store.path("_staging_load"))
        store.write(staged, "history")
        return count_rows(store.history())
    return append_history(store, fights_df)


# --- features ----------------------------------------------------------------


def _features_query(group: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return feat.feature_group(load_fights(spark, data_dir), group)

    return run


features_market = _features_query("market")
features_market.__doc__ = "Margin-free probabilities recomputed from prices, their difference and log ratio."
features_physical = _features_query("physical")
features_physical.__doc__ = "Height, reach and age differences."
features_record = _features_query("record")
features_record.__doc__ = "Win-rate, experience and streak differences."
features_striking = _features_query("striking")
features_striking.__doc__ = "Strikes landed, accuracy and output-score differences."
features_grappling = _features_query("grappling")
features_grappling.__doc__ = "Takedown and submission differences."
features_win_methods = _features_query("win_methods")
features_win_methods.__doc__ = "Per corner, shares of wins by knockout, submission and decision."
features_stance = _features_query("stance")
features_stance.__doc__ = "Fixed stance codes and the orthodox-against-southpaw flag."
features_context = _features_query("context")
features_context.__doc__ = "Title bout, five rounds and empty arena flags."
features_ranking = _features_query("ranking")
features_ranking.__doc__ = "Ranked flags and rank difference."


def build_feature_table(store: FightStore, replace: bool = True, built_at=None) -> int:
    """Build the features table from the store's fights.  ``replace``
    rewrites it; otherwise only fights missing from it are appended.
    Returns the number of feature rows written.  An empty fights table is an
    error."""
    fights_df = store.fights()
    # Upcoming fights are hidden by settled ones only, so the parts tell without a join.
    if all(part is None or part.isEmpty() for part in (store.history(), store.upcoming())):
        raise ValueError("the fights table is empty")
    if replace:
        # Nothing reads the features folder here, so it is written directly.
        written = store.write(feat.all_features(fights_df, built_at), "features")
        return count_rows(written)
    existing = store.read("features")
    todo = fights_df if existing is None else fights_df.join(existing.select("fight_id"), "fight_id", "left_anti")
    # The new rows are staged first: the anti join reads the folder they go to.
    staged = stage(store.spark, feat.all_features(todo, built_at), store.path("_staging_features"))
    n = count_rows(staged)
    if n:
        staged.write.mode("append").parquet(store.path("features"))
    return n


def feature_table_build(spark: SparkSession, data_dir: str, replace: bool = True, store_root: str | None = None) -> DataFrame:
    """Build the features table (32 features per fight) from the store's fights
    and return it.  A store without fights loads them first.  It is kept at
    ``store_root``, or in a folder of this run, with a report of the feature rows
    written."""
    store = FightStore(spark, store_root or new_workspace(spark, "feature_table_build"))
    if store.history() is None:
        store.write(load_fights(spark, data_dir), "history")
    report_run(spark, store.root, "feature_table_build", build_feature_table(store, replace=replace))
    return store.read("features")


def feature_matrix(spark: SparkSession, data_dir: str, settled_only: bool = False) -> DataFrame:
    """Model-ready matrix with exact column medians for missing values."""
    return feat.feature_matrix(feat.all_features(load_fights(spark, data_dir)), settled_only=settled_only)


def feature_matrix_approx(spark: SparkSession, data_dir: str, settled_only: bool = False) -> DataFrame:
    """Model-ready matrix with approximate medians, for very large tables."""
    return feat.feature_matrix(feat.all_features(load_fights(spark, data_dir)), settled_only=settled_only, exact=False)


def feature_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few feature rows for inspection, non-finite numbers shown as NULL."""
    return fights.feature_sample(feat.all_features(load_fights(spark, data_dir)), n)


# --- read-side queries -------------------------------------------------------


def fight_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fight and corner with unprefixed statistics."""
    return fighters.fight_appearances(load_fights(spark, data_dir))


def recent_fights(spark: SparkSession, data_dir: str, n: int = 20, weight_class: str | None = None, finish: str | None = None) -> DataFrame:
    """The newest settled fights, optionally filtered."""
    return fights.recent_fights(load_fights(spark, data_dir), n, weight_class, finish)


def weight_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct weight classes."""
    return fights.weight_classes(load_fights(spark, data_dir))


def fighter_search(spark: SparkSession, data_dir: str, q: str = "mor") -> DataFrame:
    """Autocomplete of fighter names containing ``q``."""
    return fights.fighter_search(load_fights(spark, data_dir), q)


def appearances_of(spark: SparkSession, data_dir: str, name: str | None) -> DataFrame:
    """Corner rows of every fighter, or of the one called ``name`` (ignoring
    case), filtered before anything is grouped."""
    rows = fighters.fight_appearances(load_fights(spark, data_dir))
    return rows if name is None else rows.where(F.col("name_key") == name_key(F.lit(name)))


def fighter_profiles(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Career summary of every fighter, or of one."""
    return fighters.fighter_profiles(appearances_of(spark, data_dir, name))


def fighter_recent_results(spark: SparkSession, data_dir: str, k: int = 10, name: str | None = None) -> DataFrame:
    """The last ten settled fights of every fighter, or of one."""
    return fighters.fighter_recent_results(appearances_of(spark, data_dir, name), k)


def fighter_ratings(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Rating inputs of every fighter, or of one, for the fixed-weight model."""
    return fighters.fighter_ratings(appearances_of(spark, data_dir, name))


def fighter_page(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """What a fighter's page shows: career record, rating inputs and the last ten
    results, newest first, of every fighter or of one."""
    rows = appearances_of(spark, data_dir, name)
    profiles = fighters.fighter_profiles(rows).select("name_key", "name", "total_fights", "wins", "losses", "stance", "win_rate")
    ratings = fighters.fighter_ratings(rows).select("name_key", "slpm", "td_avg", "win_streak")
    shown = ["fight_id", "event_date", "opponent", "result", "finish", "finish_round"]
    recent = fighters.fighter_recent_results(rows).groupBy("name_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.struct(*shown).alias("fight")))).alias("recent")
    )
    page = profiles.join(ratings, "name_key").join(recent, "name_key", "left")
    none = F.array().cast("array<struct<fight_id:string,event_date:date,opponent:string,result:string,finish:string,finish_round:smallint>>")
    return page.withColumn("recent", F.coalesce(F.transform("recent", lambda r: r["fight"]), none))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled fight count and date range, and the feature row count."""
    f = load_fights(spark, data_dir)
    return fights.dataset_summary(f, feat.all_features(f))


def weight_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten weight classes with the most settled fights."""
    return fights.weight_class_breakdown(load_fights(spark, data_dir))


def finish_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fights end, by year, weight class and gender, with all subtotals."""
    return fights.finish_breakdown(load_fights(spark, data_dir))
