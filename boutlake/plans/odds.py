"""Jobs over the odds archive: conversion, margins, normalisation, listings,
the current-odds refresh and closing lines.

Rows of a file archived twice are identical copies (only their arrival
time differs), so most jobs first project each archive row to its small
flat result (a narrow step, no shuffle) and only then remove copies with
``distinct()`` on those flat rows: a hash aggregate whose exchange carries
the flat rows, not the nested payloads.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.functions import utc_date
from boutlake.operators import margins, odds
from boutlake.operators.intervals import overlapping_pairs
from boutlake.sources.files import read_current_odds_csv, write_csv
from boutlake.sources.store import count_rows, stage
from boutlake.sources.tables import ODDS_SNAPSHOT_SCHEMA, new_workspace, path_exists, read_table

DEFAULT_AS_OF = "2025-03-07T00:00:00Z"

EVENT_KEY = ["snapshot_file", "event_id"]


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The odds archive in ``data_dir``, read with its explicit nested schema."""
    return read_table(spark, data_dir, "odds_snapshots")


def as_of_ts(as_of: str | dt.datetime):
    """A UTC instant given as ISO text (``...Z``) or a datetime."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.lit(as_of).try_cast("timestamp")


def apart_from_copies(spark: SparkSession, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive rows of the files that hold every event once, and those of the files
    with an event that was archived again.

    Only file names and event ids are compared.  The names found are written
    first: Spark then knows their size and, unless they are many, sends them to
    the rows, which stay where they are read."""
    counts = events.groupBy("snapshot_file", "id").agg(F.count(F.lit(1)).alias("n"))
    names = counts.where("n > 1").select(F.col("snapshot_file").alias("name")).distinct()
    copied = stage(spark, names, new_workspace(spark, "copied_files"))
    same = F.col("snapshot_file").eqNullSafe(F.col("name"))
    return events.join(copied, same, "left_anti"), events.join(copied, same, "left_semi")


def price_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quoted outcome with implied probability and decimal odds.  Quotes are
    many times the events, so only those of copied files are held to drop copies."""
    single, copied = apart_from_copies(spark, archive(spark, data_dir))
    return odds.price_conversion(single).union(odds.price_conversion(copied).distinct())


def bookmaker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin of each bookmaker's who-wins market of each archived event."""
    return odds.distinct_margins(archive(spark, data_dir))


def sharpest_bookmaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-margin who-wins market of each archived event."""
    return odds.sharpest_bookmaker(archive(spark, data_dir)).distinct()


def normalised(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Normalised rows of every archived event (copies removed), with
    ``extra`` archive columns carried along."""
    return odds.normalise_odds(archive(spark, data_dir), extra).distinct()


def normalise_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per archived event: favourite and underdog, prices,
    implied and margin-free probabilities, bookmaker and margin."""
    return normalised(spark, data_dir)


def odds_dropped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events that yield no normalised row, with the reason."""
    return odds.odds_dropped_events(archive(spark, data_dir)).distinct()


def odds_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole archive read with its explicit nested schema, one row per
    event of each snapshot, stamped with the snapshot time.  A file name that
    does not parse fails the job."""
    scanned = odds.snapshot_scan(archive(spark, data_dir))
    # Copies differ in their arrival only, so all else is the key: a hash
    # aggregate over flat rows, with nothing to sort.
    others = [c for c in scanned.columns if c != "received_at"]
    return scanned.groupBy(*others).agg(F.min("received_at").alias("received_at")).select(*scanned.columns)


def rows_to_store(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """The payload rows of ``raw``, once each, that the archive in ``folder`` lacks.

    Payloads are wide, so they are moved once and none is sorted to find copies:
    only rows of copied files are compared, and stored events are known by key."""
    key = ["snapshot_file", "id"]
    single, copied = apart_from_copies(spark, raw)
    once = single.union(copied.dropDuplicates(key)).repartition(*key)
    stamped = once.withColumn("snapshot_ts", odds.snapshot_time(F.col("snapshot_file"))).withColumn(
        "snapshot_date", utc_date(F.col("snapshot_ts"))
    )
    if not path_exists(spark, folder):
        return stamped
    # A copy has the same snapshot date: only these dates' keys are read.
    dates = [r[0] for r in raw.select(snapshot_date().alias("date")).distinct().collect()]
    held = spark.read.schema(stamped.schema).parquet(folder).where(F.col("snapshot_date").isin(dates)).select(*key)
    return stamped.join(held.hint("shuffle_hash"), key, "left_anti").select(*stamped.columns)


def write_archive(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Keep the payload rows as a history partitioned by snapshot date; each
    snapshot event is stored once, however often it is written.  One writer
    per archive is assumed."""
    rows = rows_to_store(spark, raw, folder)
    rows.write.mode("append").partitionBy("snapshot_date").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def snapshot_listing(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the archive partitioned by snapshot date and list every snapshot
    in time order with its event and row counts and arrival range.  The archive
    is kept below ``store_root`` across runs, or in a folder of this run."""
    raw = archive(spark, data_dir)
    write_archive(spark, raw, os.path.join(store_root or new_workspace(spark, "snapshot_listing"), "archive"))
    return odds.snapshot_listing(raw)


def newest_odds(events: DataFrame) -> DataFrame:
    """Normalised rows of the newest snapshot (by file-name time) that yields any.

    File names are listed newest first, and only the payloads of the first few
    are opened; more follow only while none of those has a usable price."""
    times = events.select("snapshot_file", odds.snapshot_time(F.col("snapshot_file"), strict=False).alias("at")).where(F.col("at").isNotNull())
    seen, step = None, 1
    while True:
        more = times if seen is None else times.where(F.col("at") < F.lit(seen))
        names = more.distinct().orderBy(F.col("at").desc()).limit(step).collect()
        rows = odds.normalise_odds(events.where(F.col("snapshot_file").isin([r["snapshot_file"] for r in names]))).distinct()
        if not names or rows.limit(1).count():
            return odds.latest_snapshot(rows).select(*odds.NORMALISED_COLUMNS)
        seen, step = names[-1]["at"], 4 * step


def no_odds(spark: SparkSession) -> DataFrame:
    """Current odds of an archive without any: no rows, the usual columns."""
    return odds.normalise_odds(spark.createDataFrame([], ODDS_SNAPSHOT_SCHEMA)).select(*odds.NORMALISED_COLUMNS)


def publish_current_odds(spark: SparkSession, rows: DataFrame, folder: str) -> int:
    """Overwrite the current-odds table and its headed 12-column CSV.  Empty
    input keeps whatever was published before.  Returns the rows published."""
    staged = stage(spark, rows, os.path.join(folder, "_staging_current"))
    n = count_rows(staged)
    if n:
        staged.write.mode("overwrite").parquet(os.path.join(folder, "current_odds"))
        write_csv(staged.select(*odds.CURRENT_ODDS_CSV_COLUMNS), os.path.join(folder, "current_odds_csv"))
    return n


def odds_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Odds refresh: normalise the archive, take the newest snapshot that
    yields rows, archive its payload, and publish it as the current odds.  The
    archive and the current odds are kept below ``store_root`` across runs, or in
    a folder of this run; a refresh without rows leaves the current odds as they
    were."""
    ws = store_root or new_workspace(spark, "odds_refresh")
    rows = newest_odds(archive(spark, data_dir))
    staged = stage(spark, rows, os.path.join(ws, "_refresh"))
    # The newest snapshot is one file (one per UTC second): a literal filter
    # on its name reaches the Parquet scan and skips other row groups.
    names = [r[0] for r in staged.select("snapshot_file").distinct().collect()]
    if names:
        payload = archive(spark, data_dir).where(F.col("snapshot_file").isin(names))
        write_archive(spark, payload, os.path.join(ws, "archive"))
    publish_current_odds(spark, staged, ws)
    path = os.path.join(ws, "current_odds")
    return spark.read.parquet(path) if path_exists(spark, path) else staged


def published_odds(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the current odds as a headed CSV file and answer from that file
    alone, as a reader without an odds feed does."""
    root = store_root or new_workspace(spark, "published_odds")
    odds_refresh(spark, data_dir, root)
    return read_current_odds_csv(spark, os.path.join(root, "current_odds_csv"))


def odds_archive_load(spark: SparkSession, data_dir: str, store_root: str | None = None, cut: str = "2025-02-01T00:00:00Z") -> DataFrame:
    """Load the odds snapshots into a lasting archive in two runs (what had
    arrived before ``cut``, then everything), each setting the current odds, and
    report per run and snapshot date what was added, skipped and stored."""
    root = store_root or new_workspace(spark, "odds_archive_load")
    folder, raw = os.path.join(root, "archive"), archive(spark, data_dir)
    reports = []
    for run, rows in enumerate((raw.where(F.col("received_at") < as_of_ts(cut)), raw), 1):
        held = spark.read.parquet(folder).groupBy("snapshot_date").count() if run > 1 or path_exists(spark, folder) else None
        held = stage(spark, held, os.path.join(root, f"_held_{run}")) if held is not None else None
        stored = write_archive(spark, rows, folder)
        publish_current_odds(spark, newest_odds(stored), root)
        given = rows.groupBy(utc_date(odds.snapshot_time(F.col("snapshot_file"))).alias("snapshot_date")).agg(F.count(F.lit(1)).alias("given"))
        after = stored.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("events_stored"))
        report = given.join(after, "snapshot_date")
        report = report.join(held.withColumnRenamed("count", "before"), "snapshot_date", "left") if held is not None else report.withColumn("before", F.lit(0))
        added = F.col("events_stored") - F.coalesce("before", F.lit(0))
        report = report.select(
            F.lit(run).alias("run"), "snapshot_date", added.alias("events_added"), (F.col("given") - added).alias("rows_skipped"), "events_stored"
        )
        # Written now: the next run changes the archive that it counts.
        reports.append(stage(spark, report, os.path.join(root, f"_report_{run}")))
    return reports[0].union(reports[1])


def arbitrage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the best prices across bookmakers guaranteed a profit."""
    return odds.arbitrage_windows(archive(spark, data_dir))


def concurrent_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of guaranteed profit on different bouts that shared a moment and
    so competed for the same money, each pair once."""
    folder = new_workspace(spark, "concurrent_arbitrage")
    periods = stage(spark, arbitrage_windows(spark, data_dir), os.path.join(folder, "periods"))
    pairs = overlapping_pairs(periods, "started_at", "ended_at", "event_id")
    a, b = F.col("earlier"), F.col("later")
    first = a["event_id"] < b["event_id"]
    one, two = F.when(first, a).otherwise(b), F.when(first, b).otherwise(a)
    return pairs.select(one.alias("one"), two.alias("two")).select(
        F.col("one.event_id").alias("event_id_1"), F.col("one.started_at").alias("started_at_1"),
        F.col("two.event_id").alias("event_id_2"), F.col("two.started_at").alias("started_at_2"),
        F.greatest("one.started_at", "two.started_at").alias("overlap_start"), F.least("one.ended_at", "two.ended_at").alias("overlap_end"),
        F.col("one.best_return").alias("return_1"), F.col("two.best_return").alias("return_2"),
    )


def snapshot_date(file_name: str = "snapshot_file"):
    return utc_date(odds.snapshot_time(F.col(file_name), strict=False))


def add_margin_days(spark: SparkSession, data_dir: str, root: str, dates: list[dt.date] | None = None) -> None:
    """Summarise the margins of snapshot dates into the store at ``root``, one
    row per bookmaker and date.  By default these are the archive's dates that
    the store lacks; only their snapshots are read.  A date given by name is
    worked out again, which takes in files that arrived late."""
    folder = os.path.join(root, "daily_margins")
    if dates is None:
        listed = archive(spark, data_dir).select(snapshot_date().alias("date")).where(F.col("date").isNotNull()).distinct()
        if path_exists(spark, folder):
            listed = listed.join(spark.read.parquet(folder).select("date").distinct(), "date", "left_anti")
        dates = [r["date"] for r in listed.collect()]
    if not dates:
        return
    # Names carry the date, so a range of names reaches the scan.
    name = F.col("snapshot_file")
    between = (name >= f"odds_{min(dates):%Y%m%d}") & (name < f"odds_{max(dates) + dt.timedelta(days=1):%Y%m%d}")
    events = archive(spark, data_dir).where(between & snapshot_date().isin(dates))
    rows = odds.distinct_margins(events).where("eligible").withColumn("date", snapshot_date())
    days = margins.daily_margins(rows)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(folder)


def margin_trend(spark: SparkSession, data_dir: str, days: int = 7, store_root: str | None = None) -> DataFrame:
    """Every bookmaker's margin over the ``days`` dates up to each date: markets
    and events priced, mean and median margin.  Answered from daily summaries
    kept below ``store_root`` (or in a folder of this run), to which new dates are
    added first."""
    root = store_root or new_workspace(spark, "margin_trend")
    add_margin_days(spark, data_dir, root)
    folder = os.path.join(root, "daily_margins")
    if not path_exists(spark, folder):
        return margins.margins_over_spans(margins.daily_margins(odds.bookmaker_margins(archive(spark, data_dir).limit(0)).withColumn("date", snapshot_date())), days)
    return margins.margins_over_spans(spark.read.parquet(folder), days)


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing market of every bout before it starts."""
    rows = normalised(spark, data_dir, extra=["home_team", "away_team"])
    return odds.closing_lines(rows)


def fresh_odds_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether the newest snapshot received by ``as_of`` is still fresh under
    the 30-minute odds lifetime.  No row when there is none."""
    return odds.fresh_snapshot(archive(spark, data_dir), as_of_ts(as_of))


def bookmaker_margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each bookmaker prices the who-wins market across the archive:
    events priced, mean and lowest margin, and how often it was sharpest."""
    return odds.bookmaker_margin_summary(
        bookmaker_margins(spark, data_dir), sharpest_bookmaker(spark, data_dir)
    )
