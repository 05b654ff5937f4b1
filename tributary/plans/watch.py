"""Watcher-event jobs: creations, listings at a time, missed creations, latency.

A directory watcher reports ``Creation``, ``Modification`` and ``Deletion``
events per path.  These jobs combine those events with the table of landed
files and the watched-folder settings, to answer which files an ingest
that trusts the watcher would read, and which it would lose.

``watched_folders`` is a settings table with one row per watched folder (it
does not grow with the data), so it is always broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.chunks import with_next
from tributary.sources.tables import read_table

CREATION = "Creation"
DELETION = "Deletion"

# The moment folder_listing_at reconstructs when none is given (UTC).
DEFAULT_LISTING_TIME = dt.datetime(2026, 12, 1, tzinfo=dt.UTC)


def collect_matching(events: DataFrame, change: str = CREATION) -> DataFrame:
    """Keep events of one kind (exact, case-sensitive) and project them to
    ``folder, path, observed_at``.  Works on batch and streaming frames."""
    return events.where(F.col("change") == change).select("folder", "path", "observed_at")


def started_watches(watched: DataFrame) -> DataFrame:
    """``folder, watch_started_at`` of folders whose watch has started."""
    return watched.where(F.col("watch_started_at").isNotNull()).select("folder", "watch_started_at")


def after_watch_start(events: DataFrame, watched: DataFrame) -> DataFrame:
    """Events in a watched folder strictly after its watch started.

    Folder names must match exactly.  Works on batch and streaming events;
    the watched folders are a small static table and are broadcast.
    """
    starts = F.broadcast(started_watches(watched))
    return events.join(starts, "folder").where(F.col("observed_at") > F.col("watch_started_at")).drop("watch_started_at")


def new_creations(events: DataFrame, watched: DataFrame) -> DataFrame:
    """Creation events in a watched folder strictly after its watch started."""
    return after_watch_start(collect_matching(events), watched)


def collect_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation events of folder_changes, as ``folder, path, observed_at``."""
    return collect_matching(read_table(spark, tables_dir, "folder_changes"))


def watch_directory_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct creations the watch reports, as one batch."""
    events = read_table(spark, tables_dir, "folder_changes")
    watched = read_table(spark, tables_dir, "watched_folders")
    return new_creations(events, watched).dropDuplicates(["folder", "path", "observed_at"])


def backfill_and_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file the ingest must read: each watched folder's listing at
    watch start plus the creations reported afterwards.

    ``folder, path, source, seen_at`` with source 'listing' or 'watch'.
    """
    watched = read_table(spark, tables_dir, "watched_folders")
    landed = read_table(spark, tables_dir, "landed_files", ["folder", "file_name", "landed_at"])
    starts = F.broadcast(started_watches(watched))
    listing = landed.join(starts, "folder").where(F.col("landed_at") <= F.col("watch_started_at")).select(
        "folder",
        F.concat(F.col("folder"), F.lit("/"), F.col("file_name")).alias("path"),
        F.lit("listing").alias("source"),
        F.col("landed_at").alias("seen_at"),
    )
    watch = watch_directory_batch(spark, tables_dir).select(
        "folder", "path", F.lit("watch").alias("source"), F.col("observed_at").alias("seen_at")
    )
    return listing.unionByName(watch)


def _latest_landing_per_name(landed: DataFrame) -> DataFrame:
    # Latest landing of each (folder, name): a partial aggregation, so a
    # name landing very many times is combined map-side.
    latest = landed.groupBy("folder", "file_name").agg(F.max(F.struct("landed_at", "file_id")).alias("_l"))
    return latest.select("folder", "file_name", F.col("_l.file_id").alias("file_id"), F.col("_l.landed_at").alias("landed_at"))


def folder_listing_at(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_LISTING_TIME) -> DataFrame:
    """What each folder held at time ``at``: ``folder, file_name, file_id, landed_at``.

    Per name, the latest landing at or before ``at`` (ties to the larger
    file_id), unless the watcher reported its deletion between that landing
    and ``at``.
    """
    landed = read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "landed_at"]).where(
        F.col("landed_at") <= F.lit(at)
    )
    latest = _latest_landing_per_name(landed).withColumn(
        "path", F.concat(F.col("folder"), F.lit("/"), F.col("file_name"))
    )
    deletions = (
        read_table(spark, tables_dir, "folder_changes", ["path", "change", "observed_at"])
        .where((F.col("change") == DELETION) & (F.col("observed_at") <= F.lit(at)))
        .select(F.col("path").alias("_dpath"), F.col("observed_at").alias("_deleted_at"))
    )
    gone = (F.col("path") == F.col("_dpath")) & (F.col("_deleted_at") >= F.col("landed_at"))
    return latest.join(deletions, gone, "left_anti").select("folder", "file_name", "file_id", "landed_at")


def next_landing(landed: DataFrame) -> DataFrame:
    """Add ``next_landed_at``: the next landing of the same folder and name."""
    following = with_next(landed, ["folder", "file_name"], ["landed_at", "file_id"], "_next")
    return following.withColumn("next_landed_at", F.col("_next.landed_at")).drop("_next")


LANDED, CHANGED = 0, 1


def with_next_event(landed: DataFrame, events: DataFrame, change: str) -> DataFrame:
    """Add ``next``: what happens next under each landed file's folder and name.

    That is the next landing (``next.kind`` is ``LANDED``) or the first event of
    kind ``change`` at or after this landing (``CHANGED``), whichever is first, at
    ``next.at``.  Events follow the landings of the same moment.  Both are put in
    one order and read once, so a name that lands or changes very often costs no
    more than others.
    """
    name = F.substring_index("path", "/", -1)
    changes = events.where(F.col("change") == change).select(
        F.expr("left(path, length(path) - length(substring_index(path, '/', -1)) - 1)").alias("folder"),
        name.alias("file_name"), F.col("observed_at").alias("at"), F.lit(CHANGED).alias("kind"),
    )
    rows = landed.withColumns({"at": F.col("landed_at"), "kind": F.lit(LANDED)}).unionByName(changes, allowMissingColumns=True)
    following = with_next(rows, ["folder", "file_name"], ["at", "kind", "file_id"], "next")
    return following.where(F.col("kind") == LANDED).drop("at", "kind")


def _reported_new_files(spark: SparkSession, tables_dir: str, watched: DataFrame) -> DataFrame:
    """New files of watched folders with ``reported_at``, the first creation event
    between their landing and the next landing of the same name."""
    landed = read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "landed_at"])
    starts = F.broadcast(started_watches(watched))
    # The landing after a new file's is new as well, so only new files need
    # to be put in order.
    new = landed.join(starts, "folder").where(F.col("landed_at") > F.col("watch_started_at")).drop("watch_started_at")
    new = with_next_event(new, read_table(spark, tables_dir, "folder_changes"), CREATION)
    return new.withColumn("reported_at", F.when(F.col("next.kind") == CHANGED, F.col("next.at"))).drop("next")


def missed_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New files in watched folders that the watcher never reported.

    A file is new when it landed strictly after its folder's watch started;
    it is missed when no Creation event for its path falls between its
    landing (inclusive) and the next landing of the same name (exclusive).
    """
    new = _reported_new_files(spark, tables_dir, read_table(spark, tables_dir, "watched_folders"))
    return new.where(F.col("reported_at").isNull()).select("file_id", "folder", "file_name", "landed_at")


def creation_latency(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """How long after landing the watcher reported each watched folder's new files.

    A new file's delay is the time from its landing to the first Creation
    event that reports it (as in ``missed_creations``), in milliseconds.
    One row per watched folder with new files: ``folder, poll_interval_ms,
    n_new, n_reported, n_missed, p50_ms, p95_ms, max_ms``.  The
    percentiles are ``percentile_approx`` with ``accuracy``: per folder a
    sketch of bounded size is merged map-side, so a folder holding a large
    share of the files is never collected into one task.
    """
    watched = read_table(spark, tables_dir, "watched_folders")
    per_file = _reported_new_files(spark, tables_dir, watched)
    delay = (F.unix_micros("reported_at") - F.unix_micros("landed_at")) / 1000.0
    per_folder = per_file.withColumn("delay_ms", delay).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_new"),
        F.count("delay_ms").alias("n_reported"),
        F.percentile_approx("delay_ms", [0.5, 0.95], accuracy).alias("_p"),
        F.max("delay_ms").alias("max_ms"),
    )
    polls = F.broadcast(watched.select("folder", "poll_interval_ms"))
    return per_folder.join(polls, "folder").select(
        "folder",
        "poll_interval_ms",
        "n_new",
        "n_reported",
        (F.col("n_new") - F.col("n_reported")).alias("n_missed"),
        F.get("_p", 0).alias("p50_ms"),
        F.get("_p", 1).alias("p95_ms"),
        "max_ms",
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB; each table is a view under its own name).

# Creation events projected to their path.
CREATION_EVENTS_SQL = "SELECT folder, path, observed_at FROM folder_changes WHERE change = 'Creation'"

# Distinct creations in watched folders after the watch started.
WATCHED_CREATIONS_SQL = """
SELECT DISTINCT c.folder, c.path, c.observed_at
FROM folder_changes c JOIN watched_folders w ON c.folder = w.folder
WHERE c.change = 'Creation' AND w.watch_started_at IS NOT NULL AND c.observed_at > w.watch_started_at
"""

# The listing at watch start plus the creations afterwards.
BACKFILL_AND_WATCH_SQL = f"""
SELECT l.folder, l.folder || '/' || l.file_name AS path, 'listing' AS source, l.landed_at AS seen_at
FROM landed_files l JOIN watched_folders w ON l.folder = w.folder
WHERE w.watch_started_at IS NOT NULL AND l.landed_at <= w.watch_started_at
UNION ALL
SELECT folder, path, 'watch' AS source, observed_at AS seen_at FROM ({WATCHED_CREATIONS_SQL})
"""

# What each folder held at 2026-12-01 00:00 UTC (the default moment).
FOLDER_LISTING_AT_SQL = """
WITH latest AS (
  SELECT folder, file_name, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at
  FROM landed_files WHERE landed_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY folder, file_name)
SELECT l.folder, l.file_name, l.file_id, l.landed_at FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM folder_changes c
  WHERE c.change = 'Deletion' AND c.path = l.folder || '/' || l.file_name
    AND c.observed_at >= l.landed_at AND c.observed_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00')
"""

# New files in watched folders with no creation event before the name's
# next landing.
MISSED_CREATIONS_SQL = """
WITH new_files AS (
  SELECT l.file_id, l.folder, l.file_name, l.landed_at,
         lead(l.landed_at) OVER (PARTITION BY l.folder, l.file_name ORDER BY l.landed_at, l.file_id) AS next_landed_at
  FROM landed_files l)
SELECT n.file_id, n.folder, n.file_name, n.landed_at
FROM new_files n JOIN watched_folders w ON n.folder = w.folder
WHERE w.watch_started_at IS NOT NULL AND n.landed_at > w.watch_started_at
  AND NOT EXISTS (
    SELECT 1 FROM folder_changes c
    WHERE c.change = 'Creation' AND c.path = n.folder || '/' || n.file_name
      AND c.observed_at >= n.landed_at AND (n.next_landed_at IS NULL OR c.observed_at < n.next_landed_at))
"""
