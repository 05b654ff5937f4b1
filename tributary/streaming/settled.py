"""Changed files as a stream, each released once it has stopped changing.

A file that is still being written causes one watcher event after another.
Events of a path that follow each other closely are one burst, and the file is
ready to read when its burst is over.  The stream's state holds open bursts
only: those that settle are released and forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.watch import CREATION, DELETION, after_watch_start
from tributary.streaming.people import _trigger, pinned_watch_starts, start_with_state_partitions


def settled_files(events_stream: DataFrame, starts: DataFrame, quiet: str = "10 seconds", max_disorder: str = "1 minute") -> DataFrame:
    """``folder, path, first_at, last_at, n_events, is_new`` of each settled burst.

    Events at most ``quiet`` apart belong to one burst, and exact repeats count
    once.  A burst that ends with the file's deletion gives no row.  Events may
    come up to ``max_disorder`` late; later ones are dropped.  A burst is released
    when an event of any folder is later than its end by more than that.
    """
    # The millisecond keeps a burst open for an event that is exactly so late.
    events = after_watch_start(events_stream.withWatermark("observed_at", f"{max_disorder} 1 millisecond"), starts)
    distinct = events.dropDuplicates(["folder", "path", "observed_at", "change"])
    burst = F.session_window("observed_at", quiet)
    last = F.max(F.struct("observed_at", (F.col("change") == DELETION).alias("deleted")))
    bursts = distinct.groupBy("folder", "path", burst).agg(
        F.min("observed_at").alias("first_at"),
        last.alias("last"),
        F.count(F.lit(1)).alias("n_events"),
        F.bool_or(F.col("change") == CREATION).alias("is_new"),
    )
    return bursts.where(~F.col("last.deleted")).select(
        "folder", "path", "first_at", F.col("last.observed_at").alias("last_at"), "n_events", "is_new"
    )


def start_settled_files(
    events_stream: DataFrame,
    watched: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    quiet: str = "10 seconds",
    max_disorder: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the settled files of watched folders to a Parquet table, each once across restarts."""
    starts = pinned_watch_starts(events_stream.sparkSession, watched, checkpoint_path.rstrip("/") + "_watch_starts")
    rows = settled_files(events_stream, starts, quiet, max_disorder)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    return start_with_state_partitions(lambda: _trigger(writer, trigger).start(output_path), events_stream.sparkSession, state_partitions)
