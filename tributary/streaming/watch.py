"""The watcher's creations as a stream, each reported once.

Watcher events arrive as a stream of ``observed_at, folder, path, change``.
The stream keeps Creation events in watched folders that come after the
watch started, and drops exact repeats of an event with streaming
deduplication on ``(folder, path, observed_at)``.  Without a watermark the
deduplication state keeps every distinct event; when the source's disorder
is known to be bounded, pass ``max_disorder`` to bound the state instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.watch import new_creations
from tributary.streaming.people import _trigger, pinned_watch_starts, start_with_state_partitions


def watched_creations(events_stream: DataFrame, starts: DataFrame, max_disorder: str | None = None) -> DataFrame:
    """Distinct new creations of a watcher-event stream."""
    created = new_creations(events_stream, starts)
    if max_disorder:
        created = created.withWatermark("observed_at", max_disorder)
    return created.dropDuplicates(["folder", "path", "observed_at"])


def start_watch_directory(
    events_stream: DataFrame,
    watched: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_disorder: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream new creations in watched folders to a Parquet table, exactly once.

    Watch start times are pinned beside the checkpoint on first start.
    ``state_partitions`` sets the deduplication state's partition count on
    the first start.
    """
    spark = events_stream.sparkSession
    starts = pinned_watch_starts(spark, watched, checkpoint_path.rstrip("/") + "_watch_starts")
    rows = watched_creations(events_stream, starts, max_disorder)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    return start_with_state_partitions(lambda: _trigger(writer, trigger).start(output_path), spark, state_partitions)
