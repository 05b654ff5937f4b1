"""CSV people jobs: strict ETL, quarantine ETL, per-file views and reports.

Each public ``*(spark, tables_dir, ...)`` function is a whole job over the
tables in ``tables_dir``.  They share one per-record result,
``people_outcomes``: every data record with its decoded person or its error.
Jobs that must write do so into a folder under the session's shared
checkpoint folder (or a path the caller gives) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.csv import decode_utf8, first_record, join_fields, split_fields
from tributary.functions.people import record_line
from tributary.operators import csv_records as recs
from tributary.operators.chunks import ordinal_in_chunks, with_ordinal
from tributary.operators.people import (
    PEOPLE_COLUMNS,
    QUARANTINE_COLUMNS,
    decode_records as decode_records_op,
    file_outcomes,
    people_outcomes,
    valid_people,
)
from tributary.session import SMALL_FILES, UNSORTED_WRITES, preferred_settings, work_dir
from tributary.sinks.text import replace_ordered_text
from tributary.sources.files import read_directory
from tributary.sources.tables import read_if_present, read_table, spread_scan

# The folder the strict job reads when none is given.
DEFAULT_STRICT_FOLDER = "/srv/landing/people/verified"
# The folder concat_files expands when none is given (the busiest one).
DEFAULT_CONCAT_FOLDER = "/srv/landing/people/main"
# Incremental window used when none is given: (T1, T2], in UTC.
DEFAULT_WINDOW = (dt.datetime(2026, 11, 1, tzinfo=dt.UTC), dt.datetime(2026, 12, 1, tzinfo=dt.UTC))


def landed_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The landed files with their contents, of one folder or of all."""
    landed = read_table(
        spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "content", "landed_at"]
    )
    if folder is not None:
        # Filtering before spreading keeps the filter in the Parquet scan.
        landed = landed.where(F.col("folder") == folder)
    return spread_scan(landed)


# ---------------------------------------------------------------------------
# Record views.


def csv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file cut into CSV records of unquoted fields, header
    included: ``file_id, record_no, fields``."""
    return recs.csv_fields(landed_files(spark, tables_dir))


def csv_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record keyed by its own file's header:
    ``file_id, record_no, key, value``."""
    return recs.csv_header_map(landed_files(spark, tables_dir))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record decoded to ``name, age`` with its first error."""
    return decode_records_op(landed_files(spark, tables_dir))


def concat_files(spark: SparkSession, tables_dir: str, folder: str = DEFAULT_CONCAT_FOLDER) -> DataFrame:
    """One folder's files expanded to their data records, file after file.

    ``ordinal`` numbers the rows 1..N: each file's records form one
    contiguous block in record order, files in (landed_at, file_id) order.
    """
    landed = landed_files(spark, tables_dir, folder)
    data = recs.csv_data_records(landed, keep=("file_id", "landed_at"))
    numbered = with_ordinal(
        data.select("file_id", "landed_at", "record_no", "fields"),
        ["landed_at", "file_id", "record_no"],
        materialize_input=True,
    )
    return numbered.select("file_id", "record_no", "fields", "ordinal")


# ---------------------------------------------------------------------------
# ETL jobs.

OUTCOME = "outcome"


def outcome_rows(outcomes: DataFrame, extra: tuple = ()) -> DataFrame:
    """People and quarantine rows in one frame, tagged by ``outcome``.

    Writing this once, partitioned by ``outcome``, produces the people table
    (``outcome=valid``) and the quarantine table (``outcome=quarantine``)
    from a single pass over the input.  ``extra`` names further columns to keep.
    """
    bad = F.col("error").isNotNull()
    return outcomes.select(
        *PEOPLE_COLUMNS,
        *extra,
        "error",
        F.when(bad, F.col("fields")).alias("fields"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")).alias(OUTCOME),
    )


def write_outcomes(outcomes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write people and quarantine tables under ``path`` in one job."""
    with preferred_settings(outcomes.sparkSession, UNSORTED_WRITES):
        outcome_rows(outcomes).write.mode(mode).partitionBy(OUTCOME).parquet(path)


# Schema of the table write_outcomes (and the ingest streams) write.
OUTCOME_DDL = (
    "folder string, file_id bigint, file_name string, record_no bigint, first_name string, "
    "last_name string, age int, error string, fields array<string>, outcome string"
)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """The people table written by ``write_outcomes`` (or a stream); the
    outcome partition is pruned, so quarantine files are not read."""
    df = spark.read.schema(OUTCOME_DDL).parquet(path)
    return df.where(F.col(OUTCOME) == "valid").select(*PEOPLE_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``write_outcomes`` (or a stream)."""
    df = spark.read.schema(OUTCOME_DDL).parquet(path)
    return df.where(F.col(OUTCOME) == "quarantine").select(*QUARANTINE_COLUMNS)


def strict_people(landed: DataFrame) -> DataFrame:
    """People rows of ``landed``, failing the job on any invalid record.

    The guard sits in a filter, so it is evaluated for every record even
    when only a count is asked for; the first task to meet an invalid
    record aborts the job with the record's file, number and error.
    """
    outcomes = people_outcomes(landed)
    guard = F.assert_true(
        F.col("error").isNull(),
        F.concat(
            F.lit("invalid record: file_id="),
            F.col("file_id").cast("string"),
            F.lit(" record_no="),
            F.col("record_no").cast("string"),
            F.lit(" error="),
            F.coalesce(F.col("error"), F.lit("")),
        ),
    )
    return outcomes.where(guard.isNull()).select("first_name", "last_name", "age")


def run_strict_etl(landed: DataFrame, output_path: str) -> None:
    """Write the strict ETL's people rows to a new folder ``output_path``.

    Any invalid record aborts the write job, and the commit protocol then
    leaves no rows behind: either every record passed and all rows are
    written, or nothing is.
    """
    strict_people(landed).write.mode("errorifexists").parquet(output_path)


def csv_people_etl(spark: SparkSession, tables_dir: str, folder: str = DEFAULT_STRICT_FOLDER) -> DataFrame:
    """Flagship: one folder's CSV files, read by their own headers, decoded
    strictly and split into ``first_name, last_name, age``.

    Any invalid record fails the run; otherwise the rows are written to a
    new table under the checkpoint folder and returned from there.
    """
    landed = landed_files(spark, tables_dir, folder)
    out = work_dir(spark, "csv_people_etl")
    run_strict_etl(landed, out)
    return spark.read.parquet(out)


def csv_people_etl_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed files to people rows; invalid records go to quarantine.

    Writes both tables in one job and returns the people table.
    """
    out = work_dir(spark, "csv_people_etl_quarantine")
    write_outcomes(people_outcomes(landed_files(spark, tables_dir)), out)
    return read_people(spark, out)


def directory_people_etl(
    spark: SparkSession,
    landing_dir: str,
    output_path: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """The quarantine ETL straight from a landing directory.

    Every file under ``landing_dir`` (subfolders included, optionally only
    names matching ``glob``) is read through Spark's ``binaryFile`` source,
    so files are spread over tasks by the file listing, and each is cut by
    its own header.  People and quarantine tables are written under
    ``output_path`` in one pass; returns the people rows.  Spark's listing
    skips names that start with ``_`` or ``.``.
    """
    landed = spread_scan(read_directory(spark, landing_dir, glob=glob, recursive=True))
    out = output_path or work_dir(spark, "directory_people_etl")
    with preferred_settings(spark, SMALL_FILES):
        write_outcomes(people_outcomes(landed), out)
    return read_people(spark, out)


def csv_people_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine side of the quarantine ETL, as its own result:
    ``folder, file_id, file_name, record_no, error, fields`` for every data
    record that fails decoding or name splitting, for review or replay."""
    out = work_dir(spark, "csv_people_quarantine")
    write_outcomes(people_outcomes(landed_files(spark, tables_dir)), out)
    return read_quarantine(spark, out)


def declared_header_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the declared-header mode rejects whole: ``file_id, header``
    for every file with records whose header is not exactly ``name,age``."""
    return rejected_files(landed_files(spark, tables_dir))


WINDOWS_DDL = "window_start timestamp, next_start timestamp, run string"


def _recorded_windows(spark: SparkSession, out: str) -> DataFrame:
    """The window log at ``out``: one row per completed run; empty when no
    run has completed yet."""
    log = read_if_present(spark, f"{out}/windows", WINDOWS_DDL)
    return spark.createDataFrame([], WINDOWS_DDL) if log is None else log


def csv_people_incremental(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = DEFAULT_WINDOW[0],
    end: dt.datetime = DEFAULT_WINDOW[1],
    output_path: str | None = None,
) -> DataFrame:
    """Files that landed in the window ``(start, end]`` to people rows.

    Adds this window's people/quarantine tables under ``output_path`` and
    records the window in a log there, whose latest end is the start of the
    next window; consecutive windows cover each file exactly once.  Returns
    this window's people rows.

    Each run writes a folder of its own and nothing is ever deleted.  A
    window already in the log is not read again: its recorded run is
    returned.  A window that overlaps a recorded one in part is refused, as
    its files would be there twice.  A run that failed before reaching the log left a folder
    that the log does not name; ``read_incremental_people`` ignores it.
    """
    out = output_path or work_dir(spark, "csv_people_incremental")
    same = (F.col("window_start") == F.lit(start)) & (F.col("next_start") == F.lit(end))
    overlapping = _recorded_windows(spark, out).where((F.col("window_start") < F.lit(end)) & (F.col("next_start") > F.lit(start)))
    done = overlapping.select("*", same.alias("same")).orderBy(F.desc("same")).first()
    if done is not None:
        if not done["same"]:
            raise ValueError(f"window ({start}, {end}] overlaps the recorded one ({done['window_start']}, {done['next_start']}]")
        return read_people(spark, f"{out}/tables/{done['run']}")
    landed = spread_scan(
        read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "content", "landed_at"]).where(
            (F.col("landed_at") > F.lit(start)) & (F.col("landed_at") <= F.lit(end))
        )
    )
    window_id = f"{start:%Y-%m-%dT%H%M%S.%f}_{end:%Y-%m-%dT%H%M%S.%f}"
    run = f"window={window_id}/run={uuid.uuid4().hex}"
    batch = f"{out}/tables/{run}"
    write_outcomes(people_outcomes(landed), batch)
    spark.createDataFrame([(start, end, run)], WINDOWS_DDL).write.mode("append").parquet(f"{out}/windows")
    return read_people(spark, batch)


def read_incremental_people(spark: SparkSession, output_path: str) -> DataFrame:
    """The people rows of every window recorded at ``output_path``, one run
    per window (runs that never reached the log are left out)."""
    runs = _recorded_windows(spark, output_path).select(
        F.regexp_extract("run", r"window=([^/]*)/", 1).alias("window"),
        F.regexp_extract("run", r"run=(.*)\z", 1).alias("run"),
    )
    tables = spark.read.schema(OUTCOME_DDL + ", window string, run string").option(
        "basePath", f"{output_path}/tables"
    ).parquet(f"{output_path}/tables")
    people_rows = tables.where(F.col(OUTCOME) == "valid")
    return people_rows.join(F.broadcast(runs), ["window", "run"], "left_semi").select(*PEOPLE_COLUMNS)


def next_window_start(spark: SparkSession, output_path: str):
    """Where the next incremental run starts: the latest recorded window end."""
    return _recorded_windows(spark, output_path).agg(F.max("next_start")).first()[0]


def csv_people_declared_header(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fast mode for callers who declare the columns ``name,age``.

    Files whose header is exactly ``name``,``age`` are read by position
    (field 1 the name, field 2 the age); any other header rejects the file
    whole.  One pass over the files writes one table under ``output_path``
    partitioned by outcome: people (``valid``), quarantine and the rejected
    files (``rejected``: file_id and header, see ``read_rejected``).  Each
    file's content is read once.  Returns the people rows.
    """
    rows = declared_header_rows(landed_files(spark, tables_dir))
    out = output_path or work_dir(spark, "csv_people_declared_header")
    rows.write.mode("errorifexists").partitionBy(OUTCOME).parquet(out)
    return read_people(spark, out)


def declared_header_rows(landed: DataFrame) -> DataFrame:
    """The declared-header outcomes of ``landed`` in one frame: the columns
    of ``outcome_rows`` plus ``header``, with ``outcome`` 'valid',
    'quarantine' or 'rejected' (one row per rejected file, carrying its
    header text).  A file's header is tested first, and only accepted files are
    cut into records."""
    from tributary.operators.people import decode_fields, split_people

    declared = F.array(F.lit("name"), F.lit("age"))
    records = recs.csv_records_with_header(landed, declared=declared)
    accepted = F.coalesce(F.col("header") == declared, F.lit(False))
    # The data records of accepted files, and the header record of the others.
    kept = records.where(F.when(accepted, F.col("record_no") >= 1).otherwise(F.col("record_no") == 0))
    # Reading by position is reading under the declared header.
    staged = kept.withColumns(
        {"_accepted": accepted, "_header_text": join_fields(F.col("header")), "header": declared}
    )
    decoded = split_people(decode_fields(staged))
    ok = F.col("_accepted")
    valid = ok & F.col("error").isNull()
    return decoded.select(
        "folder",
        "file_id",
        "file_name",
        F.when(ok, F.col("record_no")).alias("record_no"),
        F.when(valid, F.col("first_name")).alias("first_name"),
        F.when(valid, F.col("last_name")).alias("last_name"),
        F.when(valid, F.col("age")).alias("age"),
        F.when(ok, F.col("error")).alias("error"),
        F.when(ok & F.col("error").isNotNull(), F.col("fields")).alias("fields"),
        F.when(~ok, F.col("_header_text")).alias("header"),
        F.when(~ok, F.lit("rejected"))
        .when(F.col("error").isNull(), F.lit("valid"))
        .otherwise(F.lit("quarantine"))
        .alias(OUTCOME),
    )


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The rejected files written by ``csv_people_declared_header``:
    ``file_id, header``."""
    df = spark.read.schema("file_id bigint, header string, outcome string").parquet(path)
    return df.where(F.col(OUTCOME) == "rejected").select("file_id", "header")


def rejected_files(landed: DataFrame) -> DataFrame:
    """Files with records whose header is not exactly ``name,age``:
    ``file_id, header`` (the header's fields joined with ',')."""
    heads = (
        landed.select("file_id", first_record(decode_utf8(F.col("content"))).alias("_first"))
        .where(F.col("_first") != "")
        .select("file_id", split_fields(F.col("_first")).alias("h"))
    )
    return heads.where(F.col("h") != F.array(F.lit("name"), F.lit("age"))).select(
        "file_id", join_fields(F.col("h")).alias("header")
    )


def csv_people_to_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Each folder's valid people as ordered ``GoodRecord(first,last,age)``
    lines: ``folder, line_no, line``.

    Lines are ordered by landed_at, file_id, record_no within a folder.
    One text folder per landing folder is written, with the lines in
    ``line_no`` order.  Together they replace the text of an earlier run at
    ``output_path`` (a new folder under the checkpoint folder, if not given);
    ``sinks.current_text`` tells where they are.
    """
    outcomes = people_outcomes(landed_files(spark, tables_dir))
    valid = outcomes.where(F.col("error").isNull()).select(
        "folder",
        "landed_at",
        "file_id",
        "record_no",
        record_line(F.col("first_name"), F.col("last_name"), F.col("age")).alias("line"),
    )
    numbered, in_chunks = ordinal_in_chunks(
        valid, ["landed_at", "file_id", "record_no"], name="line_no", within=["folder"], materialize_input=True
    )
    lines = numbered.select("folder", "line_no", "line")
    out = output_path or work_dir(spark, "csv_people_to_text")
    # Numbered lines still in their ordered chunks are written without a
    # second range shuffle.
    replace_ordered_text(lines, ["folder", "line_no"], "line", out, by_folder="folder", in_order=in_chunks)
    return lines


# ---------------------------------------------------------------------------
# Reports.


def strict_folder_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: would the strict job pass, and where does it first fail?

    ``folder, n_files, n_records, ok, first_bad_file_id,
    first_bad_record_no, first_error``; the first bad record is the earliest
    by (landed_at, file_id, record_no).
    """
    bad = F.struct("landed_at", "file_id", "first_bad")
    per_folder = (
        file_outcomes(landed_files(spark, tables_dir))
        .groupBy("folder")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.min(F.when(F.col("first_bad").isNotNull(), bad)).alias("_first"),
        )
    )
    return per_folder.select(
        "folder",
        "n_files",
        "n_records",
        F.col("_first").isNull().alias("ok"),
        F.col("_first.file_id").alias("first_bad_file_id"),
        F.col("_first.first_bad.record_no").alias("first_bad_record_no"),
        F.col("_first.first_bad.error").alias("first_error"),
    )


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records per folder and error: ``folder, error, n_records, n_files``."""
    outcomes = people_outcomes(landed_files(spark, tables_dir))
    # Counting per file first needs no distinct aggregate: a file's records
    # are cut in one task, so this step combines to one row per file and
    # error before any shuffle.
    per_file = (
        outcomes.where(F.col("error").isNotNull())
        .groupBy("folder", "error", "file_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_file.groupBy("folder", "error").agg(
        F.sum("_n").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_files")
    )
