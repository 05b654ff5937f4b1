"""File-level jobs over the landed-files table: listings and CSV reports.

Each landed file is one row, and per-file facts (size, encoding, header,
counts of records by outcome) are computed within that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.csv import decode_utf8, is_utf8, join_fields, split_fields, split_records
from tributary.operators.people import file_outcomes
from tributary.session import reliable_checkpoint
from tributary.sources.tables import read_table, spread_scan


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with its byte size and mtime; nothing filtered out
    (hidden names, zero-byte files, other extensions and re-landed names
    all listed)."""
    lf = read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "content", "modified_at"])
    return lf.select(
        "file_id",
        "folder",
        "file_name",
        F.octet_length("content").cast("long").alias("n_bytes"),
        "modified_at",
    )


def changed_after_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files modified strictly after they landed: an ingest that reads each
    file once will not see those later changes."""
    lf = read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "landed_at", "modified_at"])
    return lf.where(F.col("modified_at") > F.col("landed_at"))


def _file_headers(lf: DataFrame) -> DataFrame:
    records = split_records(decode_utf8(F.col("content")))
    staged = lf.select("file_id", "folder", "file_name", "content", records.alias("_records"))
    header = split_fields(F.get("_records", 0))
    return staged.select(
        "file_id",
        "folder",
        "file_name",
        is_utf8(F.col("content")).alias("utf8_ok"),
        header.alias("_header"),
        F.greatest(F.size("_records") - 1, F.lit(0)).cast("long").alias("n_records"),
    )


def csv_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each landed file: ``utf8_ok, header, has_name, has_age,
    n_records, n_bad``.

    ``header`` is record 0's fields joined with ',' (null when the file has
    no records); ``n_bad`` counts data records that the quarantine ETL
    rejects.  Everything is found within the file's own row: one pass over
    the content and no shuffle.
    """
    lf = spread_scan(read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "content"]))
    staged = lf.withColumn("utf8_ok", is_utf8(F.col("content")))
    return file_outcomes(staged, keep=("file_id", "folder", "file_name", "utf8_ok")).select(
        "file_id",
        "folder",
        "file_name",
        "utf8_ok",
        join_fields(F.col("header")).alias("header"),
        F.coalesce(F.array_contains("header", "name"), F.lit(False)).alias("has_name"),
        F.coalesce(F.array_contains("header", "age"), F.lit(False)).alias("has_age"),
        "n_records",
        "n_bad",
    )


def header_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CSV headers across all files: ``header, n_files, n_records``.

    Headers compare exactly (case, spaces, Unicode); files with no records
    are left out.
    """
    lf = spread_scan(read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name", "content"]))
    heads = _file_headers(lf).where(F.col("_header").isNotNull())
    return heads.groupBy(join_fields(F.col("_header")).alias("header")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_records").cast("long").alias("n_records")
    )


def repeated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bytes repeat another file's: ``file_id, first_file_id, copies``.

    Files are grouped by content, compared as SHA-256 digest plus length so
    that only 40 bytes per file are shuffled, never the content.  The first
    file is the earliest landing (ties to the smaller id).  Grouping is a
    partial aggregation, so a group holding a large share of all files is
    combined map-side; the join back is one row per group.
    """
    lf = spread_scan(read_table(spark, tables_dir, "landed_files", ["file_id", "content", "landed_at"]))
    # The content is read and hashed once; the 60-byte rows are kept in the
    # checkpoint folder for the grouping and the join back.
    keyed = reliable_checkpoint(
        lf.where(F.octet_length("content") > 0).select(
            "file_id",
            "landed_at",
            F.sha2(F.col("content"), 256).alias("_digest"),
            F.octet_length("content").alias("_len"),
        )
    )
    groups = (
        keyed.groupBy("_digest", "_len")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("landed_at", "file_id")).alias("_first"))
        .where(F.col("copies") >= 2)
    )
    return keyed.join(groups, ["_digest", "_len"]).select(
        "file_id", F.col("_first.file_id").alias("first_file_id"), F.col("copies").cast("long")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB; each table is a view under its own name).

# Every landed file with its size and mtime.
FILE_LISTING_SQL = """
SELECT file_id, folder, file_name, octet_length(content) AS n_bytes, modified_at FROM landed_files
"""

# Files whose mtime is later than their landing.
CHANGED_AFTER_LANDING_SQL = """
SELECT file_id, folder, file_name, landed_at, modified_at FROM landed_files WHERE modified_at > landed_at
"""

# Members of groups of byte-identical non-empty files, with the group's
# first landing and size.
REPEATED_FILES_SQL = """
WITH g AS (
  SELECT content, count(*) AS copies, arg_min(file_id, (landed_at, file_id)) AS first_file_id
  FROM landed_files WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) >= 2)
SELECT f.file_id, g.first_file_id, g.copies FROM landed_files f JOIN g ON f.content = g.content
"""
