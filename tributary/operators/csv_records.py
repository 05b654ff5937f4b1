"""CSV files to records, fields and header-keyed values.

All of these take a landed-files frame (see ``tributary.sources.files``)
and work file by file inside the scan's tasks: the bytes of one file are
decoded, cut into records with JVM regular expressions and exploded, so no
shuffle is needed and every file's records keep their order as
``record_no`` (0 is the header, data records count 1, 2, 3...).  They work
the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.csv import decode_utf8, first_record, split_fields, split_records

FILE_KEYS = ("file_id", "folder", "file_name", "landed_at")


def _records_array(landed: DataFrame, keep) -> DataFrame:
    return landed.select(*keep, split_records(decode_utf8(F.col("content"))).alias("_records"))


def _explode_fields(df: DataFrame, keep) -> DataFrame:
    # The generator itself yields each record's fields, so filters that later
    # jobs put on decoded values reference generated columns and are never
    # rewritten into copies of the field-cutting expression.  The outer form
    # keeps the optimizer from inferring "array is not empty" filters that it
    # would push below the projection and evaluate a second time.
    return df.select(
        *keep,
        F.posexplode_outer(F.transform("_records", split_fields)).alias("record_no", "fields"),
    ).where(F.col("record_no").isNotNull())


def csv_records(landed: DataFrame, keep=FILE_KEYS) -> DataFrame:
    """Every record of every file, header included.

    Columns: ``keep..., record_no bigint, fields array<string>``.
    Zero-byte files give no rows.
    """
    exploded = _explode_fields(_records_array(landed, keep), keep)
    return exploded.select(*keep, F.col("record_no").cast("long").alias("record_no"), "fields")


def csv_fields(landed: DataFrame) -> DataFrame:
    """``file_id, record_no, fields`` for every record, header included."""
    return csv_records(landed, keep=("file_id",))


def csv_records_with_header(landed: DataFrame, keep=FILE_KEYS, declared: Column | None = None) -> DataFrame:
    """Every record, header included (``record_no`` 0), each carrying its
    own file's header.

    Columns: ``keep..., header array<string>, record_no bigint,
    fields array<string>``.  The header is cut once per file, before the
    records are exploded.  With ``declared``, files with any other header give
    their header record alone, and their other records are never cut.
    """
    if declared is None:
        recs = _records_array(landed, keep)
        with_header = recs.select(*keep, "_records", split_fields(F.get("_records", 0)).alias("header"))
    else:
        texts = landed.select(*keep, decode_utf8(F.col("content")).alias("_text"))
        texts = texts.select(*keep, "_text", first_record(F.col("_text")).alias("_first")).where(F.col("_first") != "")
        heads = texts.select(*keep, "_text", "_first", split_fields(F.col("_first")).alias("header"))
        records = F.when(F.col("header") == declared, split_records(F.col("_text"))).otherwise(F.array("_first"))
        with_header = heads.select(*keep, "header", records.alias("_records"))
    exploded = _explode_fields(with_header, [*keep, "header"])
    return exploded.select(*keep, "header", F.col("record_no").cast("long").alias("record_no"), "fields")


def csv_data_records(landed: DataFrame, keep=FILE_KEYS) -> DataFrame:
    """Data records (record_no >= 1), each carrying its own file's header:
    ``keep..., header, record_no, fields``."""
    return csv_records_with_header(landed, keep).where(F.col("record_no") >= 1)


def _bound_width(header: Column, fields: Column) -> Column:
    # Header positions the record also has.
    return F.least(F.size(header), F.size(fields))


def value_for_key(header: Column, fields: Column, key: str) -> Column:
    """The record's value under ``key``: its field at the last header position
    holding ``key`` among the positions the record has; null if none."""
    width = _bound_width(header, fields)
    from_end = F.array_position(F.reverse(F.slice(header, 1, width)), F.lit(key))
    return F.when(from_end > 0, F.element_at(fields, (width - from_end + 1).cast("int")))


def csv_header_map(landed: DataFrame) -> DataFrame:
    """Data records keyed by their own file's header.

    One row per record and distinct header key among the positions the record
    has: ``file_id, record_no, key, value``.  A repeated key keeps the value
    at its last position; fields beyond the header are ignored.

    Per file, each header position learns where its key occurs next (once,
    before the records are exploded); a record then keeps position i when
    that next occurrence lies beyond the record's own width.
    """
    recs = _records_array(landed, ("file_id",))
    with_header = recs.select("file_id", "_records", split_fields(F.get("_records", 0)).alias("header"))
    no_next = F.lit(1 << 30)
    next_same = F.transform(
        "header",
        lambda k, i: F.coalesce(
            F.nullif(F.array_position(F.slice(F.col("header"), i + 2, F.size("header")), k), F.lit(0)) + i,
            no_next,
        ),
    )
    staged = with_header.select("file_id", "_records", "header", next_same.alias("_next"))
    exploded = _explode_fields(staged, ["file_id", "header", "_next"]).where(F.col("record_no") >= 1)
    width = _bound_width(F.col("header"), F.col("fields"))
    idx = F.when(width > 0, F.sequence(F.lit(0), width - 1)).otherwise(F.array().cast("array<int>"))
    last_positions = F.filter(idx, lambda i: F.element_at(F.col("_next"), i + 1) >= width)
    return exploded.select(
        "file_id",
        F.col("record_no").cast("long").alias("record_no"),
        "header",
        "fields",
        F.explode(last_positions).alias("_i"),
    ).select(
        "file_id",
        "record_no",
        F.element_at("header", F.col("_i") + 1).alias("key"),
        F.element_at("fields", F.col("_i") + 1).alias("value"),
    )
