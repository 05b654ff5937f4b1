"""Header-keyed CSV records to typed people, with an error per bad record.

Decoding is strict: a record must have a ``name`` and an ``age`` key, the
age must be an optional sign and ASCII digits within 32 bits, and the name
must split into at least two pieces.  Rather than throwing on the first bad
record, every record gets an ``error`` column (null when valid); the strict
jobs then fail on it, and the quarantine jobs route it aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.people import (
    BAD_AGE,
    BAD_NAME,
    MISSING_AGE,
    MISSING_NAME,
    split_name,
    strict_int,
)
from tributary.functions.csv import decode_utf8, split_fields, split_records
from tributary.operators.csv_records import FILE_KEYS, value_for_key

# Columns of the people table that the CSV ETL jobs write.
PEOPLE_COLUMNS = (
    "folder",
    "file_id",
    "file_name",
    "record_no",
    "first_name",
    "last_name",
    "age",
)
QUARANTINE_COLUMNS = ("folder", "file_id", "file_name", "record_no", "error", "fields")


def decode_fields(records: DataFrame) -> DataFrame:
    """Add ``name``, ``age`` and ``error`` to header-keyed records.

    ``records`` has ``header`` and ``fields`` arrays.  ``error`` is the first
    of missing_name, missing_age, bad_age that applies, else null; ``name``
    is null only when missing and ``age`` null unless it parses.
    """
    name = value_for_key(F.col("header"), F.col("fields"), "name")
    age_text = value_for_key(F.col("header"), F.col("fields"), "age")
    staged = records.withColumns({"name": name, "_age_text": age_text})
    return staged.withColumns(
        {
            "age": strict_int(F.col("_age_text")),
            "error": F.when(F.col("name").isNull(), F.lit(MISSING_NAME))
            .when(F.col("_age_text").isNull(), F.lit(MISSING_AGE))
            .when(strict_int(F.col("_age_text")).isNull(), F.lit(BAD_AGE)),
        }
    ).drop("_age_text")


def decode_records(landed: DataFrame) -> DataFrame:
    """``file_id, record_no, name, age, error`` for every data record
    (decode errors only; the name's shape is not checked here)."""
    return decoded_records(landed, keep=("file_id",)).select(
        "file_id", "record_no", "name", "age", F.col("decode_error").alias("error")
    )


def split_people(df: DataFrame, name: str = "name") -> DataFrame:
    """Add ``first_name`` and ``last_name``; a name that cannot split sets
    ``error`` to bad_name unless an earlier error is already set.  On any
    error both names are null."""
    parts = split_name(F.col(name))
    staged = df.withColumn("_parts", parts)
    error = F.coalesce(
        F.col("error"), F.when(F.col("_parts").isNull(), F.lit(BAD_NAME))
    )
    return staged.withColumns(
        {
            "error": error,
            "first_name": F.when(error.isNull(), F.col("_parts.first_name")),
            "last_name": F.when(error.isNull(), F.col("_parts.last_name")),
        }
    ).drop("_parts")


def split_raw_people(raw: DataFrame) -> DataFrame:
    """Person records with a full name to ``first_name, last_name, age``.

    ``error`` is missing_name (null name), missing_age (null age) or
    bad_name (fewer than two pieces), checked in that order.  Other
    columns pass through.
    """
    with_error = raw.withColumn(
        "error",
        F.when(F.col("name").isNull(), F.lit(MISSING_NAME)).when(
            F.col("age").isNull(), F.lit(MISSING_AGE)
        ),
    )
    return split_people(with_error)


def _decoded_records(header: Column, bodies: Column) -> Column:
    """array<struct> of decoded data records, computed inside one generator
    input: each record's fields, name, age, decode error and full error.

    Decoding inside the array (rather than in projections above the
    explode) means the values are computed once per record, and filters on
    ``error`` read a generated column instead of re-running the decode.
    """
    fields = F.transform(bodies, split_fields)
    keyed = F.transform(
        fields,
        lambda f: F.struct(
            f.alias("fields"),
            value_for_key(header, f, "name").alias("name"),
            value_for_key(header, f, "age").alias("age_text"),
        ),
    )
    typed = F.transform(
        keyed,
        lambda r: F.struct(
            r["fields"].alias("fields"),
            r["name"].alias("name"),
            r["age_text"].alias("age_text"),
            strict_int(r["age_text"]).alias("age"),
            split_name(r["name"]).alias("parts"),
        ),
    )

    def decode_error(r):
        return (
            F.when(r["name"].isNull(), F.lit(MISSING_NAME))
            .when(r["age_text"].isNull(), F.lit(MISSING_AGE))
            .when(r["age"].isNull(), F.lit(BAD_AGE))
        )

    with_errors = F.transform(
        typed,
        lambda r: F.struct(
            r["fields"].alias("fields"),
            r["name"].alias("name"),
            r["age"].alias("age"),
            r["parts"].alias("parts"),
            decode_error(r).alias("decode_error"),
        ),
    )
    return F.transform(
        with_errors,
        lambda r: F.struct(
            r["fields"].alias("fields"),
            r["name"].alias("name"),
            r["age"].alias("age"),
            r["decode_error"].alias("decode_error"),
            F.coalesce(r["decode_error"], F.when(r["parts"].isNull(), F.lit(BAD_NAME))).alias("error"),
            r["parts"].alias("parts"),
        ),
    )


def _with_header(landed: DataFrame, keep) -> tuple[DataFrame, Column]:
    """Each file's cut records and header fields, and its decoded data records."""
    recs = landed.select(*keep, split_records(decode_utf8(F.col("content"))).alias("_records"))
    bodies = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    staged = recs.select(*keep, "_records", split_fields(F.get("_records", 0)).alias("header"))
    return staged, _decoded_records(F.col("header"), bodies)


def file_outcomes(landed: DataFrame, keep=FILE_KEYS) -> DataFrame:
    """One row per file: ``keep..., header, n_records, n_bad, first_bad``.

    ``header`` holds record 0's fields (null without records), ``n_bad`` counts
    the data records with an error and ``first_bad`` is the first one's
    ``{record_no, error}``.  Records are counted within the file's own row, so
    nothing is exploded or shuffled.
    """
    staged, decoded = _with_header(landed, keep)
    numbered = F.transform(decoded, lambda r, i: F.struct((i + 1).cast("long").alias("record_no"), r["error"].alias("error")))
    bad = F.filter(numbered, lambda r: r["error"].isNotNull())
    return staged.select(
        *keep, "header", F.greatest(F.size("_records") - 1, F.lit(0)).cast("long").alias("n_records"), bad.alias("_bad")
    ).select(*keep, "header", "n_records", F.size("_bad").cast("long").alias("n_bad"), F.get("_bad", 0).alias("first_bad"))


def decoded_records(landed: DataFrame, keep=FILE_KEYS) -> DataFrame:
    """Every data record of every file, decoded in the task that read it.

    Columns: ``keep..., header, record_no, fields, name, age, decode_error,
    error, first_name, last_name``.  ``decode_error`` covers missing_name,
    missing_age and bad_age; ``error`` adds bad_name; on any error both
    names are null.
    """
    staged, decoded = _with_header(landed, keep)
    exploded = staged.select(*keep, "header", F.posexplode_outer(decoded).alias("_i", "_r")).where(F.col("_i").isNotNull())
    ok = F.col("_r.error").isNull()
    return exploded.select(
        *keep,
        "header",
        (F.col("_i") + 1).cast("long").alias("record_no"),
        F.col("_r.fields").alias("fields"),
        F.col("_r.name").alias("name"),
        F.col("_r.age").alias("age"),
        F.col("_r.decode_error").alias("decode_error"),
        F.col("_r.error").alias("error"),
        F.when(ok, F.col("_r.parts.first_name")).alias("first_name"),
        F.when(ok, F.col("_r.parts.last_name")).alias("last_name"),
    )


def people_outcomes(landed: DataFrame, keep=FILE_KEYS) -> DataFrame:
    """Every data record of every file with its decoded person or its error.

    Columns: ``keep..., record_no, fields, name, age, first_name,
    last_name, error``.  This is the single per-record result that the
    strict, quarantine, reporting and streaming jobs all read from.
    """
    return decoded_records(landed, keep).select(
        *keep, "record_no", "fields", "name", "age", "first_name", "last_name", "error"
    )


def valid_people(outcomes: DataFrame) -> DataFrame:
    """The people rows: records with no error, in the people table's columns."""
    return outcomes.where(F.col("error").isNull()).select(*PEOPLE_COLUMNS)


def quarantined(outcomes: DataFrame) -> DataFrame:
    """The quarantine rows: records with an error, with the error and fields."""
    return outcomes.where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS)


def declared_people(rows: DataFrame, name: str = "name", age: str = "age") -> DataFrame:
    """People from rows whose columns were declared (``read_csv_directory``).

    ``name`` and ``age`` are string columns.  A null age (a short row) is
    missing_age and a null name missing_name; ages parse strictly and names
    split as everywhere else.  Adds ``age`` (int), ``first_name``,
    ``last_name`` and ``error``.
    """
    staged = rows.withColumn("_age_text", F.col(age)).withColumn("name", F.col(name))
    with_error = staged.withColumns(
        {
            "age": strict_int(F.col("_age_text")),
            "error": F.when(F.col("name").isNull(), F.lit(MISSING_NAME))
            .when(F.col("_age_text").isNull(), F.lit(MISSING_AGE))
            .when(strict_int(F.col("_age_text")).isNull(), F.lit(BAD_AGE)),
        }
    ).drop("_age_text")
    return split_people(with_error)
