"""Person-record jobs over the in-memory person feed (``raw_people``).

The feed holds raw persons (``person_id, name, age``).  These jobs bind it
to the raw person schema, apply chained one-to-one steps, split names,
render the printed record form, write ordered text, hand every record to a
callback and merge the feed with people decoded from CSV files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.people import RAW_PERSON_DDL, record_line
from tributary.operators.chunks import ordinal_in_chunks
from tributary.operators.merge import merge
from tributary.operators.people import decode_records as decode_records_op
from tributary.operators.people import split_raw_people
from tributary.session import work_dir
from tributary.sinks.callbacks import ParquetRecorder, deliver
from tributary.sinks.text import replace_ordered_text
from tributary.sources.tables import read_table, spread_scan


def bind_raw_person(df: DataFrame) -> DataFrame:
    """Bind any frame with ``name`` and ``age`` columns to the raw person
    schema: columns picked by name, in the order name, age, cast to
    string and int.  Rows pass unchanged, repeats and nulls included."""
    return df.to(_schema(df.sparkSession))


def _schema(spark: SparkSession):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(RAW_PERSON_DDL)


def records_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person feed as raw persons: ``name string, age int``."""
    return bind_raw_person(read_table(spark, tables_dir, "raw_people", ["name", "age"]))


def map_records(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply one-to-one steps in order (``df.transform`` chaining).

    Each step maps a frame to a frame with one output row per input row -
    column expressions for speed, or ``mapInArrow`` / ``mapInPandas`` for
    opaque Python logic.
    """
    for step in steps:
        df = df.transform(step)
    return df


def upper_name(df: DataFrame) -> DataFrame:
    """A one-to-one step: the name in upper case."""
    return df.withColumn("name", F.upper("name"))


def next_year(df: DataFrame) -> DataFrame:
    """A one-to-one step: the age a year from now."""
    return df.withColumn("age", F.col("age") + 1)


def map_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person feed through two chained steps (upper-case name, age + 1),
    keeping ``person_id`` so each output row traces to its input row."""
    raw = read_table(spark, tables_dir, "raw_people", ["person_id", "name", "age"])
    return map_records(raw, upper_name, next_year)


def split_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person of the feed split into first and last name:
    ``person_id, first_name, last_name, age, error``."""
    raw = read_table(spark, tables_dir, "raw_people", ["person_id", "name", "age"])
    return split_raw_people(raw).select("person_id", "first_name", "last_name", "age", "error")


def format_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed form of every valid person: ``person_id, line``."""
    split = split_name(spark, tables_dir)
    return split.where(F.col("error").isNull()).select(
        "person_id", record_line(F.col("first_name"), F.col("last_name"), F.col("age")).alias("line")
    )


def write_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Valid people lines ordered by person_id, as one ordered text folder.

    The text replaces that of an earlier run at ``output_path`` (a new folder
    under the checkpoint folder, if not given); ``sinks.current_text`` tells where
    it is.  Part files in name order hold the lines in order, each ending in LF.
    Returns ``line_no, line``.
    """
    lines = format_lines(spark, tables_dir)
    numbered, in_chunks = ordinal_in_chunks(lines, ["person_id", "line"], name="line_no")
    numbered = numbered.select("line_no", "line")
    out = output_path or work_dir(spark, "write_lines")
    # Lines still in their ordered chunks are written without another shuffle.
    replace_ordered_text(numbered, ["line_no"], "line", out, in_order=in_chunks)
    return numbered


def foreach_sink(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Hand every person of the feed to a recording callback; return what
    it recorded (``person_id, name, age``), which equals the input exactly
    once even when tasks are retried."""
    raw = read_table(spark, tables_dir, "raw_people", ["person_id", "name", "age"])
    recorder = ParquetRecorder(target or work_dir(spark, "foreach_sink"))
    deliver(raw, recorder)
    return recorder.read(spark).select("person_id", "name", "age")


def decoded_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, age`` of every CSV data record that decodes without error."""
    landed = spread_scan(read_table(spark, tables_dir, "landed_files", ["file_id", "content"]))
    return decode_records_op(landed).where(F.col("error").isNull()).select("name", "age")


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan in the person feed and the people decoded from CSV files.

    UNION ALL: every record from either side is kept, with no tag and no
    shuffle.
    """
    return merge(records_source(spark, tables_dir), decoded_people(spark, tables_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB; each table is a view under its own name).  The
# tests compare the jobs above with these statements.

# The person feed bound to (name, age).
RAW_PERSONS_SQL = "SELECT name, age FROM raw_people"

# The feed through the two example steps: upper-case name, age + 1.
MAPPED_PERSONS_SQL = "SELECT person_id, upper(name) AS name, age + 1 AS age FROM raw_people"

# Feed names split at single spaces after trailing spaces are stripped.
SPLIT_NAMES_SQL = """
SELECT person_id,
       CASE WHEN error IS NULL THEN parts[1] END AS first_name,
       CASE WHEN error IS NULL THEN parts[2] END AS last_name,
       age, error
FROM (SELECT person_id, age, parts,
             CASE WHEN name IS NULL THEN 'missing_name'
                  WHEN age IS NULL THEN 'missing_age'
                  WHEN len(parts) < 2 THEN 'bad_name' END AS error
      FROM (SELECT person_id, name, age, string_split(rtrim(name, ' '), ' ') AS parts
            FROM raw_people))
"""

# The printed form of every valid person.
PERSON_LINES_SQL = f"""
SELECT person_id,
       'GoodRecord(' || first_name || ',' || last_name || ',' || CAST(age AS VARCHAR) || ')' AS line
FROM ({SPLIT_NAMES_SQL}) WHERE error IS NULL
"""

# The printed lines numbered in person_id order.
NUMBERED_PERSON_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY person_id, line) AS line_no, line FROM ({PERSON_LINES_SQL})
"""

# What a recording callback holds after every person was handed to it.
RECORDED_PERSONS_SQL = "SELECT person_id, name, age FROM raw_people"
