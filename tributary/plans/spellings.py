"""People whose name is written in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.records import decoded_people
from tributary.session import reliable_checkpoint
from tributary.sources.tables import read_table


def name_words(name: str) -> str:
    """A name's words in sorted order, without case, accents and punctuation: ``'Doe, Ánn'`` gives ``'ann doe'``."""
    import unicodedata

    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn").casefold()
    return " ".join(sorted("".join(c if c.isalpha() or c.isdecimal() else " " for c in plain).split()))


def _with_words(batches):
    import pyarrow as pa

    for batch in batches:
        words = [name_words(name) for name in batch.column("name").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.string())], names=[*batch.schema.names, "words"])


def spellings(people: DataFrame) -> DataFrame:
    """``name, age, n_records, preferred`` of names that have the same words as another one of equal age.

    ``people`` has a ``name`` and an ``age``; rows where either is null, and names
    without words, are left out.  ``preferred`` is the spelling with the most
    records, or the first of these by code point.
    """
    named = people.where("name IS NOT NULL AND age IS NOT NULL").groupBy("name", "age").agg(F.count(F.lit(1)).alias("n_records"))
    worded = named.mapInArrow(_with_words, "name string, age int, n_records bigint, words string").where("words <> ''")
    # Names are counted already, so a group has one row for each spelling, however many records a name has.
    best_first = Window.partitionBy("words", "age").orderBy(F.desc("n_records"), "name")
    group = best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    preferred, names = F.first("name").over(group).alias("preferred"), F.count(F.lit(1)).over(group).alias("names")
    groups = worded.select("name", "age", "n_records", preferred, names)
    return reliable_checkpoint(groups.where("names > 1").drop("names"))


def people_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names written in several ways across the landed files and the person feed, with the spelling to use."""
    feed = read_table(spark, tables_dir, "raw_people", ["person_id", "name", "age"]).dropDuplicates(["person_id"])
    return spellings(decoded_people(spark, tables_dir).unionByName(feed.select("name", "age")))
