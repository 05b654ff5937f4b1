"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  All stages but the last return
documents with their columns; the last returns where each piece is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.near_duplicates import without_near_duplicates
from tributary.llm.packing import pack_documents
from tributary.llm.queries import tokenizer_file
from tributary.llm.repeated_spans import remove_repeated_spans
from tributary.llm.secrets import redact, scan_secrets
from tributary.llm.toxicity import fit_toxicity, without_toxic
from tributary.session import work_dir
from tributary.sources.tables import read_table


def _sized(docs: DataFrame) -> DataFrame:
    """Bring the column ``n_chars``, where there is one, up to date with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones, does not reject."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, similarity 0.8 or more)."""
    return without_near_duplicates(docs, k=5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has; texts without any stay as they are."""
    return _sized(remove_repeated_spans(docs, keep_layout=True).select(*docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each secret in their texts replaced."""
    return _sized(redact(docs, scan_secrets(docs, work_dir(spark, "secret-ledger"))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of 2048 token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
