"""Jobs over the tables ``documents``, ``embeddings`` and ``labels`` of a folder.

Each job applies one operator with its usual settings to the whole table and
returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.packing import pack_documents
from tributary.llm.quality import fit_quality, score_quality
from tributary.llm.quality_rules import apply_quality_rules
from tributary.llm.repeated_spans import remove_repeated_spans
from tributary.llm.secrets import scan_secrets, span_text
from tributary.llm.sentence_pieces import pieces_with_check
from tributary.llm.similar_vectors import similar_vectors
from tributary.llm.source_divergence import source_divergence
from tributary.llm.token_alignment import align_tokenizers
from tributary.llm.token_files import read_token_files, write_token_files
from tributary.llm.toxicity import fit_toxicity, score_toxicity
from tributary.llm.vector_search import nearest_vectors
from tributary.session import work_dir
from tributary.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as compressed token files and read back: place, size and checksum of each."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text, scanned with a new ledger: counts by kind, all spans and a digest of the common kinds."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = scan_secrets(docs, work_dir(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in kinds),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every text, from a model fitted without a held-out fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by four-word shingles at a similarity of 0.8 or more, with the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text without the 50-word windows that an earlier document has: word counts and a digest of what is kept."""
    kept = remove_repeated_spans(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every text, from rules fitted without a held-out quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product of whole numbers."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.98 or more within their label, with the one to keep."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to sentence pieces and decoded again: number and checksum of its ids, and whether it came back."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pieces_with_check(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", F.expr("cast(length(pieces) div 4 as long)").alias("n_pieces"), F.crc32("pieces").alias("ids_crc32"), "round_trip"
    )


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the ten terms that set each source apart."""
    return source_divergence(read_table(spark, tables_dir, "documents", ["lang", "source", "text"]))


def documents_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of every text, and whether it reads like the documents labelled as good."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return apply_quality_rules(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of a byte-level tokenizer and of a sentence piece model aligned in every text."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
