"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of tables,
and returns the documents for the next one; the last returns the pieces of the training
sequences.  ``run`` writes every stage's result under the shared checkpoint folder before the
next stage reads it, so a lost executor never sets work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import drop_contaminated
from tessera.llm.language import drop_unidentified, fit_language_model
from tessera.llm.packing import pack_documents
from tessera.llm.private import fit_private_data_model, redact_private_data
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.support import read_table, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in none of the languages that documents name."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are benchmark text by a twentieth of their words or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces e-mail and IP addresses, card and phone numbers by their kind in brackets."""
    redacted = docs.withColumn("text", redact_private_data(fit_private_data_model(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 4096 tokens."""
    return pack_documents(docs, capacity=4096, end_id=2).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the pieces of the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
