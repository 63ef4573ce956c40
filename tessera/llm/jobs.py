"""The operators applied to a folder of tables: documents, embeddings, pages, benchmark, labels.

Every ``run_*`` function takes the session and the folder and returns one result row for
each input row (packing: for each piece), over whole tables and whole texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contamination
from tessera.llm.credentials import find_secrets
from tessera.llm.html import extract_main_text, fit_block_labeller
from tessera.llm.infill import fill_in_middle, restore_text
from tessera.llm.language import fit_language_model, identify_language
from tessera.llm.packing import pack_documents
from tessera.llm.private import KINDS, find_private_data, fit_private_data_model
from tessera.llm.quality import fit_quality_model, quality_score
from tessera.llm.simhash import simhash_groups
from tessera.llm.support import id_remainder, read_table
from tessera.llm.toxicity import fit_toxicity_model, toxicity_score
from tessera.llm.urls import judge_urls
from tessera.llm.vectors import link_vectors


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify_language(model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_quality_model(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_toxicity_model(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address under URL_RULES."""
    return (read_table(spark, data_dir, "pages")
            .select("page_id", judge_urls(URL_RULES, "url").alias("judged")).select("page_id", "judged.*"))


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    return (pack_documents(read_table(spark, data_dir, "documents"), capacity=4096, end_id=2)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def _reported(found: DataFrame, counted: Sequence[str]) -> DataFrame:
    """The spans of each document written as kind:start:end, those of patterns also counted and hashed."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *[number(kind) for kind in counted], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def run_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches counted by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    return _reported(docs.select("doc_id", find_private_data(fit_private_data_model(docs)).alias("spans")), KINDS)


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: pattern matches counted by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    return _reported(docs.select("doc_id", find_secrets().alias("spans")), ("assign", "access", "hex"))


def run_infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with checksums of it and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document: words hit, items found, and the verdict."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def run_linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(fit_block_labeller(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
