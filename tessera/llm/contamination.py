"""Benchmark passages in training texts, found with a positional inverted index.

The index stores where each benchmark term occurs in every training text.  A passage is
looked up from its rarest terms: their position lists, each moved back by the term's place
in the passage, are intersected, and only the alignments that survive are compared term by
term.  Everything is DataFrame work; the index stays where its texts were read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.support import broadcast_if_small, staged

WORD_CHARACTERS = string.digits + string.ascii_lowercase  # and everything beyond ASCII
BREAKS = "".join(c for c in map(chr, range(128)) if c not in WORD_CHARACTERS + string.ascii_uppercase)
ROW = ["row_a", "row_b"]  # identify a text: 96 bits of hashes over its id and content
PROBES = 2  # rarest terms of a passage whose lists are intersected


def _words(text: Column) -> Column:
    """An empty entry, then the words in order: A-Z is lower-cased, and ASCII characters
    other than letters and digits separate words."""
    plain = F.translate(text, string.ascii_uppercase + BREAKS, string.ascii_lowercase + " " * len(BREAKS))
    words = F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")
    return F.concat(F.array(F.lit("")), words)


def row_keys(doc_id: str, text: str) -> list[Column]:
    """Two hashes that equal rows share; nulls have hashes, too."""
    return [F.xxhash64(doc_id, text).alias("row_a"), F.hash(text, doc_id).alias("row_b")]


def item_terms(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item, item_id, n_terms, place, term) for each word of the benchmark, once per item.

    A term is the 64-bit hash of its word."""
    split = items.select(F.col(item_id).alias("item_id"), F.xxhash64(item_id, text).alias("item"),
                         _words(F.col(text)).alias("words")).distinct()
    return (split.select("item", "item_id", (F.size("words") - 1).alias("n_terms"),
                         F.posexplode("words").alias("place", "word"))
            .where("place > 0").withColumn("term", F.xxhash64("word")).drop("word"))


def build_index(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings (row_a, row_b, doc_id, n_words, position, term) of all texts.

    ``terms`` (one column, term) names the terms that may be looked up.  Every text also has
    a posting at position 0, which carries its id."""
    wanted = terms.select("term").union(terms.sparkSession.range(1).select(F.xxhash64(F.lit("")))).distinct()
    split = docs.select(F.col(doc_id).alias("doc_id"), *row_keys(doc_id, text), _words(F.col(text)).alias("words"))
    postings = (split.select(*ROW, "doc_id", (F.size("words") - 1).alias("n_words"),
                             F.posexplode("words").alias("position", "word"))
                .withColumn("term", F.xxhash64("word")))
    found = postings.join(broadcast_if_small(staged(wanted)), "term")
    return staged(found.select(*ROW, F.when(F.col("position") == 0, F.col("doc_id")).alias("doc_id"),
                               "n_words", "position", "term"))


def find_passages(index: DataFrame, terms: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """(row_a, row_b, item_id, start, end) of benchmark passages in the indexed texts.

    A passage is ``window`` consecutive words of an item, or a shorter item whole; adjoining
    passages come as one row.  With ``slop`` 0 the words must follow each other exactly;
    otherwise each may stand up to ``slop`` words from its place (a proximity match)."""
    counts = staged(index.where("position > 0").groupBy("term").count())
    starts = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - window),
                                  F.least(F.col("place") - 1, F.greatest(F.lit(0), F.col("n_terms") - window))))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("count", "place", "term"))), 1, 1 if slop else PROBES)
    # A window with a term that no text holds cannot match and gets too few entries.
    probes = (terms.select("*", starts.alias("from")).join(counts, "term")
              .groupBy("item", "from", "n_terms").agg(rarest.alias("probes"), F.count("*").alias("present"))
              .where(F.col("present") == F.least(F.col("n_terms"), F.lit(window)))
              .select("item", F.transform("probes", lambda p: F.struct(p["place"], p["term"])).alias("probes"))
              .distinct())
    probes = staged(probes.select("item", F.xxhash64("item", "probes").alias("probe"),
                                  F.size("probes").alias("needed"), F.explode("probes").alias("p"))
                    .select("item", "probe", "needed", "p.*"))
    aligned = staged(index.join(broadcast_if_small(probes), "term")
                     .groupBy(*ROW, "item", "probe", "needed", (F.col("position") - F.col("place")).alias("shift"))
                     .agg(F.min("place").alias("first"), F.max("place").alias("last"))
                     .where("needed = 1 or last > first").select(*ROW, "item", "shift").distinct())
    texts = broadcast_if_small(staged(aligned.select(*ROW).distinct()))
    expected = aligned.join(broadcast_if_small(terms), "item")
    moves = F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    expected = (expected.select(*ROW, "item", "item_id", "n_terms", "shift", "place", "term", moves.alias("move"))
                .withColumn("position", F.col("shift") + F.col("place") + F.col("move")).drop("move"))
    met = (index.join(texts, ROW, "left_semi").select(*ROW, "position", "term")
           .join(expected, [*ROW, "position", "term"]))
    order = Window.partitionBy(*ROW, "item", "item_id", "n_terms", "shift").orderBy("place")
    return (met.withColumn("run", F.col("place") - F.dense_rank().over(order))
            .groupBy(*ROW, "item", "item_id", "n_terms", "shift", "run")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .where(F.col("last") - F.col("first") + 1 >= F.least(F.col("n_terms"), F.lit(window)))
            .select(*ROW, "item_id", (F.col("shift") + F.col("first")).alias("start"),
                    (F.col("shift") + F.col("last")).alias("end")).distinct())


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each text is benchmark text; one row for each row of ``docs``.

    Columns: row_a, row_b, doc_id, n_words, n_hit (words inside passages), item_ids (of items
    with passages, as sorted text) and contaminated (a twentieth of the words or more are
    hit).  A null text has no words; an item without words or without an id is not named,
    though the latter's passages count.  Repeated rows each get the same result."""
    terms = staged(item_terms(items, item_id, item_text))
    index = build_index(docs, terms, doc_id, text)
    passages = staged(find_passages(index, terms, window))
    hit = (passages.select(*ROW, F.explode(F.sequence("start", "end")).alias("position")).distinct()
           .groupBy(*ROW).agg(F.count("*").alias("n_hit")))
    named = (passages.select(*ROW, F.col("item_id").cast("string").alias("item_id")).distinct()
             .groupBy(*ROW).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    found = staged(hit.join(named, ROW))
    return (index.where("position = 0").join(broadcast_if_small(found), ROW, "left")
            .select(*ROW, "doc_id", F.col("n_words").cast("bigint").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    found = contamination(docs, items, window, doc_id, text).where("contaminated").select(*ROW).distinct()
    a, b = row_keys(doc_id, text)
    found = broadcast_if_small(staged(found))
    return docs.join(found, (a == found["row_a"]) & (b == found["row_b"]), "left_anti")
