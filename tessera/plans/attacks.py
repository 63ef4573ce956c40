"""Attack events of stored news stories: who attacked whom, in active and passive sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.phrases import ATTACK_VERBS, phrase_text
from tessera.plans.stories import story_sentences, usable_stories, with_attacks
from tessera.sources.files import write_document_lines
from tessera.sources.tables import read_table


def attack_events(sentences: DataFrame, keys: Sequence[str] = ("doc_id", "sent_no")) -> DataFrame:
    """One row for each attack verb: its number in the sentence, attacker and victim."""
    found = with_attacks(sentences.where(F.lower("sentence").rlike("|".join(ATTACK_VERBS))))
    rows = found.select(*keys, "_words", F.posexplode("_attacks").alias("_no", "_attack"))
    return rows.select(*keys, (F.col("_no") + 1).cast("int").alias("verb_no"), F.col("_attack.verb").alias("verb"),
                       phrase_text("_words", F.col("_attack.attacker")).alias("attacker"),
                       phrase_text("_words", F.col("_attack.victim")).alias("victim"))


def write_attack_events(sentences: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the events keyed by story, sentence and verb."""
    write_document_lines(attack_events(sentences), path, ("doc_id", "sent_no", "verb_no"), mode=mode)


def run_attack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who attacked whom in the stored stories."""
    return attack_events(story_sentences(usable_stories(read_table(spark, data_dir, "story_files"))))
