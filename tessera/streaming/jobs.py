"""Streaming jobs over the message log and the feed items.

Each ``start_*`` function starts a checkpointed query (a long-running one with a
processing-time trigger, or an available-now run) and each ``run_*`` function is
the (spark, data_dir) entry that runs the job to the end of the current input and
returns its complete output.  State and output live under the session's shared
checkpoint folder, keyed by job name and input table, so a second run processes only
files that are new since the first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import messages as M
from tessera.functions.messages import decode_lenient
from tessera.functions.text import strip_non_ascii
from tessera.plans.news import (append_to_store, candidate_items, feed_item_scan, news_ingest,
                                publish_texts, stored_links)
from tessera.plans.stories import tag_roles
from tessera.session import shared_dir, stable_key
from tessera.sources.tables import FRAMES_TYPE, read_table, read_table_stream, table_path
from tessera.streaming.runner import (input_generation, read_current, read_latest, read_output, read_sink, run_to_end,
                                      start, table_files, write_batch_outputs, write_changes)

DECODED_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                  "text string")
RECORD_SCHEMA = ("kafka_partition int, kafka_offset bigint, text string, score double, "
                 "sentiment string, positive bigint, neutral bigint, negative bigint, "
                 "timestamp timestamp, location struct<lat:double,lon:double>")
QUARANTINE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                     "value binary, reason string")
FRAME_SCHEMA = ("kafka_partition int, kafka_offset bigint, sent_no int, sentence string, "
                f"frames {FRAMES_TYPE}")
TOTALS_SCHEMA = "positive bigint, neutral bigint, negative bigint"
HASHTAG_SCHEMA = "hashtag string, n_messages bigint"
MOOD_SCHEMA = "hashtag string, hour timestamp, n_messages bigint, positive bigint, neutral bigint, negative bigint"
LINK_SCHEMA = "canonical_url string, site string, url string"
SENTENCE_SCHEMA = "kafka_partition int, kafka_offset bigint, sent_no int, sentence string"
MENTION_SCHEMA = ("kafka_offset bigint, kafka_ts timestamp, sent_no int, span_no int, role string, "
                  "text string")
STATE_VERSION = "2"  # raised only when the format of state or output changes
DASHBOARD_REFRESH = {"processingTime": "1 minute"}


def job_dir(spark: SparkSession, job: str, data_dir: str, table: str = "stream_messages") -> str:
    """State and output folder of a job over a table.

    A table that gets new files keeps its folder, so only these are processed; a table whose
    files were replaced is processed whole.  Long-running queries are started with a folder
    of the caller's own."""
    path = table_path(data_dir, table)
    base = shared_dir(spark, "streams", job, stable_key(STATE_VERSION, path))
    return input_generation(spark, base, table_files(spark, path))


# ------------------------------------------------------------------ decoding

def start_decode_messages(messages: DataFrame, out: str, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Decoded messages to ``out/decoded`` and undecodable ones to ``out/quarantine``."""
    fn = write_batch_outputs(out, {"decoded": M.decode_messages,
                                   "quarantine": M.undecodable_messages})
    return start(messages, os.path.join(out, "_checkpoint"), fn, trigger=trigger)


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; every decodable message with its UTF-8 text."""
    out = job_dir(spark, "decode_messages", data_dir)
    run_to_end(start_decode_messages(read_table_stream(spark, data_dir, "stream_messages"), out))
    return read_output(spark, os.path.join(out, "decoded"), DECODED_SCHEMA)


def run_undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoding stream's quarantine: messages whose value is not valid UTF-8."""
    out = job_dir(spark, "decode_messages", data_dir)
    run_to_end(start_decode_messages(read_table_stream(spark, data_dir, "stream_messages"), out))
    return read_output(spark, os.path.join(out, "quarantine"), QUARANTINE_SCHEMA)


# ------------------------------------------------------------------ sentiment

def start_sentiment_stream(messages: DataFrame, out: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Per batch: sentiment records to ``out/records`` and one index-ready JSON document
    per message, as JSON lines, to ``out/document_lines`` (one folder per batch)."""
    records = M.sentiment_records(M.decode_messages(messages))
    fn = write_batch_outputs(out, {
        "records": lambda b: b,
        "document_lines": (lambda b: M.sentiment_document(b).select("doc"), "text"),
    })
    return start(records, os.path.join(out, "_checkpoint"), fn, trigger=trigger)


def _sentiment_out(spark: SparkSession, data_dir: str) -> str:
    out = job_dir(spark, "sentiment_stream", data_dir)
    run_to_end(start_sentiment_stream(read_table_stream(spark, data_dir, "stream_messages"), out))
    return out


def run_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; a sentiment record per tracked message."""
    return read_output(spark, os.path.join(_sentiment_out(spark, data_dir), "records"),
                       RECORD_SCHEMA)


def run_sentiment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the stored records, keyed by message; the JSON lines written
    per batch hold the same documents."""
    records = read_output(spark, os.path.join(_sentiment_out(spark, data_dir), "records"),
                          RECORD_SCHEMA)
    return M.sentiment_document(records)


def start_sentiment_totals(messages: DataFrame, out: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Running totals of the three flags over all messages so far, rewritten to
    ``out/current`` on each trigger (a refresh rate, not a window)."""
    records = M.sentiment_records(M.decode_messages(messages))
    totals = records.agg(*[F.sum(c).cast("bigint").alias(c)
                           for c in ("positive", "neutral", "negative")])
    return start(totals, os.path.join(out, "_checkpoint"),
                 write_batch_outputs(out, {"current": lambda b: b}), output_mode="complete",
                 trigger=trigger or DASHBOARD_REFRESH)


def run_sentiment_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; the running totals of the three flags."""
    out = job_dir(spark, "sentiment_totals_stream", data_dir)
    run_to_end(start_sentiment_totals(read_table_stream(spark, data_dir, "stream_messages"), out,
                                      trigger={"availableNow": True}))
    current = read_latest(spark, os.path.join(out, "current"), TOTALS_SCHEMA)
    # The table holds the one latest row; before any message it is empty or null.
    return current.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("positive", "neutral", "negative")])


# ------------------------------------------------------------------ hashtags

def start_hashtag_counts(messages: DataFrame, out: str, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Running message count per hashtag; counts live in the checkpointed state, so a
    restart does not recount.  Each trigger stores only the hashtags whose counts
    changed (update mode)."""
    counts = M.hashtag_counts(M.decode_messages(messages))
    return start(counts, os.path.join(out, "_checkpoint"),
                 write_changes(os.path.join(out, "changes")), output_mode="update",
                 trigger=trigger)


def run_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; messages per hashtag so far."""
    out = job_dir(spark, "hashtag_counts", data_dir)
    run_to_end(start_hashtag_counts(read_table_stream(spark, data_dir, "stream_messages"), out))
    return read_current(spark, os.path.join(out, "changes"), ["hashtag"], HASHTAG_SCHEMA)


def start_hashtag_moods(messages: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Mood about each hashtag by hour, refreshed each minute for a dashboard.

    There is no watermark, so a message counts in its own hour however late it comes; the
    state holds one row of counts for each hashtag and hour."""
    return start(M.hashtag_moods(M.decode_messages(messages)), os.path.join(out, "_checkpoint"),
                 write_changes(os.path.join(out, "changes")), output_mode="update",
                 trigger=trigger or DASHBOARD_REFRESH)


def run_hashtag_mood_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; positive, neutral and negative messages per hashtag and hour."""
    out = job_dir(spark, "hashtag_mood_by_hour", data_dir)
    run_to_end(start_hashtag_moods(read_table_stream(spark, data_dir, "stream_messages"), out,
                                   trigger={"availableNow": True}))
    return read_current(spark, os.path.join(out, "changes"), ["hashtag", "hour"], MOOD_SCHEMA)


# ------------------------------------------------------------------ news sentences

def start_news_sentences(messages: DataFrame, out: str, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Sentences of each news message to ``out/sentences`` and their role frames to
    ``out/frames``, one folder per batch id."""
    sentences = M.news_sentences(messages)
    fn = write_batch_outputs(out, {"sentences": lambda b: b,
                                   "frames": lambda b: tag_roles(b)})
    return start(sentences, os.path.join(out, "_checkpoint"), fn, trigger=trigger)


def run_news_stream_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; numbered ASCII sentences of each news text."""
    out = job_dir(spark, "news_stream_sentences", data_dir)
    run_to_end(start_news_sentences(read_table_stream(spark, data_dir, "stream_messages"), out))
    return read_output(spark, os.path.join(out, "sentences"), SENTENCE_SCHEMA)


def run_news_stream_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role frames of every news-stream sentence, in the frame-parser schema."""
    out = job_dir(spark, "news_stream_sentences", data_dir)
    run_to_end(start_news_sentences(read_table_stream(spark, data_dir, "stream_messages"), out))
    return read_output(spark, os.path.join(out, "frames"), FRAME_SCHEMA)


def start_event_coding(messages: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Victim and weapon mentions of each news message to ``out/mentions``.

    ``messages`` has (kafka_offset, kafka_ts, value).  Mentions depend on their message alone,
    so the file sink can commit each batch once, whatever its size."""
    return start(M.coded_messages(messages), os.path.join(out, "_checkpoint"), trigger=trigger,
                 sink=os.path.join(out, "mentions"))


def run_event_coding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news log; every victim and weapon mention, keyed by message and sentence."""
    out = job_dir(spark, "event_coding_stream", data_dir, "news_log")
    run_to_end(start_event_coding(read_table_stream(spark, data_dir, "news_log"), out))
    return read_sink(spark, os.path.join(out, "mentions"), MENTION_SCHEMA)


# ------------------------------------------------------------------ news ingest

def ingest_batch(store_path: str, publish_to: dict | None = None):
    """A ``foreachBatch`` function running the news ingest on each batch of feed items.

    Each batch is screened against the store as it is now, its accepted texts are
    published, and the articles are appended to the store.  A replayed batch finds its
    own articles already stored and accepts nothing, so the store never holds a link
    twice; publishing is at-least-once, as message delivery is."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = spark.read.parquet(store_path)
        accepted = news_ingest(feed_item_scan(batch), store).persist()
        try:
            if publish_to is not None:
                publish_texts(accepted, **publish_to)
            append_to_store(accepted, store_path)
        finally:
            accepted.unpersist()

    return run


def start_news_ingest(feed_items: DataFrame, store_path: str, out: str,
                      publish_to: dict | None = None, trigger: dict | None = None
                      ) -> StreamingQuery:
    """Ingest feed items as they arrive; ``store_path`` is a story-file table that
    already exists (it may be empty)."""
    return start(feed_items, os.path.join(out, "_checkpoint"),
                 ingest_batch(store_path, publish_to), trigger=trigger)


def start_printing(messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
    """Print each arriving message's ASCII text to the console, batch by batch."""
    texts = messages.select(strip_non_ascii(decode_lenient("value")).alias("text"))
    return (texts.writeStream.format("console").option("truncate", "false")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


# ------------------------------------------------------------------ new links

def start_new_urls(feed_items: DataFrame, story_files: DataFrame, out: str,
                   trigger: dict | None = None, dedupe_window: str | None = None
                   ) -> StreamingQuery:
    """Admit each new canonical link once: stream-static anti join against the store,
    then de-duplication whose state (admitted links) lives in the checkpoint.  The
    file sink commits each batch exactly once.

    By default every admitted link stays in the state, which is exact and grows with
    the distinct links.  With ``dedupe_window`` (e.g. '7 days') the state keeps links
    only within a watermark on fetch time; older repeats must then be caught by the
    store anti join, so admitted links have to be appended to the store."""
    # The static side of a stream-static join is re-run for every micro-batch, so the
    # stored links are extracted from the documents once, into a folder of this run,
    # and each batch scans that one column (with file statistics for the planner).
    spark = feed_items.sparkSession
    links_path = os.path.join(out, "stored_links", f"run={uuid.uuid4().hex}")
    stored_links(story_files).write.mode("errorifexists").parquet(links_path)
    fresh = candidate_items(feed_item_scan(feed_items)).join(
        spark.read.parquet(links_path), "canonical_url", "left_anti")
    if dedupe_window:
        fresh = fresh.withWatermark("fetched_at", dedupe_window)
        unique = fresh.dropDuplicatesWithinWatermark(["canonical_url"])
    else:
        unique = fresh.dropDuplicates(["canonical_url"])
    admitted = unique.select("canonical_url", "site", "url")
    return start(admitted, os.path.join(out, "_checkpoint"), None, trigger=trigger,
                 sink=os.path.join(out, "admitted"))


def run_new_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed items; every canonical link admitted once, across restarts."""
    out = job_dir(spark, "new_urls_stream", data_dir, "feed_items")
    run_to_end(start_new_urls(read_table_stream(spark, data_dir, "feed_items"),
                              read_table(spark, data_dir, "story_files"), out))
    return read_sink(spark, os.path.join(out, "admitted"), LINK_SCHEMA)
