"""Message-log jobs: decoding, tracked messages, sentiment records, documents and totals.

Every function here is a plain DataFrame transform, so the same code runs on a
batch read of the log and inside the streaming jobs of ``tessera.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.messages import (TRACKED_TAGS, carries_tag, context_score, decode_lenient, flag, is_utf8,
                                        lexicon_score, sentiment_label, sentiment_tokens,
                                        value_text)
from tessera.functions.text import hashtags, split_sentences, strip_non_ascii
from tessera.operators.relational import computed
from tessera.plans.stories import sentence_mentions
from tessera.sources.tables import read_table

KEYS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]
LOCATION_TYPE = "struct<lat:double,lon:double>"
# Timestamps in documents keep microseconds, so they read back exactly.
DOC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is valid UTF-8, with the decoded text."""
    return messages.where(is_utf8("value")).select(*KEYS, value_text("value").alias("text"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: messages whose value is not valid UTF-8, with their raw bytes."""
    return messages.where(~is_utf8("value")).select(*KEYS, "value",
                                                     F.lit("invalid_utf8").alias("reason"))


def tweets(decoded: DataFrame, topic: str = "tweets") -> DataFrame:
    return decoded.where(F.col("topic") == topic)


def tracked_messages(decoded: DataFrame, tracked=TRACKED_TAGS) -> DataFrame:
    """Short messages carrying a tracked hashtag (case-insensitive, whole tags only)."""
    return (tweets(decoded).where(carries_tag("text", tracked))
                           .select("kafka_partition", "kafka_offset", "text", "kafka_ts"))


def with_sentiment_score(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score``: tokens are computed once per row, then scored with the lexicon."""
    scored = computed(df, "_tokens", sentiment_tokens(text))
    return computed(scored, "score", lexicon_score("_tokens")).drop("_tokens")


def score_sentiment(decoded: DataFrame) -> DataFrame:
    return with_sentiment_score(tweets(decoded)).select("kafka_partition", "kafka_offset", "score")


def sentiment_in_context(decoded: DataFrame) -> DataFrame:
    """Score of every short message as its words read in context."""
    text = strip_non_ascii("text")
    words = computed(tweets(decoded), "_words", F.regexp_extract_all(text, F.lit("([A-Za-z]+)"), 1))
    score = context_score("_words", F.regexp_count(text, F.lit("!")))
    return computed(words, "score", score).select("kafka_partition", "kafka_offset", "score")


def sentiment_records(decoded: DataFrame, tracked=TRACKED_TAGS,
                      time_col: str | None = "kafka_ts") -> DataFrame:
    """One record per tracked message: ASCII text, score, label, one set flag, time.

    The time is the message's own ``time_col``; with ``None`` it is the processing
    time of the batch."""
    rows = with_sentiment_score(tracked_messages(decoded, tracked))
    if time_col is None:
        rows = rows.withColumn("kafka_ts", F.current_timestamp())
    elif time_col != "kafka_ts":
        rows = rows.withColumn("kafka_ts", F.col(time_col))
    return rows.select(
        "kafka_partition", "kafka_offset", strip_non_ascii("text").alias("text"), "score",
        sentiment_label("score").alias("sentiment"),
        flag("score", "positive").alias("positive"), flag("score", "neutral").alias("neutral"),
        flag("score", "negative").alias("negative"), F.col("kafka_ts").alias("timestamp"),
        F.lit(None).cast(LOCATION_TYPE).alias("location"))


def sentiment_document(records: DataFrame) -> DataFrame:
    """Index-ready JSON per record; null fields (unset flags, location) are omitted.

    Times are written in UTC, whatever the session's time zone."""
    doc = F.to_json(F.struct("text", "sentiment", "positive", "neutral", "negative", "timestamp",
                             "location"),
                    {"timestampFormat": DOC_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"})
    return records.select("kafka_partition", "kafka_offset", doc.alias("doc"))


def write_documents(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one index-ready JSON document per record as JSON lines."""
    sentiment_document(records).select("doc").write.mode(mode).text(path)


def sentiment_totals(records: DataFrame) -> DataFrame:
    """Sums of the three flags (0 when there are no records)."""
    return records.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("positive", "neutral", "negative")])


def coded_messages(messages: DataFrame) -> DataFrame:
    """Victim and weapon mentions of news messages, keyed by offset and sentence.

    A message's text is its bytes below 128: in UTF-8 these are always ASCII characters, so a
    damaged sequence never takes one with it."""
    text = strip_non_ascii(F.decode("value", "ISO-8859-1"))
    pieces = F.posexplode(split_sentences(text)).alias("pos", "sentence")
    sentences = messages.select("kafka_offset", "kafka_ts", pieces).withColumn("sent_no", (F.col("pos") + 1).cast("int"))
    return sentence_mentions(sentences, ["kafka_offset", "kafka_ts", "sent_no"])


def hashtag_counts(decoded: DataFrame) -> DataFrame:
    """Messages carrying each hashtag at least once."""
    tags = tweets(decoded).select(F.explode(F.array_distinct(hashtags("text"))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_messages"))


def hashtag_moods(decoded: DataFrame) -> DataFrame:
    """Per hashtag and UTC hour, the messages that carry it and how many of them score above,
    at and below zero."""
    scored = with_sentiment_score(tweets(decoded)).select(
        F.explode(F.array_distinct(hashtags("text"))).alias("hashtag"), "kafka_ts", "score")
    counts = scored.groupBy("hashtag", F.window("kafka_ts", "1 hour").alias("span")).agg(
        F.count("*").alias("n_messages"), F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") == 0).alias("neutral"), F.count_if(F.col("score") < 0).alias("negative"))
    return counts.select("hashtag", F.col("span.start").alias("hour"), "n_messages", "positive", "neutral", "negative")


def news_sentences(messages: DataFrame, topic: str = "news_text") -> DataFrame:
    """Numbered ASCII sentences of each news message (invalid bytes replaced, then
    non-ASCII deleted, then split on '. ')."""
    texts = messages.where(F.col("topic") == topic).select(
        "kafka_partition", "kafka_offset", strip_non_ascii(decode_lenient("value")).alias("t"))
    return texts.select("kafka_partition", "kafka_offset",
                        F.posexplode(split_sentences("t")).alias("pos", "sentence")) \
        .select("kafka_partition", "kafka_offset", (F.col("pos") + 1).cast("int").alias("sent_no"),
                "sentence")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "stream_messages"))


def run_tracked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short messages carrying a tracked hashtag."""
    return tracked_messages(_decoded(spark, data_dir)).drop("kafka_ts")


def run_sentiment_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score of every short message, with negation, degree and emphasis."""
    return sentiment_in_context(decode_messages(read_table(spark, data_dir, "stream_messages")))


def run_score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score of every short message."""
    return score_sentiment(_decoded(spark, data_dir))


def run_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the three sentiment flags over tracked messages."""
    return sentiment_totals(sentiment_records(_decoded(spark, data_dir)))


# Reference SQL (DuckDB) over the raw tables.
_DECODED_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts, decode(value) AS text
FROM stream_messages WHERE try(decode(value)) IS NOT NULL
"""

DECODE_MESSAGES_SQL = f"SELECT * FROM ({_DECODED_SQL})"

_TAGS_SQL = "list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'), lambda t: lower(t))"

TRACKED_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, text FROM ({_DECODED_SQL})
WHERE topic = 'tweets' AND list_has_any({_TAGS_SQL}, ['#alpha', '#beta'])
"""

_SCORE_SQL = """
(SELECT CASE WHEN s IS NULL THEN 0.0 ELSE s / sqrt(s * s + 15.0) END FROM (
  SELECT sum(CASE WHEN i > 1 AND toks[i - 1] = 'not' THEN -v ELSE v END) AS s
  FROM (SELECT generate_subscripts(toks, 1) AS i, unnest(toks) AS tok) u
  JOIN (VALUES ('good', 2), ('great', 3), ('love', 3), ('happy', 2), ('excellent', 3), ('nice', 2),
               ('bad', -2), ('awful', -3), ('hate', -3), ('sad', -2), ('terrible', -3), ('poor', -2))
       AS lex(word, v) ON lex.word = u.tok))
"""

SCORE_SENTIMENT_SQL = f"""
SELECT kafka_partition, kafka_offset, {_SCORE_SQL} AS score FROM (
  SELECT kafka_partition, kafka_offset,
         regexp_extract_all(lower(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g')), '[a-z]+') AS toks
  FROM ({_DECODED_SQL}) WHERE topic = 'tweets')
"""

_RECORDS_SQL = f"""
SELECT kafka_partition, kafka_offset, regexp_replace(text, '[^\\x00-\\x7F]', '', 'g') AS text, score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
       CASE WHEN score > 0 THEN 1 END::BIGINT AS positive,
       CASE WHEN score = 0 THEN 1 END::BIGINT AS neutral,
       CASE WHEN score < 0 THEN 1 END::BIGINT AS negative,
       kafka_ts AS timestamp, NULL::STRUCT(lat DOUBLE, lon DOUBLE) AS location
FROM (
  SELECT t.*, {_SCORE_SQL} AS score FROM (
    SELECT kafka_partition, kafka_offset, kafka_ts, text,
           regexp_extract_all(lower(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g')), '[a-z]+') AS toks
    FROM ({_DECODED_SQL})
    WHERE topic = 'tweets' AND list_has_any({_TAGS_SQL}, ['#alpha', '#beta'])) t)
"""

SENTIMENT_STREAM_SQL = f"SELECT * FROM ({_RECORDS_SQL})"

SENTIMENT_TOTALS_SQL = f"""
SELECT coalesce(sum(positive), 0)::BIGINT AS positive, coalesce(sum(neutral), 0)::BIGINT AS neutral,
       coalesce(sum(negative), 0)::BIGINT AS negative
FROM ({_RECORDS_SQL})
"""

SENTIMENT_TOTALS_STREAM_SQL = SENTIMENT_TOTALS_SQL

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS n_messages FROM (
  SELECT DISTINCT kafka_partition, kafka_offset, unnest({_TAGS_SQL}) AS hashtag
  FROM ({_DECODED_SQL}) WHERE topic = 'tweets')
GROUP BY hashtag
"""

HASHTAG_MOOD_BY_HOUR_SQL = f"""
SELECT hashtag, date_trunc('hour', kafka_ts) AS hour, count(*) AS n_messages, count(*) FILTER (score > 0) AS positive,
       count(*) FILTER (score = 0) AS neutral, count(*) FILTER (score < 0) AS negative
FROM (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, unnest({_TAGS_SQL}) AS hashtag
      FROM ({_DECODED_SQL}) WHERE topic = 'tweets')
JOIN ({SCORE_SENTIMENT_SQL}) USING (kafka_partition, kafka_offset)
GROUP BY ALL
"""

NEWS_STREAM_SENTENCES_SQL = """
SELECT kafka_partition, kafka_offset, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS sent_no,
       unnest(pieces) AS sentence
FROM (SELECT kafka_partition, kafka_offset,
             string_split(regexp_replace(decode(value), '[^\\x00-\\x7F]', '', 'g'), '. ') AS pieces
      FROM stream_messages WHERE topic = 'news_text' AND try(decode(value)) IS NOT NULL)
"""

UNDECODABLE_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, 'invalid_utf8' AS reason
FROM stream_messages WHERE try(decode(value)) IS NULL
"""
