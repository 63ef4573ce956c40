import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions import messages as MF
from tessera.plans import messages as M
from tessera.plans import news as N
from tessera.sources.tables import read_table
from tessera.streaming import jobs as J
from tests.conftest import assert_same_rows, data_dir, duck

SQL_CHECKED = [
    ("tracked_messages", M.run_tracked_messages, M.TRACKED_MESSAGES_SQL),
    ("score_sentiment", M.run_score_sentiment, M.SCORE_SENTIMENT_SQL),
    ("sentiment_totals", M.run_sentiment_totals, M.SENTIMENT_TOTALS_SQL),
    ("decode_messages", J.run_decode_messages, M.DECODE_MESSAGES_SQL),
    ("sentiment_stream", J.run_sentiment_stream, M.SENTIMENT_STREAM_SQL),
    ("sentiment_totals_stream", J.run_sentiment_totals_stream, M.SENTIMENT_TOTALS_STREAM_SQL),
    ("hashtag_counts", J.run_hashtag_counts, M.HASHTAG_COUNTS_SQL),
    ("news_stream_sentences", J.run_news_stream_sentences, M.NEWS_STREAM_SENTENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_jobs_match_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _messages(spark, rows):
    return spark.createDataFrame(
        [("tweets", 0, i, dt.datetime(2016, 1, 1, 0, 0, i), bytearray(v)) for i, v in enumerate(rows)],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")


def test_tracking_is_case_insensitive_and_whole_tag(spark):
    # made-up short messages
    msgs = _messages(spark, [b"hi #Alpha! there", b"#alphabet soup", b"#beta", b"bad \xff #alpha"])
    got = sorted(r.kafka_offset for r in M.tracked_messages(M.decode_messages(msgs)).collect())
    assert got == [0, 2]
    assert [r.kafka_offset for r in M.undecodable_messages(msgs).collect()] == [3]


@pytest.mark.parametrize("text,total", [
    ("good", 2), ("not good", -2), ("GREAT!!", 3), ("just looking", 0), ("café sad", -2),
    ("not not bad", 2), ("happy nice", 4),
])
def test_sentiment_score(spark, text, total):
    df = spark.createDataFrame([(text,)], "t string")
    score = df.select(MF.sentiment_score("t").alias("s")).collect()[0].s
    assert score == pytest.approx(total / (total * total + 15) ** 0.5)


def test_flags_have_no_dead_band(spark):
    df = spark.createDataFrame([(0.0001,), (0.0,), (-0.0001,)], "s double")
    rows = df.select(MF.flag("s", "positive").alias("p"), MF.flag("s", "neutral").alias("z"),
                     MF.flag("s", "negative").alias("n")).collect()
    assert [tuple(r) for r in rows] == [(1, None, None), (None, 1, None), (None, None, 1)]


def test_documents_read_back_as_records(spark, mid_dir):
    records = {(r.kafka_partition, r.kafka_offset): r for r in J.run_sentiment_stream(spark, mid_dir).collect()}
    docs = J.run_sentiment_documents(spark, mid_dir).collect()
    assert len(docs) == len(records) > 0
    for d in docs:
        rec = records[(d.kafka_partition, d.kafka_offset)]
        obj = json.loads(d.doc)
        assert set(obj) == {"text", "sentiment", rec.sentiment, "timestamp"}
        assert obj[rec.sentiment] == 1 and obj["text"] == rec.text
        ts = dt.datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00")).replace(tzinfo=None)
        assert ts == rec.timestamp


def _split_table(spark, src_dir, name, dest, parts, order_col):
    df = read_table(spark, src_dir, name)
    folder = os.path.join(dest, f"{name}.parquet")
    pieces = df.withColumn("_part", F.abs(F.hash(order_col)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(dest, "staged", name, f"part-{p}")
        pieces.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    os.makedirs(folder)
    return folder, paths


def _arrive(path, folder, tag):
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(folder, f"{tag}-{f}"))


def test_stream_restart_without_duplicates(spark, mid_dir, scratch):
    folder, paths = _split_table(spark, mid_dir, "stream_messages", scratch, 3, "kafka_offset")
    _arrive(paths[2], folder, "c")
    first = J.run_hashtag_counts(spark, scratch).collect()
    _arrive(paths[0], folder, "a")
    _arrive(paths[1], folder, "b")
    counts = J.run_hashtag_counts(spark, scratch)
    decoded = J.run_decode_messages(spark, scratch)
    assert first
    con = duck(mid_dir)
    assert_same_rows(counts, con, M.HASHTAG_COUNTS_SQL)
    assert_same_rows(decoded, con, M.DECODE_MESSAGES_SQL)
    again = J.run_decode_messages(spark, scratch)
    assert again.count() == decoded.count()


def test_new_urls_stream_admits_each_link_once(spark, mid_dir, scratch):
    folder, paths = _split_table(spark, mid_dir, "feed_items", scratch, 4, "url")
    os.symlink(os.path.join(mid_dir, "story_files.parquet"), os.path.join(scratch, "story_files.parquet"))
    for tag, p in zip("dbca", reversed(paths)):
        _arrive(p, folder, tag)
        J.run_new_urls_stream(spark, scratch)
    admitted = J.run_new_urls_stream(spark, scratch)
    links = [r.canonical_url for r in admitted.collect()]
    assert len(links) == len(set(links))
    batch = N.run_new_feed_urls(spark, mid_dir)
    assert set(links) == {r.canonical_url for r in batch.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_undecodable_messages_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(J.run_undecodable_messages(spark, folder), duck(folder),
                     M.UNDECODABLE_MESSAGES_SQL)


def test_news_stream_frames_cover_sentences(spark, mid_dir):
    frames = J.run_news_stream_frames(spark, mid_dir)
    sentences = J.run_news_stream_sentences(spark, mid_dir)
    assert frames.count() == sentences.count()
    assert frames.select("kafka_partition", "kafka_offset", "sent_no", "sentence") \
        .exceptAll(sentences).count() == 0


def test_totals_stream_resumes_without_recounting(spark, mid_dir, scratch):
    folder, paths = _split_table(spark, mid_dir, "stream_messages", scratch, 3, "kafka_offset")
    _arrive(paths[0], folder, "a")
    partial = J.run_sentiment_totals_stream(spark, scratch).collect()[0]
    _arrive(paths[1], folder, "b")
    _arrive(paths[2], folder, "c")
    final = J.run_sentiment_totals_stream(spark, scratch)
    again = J.run_sentiment_totals_stream(spark, scratch)
    assert sum(partial) < sum(final.collect()[0])
    assert_same_rows(final, duck(mid_dir), M.SENTIMENT_TOTALS_SQL)
    assert tuple(again.collect()[0]) == tuple(final.collect()[0])


def test_document_lines_per_batch(spark, mid_dir):
    J.run_sentiment_documents(spark, mid_dir)
    out = J.job_dir(spark, "sentiment_stream", mid_dir)
    lines = spark.read.text(os.path.join(out, "document_lines"))
    assert "batch_id" in lines.columns
    docs = [json.loads(r.value) for r in lines.collect()]
    assert len(docs) == J.run_sentiment_stream(spark, mid_dir).count()
    returned = sorted(r.doc for r in J.run_sentiment_documents(spark, mid_dir).collect())
    assert sorted(r.value for r in lines.collect()) == returned
    assert all(sum(d.get(k, 0) for k in ("positive", "neutral", "negative")) == 1 for d in docs)


def test_new_urls_with_bounded_state(spark, mid_dir, scratch):
    folder, paths = _split_table(spark, mid_dir, "feed_items", scratch, 2, "url")
    for tag, p in zip("ab", paths):
        _arrive(p, folder, tag)
    out = os.path.join(scratch, "out")
    J.run_to_end(J.start_new_urls(J.read_table_stream(spark, scratch, "feed_items"),
                                  read_table(spark, mid_dir, "story_files"), out,
                                  dedupe_window="3650 days"))
    links = [r.canonical_url for r in spark.read.parquet(os.path.join(out, "admitted")).collect()]
    assert len(links) == len(set(links))
    assert set(links) == {r.canonical_url for r in N.run_new_feed_urls(spark, mid_dir).collect()}


def test_streaming_ingest_stores_each_link_once(spark, mid_dir, scratch):
    folder, paths = _split_table(spark, mid_dir, "feed_items", scratch, 3, "url")
    store = os.path.join(scratch, "store")
    read_table(spark, mid_dir, "story_files").write.parquet(store)
    out = os.path.join(scratch, "out")
    published = os.path.join(scratch, "published")
    publish_to = {"fmt": "parquet", "path": published}
    for tag, p in zip("abc", paths):
        _arrive(p, folder, tag)
        J.run_to_end(J.start_news_ingest(J.read_table_stream(spark, scratch, "feed_items",
                                                             max_files_per_trigger=1),
                                         store, out, publish_to))
    stored = spark.read.parquet(store)
    from tessera.plans import news as N2
    links = [r.canonical_url for r in N2.stored_links(stored).collect()]
    assert len(links) == len(set(links))
    batch = N2.run_news_ingest(spark, mid_dir)
    new_links = {r.canonical_url for r in batch.collect()}
    assert new_links <= set(links)
    texts = spark.read.parquet(published).count()
    assert texts >= len(new_links) > 0


def test_replayed_batch_is_written_once(spark, scratch):
    from tessera.streaming import runner
    batch = spark.range(5).withColumnRenamed("id", "x")
    write = runner.write_batch_outputs(scratch, {"out": lambda b: b})
    write(batch, 0)
    write(batch, 0)
    write(batch.where("x < 2"), 1)
    # a crashed attempt: files without a commit marker
    os.makedirs(os.path.join(scratch, "out", "batch_id=2", "attempt=crashed"))
    batch.write.parquet(os.path.join(scratch, "out", "batch_id=2", "attempt=crashed", "data"))
    attempts = os.listdir(os.path.join(scratch, "out", "batch_id=0"))
    assert len(attempts) == 1
    got = runner.read_output(spark, os.path.join(scratch, "out"), "x bigint")
    assert sorted(r.x for r in got.collect()) == [0, 0, 1, 1, 2, 3, 4]
    latest = runner.read_latest(spark, os.path.join(scratch, "out"), "x bigint")
    assert sorted(r.x for r in latest.collect()) == [0, 1]


def test_batch_documents_written_as_json_lines(spark, mid_dir, scratch):
    records = M.sentiment_records(M.decode_messages(read_table(spark, mid_dir, "stream_messages")))
    M.write_documents(records, scratch + "/docs")
    lines = [json.loads(r.value) for r in spark.read.text(scratch + "/docs").collect()]
    assert len(lines) == records.count() > 0
    assert all("location" not in d and d["sentiment"] in d for d in lines)


def test_stateless_stream_transform(spark, mid_dir, scratch):
    from tessera.streaming import runner
    stream = J.read_table_stream(spark, mid_dir, "stream_messages")
    query = runner.stream_transform(stream, M.decode_messages, scratch + "/ckpt", scratch + "/sink")
    query.processAllAvailable()
    query.stop()
    got = spark.read.parquet(scratch + "/sink")
    assert_same_rows(got, duck(mid_dir), M.DECODE_MESSAGES_SQL)


def test_replaced_table_is_read_whole(spark, small_dir, mid_dir, scratch):
    target = os.path.join(scratch, "stream_messages.parquet")
    for folder in (small_dir, mid_dir, mid_dir):
        spark.read.parquet(os.path.join(folder, "stream_messages.parquet")).write.mode("overwrite").parquet(target)
        assert_same_rows(J.run_decode_messages(spark, scratch), duck(folder), M.DECODE_MESSAGES_SQL)
