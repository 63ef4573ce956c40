"""Fetch gaps, the daily level of violence and the mood about hashtags."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.functions.news import canonical_url
from tessera.plans import messages, monitoring
from tessera.sources.files import scan_feed_xml
from tessera.sources.tables import read_table
from tessera.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck


def gaps_of(fetches):
    """Gaps by walking over the fetches (id, feed, time, links) of each feed."""
    feeds, found = defaultdict(list), set()
    for number, feed, at, links in fetches:
        feeds[feed].append((at, number, set(links)))
    for feed, rows in feeds.items():
        rows.sort(key=lambda row: row[:2])
        found |= {(b[1], feed, a[0], b[0], len(b[2])) for a, b in zip(rows, rows[1:]) if not a[2] & b[2]}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gaps_match_a_walk_over_each_feed(spark, scale):
    table = read_table(spark, data_dir(scale), "feed_fetches")
    links = defaultdict(set)
    for row in scan_feed_xml(table, "content").withColumn("link", canonical_url("site", "url")).collect():
        if row.link is not None:
            links[row.fetch_id, row.feed_url, row.fetched_at].add(row.link)
    want = gaps_of([(*key, values) for key, values in links.items()])
    assert set(map(tuple, monitoring.run_feed_coverage_gaps(spark, data_dir(scale)).collect())) == want


def test_gaps_across_days_and_ties(spark):
    start = datetime(2016, 3, 1)
    rows = [(i, f"feed{i % 2}", start + timedelta(hours=7 * (i // 3)), [f"a{i // 5}", f"b{i // 4}"]) for i in range(120)]
    links = spark.createDataFrame(rows, "fetch_id bigint, feed_url string, fetched_at timestamp, links array<string>")
    got = monitoring.feed_coverage_gaps(links)
    assert set(map(tuple, got.collect())) == gaps_of(rows) != set()
    assert monitoring.feed_coverage_gaps(links.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_trend_and_moods_match_sql(spark, scale):
    con = duck(data_dir(scale))
    assert_same_rows(monitoring.run_violence_trend(spark, data_dir(scale)), con, monitoring.VIOLENCE_TREND_SQL)
    assert_same_rows(jobs.run_hashtag_mood_by_hour(spark, data_dir(scale)), con, messages.HASHTAG_MOOD_BY_HOUR_SQL)


def test_usual_level_of_violence(spark):
    # Invented stories: two violent ones, a day without any, and four, one of them stored twice.
    def story(name, day, url, text="they killed him", form="2016-05-{:02d}T23:30:00Z"):
        return name, f'{{"STORY": "{text}", "DATE": "{form.format(day)}", "SITE": "s", "URL": {url}}}'

    rows = [story("a", 1, '"u1"'), story("b", 1, "null"), story("c", 3, "null"), story("d", 3, "null"), story("e", 3, '"u2"'),
            story("f", 4, '"u2"'), story("g", 3, '"u3"'), story("h", 9, '"u4"', form="May {}"), story("i", 3, '"u5"', "a quiet day")]
    files = spark.createDataFrame(rows, "file_name string, content string")
    got = [tuple(row) for row in monitoring.violence_trend(files).orderBy("day").collect()]
    assert got == [(date(2016, 5, 1), 2, 2, None), (date(2016, 5, 2), 0, 0, 2.0), (date(2016, 5, 3), 5, 4, 1.0)]
    assert monitoring.violence_trend(files.limit(0)).count() == 0


def test_moods_go_on_after_a_restart(spark, mid_dir, scratch):
    log = read_table(spark, mid_dir, "stream_messages")
    table = os.path.join(scratch, "stream_messages.parquet")
    for part in range(2):
        log.where(F.col("kafka_offset") % 2 == part).write.mode("append").parquet(table)
        got = jobs.run_hashtag_mood_by_hour(spark, scratch)
    want = messages.hashtag_moods(messages.decode_messages(log))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
    assert got.where("positive + neutral + negative != n_messages").count() == 0
