import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import stories as S
from tessera.sources import files as FS
from tessera.sources import messages as MS
from tessera.sources.sinks import write_delimited
from tessera.sources.tables import SCHEMAS, read_table


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_delimited_quote_is_data_and_short_lines_rejected(spark, scratch):
    _write_lines(scratch + "/b", ['a::"x, y::List(p)', "only::two", "c::1 Main St, Austin::List()"])
    rows, rejects = FS.scan_delimited(spark, scratch + "/b", SCHEMAS["businesses"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("a", '"x, y', "List(p)"), ("c", "1 Main St, Austin", "List()")]
    assert [(r.line, r.reason) for r in rejects.collect()] == [("only::two", "field_count")]
    with pytest.raises(ValueError):
        FS.scan_delimited(spark, scratch + "/b", SCHEMAS["businesses"], strict=True)


def test_delimited_numbers_and_trailing_blanks(spark, scratch):
    # the golden edge list: tab-separated, every field but the last ends with a blank
    _write_lines(scratch + "/g", ["A \tD \t1", "B \tF \t79 ", "C \tA \tten"])
    rows, rejects = FS.scan_delimited(spark, scratch + "/g", SCHEMAS["graph_edges"], sep="\t")
    assert sorted((r.src, r.dst, r.weight) for r in rows.collect()) == [("A ", "D ", 1), ("B ", "F ", 79)]
    assert [r.reason for r in rejects.collect()] == ["bad_number"]


def test_ratings_ignore_extra_fields(spark, scratch):
    _write_lines(scratch + "/r", ["1::2::3.5::978300760", "2::3::4.0"])
    rows, rejects = FS.scan_delimited(spark, scratch + "/r", "user_id int, item_id int, rating double",
                                      extra="ignore")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2, 3.5), (2, 3, 4.0)]
    assert rejects.count() == 0


def test_delimited_round_trip_of_reviews(spark, mid_dir, scratch):
    reviews = read_table(spark, mid_dir, "reviews").where(~F.col("business_id").contains("\t"))
    write_delimited(reviews, scratch + "/reviews", sep="::")
    rows, rejects = FS.scan_delimited(spark, scratch + "/reviews", SCHEMAS["reviews"])
    assert rejects.count() == 0
    assert rows.exceptAll(reviews).count() == 0 and reviews.exceptAll(rows).count() == 0


def test_matrix_scan(spark, scratch):
    _write_lines(scratch + "/m", ["12.0 0.5 0 4", "7 1 x", "  ", "3"])
    got = sorted((r.item_id, tuple(r.features)) for r in FS.scan_matrix(spark, scratch + "/m").collect())
    assert got == [(3, ()), (7, (1.0, None)), (12, (0.5, 0.0, 4.0))]


def test_matrix_keeps_large_ids(spark, scratch):
    _write_lines(scratch + "/m", ["9007199254740993 1", "9223372036854775807.0 2", "99999999999999999999 3", "x 4"])
    got = {r.features[0]: r.item_id for r in FS.scan_matrix(spark, scratch + "/m").collect()}
    assert got == {1.0: 2 ** 53 + 1, 2.0: 2 ** 63 - 1, 3.0: None, 4.0: None}


def test_hidden_files_are_not_lost_unnoticed(spark):
    with pytest.raises(ValueError, match="include_hidden"):
        FS._hidden_files("nosuch://folder/stories", "*.txt")


def test_story_folder_round_trip(spark, mid_dir, scratch):
    stored = read_table(spark, mid_dir, "story_files")
    folder = scratch + "/stories"
    os.makedirs(folder)
    for r in stored.collect():
        with open(os.path.join(folder, r.file_name), "w", encoding="utf-8") as f:
            f.write(r.content)
    with open(os.path.join(folder, "notes.md"), "w") as f:
        f.write("not a story")
    scanned = FS.scan_story_folder(spark, folder)
    assert scanned.exceptAll(stored).count() == 0 and stored.exceptAll(scanned).count() == 0
    assert S.usable_stories(scanned).count() == S.usable_stories(stored).count()


def test_frame_lines_round_trip(spark, mid_dir, scratch):
    frames = read_table(spark, mid_dir, "frame_parses")
    folder = scratch + "/frames"
    os.makedirs(folder)
    by_file = {}
    for r in frames.select("file_name", "line_no", F.to_json(F.struct("frames")).alias("j")).collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.j))
    kept = []
    for name, lines in by_file.items():
        lines.sort()
        # keep only files whose lines are numbered 1..n without gaps, as a parser writes them
        if [n for n, _ in lines] == list(range(1, len(lines) + 1)):
            kept.append(name)
            with open(os.path.join(folder, name), "w") as f:
                f.write("\n".join(j for _, j in lines) + "\n")
    scanned = FS.scan_frame_lines(spark, folder)
    want = frames.where(F.col("file_name").isin(kept))
    got_spans = S.extract_role_spans(scanned).collect()
    want_spans = S.extract_role_spans(want).collect()
    assert sorted(map(str, got_spans)) == sorted(map(str, want_spans))


def test_feed_xml_items(spark):
    # made-up feeds: one good, one malformed, one with more items than the limit
    many = "".join(f"<item><title>t{i}</title><link>http://m.example/{i}</link></item>" for i in range(5))
    feeds = spark.createDataFrame([
        ("a", "<rss><channel><item><title>A &amp; B</title><link>http://a.example/1</link>"
              "<pubDate>Sat, 02 Jan 2016 10:00:00 GMT</pubDate></item></channel></rss>"),
        ("b", "<rss><channel><item><title>broken</channel>"),
        ("c", f"<rss><channel>{many}</channel></rss>")], "site string, xml string")
    items = FS.scan_feed_xml(feeds, limit=3).collect()
    assert [(r.site, r.pos, r.title) for r in items if r.site == "a"] == [("a", 1, "A & B")]
    assert [r.pos for r in items if r.site == "c"] == [1, 2, 3]
    assert not [r for r in items if r.site == "b"]
    assert [r.published_ts.hour for r in items if r.site == "a"] == [10]


def test_message_files_round_trip(spark, mid_dir, scratch):
    texts = spark.createDataFrame([("café ❤",), ("plain",)], "text string")
    MS.publish(texts, "text", "news_text", fmt="parquet", path=scratch + "/topic")
    back = spark.read.parquet(scratch + "/topic").select(F.col("value").cast("string").alias("t"))
    assert sorted(r.t for r in back.collect()) == sorted(r.text for r in texts.collect())
    log = MS.read_messages(spark, fmt="parquet", path=os.path.join(mid_dir, "stream_messages.parquet"),
                           stream=False)
    assert log.count() == read_table(spark, mid_dir, "stream_messages").count()


def test_document_lines_rerun_replaces_only_when_asked(spark, mid_dir, scratch):
    from pyspark.errors import AnalysisException
    sentences = S.run_story_sentences(spark, mid_dir)
    FS.write_document_lines(sentences, scratch + "/sent")
    with pytest.raises(AnalysisException):
        FS.write_document_lines(sentences, scratch + "/sent")
    FS.write_document_lines(sentences, scratch + "/sent", mode="overwrite")
    assert spark.read.parquet(scratch + "/sent").count() == sentences.count()


def test_matrix_round_trip_of_item_vectors(spark, mid_dir, scratch):
    vectors = read_table(spark, mid_dir, "item_vectors")
    lines = vectors.select(F.concat_ws(" ", F.col("item_id").cast("string"),
                                       F.array_join(F.transform("features", lambda x: F.coalesce(
                                           x.cast("string"), F.lit("nan"))), " ")).alias("value"))
    lines.write.text(scratch + "/matrix")
    back = FS.scan_matrix(spark, scratch + "/matrix")
    want = sorted((r.item_id, tuple(None if v is None else v for v in r.features))
                  for r in vectors.collect())
    got = sorted((r.item_id, tuple(None if v is not None and v != v else v for v in r.features))
                 for r in back.collect())
    assert got == want


def test_feed_xml_round_trip(spark, mid_dir):
    from xml.sax.saxutils import escape
    items = read_table(spark, mid_dir, "feed_items").select(
        "site", "feed_url", "fetched_at", "pos", "title", "url", "published").collect()
    fetches = {}
    for r in items:
        fetches.setdefault((r.site, r.feed_url, r.fetched_at), []).append(r)
    docs, want = [], []
    for (site, feed, fetched), rows in fetches.items():
        rows.sort(key=lambda r: r.pos)
        if [r.pos for r in rows] != list(range(1, len(rows) + 1)):
            continue  # positions with gaps cannot come back from an item list
        body = "".join(
            f"<item><title>{escape(r.title)}</title><link>{escape(r.url)}</link>"
            + (f"<pubDate>{escape(r.published)}</pubDate>" if r.published else "") + "</item>"
            for r in rows)
        docs.append((site, feed, f"<rss><channel><title>{site}</title>{body}</channel></rss>"))
        want += [(site, r.pos, r.title, r.url, r.published) for r in rows if r.pos <= 100]
    assert docs
    feeds = spark.createDataFrame(docs, "site string, feed_url string, xml string")
    got = [(r.site, r.pos, r.title, r.url, r.published) for r in FS.scan_feed_xml(feeds).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
