import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tessera.functions import news as NF
from tessera.plans import news as N
from tessera.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck

SQL_CHECKED = [
    ("feed_item_scan", N.run_feed_item_scan, N.FEED_ITEM_SCAN_SQL),
    ("feed_site_summary", N.run_feed_site_summary, N.FEED_SITE_SUMMARY_SQL),
    ("canonical_urls", N.run_canonical_urls, N.CANONICAL_URLS_SQL),
    ("route_language", N.run_route_language, N.ROUTE_LANGUAGE_SQL),
    ("extract_article_text", N.run_extract_article_text, N.EXTRACT_ARTICLE_TEXT_SQL),
    ("clean_article_text", N.run_clean_article_text, N.CLEAN_ARTICLE_TEXT_SQL),
    ("new_feed_urls", N.run_new_feed_urls, N.NEW_FEED_URLS_SQL),
    ("news_ingest", N.run_news_ingest, N.NEWS_INGEST_SQL),
    ("article_store_merge", N.run_article_store_merge, N.ARTICLE_STORE_MERGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_news_jobs_match_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{n} string" for n in names))
    return df.select(expr.alias("x")).collect()[0].x


@pytest.mark.parametrize("site,url,want", [
    ("world_ledger", "http://www.site.exampleap/news/s-1.html", "http://www.site.example/world_s-1.html"),
    ("world_ledger", "http://www.site.exampleap/news/japan.html", "http://www.site.example/world_japan.html"),
    ("quote_post", 'http://q.example/"story-1"', "http://q.example/story-1"),
    ("other", "http://o.example/café", "http://o.example/caf%C3%A9"),
    ("other", "http://o.example/❤/😀?q=a b", "http://o.example/%E2%9D%A4/%F0%9F%98%80?q=a b"),
    ("other", "http://o.example/Plain", "http://o.example/Plain"),
])
def test_canonical_url_rules(spark, site, url, want):
    assert _one(spark, NF.canonical_url("site", "url"), site=site, url=url) == want


@pytest.mark.parametrize("site,text,want", [
    ("menafn_east", "(MENAFN - X) a\nb", " a b"),
    ("menafn_east", "(Other) a", "(Other) a"),
    ("photo_daily", "lead (photo by REUTERS/A B) rest", " rest"),
    ("boiler_times", "a Subscribe to our newsletter for the latest headlines delivered every morning. b",
     "a  b"),
    ("north_gazette", "(MENAFN) stays", "(MENAFN) stays"),
])
def test_clean_text_rules(spark, site, text, want):
    assert _one(spark, NF.clean_text("site", "text"), site=site, text=text) == want


def test_article_text(spark):
    # made-up page: unclosed tags, a script holding a closing tag, entities
    html = ("<html><script>var x='</p>';</script><ARTICLE class='x'><p>A &amp; B<script>bad()"
            "</script></p><b>C&lt;D &copy;\n\n E</article><article>second</article>")
    assert _one(spark, NF.article_text("h"), h=html) == "A & BC<D © E"
    assert _one(spark, NF.article_text("h"), h="<p>no article</p>") == ""


@pytest.mark.parametrize("text,want", [
    ("Sat, 02 Jan 2016 10:00:00 GMT", dt.datetime(2016, 1, 2, 10)),
    ("Sat, 02 Jan 2016 12:00:00 +0200", dt.datetime(2016, 1, 2, 10)),
    ("2016-01-02T10:00:00Z", dt.datetime(2016, 1, 2, 10)),
    ("yesterday", None), ("02 Jan 2016", None),
])
def test_feed_dates(spark, text, want):
    assert _one(spark, NF.parse_feed_date("p"), p=text) == want


def test_scan_counts_unparsed_dates(spark, mid_dir):
    obs = Observation("feed_scan")
    scanned = N.feed_item_scan(read_table(spark, mid_dir, "feed_items"), observation=obs)
    n = scanned.count()
    assert obs.get["items"] == n
    want = scanned.where("published IS NOT NULL AND published_ts IS NULL").count()
    assert obs.get["unparsed_dates"] == want


def test_rerun_with_own_output_accepts_nothing(spark, mid_dir, scratch):
    scanned = N.feed_item_scan(read_table(spark, mid_dir, "feed_items"))
    store = read_table(spark, mid_dir, "story_files")
    first = N.news_ingest(scanned, store)
    assert first.count() > 0
    path = scratch + "/store"
    store.write.parquet(path)
    N.append_to_store(first, path)
    again = N.news_ingest(scanned, spark.read.parquet(path))
    assert again.count() == 0


def test_publish_texts_to_files(spark, mid_dir, scratch):
    articles = N.run_news_ingest(spark, mid_dir)
    out = scratch + "/published"
    N.publish_texts(articles, fmt="parquet", path=out)
    back = spark.read.parquet(out)
    assert back.where("topic = 'news_text'").count() == articles.count()
    texts = sorted(r.t for r in back.select(F.col("value").cast("string").alias("t")).collect())
    assert texts == sorted(r.text for r in articles.collect())


def test_merged_store_never_rewrites(spark, mid_dir, scratch):
    merged = N.run_article_store_merge(spark, mid_dir)
    table = scratch + "/merged"
    N.write_merged_store(merged, table)
    N.write_merged_store(merged, table)
    back = spark.read.parquet(table)
    assert back.count() == merged.count() == back.select("canonical_url").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unsupported_items_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(N.run_unsupported_feed_items(spark, folder), duck(folder),
                     N.UNSUPPORTED_FEED_ITEMS_SQL)
