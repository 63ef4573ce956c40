"""News ingest: feed scan, link repair, de-duplication against the store, text
extraction and cleaning, keyword screening, publishing and storing.

The cheap checks run first: items of disallowed groups or languages and links
already stored are removed before any page is parsed, and one item per canonical
link is chosen with a partial-aggregated ``min`` rather than a window.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.news import (LANGUAGE_PROFILES, article_text, canonical_url, clean_text,
                                    language_profile, parse_feed_date)
from tessera.operators.relational import computed, pick_per_key
from tessera.plans.stories import parse_story_files, screened
from tessera.sources.files import damaged_feeds, scan_feed_xml
from tessera.sources.messages import publish
from tessera.sources.tables import read_table

MAX_POSITION = 100
ALLOWED_GROUPS = ("wire", "international", "regional", "local")


def feed_item_scan(feed_items: DataFrame, max_position: int = MAX_POSITION,
                   observation: Observation | None = None) -> DataFrame:
    """Items at feed positions up to ``max_position`` with their parsed date.

    With an ``Observation``, the number of items whose date text could not be parsed
    is counted while the job runs, without another pass."""
    scanned = (feed_items.where(F.col("pos") <= max_position)
                         .withColumn("published_ts", parse_feed_date("published")))
    if observation is not None:
        bad = F.col("published").isNotNull() & F.col("published_ts").isNull()
        scanned = scanned.observe(observation, F.count(F.when(bad, 1)).alias("unparsed_dates"),
                                  F.count(F.lit(1)).alias("items"))
    return scanned


def feed_site_summary(scanned: DataFrame) -> DataFrame:
    """Per site: items, distinct links, undated and failed fetches, first and last fetch."""
    per_url = (scanned.groupBy("site", "url")
                      .agg(F.count(F.lit(1)).alias("n"),
                           F.count(F.when(F.col("published_ts").isNull(), 1)).alias("undated"),
                           F.count(F.when(F.col("html").isNull(), 1)).alias("failed"),
                           F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")))
    return (per_url.groupBy("site")
                   .agg(F.sum("n").alias("n_items"), F.count("url").alias("n_urls"),
                        F.sum("undated").alias("n_undated"), F.sum("failed").alias("n_failed"),
                        F.min("first").alias("first_fetch"), F.max("last").alias("last_fetch")))


def canonical_urls(feed_items: DataFrame) -> DataFrame:
    """Distinct (site, url) with the canonical form of the link."""
    return (feed_items.select("site", "url").distinct()
                      .withColumn("canonical_url", canonical_url("site", "url")))


def route_language(scanned: DataFrame, profiles=LANGUAGE_PROFILES) -> DataFrame:
    """Every scanned item with its extraction profile; null profile means unsupported."""
    return scanned.withColumn("profile", language_profile("lang", profiles))


def supported_items(scanned: DataFrame) -> DataFrame:
    return (route_language(scanned).where(F.col("profile").isNotNull())
                                   .select("site", "url", "fetched_at", "lang", "profile"))


def unsupported_items(scanned: DataFrame) -> DataFrame:
    """Quarantine of items in unsupported languages, with their language."""
    return (route_language(scanned).where(F.col("profile").isNull())
                                   .select("site", "url", "fetched_at", "lang"))


def stored_links(story_files: DataFrame) -> DataFrame:
    """Canonical links of every stored document that parses as JSON."""
    docs = parse_story_files(story_files).where(
        F.col("reason").isNull() | (F.col("reason") == "no_story"))
    return (docs.select(canonical_url("site", "url").alias("canonical_url"))
                .where(F.col("canonical_url").isNotNull()).distinct())


def candidate_items(scanned: DataFrame, allowed_groups=ALLOWED_GROUPS,
                    profiles=LANGUAGE_PROFILES) -> DataFrame:
    """Items of allowed source groups and supported languages, with canonical links."""
    return (scanned.where(F.col("source_group").isin(*allowed_groups)
                          & F.col("lang").isin(*profiles.keys()))
                   .withColumn("canonical_url", canonical_url("site", "url")))


def new_items(scanned: DataFrame, story_files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One candidate item per canonical link not yet stored: the earliest fetch, then the
    smallest position, then the smallest url."""
    fresh = candidate_items(scanned).join(stored_links(story_files), "canonical_url", "left_anti")
    return pick_per_key(fresh, ["canonical_url"], ["fetched_at", "pos", "url"],
                        ["site", "title", *extra])


def new_feed_urls(scanned: DataFrame, story_files: DataFrame) -> DataFrame:
    return new_items(scanned, story_files).select("canonical_url", "site", "url", "title",
                                                  "fetched_at")


def extract_article_text(feed_items: DataFrame) -> DataFrame:
    """Main text of every fetched page."""
    return feed_items.where(F.col("html").isNotNull()).select(
        "url", "fetched_at", article_text("html").alias("text"))


def clean_article_text(feed_items: DataFrame) -> DataFrame:
    """Page text with the site's boilerplate removed and newlines replaced."""
    pages = computed(feed_items.where(F.col("html").isNotNull()), "_article", article_text("html"))
    return pages.select("site", "url", "fetched_at",
                        clean_text("site", "_article").alias("text"))


def news_ingest(scanned: DataFrame, story_files: DataFrame) -> DataFrame:
    """New, cleaned articles that pass the violence screen, one per canonical link."""
    # Items are chosen by narrow rows; only then are the pages of the chosen ones looked up.
    hashed = scanned.withColumn("_page", F.when(F.col("html").isNotNull(), F.xxhash64("html")))
    items = new_items(hashed, story_files, extra=("lang", "published_ts", "_page"))
    place = ["site", "url", "fetched_at", "pos", "_page"]
    found = hashed.where(F.col("html").isNotNull()).select(*place, "html").join(items, place)
    pages = computed(found, "_article", article_text("html"))
    texts = computed(pages, "text", clean_text("site", "_article")).drop("_article")
    accepted = screened(texts.where(F.col("text") != ""), "text")
    # An item listed twice with the same page is one article.
    return (accepted.select("canonical_url", "url", "title", "published_ts", "site", "lang", "text")
            .dropDuplicates(["canonical_url"]))


def publish_texts(articles: DataFrame, topic: str = "news_text", fmt: str = "kafka",
                  options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Publish each article text as a bare UTF-8 message value (no key) to ``topic``.

    With ``fmt='kafka'`` the options name the brokers; any other format writes the
    same (topic, value) rows to ``path`` for systems that pick files up."""
    publish(articles, "text", topic, fmt, options, path)


def store_documents(articles: DataFrame) -> DataFrame:
    """Articles as store documents: file name from the link's hash, JSON content with
    the raw URL (so the store recognises the canonical link again) and the story."""
    content = F.to_json(F.struct(F.col("url").alias("URL"), F.col("title").alias("TITLE"),
                                 F.col("site").alias("SITE"), F.col("lang").alias("LANG"),
                                 F.date_format(F.to_utc_timestamp("published_ts", F.current_timezone()),
                                               "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("DATE"),
                                 F.col("text").alias("STORY"),
                                 F.col("canonical_url").alias("CANONICAL_URL")))
    return articles.select(F.concat(F.sha2("canonical_url", 256), F.lit(".txt")).alias("file_name"),
                           content.alias("content"))


def append_to_store(articles: DataFrame, store_path: str) -> None:
    """Append accepted articles to a story-file table; existing files are never rewritten."""
    store_documents(articles).write.mode("append").parquet(store_path)


def article_store_merge(scanned: DataFrame, story_files: DataFrame) -> DataFrame:
    """The store after the upsert: every stored canonical link unchanged (smallest file
    name per link), plus each ingested link not stored yet."""
    docs = parse_story_files(story_files).where(
        F.col("reason").isNull() | (F.col("reason") == "no_story"))
    keyed = docs.withColumn("canonical_url", canonical_url("site", "url")).where(
        F.col("canonical_url").isNotNull())
    stored = pick_per_key(keyed, ["canonical_url"], ["file_name"], ["url", "site", "title", "story"])
    old = stored.select("canonical_url", "url", "site", "title", F.col("story").alias("text"),
                        F.lit("store").alias("origin"))
    new = news_ingest(scanned, story_files).select(
        "canonical_url", "url", "site", "title", "text", F.lit("ingest").alias("origin"))
    return old.unionByName(new)


def write_merged_store(merged: DataFrame, store_table: str) -> None:
    """Append only the links not yet in ``store_table`` (a Parquet folder); rows already
    there are never rewritten."""
    spark = merged.sparkSession
    try:
        existing = spark.read.parquet(store_table).select("canonical_url")
        fresh = merged.join(existing, "canonical_url", "left_anti")
    except AnalysisException:  # the table does not exist yet
        fresh = merged
    fresh.write.mode("append").parquet(store_table)


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_item_scan(read_table(spark, data_dir, "feed_items"))


def run_feed_item_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items up to position 100 with parsed dates."""
    return _scanned(spark, data_dir).select("site", "pos", "title", "url", "published_ts",
                                            "fetched_at")


def run_feed_items_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every fetched RSS document, intact ones of damaged documents included."""
    fetches = read_table(spark, data_dir, "feed_fetches").select("fetch_id", "site", "feed_url", "fetched_at", "content")
    return scan_feed_xml(fetches, "content")


def run_damaged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed fetches whose document is missing or damaged, with the reason."""
    return damaged_feeds(read_table(spark, data_dir, "feed_fetches"), "content").select(
        "fetch_id", "site", "feed_url", "fetched_at", "reason", "content")


def run_feed_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, links, undated items and failed fetches per site."""
    return feed_site_summary(_scanned(spark, data_dir))


def run_canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical form of every (site, link)."""
    return canonical_urls(read_table(spark, data_dir, "feed_items"))


def run_route_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extraction profile of every supported-language item."""
    return supported_items(_scanned(spark, data_dir))


def run_unsupported_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned feed items quarantined for an unsupported language, with the language."""
    return unsupported_items(_scanned(spark, data_dir))


def run_new_feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate item per canonical link not yet stored."""
    return new_feed_urls(_scanned(spark, data_dir), read_table(spark, data_dir, "story_files"))


def run_extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main article text of every fetched page."""
    return extract_article_text(read_table(spark, data_dir, "feed_items"))


def run_clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text with per-site boilerplate removed."""
    return clean_article_text(read_table(spark, data_dir, "feed_items"))


def run_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, cleaned, screened articles ready to publish and store."""
    return news_ingest(_scanned(spark, data_dir), read_table(spark, data_dir, "story_files"))


def run_article_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article store after adding the newly ingested links."""
    return article_store_merge(_scanned(spark, data_dir),
                               read_table(spark, data_dir, "story_files"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def canonical_sql(site: str, url: str) -> str:
    fixed = f"regexp_replace({url}, '^(.*?\\.example)[^/]*', '\\1')"
    return (f"CASE WHEN {site} = 'quote_post' THEN replace({url}, '\"', '') "
            f"WHEN {site} = 'world_ledger' THEN regexp_extract({fixed}, '^([^:/]+://[^/]*)', 1) "
            f"|| '/world_' || string_split({fixed}, '/')[-1] ELSE {url} END")


def _article_sql(html: str) -> str:
    body = f"regexp_extract({html}, '(?is)<article(?:\\s[^>]*)?>(.*?)(?:</article\\s*>|\\z)', 1)"
    body = f"regexp_replace({body}, '(?is)<script(?:\\s[^>]*)?>.*?(?:</script\\s*>|\\z)', '', 'g')"
    body = f"regexp_replace({body}, '(?is)<style(?:\\s[^>]*)?>.*?(?:</style\\s*>|\\z)', '', 'g')"
    body = f"regexp_replace({body}, '<[^>]*>', '', 'g')"
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''")]:
        body = f"replace({body}, '{entity}', '{char}')"
    body = f"replace(replace(replace({body}, '&nbsp;', chr(160)), '&copy;', chr(169)), '&amp;', '&')"
    return f"trim(regexp_replace({body}, '[\\s\\x{{00A0}}]+', ' ', 'g'), ' ')"


def _clean_sql(site: str, text: str) -> str:
    t = (f"CASE WHEN {site} = 'boiler_times' THEN replace({text}, 'Subscribe to our newsletter "
         f"for the latest headlines delivered every morning.', '') ELSE {text} END")
    t = (f"CASE WHEN {site} = 'photo_daily' THEN regexp_replace({t}, "
         f"'(?s)^.*?\\(photo by REUTERS.*?\\)', '') ELSE {t} END")
    t = (f"CASE WHEN {site} IN ('menafn_east', 'menafn_gulf') THEN regexp_replace({t}, "
         f"'(?s)^\\([^)]*MENAFN[^)]*\\)', '') ELSE {t} END")
    return f"replace({t}, chr(10), ' ')"


FEED_DATE_SQL = """
CASE WHEN regexp_full_match(published, '[A-Z][a-z]{2}, \\d{1,2} [A-Z][a-z]{2} \\d{4} \\d{2}:\\d{2}:\\d{2} (GMT|[+-]\\d{4})')
     THEN coalesce(try_strptime(substr(published, 6), '%d %b %Y %H:%M:%S %z'),
                   CAST(try_strptime(substr(published, 6), '%d %b %Y %H:%M:%S GMT') AS TIMESTAMPTZ))
     WHEN regexp_full_match(published, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
     THEN CAST(try_strptime(published, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END
"""

_SCAN_SQL = f"SELECT *, {FEED_DATE_SQL} AS published_ts FROM feed_items WHERE pos <= 100"

FEED_ITEM_SCAN_SQL = f"""
SELECT site, pos, title, url, published_ts, fetched_at FROM ({_SCAN_SQL})
"""

FEED_SITE_SUMMARY_SQL = f"""
SELECT site, count(*) AS n_items, count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE published_ts IS NULL) AS n_undated,
       count(*) FILTER (WHERE html IS NULL) AS n_failed,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM ({_SCAN_SQL}) GROUP BY site
"""

CANONICAL_URLS_SQL = f"""
SELECT site, url, {canonical_sql('site', 'url')} AS canonical_url
FROM (SELECT DISTINCT site, url FROM feed_items)
"""

ROUTE_LANGUAGE_SQL = f"""
SELECT site, url, fetched_at, lang, CASE lang WHEN 'english' THEN 'en' ELSE 'ar' END AS profile
FROM ({_SCAN_SQL}) WHERE lang IN ('english', 'arabic')
"""

UNSUPPORTED_FEED_ITEMS_SQL = f"""
SELECT site, url, fetched_at, lang FROM ({_SCAN_SQL}) WHERE lang NOT IN ('english', 'arabic')
"""

EXTRACT_ARTICLE_TEXT_SQL = f"""
SELECT url, fetched_at, {_article_sql('html')} AS text FROM feed_items WHERE html IS NOT NULL
"""

CLEAN_ARTICLE_TEXT_SQL = f"""
SELECT site, url, fetched_at, {_clean_sql('site', _article_sql('html'))} AS text
FROM feed_items WHERE html IS NOT NULL
"""

_STORED_DOCS_SQL = f"""
SELECT file_name, json_extract_string(content, '$.URL') AS url,
       json_extract_string(content, '$.SITE') AS site,
       json_extract_string(content, '$.TITLE') AS title,
       json_extract_string(content, '$.STORY') AS story,
       {canonical_sql("json_extract_string(content, '$.SITE')", "json_extract_string(content, '$.URL')")}
         AS canonical_url
FROM (SELECT * FROM story_files
      WHERE CASE WHEN json_valid(content) THEN coalesce(json_type(content) = 'OBJECT', false)
                 ELSE false END)
"""

_NEW_ITEMS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY canonical_url ORDER BY fetched_at, pos, url,
                    site NULLS FIRST, title NULLS FIRST, lang NULLS FIRST,
                    published_ts NULLS FIRST, html NULLS FIRST) AS rn
  FROM (SELECT *, {canonical_sql('site', 'url')} AS canonical_url FROM ({_SCAN_SQL})
        WHERE source_group IN ('wire', 'international', 'regional', 'local')
          AND lang IN ('english', 'arabic')) c
  WHERE canonical_url NOT IN (SELECT canonical_url FROM ({_STORED_DOCS_SQL})
                              WHERE canonical_url IS NOT NULL))
WHERE rn = 1
"""

NEW_FEED_URLS_SQL = f"""
SELECT canonical_url, site, url, title, fetched_at FROM ({_NEW_ITEMS_SQL})
"""

NEWS_INGEST_SQL = f"""
WITH items AS (
  SELECT *, {_clean_sql('site', _article_sql('html'))} AS text
  FROM ({_NEW_ITEMS_SQL}) WHERE html IS NOT NULL),
tok AS (SELECT *, list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '') AS tokens
        FROM items)
SELECT canonical_url, url, title, published_ts, site, lang, text FROM tok
WHERE text <> ''
  AND list_has_any(tokens, ['killed', 'kills', 'massacre', 'bomb', 'bombing', 'bomber',
                            'beheaded', 'mass grave', 'murder', 'assassinate'])
  AND NOT list_has_any(tokens, ['earthquake', 'earthquakes', 'accident', 'floods', 'hurricanes',
                                'tornadoes', 'tsunamis', 'volcanic eruptions'])
"""

ARTICLE_STORE_MERGE_SQL = f"""
SELECT canonical_url, url, site, title, story AS text, 'store' AS origin FROM (
  SELECT *, row_number() OVER (PARTITION BY canonical_url ORDER BY file_name) AS rn
  FROM ({_STORED_DOCS_SQL}) WHERE canonical_url IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT canonical_url, url, site, title, text, 'ingest' AS origin FROM ({NEWS_INGEST_SQL})
"""
