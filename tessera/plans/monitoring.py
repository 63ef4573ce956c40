"""News sources over time: gaps between feed fetches and the daily level of violence.

Both jobs reduce documents to narrow rows before anything is shuffled, and no feed or day has to
fit in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.news import canonical_url, parse_feed_date
from tessera.functions.text import tokenize
from tessera.operators.relational import computed, pick_per_key
from tessera.plans.news import FEED_DATE_SQL, canonical_sql
from tessera.plans.stories import DISASTER_TERMS, VIOLENCE_TERMS, parse_story_files, screen_tokens
from tessera.sources.files import scan_feed_xml
from tessera.sources.tables import read_table

USUAL_DAYS = 28


def fetched_links(feed_fetches: DataFrame) -> DataFrame:
    """The different canonical links of each fetch that has any, as a list."""
    fetches = feed_fetches.select("fetch_id", "feed_url", "fetched_at", "site", "content")
    items = scan_feed_xml(fetches, "content").select("fetch_id", "feed_url", "fetched_at",
                                                     canonical_url("site", "url").alias("link"))
    return (items.where(F.col("link").isNotNull()).groupBy("fetch_id", "feed_url", "fetched_at")
            .agg(F.collect_set("link").alias("links")))


def feed_coverage_gaps(links: DataFrame) -> DataFrame:
    """Fetches that share no link with the one before in their feed: stories may have been missed.

    ``links`` is the result of :func:`fetched_links`.  A fetch is compared with the one before it
    on the same day; the first of a day, with the last of the latest earlier day that has any.
    So a window holds one day of a feed, or one row for each of its days, however often a feed
    is fetched."""
    order = ["fetched_at", "fetch_id"]
    fetch = F.struct(*order, "links")
    dated = links.withColumn("day", F.to_date("fetched_at"))
    same_day = Window.partitionBy("feed_url", "day").orderBy(*order)
    earlier_day = Window.partitionBy("feed_url").orderBy("day")
    last = (dated.groupBy("feed_url", "day").agg(F.max(fetch).alias("last"))
            .select("feed_url", "day", F.lag("last").over(earlier_day).alias("last")))
    compared = (dated.withColumn("before", F.lag(fetch).over(same_day)).join(last, ["feed_url", "day"])
                .withColumn("before", F.coalesce("before", "last")))
    return compared.where(~F.arrays_overlap("links", "before.links")).select(
        "fetch_id", "feed_url", F.col("before.fetched_at").alias("previous_fetched_at"), "fetched_at",
        F.size("links").cast("bigint").alias("n_links"))


def violence_trend(story_files: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """Stories and violent stories of every day from the first to the last, with the usual level.

    Usable stories with a date count, once for each canonical link (the smallest file name);
    a story without a link always counts.  ``usual_violent`` is the mean of the up to
    ``usual_days`` days before, null on the first day."""
    published = F.to_utc_timestamp(parse_feed_date("date"), F.current_timezone()).cast("date")
    stories = parse_story_files(story_files).where(F.col("reason").isNull()).withColumn("day", published)
    tokens = computed(stories.where(F.col("day").isNotNull()), "_tokens", tokenize("story"))
    judged = tokens.select("file_name", "day", canonical_url("site", "url").alias("link"),
                           screen_tokens("_tokens").cast("int").alias("violent"))
    keyed = judged.withColumn("unlinked", F.when(F.col("link").isNull(), F.col("file_name")))
    counted = pick_per_key(keyed, ["link", "unlinked"], ["file_name"], ["day", "violent"])
    by_day = counted.groupBy("day").agg(F.count("*").alias("n_stories"), F.sum("violent").alias("n_violent"))
    calendar = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row for each day of the calendar, so the window without a key stays small.
    before = Window.orderBy("day").rowsBetween(-usual_days, -1)
    return (calendar.join(by_day, "day", "left").fillna(0, ["n_stories", "n_violent"])
            .withColumn("usual_violent", F.avg("n_violent").over(before)))


def run_feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed fetches so late that no link of the fetch before is left."""
    return feed_coverage_gaps(fetched_links(read_table(spark, data_dir, "feed_fetches")))


def run_violence_trend(spark: SparkSession, data_dir: str, usual_days: int = USUAL_DAYS) -> DataFrame:
    """Stored stories that report violence, day by day, against the ``usual_days`` days before."""
    return violence_trend(read_table(spark, data_dir, "story_files"), usual_days)


# Reference SQL (DuckDB) over the raw tables.
VIOLENCE_TREND_SQL = f"""
WITH docs AS (
  SELECT file_name, content ->> '$.STORY' AS story, content ->> '$.DATE' AS published,
         {canonical_sql("(content ->> '$.SITE')", "(content ->> '$.URL')")} AS link
  FROM story_files
  WHERE CASE WHEN json_valid(content) THEN json_type(content, '$.STORY') = 'VARCHAR' END),
dated AS (
  SELECT file_name, link, CAST({FEED_DATE_SQL} AS DATE) AS day,
         list_has_any(string_split_regex(story, '\\s+'), {VIOLENCE_TERMS})
         AND NOT list_has_any(string_split_regex(story, '\\s+'), {DISASTER_TERMS}) AS violent
  FROM docs WHERE ({FEED_DATE_SQL}) IS NOT NULL),
counted AS (
  SELECT * FROM dated QUALIFY link IS NULL OR row_number() OVER (PARTITION BY link ORDER BY file_name) = 1),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counted)
SELECT day, count(violent) AS n_stories, count(*) FILTER (violent) AS n_violent,
       avg(count(*) FILTER (violent)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_violent
FROM days LEFT JOIN counted USING (day) GROUP BY day
"""
