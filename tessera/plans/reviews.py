"""Review-site jobs: rankings, lookups, summaries and validation of reviews and listings.

Business ids are compared after trimming surrounding blanks and tabs (case kept).
Where a job needs per-business figures next to listings, reviews are aggregated
per business *before* any join, so the hot business (a large share of all
reviews) becomes one row and joins never see the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import double_text, is_list_literal, list_literal_items, trim_id
from tessera.operators.relational import (distinct_keys, pick_per_key, rank_rows,
                                         top_k)
from tessera.sources.tables import read_table

TOP_K = 10


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def business_averages(reviews: DataFrame) -> DataFrame:
    """Mean of non-null stars per trimmed business id (no minimum count)."""
    return (reviews.where(F.col("stars").isNotNull())
                   .groupBy(trim_id("business_id").alias("business_id"))
                   .agg(F.avg("stars").alias("avg_stars")))


def top_rated(reviews: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest averages; ties go to the smaller id in byte order."""
    return top_k(business_averages(reviews), [F.desc("avg_stars"), F.asc("business_id")], k)


def top_rated_details(reviews: DataFrame, businesses: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank first, then attach listings: an unlisted id leaves a gap.

    The ranked side has at most ``k`` rows, so it is broadcast; the listing of an id
    listed several times is the smallest (full_address, categories), nulls first.
    """
    best = top_rated(reviews, k)
    listed = businesses.select(trim_id("business_id").alias("business_id"),
                               "full_address", "categories")
    joined = listed.join(F.broadcast(best), "business_id", "inner")
    return pick_per_key(joined, ["business_id"], ["full_address", "categories"], ["avg_stars"])


def top_rated_listed(reviews: DataFrame, businesses: DataFrame, k: int = TOP_K) -> DataFrame:
    """Join listings first, remove identical rows, then rank; unlisted ids take no place,
    and a business listed with two different texts can fill two places.

    The first ``k`` rows come from at most the ``k`` best listed ids, so the ids are
    ranked first (a semi join carries ids only) and just those ``k`` ids, broadcast,
    pick up their listings: addresses and categories never shuffle."""
    listed = businesses.select(trim_id("business_id").alias("business_id"),
                               "full_address", "categories")
    listed_ids = distinct_keys(listed, F.col("business_id"), "business_id")
    best_ids = top_k(business_averages(reviews).join(listed_ids, "business_id", "left_semi"),
                     [F.desc("avg_stars"), F.asc("business_id")], k)
    joined = listed.join(F.broadcast(best_ids), "business_id", "inner").distinct()
    order = [F.desc("avg_stars"), F.asc_nulls_first("business_id"),
             F.asc_nulls_first("full_address"), F.asc_nulls_first("categories")]
    return top_k(joined.select("business_id", "full_address", "categories", "avg_stars"), order, k)


def top_rated_report_lines(reviews: DataFrame, businesses: DataFrame, k: int = TOP_K) -> DataFrame:
    """Report lines ``(id,(avg,address -- categories))`` of ``top_rated_listed``, ranked."""
    order = [F.desc("avg_stars"), F.asc_nulls_first("business_id"),
             F.asc_nulls_first("full_address"), F.asc_nulls_first("categories")]
    ranked = rank_rows(top_rated_listed(reviews, businesses, k), order)
    line = F.concat(F.lit("("), F.col("business_id"), F.lit(",("), double_text("avg_stars"),
                    F.lit(","), F.coalesce("full_address", F.lit("")), F.lit(" -- "),
                    F.coalesce("categories", F.lit("")), F.lit("))"))
    return ranked.select("rank", line.alias("line"))


def categories_in_place(businesses: DataFrame, place: str = "Palo Alto") -> DataFrame:
    """Distinct categories of listings whose address contains ``place`` (case-sensitive)."""
    matching = businesses.where(F.col("full_address").contains(place))
    return (matching.select(F.explode(list_literal_items("categories")).alias("category"))
                    .distinct())


def ratings_in_place(reviews: DataFrame, businesses: DataFrame,
                     place: str = "Stanford") -> DataFrame:
    """User and stars of every review of a business whose address contains ``place``.

    A semi join: a business listed twice does not multiply reviews.  The listings reach it
    straight from their shuffle, as adaptive execution splits a hot business only then.
    """
    ids = businesses.where(F.col("full_address").contains(place)).select(
        trim_id("business_id").alias("_bid"))
    return (reviews.join(ids, trim_id("business_id") == F.col("_bid"), "left_semi")
                   .select("user_id", "stars"))


def listing_record(businesses: DataFrame) -> DataFrame:
    """The whole listing as one ``::``-joined text, nulls as empty text."""
    return F.concat_ws("::", F.col("business_id"), F.coalesce("full_address", F.lit("")),
                       F.coalesce("categories", F.lit("")))


def ratings_for_mention(reviews: DataFrame, businesses: DataFrame,
                        text: str = "Stanford") -> DataFrame:
    """User and stars of every review of each listing whose whole record mentions ``text``.

    Each qualifying listing joins separately, so its reviews repeat for every listing.  No
    aggregation stands before the join: adaptive execution can split a hot business.
    """
    qualifying = businesses.where(listing_record(businesses).contains(text)).select(
        trim_id("business_id").alias("_bid"))
    return (reviews.join(qualifying, trim_id("business_id") == F.col("_bid"), "inner")
                   .select("user_id", "stars"))


def business_rating_summary(reviews: DataFrame) -> DataFrame:
    """Count, mean, min and max of non-null stars per trimmed business id."""
    return (reviews.groupBy(trim_id("business_id").alias("business_id"))
                   .agg(F.count("stars").alias("n_reviews"), F.avg("stars").alias("avg_stars"),
                        F.min("stars").alias("min_stars"), F.max("stars").alias("max_stars")))


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct (business, category) pairs over all listings of each business."""
    return (businesses.select(trim_id("business_id").alias("business_id"),
                              F.explode(list_literal_items("categories")).alias("category"))
                      .distinct())


def category_rating_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars per category.

    Reviews are reduced to (count, sum) per business before joining the category
    pairs, so the join and the final aggregation are as small as the listings.
    """
    per_business = (reviews.where(F.col("stars").isNotNull())
                           .groupBy(trim_id("business_id").alias("business_id"))
                           .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")))
    joined = business_categories(businesses).join(per_business, "business_id", "inner")
    return (joined.groupBy("category")
                  .agg(F.count(F.lit(1)).alias("n_businesses"),
                       F.sum("n").alias("n_reviews"),
                       (F.sum("s") / F.sum("n")).alias("avg_stars")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Rows, rated rows, mean stars and distinct businesses per user.

    Two aggregation levels (user and business, then user) replace a distinct count.
    """
    per_pair = (reviews.groupBy("user_id", trim_id("business_id").alias("business_id"))
                       .agg(F.count(F.lit(1)).alias("rows"), F.count("stars").alias("rated"),
                            F.sum("stars").alias("s")))
    return (per_pair.groupBy("user_id")
                    .agg(F.sum("rows").alias("n_rows"), F.sum("rated").alias("n_rated"),
                         (F.sum("s") / F.sum("rated")).alias("avg_stars"),
                         F.count(F.lit(1)).alias("n_businesses")))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose trimmed business id matches no trimmed listing id (an anti join
    against the listed ids, which splits a hot business)."""
    listed = businesses.select(trim_id("business_id").alias("_bid"))
    trimmed = reviews.withColumn("business_id", trim_id("business_id"))
    return (trimmed.join(listed, F.col("business_id") == F.col("_bid"), "left_anti")
                   .select("review_id", "user_id", "business_id", "stars"))


def approx_reviewers_per_business(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business from a DataSketches HLL sketch.

    The sketch starts in a compact list mode and becomes a dense array of 2^lg_k
    registers only for large groups, so the long tail of businesses with a few
    reviews stays small in the partial aggregates; ``approx_count_distinct`` keeps a
    dense buffer for every group.  lg_k = 14 gives a relative standard error of
    about 0.8%."""
    sketch = F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)  # an empty id counts, too
    return (reviews.groupBy(trim_id("business_id").alias("business_id"))
                   .agg(F.hll_sketch_estimate(sketch).alias("approx_reviewers")))


def approx_median_stars(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median of non-null stars per business (rank error at most n / accuracy)."""
    return (reviews.where(F.col("stars").isNotNull())
                   .groupBy(trim_id("business_id").alias("business_id"))
                   .agg(F.percentile_approx("stars", 0.5, accuracy).alias("median_stars")))


def validate_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review row with its first problem (null when clean).

    Equal rows are counted with one aggregation instead of a window (the key holds
    the review id, so no group is hot), joined once to the distinct listed ids, and
    expanded back to one row per input row.
    """
    listed = distinct_keys(businesses, trim_id("business_id"), "_bid").withColumn(
        "_listed", F.lit(True))
    groups = (reviews.groupBy("review_id", "user_id",
                              trim_id("business_id").alias("business_id"), "stars")
                     .agg(F.count(F.lit(1)).alias("_n")))
    # The null-safe comparison puts a shuffle of its own behind the distinct ids, which
    # adaptive execution needs to split a hot business.
    checked = groups.join(listed, F.col("business_id").eqNullSafe(F.col("_bid")), "left")
    first_problem = (F.when(F.col("stars").isNull(), "null_stars")
                      .when(~F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0), "stars_out_of_range")
                      .when(F.col("_listed").isNull(), "unknown_business"))
    expanded = checked.select("review_id", "user_id", "business_id", "stars",
                              first_problem.alias("_problem"),
                              F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_i"))
    problem = F.coalesce(F.col("_problem"),
                         F.when(F.col("_i") > 1, F.lit("repeated_row")))
    return expanded.select("review_id", "user_id", "business_id", "stars",
                           problem.alias("problem"))


def validate_businesses(businesses: DataFrame) -> DataFrame:
    """Every listing with its parsed category list and first problem (null when clean)."""
    trimmed = businesses.withColumn("business_id", trim_id("business_id"))
    # Listings per id as a partial-aggregated count joined back (a window would put
    # every listing of a hot id into one task; a skewed join partition is split).
    counts = trimmed.groupBy(F.col("business_id").alias("_bid")).agg(
        F.count(F.lit(1)).alias("_rows"))
    joined = trimmed.join(counts, trimmed["business_id"].eqNullSafe(counts["_bid"]), "inner")
    well_formed = is_list_literal("categories")
    category_list = F.when(well_formed, list_literal_items("categories"))
    problem = (F.when(F.col("categories").isNull(), "null_categories")
                .when(~well_formed, "malformed_categories")
                .when(F.col("full_address").isNull(), "null_address")
                .when(F.col("_rows") > 1, "repeated_id"))
    return joined.select("business_id", "full_address", category_list.alias("category_list"),
                         problem.alias("problem"))


# ---------------------------------------------------------------- runners (spark, data_dir)

def run_top_rated(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` businesses with the highest mean stars, ties by id."""
    return top_rated(_reviews(spark, data_dir), k)


def run_top_rated_details(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Listing details of the ``k`` top-rated ids; unlisted ids leave gaps."""
    return top_rated_details(_reviews(spark, data_dir), _businesses(spark, data_dir), k)


def run_top_rated_listed(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-rated listing rows, joining listings before ranking."""
    return top_rated_listed(_reviews(spark, data_dir), _businesses(spark, data_dir), k)


def run_top_rated_report_lines(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-rated listing rows as numbered report lines."""
    return top_rated_report_lines(_reviews(spark, data_dir), _businesses(spark, data_dir), k)


def run_categories_in_place(spark: SparkSession, data_dir: str, place: str = "Palo Alto") -> DataFrame:
    """Distinct categories of listings whose address contains ``place``."""
    return categories_in_place(_businesses(spark, data_dir), place)


def run_ratings_in_place(spark: SparkSession, data_dir: str, place: str = "Stanford") -> DataFrame:
    """User and stars of each review of a business with ``place`` in its address."""
    return ratings_in_place(_reviews(spark, data_dir), _businesses(spark, data_dir), place)


def run_ratings_for_mention(spark: SparkSession, data_dir: str, text: str = "Stanford") -> DataFrame:
    """User and stars per review and qualifying listing mentioning ``text``."""
    return ratings_for_mention(_reviews(spark, data_dir), _businesses(spark, data_dir), text)


def run_business_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and star statistics per reviewed business."""
    return business_rating_summary(_reviews(spark, data_dir))


def run_business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (business, category) pairs over all listings."""
    return business_categories(_businesses(spark, data_dir))


def run_category_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars per category."""
    return category_rating_averages(_reviews(spark, data_dir), _businesses(spark, data_dir))


def run_reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rated rows, mean stars and distinct businesses per user."""
    return reviewer_activity(_reviews(spark, data_dir))


def run_orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming a business that has no listing."""
    return orphan_reviews(_reviews(spark, data_dir), _businesses(spark, data_dir))


def run_approx_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct reviewers per business."""
    return approx_reviewers_per_business(_reviews(spark, data_dir))


def run_approx_median_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median stars per business."""
    return approx_median_stars(_reviews(spark, data_dir))


def run_validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with its first problem, null when clean."""
    return validate_reviews(_reviews(spark, data_dir), _businesses(spark, data_dir))


def run_validate_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its parsed categories and first problem."""
    return validate_businesses(_businesses(spark, data_dir))


def run_review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows that validation rejects, with their first problem."""
    checked = validate_reviews(_reviews(spark, data_dir), _businesses(spark, data_dir))
    return checked.where(F.col("problem").isNotNull())


def run_listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business listings that validation flags, with their first problem."""
    return validate_businesses(_businesses(spark, data_dir)).where(F.col("problem").isNotNull())


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the job above returns, over the raw tables registered as
# views under their own names; tests compare the Spark jobs with them.

_TID = "trim(business_id, ' ' || chr(9))"
_ITEMS = ("list_filter(list_transform(string_split(regexp_replace(regexp_replace("
          "categories, '^List\\(', ''), '\\)$', ''), ','), "
          "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')")

TOP_RATED_SQL = f"""
SELECT {_TID} AS business_id, avg(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL
GROUP BY 1 ORDER BY avg_stars DESC, business_id LIMIT 10
"""

TOP_RATED_DETAILS_SQL = f"""
WITH best AS ({TOP_RATED_SQL}),
listed AS (
  SELECT {_TID} AS business_id, full_address, categories,
         row_number() OVER (PARTITION BY {_TID}
                            ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
  FROM businesses)
SELECT b.business_id, l.full_address, l.categories, b.avg_stars
FROM best b JOIN listed l ON l.business_id = b.business_id AND l.rn = 1
"""

TOP_RATED_LISTED_SQL = f"""
WITH avgs AS (
  SELECT {_TID} AS business_id, avg(stars) AS avg_stars
  FROM reviews WHERE stars IS NOT NULL GROUP BY 1),
joined AS (
  SELECT DISTINCT a.business_id, b.full_address, b.categories, a.avg_stars
  FROM avgs a JOIN businesses b ON {_TID.replace('business_id', 'b.business_id')} = a.business_id)
SELECT * FROM joined
ORDER BY avg_stars DESC, business_id ASC NULLS FIRST, full_address ASC NULLS FIRST,
         categories ASC NULLS FIRST
LIMIT 10
"""

TOP_RATED_REPORT_LINES_SQL = f"""
WITH top AS ({TOP_RATED_LISTED_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, business_id ASC NULLS FIRST,
                               full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS INTEGER)
       AS rank,
       '(' || business_id || ',(' || CAST(avg_stars AS VARCHAR) || ',' || coalesce(full_address, '')
       || ' -- ' || coalesce(categories, '') || '))' AS line
FROM top
"""

CATEGORIES_IN_PLACE_SQL = f"""
SELECT DISTINCT unnest({_ITEMS}) AS category
FROM businesses WHERE contains(full_address, 'Palo Alto')
"""

RATINGS_IN_PLACE_SQL = f"""
SELECT user_id, stars FROM reviews
WHERE {_TID} IN (SELECT {_TID} FROM businesses WHERE contains(full_address, 'Stanford'))
"""

RATINGS_FOR_MENTION_SQL = f"""
SELECT r.user_id, r.stars
FROM reviews r JOIN businesses b
  ON {_TID.replace('business_id', 'r.business_id')} = {_TID.replace('business_id', 'b.business_id')}
WHERE contains(b.business_id || '::' || coalesce(b.full_address, '') || '::'
               || coalesce(b.categories, ''), 'Stanford')
"""

BUSINESS_RATING_SUMMARY_SQL = f"""
SELECT {_TID} AS business_id, count(stars) AS n_reviews, avg(stars) AS avg_stars,
       min(stars) AS min_stars, max(stars) AS max_stars
FROM reviews GROUP BY 1
"""

BUSINESS_CATEGORIES_SQL = f"""
SELECT DISTINCT {_TID} AS business_id, unnest({_ITEMS}) AS category FROM businesses
"""

CATEGORY_RATING_AVERAGES_SQL = f"""
WITH cats AS ({BUSINESS_CATEGORIES_SQL}),
rated AS (SELECT {_TID} AS business_id, stars FROM reviews WHERE stars IS NOT NULL)
SELECT c.category, count(DISTINCT r.business_id) AS n_businesses, count(*) AS n_reviews,
       avg(r.stars) AS avg_stars
FROM cats c JOIN rated r ON r.business_id = c.business_id
GROUP BY c.category
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_rows, count(stars) AS n_rated, avg(stars) AS avg_stars,
       count(DISTINCT {_TID}) AS n_businesses
FROM reviews GROUP BY user_id
"""

ORPHAN_REVIEWS_SQL = f"""
SELECT review_id, user_id, {_TID} AS business_id, stars FROM reviews
WHERE {_TID} NOT IN (SELECT {_TID} FROM businesses WHERE business_id IS NOT NULL)
"""

VALIDATE_REVIEWS_SQL = f"""
WITH t AS (
  SELECT review_id, user_id, {_TID} AS business_id, stars FROM reviews),
listed AS (SELECT DISTINCT {_TID} AS bid FROM businesses),
numbered AS (
  SELECT t.*, row_number() OVER (PARTITION BY review_id, user_id, business_id, stars) AS rn,
         l.bid IS NOT NULL AS is_listed
  FROM t LEFT JOIN listed l ON l.bid = t.business_id)
SELECT review_id, user_id, business_id, stars,
       CASE WHEN stars IS NULL THEN 'null_stars'
            WHEN stars NOT IN (1, 2, 3, 4, 5) THEN 'stars_out_of_range'
            WHEN NOT is_listed THEN 'unknown_business'
            WHEN rn > 1 THEN 'repeated_row' END AS problem
FROM numbered
"""

VALIDATE_BUSINESSES_SQL = f"""
SELECT {_TID} AS business_id, full_address,
       CASE WHEN starts_with(categories, 'List(') AND ends_with(categories, ')')
            THEN {_ITEMS} END AS category_list,
       CASE WHEN categories IS NULL THEN 'null_categories'
            WHEN NOT (starts_with(categories, 'List(') AND ends_with(categories, ')'))
              THEN 'malformed_categories'
            WHEN full_address IS NULL THEN 'null_address'
            WHEN count(*) OVER (PARTITION BY {_TID}) > 1 THEN 'repeated_id' END AS problem
FROM businesses
"""

REVIEW_QUARANTINE_SQL = f"SELECT * FROM ({VALIDATE_REVIEWS_SQL}) WHERE problem IS NOT NULL"

LISTING_QUARANTINE_SQL = f"SELECT * FROM ({VALIDATE_BUSINESSES_SQL}) WHERE problem IS NOT NULL"
