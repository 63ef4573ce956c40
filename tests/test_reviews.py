import pytest
from pyspark.sql import functions as F

from tessera.plans import reviews as R
from tests.conftest import assert_same_rows, duck

SQL_CHECKED = [
    ("top_rated", R.run_top_rated, R.TOP_RATED_SQL),
    ("top_rated_details", R.run_top_rated_details, R.TOP_RATED_DETAILS_SQL),
    ("top_rated_listed", R.run_top_rated_listed, R.TOP_RATED_LISTED_SQL),
    ("top_rated_report_lines", R.run_top_rated_report_lines, R.TOP_RATED_REPORT_LINES_SQL),
    ("categories_in_place", R.run_categories_in_place, R.CATEGORIES_IN_PLACE_SQL),
    ("ratings_in_place", R.run_ratings_in_place, R.RATINGS_IN_PLACE_SQL),
    ("ratings_for_mention", R.run_ratings_for_mention, R.RATINGS_FOR_MENTION_SQL),
    ("business_rating_summary", R.run_business_rating_summary, R.BUSINESS_RATING_SUMMARY_SQL),
    ("business_categories", R.run_business_categories, R.BUSINESS_CATEGORIES_SQL),
    ("category_rating_averages", R.run_category_rating_averages, R.CATEGORY_RATING_AVERAGES_SQL),
    ("reviewer_activity", R.run_reviewer_activity, R.REVIEWER_ACTIVITY_SQL),
    ("orphan_reviews", R.run_orphan_reviews, R.ORPHAN_REVIEWS_SQL),
    ("validate_reviews", R.run_validate_reviews, R.VALIDATE_REVIEWS_SQL),
    ("validate_businesses", R.run_validate_businesses, R.VALIDATE_BUSINESSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_jobs_match_sql(spark, name, job, sql, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_top_rated_is_ordered_and_breaks_ties_by_id(spark):
    rows = [("r1", "u", f"b{i:02d}", 5.0) for i in range(12)] + [("r2", "u", " a ", 4.0)]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, "
                                          "stars double")
    got = [r.business_id for r in R.top_rated(reviews).collect()]
    assert got == [f"b{i:02d}" for i in range(10)]


def _frames(spark, reviews, businesses):
    r = spark.createDataFrame(reviews, "review_id string, user_id string, business_id string, "
                                       "stars double")
    b = spark.createDataFrame(businesses, "business_id string, full_address string, "
                                          "categories string")
    return r, b


def test_limit_then_join_differs_from_join_then_limit(spark):
    reviews = [("r", "u", f"b{i:02d}", 5.0 - i * 0.1) for i in range(11)]
    businesses = [(f"b{i:02d}", "1 Main St", "List(Bars)") for i in range(1, 11)]
    r, b = _frames(spark, reviews, businesses)
    assert R.top_rated_details(r, b).count() == 9
    assert R.top_rated_listed(r, b).count() == 10


def test_listed_twice_multiplies_only_inner_join(spark):
    reviews = [("r1", "u1", "\tb1 ", 4.0)]
    businesses = [("b1", "1 Stanford Way", "List(Tea)"), ("b1", "1 Stanford Way, CA", "List(Tea)")]
    r, b = _frames(spark, reviews, businesses)
    assert R.ratings_for_mention(r, b).count() == 2
    assert R.ratings_in_place(r, b).count() == 1
    assert R.top_rated_details(r, b).count() == 1


def test_place_in_categories_only(spark):
    businesses = [("b1", "1 Main St", "List(Near Stanford)")]
    reviews = [("r1", "u1", "b1", 3.0)]
    r, b = _frames(spark, reviews, businesses)
    assert R.ratings_in_place(r, b).count() == 0
    assert R.ratings_for_mention(r, b).count() == 1


def test_category_parsing(spark):
    businesses = [("b1", "Palo Alto", "List(Bars, Tea Rooms )"), ("b2", "Palo Alto", "List()"),
                  ("b3", "Palo Alto", None)]
    _, b = _frames(spark, [], businesses)
    got = sorted(r.category for r in R.categories_in_place(b).collect())
    assert got == ["Bars", "Tea Rooms"]


def test_validate_reviews_marks_all_but_one_repeat(spark):
    reviews = [("r1", "u1", "b1", 4.0)] * 3 + [("r2", "u1", "b1", None), ("r3", "u1", "b1", 0.0),
                                               ("r4", "u1", "zz", 2.0)]
    r, b = _frames(spark, reviews, [("b1", "x", "List(A)")])
    problems = sorted((row.review_id, row.problem or "") for row in R.validate_reviews(r, b).collect())
    assert problems == [("r1", ""), ("r1", "repeated_row"), ("r1", "repeated_row"),
                        ("r2", "null_stars"), ("r3", "stars_out_of_range"),
                        ("r4", "unknown_business")]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_reviewers_within_five_percent(spark, scale):
    from tests.conftest import data_dir
    reviews = R._reviews(spark, data_dir(scale))
    exact = (reviews.groupBy(R.trim_id("business_id").alias("business_id"))
                    .agg(F.countDistinct("user_id").alias("exact")))
    joined = R.approx_reviewers_per_business(reviews).join(exact, "business_id", "full_outer")
    bad = joined.where((F.col("approx_reviewers").isNull()) | (F.col("exact").isNull()) |
                       (F.abs(F.col("approx_reviewers") - F.col("exact")) > 0.05 * F.col("exact")))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_median_rank_law(spark, scale):
    from tests.conftest import data_dir
    reviews = R._reviews(spark, data_dir(scale))
    med = {r.business_id: r.median_stars for r in R.approx_median_stars(reviews).collect()}
    values = {}
    for row in reviews.where(F.col("stars").isNotNull()).select(
            R.trim_id("business_id").alias("b"), "stars").collect():
        values.setdefault(row.b, []).append(row.stars)
    assert set(med) == set(values)
    for bid, vals in values.items():
        vals.sort()
        n = len(vals)
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med[bid]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantines_match_sql(spark, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    assert_same_rows(R.run_review_quarantine(spark, folder), duck(folder), R.REVIEW_QUARANTINE_SQL)
    assert_same_rows(R.run_listing_quarantine(spark, folder), duck(folder), R.LISTING_QUARANTINE_SQL)


def test_clean_and_quarantine_partition_the_reviews(spark, mid_dir, scratch):
    from tessera.sources.sinks import write_split
    checked = R.run_validate_reviews(spark, mid_dir)
    write_split(checked, "problem", scratch + "/clean", scratch + "/quarantine")
    clean = spark.read.parquet(scratch + "/clean")
    quarantine = spark.read.parquet(scratch + "/quarantine")
    assert clean.count() + quarantine.count() == R._reviews(spark, mid_dir).count()
    assert "problem" not in clean.columns
    assert quarantine.where("problem IS NULL").count() == 0


def test_top_rated_written_as_tab_separated_lines(spark, mid_dir, scratch):
    from tessera.sources.sinks import write_delimited
    best = R.run_top_rated(spark, mid_dir)
    write_delimited(best, scratch + "/top")
    lines = sorted(r.value for r in spark.read.text(scratch + "/top").collect())
    assert lines == sorted(f"{r.business_id}\t{r.avg_stars}" for r in best.collect())


def test_report_lines_written_as_one_ordered_file(spark, mid_dir, scratch):
    import os
    from tessera.sources.sinks import write_lines_in_order
    lines = R.run_top_rated_report_lines(spark, mid_dir)
    write_lines_in_order(lines, "line", [F.col("rank")], scratch + "/report")
    parts = [f for f in os.listdir(scratch + "/report") if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(scratch, "report", parts[0]), encoding="utf-8") as f:
        written = f.read()
    want = [r.line for r in lines.orderBy("rank").collect()]
    # an address may hold a newline, so compare the file text, not its physical lines
    assert written == "\n".join(want) + "\n" and len(want) == 10
    assert all(w.startswith("(") and w.endswith("))") and " -- " in w for w in want)
