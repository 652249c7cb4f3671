"""Business, review and user analytics over ``business_rows``, ``review_rows`` and ``reviewer_rows``.

Every job takes a session and the folder holding the Parquet tables, plus
its parameters, and returns a DataFrame; jobs with a text export also take an
optional ``output`` folder. Common rules:

* business rows with any null field are bad rows for jobs that read details;
* a review row is valid when the ids a job reads are present and its stars
  are finite (not null, NaN or infinite); repeated rows each count;
* reviewer ids are trimmed of characters at or below U+0020.

Aggregates run before joins, so a join meets one row per business or user
instead of one per review, and partial aggregation absorbs hot businesses.

Each ``*_SQL`` constant is an independent DuckDB statement of what the job
returns, over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.records import (
    equals_ignore_case,
    has_state,
    no_nulls,
    palo_alto_like,
    state_code,
    valid_review,
    zip_code,
)
from lodestar.functions.text import java_trim
from lodestar.operators import relational as rel
from lodestar.sources.bucketed import join_buckets, store_in_buckets
from lodestar.sources.tables import read_table, written
from lodestar.sources.text_sinks import export_lines, key_value_line

# Size of the sketches behind distinct-user estimates, as a power of two. Small
# groups are counted nearly exactly, large ones to about 2%.
SKETCH_LOG_SIZE = 12


def business_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "business_rows")


def business_details(spark: SparkSession, folder: str) -> DataFrame:
    """Business rows with no null field."""
    return business_rows(spark, folder).where(no_nulls("business_id", "address", "categories"))


def valid_reviews(spark: SparkSession, folder: str, need_user: bool = False,
                  need_business: bool = True) -> DataFrame:
    return read_table(spark, folder, "review_rows").where(
        valid_review("business_id" if need_business else None, "user_id" if need_user else None)
    )


def reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer rows with trimmed ids and a name."""
    return (
        read_table(spark, folder, "reviewer_rows")
        .where(F.col("name").isNotNull())
        .select(java_trim(F.col("user_id")).alias("user_id"), "name")
    )


def _export(df: DataFrame, output: str | None, *columns: str | Column,
            ordered_by: str | None = None) -> DataFrame:
    return export_lines(df, key_value_line(*columns), output, ordered_by)


def _rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """``(business_id, n_reviews, sum_stars)`` over valid reviews."""
    return valid_reviews(spark, folder).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("sum_stars")
    )


# --- address filters and counts -------------------------------------------------

def ny_business_counts(spark: SparkSession, folder: str, text: str = "NY",
                       output: str | None = None) -> DataFrame:
    """Rows per (business_id, address) whose address contains ``text`` (case-sensitive).

    The export writes ``business_id^address TAB n``.
    """
    rows = rel.filter_contains(business_details(spark, folder), "address", text)
    result = rel.count_by_key(rows, ["business_id", "address"])
    return _export(result, output, F.concat_ws("^", "business_id", "address"), "n")


NY_BUSINESS_COUNTS_SQL = """
SELECT business_id, address, count(*) AS n
FROM business_rows
WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
  AND contains(address, 'NY')
GROUP BY business_id, address
"""


def palo_alto_address_counts(spark: SparkSession, folder: str,
                             output: str | None = None) -> DataFrame:
    """Rows per original address whose lower-cased form has a word character before 'palo alto'."""
    rows = business_details(spark, folder).where(palo_alto_like(F.col("address")))
    result = rel.count_by_key(rows, ["address"])
    return _export(result, output, "address", "n")


PALO_ALTO_ADDRESS_COUNTS_SQL = r"""
SELECT address, count(*) AS n
FROM business_rows
WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
  AND regexp_matches(lower(address), '[A-Za-z0-9_]palo[ \t\n\x0B\f\r]*alto')
GROUP BY address
"""


def top_zip_codes(spark: SparkSession, folder: str, k: int = 10,
                  output: str | None = None) -> DataFrame:
    """The ``k`` ZIP codes with the most business rows (repeats counted), ties by ZIP."""
    zips = business_details(spark, folder).select(zip_code(F.col("address")).alias("zip"))
    counts = rel.count_by_key(zips.where(F.col("zip").isNotNull()), ["zip"])
    result = rel.top_k(counts, [F.col("n").desc(), F.col("zip")], k).select("rank", "zip", "n")
    return _export(result, output, "zip", "n", ordered_by="rank")


_ZIP_SQL = (
    "CASE WHEN regexp_full_match(right(address, 5), '[0-9]{5}') THEN right(address, 5) END"
)

TOP_ZIP_CODES_SQL = f"""
WITH z AS (
  SELECT {_ZIP_SQL} AS zip FROM business_rows
  WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
), c AS (SELECT zip, count(*) AS n FROM z WHERE zip IS NOT NULL GROUP BY zip)
SELECT CAST(row_number() OVER (ORDER BY n DESC, zip) AS INTEGER) AS rank, zip, n
FROM c ORDER BY n DESC, zip LIMIT 10
"""


# --- ratings from reviews alone ---------------------------------------------------

def business_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and mean stars per business with valid reviews (no join)."""
    return _rating_stats(spark, folder).select(
        "business_id", "n_reviews", (F.col("sum_stars") / F.col("n_reviews")).alias("avg_stars")
    )


BUSINESS_RATING_SUMMARY_SQL = """
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM review_rows
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
GROUP BY business_id
"""


def _ranked_averages(spark: SparkSession, folder: str, k: int, ascending: bool) -> DataFrame:
    avgs = rel.avg_by_key(valid_reviews(spark, folder), ["business_id"], "stars", "avg_stars")
    score = F.col("avg_stars").asc() if ascending else F.col("avg_stars").desc()
    return rel.top_k(avgs, [score, F.col("business_id")], k).select(
        "rank", "business_id", "avg_stars"
    )


def top_rated_businesses(spark: SparkSession, folder: str, k: int = 10,
                         output: str | None = None) -> DataFrame:
    """The ``k`` highest mean ratings, from reviews alone; ties by business_id."""
    result = _ranked_averages(spark, folder, k, ascending=False)
    return _export(result, output, "business_id", "avg_stars", ordered_by="rank")


def lowest_rated_businesses(spark: SparkSession, folder: str, k: int = 10,
                            output: str | None = None) -> DataFrame:
    """The ``k`` lowest mean ratings, from reviews alone; ties by business_id."""
    result = _ranked_averages(spark, folder, k, ascending=True)
    return _export(result, output, "business_id", "avg_stars", ordered_by="rank")


_AVG_SQL = """
WITH a AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review_rows
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
  GROUP BY business_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_stars {d}, business_id) AS INTEGER) AS rank,
       business_id, avg_stars
FROM a ORDER BY avg_stars {d}, business_id LIMIT 10
"""
TOP_RATED_BUSINESSES_SQL = _AVG_SQL.format(d="DESC")
LOWEST_RATED_BUSINESSES_SQL = _AVG_SQL.format(d="ASC")


# --- joins with business details --------------------------------------------------

def business_match_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How many businesses and valid review rows found each other; always one row."""
    per_business = valid_reviews(spark, folder).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    matched = rel.semi_join(per_business, business_details(spark, folder), "business_id")
    return matched.agg(
        F.count(F.lit(1)).alias("matched_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matched_rows"),
    )


BUSINESS_MATCH_TOTALS_SQL = """
SELECT count(DISTINCT r.business_id) AS matched_keys, count(*) AS matched_rows
FROM review_rows r
WHERE r.business_id IS NOT NULL AND r.stars IS NOT NULL AND isfinite(r.stars)
  AND r.business_id IN (
    SELECT business_id FROM business_rows
    WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL)
"""


def top_rated_business_details(spark: SparkSession, folder: str, k: int = 10,
                               output: str | None = None,
                               totals_output: str | None = None) -> DataFrame:
    """Highest means among businesses in both tables; each detail variant takes a slot.

    Means are computed per business first, then joined to the distinct detail
    rows, so the join sees one row per business. ``totals_output`` also writes
    :func:`business_match_totals` as ``matched_keys TAB matched_rows``.
    """
    avgs = rel.avg_by_key(valid_reviews(spark, folder), ["business_id"], "stars", "avg_stars")
    candidates = rel.join_dimension(
        avgs, business_details(spark, folder).select("business_id", "address", "categories"),
        "business_id",
    )
    order = [F.col("avg_stars").desc(), F.col("business_id"), F.col("address"),
             F.col("categories")]
    result = rel.top_k(candidates, order, k).select(
        "rank", "business_id", "address", "categories", "avg_stars"
    )
    if totals_output:
        _export(business_match_totals(spark, folder), totals_output, "matched_keys", "matched_rows")
    return _export(result, output, "business_id", "address", "categories", "avg_stars",
                   ordered_by="rank")


TOP_RATED_BUSINESS_DETAILS_SQL = """
WITH a AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review_rows
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
  GROUP BY business_id
), d AS (
  SELECT DISTINCT business_id, address, categories FROM business_rows
  WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
), c AS (SELECT d.business_id, address, categories, avg_stars FROM a JOIN d USING (business_id))
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, business_id, address, categories)
            AS INTEGER) AS rank,
       business_id, address, categories, avg_stars
FROM c ORDER BY avg_stars DESC, business_id, address, categories LIMIT 10
"""


def reviews_with_business_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid review joined to each distinct detail row of its business.

    A hot business is handled by AQE's skew-join splitting on the review side.
    """
    details = business_details(spark, folder).select("business_id", "address", "categories")
    joined = rel.join_dimension(valid_reviews(spark, folder), details, "business_id")
    return joined.select("review_id", "user_id", "business_id", "stars", "address", "categories")


REVIEWS_WITH_BUSINESS_DETAILS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, d.address, d.categories
FROM review_rows r JOIN (
  SELECT DISTINCT business_id, address, categories FROM business_rows
  WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
) d ON r.business_id = d.business_id
WHERE r.stars IS NOT NULL AND isfinite(r.stars)
"""


def stored_review_details(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """The rows of :func:`reviews_with_business_details` from tables stored in buckets by business.

    Storing costs one shuffle of each table. Jobs that join the same reviews and details
    again and again keep the two tables and call ``join_buckets`` on them, without a shuffle.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    details = business_details(spark, folder).select("business_id", "address", "categories").distinct()
    facts = valid_reviews(spark, folder).select("review_id", "user_id", "business_id", "stars")
    joined = join_buckets(
        store_in_buckets(facts, "bucketed-reviews", "business_id", buckets, spread_by="review_id"),
        store_in_buckets(details, "bucketed-details", "business_id", buckets), "business_id")
    return joined.select("review_id", "user_id", "business_id", "stars", "address", "categories")


def stanford_review_ratings(spark: SparkSession, folder: str, pattern: str = "stanford,",
                            output: str | None = None) -> DataFrame:
    """``(user_id, stars)`` of every valid review of a business whose lower-cased address contains ``pattern``."""
    places = business_details(spark, folder).where(
        F.lower(F.col("address")).contains(pattern)
    )
    reviews = valid_reviews(spark, folder, need_user=True)
    result = rel.semi_join(reviews, places, "business_id").select("user_id", "stars")
    return _export(result, output, "user_id", "stars")


STANFORD_REVIEW_RATINGS_SQL = """
SELECT user_id, stars FROM review_rows
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
  AND business_id IN (
    SELECT business_id FROM business_rows
    WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
      AND contains(lower(address), 'stanford,'))
"""


def texas_review_counts(spark: SparkSession, folder: str, state: str = "TX",
                        output: str | None = None) -> DataFrame:
    """Valid reviews per business whose address holds ``state`` between white space and a ZIP."""
    places = business_details(spark, folder).where(has_state(F.col("address"), state))
    counts = rel.count_by_key(valid_reviews(spark, folder), ["business_id"])
    result = rel.semi_join(counts, places, "business_id")
    return _export(result, output, "business_id", "n")


TEXAS_REVIEW_COUNTS_SQL = r"""
SELECT business_id, count(*) AS n FROM review_rows
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
  AND business_id IN (
    SELECT business_id FROM business_rows
    WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
      AND regexp_matches(address, '[ \t\n\x0B\f\r]TX[ \t\n\x0B\f\r]+[0-9]{5}'))
GROUP BY business_id
"""


# --- users ------------------------------------------------------------------------

def user_name_lookup(spark: SparkSession, folder: str, name: str = "avel k.") -> DataFrame:
    """Distinct (trimmed user_id, stored name) whose name equals ``name`` ignoring case."""
    users = read_table(spark, folder, "reviewer_rows").where(
        equals_ignore_case(F.col("name"), name)
    )
    return users.select(java_trim(F.col("user_id")).alias("user_id"), "name").distinct()


_TRIM_SQL = r"regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

USER_NAME_LOOKUP_SQL = f"""
SELECT DISTINCT {_TRIM_SQL} AS user_id, name FROM reviewer_rows
WHERE lower(name) = lower('avel k.')
"""


def user_average_rating(spark: SparkSession, folder: str, name: str = "avel k.",
                        output: str | None = None) -> DataFrame:
    """Mean stars of each user named ``name`` (ignoring case): one row per id and spelling.

    The matching users are few, so the join is planned after the name filter
    and AQE can broadcast them against the review table.
    """
    users = user_name_lookup(spark, folder, name)
    reviews = read_table(spark, folder, "review_rows").where(valid_review(None, "user_id"))
    joined = users.join(reviews.select("user_id", "stars"), "user_id")
    result = joined.groupBy("user_id", "name").agg(F.avg("stars").alias("avg_stars")).select(
        "name", "avg_stars"
    )
    return _export(result, output, "name", "avg_stars")


USER_AVERAGE_RATING_SQL = f"""
WITH u AS (
  SELECT DISTINCT {_TRIM_SQL} AS user_id, name FROM reviewer_rows
  WHERE lower(name) = lower('avel k.')
)
SELECT u.name, avg(r.stars) AS avg_stars
FROM u JOIN review_rows r ON r.user_id = u.user_id
WHERE r.stars IS NOT NULL AND isfinite(r.stars)
GROUP BY u.user_id, u.name
"""


def top_reviewers(spark: SparkSession, folder: str, k: int = 10,
                  output: str | None = None) -> DataFrame:
    """The ``k`` known users with the most valid reviews, as id and name per spelling."""
    counts = rel.count_by_key(valid_reviews(spark, folder, need_user=True, need_business=False),
                              ["user_id"])
    candidates = rel.join_dimension(counts, reviewers(spark, folder), "user_id")
    order = [F.col("n").desc(), F.col("user_id"), F.col("name")]
    result = rel.top_k(candidates, order, k).select("rank", "user_id", "name")
    return _export(result, output, "user_id", "name", ordered_by="rank")


TOP_REVIEWERS_SQL = f"""
WITH n AS (
  SELECT user_id, count(*) AS n FROM review_rows
  WHERE user_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars) GROUP BY user_id
), u AS (SELECT DISTINCT {_TRIM_SQL} AS user_id, name FROM reviewer_rows WHERE name IS NOT NULL),
c AS (SELECT u.user_id, u.name, n.n FROM u JOIN n ON u.user_id = n.user_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id, name) AS INTEGER) AS rank, user_id, name
FROM c ORDER BY n DESC, user_id, name LIMIT 10
"""


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewing user: valid reviews, distinct businesses and mean stars.

    Two-level aggregation (user and business, then user) instead of a
    distinct count, so no row is duplicated for the distinct part.
    """
    reviews = valid_reviews(spark, folder, need_user=True, need_business=False)
    per_pair = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.count("business_id").alias("n_businesses"),
        (F.sum("s") / F.sum("n")).alias("avg_stars"),
    )


REVIEWER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS avg_stars
FROM review_rows
WHERE user_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
GROUP BY user_id
"""


# --- data quality reports -----------------------------------------------------------

def business_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with more than one row: row count and distinct (address, categories) count."""
    variants = business_rows(spark, folder).groupBy("business_id", "address", "categories").agg(
        F.count(F.lit(1)).alias("n")
    )
    report = variants.groupBy("business_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
    )
    return report.where(F.col("n_rows") > 1)


BUSINESS_VARIANT_REPORT_SQL = """
WITH v AS (
  SELECT business_id, address, categories, count(*) AS n FROM business_rows
  GROUP BY business_id, address, categories
)
SELECT business_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM v GROUP BY business_id HAVING sum(n) > 1
"""


def orphan_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Business ids named by reviews (any stars) but absent from the business table."""
    reviews = read_table(spark, folder, "review_rows").where(F.col("business_id").isNotNull())
    counts = rel.count_by_key(reviews, ["business_id"])
    known = business_rows(spark, folder).select("business_id")
    return counts.join(known, "business_id", "left_anti")


ORPHAN_REVIEW_REPORT_SQL = """
SELECT business_id, count(*) AS n FROM review_rows
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM business_rows WHERE business_id IS NOT NULL)
GROUP BY business_id
"""


def businesses_without_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Business ids (any row) with no valid review, and their row counts.

    The review side is reduced to distinct ids first, so a hot business is
    one row before the anti-join shuffle.
    """
    counts = rel.count_by_key(business_rows(spark, folder), ["business_id"], "n_rows")
    reviewed = valid_reviews(spark, folder).select("business_id").distinct()
    return counts.join(reviewed, "business_id", "left_anti")


BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_rows FROM business_rows
WHERE business_id NOT IN (
  SELECT business_id FROM review_rows
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars))
GROUP BY business_id
"""


def review_exact_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The review table with exact repeated rows removed (null = null, NaN = NaN)."""
    return written(read_table(spark, folder, "review_rows").distinct(), output)


REVIEW_EXACT_DEDUP_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars FROM review_rows
"""


def approx_distinct_reviewers_per_business(spark: SparkSession, folder: str,
                                           log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct reviewing users per business (HyperLogLog sketch)."""
    reviews = valid_reviews(spark, folder, need_user=True)
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_size)))
        .cast("double").alias("est_reviewers")
    )


# --- ZIP and state rollups -------------------------------------------------------------

def _zip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    rows = business_details(spark, folder).select(
        zip_code(F.col("address")).alias("zip"), "business_id"
    )
    return rows.where(F.col("zip").isNotNull()).distinct()


def zip_code_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP: distinct businesses, their valid reviews and the mean rating."""
    joined = _zip_pairs(spark, folder).join(_rating_stats(spark, folder), "business_id", "left")
    return joined.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_reviews")).alias("avg_stars"),
    )


_ZIP_PAIRS_SQL = f"""
zp AS (
  SELECT DISTINCT {_ZIP_SQL} AS zip, business_id FROM business_rows
  WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
    AND {_ZIP_SQL} IS NOT NULL
), vr AS (
  SELECT business_id, stars FROM review_rows
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
)"""

ZIP_CODE_RATING_SUMMARY_SQL = f"""
WITH {_ZIP_PAIRS_SQL}
SELECT zp.zip, count(DISTINCT zp.business_id) AS n_businesses, count(vr.stars) AS n_reviews,
       avg(vr.stars) AS avg_stars
FROM zp LEFT JOIN vr ON zp.business_id = vr.business_id
GROUP BY zp.zip
"""


def top_businesses_per_zip(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` best-rated reviewed businesses of every ZIP, ties by business_id."""
    stats = _rating_stats(spark, folder).select(
        "business_id", (F.col("sum_stars") / F.col("n_reviews")).alias("avg_stars")
    )
    joined = _zip_pairs(spark, folder).join(stats, "business_id")
    ranked = rel.top_k_per_group(
        joined, ["zip"], [F.col("avg_stars").desc(), F.col("business_id")], k
    )
    return ranked.select("zip", "rank", "business_id", "avg_stars")


TOP_BUSINESSES_PER_ZIP_SQL = f"""
WITH {_ZIP_PAIRS_SQL}, a AS (SELECT business_id, avg(stars) AS avg_stars FROM vr GROUP BY business_id),
r AS (
  SELECT zp.zip, zp.business_id, a.avg_stars,
         row_number() OVER (PARTITION BY zp.zip ORDER BY a.avg_stars DESC, zp.business_id) AS rn
  FROM zp JOIN a ON zp.business_id = a.business_id
)
SELECT zip, CAST(rn AS INTEGER) AS rank, business_id, avg_stars FROM r WHERE rn <= 3
"""


def state_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per state code found in addresses: distinct businesses and their valid reviews."""
    pairs = business_details(spark, folder).select(
        state_code(F.col("address")).alias("state"), "business_id"
    ).where(F.col("state").isNotNull()).distinct()
    joined = pairs.join(_rating_stats(spark, folder), "business_id", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
    )


STATE_REVIEW_COUNTS_SQL = r"""
WITH sp AS (
  SELECT DISTINCT regexp_extract(address, '[ \t\n\x0B\f\r]([A-Z]{2})[ \t\n\x0B\f\r]+[0-9]{5}', 1)
         AS state, business_id
  FROM business_rows
  WHERE business_id IS NOT NULL AND address IS NOT NULL AND categories IS NOT NULL
), vr AS (
  SELECT business_id, stars FROM review_rows
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND isfinite(stars)
)
SELECT sp.state, count(DISTINCT sp.business_id) AS n_businesses, count(vr.stars) AS n_reviews
FROM sp LEFT JOIN vr ON sp.business_id = vr.business_id
WHERE sp.state <> ''
GROUP BY sp.state
"""
