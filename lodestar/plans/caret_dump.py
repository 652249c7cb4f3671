"""Typed tables parsed from a raw ``^``-separated dump held in ``caret_file_lines``.

Files route to tables by case-sensitive name prefix (``business``,
``review``, ``user``); lines failing a table's field rules go to a
quarantine instead of the table. Parsing is a single narrow pass.

Each ``*_SQL`` constant is an independent DuckDB statement of what the job
returns, over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import java_trim
from lodestar.session import stored
from lodestar.sources.caret import file_summary, parse_caret_table, rejected_lines
from lodestar.sources.tables import read_table, written


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "caret_file_lines")


def _parse(spark: SparkSession, folder: str, table: str, strict: bool, output: str | None,
           rejects_output: str | None) -> DataFrame:
    parsed = parse_caret_table(dump_lines(spark, folder), table, strict=strict)
    written(parsed.rejects, rejects_output)
    return written(parsed.records, output)


def caret_business_records(spark: SparkSession, folder: str, strict: bool = False,
                           output: str | None = None, rejects_output: str | None = None) -> DataFrame:
    """Business records (exactly three non-empty fields) of ``business*`` files."""
    return _parse(spark, folder, "business", strict, output, rejects_output)


def caret_review_records(spark: SparkSession, folder: str, strict: bool = False,
                         output: str | None = None, rejects_output: str | None = None) -> DataFrame:
    """Review records (exactly four fields, the last a finite number) of ``review*`` files."""
    return _parse(spark, folder, "review", strict, output, rejects_output)


def caret_user_records(spark: SparkSession, folder: str, strict: bool = False,
                       output: str | None = None, rejects_output: str | None = None) -> DataFrame:
    """User records (id and name; later fields ignored) of ``user*`` files."""
    return _parse(spark, folder, "users", strict, output, rejects_output)


def caret_rejected_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every routed line failing its table's rules: ``arity`` or ``number``."""
    return written(rejected_lines(dump_lines(spark, folder)), output)


def load_review_dump(spark: SparkSession, folder: str, strict: bool = False,
                     business_output: str | None = None, review_output: str | None = None,
                     user_output: str | None = None,
                     rejects_output: str | None = None) -> DataFrame:
    """Every review of a dump with its reviewer's ``names`` and its business's ``details``.

    One row per accepted review line; lists are sorted and free of repeats, and
    empty where nothing matches. The outputs store the parsed tables and the
    rejected lines; in strict mode a rejected line fails the run.
    """
    reviews = caret_review_records(spark, folder, strict, review_output)
    users = caret_user_records(spark, folder, strict, user_output)
    businesses = caret_business_records(spark, folder, strict, business_output)
    caret_rejected_lines(spark, folder, rejects_output)
    # Stored, so that the joins can split the reviews of a very active user or business.
    names = stored(users.groupBy(java_trim(F.col("user_id")).alias("user_id")).agg(
        F.array_sort(F.collect_set("name")).alias("names")), "reviewer-names")
    details = stored(businesses.groupBy("business_id").agg(
        F.array_sort(F.collect_set(F.struct("address", "categories"))).alias("details")),
        "business-details")
    joined = reviews.join(names, "user_id", "left").join(details, "business_id", "left")
    return joined.select(
        "file_name", "line_no", "review_id", "user_id", "business_id", "stars",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("details", F.array().cast(details.schema["details"].dataType)).alias("details"))


_FIELDS_SQL = r"""
c AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(file_name, 'business') THEN 'business'
              WHEN starts_with(file_name, 'review') THEN 'review'
              WHEN starts_with(file_name, 'user') THEN 'users' END AS target,
         list_filter(string_split(line, '^'), lambda x: x <> '') AS f
  FROM caret_file_lines
),
s AS (
  SELECT *, CASE WHEN target = 'review' AND len(f) = 4
                  AND regexp_full_match(f[4],
                      '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
                 THEN TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
            END AS stars
  FROM c WHERE target IS NOT NULL
),
r AS (
  SELECT *, CASE WHEN target = 'business' AND len(f) <> 3 THEN 'arity'
                 WHEN target = 'review' AND len(f) <> 4 THEN 'arity'
                 WHEN target = 'review' AND (stars IS NULL OR NOT isfinite(stars)) THEN 'number'
                 WHEN target = 'users' AND len(f) < 2 THEN 'arity' END AS reason
  FROM s
)"""

CARET_BUSINESS_RECORDS_SQL = f"""WITH {_FIELDS_SQL}
SELECT file_name, line_no, f[1] AS business_id, f[2] AS address, f[3] AS categories
FROM r WHERE target = 'business' AND reason IS NULL
"""

CARET_REVIEW_RECORDS_SQL = f"""WITH {_FIELDS_SQL}
SELECT file_name, line_no, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, stars
FROM r WHERE target = 'review' AND reason IS NULL
"""

CARET_USER_RECORDS_SQL = f"""WITH {_FIELDS_SQL}
SELECT file_name, line_no, f[1] AS user_id, f[2] AS name
FROM r WHERE target = 'users' AND reason IS NULL
"""

CARET_REJECTED_LINES_SQL = f"""WITH {_FIELDS_SQL}
SELECT file_name, line_no, line, target, reason FROM r WHERE reason IS NOT NULL
"""


def caret_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: routed table, lines, accepted records and rejected lines."""
    return file_summary(dump_lines(spark, folder))


CARET_FILE_SUMMARY_SQL = f"""WITH {_FIELDS_SQL.replace("FROM c WHERE target IS NOT NULL", "FROM c")}
SELECT file_name, target, count(*) AS n_lines,
       count(CASE WHEN target IS NOT NULL AND reason IS NULL THEN 1 END) AS n_records,
       count(CASE WHEN target IS NOT NULL AND reason IS NOT NULL THEN 1 END) AS n_rejected
FROM r GROUP BY file_name, target
"""

LOAD_REVIEW_DUMP_SQL = f"""WITH review AS ({CARET_REVIEW_RECORDS_SQL}),
users AS ({CARET_USER_RECORDS_SQL}),
business AS ({CARET_BUSINESS_RECORDS_SQL}),
n AS (SELECT regexp_replace(user_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS user_id,
             list(DISTINCT name ORDER BY name) AS names FROM users GROUP BY 1),
b AS (SELECT DISTINCT business_id, address, categories FROM business),
d AS (SELECT business_id, list({{'address': address, 'categories': categories}}
                               ORDER BY address, categories) AS details FROM b GROUP BY business_id)
SELECT r.file_name, r.line_no, r.review_id, r.user_id, r.business_id, r.stars,
       coalesce(names, []) AS names, coalesce(details, []) AS details
FROM review r LEFT JOIN n ON n.user_id = r.user_id LEFT JOIN d ON d.business_id = r.business_id
"""
