"""Parse a raw ``^``-separated dump directory into typed tables plus a quarantine.

A dump directory mixes files of several tables; a file belongs to a table by
a case-sensitive prefix of its base name. Lines arrive as a DataFrame of
``(file_name, line_no, line)``, either from Parquet or from
:func:`lodestar.sources.text_files.read_text_lines`, so parsing is one
narrow, fully parallel projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.records import finite
from lodestar.functions.text import caret_fields, java_trim
from lodestar.sources.text_files import read_text_lines

# Table name -> file name prefix that routes a file to it (case-sensitive).
TABLE_PREFIXES = {"business": "business", "review": "review", "users": "user"}

# A finite decimal number with optional sign, fraction and exponent, allowing
# surrounding characters at or below U+0020.
DECIMAL_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"


class RejectedLineError(ValueError):
    """Raised in strict mode when a dump line fails its table's field rules."""


@dataclass
class ParsedTable:
    records: DataFrame
    rejects: DataFrame


def route_target() -> Column:
    """The table a line's file routes to, or null for files of no table."""
    name = F.col("file_name")
    expr = None
    for table, prefix in TABLE_PREFIXES.items():
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def _stars(fields: Column) -> Column:
    raw = F.get(fields, 3)
    return F.when(raw.rlike(DECIMAL_PATTERN), java_trim(raw).try_cast("double"))


def _reason(target: Column, fields: Column) -> Column:
    n = F.size(fields)
    stars = _stars(fields)
    return (
        F.when((target == "business") & (n != 3), F.lit("arity"))
        .when((target == "review") & (n != 4), F.lit("arity"))
        .when((target == "review") & ~F.coalesce(finite(stars), F.lit(False)), F.lit("number"))
        .when((target == "users") & (n < 2), F.lit("arity"))
    )


def _classified(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("target", route_target())
        .where(F.col("target").isNotNull())
        .withColumn("fields", caret_fields(F.col("line")))
        .withColumn("reason", _reason(F.col("target"), F.col("fields")))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every routed line that fails its table's rules, with the reason."""
    return _classified(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "target", "reason"
    )


def _records(classified: DataFrame, table: str) -> DataFrame:
    accepted = classified.where((F.col("target") == table) & F.col("reason").isNull())
    f = F.col("fields")
    if table == "business":
        cols = [F.get(f, 0).alias("business_id"), F.get(f, 1).alias("address"),
                F.get(f, 2).alias("categories")]
    elif table == "review":
        cols = [F.get(f, 0).alias("review_id"), F.get(f, 1).alias("user_id"),
                F.get(f, 2).alias("business_id"), _stars(f).alias("stars")]
    else:
        cols = [F.get(f, 0).alias("user_id"), F.get(f, 1).alias("name")]
    return accepted.select("file_name", "line_no", *cols)


def parse_caret_table(lines: DataFrame, table: str, strict: bool = False) -> ParsedTable:
    """Typed records of one table from dump lines, and that table's rejects.

    ``table`` is ``business`` (exactly 3 fields), ``review`` (exactly 4, the
    last a finite number) or ``users`` (at least 2; later fields ignored).
    Empty fields collapse before counting. With ``strict`` the first
    rejected line raises :class:`RejectedLineError`.
    """
    if table not in TABLE_PREFIXES:
        raise ValueError(f"unknown dump table {table!r}; use one of {sorted(TABLE_PREFIXES)}")
    classified = _classified(lines.where(F.col("file_name").startswith(TABLE_PREFIXES[table])))
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "target", "reason"
    )
    if strict:
        first = rejects.limit(1).collect()
        if first:
            row = first[0]
            raise RejectedLineError(
                f"{row.file_name}:{row.line_no}: {row.reason} error in {table} line {row.line!r}"
            )
    return ParsedTable(_records(classified, table), rejects)


def file_summary(lines: DataFrame) -> DataFrame:
    """Per dump file: the table it routes to (null for none) and its line outcomes.

    One pass and one aggregation keyed by file name, partially aggregated
    per task, so a file holding most of the dump is still many small tasks.
    """
    classified = (
        lines.withColumn("target", route_target())
        .withColumn("fields", caret_fields(F.col("line")))
        .withColumn("reason", _reason(F.col("target"), F.col("fields")))
    )
    routed = F.col("target").isNotNull()
    return classified.groupBy("file_name", "target").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(routed & F.col("reason").isNull(), 1)).alias("n_records"),
        F.count(F.when(routed & F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )


def read_dump_directory(spark, path: str, strict: bool = False) -> dict[str, ParsedTable]:
    """Parse every table of a dump directory straight from its text files.

    Each table scans only its own files: the name prefix becomes a listing
    filter (``business*``, ``review*``, ``user*``), so files of other tables
    or of no table are never opened. Returns ``{table: ParsedTable}``.
    """
    return {
        table: parse_caret_table(read_text_lines(spark, path, glob=f"{prefix}*"), table, strict)
        for table, prefix in TABLE_PREFIXES.items()
    }
