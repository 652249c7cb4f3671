"""Parse ``key n`` lines written by earlier counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import count_line_fields
from lodestar.sources.text_files import read_text_lines

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _classified(lines: DataFrame) -> DataFrame:
    fields = count_line_fields(F.col("line"))
    count_text = F.get(F.col("fields"), 1)
    return (
        lines.withColumn("fields", fields)
        .withColumn(
            "n",
            F.when(count_text.rlike(INTEGER_PATTERN), count_text.try_cast("bigint")),
        )
        .withColumn(
            "reason",
            F.when(F.size("fields") != 2, F.lit("fields")).when(
                F.col("n").isNull(), F.lit("count")
            ),
        )
    )


def read_key_counts(lines: DataFrame) -> DataFrame:
    """Valid ``key n`` lines as ``(file_name, line_no, key, n)``.

    A line splits at every single white-space character (trailing empty
    fields dropped) and is valid with exactly two fields, the second an
    optionally signed decimal integer that fits in 64 bits.
    """
    return (
        _classified(lines)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", F.get(F.col("fields"), 0).alias("key"), "n")
    )


def rejected_key_counts(lines: DataFrame) -> DataFrame:
    """Quarantine of count lines that are not ``key n``, with the reason."""
    return (
        _classified(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def read_key_count_files(spark, path: str) -> DataFrame:
    """Valid ``key n`` lines of every count file under ``path``."""
    return read_key_counts(read_text_lines(spark, path))
