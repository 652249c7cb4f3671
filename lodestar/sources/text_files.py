"""Read a directory of text files as ``(file_name, line_no, line)`` rows.

The scan stays splittable: a large file is read by many tasks. Line numbers
are rebuilt without a per-file sort: each row knows the block of the file it
was read from, rows of one block are contiguous within a task, and a small
per-block line count turns into an offset with a running sum. Only that
per-block summary (one row per file split) is aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decode_name(name: Column) -> Column:
    # File names arrive percent-encoded; a literal '+' must survive the
    # form-style decoder, which would turn it into a space.
    return F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_text_lines(
    spark: SparkSession, path: str, glob: str | None = None, decode_names: bool = True
) -> DataFrame:
    """Lines of every text file under ``path`` with their base file name and 1-based number.

    ``glob`` filters files by name at listing time (``pathGlobFilter``), so
    files of other tables are never opened.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("raw_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n_lines")
    )
    per_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("n_lines").over(per_file), F.lit(0))
    )
    name = _decode_name(F.col("raw_name")) if decode_names else F.col("raw_name")
    return raw.join(blocks, ["file_path", "block_start"]).select(
        name.alias("file_name"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )
