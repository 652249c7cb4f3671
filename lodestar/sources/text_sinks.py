"""Text exports: key/value lines, index lines and co-occurrence lines.

Each formatter returns a DataFrame with a ``line`` column built from Spark
expressions; :func:`write_lines` writes it as part files and refuses to
touch a path that already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import stored


class ExportError(ValueError):
    """Raised when rows cannot be written in a text format without corrupting it."""


def key_value_line(*columns: str | Column, sep: str = "\t") -> Column:
    """Columns as text joined by ``sep`` (TAB by default)."""
    return F.concat_ws(sep, *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                              for c in columns])


def write_lines(df: DataFrame, path: str, line: str = "line", ordered_by: str | None = None) -> None:
    """Write one text line per row; fail if ``path`` exists.

    With ``ordered_by`` the lines follow that column's order through the part
    files, read in the order of their names.
    """
    out = df.orderBy(ordered_by) if ordered_by else df
    out.select(F.col(line).cast("string").alias("value")).write.mode("errorifexists").text(path)


def export_lines(result: DataFrame, line: Column, output: str | None,
                 ordered_by: str | None = None) -> DataFrame:
    """Write ``line`` of every row to ``output``, if given, and return the result.

    A written result is computed once: the lines and the returned rows come
    from the same stored table.
    """
    if output is None:
        return result
    result = stored(result, "export")
    write_lines(result.withColumn("_line", line), output, "_line", ordered_by)
    return result


# Characters that would break the index text format if stored in a term or document.
INDEX_DELIMITERS = r"[:`\t\r\n]"


def postings_line() -> Column:
    """``term TAB doc:tf`doc:tf...`` of a packed index, postings in stored order."""
    entries = F.transform(
        "postings", lambda p: F.concat(p["doc"], F.lit(":"), p["tf"].cast("string"))
    )
    return F.concat(F.col("term"), F.lit("\t"), F.array_join(entries, "`"))


def stripe_line() -> Column:
    """``w1------>`` TAB ``{u:n, v:m, }`` with entries in key order."""
    entries = F.transform(
        F.array_sort(F.map_entries("stripe")),
        lambda e: F.concat(e["key"], F.lit(":"), e["value"].cast("string"), F.lit(", ")),
    )
    return F.concat(F.col("w1"), F.lit("------>\t{"), F.array_join(entries, ""), F.lit("}"))


def pair_line() -> Column:
    """``(w1,w2)`` TAB relative frequency."""
    return F.concat(F.lit("("), F.col("w1"), F.lit(","), F.col("w2"), F.lit(")\t"),
                    F.col("rel_freq").cast("string"))
