r"""Remove passages that repeat across documents, found as windows of lines.

Every three consecutive lines are hashed, and single lines and pairs of lines that hold
over 50 words. A window that occurs more than once stays where it occurs first and is
removed elsewhere; overlapping windows merge, so a longer passage goes as a whole. All
steps are column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import new_output_path

WINDOW_LINES = 3

#: Fewer lines than a window make a passage of their own if they hold more words than this.
PASSAGE_WORDS = 50

WORD = r"[^\x20\x09-\x0D]+"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.split("text", "\n").alias("lines"))


def _windows(keyed: DataFrame) -> DataFrame:
    """(doc_id, text_hash, place, n_lines, h1, h2) per window; 96 bits tell windows apart.

    Three lines need a word in them, fewer lines more than ``PASSAGE_WORDS``.
    """
    def window(start, n_lines):
        lines = [F.get("lines", start + i) for i in range(n_lines)]
        words = sum((F.get("words", start + i) for i in range(1, n_lines)), F.get("words", start))
        least = 0 if n_lines == WINDOW_LINES else PASSAGE_WORDS
        # Beyond the last line there are no words, which makes the sum null.
        return F.when(words > least, F.struct(
            start.alias("place"), F.lit(n_lines).alias("n_lines"),
            F.xxhash64(*lines).alias("h1"), F.hash(*lines).alias("h2")))

    starts = F.sequence(F.lit(0), F.size("lines") - 1)
    at = lambda start: F.array(*(window(start, n) for n in range(1, WINDOW_LINES + 1)))
    return (keyed.where("lines IS NOT NULL")
            .withColumn("words", F.transform("lines", lambda line: F.regexp_count(line, F.lit(WORD))))
            .select("doc_id", "text_hash", F.explode(F.flatten(F.transform(starts, at))).alias("w"))
            .where("w IS NOT NULL").select("doc_id", "text_hash", "w.*"))


def _later_windows(windows: DataFrame) -> DataFrame:
    """Places per document of the lines that lie in a window that occurred before."""
    spark = windows.sparkSession
    repeated = windows.groupBy("h1", "h2").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where("n > 1").drop("n")
    # Stored, so that the join below can split the rows of a very frequent window.
    path = new_output_path(spark, "repeated-windows")
    repeated.write.parquet(path)
    found = windows.join(spark.read.schema(repeated.schema).parquet(path), ["h1", "h2"])
    turn = F.rank().over(Window.partitionBy("h1", "h2", "doc_id").orderBy("text_hash", "place"))
    first = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("turn") == 1)
    return (found.withColumn("turn", turn).where(~first)
            .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("place", "n_lines")).alias("windows"))
            .select("doc_id", "text_hash", F.array_sort(F.array_distinct(F.flatten(F.transform(
                "windows", lambda w: F.sequence(w.place, w.place + w.n_lines - 1))))).alias("places")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    r"""Each input row as ``row``, with ``text`` without repeated passages, ``n_lines`` and ``n_removed``.

    Lines end at ``\n``. The first occurrence is the one in the smallest ``doc_id``,
    then nearest the start. Shorter passages than three lines go if they fill whole lines
    and hold over 50 words. Windows without any word are left alone; a null text stays null. Rows with the same ``doc_id`` count
    as one document, and exactly repeated rows are treated alike. If all lines go,
    the text is empty.
    """
    keyed = _keyed(docs)
    later = _later_windows(_windows(keyed)).select(
        F.col("doc_id").alias("later_doc"), F.col("text_hash").alias("later_hash"), "places")
    same = F.col("doc_id").eqNullSafe(F.col("later_doc")) & (F.col("text_hash") == F.col("later_hash"))

    # Lines that adjoin form one stretch; the text is what lies between stretches.
    starts = F.filter("places", lambda p, i: (i == 0) | (F.get("places", i - 1) < p - 1))
    stops = F.filter("places", lambda p, i: (i == F.size("places") - 1)
                     | (F.get("places", i + 1) > p + 1))
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get("stops", k - 1) + 1)
    end = lambda k: F.coalesce(F.get("starts", k), F.size("lines"))
    between = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("starts")),
        lambda k: F.slice("lines", begin(k) + 1, end(k) - begin(k))))
    touched = F.col("places").isNotNull()
    return (
        keyed.join(later, same, "left")
        .select("row", "lines", "places", F.when(touched, starts).alias("starts"),
                F.when(touched, stops).alias("stops"))
        .select("row", "lines", F.when(touched, between).otherwise(F.col("lines")).alias("kept"))
        .select("row", F.array_join("kept", "\n").alias("text"),
                F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
                (F.size("lines") - F.size("kept")).alias("n_removed"))
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
