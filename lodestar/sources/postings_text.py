"""Load a text index (``term TAB doc:tf`doc:tf...``) into long form.

The long form ``(term, rank, doc, tf)`` keeps each term's stored posting
order in ``rank``. Line checks are per-row expressions; only the check for
terms stored on more than one line needs a shuffle, of the term column alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One posting: a non-empty document without a colon, a colon, a decimal tf.
ENTRY_PATTERN = r"^[^:]+:[0-9]+\z"


@dataclass
class LoadedIndex:
    postings: DataFrame
    rejects: DataFrame


def _entry_ok(entry):
    return entry.rlike(ENTRY_PATTERN) & F.substring_index(entry, ":", -1).try_cast(
        "bigint"
    ).isNotNull()


def _classified(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    tab = F.instr(line, "\t")
    rest = F.substring(line, tab + 1, F.length(line))
    entries = F.split(F.regexp_replace(rest, "`+$", ""), "`", -1)
    return (
        lines.withColumn("term", F.substring_index(line, "\t", 1))
        .withColumn("entries", entries)
        .withColumn(
            "reason",
            F.when(tab == 0, F.lit("no_tab"))
            .when(F.col("term") == "", F.lit("empty_term"))
            .when(F.regexp_replace(rest, "`+$", "") == "", F.lit("no_entries"))
            .when(~F.forall("entries", _entry_ok), F.lit("bad_entry")),
        )
    )


def read_postings(lines: DataFrame) -> LoadedIndex:
    """Long-form index from stored lines, plus a quarantine of bad lines.

    A line needs a TAB, a non-empty term and one or more ``doc:tf``
    entries (trailing empty entries dropped), each with exactly one colon,
    a non-empty doc and a non-negative integer tf. A term whose valid lines
    appear more than once is rejected entirely rather than overwritten.
    """
    classified = _classified(lines)
    valid = classified.where(F.col("reason").isNull())
    repeated = (
        valid.groupBy("term").count().where(F.col("count") > 1).select("term")
    )
    kept = valid.join(repeated, "term", "left_anti")
    postings = kept.select(
        "term", F.posexplode("entries").alias("pos", "entry")
    ).select(
        "term",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.substring_index("entry", ":", 1).alias("doc"),
        F.substring_index("entry", ":", -1).cast("bigint").alias("tf"),
    )
    bad = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    dup = valid.join(repeated, "term", "left_semi").select(
        "file_name", "line_no", "line", F.lit("repeated_term").alias("reason")
    )
    return LoadedIndex(postings, bad.unionByName(dup))
