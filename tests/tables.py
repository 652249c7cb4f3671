"""Build small input tables for tests as Parquet files in a folder."""

from __future__ import annotations

import os

from lodestar.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each ``name=[rows]`` as ``<folder>/<name>.parquet`` with the declared schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def caret_lines(file_name: str, text: str) -> list[tuple]:
    """``(file_name, line_no, line)`` rows of a small dump file."""
    return [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]


def corpus_rows(docs: dict[str, str]) -> list[tuple]:
    return [(doc, i + 1, line) for doc, text in docs.items()
            for i, line in enumerate(text.split("\n"))]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def ranked(df, *cols: str) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]
