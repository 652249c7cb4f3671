"""Declared schemas of the input tables and a reader that never infers them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LINE_SCHEMA = _schema(("file_name", _S), ("line_no", _L), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "business_rows": _schema(("business_id", _S), ("address", _S), ("categories", _S)),
    "review_rows": _schema(
        ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D)
    ),
    "reviewer_rows": _schema(("user_id", _S), ("name", _S)),
    "caret_file_lines": LINE_SCHEMA,
    "corpus_lines": _schema(("doc", _S), ("line_no", _L), ("line", _S)),
    "stop_list": _schema(("word", _S)),
    "search_requests": _schema(("query_id", _L), ("query", _S)),
    "posts": _schema(
        ("post_id", _L), ("created_at", T.TimestampType()), ("lang", _S), ("text", _S)
    ),
    "tag_count_lines": LINE_SCHEMA,
    "posting_lines": LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` with its declared schema."""
    try:
        schema = SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}") from None
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a stored Parquet table; a path that nothing was written to yet has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written(df: DataFrame, path: str | None) -> DataFrame:
    """Store a result as a new Parquet table, if a path is given, and return its rows from there."""
    if path is None:
        return df
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
