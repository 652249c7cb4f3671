"""From raw documents to training tokens in five stages.

Every stage takes what the one before kept, and its result is written as Parquet in
the shared folder before the next one reads it:

1. quality rules drop poor documents,
2. passages that an earlier document holds are cut out, line by line,
3. of each group of near duplicates one document stays,
4. documents that hold benchmark passages go,
5. the remaining texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.byte_bpe import RANKS_FILE, encode_texts
from lodestar.llm.decontamination import remove_contaminated
from lodestar.llm.line_dedup import remove_repeated_lines
from lodestar.llm.ngram_join import keep_one_per_group
from lodestar.llm.quality_rules import keep_good_documents
from lodestar.session import new_output_path

#: Small slices: executors still hold memory of the stages before when texts are encoded.
ENCODE_BYTES = 2 << 20


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and every quality rule."""
    return keep_good_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of repeated passages; those of which nothing is left go."""
    cleaned = remove_repeated_lines(docs).where("n_removed = 0 OR n_removed IS NULL OR n_removed < n_lines")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(
        F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col("row")[c]).alias(c) if c in changed
        else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without substantial passages of the benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), slice_bytes=ENCODE_BYTES)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
