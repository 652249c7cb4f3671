"""lodestar: review analytics, text indexing and post/hashtag jobs on Spark.

The package is a library of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), readers and text writers (``sources``),
ready-made batch jobs that read a folder of Parquet tables (``plans``) and
Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
