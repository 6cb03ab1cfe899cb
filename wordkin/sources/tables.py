"""Schemas and readers for the input tables, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordkin.sources.filesystem import FileSystem

SCHEMAS = {
    "posts": "doc_id string, text string, corpus string, board string, posted_at timestamp, stored_at timestamp",
    "raw_lines": "path string, block long, seq long, line string",
    "raw_files": "path string, content binary, modified_at timestamp",
    "file_changes": "change_id long, path string, content binary, modified_at timestamp, received_at timestamp",
    "shard_stats": "shard_id long, target string, func_num int, word string, weight_sum double, occurrences long",
    "archived_scores": "run_id long, neg_score double, word string",
    "report_lines": "report_id long, edition string, line_no long, line string",
    "run_requests": (
        "request_id long, target_word string, func_num string, corpus string, work_dir string, out_dir string"
    ),
    "watch_terms": "term string, concept string",
    "weight_steps": "curve string, from_distance long, weight double",
    "documents": "doc_id long, text string",
    "conversations": "text string",
}

_FILE_COUNT_THRESHOLD = 64
_MIN_BYTES_PER_TASK = 128 << 10
_MIN_BYTES_PER_SPLIT = 4 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_corpus(spark: SparkSession, folder: str, name: str = "posts") -> DataFrame:
    """Read a text table and repartition it if small, since its rows cost much more to process than to read."""
    return repartition_small_scan(read_table(spark, folder, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few Parquet files if their row groups yield too few splits to use the available cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    uris = df.inputFiles()
    if len(uris) >= min(parallelism, _FILE_COUNT_THRESHOLD):
        return df
    file_stats = list(
        map(FileSystem(df.sparkSession).describe_parquet, map(unquote, uris))
    )
    n_splits = sum(
        min(stats.n_row_groups, stats.n_bytes // _MIN_BYTES_PER_SPLIT + 1)
        for stats in file_stats
    )
    n_partitions = min(
        parallelism, sum(stats.n_bytes for stats in file_stats) // _MIN_BYTES_PER_TASK
    )
    return df.repartition(n_partitions) if n_partitions > n_splits else df


def union_texts(tables: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Union `(DataFrame, text column)` pairs into one corpus with a `text` column, keeping duplicates."""
    return reduce(
        DataFrame.union,
        (df.select(col(text_col).alias("text")) for df, text_col in tables),
    )
