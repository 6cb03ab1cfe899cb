"""Readers and writers for score tables and ranking files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, posexplode, split

from wordkin.functions.scores import is_finite
from wordkin.functions.text import split_lines
from wordkin.sources.filesystem import FileSystem
from wordkin.sources.sequence_files import SCORE_SCHEMA, read_records, write_records

SCORE_FORMATS = ("parquet", "sequencefile", "text")


def _validate_format(file_format: str) -> None:
    if file_format not in SCORE_FORMATS:
        raise ValueError(
            f"unknown score format {file_format!r}: use one of {SCORE_FORMATS}"
        )


def _format_score_line(score: Column) -> Column:
    """Format a `score<TAB>word` line with enough precision to round-trip the double."""
    return concat_ws("\t", score.cast("string"), "word").alias("value")


def _fields(line_col: str, score_alias: str) -> list[Column]:
    fields = split(line_col, "\t", 2)
    return [fields[1].alias("word"), fields[0].cast("double").alias(score_alias)]


def write_scores(
    scores: DataFrame, output_dir: str, file_format: str = "parquet"
) -> None:
    """Write every `word` and `score` to a new directory, unsorted.

    Parquet stores scores unchanged. The two key-value formats store them negated, so that an
    ascending sort on the key puts the highest-scoring word first.
    """
    _validate_format(file_format)
    if file_format == "parquet":
        scores.select("word", "score").write.parquet(output_dir)
    elif file_format == "sequencefile":
        write_records(scores.select(0.0 - col("score"), "word"), output_dir)
    else:
        scores.select(_format_score_line(0.0 - col("score"))).write.text(output_dir)


def read_scores(
    spark: SparkSession, input_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `word` and `score` from a table written by `write_scores`, restoring the sign of negated scores."""
    _validate_format(file_format)
    if file_format == "parquet":
        return spark.read.schema("word string, score double").parquet(input_dir)
    if file_format == "sequencefile":
        negated_scores = read_records(spark, [input_dir], SCORE_SCHEMA)
    else:
        negated_scores = spark.read.text(input_dir).select(
            *_fields("value", "neg_score")
        )
    return negated_scores.select("word", (0.0 - col("neg_score")).alias("score"))


def restore_archived_scores(archived_scores: DataFrame) -> DataFrame:
    """Convert the `neg_score` of archived runs to a non-negative `score`, dropping rows with NaN or infinite scores."""
    finite_scores = archived_scores.filter(is_finite(col("neg_score")))
    return finite_scores.withColumn("score", F.abs("neg_score")).drop("neg_score")


def write_ranking(
    ranking: DataFrame, output_dir: str, *, one_file: bool = True
) -> None:
    """Write `score<TAB>word` lines in `rank` order to a new directory.

    The lines are sorted and written in parallel, as part files whose names sort in rank order.
    With `one_file`, the parts are then concatenated, which is not recommended for a full vocabulary.
    """
    lines = ranking.orderBy("rank").select(_format_score_line(col("score")))
    fs = FileSystem(ranking.sparkSession)
    if not one_file:
        lines.write.text(output_dir)
        return
    fs.refuse_existing(output_dir)
    with fs.temporary_folder(output_dir) as parts_dir:
        lines.write.text(parts_dir)
        fs.concatenate(parts_dir, f"{output_dir}/part-00000.txt")


def write_rankings(
    rankings: DataFrame, output_dir: str, partition_cols: Sequence[str]
) -> None:
    """Write multiple top-k rankings in one job, with one file per `column=value` partition directory."""
    sorted_rankings = rankings.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "rank"
    )
    sorted_rankings.select(
        *partition_cols, _format_score_line(col("score"))
    ).write.partitionBy(*partition_cols).text(output_dir)


def read_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `rank`, `word` and `score` from a single-file top-k ranking. The rank is the line number."""
    lines = spark.read.text(input_dir, wholetext=True).select(
        posexplode(split_lines(col("value")))
    )
    return lines.select(
        (col("pos") + 1).cast("long").alias("rank"), *_fields("col", "score")
    )


def read_ranked_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `word` and `score` in parallel from a ranking of any length."""
    return spark.read.text(input_dir).select(*_fields("value", "score"))
