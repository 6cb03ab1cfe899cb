"""Positional index: tokenize the corpus once, then rank any target without rereading the text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from wordkin.functions.positions import distance_to_nearest, split_into_runs
from wordkin.functions.text import normalize_target, words
from wordkin.functions.weights import Weight, WeightFunction, resolve_weight
from wordkin.operators.targets import rank_words_per_run
from wordkin.plans.bounded import collect_if_small, create_local_relation
from wordkin.sources.filesystem import FileSystem

MAX_LISTED_SEGMENTS = 10_000

_DOCUMENTS_SCHEMA = (
    "segment int, doc long, postings array<struct<word: string, positions: array<int>>>"
)
_DIRECTORY_SCHEMA = "word string, segment int, occurrences long"
_VOCABULARY_SCHEMA = "word string, occurrences long"


def _build_postings(documents: DataFrame) -> DataFrame:
    tokens = transform(
        words("text"), lambda word, pos: struct(word.alias("word"), pos.alias("pos"))
    )
    postings = transform(
        split_into_runs(col("tokens"), "word"),
        lambda run: struct(run[0]["word"].alias("word"), run["pos"].alias("positions")),
    )
    id_cols = spark_partition_id().alias(
        "segment"
    ), monotonically_increasing_id().alias("doc")
    return documents.select(sort_array(tokens).alias("tokens")).select(
        *id_cols, postings.alias("postings")
    )


def _weight_sum(weight_fn: WeightFunction) -> Column:
    """Sum the weights of a word's `positions` in one document, given the target's positions in `hits`."""
    hits = col("hits")
    return aggregate(
        "positions",
        lit(0.0),
        lambda acc, pos: acc + weight_fn(distance_to_nearest(hits, pos)),
    )


class WordIndex:
    """A positional index stored as `documents` (postings), `directory` (word-to-segment lookup) and `vocabulary`.

    A document's postings are one row, so a run computes distances locally and shuffles only per-word sums.
    A *segment* is the set of rows indexed by one task. A run reads only the segments that contain its targets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> WordIndex:
        """Index the documents into a new folder."""
        spark = documents.sparkSession
        with FileSystem(spark).publishing(folder) as staging_dir:
            index = cls(spark, staging_dir)
            _build_postings(documents).write.parquet(f"{staging_dir}/documents")
            entries = (
                index.documents()
                .select("segment", inline("postings"))
                .groupBy("word", "segment")
            )
            directory = entries.agg(F.sum(size("positions")).alias("occurrences"))
            directory.sortWithinPartitions("word").write.parquet(
                f"{staging_dir}/directory"
            )
            vocabulary = (
                index.directory()
                .groupBy("word")
                .agg(F.sum("occurrences").alias("occurrences"))
            )
            vocabulary.write.parquet(f"{staging_dir}/vocabulary")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        return self._spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self._folder}/documents"
        )

    def directory(self) -> DataFrame:
        return self._spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            f"{self._folder}/directory"
        )

    def vocabulary(self) -> DataFrame:
        return self._spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{self._folder}/vocabulary"
        )

    def _segments_with(self, targets: list[str]) -> DataFrame:
        segments = (
            self.directory()
            .filter(col("word").isin(targets))
            .select("segment")
            .distinct()
        )
        segment_rows = collect_if_small(segments, MAX_LISTED_SEGMENTS)
        if segment_rows is None:
            return self.documents()
        return self.documents().filter(
            col("segment").isin([row.segment for row in segment_rows])
        )

    def weights(self, runs: Mapping[str, WeightFunction]) -> DataFrame:
        """Return `target`, `word` and `weight_sum` for words that co-occur in a document with a lowercase target."""
        target_postings = F.filter(
            "postings", lambda posting: posting["word"].isin(list(runs))
        )
        sum_exprs = (
            when(col("target") == target, _weight_sum(weight_fn))
            for target, weight_fn in runs.items()
        )
        return (
            self._segments_with(list(runs))
            .select("postings", inline(target_postings).alias("target", "hits"))
            .select("target", "hits", inline("postings"))
            .filter(col("word") != col("target"))
            .select("target", "word", coalesce(*sum_exprs).alias("weight_sum"))
            .groupBy("target", "word")
            .agg(F.sum("weight_sum").alias("weight_sum"))
        )

    def rank(self, runs: Mapping[str, Weight], k: int) -> DataFrame:
        """Return the top `k` words per target, using that target's weight, as `target`, `rank`, `word` and `score`."""
        runs = {
            normalize_target(target): resolve_weight(weight)
            for target, weight in runs.items()
        }
        targets = create_local_relation(
            self._spark, [(target,) for target in runs], "target string"
        )
        return rank_words_per_run(self.weights(runs), self.vocabulary(), targets, k)
