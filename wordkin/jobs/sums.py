"""Stored word sums, updated incrementally to avoid rescanning the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from wordkin.functions.text import normalize_target
from wordkin.functions.weights import describe_weight
from wordkin.operators.stats import (
    SHARD_KEY,
    merge_partial_sums,
    validate_shards,
    score_words,
    word_stats,
)
from wordkin.operators.tokens import exclude_target
from wordkin.plans.bounded import iter_pages
from wordkin.plans.tasks import run_concurrently
from wordkin.plans.workspace import materialize, scratch_scope
from wordkin.sources.parquet import publish_tables
from wordkin.sources.store import Batch, Store, Table
from wordkin.sources.tables import SCHEMAS

WORD_SUMS = Table(
    "word_sums", "word string, weight_sum double, occurrences long", ("word",)
)
REJECTED_SHARD_ROWS = Table("quarantine", f"{SCHEMAS['shard_stats']}, reason string")


def apply_increments(batch: Batch, table: Table, increments: DataFrame) -> DataFrame:
    """Return updated totals for the keys in `increments`, which has one row per key and may hold negative values."""
    stored = batch.read(table)
    sum_cols = [name for name in stored.columns if name not in table.key]
    previous_totals = stored.select(*table.key, struct(*sum_cols).alias("before"))
    total_exprs = [
        (col(name) + coalesce(f"before.{name}", lit(0))).alias(name)
        for name in sum_cols
    ]
    return increments.join(previous_totals, list(table.key), "left").select(
        *table.key, *total_exprs
    )


class WordSums:
    """Running word sums for one target and built-in weight function. Adding a batch is idempotent by batch name."""

    def __init__(
        self, spark: SparkSession, folder: str, target: str, function: int = 0
    ):
        self._target = normalize_target(target)
        self._function = function
        self._store = Store(
            spark, folder, {"target": self._target, "weight": describe_weight(function)}
        )

    def add_shards(self, shards: DataFrame, batch_name: str = "shards") -> None:
        """Add precomputed sums from shards whose text is no longer available, and quarantine invalid rows."""
        if self._store.has_batch(batch_name):
            return
        matching_shards = shards.filter(
            (col("target") == self._target) & (col("func_num") == self._function)
        )
        accepted, rejected = validate_shards(matching_shards)
        with self._store.batch(batch_name) as batch:
            totals = apply_increments(
                batch,
                WORD_SUMS,
                merge_partial_sums(exclude_target(accepted, self._target)),
            )
            run_concurrently(
                batch.spark,
                [
                    lambda: batch.upsert(WORD_SUMS, totals),
                    lambda: batch.append(REJECTED_SHARD_ROWS, rejected),
                ],
            )

    def _add_stats(self, stats: DataFrame, batch_name: str) -> None:
        if not self._store.has_batch(batch_name):
            with self._store.batch(batch_name) as batch:
                batch.upsert(WORD_SUMS, apply_increments(batch, WORD_SUMS, stats))

    def add_documents(self, documents: DataFrame, batch_name: str) -> None:
        """Add the documents' word sums as a named batch."""
        self._add_stats(word_stats(documents, self._target, self._function), batch_name)

    def add_groups(self, documents: DataFrame, by: str) -> None:
        """Add one batch named `<by>=<value>` per distinct value of column `by`, scanning the text only once."""
        with scratch_scope(documents.sparkSession):
            stats = materialize(
                word_stats(documents, self._target, self._function, by=[by]), "sums"
            )
            for [(value,)] in iter_pages(stats.select(by).distinct(), 1):
                self._add_stats(
                    stats.filter(col(by).eqNullSafe(value)), f"{by}={value}"
                )

    def scores(self) -> DataFrame:
        """Return every word's `weight_sum`, `occurrences` and `score`."""
        return score_words(self._store.read(WORD_SUMS))

    def quarantine(self) -> DataFrame:
        """Return the rejected shard rows, each with its `reason`."""
        return self._store.read(REJECTED_SHARD_ROWS)


def score_shards(shards: DataFrame, output: str) -> DataFrame:
    """Write scores for all targets and weight functions to `output/scores` and rejected rows to `output/quarantine`."""
    accepted, rejected = validate_shards(shards)
    scores, _ = publish_tables(
        output,
        scores=score_words(merge_partial_sums(accepted, SHARD_KEY)),
        quarantine=rejected,
    )
    return scores
