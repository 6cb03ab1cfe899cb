"""Incrementally update scores and rankings from a document stream. Late documents are never discarded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, isnotnull, isnull, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from wordkin.functions.dates import MICROS_PER_HOUR, utc_period_start
from wordkin.functions.text import normalize_target
from wordkin.functions.weights import Weight, describe_weight
from wordkin.jobs.sums import apply_increments
from wordkin.operators.ranking import rank_top_associates
from wordkin.operators.stats import score_words, word_stats
from wordkin.operators.targets import fingerprint, weights_and_counts
from wordkin.plans.tasks import run_concurrently
from wordkin.sources.store import Batch, Store, Table
from wordkin.sources.tables import SCHEMAS
from wordkin.streaming.feed import create_store_writer

MIN_WEIGHT = 2

WORD_SCORES = Table(
    "scores",
    "word string, weight_sum double, occurrences long, score double",
    ("word",),
)

WORD_COUNTS = Table("counts", "word string, occurrences long", ("word",))
TARGET_WEIGHTS = Table(
    "weights", "target string, word string, weight_sum double", ("target", "word")
)
WATCH_RANKINGS = Table(
    "rankings", "target string, rank long, word string, score double"
)

WEEKLY_SUMS = Table(
    "sums",
    "week_start date, word string, weight_sum double, occurrences long",
    ("week_start", "word"),
)
WEEKLY_RANKINGS = Table(
    "rankings", "week_start date, rank long, word string, score double", ("week_start",)
)
QUARANTINED_POSTS = Table("set_aside", f"{SCHEMAS['posts']}, reason string")


class StreamingScores:
    """Maintain per-word sums and scores for one target. Sums are kept in streaming state; changed rows are upserted."""

    def __init__(
        self, spark: SparkSession, folder: str, target: str, weight: Weight = "presence"
    ):
        self._target = normalize_target(target)
        self._weight = weight
        self._store = Store(
            spark, folder, {"target": self._target, "weight": describe_weight(weight)}
        )

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        scores = score_words(word_stats(documents, self._target, self._weight))
        return create_store_writer(
            scores,
            self._store,
            lambda batch, updates: batch.upsert(WORD_SCORES, updates),
        )

    def scores(self) -> DataFrame:
        return self._store.read(WORD_SCORES)


class StreamingWatchRankings:
    """Maintain the top `k` words by presence score for every target in a static `(target, term)` table.

    A document without a target still lowers that target's scores, so every batch recomputes all
    rankings. It uses the stored aggregates rather than rescanning the text.
    """

    def __init__(self, spark: SparkSession, folder: str, terms: DataFrame, k: int = 20):
        self._terms, self._k = terms, k
        self._store = Store(spark, folder, {"terms": fingerprint(terms)})

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        return create_store_writer(documents.select("text"), self._store, self._apply)

    def rankings(self) -> DataFrame:
        return self._store.read(WATCH_RANKINGS)

    def _apply(self, batch: Batch, documents: DataFrame) -> None:
        weights, counts = weights_and_counts(documents, self._terms)
        weights, counts = apply_increments(
            batch, TARGET_WEIGHTS, weights
        ), apply_increments(batch, WORD_COUNTS, counts)
        write_tasks = [
            lambda: batch.upsert(WORD_COUNTS, counts),
            lambda: batch.upsert(TARGET_WEIGHTS, weights),
        ]
        run_concurrently(batch.spark, write_tasks)
        stats = batch.read(TARGET_WEIGHTS).join(batch.read(WORD_COUNTS), "word")
        batch.replace(
            WATCH_RANKINGS,
            rank_top_associates(stats, self._k, by=["target"], min_weight=MIN_WEIGHT),
        )


class StreamingWeeklyRankings:
    """Maintain the top `k` words by presence score for each UTC week of `posted_at`.

    A document is late if it was stored more than `max_delay_hours` after it was posted. Unlike a
    watermark, this check depends only on the row, so a backfill gives the same result in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: str,
        k: int = 10,
        max_delay_hours: int = 168,
    ):
        self._target = normalize_target(target)
        self._k = k
        self._max_delay_hours = max_delay_hours
        self._store = Store(
            spark,
            folder,
            {"target": self._target, "k": k, "max_delay_hours": max_delay_hours},
        )

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        return create_store_writer(
            documents.withColumn("reason", self._fault()), self._store, self._apply
        )

    def rankings(self) -> DataFrame:
        return self._store.read(WEEKLY_RANKINGS)

    def set_aside(self) -> DataFrame:
        """Return the quarantined documents, each with its `reason`: `undated`, `future_dated` or `late`."""
        return self._store.read(QUARANTINED_POSTS)

    def _fault(self) -> Column:
        delay_micros = unix_micros("stored_at") - unix_micros("posted_at")
        return (
            when(delay_micros.isNull(), "undated")
            .when(delay_micros < 0, "future_dated")
            .when(delay_micros > self._max_delay_hours * MICROS_PER_HOUR, "late")
        )

    def _apply(self, batch: Batch, documents: DataFrame) -> None:
        accepted = documents.filter(isnull("reason"))
        rejected = documents.filter(isnotnull("reason"))
        run_concurrently(
            batch.spark,
            [
                lambda: self._rerank(batch, accepted),
                lambda: batch.append(QUARANTINED_POSTS, rejected),
            ],
        )

    def _rerank(self, batch: Batch, documents: DataFrame) -> None:
        docs_with_week = documents.withColumn(
            "week_start", utc_period_start("posted_at", "week")
        )
        increments = word_stats(docs_with_week, self._target, by=["week_start"])
        updated_sums = batch.upsert(
            WEEKLY_SUMS, apply_increments(batch, WEEKLY_SUMS, increments)
        )
        # Safe to broadcast: the number of distinct weeks is small regardless of corpus size.
        stats = batch.read(WEEKLY_SUMS).join(
            broadcast(updated_sums.select("week_start").distinct()), "week_start"
        )
        batch.upsert(
            WEEKLY_RANKINGS,
            rank_top_associates(
                stats, self._k, by=["week_start"], min_weight=MIN_WEIGHT
            ),
        )
