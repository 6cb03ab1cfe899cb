"""Streaming alerts for words that repeatedly co-occur with a watched term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    sort_array,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from wordkin.functions.positions import words_near
from wordkin.operators.pairs import DEFAULT_WINDOW
from wordkin.operators.ranking import top_k
from wordkin.operators.targets import fingerprint, locate_targets
from wordkin.plans.workspace import materialize
from wordkin.sources.store import Batch, Store, Table
from wordkin.streaming.feed import create_store_writer

_PAIR_KEY = ("target", "word")
SUPPORT = Table(
    "support",
    "target string, word string, n_docs long, earliest array<timestamp>",
    _PAIR_KEY,
)
ALERTS = Table(
    "alerts", "target string, word string, n_docs long, reached_at timestamp", _PAIR_KEY
)


class StreamingAlerts:
    """Emit one alert per target-word pair that co-occurs within `window` positions in at least `min_docs` documents.

    Each pair stores only its document count and its `min_docs` earliest `stored_at` values, so its
    state is bounded and `reached_at` is correct even when documents arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terms: DataFrame,
        window: int = DEFAULT_WINDOW,
        min_docs: int = 3,
    ):
        self._terms = terms
        self._window = window
        self._min_docs = min_docs
        self._store = Store(
            spark,
            folder,
            {"terms": fingerprint(terms), "window": window, "min_docs": min_docs},
        )

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        return create_store_writer(
            documents.select("text", "stored_at"), self._store, self._apply
        )

    def alerts(self) -> DataFrame:
        return self._store.read(ALERTS)

    def _apply(self, batch: Batch, documents: DataFrame) -> None:
        nearby_word = explode(
            words_near(col("words"), col("hits"), self._window)
        ).alias("word")
        cooccurrences = locate_targets(documents, self._terms, ["stored_at"]).select(
            "target", nearby_word, "stored_at"
        )
        cooccurrences = materialize(
            cooccurrences.filter(col("word") != col("target")), "sightings"
        )
        doc_counts = cooccurrences.groupBy(*_PAIR_KEY).agg(count("*").alias("n_docs"))
        earliest = top_k(
            cooccurrences, self._min_docs, by=_PAIR_KEY, key=-unix_micros("stored_at")
        )
        partials = (
            batch.read(SUPPORT)
            .join(doc_counts, list(_PAIR_KEY), "left_semi")
            .unionByName(doc_counts, allowMissingColumns=True)
            .unionByName(
                earliest.select(*_PAIR_KEY, array("stored_at").alias("earliest")),
                allowMissingColumns=True,
            )
        )
        earliest_times = F.slice(
            sort_array(flatten(collect_list("earliest"))), 1, self._min_docs
        )
        support = partials.groupBy(*_PAIR_KEY).agg(
            F.sum("n_docs").alias("n_docs"), earliest_times.alias("earliest")
        )
        frequent_pairs = batch.upsert(SUPPORT, support).filter(
            col("n_docs") >= self._min_docs
        )
        batch.upsert(
            ALERTS,
            frequent_pairs.withColumn(
                "reached_at", get("earliest", self._min_docs - 1)
            ),
        )
