"""Keep a stored corpus in sync with a folder tree using change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from wordkin.functions.text import normalize_target
from wordkin.jobs.sums import WORD_SUMS, apply_increments
from wordkin.operators.documents import assemble_documents
from wordkin.operators.stats import merge_partial_sums, score_words, word_stats
from wordkin.plans.tasks import run_concurrently
from wordkin.plans.workspace import materialize, scratch_scope
from wordkin.sources.file_tree import scan_archive
from wordkin.sources.store import Batch, Store, Table

_VERSION = "path string, modified_at timestamp, change_id long"
VERSIONS = Table("versions", _VERSION, ("path",))
DAMAGED_VERSIONS = Table("quarantine", _VERSION)
DOCUMENTS = Table(
    "documents", "path string, doc_no long, doc_id string, text string", ("path",)
)


def _version_key() -> Column:
    return struct("modified_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each path, ordered by `modified_at` and then `change_id`."""
    latest_version = F.max(_version_key()).alias("version")
    per_path = changes.groupBy("path").agg(
        latest_version, max_by("content", _version_key()).alias("content")
    )
    return per_path.select("path", "version.*", "content")


class CorpusMirror:
    """Maintains the documents of each file's latest version and, if `target` is set, their word sums.

    Deleted paths keep their version as a tombstone, so late, duplicate and out-of-order changes are safe:
    a change that isn't newer than the stored version is dropped before its content is decoded.
    """

    def __init__(self, spark: SparkSession, folder: str, target: str | None = None):
        self._target = None if target is None else normalize_target(target)
        self.store = Store(spark, folder, {"target": self._target})

    def load(self, snapshot: DataFrame) -> None:
        """Load a snapshot with one `content` and `modified_at` per `path`. Changes win ties on `modified_at`."""
        self._merge(snapshot.withColumn("change_id", lit(None).cast("long")))

    def apply(self, changes: DataFrame) -> None:
        """Apply change records with `change_id`, `path`, `modified_at` and `content` (null for a deletion)."""
        self._merge(get_latest_changes(changes))

    def _merge(self, versions: DataFrame) -> None:
        stored = self.versions().select("path", _version_key().alias("stored"))
        updates = versions.join(stored, "path", "left").filter(
            isnull("stored") | (_version_key() > col("stored"))
        )
        with scratch_scope(self.store.spark):
            new_versions = materialize(updates.drop("content"), "winners")
            if new_versions.isEmpty():
                return
            scan = scan_archive(updates)
            with self.store.batch("files") as batch:
                writes = [
                    lambda: self._replace_documents(
                        batch, assemble_documents(scan.chunks), new_versions
                    ),
                    lambda: batch.upsert(VERSIONS, new_versions),
                    lambda: batch.append(
                        DAMAGED_VERSIONS,
                        new_versions.join(scan.damaged, "path", "left_semi"),
                    ),
                ]
                run_concurrently(batch.spark, writes)

    def _replace_documents(
        self, batch: Batch, documents: DataFrame, changed_paths: DataFrame
    ) -> None:
        existing = batch.read(DOCUMENTS)
        added = batch.upsert(DOCUMENTS, documents, keys=changed_paths)
        if self._target is None:
            return
        removed = existing.join(changed_paths, "path", "left_semi")
        deltas = added.withColumn("sign", lit(1)).union(
            removed.withColumn("sign", lit(-1))
        )
        stats = word_stats(deltas, self._target, by=["sign"])
        stats = stats.withColumns(
            {name: col(name) * col("sign") for name in ("weight_sum", "occurrences")}
        )
        totals = materialize(
            apply_increments(batch, WORD_SUMS, merge_partial_sums(stats)), "sums"
        )
        batch.upsert(WORD_SUMS, totals.filter(col("occurrences") > 0), keys=totals)

    def documents(self) -> DataFrame:
        """Return the `path`, `doc_no`, `doc_id` and `text` of every current document."""
        return self.store.read(DOCUMENTS)

    def versions(self) -> DataFrame:
        """Return the latest `modified_at` and `change_id` of every path, including deleted ones."""
        return self.store.read(VERSIONS)

    def quarantine(self) -> DataFrame:
        """Return every applied version that was corrupt, including those since superseded."""
        return self.store.read(DAMAGED_VERSIONS)

    def scores(self) -> DataFrame:
        """Return the current presence sums and `score` of every word except the target."""
        if self._target is None:
            raise ValueError("this mirror was made without a target")
        return score_words(self.store.read(WORD_SUMS))
