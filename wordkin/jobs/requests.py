"""Run a table of ranking requests in batches that share a corpus scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    struct,
)

from wordkin.functions.weights import BUILT_IN_WEIGHTS
from wordkin.operators.distances import hit_distances
from wordkin.operators.requests import with_request_status
from wordkin.operators.targets import (
    rank_words_per_run,
    locate_targets,
    split_counts,
    targets_from_column,
)
from wordkin.plans.bounded import iter_pages, create_local_relation
from wordkin.sources.filesystem import FileSystem, to_folder_name
from wordkin.sources.score_files import write_rankings
from wordkin.sources.store import Store, Table

REQUESTS_PER_SCAN = 500

STATUSES = Table(
    "statuses",
    "request_id long, corpus string, target string, func int, out_dir string, status string",
)
RANKINGS = Table(
    "rankings", "request_id long, rank long, word string, score double", ("request_id",)
)

_RUN = ["request_id", "corpus", "target"]


def rank_requests(documents: DataFrame, requests: Sequence[Row], k: int) -> DataFrame:
    """Return the top `k` words for each request. Distances are computed once per corpus and target."""
    runs = create_local_relation(documents.sparkSession, requests, STATUSES.schema)
    documents = documents.filter(
        col("corpus").isin({request.corpus for request in requests})
    )
    hits = locate_targets(
        documents, targets_from_column(runs, "target"), ["corpus"], counting=True
    )
    requested_keys = runs.select(
        "corpus", explode(array("target", lit(None))).alias("target")
    )
    join_key = struct("corpus", "target").alias("run")
    requested_hits = hits.select("*", join_key).join(
        broadcast(requested_keys.select(join_key)), "run", "left_semi"
    )
    all_weights = array(
        *(F.sum(weight_fn(col("distance"))) for weight_fn in BUILT_IN_WEIGHTS)
    )
    sums = hit_distances(requested_hits, ["corpus", "target"]).groupBy(
        "corpus", "target", "word"
    )
    sums, counts = split_counts(
        sums.agg(all_weights.alias("sums"), count("*").alias("occurrences")), ["corpus"]
    )
    weights = sums.join(broadcast(runs), ["corpus", "target"])
    weights = weights.select(
        *_RUN, "word", get("sums", col("func")).alias("weight_sum")
    )
    return rank_words_per_run(weights, counts, runs.select(*_RUN), k, within=["corpus"])


class RequestResultStore:
    """Stores ranking request results under a root folder. Each `out_dir` is resolved relative to that root."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 20):
        self._folder, self._k = folder, k
        self._files = FileSystem(spark)
        self._store = Store(spark, f"{folder}/_sheet", {"k": k})

    def ranking_file(self, request: Row) -> str:
        """Return a request's output path. Unsafe `out_dir` segments are escaped to prevent path traversal."""
        segments = [
            (
                to_folder_name(segment)
                if segment.startswith((".", "_")) or ":" in segment
                else segment
            )
            for segment in filter(None, request.out_dir.split("/"))
        ]
        return "/".join([self._folder, *segments, f"ranking-{request.request_id}.txt"])

    def run(self, requests: DataFrame, documents: DataFrame) -> int:
        """Run the valid requests whose ranking file doesn't exist yet, and return the number processed."""
        with self._store.batch("statuses") as batch:
            batch.replace(STATUSES, with_request_status(requests, documents))
        n_processed = 0
        for page in iter_pages(
            self._store.read(STATUSES).filter(col("status") == "ok"), REQUESTS_PER_SCAN
        ):
            if pending := [
                request
                for request in page
                if not self._files.exists(self.ranking_file(request))
            ]:
                with self._store.batch("rankings") as batch:
                    rankings = batch.upsert(
                        RANKINGS, rank_requests(documents, pending, self._k)
                    )
                self._deliver(rankings, pending)
                n_processed += len(pending)
        return n_processed

    def _deliver(self, rankings: DataFrame, requests: Sequence[Row]) -> None:
        with self._files.temporary_folder(self._folder) as staging_dir:
            write_rankings(rankings, staging_dir, ["request_id"])
            for request in requests:
                partition_dir = f"{staging_dir}/request_id={request.request_id}"
                if part_files := self._files.children(partition_dir):
                    self._files.move(
                        f"{partition_dir}/{part_files[0].name}",
                        self.ranking_file(request),
                    )
                else:
                    self._files.write_text(self.ranking_file(request), "")

    def rankings(self) -> DataFrame:
        """Return `request_id`, `rank`, `word` and `score` for every completed request."""
        return self._store.read(RANKINGS)

    def skipped(self) -> DataFrame:
        """Return the `request_id` and `reason` of every request that cannot run."""
        statuses = self._store.read(STATUSES)
        return statuses.filter(col("status") != "ok").select(
            "request_id", col("status").alias("reason")
        )
