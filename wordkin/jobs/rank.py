"""Ranking job: score every word in a stored corpus, persist the scores and write a ranking file."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordkin.functions.text import normalize_target
from wordkin.functions.weights import Weight, describe_weight, parse_function_number
from wordkin.operators.distances import DISTANCE_MODES
from wordkin.operators.ranking import DEFAULT_LIMIT, LIMIT_MODES, limit_ranking, top_k
from wordkin.operators.stats import score_words, word_stats
from wordkin.plans.bounded import create_local_relation
from wordkin.plans.workspace import materialize, scratch_scope
from wordkin.sources.corpus_folders import glob_data_paths
from wordkin.sources.filesystem import FileSystem, literal_pattern
from wordkin.sources.score_files import (
    SCORE_FORMATS,
    read_scores,
    restore_archived_scores,
    write_ranking,
    write_rankings,
    write_scores,
)
from wordkin.sources.sequence_files import (
    SCORE_SCHEMA,
    read_partitioned,
    read_sequence_corpus,
)
from wordkin.sources.tables import repartition_small_scan

CORPUS_FORMATS = ("sequencefile", "parquet")

# Property names in the XML configuration file.
TARGET_PROPERTY = "targetWord"
FUNCTION_PROPERTY = "funcNum"


@dataclass(frozen=True)
class RankSettings:
    """Settings for a ranking run, validated on construction to fail before any cluster time is spent."""

    target: str
    weight: Weight = 0
    distance: str = "nearest"
    limit: str = "global"
    k: int = DEFAULT_LIMIT
    corpus_format: str = "sequencefile"
    score_format: str = "parquet"

    def __post_init__(self) -> None:
        normalize_target(self.target)
        describe_weight(self.weight)
        choices = {
            "distance": DISTANCE_MODES,
            "limit": LIMIT_MODES,
            "corpus_format": CORPUS_FORMATS,
            "score_format": SCORE_FORMATS,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"unknown {name} {getattr(self, name)!r}: use one of {allowed}"
                )
        if self.k < 1:
            raise ValueError("k must be at least 1")

    @classmethod
    def from_options(
        cls,
        target: str | None = None,
        function: str | None = None,
        config: str | None = None,
        **kwargs: Any,
    ) -> RankSettings:
        """Build settings from user-supplied options, which override the Hadoop-style XML file `config`."""
        entries = ElementTree.parse(config).iter("property") if config else ()
        properties = {
            entry.findtext("name", "").strip(): entry.findtext("value") or None
            for entry in entries
        }
        target = properties.get(TARGET_PROPERTY) if target is None else target
        function = properties.get(FUNCTION_PROPERTY) if function is None else function
        return cls(target, parse_function_number(function), **kwargs)


def read_stored_corpus(spark: SparkSession, pattern: str, format: str) -> DataFrame:
    """Read all stored corpora matching a path or glob pattern into one DataFrame with a `text` column."""
    if format == "sequencefile":
        return read_sequence_corpus(spark, pattern)
    if paths := glob_data_paths(FileSystem(spark), pattern):
        return repartition_small_scan(
            spark.read.parquet(*map(literal_pattern, paths), recursiveFileLookup=True)
        )
    return create_local_relation(spark, [], "text string")


def _build_score_metadata(
    spark: SparkSession, corpus: str, settings: RankSettings
) -> dict[str, Any]:
    return {
        "corpus": FileSystem(spark).absolute(corpus),
        "target": normalize_target(settings.target),
        "weight": describe_weight(settings.weight),
        "distance": settings.distance,
        "format": settings.score_format,
    }


def score_corpus(
    spark: SparkSession, corpus: str, scores: str, settings: RankSettings
) -> None:
    """Run only the scoring stage, writing every word's score to the new folder `scores`."""
    with FileSystem(spark).publishing(
        scores, _build_score_metadata(spark, corpus, settings)
    ) as staging_dir:
        documents = read_stored_corpus(spark, corpus, settings.corpus_format)
        stats = word_stats(
            documents, settings.target, settings.weight, mode=settings.distance
        )
        write_scores(score_words(stats), staging_dir, settings.score_format)


def rank_corpus(
    spark: SparkSession,
    corpus: str,
    scores: str,
    output: str | None,
    settings: RankSettings,
    *,
    resume: bool = False,
) -> None:
    """Write the scores for `corpus` to the folder `scores`, then write their ranking to `output` unless it is `None`.

    `corpus` may be a glob pattern such as `corpora/y200*`, whose matches are read as one corpus.
    Neither destination may already exist. With `resume`, a stage that already completed with the same settings is
    skipped instead, so stored scores are ranked without reading the corpus. Any other existing output is an error.
    """
    fs = FileSystem(spark)
    if output is not None and fs.absolute(output) == fs.absolute(scores):
        raise ValueError("the scores and the ranking need different folders")
    if not resume:
        fs.refuse_existing(*filter(None, (scores, output)))
    score_metadata = _build_score_metadata(spark, corpus, settings)
    ranking_metadata = {**score_metadata, "limit": settings.limit, "k": settings.k}
    if output is not None and fs.holds_result(output, ranking_metadata):
        return
    if not fs.holds_result(scores, score_metadata):
        score_corpus(spark, corpus, scores, settings)
    if output is not None:
        with scratch_scope(spark), fs.publishing(
            output, ranking_metadata
        ) as staging_dir:
            ranking = limit_ranking(
                read_scores(spark, scores, settings.score_format),
                settings.k,
                settings.limit,
            )
            write_ranking(ranking, staging_dir, one_file=settings.limit != "none")


def rank_archived_runs(
    spark: SparkSession, runs_dir: str, output: str, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Run only the ranking stage on `runs_dir`, which has one subfolder of score SequenceFiles per run.

    Writes each ranking to `output/run=<name>/` and returns them as `run`, `rank`, `word` and `score`.
    """
    with FileSystem(spark).publishing(output) as staging_dir:
        scores = restore_archived_scores(
            read_partitioned(spark, runs_dir, SCORE_SCHEMA, "run")
        )
        rankings = materialize(
            top_k(scores, k, by=["run"], key=col("score")), "rankings"
        )
        write_rankings(rankings, staging_dir, ["run"])
    return rankings.select("run", "rank", "word", "score")
