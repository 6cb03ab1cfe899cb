"""Queries that rank the words associated with a single target."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from wordkin.jobs.rank import RankSettings, rank_archived_runs, rank_corpus
from wordkin.operators import ranking
from wordkin.operators.distances import ngram_distances, phrase_distances
from wordkin.operators.stats import score_words, sum_weights, word_stats
from wordkin.plans.bounded import create_local_relation
from wordkin.plans.workspace import materialize, scratch_path
from wordkin.queries import sql
from wordkin.sources.filesystem import literal_pattern
from wordkin.sources.score_files import (
    read_ranked_words,
    read_ranking,
    read_scores,
    restore_archived_scores,
    write_ranking,
)
from wordkin.sources.sequence_files import (
    write_partitioned,
    write_records,
    write_sequence_corpus,
)
from wordkin.sources.tables import read_corpus, read_table, table_path, union_texts


def _rank_to_file(spark: SparkSession, corpus_path: str, settings: RankSettings) -> str:
    run_dir = scratch_path(spark, "run")
    rank_corpus(spark, corpus_path, f"{run_dir}/scores", f"{run_dir}/ranking", settings)
    return f"{run_dir}/ranking"


COOCCURRENCE_SQL = sql.ranking("capital")


def cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ranking job on the posts as SequenceFiles, writing the top 100 words for "capital" to a file."""
    corpus_path = scratch_path(spark, "corpus")
    write_sequence_corpus(read_corpus(spark, sf_dir), corpus_path)
    return read_ranking(
        spark,
        _rank_to_file(spark, corpus_path, RankSettings.from_options("capital", "0")),
    )


COOCCURRENCE_INVERSE_SQL = sql.ranking("landmark", sql.INVERSE)


def cooccurrence_inverse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ranking job for "landmark" with weight function 1 (inverse), which favours nearby words."""
    settings = RankSettings("landmark", 1, corpus_format="parquet")
    return read_ranking(
        spark, _rank_to_file(spark, table_path(sf_dir, "posts"), settings)
    )


COOCCURRENCE_SQRT_SQL = sql.ranking("monument", sql.SQRT)


def cooccurrence_sqrt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ranking job for "monument" with weight function 2 (square root), which favours distant words."""
    settings = RankSettings("monument", 2, corpus_format="parquet")
    return read_ranking(
        spark, _rank_to_file(spark, table_path(sf_dir, "posts"), settings)
    )


COOCCURRENCE_AS_CODED_SQL = f"""WITH {sql.cursor_distances("freedom")}, {sql.scored(sql.INVERSE)}
SELECT word, score FROM scored QUALIFY row_number() OVER (PARTITION BY printf('%.8e', score) ORDER BY word) <= 100"""


def cooccurrence_as_coded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ranking job for "freedom" with both compatibility options: cursor distances and 100 words per score."""
    settings = RankSettings(
        "freedom", 1, distance="cursor", limit="per_score", corpus_format="parquet"
    )
    return read_ranked_words(
        spark, _rank_to_file(spark, table_path(sf_dir, "posts"), settings)
    )


COOCCURRENCE_RESTART_SQL = sql.ranking("jury", sql.INVERSE)


def cooccurrence_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a run for "jury" after the scoring stage, then resume it from the stored scores alone."""
    corpus_path = table_path(sf_dir, "posts")
    run_dir = scratch_path(spark, "run")
    settings = RankSettings("jury", 1, corpus_format="parquet")
    rank_corpus(spark, corpus_path, f"{run_dir}/scores", None, settings)
    rank_corpus(
        spark,
        corpus_path,
        f"{run_dir}/scores",
        f"{run_dir}/ranking",
        settings,
        resume=True,
    )
    return read_ranking(spark, f"{run_dir}/ranking")


# Maps each glob pattern to the equivalent SQL predicate.
_CORPUS_PATTERNS = {
    "y200*": "corpus GLOB 'y200*'",
    "{misc,y??0[6-9]}": "corpus = 'misc' OR corpus GLOB 'y??0[6-9]'",
}

RANK_MATCHING_CORPORA_SQL = " UNION ALL ".join(
    f"SELECT '{pattern}' AS pattern, * FROM ({sql.ranking('freedom', source=f'(FROM posts WHERE {predicate})')})"
    for pattern, predicate in _CORPUS_PATTERNS.items()
)


def rank_matching_corpora(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ranking job for "freedom" on the stored corpora matching each of two glob patterns."""
    posts = read_table(spark, sf_dir, "posts")
    corpora_dir = scratch_path(spark, "corpora")
    write_partitioned(
        posts.select("corpus", "doc_id", "text"),
        "corpus",
        corpora_dir,
        write_sequence_corpus,
    )
    rankings = create_local_relation(
        spark, [], "pattern string, rank long, word string, score double"
    )
    for pattern in _CORPUS_PATTERNS:
        try:
            ranking_dir = _rank_to_file(
                spark,
                f"{literal_pattern(corpora_dir)}/{pattern}",
                RankSettings("freedom"),
            )
        except FileNotFoundError as exc:
            logging.getLogger(__name__).warning("no ranking: %s", exc)
            continue
        rankings = rankings.unionByName(
            read_ranking(spark, ranking_dir).withColumn("pattern", lit(pattern))
        )
    return rankings


SCORE_VOCABULARY_TO_TEXT_SQL = (
    f"WITH {sql.distances('jury')}, {sql.scored()} SELECT word, score FROM scored"
)


def score_vocabulary_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the scoring stage for "jury", write every word's score as text, and read it back."""
    scores_dir = scratch_path(spark, "scores")
    settings = RankSettings("jury", corpus_format="parquet", score_format="text")
    rank_corpus(spark, table_path(sf_dir, "posts"), scores_dir, None, settings)
    return read_scores(spark, scores_dir, "text")


COOCCURRENCE_SCORES_SQL = f"""WITH {sql.distances("freedom")}, {sql.scored()}
SELECT word, s AS weight_sum, a AS occurrences, score FROM scored"""


def cooccurrence_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every word's score for "freedom", with its weight sum and occurrence count."""
    return score_words(word_stats(read_corpus(spark, sf_dir), "freedom"))


TOP_K_SQL = sql.ranking("freedom")


def top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 words for "freedom" as a single lazy plan, without writing any files."""
    return ranking.cooccurrence(read_corpus(spark, sf_dir), "freedom")


RANK_WORDS_SQL = f"WITH {sql.distances('the')}, {sql.scored()}, {sql.ranked()} SELECT rank, word, score FROM ranked"


def rank_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the whole vocabulary against "the", and write it as text in rank order."""
    ranked = materialize(
        ranking.cooccurrence(read_corpus(spark, sf_dir), "the", limit="none"), "ranked"
    )
    write_ranking(ranked, scratch_path(spark, "ranking"), one_file=False)
    return ranked


_ARCHIVED = "SELECT run_id, word, abs(neg_score) AS score FROM archived_scores WHERE isfinite(neg_score)"

RANK_STORED_SCORES_SQL = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, word) AS rank, word, score
FROM ({_ARCHIVED}) QUALIFY rank <= 100"""


def rank_stored_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the ranking stage, writing a top-100 file from each archived run's score SequenceFiles."""
    runs_dir = scratch_path(spark, "runs")
    write_partitioned(
        read_table(spark, sf_dir, "archived_scores"), "run_id", runs_dir, write_records
    )
    rankings = rank_archived_runs(spark, runs_dir, scratch_path(spark, "rankings"))
    return rankings.select(
        col("run").cast("long").alias("run_id"), "rank", "word", "score"
    )


TOP_K_PER_SCORE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY run_id, score) AS tie_size
FROM ({_ARCHIVED}) QUALIFY row_number() OVER (PARTITION BY run_id, score ORDER BY word) <= 100"""


def top_k_per_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return at most 100 words for each distinct score of each archived run."""
    scores = restore_archived_scores(read_table(spark, sf_dir, "archived_scores"))
    return ranking.top_k_per_score(scores, by=["run_id"], exact=True, sized=True)


WEIGHT_CUSTOM_SQL = sql.ranking("capital", "1 + 10 * exp(-d / 5)")


def weight_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 words for "capital" using a custom weight that decays exponentially with distance."""
    return ranking.cooccurrence(
        read_corpus(spark, sf_dir),
        "capital",
        lambda distance: 1 + 10 * exp(-distance / 5),
    )


COOCCURRENCE_ACROSS_TABLES_SQL = sql.ranking(
    "with",
    source="(SELECT text FROM documents UNION ALL SELECT text FROM conversations)",
)


def cooccurrence_across_tables(
    spark: SparkSession,
    sf_dir: str,
    inputs: tuple[tuple[str, str], ...] = (
        ("documents", "text"),
        ("conversations", "text"),
    ),
) -> DataFrame:
    """Return the top 100 words for "with" over the union of several `(table, text column)` inputs."""
    corpus = union_texts(
        (read_corpus(spark, sf_dir, table), column) for table, column in inputs
    )
    return ranking.cooccurrence(corpus, "with")


PHRASE_TARGET_RANKING_SQL = f"""WITH {sql.tokens()},
hit AS (
  SELECT t.row_id, unnest([t.pos, u.pos]) AS pos FROM tok t JOIN tok u ON u.row_id = t.row_id AND u.pos = t.pos + 1
  WHERE t.word = 'capital' AND u.word = 'city'),
dist AS (
  SELECT t.*, min(abs(t.pos - h.pos)) AS d FROM tok t LEFT JOIN hit h USING (row_id)
  GROUP BY ALL HAVING d IS DISTINCT FROM 0),
{sql.scored(sql.INVERSE)}, {sql.top()}"""


def phrase_target_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 words most associated with the phrase "capital city"."""
    distances = phrase_distances(read_corpus(spark, sf_dir), ["capital", "city"])
    return ranking.rank_top_associates(sum_weights(distances, "inverse"))


ASSOCIATED_PHRASES_SQL = f"""WITH {sql.distances("freedom")},
phrases AS (
  SELECT t.word || ' ' || u.word AS word, least(t.d, u.d) AS d
  FROM dist t JOIN dist u ON u.row_id = t.row_id AND u.pos = t.pos + 1),
{sql.scored(sql.INVERSE, source="phrases")}, {sql.ranked()}
SELECT rank, word AS phrase, score FROM ranked WHERE rank <= 100"""


def associated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 bigrams most associated with "freedom"."""
    stats = sum_weights(
        ngram_distances(read_corpus(spark, sf_dir), "freedom", 2), "inverse"
    )
    return ranking.rank_top_associates(stats).withColumnRenamed("word", "phrase")
