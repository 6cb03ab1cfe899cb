"""Token-level queries: positions, distances, weights and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.functions.weights import BUILT_IN_WEIGHTS, Weight
from wordkin.operators import distances, pairs, stats, tokens
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.sources.parquet import publish_table
from wordkin.sources.tables import read_corpus

TOKENIZE_SQL = f"WITH {sql.tokens()} SELECT doc_id, pos, word FROM tok"


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every token in every post, with its position."""
    return tokens.tokenize(read_corpus(spark, sf_dir))


TARGET_POSITIONS_SQL = (
    f"WITH {sql.tokens()} SELECT doc_id, pos FROM tok WHERE word = 'capital'"
)


def target_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of every case-insensitive match of "capital"."""
    return tokens.target_positions(read_corpus(spark, sf_dir), "Capital")


EXCLUDE_TARGET_SQL = f"{TOKENIZE_SQL} WHERE word <> 'capital'"


def exclude_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokens to score for "capital": all non-target tokens, with their original positions."""
    return tokens.exclude_target(tokens.tokenize(read_corpus(spark, sf_dir)), "capital")


NEAREST_DISTANCE_SQL = f"""WITH {sql.distances("capital")}
SELECT doc_id, pos, word, d AS distance, (d IS NOT NULL)::DOUBLE AS presence_weight,
       coalesce({sql.INVERSE}, 0) AS inverse_weight, coalesce({sql.SQRT}, 0) AS sqrt_weight
FROM dist"""


def nearest_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's distance to the nearest "capital" and its weight under every built-in weight function."""
    weighted_tokens = distances.target_distances(
        read_corpus(spark, sf_dir), "capital", ["doc_id"]
    )
    for weight_fn in BUILT_IN_WEIGHTS:
        weighted_tokens = distances.weigh(
            weighted_tokens, weight_fn, f"{weight_fn.__name__}_weight"
        )
    return weighted_tokens


CURSOR_DISTANCE_SQL = f"""WITH {sql.cursor_distances("the", "documents")}
SELECT doc_id, pos, word, d AS distance, d - nearest AS excess FROM dist"""


def cursor_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's lagging-cursor distance to "the" and its excess over the nearest distance."""
    return distances.cursor_distances(
        read_corpus(spark, sf_dir, "documents"), "the", ["doc_id"]
    )


def _weights_sql(target: str, weight: str) -> str:
    return f"""WITH {sql.distances(target)}
SELECT doc_id, pos, word, d AS distance, CASE WHEN d IS NULL THEN 0 ELSE {weight} END::DOUBLE AS weight FROM dist"""


def _compute_weights(
    spark: SparkSession, sf_dir: str, target: str, weight: Weight
) -> DataFrame:
    return distances.weigh(
        distances.target_distances(read_corpus(spark, sf_dir), target, ["doc_id"]),
        weight,
    )


WEIGHT_PRESENCE_SQL = _weights_sql("jury", sql.PRESENCE)


def weight_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's presence weight (function 0) for the target "jury"."""
    return _compute_weights(spark, sf_dir, "jury", "presence")


WEIGHT_INVERSE_SQL = _weights_sql("landmark", sql.INVERSE)


def weight_inverse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's inverse-distance weight (function 1) for the target "landmark"."""
    return _compute_weights(spark, sf_dir, "landmark", "inverse")


WEIGHT_SQRT_SQL = _weights_sql("monument", sql.SQRT)


def weight_sqrt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's square-root weight (function 2) for the target "monument"."""
    return _compute_weights(spark, sf_dir, "monument", "sqrt")


WORD_STATS_SQL = f"""WITH {sql.distances("monument")}, {sql.scored(sql.SQRT, "corpus")}
SELECT corpus, word, s AS weight_sum, a AS occurrences FROM scored"""


def word_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-corpus weight sums and occurrence counts for "monument", to be stored and merged later."""
    return stats.word_stats(
        read_corpus(spark, sf_dir), "monument", "sqrt", by=["corpus"]
    )


VOCABULARY_COUNTS_SQL = f"""WITH {sql.tokens()}
SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS n_docs, count(DISTINCT board) AS n_boards
FROM tok GROUP BY word"""


def vocabulary_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each word's occurrence count and its distinct document and board counts."""
    vocabulary = tokens.vocabulary(
        read_corpus(spark, sf_dir), "board"
    ).withColumnRenamed("n_groups", "n_boards")
    return publish_table(vocabulary, scratch_path(spark, "vocabulary"))


WORD_PAIR_MATRIX_SQL = f"""WITH {sql.meetings(5)}
SELECT word_a, word_b, count(*) AS meetings, sum({sql.INVERSE}) AS weight_sum
FROM met GROUP BY ALL HAVING meetings >= 2"""


def word_pair_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the distance-weighted matrix of word pairs that co-occur at least twice within five positions."""
    return publish_table(
        pairs.pair_matrix(read_corpus(spark, sf_dir)), scratch_path(spark, "matrix")
    )
