"""Ranking diagnostics: contributing documents, distance distributions, contexts, significance and stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    md5,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from wordkin.functions.scores import association_score, rank_key
from wordkin.functions.text import mentions, normalize_target, words
from wordkin.operators.distances import target_distances
from wordkin.operators.ranking import DEFAULT_LIMIT, top_k
from wordkin.operators.stats import merge_partial_sums, score_words, word_stats
from wordkin.operators.tokens import (
    explode_words,
    exclude_target,
    tokenize,
    with_hits,
    with_words,
)
from wordkin.plans.bounded import create_local_relation
from wordkin.plans.workspace import materialize

# Critical value of the G-squared statistic at p = 0.001 with one degree of freedom.
SIGNIFICANT_G2 = 10.83


def get_top_words(documents: DataFrame, target: str, k: int) -> DataFrame:
    """Return the top `k` words by presence score with their sums, collected once and marked for broadcast."""
    top_words = top_k(score_words(word_stats(documents, target)), k)
    return broadcast(
        create_local_relation(
            documents.sparkSession, top_words.collect(), top_words.schema
        )
    )


def concordance(
    documents: DataFrame, target: str, width: int = 5, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each occurrence of the target with its `pos` and up to `width` context words on either side."""
    matches = with_hits(documents.filter(mentions("text", target)), target, keep)
    pos = col("pos")
    n_before = least(pos, lit(width))
    return matches.select(*keep, "words", explode_outer("hits").alias("pos")).select(
        *keep,
        pos.cast("long"),
        array_join(F.slice("words", pos - n_before + 1, n_before), " ").alias(
            "left_context"
        ),
        array_join(F.slice("words", pos + 2, width), " ").alias("right_context"),
    )


def top_contributors(
    documents: DataFrame, target: str, k: int = DEFAULT_LIMIT, n_sources: int = 3
) -> DataFrame:
    """Return the `doc_id`s that contribute most to each top word's weight sum, with their `share` of that sum."""
    tokens = tokenize(documents.filter(mentions("text", target))).join(
        get_top_words(documents, target, k), "word"
    )
    contributions = tokens.groupBy("word", "weight_sum", "doc_id").agg(
        count("*").alias("contribution")
    )
    top_docs = top_k(
        contributions, n_sources, by=["word"], key=col("contribution"), tie="doc_id"
    )
    share = col("contribution") / col("weight_sum")
    return top_docs.select(
        "word",
        col("rank").alias("place"),
        "doc_id",
        "contribution",
        share.alias("share"),
    )


def distance_profile(
    documents: DataFrame, target: str, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return a distance histogram for each top word, with power-of-two `band` buckets (1, 2-3, 4-7, ...)."""
    distances = target_distances(documents.filter(mentions("text", target)), target)
    # Add 0.5 so floating-point error in log2 cannot put an exact power of two in the bucket below.
    bucket = F.pow(2, floor(log2(col("distance") + 0.5))).cast("long")
    top_distances = distances.join(get_top_words(documents, target, k), "word")
    histogram = top_distances.groupBy("word", "weight_sum", bucket.alias("band")).agg(
        count("*").alias("occurrences")
    )
    return histogram.select(
        "word",
        "band",
        "occurrences",
        (col("occurrences") / col("weight_sum")).alias("share"),
    )


def significant_associates(
    documents: DataFrame, target: str, min_g2: float = SIGNIFICANT_G2
) -> DataFrame:
    """Return words whose document co-occurrence with the target is significantly above chance, with `pmi` and `g2`."""
    n_total, n_target = documents.agg(
        count("*"), count_if(mentions("text", target))
    ).first()
    distinct_words = documents.select(array_distinct(words("text")).alias("words"))
    flagged = distinct_words.withColumn(
        "has_target", array_contains("words", normalize_target(target))
    )
    counts = exclude_target(explode_words(flagged, ["has_target"]), target).groupBy(
        "word"
    )
    counts = counts.agg(
        count("*").alias("n_docs"), count_if("has_target").alias("both_docs")
    )
    n_word = col("n_docs").cast("double")
    n_both = col("both_docs").cast("double")

    def log_ratio(observed: Column, row_total: Column, column_total: int) -> Column:
        return log(try_divide(observed * n_total, row_total * column_total))

    contingency_cells = [
        (n_both, n_word, n_target),
        (n_word - n_both, n_word, n_total - n_target),
        (n_target - n_both, n_total - n_word, n_target),
        (n_total - n_word - n_target + n_both, n_total - n_word, n_total - n_target),
    ]
    g2 = 2 * sum(
        coalesce(cell[0] * log_ratio(*cell), lit(0.0)) for cell in contingency_cells
    )
    # Cast to decimal because the product of two document counts can overflow 64 bits.
    above_chance = (
        col("both_docs").cast("decimal(19)") * n_total
        > col("n_docs").cast("decimal(19)") * n_target
    )
    scored = counts.filter(above_chance).withColumns(
        {"pmi": log_ratio(*contingency_cells[0]), "g2": g2}
    )
    return scored.filter(col("g2") >= min_g2)


def leave_one_group_out(
    documents: DataFrame, target: str, by: str, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top `k` words with their min and max scores when each non-null `by` group is held out in turn.

    Sums are additive, so each group is subtracted from the total instead of rescanning the remaining groups.
    """
    group_stats = materialize(word_stats(documents, target, by=[by]), "sums")
    top_words = top_k(score_words(merge_partial_sums(group_stats)), k)
    partial_sums = group_stats.select(
        "word", by, struct("weight_sum", "occurrences").alias("part")
    )
    remaining_sums = [
        col(name) - col("part")[name] for name in ("weight_sum", "occurrences")
    ]
    new_score = when(col(by).isNotNull(), association_score(*remaining_sums))
    bounds = partial_sums.join(broadcast(top_words), "word").groupBy(
        "rank", "word", "score"
    )
    bounds = bounds.agg(
        F.min(new_score).alias("low"),
        F.max(new_score).alias("high"),
        count(by).alias("n_groups"),
    )
    # Holding out a group that does not contain the word leaves its score unchanged.
    unchanged_score = when(
        col("n_groups") < documents.agg(count_distinct(by)).first()[0], col("score")
    )
    min_score = least("low", unchanged_score)
    max_score = greatest("high", unchanged_score)
    return bounds.select(
        "rank",
        "word",
        "score",
        min_score.alias("min_score"),
        max_score.alias("max_score"),
    )


def related_documents(
    documents: DataFrame,
    target: str,
    n_associates: int = DEFAULT_LIMIT,
    k: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the `k` most relevant distinct texts that do not contain the target.

    `relevance` is the total score of the distinct associates in a text divided by the square root of its word count.
    """
    associates = get_top_words(documents, target, n_associates).filter(col("score") > 0)
    candidates = documents.filter(~mentions("text", target)).withColumn(
        "text_md5", md5("text")
    )
    tokenized = with_words(candidates, ["text_md5"]).withColumn(
        "n_words", size("words")
    )
    matches = explode_words(tokenized, ["text_md5", "n_words"]).join(associates, "word")
    deduplicated = matches.select("text_md5", "n_words", "rank", "score").distinct()
    scored = deduplicated.groupBy("text_md5", "n_words").agg(
        (F.sum("score") / sqrt("n_words")).alias("relevance")
    )
    return top_k(scored.drop("n_words"), k, key=rank_key("relevance"), tie="text_md5")
