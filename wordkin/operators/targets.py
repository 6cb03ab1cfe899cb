"""Process multiple targets in a single pass.

Targets are defined by a table of `(target, term)`: a word matches a target if it equals one of the
target's terms. A watched word has itself as its only term; a concept has several terms.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    explode_outer,
    flatten,
    from_json,
    inline_outer,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wordkin.functions.positions import positions_where
from wordkin.functions.text import ascii_lower
from wordkin.functions.weights import Weight
from wordkin.operators.distances import hit_distances
from wordkin.operators.ranking import rank_top_associates, top_k
from wordkin.operators.stats import sum_weights
from wordkin.operators.tokens import with_words
from wordkin.plans.bounded import collect_if_small
from wordkin.plans.skew import KeySalter
from wordkin.plans.workspace import materialize

MAX_INLINE_TERMS = 2_000


def targets_from_column(df: DataFrame, column: str = "term") -> DataFrame:
    """Build targets from a column. Values are lowercased and deduplicated, but not trimmed or split."""
    targets = df.select(ascii_lower(column).alias("target")).dropna().distinct()
    return targets.withColumn("term", col("target"))


def targets_from_concepts(concepts: DataFrame) -> DataFrame:
    """Build one target per `concept`, matched by any of its `term` values."""
    return (
        concepts.select(
            col("concept").alias("target"), ascii_lower("term").alias("term")
        )
        .dropna()
        .distinct()
    )


def fingerprint(terms: DataFrame) -> int | None:
    """Return an order-independent hash of the terms, used to detect sums computed for different targets."""
    return terms.agg(bit_xor(xxhash64("target", "term"))).first()[0]


def locate_targets(
    documents: DataFrame,
    terms: DataFrame,
    keep: Sequence[str] = (),
    counting: bool = False,
) -> DataFrame:
    """Return one row per document and matched target, with the `keep` columns, `target`, `words` and `hits`.

    If `counting` is set, each document gets an extra row with a null target and no hits, so the same pass can
    count all words. Up to `MAX_INLINE_TERMS` terms are matched inline during the scan; longer lists use a join.
    """
    term_rows = collect_if_small(terms.select("target", "term"), MAX_INLINE_TERMS)
    tokenized = with_words(documents, keep)
    if term_rows is None:
        return _locate_by_join(tokenized, terms, counting).select(
            *keep, "target", "words", "hits"
        )
    return _locate_inline(tokenized, term_rows, counting).select(
        *keep, "target", "words", "hits"
    )


def _null_target_columns() -> list[Column]:
    return [
        lit(None).cast("string").alias("target"),
        array().cast("array<int>").alias("hits"),
    ]


def _multimap_literal(pairs: Iterable[tuple[str, str]]) -> Column:
    grouped = defaultdict(list)
    for key, value in pairs:
        grouped[key].append(value)
    return from_json(lit(json.dumps(grouped)), "map<string, array<string>>")


def _locate_inline(
    tokenized: DataFrame, term_rows: Sequence[tuple[str, str]], counting: bool
) -> DataFrame:
    targets_by_term = _multimap_literal((term, target) for target, term in term_rows)
    words, matches = col("words"), col("marks")
    positions = positions_where(
        words, lambda word: word.isin([term for _, term in term_rows])
    )
    with_matches = tokenized.withColumn(
        "marks",
        transform(
            positions,
            lambda pos: struct(
                pos.alias("pos"), targets_by_term[words[pos]].alias("targets")
            ),
        ),
    )

    def build_target_hits(target: Column) -> Column:
        target_matches = F.filter(
            matches, lambda match: array_contains(match["targets"], target)
        )
        return struct(target.alias("target"), target_matches["pos"].alias("hits"))

    target_hits = transform(
        array_distinct(flatten(matches["targets"])), build_target_hits
    )
    if counting:
        target_hits = array_append(target_hits, struct(*_null_target_columns()))
    doc_targets = with_matches.withColumn("found", target_hits).select(
        *tokenized.columns, inline_outer("found")
    )
    return doc_targets.filter(col("hits").isNotNull())


def _locate_by_join(
    tokenized: DataFrame, terms: DataFrame, counting: bool
) -> DataFrame:
    # Materialize the row IDs before use: they are nondeterministic and could change on a task retry.
    with_row_ids = materialize(
        tokenized.withColumn("row", monotonically_increasing_id()), "documents"
    )
    tokens = with_row_ids.select("row", posexplode("words").alias("pos", "term"))
    matches = KeySalter(tokens.groupBy("term").count(), "term", "count").join(
        tokens, terms, spread_by="row"
    )
    hits = matches.groupBy("row", "target").agg(
        sort_array(collect_list("pos")).alias("hits")
    )
    doc_targets = with_row_ids.join(hits, "row")
    return (
        doc_targets.unionByName(with_row_ids.select("*", *_null_target_columns()))
        if counting
        else doc_targets
    )


def distances_per_target(
    documents: DataFrame,
    terms: DataFrame,
    keep: Sequence[str] = (),
    counting: bool = False,
) -> DataFrame:
    """Compute `hit_distances` for each `target` from `locate_targets`, over the documents that contain it."""
    return hit_distances(
        locate_targets(documents, terms, keep, counting), [*keep, "target"]
    )


def split_counts(
    sums: DataFrame, within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Materialize the sums of a `counting` pass and split them into per-target sums and per-word `occurrences`."""
    materialized = materialize(sums, "sums")
    counts = materialized.filter(col("target").isNull()).select(
        *within, "word", "occurrences"
    )
    return materialized.filter(col("target").isNotNull()).drop("occurrences"), counts


def weights_per_target(
    documents: DataFrame, terms: DataFrame, weight: Weight = "presence"
) -> DataFrame:
    """Return `target`, `word` and `weight_sum` for words that co-occur with the target in a document."""
    return sum_weights(distances_per_target(documents, terms), weight, ["target"]).drop(
        "occurrences"
    )


def weights_and_counts(
    documents: DataFrame, terms: DataFrame, weight: Weight = "presence"
) -> tuple[DataFrame, DataFrame]:
    """Compute `weights_per_target` and each word's `occurrences` in a single pass over the text."""
    return split_counts(
        sum_weights(
            distances_per_target(documents, terms, counting=True), weight, ["target"]
        )
    )


def stats_per_target(
    documents: DataFrame, terms: DataFrame, weight: Weight = "presence"
) -> DataFrame:
    """Return `weights_per_target` joined with `occurrences`, which is computed once for all targets."""
    weights, counts = weights_and_counts(documents, terms, weight)
    return weights.join(counts, "word")


def rank_words_per_run(
    weights: DataFrame,
    counts: DataFrame,
    runs: DataFrame,
    k: int,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each run's top `k` words, including zero scores, without scoring the full vocabulary per run.

    `runs` has one row per ranking, with its `target`. `weights` has the columns of `runs`, `word` and
    `weight_sum` for words that co-occur with the target. `counts` has the `occurrences` of all words in
    each corpus, identified by the `within` columns. Words that never co-occur with the target score 0 and
    sort alphabetically, so at most the first `k + 1` words of a corpus are needed to pad a ranking.
    """
    run_cols = runs.columns
    top_associates = rank_top_associates(
        weights.join(counts, [*within, "word"]), k, by=run_cols
    ).drop("rank")
    first_words = top_k(counts, k + 1, by=within, key=lit(0)).groupBy(*within)
    first_words = first_words.agg(collect_list("word").alias("words"))
    runs_with_words = (
        runs.join(first_words, list(within))
        if within
        else runs.withColumn("words", first_words.scalar())
    )
    padding = runs_with_words.select(
        *run_cols, explode_outer("words").alias("word"), lit(0.0).alias("score")
    )
    candidates = top_associates.unionByName(
        padding.filter(col("word") != col("target"))
    )
    scores = candidates.groupBy(*run_cols, "word").agg(F.sum("score").alias("score"))
    return top_k(scores, k, by=run_cols).select(*run_cols, "rank", "word", "score")
