"""Tokenize documents. Each row is a separate document, even if its ID is duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    inline,
    lit,
    posexplode,
    sha2,
    sort_array,
    substring,
    unhex,
)

from wordkin.functions.positions import word_positions
from wordkin.functions.text import mentions, normalize_target, words


def with_words(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and `words`, the array of tokens in `text`."""
    return documents.select(*keep, words("text").alias("words"))


def with_hits(documents: DataFrame, target: str, keep: Sequence[str] = ()) -> DataFrame:
    """Apply `with_words` and add `hits`, the positions of the target."""
    return with_words(documents, keep).withColumn(
        "hits", word_positions(col("words"), normalize_target(target))
    )


def explode_words(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode `words` into one `word` row per element.

    A plain explode would make the optimizer add a non-empty filter that tokenizes every text again.
    """
    return documents.select(*keep, explode_outer("words").alias("word")).filter(
        col("word").isNotNull()
    )


def tokenize(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return one row per token, with the `keep` columns, a 0-based `pos` and `word`."""
    tokens = documents.select(*keep, posexplode(words("text")).alias("pos", "word"))
    return tokens.withColumn("pos", col("pos").cast("long"))


def target_positions(
    documents: DataFrame, target: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per occurrence of the target. Only documents that mention it are tokenized."""
    tokens = tokenize(documents.filter(mentions("text", target)), keep)
    return tokens.filter(col("word") == normalize_target(target)).drop("word")


def exclude_target(tokens: DataFrame, target: str) -> DataFrame:
    """Filter out tokens that match the target. The remaining tokens keep their positions."""
    return tokens.filter(col("word") != normalize_target(target))


def word_counts(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the `occurrences` of each word."""
    tokens = documents.select(*by, explode(words("text")).alias("word"))
    return tokens.groupBy(*by, "word").agg(count("*").alias("occurrences"))


def vocabulary(documents: DataFrame, group_col: str) -> DataFrame:
    """Return each word's `occurrences`, `n_docs` and `n_groups`, its number of distinct `group_col` values."""
    # Sort each document's words and count only the first of each run, so document frequency needs no document key.
    sorted_words = documents.select(group_col, sort_array(words("text")).alias("word"))
    previous = concat(array(lit("")), col("word")).alias("previous")
    tokens = sorted_words.select(
        group_col, inline(arrays_zip("word", previous))
    ).filter(col("word").isNotNull())
    per_group = tokens.groupBy("word", group_col).agg(
        count("*").alias("occurrences"),
        count_if(col("word") != col("previous")).alias("n_docs"),
    )
    return per_group.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("n_docs").alias("n_docs"),
        count(group_col).alias("n_groups"),
    )


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return each distinct non-null `text` with its number of `copies` and `doc`, a digest that identifies it.

    Unlike a generated row ID, the digest is stable across task retries. Duplicates are partially aggregated
    before the shuffle, and a later grouping that includes `doc` needs no additional shuffle.
    """
    digest = unhex(substring(sha2("text", 256), 1, 32))
    by_digest = documents.filter(col("text").isNotNull()).groupBy(digest.alias("doc"))
    return by_digest.agg(first("text").alias("text"), count("*").alias("copies"))
