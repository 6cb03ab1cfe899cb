"""Compute the distance from each word to the target.

Each document is split at its target occurrences. A word's nearest target is always at one end of
its gap, so the computation is linear, is local to the row and needs no join, key or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    posexplode,
    size,
)

from wordkin.functions.positions import cursor_moves, cursor_track, phrase_positions
from wordkin.functions.text import normalize_target
from wordkin.functions.weights import Weight, apply_weight
from wordkin.operators.tokens import with_hits, with_words

DISTANCE_MODES = ("nearest", "cursor")


def split_into_gaps(df: DataFrame, array_col: str) -> DataFrame:
    """Return one row for each slice of `array_col` before, between and after its `hits`.

    Adds `gap` (the number of preceding hits), `start`, `length`, and the positions `left` and `right`
    of the bounding hits, which are null at the array boundaries.
    """
    left_bounds = concat(array(lit(None).cast("int")), col("hits"))
    start = coalesce(col("left") + 1, lit(0))
    right = get("hits", col("gap"))
    return df.select("*", posexplode(left_bounds).alias("gap", "left")).withColumns(
        {
            "right": right,
            "start": start,
            "length": coalesce(right, size(array_col)) - start,
        }
    )


def slice_gap(array_col: str) -> Column:
    """Return the slice of `array_col` covered by a row from `split_into_gaps`."""
    return F.slice(array_col, col("start") + 1, col("length"))


def hit_distances(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row for each element of `words` whose position is not in `hits`.

    Outputs `pos`, `word`, the distances `since` the previous hit and `until` the next one, and
    `distance`, the smaller of the two. Each distance is null if there is no such hit.
    """
    tokens = split_into_gaps(documents, "words").select(
        *keep,
        "left",
        "right",
        "start",
        posexplode(slice_gap("words")).alias("offset", "word"),
    )
    pos = (col("start") + col("offset")).cast("long")
    since = pos - col("left")
    until = col("right") - pos
    return tokens.select(
        *keep,
        pos.alias("pos"),
        "word",
        since.alias("since"),
        until.alias("until"),
        least(since, until).alias("distance"),
    )


def cursor_distances(
    documents: DataFrame, target: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute distances to a cursor that starts at the first target occurrence and advances through the text.

    At each non-target word, the cursor advances by at most one occurrence, and only if that is strictly closer,
    so it lags behind consecutive targets. `excess` is the cursor distance minus the nearest distance.
    """
    hits = col("hits")
    with_cursor = (
        with_hits(documents, target, keep)
        .withColumn("moves", cursor_moves(hits))
        .withColumn(
            "track", cursor_track(hits, col("moves"), size("words") - size(hits))
        )
    )
    cursors = F.slice("track", col("start") - col("gap") + 1, col("length"))
    word_cursor_pairs = arrays_zip(
        slice_gap("words").alias("word"), cursors.alias("cursor")
    )
    tokens = split_into_gaps(with_cursor, "words").select(
        *keep,
        "left",
        "right",
        "start",
        posexplode(word_cursor_pairs).alias("offset", "token"),
    )
    pos = (col("start") + col("offset")).cast("long")
    distance = F.abs(pos - col("token")["cursor"])
    nearest_distance = least(pos - col("left"), col("right") - pos)
    return tokens.select(
        *keep,
        pos.alias("pos"),
        col("token")["word"].alias("word"),
        distance.alias("distance"),
        (distance - nearest_distance).alias("excess"),
    )


def target_distances(
    documents: DataFrame, target: str, keep: Sequence[str] = (), mode: str = "nearest"
) -> DataFrame:
    """Return `pos`, `word` and `distance` per non-target token. `distance` is null if the document lacks the target."""
    if mode not in DISTANCE_MODES:
        raise ValueError(f"unknown distance mode {mode!r}: use one of {DISTANCE_MODES}")
    if mode == "cursor":
        return cursor_distances(documents, target, keep).drop("excess")
    return hit_distances(with_hits(documents, target, keep), keep).drop(
        "since", "until"
    )


def phrase_distances(
    documents: DataFrame, phrase: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Compute `target_distances` for a phrase. Outside a full match, its words are treated as non-target tokens."""
    if isinstance(phrase, str) or not phrase:
        raise ValueError("a phrase is a non-empty list of words")
    hits = phrase_positions(col("words"), [normalize_target(word) for word in phrase])
    return hit_distances(
        with_words(documents, keep).withColumn("hits", hits), keep
    ).drop("since", "until")


def ngram_distances(documents: DataFrame, target: str, n: int = 2) -> DataFrame:
    """Return each n-gram that excludes the target as `word`, with the `distance` from its closer end."""
    n_ngrams = col("length") - (n - 1)
    shifted = [
        F.slice("words", col("start") + 1 + shift, n_ngrams).alias(f"w{shift}")
        for shift in range(n)
    ]
    ngrams = (
        split_into_gaps(with_hits(documents, target), "words")
        .filter(n_ngrams > 0)
        .select(
            "left",
            "right",
            "start",
            posexplode(arrays_zip(*shifted)).alias("offset", "ngram"),
        )
    )
    start_pos = (col("start") + col("offset")).cast("long")
    return ngrams.select(
        concat_ws(" ", *(col("ngram")[f"w{shift}"] for shift in range(n))).alias(
            "word"
        ),
        least(start_pos - col("left"), col("right") - start_pos - (n - 1)).alias(
            "distance"
        ),
    )


def weigh(
    distances: DataFrame, weight: Weight, output_col: str = "weight"
) -> DataFrame:
    """Add each occurrence's weight, computed by a built-in or custom weight function."""
    return distances.withColumn(output_col, apply_weight(col("distance"), weight))
