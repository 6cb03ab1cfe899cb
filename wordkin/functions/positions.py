"""Expressions for positions within an array column. *Hits* are the ascending, zero-based positions of a target."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)


def _empty_positions() -> Column:
    return array().cast("array<int>")


def positions_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the positions of the items that satisfy `predicate`."""
    return array_remove(
        transform(items, lambda item, i: when(predicate(item), i).otherwise(-1)), -1
    )


def split_into_runs(items: Column, key: str) -> Column:
    """Split an array of structs into runs of consecutive elements with the same `key` field."""

    def split_at(starts: Column) -> Column:
        def slice_run(start: Column, i: Column) -> Column:
            return F.slice(
                items, start + 1, coalesce(get(starts, i + 1), size(items)) - start
            )

        return transform(starts, slice_run)

    run_starts = transform(
        items,
        lambda item, i: when(item[key] == get(items, i - 1)[key], -1).otherwise(i),
    )
    # Wrap the start positions in a single-element array so they are evaluated once rather than once per run.
    return transform(array(array_remove(run_starts, -1)), split_at)[0]


def word_positions(words: Column, target: str) -> Column:
    """Return the positions of `target`, skipping the position scan for documents that do not contain it."""
    positions = positions_where(words, lambda word: word == target)
    return when(array_contains(words, target), positions).otherwise(_empty_positions())


def phrase_positions(words: Column, phrase: Sequence[str]) -> Column:
    """Return every position covered by a match of the consecutive words in `phrase`. Matches may overlap."""

    def matches_from(start: Column) -> Column:
        return reduce(
            and_,
            (get(words, start + offset) == word for offset, word in enumerate(phrase)),
        )

    starts = F.filter(word_positions(words, phrase[0]), matches_from)
    spans = transform(starts, lambda start: sequence(start, start + len(phrase) - 1))
    return array_distinct(flatten(spans))


def words_near(words: Column, hits: Column, window: int) -> Column:
    """Return the distinct words within `window` positions of any hit, including the words at the hits."""
    window_positions = flatten(
        transform(hits, lambda hit: sequence(hit - window, hit + window))
    )
    return array_compact(
        array_distinct(transform(window_positions, lambda pos: get(words, pos)))
    )


def _strides(values: Column) -> Column:
    """Return the powers of two up to the array's length, in descending order."""
    max_exponent = floor(log2(size(values) + 0.5)).cast("int")
    return transform(
        sequence(max_exponent, lit(0)), lambda exponent: F.pow(2, exponent).cast("int")
    )


def _running_max(values: Column) -> Column:
    """Compute the running maximum of an array in a logarithmic number of passes."""

    def propagate_max(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda value, i: greatest(value, get(acc, i - stride)))

    return aggregate(_strides(values), values, propagate_max)


def distance_to_nearest(hits: Column, pos: Column) -> Column:
    """Return the distance from `pos` to the nearest hit using binary search, or null if there are no hits."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(hits, index + stride - 1) < pos, index + stride).otherwise(
            index
        )

    def min_distance(index: Column) -> Column:
        return least(pos - get(hits, index - 1), get(hits, index) - pos)

    return aggregate(_strides(hits), lit(0), advance, min_distance)


def cursor_moves(hits: Column) -> Column:
    """For each hit after the first, count the non-target words read before a lagging cursor advances to it.

    The cursor may advance to hit `k` once the position is past the midpoint between hits `k - 1` and `k`,
    but no sooner than one word after its previous move. So `move(k) - k` is a running maximum.
    """

    def earliest_offset(hit: Column, prev_index: Column) -> Column:
        past_midpoint = shiftright(get(hits, prev_index) + hit, 1) + 1
        return past_midpoint - 2 * (prev_index + 1)

    offsets = _running_max(transform(F.slice(hits, 2, size(hits)), earliest_offset))
    return transform(offsets, lambda offset, prev_index: offset + prev_index + 1)


def cursor_track(hits: Column, moves: Column, n_non_target: Column) -> Column:
    """Return the position of the cursor's current hit for each non-target word, in order."""
    run_lengths = zip_with(
        concat(array(lit(0)), moves),
        concat(moves, array(n_non_target)),
        lambda start, end: greatest(least(end, n_non_target) - start, lit(0)),
    )
    return flatten(
        zip_with(
            hits, run_lengths, lambda hit, run_length: array_repeat(hit, run_length)
        )
    )
