"""Counts that tell prose from junk, measured within each row by built-in functions alone."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# In the JVM, this is anything but the space and the characters from tab to carriage return.
_NON_WHITESPACE_PATTERN = r"\S"
_PLAIN_TEXT_PATTERN = f"[{string.ascii_lowercase} ]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_BITS = 31


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it. Inside a lambda it would be recomputed per element."""
    return transform(array(value), body)[0]


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once. Sorting the items must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return _evaluate_once(sort_array(items), with_equal_neighbour)


def _count_repeated_ngram_words(words: Column) -> Column:
    """The words covered by windows of three words that occur twice or more.

    Sorting integers that pack a window's hash with its position leaves few suspects; only those are compared as text.
    """

    def window(at: Column) -> list[Column]:
        return [words[at + step] for step in range(_NGRAM_SIZE)]

    def packed(at: Column) -> Column:
        return shiftleft(xxhash64(*window(at)), _POSITION_BITS).bitwiseOR(
            at.cast("long")
        )

    def spelled_out(suspect: Column) -> Column:
        at = suspect.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(concat_ws(" ", *window(at)).alias("words"), at.alias("at"))

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    suspects = _find_duplicates(
        transform(starts, packed), lambda suspect: shiftright(suspect, _POSITION_BITS)
    )
    repeats = _find_duplicates(
        transform(suspects, spelled_out), lambda found: found["words"]
    )
    covered = flatten(
        transform(
            repeats, lambda found: sequence(found["at"], found["at"] + _NGRAM_SIZE - 1)
        )
    )
    return when(size(words) > _NGRAM_SIZE, size(array_distinct(covered))).otherwise(0)


def compute_text_signals(text: Column) -> Column:
    """A struct of counts over the whole text, which are all 0 for a null or empty one.

    Words are the runs between ASCII white space, and lines are the stretches between line feeds that have a word.
    """
    text = coalesce(text, lit(""))

    def counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(marks, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
            "n_marks": regexp_count(marks, lit(r"\p{Punct}")),
            "n_exclamations": regexp_count(marks, lit("!")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(text, lit(f"{_NON_WHITESPACE_PATTERN}+"), 0).alias(
        "words"
    )
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    ).alias("lines")
    # Characters are counted in the small part of the text that is not plain lowercase.
    all_marks = regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("marks")
    return _evaluate_once(struct(all_words, all_lines, all_marks), counts)
