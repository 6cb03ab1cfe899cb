"""Functions that weight a word occurrence by its distance to the target."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

WeightFunction = Callable[[Column], Column]
Weight = int | str | WeightFunction

_INTEGER = r"[+-]?[0-9]+"


def presence(distance: Column) -> Column:
    """Give a weight of 1 to every occurrence in a document containing the target."""
    return lit(1.0)


def inverse(distance: Column) -> Column:
    """Give more weight to words near the target."""
    return 1.0 + 1.0 / distance


def sqrt(distance: Column) -> Column:
    """Give more weight to words far from the target."""
    return 1.0 + F.sqrt(distance)


# Built-in weights, indexed by function number.
BUILT_IN_WEIGHTS: tuple[WeightFunction, ...] = (presence, inverse, sqrt)


@dataclass(frozen=True)
class LabelledWeight:
    """A custom weight with a label that identifies it in stored results. Use a new label if the function changes."""

    label: str
    function: WeightFunction

    def __call__(self, distance: Column) -> Column:
        return self.function(distance)


def resolve_weight(weight: Weight) -> WeightFunction:
    """Look up a built-in weight function by number or name. Callables are returned unchanged."""
    if callable(weight):
        return weight
    for number, function in enumerate(BUILT_IN_WEIGHTS):
        if weight in (number, function.__name__):
            return function
    raise ValueError(
        f"unknown weight function {weight!r}: use 0 (presence), 1 (inverse) or 2 (sqrt)"
    )


def describe_weight(weight: Weight) -> str:
    """Return the name that identifies a weight in stored results.

    Python functions cannot be checked for equivalence, so a custom one must be a `LabelledWeight`.
    """
    function = resolve_weight(weight)
    if isinstance(function, LabelledWeight):
        return f"custom:{function.label}"
    if function not in BUILT_IN_WEIGHTS:
        raise ValueError(
            "a custom weight needs a label before its results are stored: wrap it in LabelledWeight"
        )
    return function.__name__


def apply_weight(distance: Column, weight: Weight) -> Column:
    """Return an occurrence's weight, or 0 if the distance is null (the document does not contain the target)."""
    return when(distance.isNull(), 0.0).otherwise(
        resolve_weight(weight)(distance).cast("double")
    )


def step_curve(steps: Sequence[tuple[int, float]]) -> WeightFunction:
    """Build a step function from `(from_distance, weight)` pairs. The weight is 1 before the first step."""

    def binary_search(
        distance: Column, remaining: Sequence[tuple[int, float]], default: float
    ) -> Column:
        if not remaining:
            return lit(default)
        middle = len(remaining) // 2
        start, value = remaining[middle]
        left = binary_search(distance, remaining[:middle], default)
        return when(distance < start, left).otherwise(
            binary_search(distance, remaining[middle + 1 :], value)
        )

    return lambda distance: binary_search(distance, sorted(steps), 1.0)


def parse_function_number(raw_value: str | None) -> int:
    """Parse a user-supplied function number, defaulting to 0 unless it is a plain 32-bit integer."""
    number = (
        int(raw_value)
        if raw_value is not None and re.fullmatch(_INTEGER, raw_value)
        else 0
    )
    return number if -(2**31) <= number < 2**31 else 0


def function_number(raw_value: Column) -> Column:
    """Parse a column of function numbers with the same rules as `parse_function_number`."""
    return coalesce(
        when(raw_value.rlike(rf"\A{_INTEGER}\z"), raw_value.try_cast("int")), lit(0)
    )
