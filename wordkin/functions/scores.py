"""The association score and the keys used to compare scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, log, rint, when

RANK_DECIMALS = 6
TIE_DIGITS = 9


def association_score(weight_sum: Column, occurrences: Column) -> Column:
    """Return `S * ln(S)^3 / A` for a word's weight sum `S` and occurrence count `A`, or 0 when `S` is 0."""
    return when(
        weight_sum > 0, weight_sum * F.pow(log(weight_sum), 3) / occurrences
    ).otherwise(0.0)


def rank_key(score: Column | str = "score") -> Column:
    """Convert a score to whole millionths so that floating-point summation order cannot change a ranking."""
    return rint((col(score) if isinstance(score, str) else score) * 10**RANK_DECIMALS)


def tie_key(score: Column | str = "score") -> Column:
    """Round a score to nine significant digits so that scores differing only by rounding error group together."""
    return format_string(f"%.{TIE_DIGITS - 1}e", score).cast("double")


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))
