"""Fixed-size, mergeable sketches that keep task and shuffle sizes independent of the vocabulary size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wordkin.functions.text import normalize_target
from wordkin.operators.distances import split_into_gaps
from wordkin.operators.pairs import DEFAULT_WINDOW, meetings
from wordkin.operators.targets import locate_targets
from wordkin.operators.tokens import with_words, word_counts

_MERGE_GROUPS = 256
_MAX_TRACKED = 1_000_000


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch of word frequencies, stored as a table of at most `depth * width` cells.

    It never underestimates. It overestimates by more than `e / width` of all word occurrences
    with a probability of at most `exp(-depth)`.
    """

    depth: int = 5
    width: int = 1 << 15

    def _cells(self, word_col: str) -> Column:
        def cell_index(row: int) -> Column:
            return row * self.width + pmod(
                xxhash64(lit(row), word_col), lit(self.width)
            )

        return explode(array(*map(cell_index, range(self.depth)))).alias("cell")

    def summarize(self, documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Build one sketch per group, returning the `by` columns, `cell` and `total`."""
        cells = word_counts(documents, by).select(
            *by, self._cells("word"), "occurrences"
        )
        return cells.groupBy(*by, "cell").agg(F.sum("occurrences").alias("total"))

    def estimate(self, sketches: DataFrame, targets: DataFrame) -> DataFrame:
        """Merge the sketches of all groups and estimate the `occurrences` of each `target`."""
        merged = sketches.groupBy("cell").agg(F.sum("total").alias("total"))
        target_cells = targets.select("target", self._cells("target")).join(
            merged, "cell", "left"
        )
        return target_cells.groupBy("target").agg(
            F.min(coalesce("total", lit(0))).alias("occurrences")
        )


def frequent_pairs(
    documents: DataFrame, share: float = 0.0002, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return every pair with at least `share` of all co-occurrences, none below half that, and estimated `meetings`.

    Each task builds a frequent-items sketch whose error is well under a quarter of `share`, so a threshold
    at three quarters separates the two cases. Sketches merge in two levels to reduce the load on the final task.
    """
    capacity = math.ceil(12 / share)
    if not 0 < capacity <= _MAX_TRACKED:
        raise ValueError(f"share must be at least {12 / _MAX_TRACKED}")
    pairs = meetings(documents, window).select(
        concat_ws(" ", "word_a", "word_b").alias("pair"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = pairs.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(pair, {capacity})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant key, because a global aggregate would also run on empty partitions, where merging fails.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged.select(
        "total", inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})"))
    )
    return estimates.filter(col("count") >= 0.75 * share * col("total")).select(
        substring_index("item", " ", 1).alias("word_a"),
        substring_index("item", " ", -1).alias("word_b"),
        col("count").alias("meetings"),
    )


def vocabulary_sizes(
    documents: DataFrame, target: str, levels: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate the size of a run for each non-null value of each column in `levels`, and for `all` rows.

    `n_tokens` is exact. `n_words` and `n_associated`, the distinct word counts overall and in documents
    containing the target, come from HyperLogLog sketches with a standard error of `1.04 / sqrt(2^precision)`.
    """
    target = normalize_target(target)
    non_target_words = array_remove("words", target)
    flagged = with_words(documents, levels).select(
        *levels,
        array_contains("words", target).alias("has_target"),
        non_target_words.alias("words"),
    )
    with_token_counts = flagged.withColumn("n_tokens", size("words"))
    tokens = with_token_counts.select(
        "*", posexplode_outer(array_distinct("words")).alias("at", "word")
    )
    sketches = tokens.groupBy(*levels, "has_target").agg(
        F.sum(when(col("at") == 0, col("n_tokens"))).alias("n_tokens"),
        hll_sketch_agg("word", precision).alias("sketch"),
    )
    groups = [
        struct(lit(level).alias("level"), col(level).cast("string").alias("name"))
        for level in levels
    ]
    overall = struct(lit("all").alias("level"), lit("").alias("name"))
    partials = sketches.select(
        inline(array(*groups, overall)), "has_target", "n_tokens", "sketch"
    )
    # Emit the overall row even when the input is empty.
    placeholder = documents.sparkSession.range(1).select(inline(array(overall)))
    partials = partials.unionByName(placeholder, allowMissingColumns=True).filter(
        col("name").isNotNull()
    )

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch, True))

    return partials.groupBy("level", "name").agg(
        coalesce(F.sum("n_tokens"), lit(0)).alias("n_tokens"),
        estimate_distinct(col("sketch")).alias("n_words"),
        estimate_distinct(when(col("has_target"), col("sketch"))).alias("n_associated"),
    )


def distance_histogram(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the word occurrences `n` at each `distance` from each `target`.

    The words on one side of a target have distances 1, 2, ... up to a maximum, `reach`. Counting these
    maximums is enough, and takes a row per target occurrence rather than per word.
    """
    length = col("length")
    half = shiftright("length", 1)
    sides = when(isnull("left") | isnull("right"), array(length)).otherwise(
        array(half, length - half)
    )
    spans = split_into_gaps(locate_targets(documents, terms), "words").select(
        "target", explode(sides).alias("reach")
    )
    counts = spans.filter(col("reach") > 0).groupBy("target", "reach").count()
    longest_first = Window.partitionBy("target").orderBy(desc("reach"))
    cumulative = counts.withColumns(
        {
            "n": F.sum("count").over(longest_first),
            "shorter": lead("reach", default=0).over(longest_first),
        }
    )
    distances = sequence(col("shorter") + 1, col("reach").cast("long"))
    return cumulative.select("target", explode(distances).alias("distance"), "n")


def distance_quantiles(
    documents: DataFrame, terms: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return `n_distances` and a `p<percent>` column for each requested distance quantile, per target.

    Distances are bounded by the longest document, so a histogram has bounded size and gives exact quantiles.
    """
    per_target = Window.partitionBy("target")
    cumulative = distance_histogram(documents, terms).withColumns(
        {
            "reached": F.sum("n").over(per_target.orderBy("distance")),
            "n_distances": F.sum("n").over(per_target),
        }
    )
    quantiles = [
        F.min(
            when(100 * col("reached") >= percent * col("n_distances"), col("distance"))
        ).alias(f"p{percent}")
        for percent in percents
    ]
    return cumulative.groupBy("target", "n_distances").agg(*quantiles)
