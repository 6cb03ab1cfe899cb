"""Parse, validate and compare ranking files, given as rows of `report_id`, `edition`, `line_no` and `line`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    min_by,
    regexp_extract,
    when,
)

from wordkin.functions.scores import is_finite
from wordkin.functions.text import WORD_CHARACTERS
from wordkin.plans.skew import with_lag
from wordkin.plans.workspace import scratch_scope
from wordkin.sources.parquet import publish_tables

ROUNDOFF = 1e-9

_FILE_KEY_COLUMNS = ["report_id", "edition"]
_VALID_LINE = (
    rf"\A[ \t]*([0-9]+\.[0-9]+(?:E-?[0-9]+)?)[ \t]+([{WORD_CHARACTERS}]+)[ \t]*\z"
)
_BLANK_LINE = r"\A[ \t]*\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `score` and `word`, both null unless the line is a finite score and a word separated by spaces or tabs."""
    score = regexp_extract("line", _VALID_LINE, 1).try_cast("double")
    parsed = lines.withColumns(
        {"score": score, "word": regexp_extract("line", _VALID_LINE, 2)}
    )
    return parsed.withColumns(
        {name: when(is_finite(col("score")), col(name)) for name in ("score", "word")}
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed valid lines with a `status`: `repeated` (duplicate word), `out_of_order` (score) or `ok`."""
    valid = parse_lines(lines).filter(col("score").isNotNull()).drop("line")
    first_seen = valid.groupBy(*_FILE_KEY_COLUMNS, "word").agg(
        F.min("line_no").alias("line_no"), lit(True).alias("is_first")
    )
    # Join on line number rather than word so that a heavily duplicated word does not become a hot key.
    flagged = with_lag(valid, "previous", "score", _FILE_KEY_COLUMNS, "line_no")
    flagged = flagged.join(
        first_seen.drop("word"), [*_FILE_KEY_COLUMNS, "line_no"], "left"
    )
    status = (
        when(col("is_first").isNull(), "repeated")
        .when(col("score") > col("previous"), "out_of_order")
        .otherwise("ok")
    )
    return flagged.select(
        *_FILE_KEY_COLUMNS, "line_no", status.alias("status"), "score", "word"
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that fail to parse, with their raw text."""
    invalid = parse_lines(lines).filter(
        col("score").isNull() & ~col("line").rlike(_BLANK_LINE)
    )
    return invalid.select(
        *_FILE_KEY_COLUMNS, "line_no", lit("malformed").alias("status"), "line"
    )


def load_ranking_files(lines: DataFrame, output: str) -> DataFrame:
    """Write valid lines to `output/rankings` and malformed lines to `output/quarantine`, and return their union."""
    with scratch_scope(lines.sparkSession):
        rankings, quarantine = publish_tables(
            output,
            rankings=get_valid_lines(lines),
            quarantine=get_malformed_lines(lines),
        )
    return rankings.unionByName(quarantine.drop("line"), allowMissingColumns=True)


def compare_editions(
    lines: DataFrame,
    baseline: str = "baseline",
    rerun: str = "rerun",
    tolerance: float = ROUNDOFF,
) -> DataFrame:
    """Count unchanged, changed, missing and extra words in each report's rerun. `agrees` is true if none differ."""
    first_scores = [
        min_by("score", when(col("edition") == edition, col("line_no"))).alias(name)
        for name, edition in (("old", baseline), ("new", rerun))
    ]
    # Invalid lines form one group with null scores, so a report with no valid lines still appears in the output.
    word_scores = parse_lines(lines).groupBy("report_id", "word").agg(*first_scores)
    old_score, new_score = col("old"), col("new")
    within_tolerance = F.abs(old_score - new_score) <= tolerance * greatest(
        old_score, new_score
    )
    counts = word_scores.groupBy("report_id").agg(
        count_if(within_tolerance).alias("n_same"),
        count_if(~within_tolerance).alias("n_changed"),
        count_if(old_score.isNotNull() & new_score.isNull()).alias("n_missing"),
        count_if(old_score.isNull() & new_score.isNotNull()).alias("n_extra"),
    )
    return counts.withColumn(
        "agrees", col("n_changed") + col("n_missing") + col("n_extra") == 0
    )
