"""Quality scoring that predicts an expected grade by ordinal regression on word and style features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wordkin.llm.features import Features, style
from wordkin.llm.ordinal import OrdinalFitter, OrdinalModel
from wordkin.llm.sampling import SampleSize, labelled_sample

JUNK, OFFENSIVE, CLEAN = range(3)
SAMPLE_PER_GRADE = SampleSize(n_texts=4096, n_bytes=32 << 20)

_FEATURES = Features(style, relative=True)


def ratings_from_flags(flags: DataFrame) -> DataFrame:
    """Derive an ordinal `grade` from the `quality` and `toxic` flags: junk, well written but offensive, or clean.

    The grade is null when a flag needed to determine it is null.
    """
    is_readable = col("quality").cast("boolean")
    is_toxic = col("toxic").cast("boolean")
    grade = (
        when(~is_readable, JUNK)
        .when(is_readable & is_toxic, OFFENSIVE)
        .when(is_readable & ~is_toxic, CLEAN)
    )
    return flags.select("doc_id", grade.alias("grade"))


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    sample: SampleSize = SAMPLE_PER_GRADE,
    penalty: float = 0.1,
) -> OrdinalModel:
    """Fit a model to `ratings` (`doc_id` and `grade`, higher is better). `sample` caps the training texts per grade."""
    return OrdinalFitter(
        labelled_sample(documents, ratings, "grade", sample), _FEATURES, penalty
    ).fit()


def grade_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of a grade >= `min_grade`), `grade_chances` and the `kept` flag.

    Texts are never truncated. Texts that are null or have no words are scored from the model thresholds alone and are
    never kept. Duplicate rows are preserved, empty input gives empty output, and same-named columns are overwritten.
    """
    graded = model.transform(documents, min_grade, "expected_grade", "tail_probability")
    has_words = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    return graded.withColumn(
        "kept", has_words & (col("tail_probability") >= min_probability)
    )
