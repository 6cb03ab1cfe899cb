"""Score toxicity as expected severity, using ordinal regression on a text's words and stems."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordkin.llm.features import Features, wording
from wordkin.llm.ordinal import OrdinalFitter, OrdinalModel
from wordkin.llm.sampling import SampleSize, labelled_sample

SAMPLE_PER_LABEL = SampleSize(n_texts=4096, n_bytes=32 << 20)

_FEATURES = Features(wording, relative=False)


def _build_fitter(
    documents: DataFrame, grades: DataFrame, sample: SampleSize, penalty: float
) -> OrdinalFitter:
    """Build a fitter with non-negative weights, so that padding with benign text cannot mask abuse."""
    return OrdinalFitter(
        labelled_sample(documents, grades, "grade", sample),
        _FEATURES,
        penalty,
        non_negative=True,
    )


def fit_severity(
    documents: DataFrame,
    grades: DataFrame,
    sample: SampleSize = SAMPLE_PER_LABEL,
    penalty: float = 0.3,
) -> OrdinalModel:
    """Fit a severity model from `doc_id` and `grade` labels (0 is harmless). `sample` limits the texts per grade."""
    return _build_fitter(documents, grades, sample, penalty).fit()


def fit_severity_from_flags(
    documents: DataFrame,
    flags: DataFrame,
    n_levels: int = 3,
    sample: SampleSize = SAMPLE_PER_LABEL,
    penalty: float = 0.3,
) -> OrdinalModel:
    """Fit a severity model with grades 0 to `n_levels` from a table of `doc_id` and binary `toxic` flags.

    An initial binary model learns the abusive vocabulary. Flagged texts are then bucketed into grades by score
    quantile, so the levels are relative to the corpus. `sample` limits the texts per flag value.
    """
    binary_grades = flags.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("grade")
    )
    fitter = _build_fitter(documents, binary_grades, sample, penalty)
    if fitter.grades.any():
        fitter.fit()
        thresholds = np.quantile(
            fitter.scores[fitter.grades > 0], np.arange(1, n_levels) / n_levels
        )
        fitter.grades *= 1 + np.searchsorted(thresholds, fitter.scores)
    return fitter.fit()


def score_toxicity(
    documents: DataFrame, model: OrdinalModel, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_severity`, `toxic_probability` (of grade >= 1), `grade_chances` and the boolean `toxic`.

    Texts are never truncated. Null or empty texts get the lowest severity the model can predict.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    scored = model.transform(documents, 1, "expected_severity", "toxic_probability")
    return scored.withColumn("toxic", col("toxic_probability") >= min_probability)
