"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from wordkin.plans.bounded import collect_if_small

MAX_LABELS = 1024

_LANES = 64
_DRAWS = 1 << 40


class SampleSize(NamedTuple):
    """Per-label limits on sample size.

    Texts are never truncated, and those longer than `n_bytes // 16` are excluded. The last texts included may
    therefore push the sample over `n_bytes`, up to five times the limit in the worst case.
    """

    n_texts: int
    n_bytes: int


def _sampling_hash(key: str, label_col: str) -> Column:
    """Hash `key`, salted with the label column name so that resampling by another label column is independent."""
    return pmod(xxhash64(key, lit(label_col)), lit(_DRAWS))


def _draw(df: DataFrame, label_col: str, key: str, n_rows: int) -> DataFrame:
    """Sample about `n_rows` distinct rows per label by hashing `key`, adding the inverse sampling rate as `weight`."""
    labelled = df.filter(col(label_col).isNotNull())
    weights = labelled.groupBy(label_col).agg(
        greatest(count("*") / n_rows, lit(1.0)).alias("weight")
    )
    weight_rows = collect_if_small(weights, MAX_LABELS)
    if weight_rows is None:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    weight_by_label = create_map(*(lit(value) for row in weight_rows for value in row))
    return (
        labelled.withColumn(
            "weight", weight_by_label[col(label_col)] if weight_rows else lit(1.0)
        )
        .withColumn("_draw", _sampling_hash(key, label_col))
        .filter(col(key).isNotNull() & (col("_draw") * col("weight") < _DRAWS))
        .distinct()
    )


def _apply_quota(
    sampled: DataFrame, label_col: str, size: SampleSize, n_bytes: Column
) -> DataFrame:
    """Cap a sample whose size is only correct on average. Quotas are per hash bucket to spread labels across tasks."""
    bucket_window = Window.partitionBy(label_col, col("_draw") % _LANES).orderBy(
        "_draw", *sampled.columns
    )
    preceding_bytes = F.sum(n_bytes).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_row_quota = (row_number().over(bucket_window) - 1) * _LANES + col(
        "_draw"
    ) % _LANES < size.n_texts
    within_byte_quota = coalesce(preceding_bytes, lit(0)) * _LANES < size.n_bytes
    eligible = sampled.filter(n_bytes <= size.n_bytes // 16)
    return (
        eligible.withColumn("_fits", within_row_quota & within_byte_quota)
        .filter("_fits")
        .drop("_fits")
    )


def bounded_sample(
    examples: DataFrame, label_col: str, size: SampleSize, also: Sequence[str] = ()
) -> DataFrame:
    """Sample distinct rows with a non-null label and `text`, up to `size` per label, with `weight` and `also` columns.

    Sampling is independent of ids and partitioning, and duplicate rows appear at most once.
    Raises `ValueError` if there are more than `MAX_LABELS` labels, which no model in this package supports.
    """
    sampled = _draw(
        examples.select(label_col, "text", *also), label_col, "text", size.n_texts
    )
    return _apply_quota(sampled, label_col, size, octet_length("text")).drop("_draw")


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, size: SampleSize
) -> DataFrame:
    """Like `bounded_sample`, with labels joined on `doc_id`. Ids are sampled first to avoid shuffling the corpus."""
    ids = _apply_quota(
        _draw(labels.select("doc_id", label_col), label_col, "doc_id", size.n_texts),
        label_col,
        size,
        lit(0),
    )
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(ids), "doc_id")
        .drop("doc_id")
    )
    sampled = texts.withColumn("_draw", _sampling_hash("text", label_col)).distinct()
    return _apply_quota(sampled, label_col, size, octet_length("text")).drop("_draw")
