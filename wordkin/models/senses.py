"""Word sense induction: cluster the texts that contain an ambiguous target into two senses.

Sparse text vectors are nearly orthogonal, so randomly initialized 2-means stalls at its initial assignment. It is
instead initialized by splitting along the first principal component, computed by power iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    log,
    md5,
    pmod,
    sqrt,
    struct,
    transform,
)

from wordkin.functions.text import mentions, normalize_target, words
from wordkin.operators.tokens import deduplicate_texts
from wordkin.plans.skew import KeySalter
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)

# Unit vectors' self-similarity adds about 1 to every eigenvalue; subtracting most of it speeds up convergence.
_SELF_SIMILARITY = 0.75


def vectorize_texts(documents: DataFrame, target: str, n_features: int) -> DataFrame:
    """Return `text_md5` and a unit IDF vector (hashed `features`, `values`) per distinct text containing the target."""
    context_words = explode(
        array_remove(array_distinct(words("text")), normalize_target(target))
    ).alias("word")
    texts = materialize(deduplicate_texts(documents).select("text"), "texts")
    counts = materialize(texts.select(context_words).groupBy("word").count(), "counts")
    idf_weights = counts.select(
        "word", log(texts.count() / col("count")).alias("idf")
    ).filter(col("idf") > 0)
    # Compute the digest in a separate projection: selected alongside the explode, it would run once per word.
    target_texts = texts.filter(mentions("text", target)).withColumn(
        "text_md5", md5("text")
    )
    entries = target_texts.select("text_md5", context_words)
    weighted_entries = KeySalter(counts, "word", "count").join(
        entries, idf_weights, spread_by="text_md5"
    )
    feature = pmod(F.hash("word"), lit(n_features)).alias("feature")
    vectors = weighted_entries.groupBy("text_md5").agg(
        collect_list(struct(feature, "idf")).alias("entries"),
        sqrt(F.sum(col("idf") ** 2)).alias("norm"),
    )
    values = transform("entries.idf", lambda idf: idf / col("norm"))
    return vectors.select(
        "text_md5", col("entries.feature").alias("features"), values.alias("values")
    )


def _project(batch: pa.RecordBatch, direction: np.ndarray) -> np.ndarray:
    products = (
        direction[batch["features"].flatten().to_numpy()]
        * batch["values"].flatten().to_numpy()
    )
    return np.bincount(
        batch["features"].value_parent_indices(), products, batch.num_rows
    )


def _weighted_sum(
    vectors: DataFrame,
    direction: np.ndarray,
    weight_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, float]:
    """Return the vector sum weighted by `weight_fn` of each projection onto `direction`, and the total weight."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(direction) + 1)
        for batch in batches:
            weights = weight_fn(_project(batch, direction))
            values = (
                batch["values"].flatten().to_numpy()
                * weights[batch["features"].value_parent_indices()]
            )
            total += np.append(
                np.bincount(batch["features"].flatten(), values, len(direction)),
                weights.sum(),
            )
        indices = np.flatnonzero(total)
        yield pa.record_batch([indices, total[indices]], names=["cell", "value"])

    partial_sums = vectors.select("features", "values").mapInArrow(
        sum_partition, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.bincount(
        sums["cell"].to_numpy(), sums["value"].to_numpy(), len(direction) + 1
    ).astype(float)
    return total[:-1], total[-1]


def _fit_separating_hyperplane(
    vectors: DataFrame,
    n_features: int,
    power_steps: int,
    max_kmeans_steps: int,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return the normal and offset of the hyperplane separating the two clusters."""
    normal = np.random.default_rng(seed).standard_normal(n_features)
    total, n_texts = _weighted_sum(vectors, normal, np.ones_like)
    mean = total / max(n_texts, 1)
    normal = normal * (total > 0)
    for step in range(power_steps):
        offset = mean @ normal
        scatter_product, _ = _weighted_sum(
            vectors, normal, lambda projection: projection - offset
        )
        normal = (
            scatter_product - _SELF_SIMILARITY * normal
            if 0 < step < power_steps - 1
            else scatter_product
        )
        normal /= np.linalg.norm(normal) or 1
    offset, prev_n_above = mean @ normal, None
    for _ in range(max_kmeans_steps):
        sum_above, n_above = _weighted_sum(
            vectors, normal, lambda projection: projection > offset
        )
        if n_above in (0, n_texts, prev_n_above):
            break
        mu_above = sum_above / n_above
        mu_below = (total - sum_above) / (n_texts - n_above)
        normal, offset, prev_n_above = (
            mu_above - mu_below,
            (mu_above @ mu_above - mu_below @ mu_below) / 2,
            n_above,
        )
    return normal, offset


def cluster_senses(
    documents: DataFrame,
    target: str,
    n_features: int = 1 << 18,
    power_steps: int = 8,
    max_kmeans_steps: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Assign a `sense` (0 or 1) to each distinct text containing the target and another word with positive IDF."""
    vectors = materialize(vectorize_texts(documents, target, n_features), "vectors")
    normal, offset = _fit_separating_hyperplane(
        vectors, n_features, power_steps, max_kmeans_steps, seed
    )

    def assign_senses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            senses = (_project(batch, normal) > offset).astype(np.int32)
            yield pa.record_batch(
                [batch["text_md5"], senses], names=["text_md5", "sense"]
            )

    return vectors.mapInArrow(assign_senses, "text_md5 string, sense int")
