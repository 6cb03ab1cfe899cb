"""Predict whether a text mentions the target, using its other words as features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    lit,
    md5,
)

from wordkin.functions.text import normalize_target
from wordkin.operators.tokens import deduplicate_texts, with_words
from wordkin.plans.workspace import materialize


def build_labelled_texts(documents: DataFrame, target: str) -> DataFrame:
    """Return `text_md5`, `has_target`, `words` (with the target removed) and `held_out` for each distinct text.

    About 25% of texts are held out by content hash, so duplicates of a test text cannot leak into training.
    """
    target = normalize_target(target)
    texts = with_words(
        deduplicate_texts(documents).withColumn("text_md5", md5("text")), ["text_md5"]
    )
    return texts.select(
        "text_md5",
        array_contains("words", target).alias("has_target"),
        array_remove("words", target).alias("words"),
        (col("text_md5") < "4").alias("held_out"),
    )


def predict_presence(
    documents: DataFrame, target: str, n_features: int = 1 << 18, max_steps: int = 15
) -> DataFrame:
    """Train logistic regression on hashed TF-IDF features and predict a `probability` for each held-out text.

    Hashing into `n_features` columns keeps the model size independent of the vocabulary size.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=n_features, binary=True
    )
    examples = materialize(
        hashing_tf.transform(build_labelled_texts(documents, target)).drop("words"),
        "examples",
    )
    training = examples.filter(~col("held_out")).withColumn(
        "label", col("has_target").cast("double")
    )
    held_out = examples.filter("held_out")
    n_examples, n_positive = training.agg(count("*"), count_if("has_target")).first()
    if n_positive in (0, n_examples):
        prior = (n_positive + 1) / (n_examples + 2)
        return held_out.select(
            "text_md5", "has_target", lit(prior).alias("probability")
        )
    stages = [
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(
            maxIter=max_steps, regParam=0.1 / n_examples, standardization=False
        ),
    ]
    predictions = Pipeline(stages=stages).fit(training).transform(held_out)
    return predictions.select(
        "text_md5", "has_target", vector_to_array("probability")[1].alias("probability")
    )
