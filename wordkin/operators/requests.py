"""Validate raw, user-submitted ranking requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    when,
)

from wordkin.functions.text import ascii_lower
from wordkin.functions.weights import BUILT_IN_WEIGHTS, function_number
from wordkin.operators.targets import locate_targets, targets_from_column


def _with_folder_conflict(requests: DataFrame) -> DataFrame:
    """Add `taken`: whether an earlier request uses one of this request's folders as its `work_dir` or `out_dir`."""
    request_folders = requests.select(
        "request_id", explode(array("work_dir", "out_dir")).alias("folder")
    )
    folder_owners = request_folders.groupBy("folder").agg(
        F.min("request_id").alias("request_id")
    )
    owned_counts = folder_owners.groupBy("request_id").agg(count("*").alias("n_owned"))
    n_required = size(array_distinct(array("work_dir", "out_dir")))
    return requests.join(owned_counts, "request_id", "left").withColumn(
        "taken", coalesce("n_owned", lit(0)) < n_required
    )


def with_request_status(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the parsed `target` and `func`, the corpus's `n_docs`, and `status`: the first validation error, or `ok`."""
    corpus_sizes = documents.groupBy("corpus").agg(count("*").alias("n_docs"))
    func = function_number(col("func_num"))
    status = (
        when(isnull("corpus") | isnull("work_dir") | isnull("out_dir"), "missing_path")
        .when(col("taken"), "path_taken")
        .when(isnull("n_docs"), "missing_input")
        .when(isnull("target_word"), "missing_target")
        .when(~func.between(0, len(BUILT_IN_WEIGHTS) - 1), "unknown_function")
        .otherwise("ok")
    )
    joined = _with_folder_conflict(requests).join(corpus_sizes, "corpus", "left")
    target = ascii_lower("target_word").alias("target")
    return joined.select(
        *requests.columns, target, func.alias("func"), "n_docs", status.alias("status")
    )


def validate_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each request's `func` and `status`, plus total and target-matching document counts if it is valid."""
    matches = locate_targets(
        documents, targets_from_column(requests, "target_word"), ["corpus"]
    )
    target_doc_counts = matches.groupBy("corpus", "target").agg(
        count("*").alias("target_docs")
    )
    validated = with_request_status(requests, documents).join(
        target_doc_counts, ["corpus", "target"], "left"
    )
    is_valid = col("status") == "ok"
    return validated.select(
        "request_id",
        "func",
        "status",
        when(is_valid, col("n_docs")).alias("n_docs"),
        when(is_valid, coalesce("target_docs", lit(0))).alias("target_docs"),
    )
