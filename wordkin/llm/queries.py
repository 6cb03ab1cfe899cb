"""Predefined queries that run the training-data operators on a directory of tables with production settings."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wordkin.llm import bpe, mixing
from wordkin.llm.batches import to_binary_array, to_struct_array, flatten_lists
from wordkin.llm.jaccard import SimilarityConfig, link_documents
from wordkin.llm.language import fit_languages, identify_languages
from wordkin.llm.neighbours import VectorIndex
from wordkin.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_from_cues
from wordkin.llm.quality_grades import fit_quality, grade_quality, ratings_from_flags
from wordkin.llm.quality_rules import score_quality
from wordkin.llm.sharding import assign_shards
from wordkin.llm.toxicity import fit_severity_from_flags, score_toxicity
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.sources.tables import repartition_small_scan, table_path

pickle_module_by_value(__name__)

N_SHARDS = 24
RANK_FILE = "byte_bpe_50k.tiktoken"


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all columns of the `documents` table, with enough partitions to use the whole cluster."""
    return repartition_small_scan(_read_table(spark, sf_dir, "documents"))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def minimax_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    documents = _read_table(spark, sf_dir, "documents").withColumn(
        "text_crc32", crc32("text")
    )
    sharded = assign_shards(documents, N_SHARDS, keep=["doc_id", "text_crc32"])
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked `held_out` is excluded from training."""
    documents = read_documents(spark, sf_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = _read_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0)
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    return link_documents(
        read_documents(spark, sf_dir),
        SimilarityConfig(n_words=3, threshold=0.9),
        count_links=False,
    )


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity and expected severity (0 to 3) with a model trained on `labels`."""
    documents = read_documents(spark, sf_dir)
    scored = score_toxicity(
        documents,
        fit_severity_from_flags(documents, _read_table(spark, sf_dir, "labels")),
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "expected_severity")


def _format_spans(spans: Column | str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the pattern-matched spans."""
    documents = read_documents(spark, sf_dir)
    detections = find_personal_data(documents, fit_from_cues(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    counts = (
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    )
    checksum = sha2(_format_spans(filter_spans(*PATTERN_KINDS)), 256).alias(
        "base_sha256"
    )
    return detections.select(
        "doc_id", *counts, checksum, _format_spans("spans").alias("spans")
    )


def _hex_digests(values: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(value).hexdigest() for value in values.to_pylist()], pa.string()
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 checksums of its token ids and their decoded bytes."""
    vocabulary = load_vocabulary()

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            ids, offsets = flatten_lists(token_ids)
            yield to_struct_array(
                n_tokens=np.diff(offsets),
                ids_sha256=_hex_digests(
                    to_binary_array(ids.astype("<u4"), 4 * offsets)
                ),
                decoded_sha256=_hex_digests(vocabulary.decode(token_ids)),
            )

    encoded = bpe.encode(read_documents(spark, sf_dir), vocabulary)
    return encoded.select(
        "doc_id", compute_digests("token_ids").alias("digests")
    ).select("doc_id", "digests.*")


def quality_by_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely above `JUNK`, training on `labels`."""
    documents = read_documents(spark, sf_dir)
    graded = grade_quality(
        documents,
        fit_quality(
            documents, ratings_from_flags(_read_table(spark, sf_dir, "labels"))
        ),
    )
    return graded.select("doc_id", "kept", "tail_probability", "expected_grade")


def quality_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the weighted rule-based filter."""
    scored, _ = score_quality(read_documents(spark, sf_dir))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-length training schedule, weighting each source by the square root of its size."""
    documents = _read_table(spark, sf_dir, "documents")
    weights = mixing.temperature_weights(mixing.source_sizes(documents))
    return mixing.schedule_mix(documents, weights, block_size=4)
