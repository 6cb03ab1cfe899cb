"""Convert raw documents to training tokens: filter by language, deduplicate, redact PII, mix and tokenize.

    spark-submit corpus_pipeline.py tables/ tokens/

Each stage is materialized as Parquet in the shared directory before the next stage reads it, so losing an
executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, size
from wordkin.llm import bpe, jaccard, language, mixing, personal_data
from wordkin.llm.queries import load_vocabulary, read_documents
from wordkin.plans.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages learned from the `lang` column.

    Drops texts that are null, empty or contain no letters, and drops all rows if none has a `lang` label. A null
    or incorrect label does not itself exclude a document. Retained rows are unchanged, including duplicates and
    extra columns.
    """
    return language.filter_by_language_confidence(docs, language.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Duplicate rows
    are kept once. Texts without words are never linked, so all are retained. Retained rows are unchanged.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(n_words=5, threshold=0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Preserves all rows and leaves null texts null."""
    redacted_df = personal_data.redact(docs, personal_data.fit_from_cues(docs))
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling each to at most twice the mean source size.

    Samples without replacement. Null sources are treated as one source, and rows with the same ID and source are
    scheduled together, unchanged. Every contiguous range of the output is balanced, as is each output file.
    """
    weights_df = mixing.capped_sizes(mixing.source_sizes(docs))
    mix_length = weights_df.agg(F.sum("weight")).first()[0] or 0
    return mixing.apply_schedule(
        docs, mixing.schedule_mix(docs, weights_df, mix_length, repeat=False)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and verify that the IDs decode to the full text. Null and empty texts yield no tokens."""
    encoded_df = bpe.encode(docs, load_vocabulary(), verify=True)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`. All stages accept an empty table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
