"""Latent Dirichlet allocation (LDA) topic model, fitted by expectation-maximisation (Asuncion et al., 2009).

The model is a table of unbounded size with one row of topic `counts` per word. Texts are grouped into blocks of bounded
size. In each pass, a block infers its texts' topics from the model rows for its words and emits partial counts.

Nearly all blocks need the same common words, so a bounded number of these are broadcast, and each task pre-aggregates
their counts across its blocks. Rows for all other words are shuffled only to the blocks that use them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from wordkin.functions.scores import rank_key
from wordkin.functions.text import words
from wordkin.models.vectors import as_matrix, as_vectors, vector_sum
from wordkin.operators.ranking import top_k
from wordkin.operators.tokens import deduplicate_texts
from wordkin.plans.packed import pack, run_starts, unpack
from wordkin.plans.skew import with_preceding_sum
from wordkin.plans.tasks import (
    iterative_job_config,
    overriding,
    pickle_module_by_value,
    task_count,
)
from wordkin.plans.workspace import cached, materialize

pickle_module_by_value(__name__)

ENTRIES_PER_BLOCK = 200_000
BLOCKS_PER_TASK = 400
MAX_BROADCAST_COUNTS = 8_000_000

_INFERENCE_STEPS = 6
_TEXT_PRIOR = 0.01
_WORD_PRIOR = 0.01
_COUNTS = "word string, block int, counts array<double>"
_MODEL = "word string, counts array<double>, blocks array<int>"
_FEW_BLOCKS_AT_ONCE = {
    "spark.sql.inMemoryColumnarStorage.batchSize": 16,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: `words`, their `n_texts`, and packed `texts` whose `entries` index into `words`."""
    for batch in batches:
        starts = run_starts(
            np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
            // ENTRIES_PER_BLOCK
        )
        for start, stop in pairwise([*starts, len(batch)]):
            word_lists = batch["words"][start:stop]
            encoded = word_lists.flatten().dictionary_encode()
            offsets = word_lists.offsets.to_numpy()
            entries = pa.ListArray.from_arrays(offsets - offsets[0], encoded.indices)
            texts = pack(
                pa.table({"lot": batch["lot"][start:stop], "entries": entries})
            )
            columns = [
                _to_single_list_array(encoded.dictionary),
                _to_single_list_array(np.bincount(encoded.indices.to_numpy())),
                pa.array([texts]),
            ]
            yield pa.record_batch(columns, names=["words", "n_texts", "texts"])


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _reindex_entries(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Remap each block's entries to indices into the common words followed by the block's `rare` words."""
    for batch in batches:
        common_indices = (
            pc.index_in(batch["words"].flatten(), common.value)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        for i, word_ids in enumerate(
            np.split(
                common_indices,
                np.cumsum(pc.list_value_length(batch["words"]).to_numpy()),
            )[:-1]
        ):
            texts = unpack(batch["texts"][i])
            rare_indices = np.flatnonzero(word_ids < 0)
            word_ids[rare_indices] = len(common.value) + np.arange(len(rare_indices))
            entries = texts["entries"].chunk(0)
            entries = pa.ListArray.from_arrays(
                entries.offsets, word_ids[entries.values.to_numpy()]
            )
            packed = pa.array(
                [pack(pa.table({"lot": texts["lot"], "entries": entries}))]
            )
            rare_words = _to_single_list_array(
                batch["words"][i].values.take(rare_indices)
            )
            yield pa.record_batch(
                [batch["block"][i : i + 1], packed, rare_words],
                names=["block", "texts", "rare"],
            )


def _initialize_counts(
    texts: pa.Table, entries: np.ndarray, chances: np.ndarray
) -> np.ndarray:
    """Initialize word-topic counts by assigning each text to a single topic based on its hash."""
    topics = np.repeat(
        texts["lot"].to_numpy() % chances.shape[1],
        pc.list_value_length(texts["entries"]).to_numpy(),
    )
    counts = np.zeros_like(chances)
    np.add.at(counts, (entries, topics), 1)
    return counts


def _compute_expected_counts(
    texts: pa.Table, entries: np.ndarray, chances: np.ndarray
) -> np.ndarray:
    """Compute a block's expected word-topic counts (the E-step), vectorized over texts of equal length."""
    counts = np.zeros_like(chances)
    lengths = pc.list_value_length(texts["entries"]).to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        word_ids = entries[starts[lengths == length, None] + np.arange(length)]
        word_probs = chances[word_ids]
        topic_weights = np.ones((len(word_ids), chances.shape[1], 1))
        for _ in range(_INFERENCE_STEPS):
            topic_weights = _TEXT_PRIOR + topic_weights * (
                word_probs.swapaxes(1, 2) @ (1 / (word_probs @ topic_weights))
            )
        for text_word_ids, factors in zip(
            word_ids, topic_weights.swapaxes(1, 2) / (word_probs @ topic_weights)
        ):
            counts[text_word_ids] += factors
    return counts * chances


def _update_counts(
    batches: Iterator[pa.RecordBatch],
    count: Callable,
    common: Broadcast,
    known: Broadcast,
    totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield a task's updated counts: rare words per `block`, then common words aggregated across all its blocks."""

    def to_record_batches(
        word_array: pa.Array, block: pa.Scalar, counts: np.ndarray
    ) -> list[pa.RecordBatch]:
        table = pa.table(
            {
                "word": word_array,
                "block": pa.repeat(block, len(word_array)),
                "counts": as_vectors(counts),
            }
        )
        return table.to_batches(10_000)

    common_sums = np.zeros_like(known.value)
    for batch in batches:
        for block, packed, rare_words, model in zip(
            *batch.select(["block", "texts", "rare", "model"]).columns
        ):
            texts = unpack(packed)
            word_ids, entries = np.unique(
                pc.list_flatten(texts["entries"]).to_numpy(), return_inverse=True
            )
            common_ids = word_ids[word_ids < len(common_sums)]
            prev_counts = np.zeros((len(word_ids), len(totals)))
            prev_counts[: len(common_ids)] = known.value[common_ids]
            if model.is_valid:
                model_words, counts = model.values.flatten()
                prev_counts[len(common_ids) :] = as_matrix(counts, len(totals))[
                    pc.index_in(rare_words.values, model_words).to_numpy()
                ]
            counts = count(texts, entries, (prev_counts + _WORD_PRIOR) / totals)
            common_sums[common_ids] += counts[: len(common_ids)]
            yield from to_record_batches(
                rare_words.values, block, counts[len(common_ids) :]
            )
    nonzero_mask = common_sums.any(axis=1)
    yield from to_record_batches(
        common.value.filter(nonzero_mask),
        pa.scalar(None, pa.int32()),
        common_sums[nonzero_mask],
    )


def _merged(
    batches: Iterator[pa.RecordBatch], n_topics: int
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts per word and collect the `blocks` that need its row. Input must be sorted by word."""

    def aggregate_by_word(table: pa.Table) -> pa.RecordBatch:
        encoded = table["word"].combine_chunks().dictionary_encode()
        starts = run_starts(encoded.indices.to_numpy())
        blocks = table["block"].combine_chunks()
        offsets = np.append(
            0,
            np.cumsum(
                np.add.reduceat(
                    blocks.is_valid().to_numpy(zero_copy_only=False), starts
                )
            ),
        )
        counts = as_vectors(
            np.add.reduceat(as_matrix(table["counts"], n_topics), starts)
        )
        columns = [
            encoded.dictionary,
            counts,
            pa.ListArray.from_arrays(offsets, blocks.drop_null()),
        ]
        return pa.record_batch(columns, names=["word", "counts", "blocks"])

    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        n_complete = table["word"].index(batch["word"][-1]).as_py()
        pending_batches = table[n_complete:].to_batches()
        if n_complete:
            yield aggregate_by_word(table[:n_complete])
    if pending_batches:
        yield aggregate_by_word(pa.Table.from_batches(pending_batches))


def _collect_common_counts(
    model: DataFrame, common: pa.Array, n_topics: int
) -> np.ndarray:
    table = model.filter(size("blocks") == 0).select("word", "counts").toArrow()
    return as_matrix(table["counts"], n_topics)[
        pc.index_in(common, table["word"].combine_chunks()).to_numpy()
    ]


def _compute_topic_totals(model: DataFrame, n_topics: int) -> np.ndarray:
    """Sum each topic's counts over all words, including the word prior."""
    totals = model.agg(vector_sum(f"counts[{{}}] + {_WORD_PRIOR}", n_topics)).first()[0]
    return np.array([total or 1.0 for total in totals])


def fit_topics(
    documents: DataFrame, n_topics: int, n_passes: int = 12, seed: int = 0
) -> DataFrame:
    """Fit the topic model and return each `word` with its per-topic `counts`.

    A count is the expected number of distinct texts in which the topic generated the word. Each pass covers
    all texts. Words are deduplicated within each text so that a single long message cannot form its own topic.
    """
    spark = documents.sparkSession
    text_hash = xxhash64("doc", lit(seed)).alias("lot")
    texts = deduplicate_texts(documents).select(
        text_hash, array_distinct(words("text")).alias("words")
    )
    raw_blocks = texts.mapInArrow(
        _build_blocks, "words array<string>, n_texts array<long>, texts binary"
    )
    raw_blocks = materialize(
        raw_blocks.withColumn("block", monotonically_increasing_id()),
        "texts",
        wide_rows=True,
    )
    doc_freqs = raw_blocks.select(inline(arrays_zip("words", "n_texts"))).toDF(
        "word", "n_texts"
    )
    vocabulary = materialize(
        doc_freqs.groupBy("word").agg(F.sum("n_texts").alias("n_texts")), "vocabulary"
    )
    most_frequent = vocabulary.orderBy(desc("n_texts"), "word").limit(
        MAX_BROADCAST_COUNTS // n_topics
    )
    common = spark.sparkContext.broadcast(
        most_frequent.toArrow()["word"].combine_chunks()
    )
    n_blocks = raw_blocks.count()
    n_tasks = min(task_count(spark, n_blocks, BLOCKS_PER_TASK), n_blocks + 1)
    block_indices = with_preceding_sum(
        raw_blocks.select("block"), "place", lit(1), [], ["block"]
    )
    renumbered = raw_blocks.join(broadcast(block_indices), "block").withColumn(
        "block", col("place").cast("int")
    )
    blocks = renumbered.mapInArrow(
        partial(_reindex_entries, common=common),
        "block int, texts binary, rare array<string>",
    )
    blocks = blocks.repartitionById(n_tasks, "block")

    def run_pass(
        input_blocks: DataFrame, count: Callable, known: np.ndarray, totals: np.ndarray
    ) -> DataFrame:
        broadcast_counts = spark.sparkContext.broadcast(known)
        counts = input_blocks.mapInArrow(
            partial(
                _update_counts,
                count=count,
                common=common,
                known=broadcast_counts,
                totals=totals,
            ),
            _COUNTS,
        )
        sorted_counts = counts.repartition("word").sortWithinPartitions("word")
        model = materialize(
            sorted_counts.mapInArrow(partial(_merged, n_topics=n_topics), _MODEL),
            "topics",
        )
        broadcast_counts.destroy()
        return model

    # Partition the texts once so that each pass shuffles only the model. The cache is backed by a materialized table.
    with iterative_job_config(spark, n_tasks), overriding(
        spark, _FEW_BLOCKS_AT_ONCE
    ), cached(blocks):
        initial_blocks = blocks.withColumn("model", lit(None).cast("string"))
        model = run_pass(
            initial_blocks,
            _initialize_counts,
            np.zeros((len(common.value), n_topics)),
            np.ones(n_topics),
        )
        for _ in range(n_passes):
            rare_counts = model.select(
                explode("blocks").alias("block"), struct("word", "counts").alias("row")
            )
            rare_counts = (
                rare_counts.repartitionById(n_tasks, "block")
                .groupBy("block")
                .agg(collect_list("row").alias("model"))
            )
            common_counts, totals = _collect_common_counts(
                model, common.value, n_topics
            ), _compute_topic_totals(model, n_topics)
            model = run_pass(
                blocks.join(rare_counts.hint("shuffle_hash"), "block", "left"),
                _compute_expected_counts,
                common_counts,
                totals,
            )
    return model.drop("blocks")


def build_topic_report(
    documents: DataFrame,
    terms: DataFrame,
    n_topics: int = 24,
    words_per_topic: int = 10,
    topics_per_target: int = 3,
) -> DataFrame:
    """Fit topics on the distinct texts and return a report with `kind`, `topic`, `rank`, `word` and `weight`.

    A `leading_word` row holds a word's probability within a topic. Words are ranked by that probability times
    its log lift over the corpus, so words common to all topics do not rank highly in any. A `watched_term` row
    ranks a topic for a target by the fraction of the target's occurrences attributed to that topic.
    """
    model = fit_topics(documents, n_topics)
    totals = _compute_topic_totals(model, n_topics)
    n_texts = aggregate("counts", lit(0.0), lambda acc, count: acc + count).alias(
        "n_texts"
    )
    word_topics = model.select("*", n_texts).select(
        "word", "n_texts", posexplode("counts").alias("topic", "count")
    )

    word_probs = word_topics.filter(col("count") > 0).withColumn(
        "weight", col("count") / lit(totals)[col("topic")]
    )
    salience = col("weight") * log(col("weight") * totals.sum() / col("n_texts"))
    top_words = top_k(
        word_probs, words_per_topic, by=["topic"], key=salience.cast("float")
    )

    by_target_topic = word_topics.join(terms, col("word") == col("term")).groupBy(
        col("target").alias("word"), "topic"
    )
    topic_shares = by_target_topic.agg(
        (F.sum("count") / F.sum("n_texts")).alias("weight")
    )
    top_topics = top_k(
        topic_shares,
        topics_per_target,
        by=["word"],
        key=rank_key("weight"),
        tie="topic",
    )
    word_report, target_report = (
        df.select(lit(kind).alias("kind"), "topic", "rank", "word", "weight")
        for kind, df in (("leading_word", top_words), ("watched_term", top_topics))
    )
    return word_report.union(target_report)
