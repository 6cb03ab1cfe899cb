"""Interleave sources so that every contiguous range of the training order matches the target weights.

The order is split into ranges, and each task computes the Pfair schedule for its own range. Every source is shuffled
and ranked in parallel, and a join assigns a document to each position.

Sources of equal weight form a group (the `team` column), which is scheduled at their combined share and whose members
are served round-robin. If a group of `k` has received `k * x` blocks, rounded up or down, each member has received
`x`, rounded up or down, so every source meets its own release times and deadlines. Only the distinct weights are
collected to the driver, and weights derived from source sizes have fewer than `sqrt(2 * n)` values for `n` documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordkin.llm.pfair import pfair_slots, to_integer_shares
from wordkin.plans.bounded import broadcast_if_small, create_local_relation
from wordkin.plans.skew import with_preceding_sum
from wordkin.plans.tasks import pickle_module_by_value, task_count
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)

# A small source with a large weight repeats its documents many times, which skews the join. The join key is salted
# with `lane`, so each key covers at most this many epochs of a document.
EPOCHS_PER_LANE = 100_000

_POSITIONS_PER_TASK = 5_000_000
_SLOTS_PER_BATCH = 50_000

Source = str | None


def source_sizes(documents: DataFrame) -> DataFrame:
    """Return each `source` with its row count as `weight`. Null sources form a single group."""
    return materialize(
        documents.groupBy("source").agg(count("*").alias("weight")), "sizes"
    )


def temperature_weights(sizes: DataFrame, temperature: float = 2.0) -> DataFrame:
    """Return temperature-scaled weights: proportional to size at temperature 1, approaching uniform as it rises."""
    return sizes.select("source", F.pow("weight", 1 / temperature).alias("weight"))


def capped_sizes(sizes: DataFrame, times_mean: float = 2.0) -> DataFrame:
    """Cap weights to downsample only dominant sources. A mix whose length is their sum needs no repeats."""
    cap = sizes.agg(
        ceil(try_divide(times_mean * F.sum("weight"), count("*"))).alias("cap")
    )
    return sizes.crossJoin(broadcast(cap)).select(
        "source", least("weight", "cap").alias("weight")
    )


def _queue_key(source: Column) -> Column:
    """Build a non-null join key, so that joins also match the null source."""
    return coalesce(concat(lit(":"), source), lit("")).alias("queue")


def _build_queues(keyed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each non-empty `queue` of positive `weight`, with its `size` and index (`turn`) within that weight."""
    weights = weights.select(_queue_key(col("source")), col("weight").cast("double"))
    is_valid = coalesce((col("weight") >= 0) & (col("weight") < math.inf), lit(False))
    validity = weights.groupBy("queue").agg(
        (every(is_valid) & (count("*") == 1)).alias("valid")
    )
    if not validity.filter("NOT valid").isEmpty():
        raise ValueError("a source must have one weight, finite and not negative")
    queues = (
        keyed_docs.groupBy("queue")
        .agg(count("*").alias("size"))
        .join(weights.filter("weight > 0"), "queue")
    )
    indexed_queues = with_preceding_sum(
        materialize(queues, "queues"), "turn", lit(1), ["weight"], ["queue"]
    )
    return materialize(indexed_queues, "turns")


def _assign_slots(
    spark: SparkSession, shares: Sequence[int], n_slots: int, n_tasks: int
) -> DataFrame:
    """Assign each `slot` a source group (`team`) and a `block` index within that group."""

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            slots = pfair_slots(
                shares, task_id * n_slots // n_tasks, (task_id + 1) * n_slots // n_tasks
            )
            while rows := list(islice(slots, _SLOTS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))), ["slot", "team", "block"]
                )

    return spark.range(0, n_tasks, numPartitions=n_tasks).mapInArrow(
        schedule_partition, "slot long, team long, block long"
    )


def _assign_positions(queues: DataFrame, length: int, block_size: int) -> DataFrame:
    """Return each `position` in the mix with its `slot` and the `queue`, `rank` and `epoch` of its document."""
    spark = queues.sparkSession
    offset_sql = f"((block div members) * {block_size} + position % {block_size})"
    by_weight = queues.groupBy("weight").agg(
        count("*").alias("members"), F.min("queue").alias("leader")
    )
    groups = sorted(by_weight.collect(), key=lambda row: row.leader)
    shares = [
        share * row.members
        for share, row in zip(to_integer_shares([row.weight for row in groups]), groups)
    ]
    group_rows = [
        (group_id, row.weight, row.members) for group_id, row in enumerate(groups)
    ]
    start = col("slot") * block_size
    return (
        _assign_slots(
            spark,
            shares or [1],
            -(-length // block_size),
            task_count(spark, length, _POSITIONS_PER_TASK),
        )
        .join(
            broadcast(
                create_local_relation(
                    spark, group_rows, "team long, weight double, members long"
                )
            ),
            "team",
        )
        .withColumn("turn", col("block") % col("members"))
        .join(broadcast_if_small(queues), ["weight", "turn"])
        .withColumn(
            "position",
            explode(sequence(start, least(start + block_size, lit(length)) - 1)),
        )
        .selectExpr(
            "position",
            "slot",
            "queue",
            f"{offset_sql} % size AS rank",
            f"{offset_sql} div size AS epoch",
        )
    )


def _join_to_positions(ranked: DataFrame, positions: DataFrame) -> DataFrame:
    """Join ranked documents to their assigned positions. Unused documents appear once, with a null position."""
    positions = positions.withColumn("lane", expr(f"epoch div {EPOCHS_PER_LANE}"))
    queue_bounds = positions.groupBy("queue").agg(
        F.max("rank").alias("last_rank"), F.max("lane").alias("last_lane")
    )
    ranked = ranked.join(
        broadcast_if_small(materialize(queue_bounds, "reach")), "queue", "left"
    )
    is_used = coalesce(col("rank") <= col("last_rank"), lit(False))
    salted = ranked.filter(is_used).withColumn(
        "lane", explode(sequence(lit(0), "last_lane"))
    )
    used = positions.join(salted, ["queue", "rank", "lane"]).select(
        "doc_id", "source", "epoch", "slot", "position"
    )
    return used.unionByName(
        ranked.filter(~is_used).select("doc_id", "source"), allowMissingColumns=True
    )


def schedule_mix(
    documents: DataFrame,
    weights: DataFrame | Mapping[Source, float],
    length: int | None = None,
    block_size: int = 1,
    repeat: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to positions in a mix of `length` documents, which defaults to the document count.

    Returns `doc_id`, `source`, `epoch`, `slot` and `position`, with one row per use of a document, or a single row
    with the last three null if its source's share is filled without it. Each source is shuffled by `seed` and
    scheduled in blocks of `block_size` documents. An exhausted source starts another epoch, so positions have no gaps;
    without `repeat` its later positions stay empty. Weights are met exactly, regardless of their number or magnitude.

    `weights` is either a DataFrame of `source` and `weight`, where null is an ordinary source and unlisted sources
    have zero weight, or a mapping, which pools null and unlisted sources under the weight of `None` (0 by default).

    Rows are deduplicated on `doc_id` and `source`, treating nulls as equal. Text and other columns are not read.
    Empty input returns no rows. Raises `ValueError` if a weight is negative or not finite, if a source has more than
    one weight, or if no source with documents has a positive weight.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    source = col("source")
    if isinstance(weights, Mapping):
        source = when(
            source.isin([name for name in weights if name is not None]), source
        )
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_local_relation(
            documents.sparkSession, weight_rows, "source string, weight double"
        )
    keyed_docs = (
        documents.select("doc_id", "source")
        .distinct()
        .withColumn("queue", _queue_key(source))
    )
    keyed_docs = materialize(
        keyed_docs.withColumn("draw", xxhash64("doc_id", "source", lit(seed))), "queued"
    )
    queues = _build_queues(keyed_docs, weights)
    if queues.isEmpty() and not keyed_docs.isEmpty():
        raise ValueError("no source with documents has a positive weight")
    length = keyed_docs.count() if length is None else length
    positions = _assign_positions(queues, length, block_size).filter(
        lit(repeat) | (col("epoch") == 0)
    )
    ranked = with_preceding_sum(
        keyed_docs, "rank", lit(1), ["queue"], ["draw", "doc_id", "source"]
    )
    return _join_to_positions(
        materialize(ranked, "ranked"), materialize(positions, "positions")
    )


def apply_schedule(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return full document rows in the order given by `schedule_mix`, once per scheduled position."""
    join_key = struct("doc_id", "source").alias("key")
    positions = materialize(
        schedule.filter(col("position").isNotNull()).select(join_key, "position"),
        "schedule",
    )
    rows = documents.select(join_key, struct("*").alias("row"))
    return (
        rows.join(broadcast_if_small(positions), "key")
        .orderBy("position")
        .select("row.*")
    )
