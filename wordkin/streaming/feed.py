"""Read a folder as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wordkin.sources.filesystem import FileSystem
from wordkin.sources.store import Batch, Store

MAX_BYTES_PER_BATCH = 64 << 30


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from `inbox`, with a soft limit of `max_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, recursiveFileLookup=True
    )
    return reader.parquet(inbox)


def create_batch_writer(
    df: DataFrame, store: Store, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls `batch_fn` with each micro-batch and its ID, checkpointing in the store's folder."""
    writer = df.writeStream.foreachBatch(batch_fn).outputMode("update")
    return writer.option("checkpointLocation", f"{store.folder}/progress")


def create_store_writer(
    df: DataFrame, store: Store, apply_fn: Callable[[Batch, DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that commits each micro-batch through `apply_fn` exactly once, even if a restart replays it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch("stream", batch_id):
            # Force evaluation: a stateful query updates its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch("stream", batch_id) as batch:
            apply_fn(batch, batch_df)

    return create_batch_writer(df, store, process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill_inbox(
    df: DataFrame, inbox: str, by: Column, n_partitions: int
) -> Iterator[None]:
    """Backfill `inbox` by hash-partitioning `df` on `by` and moving in one partition per iteration."""
    fs = FileSystem(df.sparkSession)
    fs.make_folder(inbox)
    with fs.temporary_folder(inbox) as staging_dir:
        partitioned = df.withColumn("delivery", pmod(xxhash64(by), lit(n_partitions)))
        partitioned.write.partitionBy("delivery").parquet(staging_dir)
        for delivery_id, entry in enumerate(
            fs.children(staging_dir), start=len(fs.children(inbox))
        ):
            fs.move(f"{staging_dir}/{entry.name}", f"{inbox}/delivery-{delivery_id}")
            yield
