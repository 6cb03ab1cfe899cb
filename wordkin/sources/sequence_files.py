"""Read and write Hadoop SequenceFiles, the key-value interchange format for corpora and scores.

Spark has no DataFrame source for them, so this is the only module that uses RDDs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from wordkin.plans.tasks import run_concurrently
from wordkin.plans.workspace import scratch_path, scratch_scope
from wordkin.sources.corpus_folders import resolve_data_paths, glob_data_paths
from wordkin.sources.filesystem import (
    FileSystem,
    from_folder_name,
    literal_pattern,
    to_folder_name,
)

CORPUS_SCHEMA = "doc_id string, text string"
SCORE_SCHEMA = "neg_score double, word string"

_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_WRITABLE_CLASSES = {
    "string": "org.apache.hadoop.io.Text",
    "double": "org.apache.hadoop.io.DoubleWritable",
}
_BLOCK_COMPRESSION_CONF = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.DefaultCodec",
}


def write_records(records: DataFrame, folder: str) -> None:
    """Write two non-null columns as the keys and values of block-compressed SequenceFiles in a new folder."""
    key_class, value_class = (_WRITABLE_CLASSES[dtype] for _, dtype in records.dtypes)
    pair_rdd = records.rdd.map(tuple)
    pair_rdd.saveAsNewAPIHadoopFile(
        folder, _OUTPUT_FORMAT, key_class, value_class, conf=_BLOCK_COMPRESSION_CONF
    )


def _pairs(spark: SparkSession, paths: Sequence[str], min_splits: int) -> RDD:
    # Escape each path, since Hadoop parses its input as a comma-separated list of glob patterns.
    to_absolute = FileSystem(spark).absolute
    sc = spark.sparkContext
    input_paths = ",".join(
        literal_pattern(to_absolute(path)).replace(",", r"{\,}") for path in paths
    )
    return (
        sc.sequenceFile(input_paths, minSplits=min_splits) if paths else sc.emptyRDD()
    )


def read_records(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read SequenceFiles from file or folder paths into two columns. Any key type can be read as a string."""
    pair_rdd = _pairs(spark, paths, spark.sparkContext.defaultParallelism)
    return spark.createDataFrame(pair_rdd, schema, verifySchema=False)


def write_sequence_corpus(documents: DataFrame, folder: str) -> None:
    """Write `(doc_id, text)` records. The format has no nulls, so null text is stored as an empty string."""
    write_records(
        documents.select(col("doc_id").cast("string"), coalesce("text", lit(""))),
        folder,
    )


def read_sequence_corpus(spark: SparkSession, pattern: str) -> DataFrame:
    """Read `(doc_id, text)` records, including duplicates, from every corpus matching a path or glob pattern."""
    return read_records(
        spark, glob_data_paths(FileSystem(spark), pattern), CORPUS_SCHEMA
    )


def write_partitioned(
    df: DataFrame, by: str, root: str, write_fn: Callable[[DataFrame, str], None]
) -> None:
    """Call `write_fn` for each non-null value of `by`, with its rows and a folder of that name under a new `root`.

    SequenceFiles have no partitioned writer, so the input is scanned once and staged as partitioned
    Parquet. Each write job then reads only its own partition.
    """
    spark = df.sparkSession
    schema = df.drop(by).schema
    fs = FileSystem(spark)
    with scratch_scope(spark), fs.publishing(root) as temp_root:
        fs.make_folder(temp_root)
        staging_dir = scratch_path(spark, "split")
        # Hex-encode partition values and prefix a letter so Spark neither escapes them nor treats them as null.
        encoded = df.dropna(subset=by).withColumn(
            by, concat(lit("x"), F.hex(col(by).cast("string")))
        )
        encoded.write.partitionBy(by).parquet(staging_dir)

        def write_partition(name: str) -> None:
            value = bytes.fromhex(name.rpartition("=x")[2]).decode()
            write_fn(
                spark.read.schema(schema).parquet(f"{staging_dir}/{name}"),
                f"{temp_root}/{to_folder_name(value)}",
            )

        run_concurrently(
            spark,
            (
                partial(write_partition, entry.name)
                for entry in fs.children(staging_dir)
            ),
        )


def read_partitioned(
    spark: SparkSession, root: str, schema: str, partition_col: str
) -> DataFrame:
    """Read every folder under `root`, adding the folder name as the string column `partition_col`."""
    fs, sc = FileSystem(spark), spark.sparkContext
    if not fs.exists(root):
        raise FileNotFoundError(f"{root} does not exist")
    folder_names = [entry.name for entry in fs.children(root) if entry.is_folder]

    def read_partition(name: str) -> RDD:
        value = from_folder_name(name)
        paths = resolve_data_paths(fs, f"{root}/{name}")
        pair_rdd = _pairs(
            spark, paths, max(1, sc.defaultParallelism // len(folder_names))
        )
        return pair_rdd.map(lambda pair: (value, *pair))

    records = (
        sc.union([read_partition(name) for name in folder_names])
        if folder_names
        else sc.emptyRDD()
    )
    return spark.createDataFrame(
        records, f"{partition_col} string, {schema}", verifySchema=False
    )
