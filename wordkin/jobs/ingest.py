"""Ingest raw text files into a stored corpus and convert corpora between formats."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wordkin.functions.text import ENCODINGS
from wordkin.jobs.rank import CORPUS_FORMATS, RankSettings, rank_corpus
from wordkin.operators.documents import (
    assemble_documents,
    file_stats,
    with_average_size,
    with_content_id,
)
from wordkin.plans.skew import KeySalter
from wordkin.plans.tasks import run_concurrently
from wordkin.plans.workspace import cached, materialize, scratch_scope
from wordkin.sources.corpus_folders import (
    LIVE_BATCHES_FILE,
    SETTINGS_FILE,
    list_all_batches,
    list_live_batches,
    next_batch_name,
)
from wordkin.sources.file_tree import (
    FileListing,
    ScanResult,
    is_text_file,
    list_files,
    estimate_read_cost,
    scan_listed_files,
)
from wordkin.sources.filesystem import FileSystem
from wordkin.sources.parquet import read_tables
from wordkin.sources.sequence_files import (
    CORPUS_SCHEMA,
    read_partitioned,
    read_records,
    write_sequence_corpus,
)

DEFAULT_OUTPUT = "convertedOut"
# Input size per commit. Bounds the work lost to an interruption and the data copied when a file is modified.
BATCH_BYTES_PER_CORE = 1 << 30

_FILES = "location string, source string, path string, size long, modified long, damaged boolean, batch string"
_ORIGINS = "source string, path string, doc_no long, doc_id string"


@dataclass(frozen=True)
class ImportedCorpus:
    """An incrementally imported corpus. Each batch stores its documents plus `_files` and `_origins` metadata."""

    spark: SparkSession
    folder: str
    format: str

    def batches(self) -> list[str]:
        """Return the names of the live batches."""
        return list_live_batches(FileSystem(self.spark), self.folder)

    def replaced_batches(self) -> list[str]:
        """Return the paths of superseded batches, which can be deleted once no job is reading them."""
        return self._paths(
            sorted(
                set(list_all_batches(FileSystem(self.spark), self.folder))
                - set(self.batches())
            )
        )

    def _paths(self, batches: list[str] | None, suffix: str = "") -> list[str]:
        return [
            f"{self.folder}/{name}{suffix}"
            for name in (self.batches() if batches is None else batches)
        ]

    def files(self, batches: list[str] | None = None) -> DataFrame:
        """Return each file's `source`, `path`, `size`, `modified` time and `damaged` flag as of its import."""
        return read_tables(self.spark, self._paths(batches, "/_files"), _FILES)

    def quarantine(self) -> DataFrame:
        """Return the `source` and `path` of every corrupt file."""
        return self.files().filter("damaged").select("source", "path")

    def origins(self, batches: list[str] | None = None) -> DataFrame:
        """Return each document's lineage: `source`, `path`, `doc_no` and `doc_id`."""
        return read_tables(
            self.spark,
            self._paths(batches, "" if self.format == "parquet" else "/_origins"),
            _ORIGINS,
        )

    def documents(self, batches: list[str] | None = None) -> DataFrame:
        """Return `origins` with each document's `text`. SequenceFiles store no lineage, so are joined on `doc_id`."""
        if self.format == "parquet":
            return read_tables(
                self.spark, self._paths(batches), f"{_ORIGINS}, text string"
            )
        origins = self.origins(batches)
        texts = read_records(self.spark, self._paths(batches), CORPUS_SCHEMA).distinct()
        salter = KeySalter(origins.groupBy("doc_id").count(), "doc_id", "count")
        return salter.join(origins, texts, spread_by=struct("path", "doc_no")).select(
            *origins.columns, "text"
        )


def _write_documents(documents: DataFrame, folder: str, format: str) -> None:
    if format == "parquet":
        documents.write.parquet(folder)
        return
    with cached(documents):
        write_sequence_corpus(documents, folder)
        documents.drop("text").write.parquet(f"{folder}/_origins")


def _add_batch(
    corpus: ImportedCorpus,
    source: str,
    encoding: str,
    files: FileListing,
    cost: int,
    replaces: str | None,
) -> None:
    """Import files as a new batch. If `replaces` names a batch, carry over the documents of its unchanged files."""
    fs = FileSystem(corpus.spark)
    live_batches = corpus.batches()
    batch_name = next_batch_name(live_batches)
    with scratch_scope(corpus.spark), fs.publishing(
        f"{corpus.folder}/{batch_name}"
    ) as staging_dir:
        scan = scan_listed_files(files, cost, encoding)
        documents = (
            assemble_documents(scan.chunks)
            .drop("closed")
            .withColumn("source", lit(source))
        )
        imported = files.files.join(
            scan.damaged.withColumn("damaged", lit(True)), "path", "left"
        ).fillna(False)
        imported = imported.withColumn("source", lit(source))
        if replaces:
            unchanged_files = corpus.files([replaces]).join(
                files.files, "location", "left_anti"
            )
            unchanged_docs = corpus.documents([replaces]).join(
                unchanged_files, ["source", "path"], "left_semi"
            )
            documents, imported = documents.unionByName(
                unchanged_docs
            ), imported.unionByName(unchanged_files)
        writes = [
            partial(_write_documents, documents, staging_dir, corpus.format),
            partial(
                imported.withColumn("batch", lit(batch_name)).write.parquet,
                f"{staging_dir}-files",
            ),
        ]
        run_concurrently(corpus.spark, writes)
        fs.move(f"{staging_dir}-files", f"{staging_dir}/_files")
        fs.write_json(
            f"{staging_dir}/{LIVE_BATCHES_FILE}",
            [*(b for b in live_batches if b != replaces), batch_name],
        )


def _open_corpus(
    spark: SparkSession, folder: str, format: str, encoding: str
) -> ImportedCorpus:
    fs = FileSystem(spark)
    settings = {"format": format, "encoding": encoding}
    if not fs.exists(folder):
        with fs.publishing(folder) as staging_dir:
            fs.write_json(f"{staging_dir}/{SETTINGS_FILE}", settings)
    if not fs.exists(f"{folder}/{SETTINGS_FILE}"):
        raise FileExistsError(f"{folder} already exists and is not an imported corpus")
    if (stored_settings := fs.read_json(f"{folder}/{SETTINGS_FILE}")) != settings:
        raise FileExistsError(
            f"{folder} was made for other parameters: {stored_settings}"
        )
    return ImportedCorpus(spark, folder, format)


def _find_new_and_modified_files(
    listing: FileListing, corpus: ImportedCorpus
) -> DataFrame:
    """Return the text files to import, each with the `batch` containing its previous version, or null if new."""
    files = listing.files.filter(is_text_file(col("path")))
    files = files.withColumn(
        "location", concat(lit(f"{unquote(listing.root)}/"), "path")
    )
    if not corpus.batches():
        return files.withColumn("batch", lit(None).cast("string"))
    fingerprint = struct("size", "modified")
    joined = files.join(
        corpus.files().select("location", "batch", fingerprint.alias("imported")),
        "location",
        "left",
    )
    return materialize(
        joined.filter(~fingerprint.eqNullSafe(col("imported"))).drop("imported"),
        "pending",
    )


def import_corpus(
    spark: SparkSession,
    source: str,
    output: str = DEFAULT_OUTPUT,
    *,
    name: str | None = None,
    format: str = "sequencefile",
    encoding: str = "ascii",
) -> ImportedCorpus:
    """Incrementally import a text file or folder tree into a corpus of documents keyed by content.

    Only new files and files whose size or modification time has changed are read. A modified file replaces its
    documents, even if it is now corrupt; a deleted file's documents are retained. Files are committed in batches,
    so an interrupted import resumes from its last commit. Documents record their source as `name`, which defaults
    to the source path. Concurrent imports into the same corpus are not supported.
    """
    if not source:
        raise ValueError("an input file or folder is required")
    if format not in CORPUS_FORMATS or encoding not in ENCODINGS:
        raise ValueError(
            f"the format must be one of {CORPUS_FORMATS}, and the encoding one of {ENCODINGS}"
        )
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    with scratch_scope(spark):
        listing = list_files(spark, source)
        corpus = _open_corpus(spark, output, format, encoding)
        add_batch = partial(
            _add_batch, corpus, name or FileSystem(spark).absolute(source), encoding
        )
        pending = _find_new_and_modified_files(listing, corpus)
        for replaces, cost in (
            pending.groupBy("batch").agg(estimate_read_cost()).collect()
        ):
            n_batches = 1 if replaces else -(-cost // batch_bytes)
            for i in range(n_batches):
                in_batch = col("batch").eqNullSafe(replaces) & (
                    pmod(xxhash64("path"), lit(n_batches)) == i
                )
                add_batch(
                    FileListing(listing.root, pending.filter(in_batch)),
                    cost // n_batches,
                    replaces,
                )
    return corpus


def import_and_rank(
    spark: SparkSession, source: str, work: str, output: str, settings: RankSettings
) -> ImportedCorpus:
    """Import raw files and write a ranking to the new folder `output`, storing the corpus and scores under `work`.

    Scores are keyed by the corpus's latest batch, so they are reused only while the corpus is unchanged.
    """
    FileSystem(spark).refuse_existing(output)
    corpus = import_corpus(
        spark, source, f"{work}/corpus", format=settings.corpus_format
    )
    scores_path = f"{work}/scores/{max(corpus.batches(), default='empty')}"
    rank_corpus(spark, corpus.folder, scores_path, output, settings, resume=True)
    return corpus


def import_report(scan: ScanResult) -> DataFrame:
    """Return each file's `status`, `n_docs`, `n_bytes` and `avg_bytes`, plus a `total` row with an empty path."""
    status = (
        when(~is_text_file(col("path")), "skipped")
        .when(col("damaged"), "damaged")
        .otherwise("imported")
    )
    per_file = (
        scan.files.join(scan.damaged.withColumn("damaged", lit(True)), "path", "left")
        .join(file_stats(scan.chunks), "path", "left")
        .select("path", status.alias("status"), "n_docs", "n_bytes")
    )
    per_file = materialize(per_file, "report")
    total = per_file.agg(lit(""), lit("total"), F.sum("n_docs"), F.sum("n_bytes"))
    return with_average_size(per_file.union(total).fillna(0))


def export_corpus(df: DataFrame, output: str, text_col: str = "text") -> None:
    """Write a DataFrame's text column to a new folder as SequenceFiles keyed by content ID."""
    with FileSystem(df.sparkSession).publishing(output) as staging_dir:
        write_sequence_corpus(
            with_content_id(df.select(col(text_col).alias("text"))), staging_dir
        )


def convert_corpora(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert per-corpus SequenceFile folders into a single Parquet table partitioned by `corpus`.

    Records are copied unchanged. The job is idempotent: a rerun returns the existing table.
    """
    fs = FileSystem(spark)
    metadata = {"source": fs.absolute(source)}
    if not fs.holds_result(output, metadata):
        with fs.publishing(output, metadata) as staging_dir:
            read_partitioned(spark, source, CORPUS_SCHEMA, "corpus").write.partitionBy(
                "corpus"
            ).parquet(staging_dir)
    df = spark.read.schema(f"{CORPUS_SCHEMA}, corpus string").parquet(output)
    # Spark reads an empty partition value back as null.
    return df.select(coalesce("corpus", lit("")).alias("corpus"), "doc_id", "text")
