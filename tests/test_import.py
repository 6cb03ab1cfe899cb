import bz2
import random

import pytest
from pyspark.errors import PythonException

from tests import naive
from tests.archive import RAW_FILES, encode_with_markers, read_rows
from tests.compare import (
    QUERIES,
    SQL_STATEMENTS,
    assert_rows,
    assert_same_table,
    run_sql,
)
from wordkin import RankSettings, import_corpus
from wordkin.jobs import ingest
from wordkin.jobs.rank import read_stored_corpus
from wordkin.operators.documents import assemble_documents
from wordkin.sources import file_tree
from wordkin.sources.file_tree import scan_tree, write_tree
from wordkin.sources.score_files import read_ranking
from wordkin.sources.sequence_files import (
    read_sequence_corpus,
    write_partitioned,
    write_sequence_corpus,
)

CORRUPT_FILES = [("bad/zero.bz2",), ("bad/plain.txt.bz2",), ("bad/cut.bz2",)]


@pytest.fixture
def tree(tmp_path) -> str:
    for path, content in RAW_FILES.items():
        file = tmp_path / "raw files 100%" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return f"{tmp_path}/raw files 100%"


@pytest.fixture(params=["awkward_archive", "sample_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_assembled_documents_match_worked_examples(spark, tree):
    texts_by_path = {}
    for row in (
        assemble_documents(scan_tree(spark, tree).chunks).orderBy("doc_no").collect()
    ):
        texts_by_path.setdefault(row.path, []).append(row.text)
    assert texts_by_path["basic.txt"] == texts_by_path["z.bz2"] == ["a b c ", "hello "]
    assert texts_by_path["empty.txt"] == ["", ""]
    assert texts_by_path["dup.txt"] == ["x y ", "x y "]
    assert texts_by_path["eol.txt"][0] == "a b c  "
    assert texts_by_path["latin.txt2"] == ["\ufffd\ufffd "]
    assert texts_by_path["sub/n.txt.bak"] == ["nested "]
    assert not {
        "skip.md",
        "UPPER.TXT",
        "zero.txt",
        "folder.txt/list.log",
        "bad/cut.bz2",
    } & set(texts_by_path)


def test_import_queries(spark, tables):
    documents = naive.imported(read_rows(tables, "raw_files", "path", "content"))
    assert_rows(QUERIES["import_corpus"](spark, tables), documents)
    assert_rows(
        QUERIES["import_and_rank"](spark, tables),
        naive.ranking([row[3] for row in documents], "freedom"),
    )


def test_scan_queries(spark, tables):
    files = [
        (*file, naive.decode_file_lines(*file))
        for file in read_rows(tables, "raw_files", "path", "content")
    ]
    readable = [file for file in files if isinstance(file[2], list)]
    numbered_lines = [
        (path, *line)
        for path, _, lines in readable
        for line in enumerate(lines, start=1)
    ]
    assert_rows(QUERIES["scan_text_tree"](spark, tables), numbered_lines)
    sizes = [
        (path, path.endswith(".bz2"), len(raw), len(lines), len("".join(lines)))
        for path, raw, lines in readable
    ]
    assert_rows(QUERIES["scan_bzip2"](spark, tables), sizes)


def test_import_report(spark, tables):
    rows = []
    for file in read_rows(tables, "raw_files", "path", "content"):
        if isinstance(lines := naive.decode_file_lines(*file), str):
            rows.append((file[0], lines, 0, 0))
        else:
            n_bytes = sum(
                len(line.encode()) + 1
                for line in lines
                if not line.startswith(naive.MARKER)
            )
            rows.append((file[0], "imported", len(naive.imported([file])), n_bytes))
    rows.append(("", "total", sum(row[2] for row in rows), sum(row[3] for row in rows)))
    assert_rows(
        QUERIES["import_report"](spark, tables),
        [(*row, row[3] // row[2] if row[2] else None) for row in rows],
    )


def test_scan_is_unaffected_by_small_splits_and_parallel_listing(
    spark, tree, monkeypatch, as_if_large
):
    monkeypatch.setattr(file_tree, "FOLDERS_PER_TASK", 1)
    scan = scan_tree(spark, tree, range_bytes=7)
    assert_rows(
        assemble_documents(scan.chunks).drop("closed"),
        naive.imported(RAW_FILES.items()),
    )
    assert_rows(scan.damaged, CORRUPT_FILES)


def test_multi_chunk_archive_is_reassembled_or_fully_rejected_if_tail_is_corrupt(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    compressed = bz2.compress(
        encode_with_markers(
            "\n".join(
                rng.choice(["<M>"] + [str(rng.random())] * 9) for _ in range(25_000)
            )
        ),
        1,
    )
    (tmp_path / "whole.bz2").write_bytes(compressed)
    # Deliberately corrupted for the test.
    (tmp_path / "cut.bz2").write_bytes(compressed[:-20])
    (tmp_path / "checksum.bz2").write_bytes(
        compressed[:-3] + bytes([compressed[-3] ^ 1]) + compressed[-2:]
    )
    scan = scan_tree(spark, str(tmp_path), range_bytes=50_000)
    assert scan.chunks.count() > 2
    assert_rows(
        assemble_documents(scan.chunks).drop("closed"),
        naive.imported([("whole.bz2", compressed)]),
    )
    assert_rows(scan.damaged, [("cut.bz2",), ("checksum.bz2",)])


@pytest.mark.parametrize(
    "name", ["split_documents", "assemble_documents", "read_ranking_files"]
)
def test_order_dependent_queries_match_sql_when_file_spans_partitions(
    spark, awkward_archive, as_if_large, name
):
    assert_same_table(
        QUERIES[name](spark, awkward_archive).toArrow(),
        run_sql(SQL_STATEMENTS[name], awkward_archive),
    )


def test_interrupted_import_keeps_committed_batches_and_resumes_without_duplicates(
    spark, tree, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out/corpus"
    monkeypatch.setattr(ingest, "BATCH_BYTES_PER_CORE", 200_000)

    def fail_on_second_batch(documents, folder):
        write_sequence_corpus(documents, folder)
        if list(output_dir.glob("batch-*")):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "write_sequence_corpus", fail_on_second_batch)
        import_corpus(spark, tree, str(output_dir))
    assert sorted(path.name for path in output_dir.glob("[!.]*")) == [
        "_corpus.json",
        "batch-00000001",
    ]

    corpus = import_corpus(spark, tree, str(output_dir))
    import_corpus(spark, f"{tree}/sub", str(output_dir))
    assert corpus.batches() == ["batch-00000001", "batch-00000002"]
    assert_rows(
        read_sequence_corpus(spark, str(output_dir)),
        [row[2:] for row in naive.imported(RAW_FILES.items())],
    )
    assert_rows(corpus.quarantine().select("path"), CORRUPT_FILES)


@pytest.mark.parametrize("format", ["sequencefile", "parquet"])
def test_incremental_import_handles_new_sources_and_added_or_modified_files(
    spark, tmp_path, format
):
    def import_tree(name: str, files: dict[str, bytes]) -> ingest.ImportedCorpus:
        (tmp_path / name).mkdir(exist_ok=True)
        for path, content in files.items():
            (tmp_path / name / path).write_bytes(content)
        return import_corpus(
            spark,
            f"{tmp_path}/{name}",
            f"{tmp_path}/corpus [1]",
            name=name,
            format=format,
        )

    valid_bz2 = bz2.compress(b"sound at first")
    import_tree(
        "one",
        {
            "same.txt": b"a copy",
            "gone.txt": b"a copy",
            "edit.txt": b"old text",
            "rot.bz2": valid_bz2,
        },
    )
    import_tree("two", {"edit.txt": b"other source"})
    (tmp_path / "one/gone.txt").unlink()
    # The archive is deliberately truncated for the test.
    corpus = import_tree(
        "one",
        {
            "edit.txt": b"new text",
            "rot.bz2": valid_bz2[:-4],
            "added.txt": b"added later",
        },
    )

    expected = [
        ("one", "same.txt", "a copy "),
        ("one", "gone.txt", "a copy "),
        ("one", "edit.txt", "new text "),
    ]
    expected += [
        ("one", "added.txt", "added later "),
        ("two", "edit.txt", "other source "),
    ]
    assert_rows(corpus.documents().select("source", "path", "text"), expected)
    assert_rows(
        read_stored_corpus(spark, corpus.folder, format).select("text"),
        [row[2:] for row in expected],
    )
    assert_rows(corpus.quarantine(), [("one", "rot.bz2")])
    assert corpus.replaced_batches() == [f"{corpus.folder}/batch-00000001"]


def test_import_and_rank_does_not_reuse_stale_scores(spark, tmp_path):
    (tmp_path / "in").mkdir()
    settings = RankSettings("cat", corpus_format="parquet")
    for word in ("first", "second"):
        (tmp_path / f"in/{word}.txt").write_text(f"cat {word}")
        ingest.import_and_rank(
            spark, f"{tmp_path}/in", f"{tmp_path}/work", f"{tmp_path}/{word}", settings
        )
    assert_rows(
        read_ranking(spark, f"{tmp_path}/second"),
        [(1, "first", 0.0), (2, "second", 0.0)],
    )


def test_import_rejects_incompatible_output_directory(spark, tree, tmp_path):
    assert_rows(
        import_corpus(spark, f"{tree}/skip.md", f"{tmp_path}/out").documents(), []
    )
    for output_dir, options in ((tree, {}), (f"{tmp_path}/out", {"encoding": "utf-8"})):
        with pytest.raises(FileExistsError):
            import_corpus(spark, f"{tree}/basic.txt", output_dir, **options)


def test_imports_single_file_as_utf8(spark, tree, tmp_path):
    corpus = import_corpus(
        spark, f"{tree}/bom.txt", f"{tmp_path}/out", format="parquet", encoding="utf-8"
    )
    assert_rows(
        corpus.documents().select("path", "text"),
        [("bom.txt", f"\ufeff{naive.MARKER} café\x00 ")],
    )


def test_import_rejects_empty_or_missing_input_path(spark, tmp_path):
    with pytest.raises(ValueError):
        import_corpus(spark, "", f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        import_corpus(spark, f"{tmp_path}/missing", f"{tmp_path}/out")


def test_write_tree_rejects_path_traversal(table, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        write_tree(
            table("path string, content binary", [("../../escape.txt", b"x")]),
            f"{tmp_path}/tree",
        )
    assert not list(tmp_path.iterdir())


def test_sequence_files_use_text_writables_and_block_compression(
    spark, corpus, tmp_path
):
    output_dir = tmp_path / "a,b [c]*"
    write_sequence_corpus(corpus("one\né\U0001f642", None), str(output_dir))
    text_class = b"\x19org.apache.hadoop.io.Text"
    header = (
        b"SEQ\x06"
        + text_class
        + text_class
        + b"\x01\x01*org.apache.hadoop.io.compress.DefaultCodec"
    )
    assert {part.read_bytes()[: len(header)] for part in output_dir.glob("part-*")} == {
        header
    }
    assert_rows(
        read_sequence_corpus(spark, str(output_dir)),
        [("0", "one\né\U0001f642"), ("1", "")],
    )


def test_reads_sequence_files_with_numeric_keys(spark, tmp_path):
    spark.sparkContext.parallelize([(7, "seven")]).saveAsSequenceFile(
        f"{tmp_path}/numbered"
    )
    assert_rows(read_sequence_corpus(spark, f"{tmp_path}/numbered"), [("7", "seven")])


def test_convert_corpora_is_idempotent(spark, table, tmp_path):
    rows = [("007", "id", "text"), ("007", "id", "text"), ("b", "id", "")]
    documents_df = table("corpus string, doc_id string, text string", rows)
    write_partitioned(documents_df, "corpus", f"{tmp_path}/in", write_sequence_corpus)
    ingest.convert_corpora(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(
        ingest.convert_corpora(spark, f"{tmp_path}/in", f"{tmp_path}/out"), rows
    )


def test_write_partitioned_scans_input_once(spark, table, tmp_path):
    rows = [(name, "id", "text") for name in ("", "a/b", "_é", "null")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents_df = table("corpus string, doc_id string, text string", rows)
    write_partitioned(
        documents_df.mapInArrow(count_rows, documents_df.schema),
        "corpus",
        f"{tmp_path}/in",
        write_sequence_corpus,
    )
    assert rows_read.value == len(rows)
    assert_rows(
        ingest.convert_corpora(spark, f"{tmp_path}/in", f"{tmp_path}/out"), rows
    )
