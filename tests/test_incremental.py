import shutil

import pytest

from tests import naive
from tests.archive import FILE_CHANGES, EDGE_CASE_TEXTS, RAW_FILES, day, read_rows
from tests.compare import QUERIES, assert_rows
from wordkin.jobs import mirror
from wordkin.jobs.sums import WordSums
from wordkin.sources import store
from wordkin.sources.store import Store, Table
from wordkin.sources.tables import SCHEMAS

PAIRS = Table("pairs", "name string, value long", ("name",))


def expected_documents(files, changes) -> list[tuple]:
    return naive.imported(
        (path, content)
        for path, (_, content) in naive.get_latest_versions(files, changes).items()
    )


def test_upsert_replaces_all_rows_per_key_across_compactions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "LAYERS_PER_MERGE", 2)
    table_store = Store(spark, str(tmp_path))
    steps = [
        (
            [("a", 1), ("a", 2), ("b", 3), (None, 4)],
            None,
            [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        ),
        ([("a", 5), (None, 6)], None, [("a", 5), ("b", 3), (None, 6)]),
        ([("c", 7)], [("b",), ("c",)], [("a", 5), ("c", 7), (None, 6)]),
        ([], [("a",), (None,)], [("c", 7)]),
        ([("b", 8)], None, [("b", 8), ("c", 7)]),
    ]
    for rows, keys, expected in steps:
        with table_store.batch("change") as batch:
            batch.upsert(
                PAIRS, table(PAIRS.schema, rows), keys and table("name string", keys)
            )
        for layer_dir in table_store.unused_layers(PAIRS):
            shutil.rmtree(layer_dir)
        assert_rows(table_store.read(PAIRS), expected)
    # Only the unmodified initial load and the compacted rows and keys of all later batches remain.
    assert sorted(
        int(layer_dir.name[:10]) for layer_dir in (tmp_path / PAIRS.name).iterdir()
    ) == [1, 5, 5]


def test_store_finds_latest_commit_and_rejects_conflicting_writer(spark, tmp_path):
    table_store = Store(spark, str(tmp_path))
    for batch_id in range(20):
        with table_store.batch("feed", batch_id):
            assert not table_store.has_batch("feed", batch_id)
        assert table_store.has_batch("feed", batch_id)
    with pytest.raises(FileExistsError), table_store.batch("slow"), table_store.batch(
        "fast"
    ):
        pass
    assert table_store.has_batch("fast") and not table_store.has_batch("slow")


def test_uncommitted_batch_is_not_visible(spark, table, tmp_path):
    table_store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError), table_store.batch("a/b") as batch:
        batch.append(PAIRS, table(PAIRS.schema, [("a", 1)]))
        raise InterruptedError
    assert not table_store.has_batch("a/b")
    assert_rows(table_store.read(PAIRS), [])


def test_word_sums_apply_batches_exactly_once_and_reject_different_target(
    spark, corpus, table, tmp_path, stop_before_commit
):
    sums = WordSums(spark, str(tmp_path), "capital")
    valid_row = (1, "capital", 0, "old", 2.0, 3)
    invalid_row = (2, "capital", 0, "old", -1.0, 3)
    with stop_before_commit():
        sums.add_documents(corpus(*EDGE_CASE_TEXTS), "texts")
    for _ in range(2):
        sums.add_shards(
            table(SCHEMAS["shard_stats"], [valid_row, valid_row, invalid_row])
        )
        sums.add_documents(corpus(*EDGE_CASE_TEXTS), "texts")
    assert_rows(
        sums.scores(),
        [*naive.scored(EDGE_CASE_TEXTS, "capital"), ("old", 2.0, 3, naive.score(2, 3))],
    )
    assert_rows(sums.quarantine(), [(*invalid_row, "bad_weight_sum")])
    with pytest.raises(ValueError, match="other settings"):
        WordSums(spark, str(tmp_path), "jury").add_documents(corpus("jury"), "more")


@pytest.mark.parametrize("fixture", ["awkward_archive", "sample_tables"])
def test_incremental_queries_match_full_import_of_latest_versions(
    spark, request, fixture
):
    tables = request.getfixturevalue(fixture)
    documents = expected_documents(
        read_rows(tables, "raw_files"), read_rows(tables, "file_changes")
    )
    assert_rows(
        QUERIES["reimport_changed_files"](spark, tables), [row[:3] for row in documents]
    )
    scores = naive.scored([row[3] for row in documents], "capital")
    expected = [
        (word, occurrences, int(weight_sum), score)
        for word, weight_sum, occurrences, score in scores
    ]
    assert_rows(QUERIES["refresh_scores_after_changes"](spark, tables), expected)


def test_mirror_applies_changes_exactly_once_and_decodes_only_latest_versions(
    spark, table, tmp_path, monkeypatch, stop_before_commit
):
    files = [(path, content, day(0)) for path, content in RAW_FILES.items()]
    changes_df = table(SCHEMAS["file_changes"], FILE_CHANGES)
    corpus = mirror.CorpusMirror(spark, str(tmp_path), "capital")
    corpus.load(table(SCHEMAS["raw_files"], files))
    with stop_before_commit():
        corpus.apply(changes_df)

    decoded_change_ids = []
    original_scan_archive = mirror.scan_archive

    def spy_scan_archive(latest_df):
        decoded_change_ids.extend(row.change_id for row in latest_df.collect())
        return original_scan_archive(latest_df)

    monkeypatch.setattr(mirror, "scan_archive", spy_scan_archive)
    corpus.apply(changes_df)
    corpus.apply(changes_df)
    assert sorted(decoded_change_ids) == [1, 3, 4, 5, 6, 7, 8, 11]
    documents = expected_documents(files, FILE_CHANGES)
    assert_rows(corpus.documents(), documents)
    assert_rows(corpus.scores(), naive.scored([row[3] for row in documents], "capital"))
    corrupt_files = [
        ("bad/zero.bz2", None),
        ("bad/plain.txt.bz2", None),
        ("bad/cut.bz2", None),
        ("z.bz2", 5),
    ]
    assert_rows(corpus.quarantine().select("path", "change_id"), corrupt_files)
