"""Test that streaming results match batch results under out-of-order data, restarts and micro-batch replays."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests import naive
from tests.archive import EDGE_CASE_TEXTS, day, read_rows, write_tables
from tests.compare import QUERIES, assert_rows
from wordkin.operators.targets import targets_from_column
from wordkin.sources.store import Store
from wordkin.sources.tables import SCHEMAS
from wordkin.streaming import ingest
from wordkin.streaming.alerts import StreamingAlerts
from wordkin.streaming.feed import run_available_now, read_parquet_stream
from wordkin.streaming.ingest import StreamingDocuments, StreamingMirror
from wordkin.streaming.scores import (
    StreamingScores,
    StreamingWatchRankings,
    StreamingWeeklyRankings,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/store"


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to the source directory and runs a stream over all available data."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_process(job, table_name: str, rows: list[tuple]) -> None:
        if rows:
            batch_dir = source_dir / str(len(list(source_dir.iterdir())))
            batch_dir.mkdir()
            write_tables(batch_dir, {table_name: rows})
        run_available_now(
            job.writer(read_parquet_stream(spark, str(source_dir), SCHEMAS[table_name]))
        )

    return write_and_process


def remove_last_commit(store_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the store commit and the checkpoint commit."""
    commits_dir = Path(store_dir, "progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_post(
    text: str | None, stored_day: float = 0, posted_day: float | None = 0
) -> tuple:
    return (
        "id",
        text,
        "corpus",
        None,
        None if posted_day is None else day(posted_day),
        day(stored_day),
    )


def test_scores_recover_from_failures_before_and_after_commit(
    spark, feed, folder, stop_before_commit
):
    job = StreamingScores(spark, folder, "capital", "inverse")
    feed(job, "posts", [make_post(text) for text in EDGE_CASE_TEXTS])
    remove_last_commit(folder)
    with stop_before_commit():
        feed(job, "posts", [make_post(text) for text in EDGE_CASE_TEXTS[:6]])
    restarted_job = StreamingScores(spark, folder, "capital", "inverse")
    feed(restarted_job, "posts", [])
    assert_rows(
        restarted_job.scores(),
        naive.scored(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:6], "capital", 1),
    )


def test_watch_rankings_update_on_documents_without_target(spark, table, feed, folder):
    job = StreamingWatchRankings(
        spark, folder, targets_from_column(table("term string", [("Cat",)])), k=1
    )
    feed(job, "posts", [make_post("cat a a a b b")])
    assert_rows(job.rankings(), [("cat", 1, "a", naive.score(3, 3))])
    remove_last_commit(folder)
    feed(job, "posts", [make_post("a " * 20)])
    assert_rows(job.rankings(), [("cat", 1, "b", naive.score(2, 2))])
    with pytest.raises(ValueError, match="other settings"):
        StreamingWatchRankings(
            spark, folder, targets_from_column(table("term string", [("dog",)])), k=1
        ).rankings()


def test_weekly_rankings_update_past_weeks_and_quarantine_invalid_timestamps(
    spark, feed, folder
):
    job = StreamingWeeklyRankings(spark, folder, "cat")
    feed(
        job,
        "posts",
        [
            make_post("cat a"),
            make_post("cat b b", 70, 70),
            make_post("late", 7.001),
            make_post("undated", 0, None),
        ],
    )
    remove_last_commit(folder)
    feed(job, "posts", [make_post("cat a", 13.5, 6.5), make_post("future_dated", 0, 1)])
    assert_rows(
        job.rankings().drop("score"),
        [(day(0).date(), 1, "a"), (day(70).date(), 1, "b")],
    )
    reasons = ("late", "undated", "future_dated")
    assert_rows(job.set_aside().select("text", "reason"), zip(reasons, reasons))


def test_alert_is_backdated_when_earlier_events_arrive_late(spark, table, feed, folder):
    job = StreamingAlerts(
        spark, folder, targets_from_column(table("term string", [("cat",)])), window=1
    )
    feed(job, "posts", [make_post("a cat a far", 5), make_post("cat a far", 9)])
    assert_rows(job.alerts(), [])
    remove_last_commit(folder)
    feed(job, "posts", [make_post("cat a far", 1), make_post("cat a far", 1)])
    alerts = job.alerts().withColumn("reached_at", col("reached_at") == lit(day(5)))
    assert_rows(alerts, [("cat", "a", 4, True)])


def test_late_lines_extend_and_split_closed_documents(spark, feed, folder, as_if_large):
    job = StreamingDocuments(spark, folder)
    marker = naive.MARKER
    steps = [
        ({1: "a", 4: "c", 5: marker, 6: "pending"}, {5: "a c "}),
        ({8: marker, 9: "tail"}, {5: "a c ", 8: "pending "}),
        ({2: "b", 3: marker}, {3: "a b ", 5: "c ", 8: "pending "}),
        ({7: "late"}, {3: "a b ", 5: "c ", 8: "pending late "}),
    ]
    for lines, documents in steps:
        feed(
            job,
            "raw_lines",
            [("file", *divmod(position, 3), line) for position, line in lines.items()],
        )
        expected = [
            (*divmod(position, 3), text) for position, text in documents.items()
        ]
        assert_rows(job.documents().select("end_block", "end_seq", "text"), expected)


def test_micro_batch_reads_only_affected_stored_lines(spark, feed, folder, monkeypatch):
    job = StreamingDocuments(spark, folder)
    filters = []
    original_fn = ingest._parts_holding
    monkeypatch.setattr(
        ingest,
        "_parts_holding",
        lambda *tables: filters.append(original_fn(*tables)) or filters[-1],
    )
    for block, paths in enumerate(["amz", "amz", "az"]):
        feed(
            job,
            "raw_lines",
            [
                (path, block, *line)
                for path in paths
                for line in enumerate(["x", naive.MARKER])
            ],
        )
    scanned_lines = Store(spark, folder).read(ingest.LINES).filter(filters[-1])
    assert_rows(
        scanned_lines.select("path", "block").distinct(),
        [("a", 1), ("a", 2), ("z", 1), ("z", 2)],
    )
    assert job.documents().count() == 8


def test_stale_changes_do_not_override_newer_upserts_or_deletes(spark, feed, folder):
    job = StreamingMirror(spark, folder)
    feed(
        job,
        "file_changes",
        [
            (1, "a.txt", b"newer text", day(2), day(2)),
            (2, "b.txt", None, day(2), day(2)),
        ],
    )
    remove_last_commit(folder)
    feed(
        job,
        "file_changes",
        [
            (3, "a.txt", b"older text", day(1), day(3)),
            (4, "b.txt", b"revived", day(1), day(3)),
        ],
    )
    assert_rows(job.documents().select("path", "text"), [("a.txt", "newer text ")])


@pytest.mark.parametrize("fixture", ["awkward_archive", "sample_tables"])
def test_streaming_import_matches_batch_import_of_latest_versions(
    spark, request, fixture
):
    tables = request.getfixturevalue(fixture)
    latest_versions = naive.get_latest_versions([], read_rows(tables, "file_changes"))
    documents = naive.imported(
        (path, content) for path, (_, content) in latest_versions.items()
    )
    expected = [
        (path, number, latest_versions[path][0], doc_id)
        for path, number, doc_id, _ in documents
    ]
    assert_rows(QUERIES["stream_import_files"](spark, tables), expected)
