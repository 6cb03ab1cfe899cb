from pathlib import Path

import pytest

from tests import naive
from tests.archive import encode_with_markers, read_texts
from tests.compare import QUERIES, assert_rows
from wordkin.cli import main

RANKING = "0.33302465198892944\ta\n0.0\tb\n"


def read_output_text(output_dir: Path) -> str:
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its exit code. `@` expands to a temporary directory containing `in.txt`."""
    (tmp_path / "in.txt").write_bytes(encode_with_markers("cat a a\n<M>\nb cat\n"))
    return lambda command: main(
        [argument.replace("@", str(tmp_path)) for argument in command.split()]
    )


def test_import_then_rank_end_to_end(run, tmp_path, capsys):
    assert run("import @/in.txt @/corpus") == 0
    assert run("rank @/corpus @/scores @/ranking --target Cat") == 0
    assert read_output_text(tmp_path / "ranking") == RANKING
    assert run("rank @/corpus @/text --target cat --scores-only") == 0
    assert "-0.33302465198892944\ta\n" in read_output_text(tmp_path / "text")
    assert run("rank @/corpus @/scores @/ranking --target cat") == 1
    captured = capsys.readouterr()
    assert "2 documents" in captured.out and "already exists" in captured.err


def test_import_and_rank_in_one_run(run, tmp_path):
    assert run("import-and-rank @/in.txt @/work @/ranking --target cat") == 0
    assert run("import-and-rank @/in.txt @/other @/ranking --target cat") == 1
    assert (
        read_output_text(tmp_path / "ranking") == RANKING
        and not (tmp_path / "other").exists()
    )


def test_two_stage_ranking_after_convert_export_round_trip(run, tmp_path):
    assert run("import @/in.txt @/corpora/first") == 0
    assert run("convert @/corpora @/table") == 0
    assert run("export @/table @/exported") == 0
    assert (
        run(
            "rank @/exported @/runs/cat --target cat --scores-only --score-format sequencefile"
        )
        == 0
    )
    assert run("rank-stored @/runs @/rankings") == 0
    assert read_output_text(tmp_path / "rankings/run=cat") == RANKING


def test_report(spark, run, tmp_path):
    assert run("report @/in.txt @/report") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        [("in.txt", "imported", 2, 14, 7), ("", "total", 2, 14, 7)],
    )


def test_queries_are_listed_and_run_by_name(
    spark, run, tmp_path, awkward_archive, capsys
):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )
    assert run("query nonsense @") == 1
    assert main(["query", "top_k", awkward_archive, "--output", f"{tmp_path}/out"]) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        naive.ranking(read_texts(awkward_archive), "freedom"),
    )
