import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests import naive
from tests.archive import EDGE_CASE_TEXTS
from tests.compare import assert_rows
from wordkin import LabelledWeight, RankSettings, rank_corpus
from wordkin.jobs import requests
from wordkin.jobs.rank import rank_archived_runs
from wordkin.sources.filesystem import FileSystem
from wordkin.sources.score_files import read_ranking, write_ranking, write_scores
from wordkin.sources.sequence_files import write_sequence_corpus
from wordkin.sources.tables import SCHEMAS

SETTINGS = RankSettings("freedom", 1)


def list_part_files(output_dir) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_ranked_words(output_dir) -> list[str]:
    return [
        line.split("\t")[1]
        for part in list_part_files(output_dir)
        for line in part.read_text().splitlines()
    ]


@pytest.fixture
def folders(corpus, tmp_path) -> list[str]:
    write_sequence_corpus(corpus(*EDGE_CASE_TEXTS), f"{tmp_path}/corpus")
    return [f"{tmp_path}/{name}" for name in ("corpus", "scores", "ranking")]


@pytest.mark.parametrize("score_format", ["parquet", "sequencefile", "text"])
def test_resume_ranks_stored_scores_without_corpus(spark, folders, score_format):
    corpus_dir, scores_dir, output_dir = folders
    settings = replace(SETTINGS, score_format=score_format)
    rank_corpus(spark, corpus_dir, scores_dir, None, settings)
    shutil.rmtree(corpus_dir)
    rank_corpus(spark, *folders, settings, resume=True)
    [part_file] = list_part_files(output_dir)
    assert read_ranked_words(output_dir) == [
        word for _, word, _ in naive.ranking(EDGE_CASE_TEXTS, "freedom", 1)
    ]
    rank_corpus(spark, *folders, settings, resume=True)
    assert list_part_files(output_dir) == [part_file]
    with pytest.raises(FileExistsError, match="other parameters"):
        rank_corpus(spark, *folders, replace(settings, k=5), resume=True)


def test_resume_rejects_mismatched_or_incomplete_scores(spark, folders):
    corpus_dir, scores_dir, output_dir = folders
    rank_corpus(spark, corpus_dir, scores_dir, None, SETTINGS)
    same_name_weight = LabelledWeight("inverse", lambda d: 1 + d)
    for overrides in (
        {"target": "jury"},
        {"weight": 2},
        {"weight": same_name_weight},
        {"distance": "cursor"},
    ):
        with pytest.raises(FileExistsError, match="other parameters"):
            rank_corpus(spark, *folders, replace(SETTINGS, **overrides), resume=True)
    list_part_files(scores_dir)[0].unlink()
    with pytest.raises(FileExistsError, match="incomplete"):
        rank_corpus(spark, *folders, SETTINGS, resume=True)
    Path(scores_dir, "_manifest.json").unlink()
    with pytest.raises(FileExistsError, match="not a finished result"):
        rank_corpus(spark, *folders, SETTINGS, resume=True)
    assert not Path(output_dir).exists()


def test_custom_weight_is_identified_by_required_label(spark, folders):
    corpus_dir, scores_dir, output_dir = folders
    settings_v1, settings_v2 = (
        RankSettings("freedom", LabelledWeight(label, lambda d: 1 + 1 / d))
        for label in ("v1", "v2")
    )
    rank_corpus(spark, corpus_dir, scores_dir, None, settings_v1)
    with pytest.raises(FileExistsError, match="custom:v1"):
        rank_corpus(spark, *folders, settings_v2, resume=True)
    rank_corpus(spark, *folders, settings_v1, resume=True)
    assert read_ranked_words(output_dir) == [
        word for _, word, _ in naive.ranking(EDGE_CASE_TEXTS, "freedom", 1)
    ]
    with pytest.raises(ValueError, match="label"):
        RankSettings("freedom", lambda d: 1 + d)


@pytest.mark.parametrize("format", ["sequencefile", "parquet"])
def test_glob_reads_each_matching_corpus_once(spark, corpus, tmp_path, format):
    write = (
        write_sequence_corpus
        if format == "sequencefile"
        else lambda df, path: df.write.parquet(path)
    )
    for name in ("y2005", "y2006", "Y2007", "_y2006", "misc"):
        write(corpus(f"freedom shared {name}").coalesce(1), f"{tmp_path}/in/{name}")
    settings = RankSettings("freedom", corpus_format=format)
    rank_corpus(
        spark,
        f"{tmp_path}/in/{{y200*,*6}}",
        f"{tmp_path}/scores",
        f"{tmp_path}/ranking",
        settings,
    )
    expected = [(1, "shared", naive.score(2, 2)), (2, "y2005", 0.0), (3, "y2006", 0.0)]
    assert_rows(read_ranking(spark, f"{tmp_path}/ranking"), expected)
    with pytest.raises(FileNotFoundError, match="nothing matches"):
        rank_corpus(
            spark,
            f"{tmp_path}/in/y19??",
            f"{tmp_path}/no-scores",
            f"{tmp_path}/no-ranking",
            settings,
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "in",
        "ranking",
        "scores",
    ]


def test_large_ranking_is_sorted_across_partitions_and_concatenated(
    spark, folders, as_if_large, monkeypatch
):
    part_counts = []
    original_concatenate = FileSystem.concatenate

    def spy_concatenate(fs, folder, destination):
        part_counts.append(len(fs.children(folder)))
        original_concatenate(fs, folder, destination)

    monkeypatch.setattr(FileSystem, "concatenate", spy_concatenate)
    rank_corpus(spark, *folders, replace(SETTINGS, limit="per_score"))
    assert part_counts[0] > 1 and len(list_part_files(folders[2])) == 1
    assert read_ranked_words(folders[2]) == [
        word for _, word, _ in naive.ranking(EDGE_CASE_TEXTS, "freedom", 1)
    ]


@pytest.mark.parametrize("existing", ["scores", "ranking"])
def test_fails_fast_if_output_directory_exists(spark, tmp_path, existing):
    (tmp_path / existing).mkdir()
    with pytest.raises(FileExistsError):
        rank_corpus(
            spark,
            f"{tmp_path}/corpus",
            f"{tmp_path}/scores",
            f"{tmp_path}/ranking",
            SETTINGS,
        )
    assert [path.name for path in tmp_path.rglob("*")] == [existing]


def test_unlimited_ranking_is_written_as_ordered_part_files(
    spark, folders, as_if_large
):
    rank_corpus(spark, *folders, replace(SETTINGS, limit="none"))
    assert len(list_part_files(folders[2])) > 1
    assert read_ranked_words(folders[2]) == [
        word for _, word, _ in naive.ranking(EDGE_CASE_TEXTS, "freedom", 1)
    ]


def test_ranking_lines_use_scientific_notation_for_small_scores(table, tmp_path):
    rows = [(2, "small", 0.0009523806251581638), (1, "big", 12.5), (3, "null", 0.0)]
    write_ranking(
        table("rank long, word string, score double", rows), f"{tmp_path}/out"
    )
    assert (
        list_part_files(tmp_path / "out")[0].read_text()
        == "12.5\tbig\n9.523806251581638E-4\tsmall\n0.0\tnull\n"
    )


def test_archived_runs_store_negated_scores_and_produce_one_ranking_file_each(
    spark, table, tmp_path
):
    for run in ("first", "second"):
        scores_df = table("word string, score double", [("low", 1.0), (run, 2.0)])
        write_scores(scores_df, f"{tmp_path}/in/{run}", "sequencefile")
    assert sorted(
        spark.sparkContext.sequenceFile(f"{tmp_path}/in/first").collect()
    ) == [(-2.0, "first"), (-1.0, "low")]
    rank_archived_runs(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [
        part.read_text() for part in list_part_files(tmp_path / "out/run=second")
    ] == ["2.0\tsecond\n1.0\tlow\n"]


def test_result_store_skips_invalid_requests_and_reruns_only_incomplete_ones(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(requests, "REQUESTS_PER_SCAN", 2)
    documents_df = table(
        "corpus string, text string",
        [("c", text) for text in EDGE_CASE_TEXTS] + [("silent", "!")],
    )
    request_rows = [
        (1, "freedom", "1", "c", "w1", "out/a b"),
        (2, "jury", "9", "c", "w2", "out/b"),
        (3, "jury", "2", "c", "w3", "../c"),
        (4, "jury", "0", "silent", "w4", "out/d"),
    ]
    store = requests.RequestResultStore(spark, f"{tmp_path}/sheet", k=3)
    requests_df = table(SCHEMAS["run_requests"], request_rows)
    assert store.run(requests_df, documents_df) == 3
    ranking_file = tmp_path / "sheet/out/a b/ranking-1.txt"
    ranking_file.unlink()
    assert store.run(requests_df, documents_df) == 1
    assert store.run(requests_df, documents_df) == 0

    expected = {
        1: naive.ranking(EDGE_CASE_TEXTS, "freedom", 1, 3),
        3: naive.ranking(EDGE_CASE_TEXTS, "jury", 2, 3),
    }
    assert_rows(
        store.rankings(),
        [
            (request_id, *row)
            for request_id, ranking in expected.items()
            for row in ranking
        ],
    )
    assert_rows(store.skipped(), [(2, "unknown_function")])
    assert ranking_file.read_text().split()[1::2] == [
        word for _, word, _ in expected[1]
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["sheet"]


def test_options_override_config_file(tmp_path):
    config = tmp_path / "settings.xml"
    entries = {"targetWord": "jury", "funcNum": "2"}
    body = "".join(
        f"<property><name>{name}</name><value>{value}</value></property>"
        for name, value in entries.items()
    )
    config.write_text(f"<configuration>{body}</configuration>")
    assert RankSettings.from_options(config=str(config)) == RankSettings("jury", 2)
    assert RankSettings.from_options("city", "sqrt", str(config)) == RankSettings(
        "city", 0
    )
    assert RankSettings.from_options("city") == RankSettings("city", 0)
    for options in ({"function": "1"}, {"target": "city", "function": "3"}):
        with pytest.raises(ValueError):
            RankSettings.from_options(**options)
