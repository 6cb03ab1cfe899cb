"""Check the query plan properties required to scale to large inputs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from tests.compare import assert_rows
from wordkin import cooccurrence, target_distances
from wordkin.analysis.comparisons import rank_by_group
from wordkin.functions.weights import inverse
from wordkin.jobs.index import WordIndex
from wordkin.operators.targets import stats_per_target, targets_from_column
from wordkin.operators.tokens import vocabulary
from wordkin.plans import skew
from wordkin.plans.workspace import materialize, scratch_scope, get_checkpoint_dir
from wordkin.sources.tables import read_table


@pytest.fixture
def posts(spark, awkward_archive):
    return read_table(spark, awkward_archive, "posts")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("weight", "mode"), [(0, "nearest"), (1, "nearest"), (2, "cursor")]
)
def test_ranking_uses_one_column_pruned_scan_and_one_shuffle(
    posts, plan_of, weight, mode
):
    plan = plan_of(cooccurrence(posts, "capital", weight, mode=mode))
    assert (
        plan.count("Exchange")
        == plan.count("FileScan")
        == plan.count("regexp_replace")
        == 1
    )
    assert (
        "ReadSchema: struct<text:string>" in plan
        and "partial_count" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert "Join" not in plan and "Python" not in plan


def test_multi_target_stats_and_word_counts_share_one_scan(spark, corpus, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents_df = corpus("cat a", "a dog cat", "a")
    terms = targets_from_column(table("term string", [("cat",), ("dog",)]))
    stats_df = stats_per_target(
        documents_df.mapInArrow(count_rows, documents_df.schema), terms
    )
    expected = [
        ("cat", "a", 2, 3),
        ("cat", "dog", 1, 1),
        ("dog", "a", 1, 3),
        ("dog", "cat", 1, 2),
    ]
    assert_rows(
        stats_df.select("target", "word", "weight_sum", "occurrences"), expected
    )
    assert rows_read.value == 3


def test_index_prunes_segments_and_shuffles_only_partial_sums(
    spark, plan_of, tmp_path, as_if_large
):
    documents_df = spark.range(0, 4, numPartitions=4).select(
        format_string("own%d a a b", "id").alias("text")
    )
    weights_df = WordIndex.build(documents_df, f"{tmp_path}/index").weights(
        {"own2": inverse}
    )
    plan = plan_of(weights_df)
    assert (
        plan.count("Exchange") == 1
        and "Join" not in plan
        and "EqualTo(segment,2)" in plan
    )
    assert "partial_sum" in plan.split("Exchange")[1].splitlines()[1]
    assert_rows(weights_df, [("own2", "a", 2 + 1.5), ("own2", "b", 1 + 1 / 3)])


def test_rank_by_group_applies_partial_top_k_before_shuffle(posts, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        rank_by_group(posts, "capital", "board")
    )


def test_salting_distributes_hot_key_and_preserves_join_result(table, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    rows = [("hot" if i % 3 == 0 else f"k{i}", i) for i in range(3000)]
    facts_df = table("key string, number long", rows)
    counts_df = facts_df.groupBy("key").count()
    salter = skew.KeySalter(counts_df, "key", "count")
    assert (
        salter.scatter(facts_df, "number")
        .groupBy(*salter.keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    assert_rows(
        salter.join(facts_df, counts_df, "number"),
        [(*row, 1000 if row[0] == "hot" else 1) for row in rows],
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
