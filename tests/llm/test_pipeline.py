import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.examples import DOCUMENTS_SCHEMA, apply_random_edits, generate_text
from wordkin.llm.queries import load_vocabulary
from wordkin.plans.workspace import materialize


def decode_texts(rows) -> list[str]:
    token_ids = pa.array([row.token_ids for row in rows], pa.list_(pa.int32()))
    return [text.decode() for text in load_vocabulary().decode(token_ids).to_pylist()]


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(rng, 200) for _ in range(120)]
    # The email address is synthetic test data.
    texts += [
        texts[100],
        apply_random_edits(rng, texts[101], 1),
        "12345 ...",
        None,
        f"{generate_text(rng, 99)} write to kari@example.org",
    ]
    rows = [
        (i, text, "ka", "big" if i < 90 else f"s{i % 5}", None)
        for i, text in enumerate(texts)
    ]
    table(DOCUMENTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    output_texts = dict(zip((row.doc_id for row in result), decode_texts(result)))
    assert len(output_texts) == len(result) and {
        doc_id for doc_id in output_texts if doc_id >= 90
    } == {*range(90, 120), 124}
    assert Counter(row.source for row in result)["big"] == 41
    assert output_texts == {
        doc_id: texts[doc_id].replace("kari@example.org", "[EMAIL]")
        for doc_id in output_texts
    }


def test_mixing_thousands_of_equal_size_sources_preserves_all_rows(spark, table):
    rows = [(i, f"s{i % 3000}" if i % 3000 else None) for i in range(9000)]
    mixed = corpus_pipeline.mix_sources(
        spark, table("doc_id long, source string", rows), ""
    ).collect()
    assert Counter(map(tuple, mixed)) == Counter(rows)
    assert len({row.source for row in mixed[:3000]}) == 3000


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_documents):
    *filters, (_, encode) = corpus_pipeline.STAGES
    input_counts = Counter(row[:4] for row in odd_documents.collect())
    for name, stage in filters:
        result_df = materialize(stage(spark, odd_documents, ""))
        assert result_df.dtypes == odd_documents.dtypes, name
        assert (
            Counter() < Counter(row[:4] for row in result_df.collect()) <= input_counts
        ), name
    assert Counter(decode_texts(encode(spark, odd_documents, "").collect())) == Counter(
        row[1] or "" for row in input_counts.elements()
    )


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
