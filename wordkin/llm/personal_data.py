"""Detect and redact personal data (PII) using exact patterns first, then a skip-chain model for what they miss.

The model labels all tokens in a document jointly, so evidence from a pattern match or unambiguous context at one
mention propagates to every other mention of the same token in that document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    size,
    when,
    xxhash64,
)

from wordkin.llm.batches import apply_text_udf
from wordkin.llm.mentions import Mentions, find_mentions
from wordkin.llm.personal_patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    CUE_PATTERNS,
    Span,
    match_patterns,
)
from wordkin.llm.sampling import SampleSize, bounded_sample, labelled_sample
from wordkin.llm.skip_chain import (
    N_FEATURES,
    SkipChainModel,
    fit_skip_chain,
    propagate_labels,
)
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)

PATTERN_KINDS = tuple(pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS)
MODEL_KINDS = ("contact", "host", "account", "secret", "person")
DEFAULT_SAMPLE_SIZE = SampleSize(n_texts=512, n_bytes=1 << 20)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_KINDS = PATTERN_KINDS + MODEL_KINDS
_PATTERN_TO_MODEL_KIND = {
    "email": "contact",
    "phone": "contact",
    "ip": "host",
    "card": "account",
}

SpansByRow = Mapping[int, Iterable[Span]]


def _token_labels(mentions: Mentions, spans: SpansByRow) -> np.ndarray:
    labels = np.zeros(len(mentions.rows), np.intp)
    for row, row_spans in spans.items():
        text_start = mentions.text_starts[row]
        for kind, start, end in row_spans:
            start_token = np.searchsorted(mentions.ends, text_start + start, "right")
            end_token = np.searchsorted(mentions.starts, text_start + end)
            labels[start_token:end_token] = 1 + MODEL_KINDS.index(
                _PATTERN_TO_MODEL_KIND.get(kind, kind)
            )
    return labels


def _find_spans(model: SkipChainModel, texts: pa.Array) -> dict[int, list[Span]]:
    pattern_spans = match_patterns(texts, HIGH_CONFIDENCE_PATTERNS)
    mentions = find_mentions(texts)
    pattern_labels = _token_labels(mentions, pattern_spans)
    model_labels = model.label(mentions.graph, pattern_labels) * (pattern_labels == 0)
    left, right = mentions.graph.chain
    same_label = model_labels[left] == model_labels[right]
    is_span_start = model_labels > 0
    is_span_end = model_labels > 0
    is_span_start[right[same_label]] = is_span_end[left[same_label]] = False
    spans = defaultdict(list, pattern_spans)
    for first, last in zip(np.flatnonzero(is_span_start), np.flatnonzero(is_span_end)):
        row = int(mentions.rows[first])
        start, end = (
            int(pos - mentions.text_starts[row])
            for pos in (mentions.starts[first], mentions.ends[last])
        )
        spans[row].append(Span(MODEL_KINDS[model_labels[first] - 1], start, end))
    for row_spans in spans.values():
        row_spans.sort(key=lambda span: (span.start, _KINDS.index(span.kind)))
    return spans


def _spans_to_arrow(spans: SpansByRow, n_rows: int) -> pa.Array:
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    return pa.array([spans.get(row, []) for row in range(n_rows)], pa.list_(span_type))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans merge into one placeholder, named after the first."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_texts(model: SkipChainModel, texts: pa.Array) -> pa.Array:
    """Redact each text, returning null for unchanged ones to avoid serialising most texts back to the JVM."""
    spans = _find_spans(model, texts)
    redacted = (
        _mask_spans(texts[row].as_py(), spans[row]) if row in spans else None
        for row in range(len(texts))
    )
    return pa.array(redacted, pa.string())


def _explode_kinds(spans: Column) -> Column:
    """Explode spans into one row per distinct `kind`, or a single row with an empty kind if there are none."""
    return explode(
        when(size(spans) > 0, array_distinct(spans.kind)).otherwise(lit([""]))
    ).alias("kind")


def _fit_examples(examples: pa.Table) -> SkipChainModel:
    mentions = find_mentions(examples["text"].combine_chunks())
    spans = {
        row: [Span(**span) for span in items or []]
        for row, items in enumerate(examples["spans"].to_pylist())
    }
    labels = propagate_labels(_token_labels(mentions, spans), mentions.graph.skip)
    return fit_skip_chain(mentions.graph, labels, 1 + len(MODEL_KINDS))


def _fit_on_executor(sample_df: DataFrame) -> SkipChainModel:
    """Fit on an executor, because the bounded sample's graph needs many times the memory of its texts or the model."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            model = _fit_examples(pa.Table.from_batches(batches).sort_by("text"))
            yield pa.record_batch(
                [pa.array([param.tobytes()]) for param in model], names=model._fields
            )

    rows = (
        sample_df.repartition(1)
        .mapInArrow(fit, "bias binary, weights binary, pair_scores binary")
        .collect()
    )
    prior = SkipChainModel.untrained(1 + len(MODEL_KINDS), N_FEATURES)
    prior = prior._replace(weights=prior.weights.astype(np.float32))
    if not rows:
        return prior
    return prior._make(
        np.frombuffer(data, param.dtype).reshape(param.shape)
        for data, param in zip(rows[0], prior)
    )


def fit_annotated(
    annotated: DataFrame, sample: SampleSize = DEFAULT_SAMPLE_SIZE
) -> SkipChainModel:
    """Fit a model on rows of `text` and `spans`, whose kinds must be in `PATTERN_KINDS` or `MODEL_KINDS`.

    Annotating one mention of a token per text is sufficient. `sample` limits the examples per kind, and separately
    those without spans. Null spans are treated as empty. With no examples, the model only adds other mentions of
    tokens matched by patterns.
    """
    examples = annotated.select(
        make_valid_utf8("text").alias("text"), "spans", _explode_kinds(col("spans"))
    )
    return _fit_on_executor(
        bounded_sample(examples, "kind", sample, also=["spans"])
        .select("text", "spans")
        .distinct()
    )


def fit_from_cues(
    documents: DataFrame, sample: SampleSize = DEFAULT_SAMPLE_SIZE
) -> SkipChainModel:
    """Fit a model without annotations, using weak labels from patterns and cues such as `password=` and `Dr.`.

    Every text is scanned. `sample` then limits the examples per kind, so common kinds never displace rare ones.
    """

    def match_cues(texts: pa.Array) -> pa.Array:
        return _spans_to_arrow(
            match_patterns(texts, CUE_PATTERNS + HIGH_CONFIDENCE_PATTERNS), len(texts)
        )

    keyed_docs = documents.select(
        xxhash64("text").alias("doc_id"), make_valid_utf8("text").alias("text")
    )
    spans = apply_text_udf(keyed_docs, match_cues, _SPANS_SCHEMA, once=True).alias(
        "spans"
    )
    kinds = (
        keyed_docs.select("doc_id", spans)
        .select("doc_id", _explode_kinds(col("spans")))
        .distinct()
    )
    sample_df = labelled_sample(keyed_docs, materialize(kinds, "kinds"), "kind", sample)
    return _fit_on_executor(sample_df.select("text").distinct().select("text", spans))


def find_personal_data(documents: DataFrame, model: SkipChainModel) -> DataFrame:
    """Add `spans`: the `kind`, `start` and exclusive `end`, in code points, of the personal data in each `text`.

    Spans are ordered by start and then by kind. `PATTERN_KINDS` spans are exact matches and may overlap each other;
    `MODEL_KINDS` spans cover other tokens. Texts are never truncated, and null or empty texts have no spans.
    Duplicate rows are preserved, empty input returns no rows, and an existing `spans` column is replaced.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return _spans_to_arrow(_find_spans(model, texts), len(texts))

    return documents.withColumn(
        "spans", apply_text_udf(documents, detect_spans, _SPANS_SCHEMA, once=True)
    )


def redact(documents: DataFrame, model: SkipChainModel) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as `[EMAIL]`. Nothing else changes."""
    redacted = apply_text_udf(documents, partial(_redact_texts, model), "string")
    return documents.withColumn("text", coalesce(redacted, "text"))
