"""PII detection and redaction: patterns find candidate spans, validators check them, and context adjusts the score."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.pii_recognisers import BASE_RECOGNISERS, RECOGNISERS, Recogniser
from faregauge.llm.text import map_texts

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
BASE_KINDS = tuple(recogniser.kind for recogniser in BASE_RECOGNISERS)
MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.25
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def find_spans(
    column: Column | str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans scoring at least `min_score` as a `SPANS_TYPE` column, ordered by recogniser and then start.

    Spans of the `BASE_KINDS` may overlap each other. Other spans are dropped if earlier spans fully cover them. Null
    and empty texts have no spans. Runs in time linear in the text length, without a shuffle.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
        return pa.array(
            _scan_texts(texts, recognisers, min_score), pa.list_(pa.struct(fields))
        )

    return map_texts(scan_batch, SPANS_TYPE, column)


def redact(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`. Overlapping spans merge under the first one's tag.

    No rows are dropped. Null texts, texts without PII and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan_texts(texts, recognisers, min_score))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in scanned
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact_batch, "string", "text"), "text")
    )


def _scan_texts(
    texts: pa.Array, recognisers: Sequence[Recogniser], min_score: float
) -> list[list[Span]]:
    triggered = np.column_stack(
        [
            pc.match_substring_regex(texts, recogniser.trigger)
            for recogniser in recognisers
        ]
    )
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(triggered.any(axis=1)):
        spans[row] = _detect_spans(
            texts[row].as_py(),
            [recognisers[i] for i in np.flatnonzero(triggered[row])],
            min_score,
        )
    return spans


def _detect_spans(
    text: str, recognisers: Sequence[Recogniser], min_score: float
) -> list[Span]:
    spans, covered = [], np.zeros(len(text), bool)
    for recogniser in recognisers:
        for start, end in recogniser.propose(text):
            is_eligible = recogniser.kind in BASE_KINDS or not covered[start:end].all()
            if is_eligible and recogniser.confirm(text[start:end]):
                score = _score_with_context(recogniser, text, start, end)
                if score >= min_score:
                    spans.append(Span(recogniser.kind, start, end, score))
                    covered[start:end] = True
    return spans


def _score_with_context(
    recogniser: Recogniser, text: str, start: int, end: int
) -> float:
    """Adjust the recogniser's base score for positive and negative context words near the span."""
    context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    has_positive, has_negative = (
        not words.isdisjoint(cues.split())
        for cues in (recogniser.words_for, recogniser.words_against)
    )
    return min(
        1.0, max(0.0, recogniser.score + CONTEXT_WEIGHT * (has_positive - has_negative))
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
