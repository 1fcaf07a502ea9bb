"""Detect and redact personally identifiable information (PII).

Strict patterns match email and IPv4 addresses, card numbers and international phone numbers.
High-recall generators propose further candidates, such as obfuscated addresses, national numbers,
bank accounts and credentials. Boosted trees score the candidates on format and context, and
per-kind thresholds, calibrated on held-out examples, determine which to redact.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stocklens.llm.boosted_trees import BoostedTrees, fit_trees
from stocklens.llm.columns import apply_text_udf, struct_array, with_struct_fields
from stocklens.llm.pii_examples import EXCERPT_CHARS, generate_synthetic_examples
from stocklens.llm.pii_spans import (
    PII_KINDS,
    Span,
    propose_spans,
    extract_span_features,
)
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EXAMPLES = 8000
CANDIDATE_BATCH_SIZE = 10_000
THRESHOLDS = np.linspace(0.5, 1, 51)

DETECTED_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("probability", pa.float64()),
        ("certain", pa.bool_()),
    ]
)
FINDINGS_TYPE = pa.struct(
    [("spans", pa.list_(DETECTED_SPAN_TYPE)), ("redacted", pa.string())]
)

Example = tuple[str, list[Span]]


def _select_spans(
    text_length: int, strict_spans: list[Span], scores: dict[Span, float]
) -> list[tuple]:
    """Return all strict matches, plus candidates selected greedily by descending score.

    A candidate is skipped if strict matches fully cover it or it overlaps a selected candidate.
    """
    selected = [(*span, 1.0, True) for span in strict_spans]
    strict_mask, candidate_mask = np.zeros((2, text_length), bool)
    for span in strict_spans:
        strict_mask[span.start : span.end] = True
    for span in sorted(
        scores, key=lambda span: (-scores[span], span.start, -span.end, span.kind)
    ):
        if not (
            strict_mask[span.start : span.end].all()
            or candidate_mask[span.start : span.end].any()
        ):
            candidate_mask[span.start : span.end] = True
            selected.append((*span, scores[span], False))
    return sorted(
        selected, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )


def _redact(text: str, spans: list[tuple]) -> str:
    """Replace each span with ``[KIND]``, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class PiiDetector:
    """A candidate span classifier with a redaction probability threshold for each PII kind."""

    model: BoostedTrees
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``FINDINGS_TYPE`` struct per text; ``redacted`` is null if no PII is found."""
        texts = texts.to_pylist()
        strict_spans, candidates = zip(*map(propose_spans, texts))
        scores = [{} for _ in texts]
        indexed_spans = (
            (index, span) for index, spans in enumerate(candidates) for span in spans
        )
        while batch := list(islice(indexed_spans, CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_span_features(texts[index], span) for index, span in batch],
                float,
            )
            for (index, span), probability in zip(
                batch, self.model.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    scores[index][span] = probability
        spans = [
            _select_spans(len(text), strict, scored) if strict or scored else []
            for text, strict, scored in zip(texts, strict_spans, scores)
        ]
        redacted = [
            _redact(text, text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ]
        return struct_array(FINDINGS_TYPE, spans=spans, redacted=redacted)


def _label_candidates(
    examples: list[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate features, labels and kinds. Only exact span matches are positive."""
    rows = [
        (extract_span_features(text, span), span in labels, span.kind)
        for text, labels in examples
        for span in propose_spans(text)[1]
    ]
    if not rows:
        raise ValueError("the examples hold too few candidates to learn from")
    features, labels, kinds = zip(*rows)
    return np.array(features, float), np.array(labels), np.array(kinds)


def fit_detector(
    examples: Iterable[Example],
    max_examples: int = MAX_EXAMPLES,
    precision: float = 0.98,
) -> PiiDetector:
    """Train a detector on at most ``max_examples`` texts, each labelled with all its PII spans.

    A quarter of the examples are held out to calibrate probabilities and set each kind's threshold:
    the lowest value, starting at 0.5, at which the selected candidates reach ``precision``.
    """
    examples = list(islice(examples, max_examples))
    features, labels, _ = _label_candidates(
        [e for i, e in enumerate(examples) if i % 4]
    )
    model = fit_trees(features, labels)

    features, labels, kinds = _label_candidates(examples[::4])
    model = model.calibrated(features, labels)
    predictions = model.probabilities(features) >= THRESHOLDS[:, None]
    thresholds = {}
    for kind in PII_KINDS:
        kind_predictions = predictions & (kinds == kind)
        meets_precision = (kind_predictions & labels).sum(
            axis=1
        ) >= precision * kind_predictions.sum(axis=1)
        thresholds[kind] = float(min(THRESHOLDS[meets_precision], default=1))
    return PiiDetector(model, thresholds)


def fit_on_synthetic_examples(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    excerpt_chars: int = EXCERPT_CHARS,
) -> PiiDetector:
    """Train a detector on synthetic values injected into document excerpts.

    Uses at most ``max_examples`` excerpts of ``excerpt_chars`` characters each.
    """
    examples = generate_synthetic_examples(
        docs, max_examples, excerpt_chars=excerpt_chars
    )
    return fit_detector(examples, max_examples)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the PII ``spans`` and ``redacted`` version of each ``text``, without a shuffle.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability``, and a
    ``certain`` flag that marks strict matches. Spans are sorted by start, then in ``PII_KINDS``
    order. Strict matches are always kept, even if they overlap. Among overlapping candidates, the
    most probable is kept, with ties going to the earliest, then the longest. Null and empty texts
    have no spans and are returned unchanged. Long texts, duplicate rows, empty tables and extra
    columns follow the package conventions.
    """
    findings = with_struct_fields(
        docs, apply_text_udf(detector.find, FINDINGS_TYPE, "text"), FINDINGS_TYPE
    )
    return findings.withColumn("redacted", coalesce("redacted", "text"))
