"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.llm import pii, queries
from stocklens.llm.boosted_trees import fit_trees
from stocklens.llm.pii_examples import generate_synthetic_examples
from stocklens.llm.pii_spans import propose_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    read_input_rows,
    write_texts,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value[::-1] if c.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


@pytest.fixture(scope="module")
def detector(spark, small_dir) -> pii.PiiDetector:
    return pii.fit_on_synthetic_examples(queries.read_documents(spark, small_dir))


def redact(detector: pii.PiiDetector, text: str) -> str:
    return detector.find(pa.array([text]))[0]["redacted"].as_py() or text


TEXT_FRAGMENTS = [
    *"a_@.-+ ()\né19",
    "0000",
    "255.",
    "256.",
    "0.0",
    "b@c.d",
    "4111111111111111",
    "+1 555",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_rule_based_spans_match_reference(text):
    assert sorted(propose_spans(text)[0]) == sorted(reference_pii_spans(text))


def test_report_matches_reference_on_sample_and_edge_case_texts(
    spark, medium_dir, tmp_path
):
    overlapping = "😀 1.2.3.4@b.c_d@e.f +0000000000000 300.1.2.3.4 0001.2.3.4"
    texts = [
        *EDGE_CASE_TEXTS,
        overlapping,
        *(doc["text"] for doc in read_input_rows(medium_dir)),
    ]
    rows = collect_sorted_by_id(
        queries.personal_data_report(spark, write_texts(tmp_path, texts))
    )
    for row, text in zip(rows, texts, strict=True):
        spans = reference_pii_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        token_matches = re.finditer(r'(?i)token = "(\w+)"', text or "")
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}" for match in token_matches
        ]
        assert set(filter(None, row.spans.split(","))) == {
            *serialized_spans,
            *secret_spans,
        }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Mail jo@example.org from 192.0.2.1.", "Mail [EMAIL] from [IP]."),
        ("write to jane [at] example [dot] org today", "write to [EMAIL] today"),
        ("Call (202) 555-0143 or +1 202 555 0199!", "Call [PHONE] or [PHONE]!"),
        ("my card is 1234 5678 9012 3456, thanks", "my card is [CARD], thanks"),
        ("pay DE89 3704 0044 0532 0130 00 soon", "pay [IBAN] soon"),
        ("SSN 123-45-6789 on file", "SSN [SSN] on file"),
        ("from 2001:db8::8a2e:370:7334 again", "from [IP] again"),
        ('api_key = "0123456789abcdef0123456789abcdef"', 'api_key = "[SECRET]"'),
        ("password: hunter22! is mine", "password: [SECRET] is mine"),
        ("my password is hunter22! for now", "my password is [SECRET] for now"),
        ("Password hunter22! works", "Password [SECRET] works"),
        ('password = "correcthorse"', 'password = "[SECRET]"'),
        ("my password is sunshine", "my password is [SECRET]"),
        ("user: admin, passwd: Letmein", "user: admin, passwd: [SECRET]"),
        ("write to Jane At Example Dot Com today", "write to [EMAIL] today"),
        ("mail 10.0.0.1@example.org now", "mail [EMAIL] now"),
    ],
)
def test_redacts_pii(detector, text, expected):
    assert redact(detector, text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "order 1234 5678 9012 3456 was shipped",
        "commit 0123456789abcdef0123456789abcdef01234567 fixes it",
        "We met at 12:30:45 on 2024-01-15, as in 1999 2000 2001 2002.",
        "Find it at example.com or https://example.com/docs/page",
        "The password is required, and the key ingredient is a secret between friends.",
        "key = sorted_items[0]",
        "primary key customer_id2",
        "token = lexer.next()",
        "It says that my password is incorrect again.",
        "Note: nothing here is private, and the total is 1234567890.",
    ],
)
def test_does_not_redact_non_pii(detector, text):
    assert redact(detector, text) == text


def test_proposes_secret_after_keyword_on_line_without_digits():
    assert propose_spans("so\nmy PASSWORD is xKqzTrwp.")[1] == [("secret", 18, 26)]
    assert propose_spans("monkey business")[1] == []


def test_synthetic_examples_sample_all_parts_of_documents(spark):
    docs = make_documents_df(
        spark, ["opening " * 500 + "middle " * 500 + "closing " * 500] * 60
    )
    texts = [text for text, _ in generate_synthetic_examples(docs, 60)]
    assert all(
        sum(part in text for text in texts) > 8
        for part in ("opening", "middle", "closing")
    )


def test_recall_and_precision_on_held_out_examples(spark, medium_dir, detector):
    docs = queries.read_documents(spark, medium_dir)
    texts, labels = zip(*generate_synthetic_examples(docs, 2000, seed=1))
    spans = detector.find(pa.array(texts)).field("spans").to_pylist()
    detected = {
        (i, s["start"], s["end"]): s["certain"]
        for i, row in enumerate(spans)
        for s in row
    }
    expected = {
        (i, span.start, span.end) for i, row in enumerate(labels) for span in row
    }
    model_spans = {span for span, is_certain in detected.items() if not is_certain}
    assert len(expected & set(detected)) > 0.95 * len(expected)
    assert len(expected & model_spans) > 0.95 * len(model_spans)


def test_trees_learn_xor_and_calibrate_to_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 4))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    labels = true_labels ^ (rng.random(9000) < 0.1)
    model = fit_trees(features[:5000], labels[:5000], 30).calibrated(
        features[5000:7000], labels[5000:7000]
    )
    probabilities = model.probabilities(features[7000:])
    true_labels = true_labels[7000:]
    assert np.mean((probabilities > 0.5) == true_labels) > 0.95
    assert probabilities[true_labels].mean() == pytest.approx(0.9, abs=0.05)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "a:", "(", "a.", 'a="', "A1 "]
)
def test_redacts_long_repetitive_input_in_linear_time(detector, unit):
    start_time = time.process_time()
    redact(detector, unit * 100_000 + " 1")
    assert time.process_time() - start_time < 20
