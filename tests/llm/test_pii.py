"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from veleta.llm import queries
from veleta.llm.pii import boosting
from veleta.llm.pii.detector import find_pii, fit_detector, redact_pii, train_detector
from veleta.llm.pii.examples import generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@..-_ +(\né",
    "a",
    "b.c",
    "1",
    "0000",
    "25",
    "256",
    "1.2.",
    "4111111111111111",
]


@pytest.fixture(scope="module")
def detector():
    return fit_detector(
        list(generate_synthetic_examples(generate_text(0, 500).split(), 9_000))
    )


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char in "0123456789"]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_findings_match_reference_patterns(detector, text):
    assert [
        finding[:3] for finding in detector.find(text) if finding.base
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("ring (212) 555-0147 today", [("phone", "(212) 555-0147")]),
        ("Phone: 2125550147", [("phone", "2125550147")]),
        ("invoice 2125550147", []),
        (
            "write to ana [at] example [dot] org soon",
            [("email", "ana [at] example [dot] org")],
        ),
        ("from 2001:db8::8a2e again", [("ip", "2001:db8::8a2e")]),
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("SSN 987-65-4321", [("national_id", "987-65-4321")]),
        (
            f'and token = "{"0a1b2c3d4e5f6789" * 2}" too',
            [("secret", "0a1b2c3d4e5f6789" * 2)],
        ),
        (f"see commit {'0a1b2c3d4e5f6789' * 2} too", []),
        ("only 4111111111111112 here", []),
        ("on 2024-03-15 12:30:00, under version 2.0", []),
        (
            "both 4111111111111111 5555555555554444 work",
            [("card", "4111111111111111"), ("card", "5555555555554444")],
        ),
        (
            "at +1 (212) 555-0147 192.0.2.10 ok",
            [("phone", "+1 (212) 555-0147"), ("ip", "192.0.2.10")],
        ),
    ],
)
def test_detects_pii_from_format_and_context(detector, text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end, *_ in detector.find(text)
    ] == expected


def test_precision_and_recall_on_held_out_examples(detector):
    true_spans = set()
    base_spans = set()
    model_spans = set()
    for index, (line, spans) in enumerate(
        generate_synthetic_examples(generate_text(1, 500).split(), 1_500, seed=1)
    ):
        true_spans |= {(index, span.start, span.end) for span in spans}
        for finding in detector.find(line):
            (base_spans if finding.base else model_spans).add(
                (index, finding.start, finding.end)
            )
    assert len(true_spans & base_spans) < 0.4 * len(true_spans)
    assert len(true_spans & (base_spans | model_spans)) > 0.93 * len(true_spans)
    assert len(true_spans & model_spans) > 0.96 * len(model_spans)


def test_trees_learn_feature_interaction_and_calibration_reflects_label_noise():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (6_000, 3)).astype(float)
    labels = (
        (features[:, 0] > 0) ^ (features[:, 1] > 1) ^ (rng.random(len(features)) < 0.1)
    )
    margins = boosting.fit_trees(features[:4_000], labels[:4_000], 20, 3).margins(
        features[4_000:]
    )
    scale, shift = boosting.fit_platt(5 * margins, labels[4_000:])
    probabilities = boosting.sigmoid(scale * 5 * margins + shift)
    assert ((probabilities > 0.5) == labels[4_000:]).mean() > 0.88
    assert probabilities[probabilities > 0.5].mean() == pytest.approx(0.9, abs=0.03)
    threshold = boosting.find_precision_threshold(
        np.array([0.6, 0.7, 0.8, 0.9]), np.array([1, 0, 1, 1], bool), 0.9
    )
    assert threshold == 0.7


def test_redaction_masks_overlaps_once_and_preserves_edge_case_rows(spark, detector):
    cases = {
        "🙂 ana@example.org\nfrom 192.0.2.1.": "🙂 [EMAIL]\nfrom [IP].",
        "root@192.0.2.1": "[EMAIL]",
        "9" * 6_000 + ".1.1.1 @": "9" * 6_000 + ".1.1.1 @",
    }
    docs = documents(spark, [*enumerate(cases), *make_edge_case_rows()])
    expected = sort_rows([*enumerate(cases.values()), *make_edge_case_rows()])
    redacted_df = redact_pii(docs, detector)
    assert redacted_df.columns == docs.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == expected
    assert sort_rows(find_pii(docs, detector).drop("findings").collect()) == expected


def test_masks_many_emails_in_single_pass(spark, detector, plan_of):
    line_template = "é" * 60 + " {}\n"
    findings_df = find_pii(
        documents(spark, [(1, line_template.format("ana@example.org") * 50_000)]),
        detector,
    )
    assert plan_of(findings_df).count("scan(text") == 1
    assert findings_df.selectExpr("size(findings)", "redacted").first() == (
        50_000,
        line_template.format("[EMAIL]") * 50_000,
    )


def test_redaction_preserves_invalid_utf8_bytes(spark, detector):
    # Synthetic input with deliberately invalid UTF-8.
    rows = [(1, b"\xff\xc3 ana@example.org \xe2")]
    docs = spark.createDataFrame(rows, "doc_id long, text binary")
    redacted_df = redact_pii(
        docs.selectExpr("doc_id", "string(text) AS text"), detector
    )
    assert redacted_df.selectExpr("binary(text)").first()[0] == b"\xff\xc3 [EMAIL] \xe2"


def test_detector_trains_on_empty_table(spark):
    empty_df = documents(spark, [])
    assert find_pii(empty_df, train_detector(empty_df, n_lines=300)).count() == 0


def test_pii_report_matches_reference_on_sample_corpus(spark, larger_dir):
    report_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, larger_dir).collect()
    }
    for doc_id, text in read_sample_rows(larger_dir):
        base_spans, row = find_reference_spans(text), report_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', text)
        ]
        assert set(serialized_spans + secret_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", text)
