"""Train the PII span classifier and apply it to documents without a shuffle."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.llm.corpus import limit_arrow_batches
from veleta.llm.pii.boosting import (
    BoostedTrees,
    fit_platt,
    fit_trees,
    sigmoid,
    find_precision_threshold,
)
from veleta.llm.pii.examples import Example, generate_synthetic_examples
from veleta.llm.pii.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)

# The classifier is trained on the driver, on synthetic lines built from sampled documents' words.
TRAINING_LINES = 9_000
SAMPLE_DOCS = 200
TARGET_PRECISION = 0.98

_WORDS_PER_SAMPLE_DOC = 50
_SCORING_BATCH_SIZE = 10_000
_FINDINGS_DDL = (
    "array<struct<kind string, start int, end int, base boolean, probability double>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    """A detected PII span. Strict pattern matches have ``base`` set and probability 1."""

    kind: str
    start: int
    end: int
    base: bool
    probability: float


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, Platt scaling parameters and per-kind probability thresholds."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def find(self, text: str) -> list[Finding]:
        """Return all findings in ``text``, sorted by start offset and then by ``KINDS`` order."""
        findings, offset = [], 0
        for line in text.split("\n"):
            if re.search(PREFILTER_PATTERN, line):
                findings += [
                    Finding(
                        span.kind,
                        offset + span.start,
                        offset + span.end,
                        base,
                        probability,
                    )
                    for span, base, probability in self._select(line)
                ]
            offset += len(line) + 1
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def _select(self, line: str) -> Iterator[tuple[Span, bool, float]]:
        """Yield the base spans, then non-overlapping candidates in descending order of probability.

        Candidates fully covered by base spans or not above their kind's threshold are skipped.
        """
        base_mask = bytearray(len(line))
        selected_mask = bytearray(len(line))
        for span in find_base_spans(line):
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span, True, 1.0
        candidates = [
            span
            for span in find_candidate_spans(line)
            if 0 in base_mask[span.start : span.end]
        ]
        scored = zip(self._probabilities(line, candidates), candidates)
        for probability, span in sorted(scored, key=lambda pair: -pair[0]):
            if (
                probability > self.thresholds[span.kind]
                and 1 not in selected_mask[span.start : span.end]
            ):
                selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                yield span, False, probability

    def _probabilities(self, line: str, spans: list[Span]) -> Iterator[float]:
        for batch_start in range(0, len(spans), _SCORING_BATCH_SIZE):
            rows = [
                features(line, span)
                for span in spans[batch_start : batch_start + _SCORING_BATCH_SIZE]
            ]
            margins = self.trees.margins(np.array(rows, float))
            yield from sigmoid(self.scale * margins + self.shift).tolist()


def fit_detector(
    examples: Sequence[Example], precision: float = TARGET_PRECISION
) -> Detector:
    """Train the trees on two thirds of ``examples`` and calibrate them on the rest.

    Each kind's threshold is the lowest that achieves ``precision`` on the held-out third.
    """
    rows, labels, _ = _build_training_data(
        example for index, example in enumerate(examples) if index % 3
    )
    trees = fit_trees(rows, labels)
    rows, labels, kinds = _build_training_data(examples[::3])
    margins = trees.margins(rows)
    scale, shift = fit_platt(margins, labels)
    probs = sigmoid(scale * margins + shift)
    thresholds = {
        k: find_precision_threshold(probs[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return Detector(trees, scale, shift, thresholds)


def _build_training_data(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and kind of each candidate. Only exact matches are positive."""
    labelled_candidates = [
        (features(line, span), span in true_spans, span.kind)
        for line, true_spans in examples
        for span in find_candidate_spans(line)
    ]
    if not labelled_candidates:
        raise ValueError("The examples hold too few spans to learn from")
    rows, labels, kinds = zip(*labelled_candidates)
    return np.array(rows, float), np.array(labels), np.array(kinds)


def train_detector(
    docs: DataFrame,
    n_lines: int = TRAINING_LINES,
    sample_docs: int = SAMPLE_DOCS,
    precision: float = TARGET_PRECISION,
) -> Detector:
    """Fit a detector on ``n_lines`` synthetic examples using words from ``sample_docs`` documents.

    Sampling is by text hash, so the model does not depend on partitioning. If labelled lines are
    available, pass them to ``fit_detector`` instead.
    """
    text_hash = F.xxhash64("text")
    downsampled_df = docs.filter(
        F.pmod(text_hash, F.lit(docs.count() // (4 * sample_docs) + 1)) == 0
    )
    words = F.regexp_extract_all("text", F.lit(r"\p{L}{1,24}"), 0)
    words_df = downsampled_df.select(
        text_hash.alias("draw"), F.slice(words, 1, _WORDS_PER_SAMPLE_DOC)
    )
    sampled_rows = words_df.dropna().distinct().orderBy("draw").take(sample_docs)
    corpus_words = [word for _, doc_words in sampled_rows for word in doc_words]
    return fit_detector(
        list(generate_synthetic_examples(corpus_words, n_lines)), precision
    )


def mask_findings(text: str, findings: Sequence[Finding]) -> str:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    ``findings`` must be sorted by start offset. Overlapping findings are merged and use the kind
    of the first.
    """
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += text[cursor : finding.start], f"[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _scan(docs: DataFrame, detector: Detector) -> tuple[Column, Column]:
    """Build the findings and redacted text columns. The UDF only sends back texts it modified."""
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf(f"struct<findings {_FINDINGS_DDL}, changed binary>")
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = (
                texts[index].as_buffer().to_pybytes().decode(errors="surrogateescape")
            )
            findings[index] = detector.find(text)
            if findings[index]:
                redacted[index] = mask_findings(text, findings[index]).encode(
                    errors="surrogateescape"
                )
        fields = pa.array(findings, _FINDINGS_ARROW_TYPE), pa.array(
            redacted, pa.binary()
        )
        return pa.StructArray.from_arrays(fields, ["findings", "changed"])

    scan_result = scan("text")
    return scan_result["findings"], F.coalesce(
        scan_result["changed"].cast("string"), "text"
    )


def find_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id``, ``findings`` (with code point offsets) and ``redacted`` text for each row.

    Rows are processed independently, regardless of id. A null text has no findings and stays null.
    Each invalid UTF-8 byte counts as one code point and is preserved.
    """
    findings, redacted = _scan(docs, detector)
    return docs.select("doc_id", findings.alias("findings"), redacted.alias("redacted"))


def redact_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Redact ``text`` as in ``find_pii``, keeping all rows and columns."""
    _, redacted = _scan(docs, detector)
    return docs.withColumn("text", redacted)
