"""PII detection and masking using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span in the corpus.
Expectation-maximisation estimates their accuracies from their agreement, giving each span a soft
label. A logistic classifier trained on those labels classifies it. Only vote counts are shuffled.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import nested_literal
from loanloom.llm import weak_supervision as weak
from loanloom.llm.arrays import let, prefix_scan
from loanloom.llm.documents import document_id, text_or_empty
from loanloom.llm.pii_labelers import (
    LABELERS,
    PII_PATTERNS,
    SPAN_FEATURES,
    find_candidate_spans,
)
from loanloom.sources.scratch import materialize

# Soft label and initial score for a span on which every labeler abstains.
UNSUPPORTED_LABEL = 0.05
INITIAL_BIAS = -0.3

UTF32_BYTES = 4


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies, plus a bias and feature weights for each PII pattern."""

    accuracies: Mapping[str, float]
    weights: Sequence[Sequence[float]]

    def accepts(self, candidate: Column) -> Column:
        """Return whether the candidate's predicted probability of being PII exceeds 0.5."""
        weights = nested_literal(self.weights, "array<array<double>>")[
            candidate["shape"]
        ]
        terms = F.transform(
            candidate["evidence"], lambda value, i: value * weights[i + 1]
        )
        return F.aggregate(terms, weights[0], lambda acc, term: acc + term) > 0


def detect_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``).

    Offsets are zero-based code points, end-exclusive. Valid email and IP addresses, card numbers
    and international phone numbers are base spans and are always included. The classifier, fitted
    on ``docs`` unless provided, adds spans not contained in an earlier one. Spans are sorted by
    start, then by their order in ``PII_PATTERNS``.

    Returns one row per input row, including duplicates and rows with a null id. A null or empty
    text has no spans, long texts are not truncated, and other columns are ignored.
    """
    candidates = docs.select(
        document_id(), find_candidate_spans(text_or_empty()).alias("candidates")
    )
    candidates = materialize(candidates, "candidates")
    classifier = classifier or fit_span_classifier(candidates, F.col("candidates"))
    return candidates.select(
        "doc_id", _filter_accepted_spans(F.col("candidates"), classifier).alias("spans")
    )


def mask_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each span found by ``detect_pii`` with ``[KIND]``, keeping all rows and columns.

    Texts without spans, including nulls, are unchanged. Overlapping spans are fully masked.
    After fitting, each text is rescanned in its partition to avoid a shuffle join with its spans.
    If ``classifier`` is provided, only that pass runs and ``docs`` may be a streaming DataFrame.
    """
    spans = _filter_accepted_spans(
        find_candidate_spans(text_or_empty()), classifier or fit_span_classifier(docs)
    )
    return docs.withColumn(
        "text", let(spans, lambda detected: mask_spans(F.col("text"), detected))
    )


def fit_span_classifier(
    docs: DataFrame, candidates: Column | None = None
) -> SpanClassifier:
    """Fit on the output of ``find_candidate_spans``. Pass ``candidates`` if it is precomputed."""
    if candidates is None:
        candidates = find_candidate_spans(text_or_empty())
    # Collects at most one row per pattern and combination of votes and features.
    evidence_counts = (
        docs.select(F.inline(candidates)).groupBy("shape", "evidence").count()
    )
    rows = sorted(evidence_counts.collect())
    pattern_ids = np.array([row["shape"] for row in rows])
    counts = np.array([row["count"] for row in rows], float)
    features = np.array([[1, *row["evidence"]] for row in rows], float)
    features = features.reshape(len(rows), 1 + len(LABELERS) + len(SPAN_FEATURES))

    votes = features[:, 1 : 1 + len(LABELERS)]
    accuracies = weak.estimate_accuracies(votes, counts)
    vote_weights = weak.log_odds(accuracies)
    labels = np.where(
        votes.any(axis=1), weak.sigmoid(votes @ vote_weights), UNSUPPORTED_LABEL
    )

    initial_weights = np.array(
        [INITIAL_BIAS, *vote_weights, *np.zeros(len(SPAN_FEATURES))]
    )
    weights = [
        weak.fit_logistic_regression(
            features[mask], labels[mask], counts[mask], initial_weights
        ).tolist()
        for mask in (
            pattern_ids == pattern_id for pattern_id in range(len(PII_PATTERNS))
        )
    ]
    return SpanClassifier(dict(zip(LABELERS, accuracies.tolist())), weights)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start."""

    def replace_spans(utf32_text: Column, outer_spans: Column) -> Column:
        # Slicing UTF-8 by code point would rescan the text from the start for every span.
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(
                utf32_text, start * UTF32_BYTES + 1, (end - start) * UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            gap = slice_text(
                F.coalesce(F.get(outer_spans, i - 1)["end"], F.lit(0)), span["start"]
            )
            return F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        suffix = slice_text(F.element_at(outer_spans, -1)["end"], F.length(text))
        return F.concat_ws("", F.transform(outer_spans, build_masked_segment), suffix)

    outer_spans = _drop_contained_spans(spans, exempt=lambda span: F.lit(False))
    masked = let(
        F.encode(text, "UTF-32"),
        lambda data: let(outer_spans, lambda arr: replace_spans(data, arr)),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _filter_accepted_spans(candidates: Column, classifier: SpanClassifier) -> Column:
    kinds = nested_literal(
        [pii_pattern.kind for pii_pattern in PII_PATTERNS], "array<string>"
    )

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *[span[name].alias(name) for name in ("start", "shape", "end", "is_base")]
        )

    def to_output_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "is_base")]
        return F.struct(kinds[span["shape"]].alias("kind"), *fields)

    accepted = F.filter(
        candidates, lambda span: span["is_base"] | classifier.accepts(span)
    )
    spans = _drop_contained_spans(
        F.sort_array(F.transform(accepted, to_sort_key)), lambda span: span["is_base"]
    )
    return F.transform(spans, to_output_span)


def _drop_contained_spans(spans: Column, exempt: Callable[[Column], Column]) -> Column:
    """Drop non-exempt spans contained in an earlier span. Spans must be sorted by start."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: exempt(span)
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    return let(
        spans,
        lambda arr: let(
            prefix_scan(arr["end"], F.greatest), lambda ends: filter_spans(arr, ends)
        ),
    )
