"""Test PII detection (base spans against reference regexes, and learned spans) and masking.

All names, numbers, addresses and keys in this file are synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import pii, weak_supervision
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

MASKING_CASES = {
    "write to 🙂 jo.doe@mail.example.org.": "write to 🙂 [EMAIL].",
    "\ufeffa@b.org\ufeff 203.0.113.7": "\ufeff[EMAIL]\ufeff [IP]",
    "call +1 (212) 555-0142 or (212) 555-0143": "call [PHONE] or [PHONE]",
    "pay 4111 1111 1111 1111 or GB82 WEST 1234 5698 7654 32": "pay [CARD] or [IBAN]",
    "her ssn is 123-45-6789": "her ssn is [SSN]",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "ask Maria Quillfeather or Dr. Zorb Plonk": "ask [NAME] or Dr. [NAME]",
    "he lives at 12 Imaginary Street": "he lives at [ADDRESS]",
    "jo [at] example [dot] org": "[EMAIL]",
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 of version 1.2.3.400",
    "order 4111 1111 1111 1112 and invoice 020 7946 0958",
    "from New Zealand to Mary College in 1999",
]


def find_base_spans(text: str) -> tuple:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def test_base_spans_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"@@..+- ()_aé🙂\n07",
        "25",
        "256",
        "1.2.3",
        "b.c",
        "+1 212",
        "4111111111111111",
    ]
    parts += ["30569309025904", "0000"]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        (2000, "a@b.c_d@e.f"),
        (2001, "+30569309025904 1.2.3.4@a.b"),
    ]
    detections = pii.detect_pii(
        make_documents_df(rows, "spans", "candidates")
    ).collect()
    base_spans = [
        (doc_id, tuple(span[:3] for span in spans if span.is_base))
        for doc_id, spans in detections
    ]
    assert Counter(base_spans) == Counter(
        (doc_id, find_base_spans(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(BASE_DETECTORS)


def test_masks_pii_and_preserves_other_text():
    expected = MASKING_CASES | {
        text: text for text in [*NON_PII_TEXTS, generate_text(1, 500), "", None]
    }
    docs_df = make_documents_df([(None, text) for text in expected] * 2, "row", "spans")
    masked_df = pii.mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_multiset(masked_df, "text") == {
        (text,): 2 for text in expected.values()
    }


def test_long_inputs_and_many_spans_do_not_overflow_or_hang():
    long_texts = [
        "1 " * 50_000,
        "7" * 100_000,
        "a" * 100_000 + "@",
        "+1" + " " * 100_000,
    ]
    expected = {text: text for text in long_texts}
    expected |= {
        "é a@b.cd " * 10_000: "é [EMAIL] " * 10_000,
        "a@" + "b." * 50_000: "[EMAIL].",
    }
    masked_df = pii.mask_pii(make_documents_df(enumerate(expected)))
    assert collect_multiset(masked_df) == Counter(enumerate(expected.values()))


def test_masking_avoids_shuffle_and_supports_streaming(spark, tmp_path):
    source_path = str(tmp_path / "source")
    target_path = str(tmp_path / "target")
    make_documents_df(enumerate(MASKING_CASES)).write.parquet(source_path)
    docs_df = spark.read.parquet(source_path)
    plan = pii.mask_pii(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan

    stream_df = spark.readStream.schema(docs_df.schema).parquet(source_path)
    writer = pii.mask_pii(stream_df, pii.fit_span_classifier(docs_df)).writeStream
    checkpoint_path = str(tmp_path / "progress")
    writer.trigger(availableNow=True).start(
        target_path, checkpointLocation=checkpoint_path
    ).awaitTermination()
    assert collect_multiset(spark.read.parquet(target_path)) == Counter(
        enumerate(MASKING_CASES.values())
    )


def test_empty_input_returns_no_rows():
    assert not collect_multiset(pii.detect_pii(make_documents_df([])))
    assert not collect_multiset(pii.mask_pii(make_documents_df([])))


def test_weak_supervision_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.7, 0.65, 0.62])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = true_labels * np.where(rng.random((30_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes[:20_000], axis=0, return_counts=True)
    estimated = weak_supervision.estimate_accuracies(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)

    soft_labels = weak_supervision.sigmoid(
        patterns @ weak_supervision.log_odds(estimated)
    )
    weights = weak_supervision.fit_logistic_regression(
        patterns, soft_labels, counts, np.zeros(5)
    )
    held_out = (votes * true_labels)[20_000:]
    assert (
        np.sign(held_out @ weights).mean() > np.sign(held_out.sum(axis=1)).mean() + 0.05
    )
