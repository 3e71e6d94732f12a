"""Test quality signals against a pure-Python reference, and shrinkage of host failure rates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    with_extra_columns,
)
from tests.support import make_df

SCHEMA = "doc_id long, text string, source string"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_signals(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_reference_counts():
    rng = random.Random(0)
    parts = ["a ", "b ", "ab ", "A ", "é\u00a0", "\n", "\r\n", "#|", "c\t"]
    rows = [(n, "".join(rng.choices(parts, k=n))) for n in range(120)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "x x x x"),
        (201, f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"),
    ]
    docs_df = with_extra_columns(
        make_df(SCHEMA, [(*row, None) for row in rows]), "n_words", "host", "kept"
    )
    expected = Counter(
        (doc_id, *compute_expected_signals(text or "")) for doc_id, text in rows
    )
    assert (
        collect_multiset(quality.evaluate_quality(docs_df), "doc_id", *SIGNALS)
        == expected
    )


def test_drops_entire_host_only_with_sufficient_evidence():
    host_counts = {f"site{n}.example": (27, 3) for n in range(12)}
    host_counts |= {"farm.example": (3, 25), "https://www.Farm.example/a": (2, 20)}
    host_counts |= {"tiny.example": (1, 2), None: (1, 40)}
    rows = [
        (text, host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [generate_text(1, 60)] * n_good
        + ["short"] * (n_bad - 1)
        + [generate_text(1, 60) + " #" * 9]
    ]
    docs_df = with_extra_columns(
        make_df(SCHEMA, [(n, *row) for n, row in enumerate(rows)]), "row", "failed"
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        (host,): n_good
        for host, (n_good, _) in host_counts.items()
        if "arm" not in (host or "")
    }
    assert collect_multiset(filtered_df, "source") == expected


def test_fitted_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4000)
    host_counts = zip(doc_counts, rng.binomial(doc_counts, rng.beta(2, 8, 4000)))
    prior = quality.fit_beta_prior(
        make_df("documents long, failures long", host_counts)
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.15)


def test_empty_input_returns_no_rows():
    assert not collect_multiset(quality.evaluate_quality(make_df(SCHEMA)))
