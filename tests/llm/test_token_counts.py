"""Test prefix token counts against encoding each prefix from scratch."""

from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm import chunks, token_counts
from loanloom.llm.prefix_bpe import PrefixTokenCounter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    tokenizer_file,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'.,!<|>0é日🙂",
    *"re ll s a the ing".split(),
]
FRAGMENTS += ["<|endoftext|>", "endoftext"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = chunks.load_tokenizer(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def memo(path):
    counter = PrefixTokenCounter(chunks.load_tokenizer(path))
    return chunks.ChunkCache(lambda words: list(map(counter.steps, words)), pa.int16())


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=20)
)
@example(text="we're  \n\nhere !<|endoftext|><|endoftext|> x\u00a0 \ny")
@example(text="a" * 200 + " " * 70 + "=" * 150)
def test_prefix_counts_match_tokenizer(memo, count, text):
    deltas, _ = memo.apply(pa.array([text]))
    assert deltas.cumsum().tolist() == [count(text[: n + 1]) for n in range(len(text))]


def test_cache_eviction_does_not_change_counts(memo, count):
    with patch.object(chunks, "MEMO_BYTES", 3000):
        for text in (generate_text(seed, 60) for seed in range(8)):
            assert memo.apply(pa.array([text]))[0].sum() == count(text)


def test_byte_and_token_totals_for_edge_case_rows(path, count):
    values = [*EDGE_CASE_ROWS, (1, "x" * 50_000)]
    counts_df = token_counts.prefix_token_counts(
        make_documents_df(values, "n_bytes", "prefix_tokens"), path
    )
    totals_df = counts_df.withColumn(
        "prefix_tokens", token_counts.total_tokens(F.col("prefix_tokens"))
    )
    expected = [
        (doc_id, len((text or "").encode()), count(text or ""))
        for doc_id, text in values
    ]
    assert collect_multiset(totals_df) == Counter(expected)
    assert token_counts.prefix_token_counts(make_documents_df([]), path).isEmpty()


def test_truncation_keeps_longest_prefix_within_budget(path, count):
    text = "The internationalization of understanding 🙂 matters"
    budgets = range(12)
    docs_df = make_documents_df([(1, text)])
    prefix_tokens = F.col("prefix_tokens")
    joined_df = token_counts.prefix_token_counts(docs_df, path).join(docs_df, "doc_id")
    truncated_cols = [
        token_counts.truncate_to_budget(F.col("text"), prefix_tokens, budget)
        for budget in budgets
    ]
    *truncated_texts, token_count = joined_df.select(
        *truncated_cols, token_counts.tokens_in_prefix(prefix_tokens, 9)
    ).first()
    prefixes = [text[:n] for n in range(len(text) + 1)]
    assert truncated_texts == [
        max(prefix for prefix in prefixes if count(prefix) <= budget)
        for budget in budgets
    ]
    assert token_count == count(text[:9])


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        PrefixTokenCounter(chunks.load_tokenizer(tokenizer_file("word_bpe_49k.json")))
