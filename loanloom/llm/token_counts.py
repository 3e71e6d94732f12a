"""Exact token counts for every text prefix, for token budgets and truncation without re-encoding.

Only ``prefix_token_counts`` needs the tokenizer. Its output can be persisted, and the other
functions are column expressions over it. No shuffle is required.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import map_text_batches
from loanloom.llm.chunks import ChunkCache, load_tokenizer
from loanloom.llm.documents import document_id
from loanloom.llm.prefix_bpe import PrefixTokenCounter


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``prefix_tokens``.

    Element ``i`` (one-based) of ``prefix_tokens`` is the token count of the first ``i`` characters
    encoded on their own. ``tokenizer_path`` must point to a byte-level BPE ``.json`` file that is
    accessible from every executor.

    Every input row, including duplicates and null IDs, yields one output row. Null or empty text
    yields an empty array. Text is not truncated, and other columns are ignored.
    """

    def count_tokens(batch: pa.RecordBatch) -> list:
        deltas, offsets = _build_cached_counter(tokenizer_path).apply(batch["text"])
        running_totals = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=running_totals[1:])
        counts = running_totals[1:] - np.repeat(
            running_totals[offsets[:-1]], np.diff(offsets)
        )
        prefix_tokens = pa.ListArray.from_arrays(offsets, counts)
        return [batch["doc_id"], pc.binary_length(batch["text"]), prefix_tokens]

    schema = "doc_id long, n_bytes long, prefix_tokens array<int>"
    return map_text_batches(docs.select(document_id(), "text"), count_tokens, schema)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if shorter."""
    last_idx = F.least(F.lit(n_chars), F.size(prefix_tokens)).cast("int") - 1
    return F.coalesce(F.get(prefix_tokens, last_idx), F.lit(0)).cast("long")


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(prefix_tokens, F.size(prefix_tokens))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Token counts are not monotonic: a longer prefix can have fewer tokens, so the search cannot
    stop at the first prefix that exceeds the budget.
    """
    max_prefix_length = F.array_max(
        F.transform(
            prefix_tokens, lambda count, i: F.when(count <= budget, i + 1).otherwise(0)
        )
    )
    is_within_budget = total_tokens(prefix_tokens) <= budget
    return F.when(is_within_budget, F.size(prefix_tokens)).otherwise(max_prefix_length)


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(prefix_tokens, budget))


@cache
def _build_cached_counter(tokenizer_path: str) -> ChunkCache:
    counter = PrefixTokenCounter(load_tokenizer(tokenizer_path))
    return ChunkCache(lambda chunks: list(map(counter.steps, chunks)), pa.int16())
