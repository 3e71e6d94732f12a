"""Exact passage deduplication with a word-level sparse suffix array.

Each window of ``min_words`` words selects an anchor position, its minimiser, based on content
alone, so identical windows select the same anchor. Only suffixes starting at an anchor are kept,
about one in eighteen. Each suffix has a ``head`` (its first words) and a ``reach`` (the left and
right context covered by the windows that selected it).

1. Sort the suffixes by head and reach fingerprints and compare adjacent entries. Most have a
   unique head, and most of the rest match across their entire reach.
2. Where reaches differ, a match ends nearby. Only in that case are the words fetched (once per
   distinct reach) and sorted, and the matches extended left and right word by word.

Two suffixes can match without being adjacent in either sort direction, so extension considers
entire runs of adjacent suffixes. The result is equivalent to an all-pairs comparison of windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import enumerate_parts, map_group_batches, map_text_batches
from loanloom.llm.documents import DOC_KEY_COLUMNS, document_id, document_key
from loanloom.llm.word_hashes import WordHashes
from loanloom.operators.frames import union_all
from loanloom.operators.joins import lookup_join
from loanloom.operators.windows import SLICES_PER_TASK, SlicedWindow
from loanloom.session import shuffle_partitions
from loanloom.sources.scratch import materialize

SUFFIX_COLUMNS = ["reach", *DOC_KEY_COLUMNS, "at", "left", "right"]
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, block_size: int = 4096
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, keeping the first occurrence.

    Returns ``doc_id``, ``n_words``, ``n_repeated_words`` (all occurrences), ``n_removed_words``
    (all but the first), ``repeated_spans`` (zero-based word offsets, end exclusive) and the
    remaining ``text``. Words are split on ASCII whitespace and must match exactly. Repeats within
    a document also count. Occurrences are ordered by document ID (nulls last), then by position.
    ``block_size`` limits how many suffixes are extended together and does not affect the result.

    Every input row yields one output row. Rows with the same ID and text count as one document, not
    as repeats. Null text is treated as empty, text is not truncated, and other columns are ignored.
    """
    texts_df = docs.select(document_id(), *document_key(), "text")
    pairs_df = materialize(
        _pair_adjacent_suffixes(_build_sparse_suffixes(texts_df, min_words)),
        "neighbours",
    )
    passages_df = _fetch_passages(texts_df, _select_variants(pairs_df, block_size))
    matches_df = union_all(
        [_find_full_matches(pairs_df), _find_extended_matches(passages_df, min_words)]
    )
    doc_matches_df = matches_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end", "seen_before")).alias("marks")
    )
    schema = """doc_id long, n_words long, n_repeated_words long, n_removed_words long,
        repeated_spans array<struct<start long, end long>>, text string"""
    return map_text_batches(
        texts_df.join(doc_matches_df, DOC_KEY_COLUMNS, "left"),
        _deduplicate_batch,
        schema,
    )


def _build_sparse_suffixes(texts_df: DataFrame, min_words: int) -> DataFrame:
    head_words = max(1, min_words // 3)

    def select_suffixes(batch: pa.RecordBatch) -> list:
        hashes = WordHashes(batch["text"])
        row_idx, start = enumerate_parts(
            np.maximum(np.diff(hashes.offsets) - min_words + 1, 0)
        )
        window_starts = hashes.offsets[row_idx] + start
        minimisers = hashes.minimisers(window_starts, min_words, head_words)
        first = np.flatnonzero(np.diff(minimisers, prepend=-1))
        last = np.flatnonzero(np.diff(minimisers, append=-1))
        row_idx, anchor, start, end = (
            row_idx[first],
            minimisers[first],
            window_starts[first],
            window_starts[last] + min_words,
        )
        return [
            hashes.fingerprints(anchor, anchor + head_words),
            hashes.fingerprints(start, end),
            *(batch[name].take(row_idx) for name in DOC_KEY_COLUMNS),
            anchor - hashes.offsets[row_idx],
            anchor - start,
            end - anchor,
        ]

    schema = (
        "head long, reach long, doc long, text_hash long, at int, left int, right int"
    )
    return materialize(map_text_batches(texts_df, select_suffixes, schema), "suffixes")


def _pair_adjacent_suffixes(suffixes_df: DataFrame) -> DataFrame:
    """Pair each ``suffix`` with the ``previous`` one in sort order that has the same ``head``.

    The array is split into even slices to avoid skew: a head found in every document spans many tasks.
    """
    n_slices = SLICES_PER_TASK * shuffle_partitions(suffixes_df.sparkSession)
    window = SlicedWindow.over(
        suffixes_df,
        ["reach", *DOC_KEY_COLUMNS, "at"],
        group_by=["head"],
        slices=n_slices,
    )
    return (
        window.with_previous("previous", F.struct(*SUFFIX_COLUMNS))
        .result()
        .select("head", F.struct(*SUFFIX_COLUMNS).alias("suffix"), "previous")
        .filter(F.col("suffix") != F.col("previous"))
    )


def _find_full_matches(pairs_df: DataFrame) -> DataFrame:
    def build_span(suffix: Column, seen_before: bool) -> Column:
        return F.struct(
            *(suffix[name].alias(name) for name in DOC_KEY_COLUMNS),
            (suffix["at"] - suffix["left"]).alias("start"),
            (suffix["at"] + suffix["right"]).alias("end"),
            F.lit(seen_before).alias("seen_before"),
        )

    spans = F.array(
        build_span(F.col("previous"), False), build_span(F.col("suffix"), True)
    )
    return pairs_df.filter("suffix.reach = previous.reach").select(F.inline(spans))


def _select_variants(pairs_df: DataFrame, block_size: int) -> DataFrame:
    """For heads with multiple reaches, select the first suffix per reach and assign it to a block."""
    reach_differs = F.col("suffix.reach") != F.col("previous.reach")
    heads_df = (
        pairs_df.groupBy("head")
        .agg(
            F.min("previous").alias("suffix"), F.count_if(reach_differs).alias("others")
        )
        .filter("others > 0")
        .select(
            "head", "suffix", F.ceil((F.col("others") + 1) / block_size).alias("blocks")
        )
    )
    heads_df = materialize(heads_df, "heads")
    other_variants_df = lookup_join(
        pairs_df.filter(reach_differs).drop("previous"), heads_df.drop("suffix"), "head"
    )
    block_id = F.xxhash64("head", F.pmod(F.xxhash64("suffix.reach"), F.col("blocks")))
    return heads_df.unionByName(other_variants_df).select(
        "suffix.*", block_id.alias("block"), (F.col("blocks") > 1).alias("is_split")
    )


def _fetch_passages(texts_df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Fetch the words in each variant's reach, deduplicated so duplicate rows do not self-match."""
    fields = ["block", "is_split", "at", "left", "right"]

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = [
            text.split() for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        row_idx = batch["wanted"].value_parent_indices()
        variants = batch["wanted"].flatten()
        bounds = zip(
            row_idx.to_pylist(),
            *(variants.field(name).to_pylist() for name in fields[2:]),
        )
        passages = [
            b" ".join(words[i][position - left : position + right])
            for i, position, left, right in bounds
        ]
        return [
            *(batch[name].take(row_idx) for name in DOC_KEY_COLUMNS),
            *variants.flatten(),
            passages,
        ]

    doc_variants_df = variants_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )
    schema = """doc long, text_hash long, block long, is_split boolean,
        at int, left int, right int, passage binary"""
    return map_text_batches(
        texts_df.join(doc_variants_df, DOC_KEY_COLUMNS), extract_passages, schema
    ).distinct()


def _find_extended_matches(passages_df: DataFrame, min_words: int) -> DataFrame:
    """Find duplicate word windows among the variants.

    When a head spans multiple blocks, the first occurrence of a window in each block is compared
    across blocks by fingerprint.
    """
    schema = """doc long, text_hash long, start int, end int,
        seen_before boolean, repeated boolean, fingerprint long"""
    spans_df = map_group_batches(
        passages_df,
        "block",
        partial(_extend_matches, min_words),
        schema,
        [*DOC_KEY_COLUMNS, "at"],
    )
    fingerprint_window = Window.partitionBy("fingerprint").orderBy(
        *DOC_KEY_COLUMNS, "start"
    )
    cross_block_df = (
        spans_df.filter(F.isnotnull("fingerprint"))
        .withColumn("seen_before", F.row_number().over(fingerprint_window) > 1)
        .withColumn("seen_later", F.isnotnull(F.lead("start").over(fingerprint_window)))
        .filter("repeated OR seen_before OR seen_later")
    )
    match_dfs = [spans_df.filter(F.isnull("fingerprint")), cross_block_df]
    return union_all(
        df.select(*DOC_KEY_COLUMNS, "start", "end", "seen_before") for df in match_dfs
    )


def _extend_matches(min_words: int, batch: pa.RecordBatch) -> list:
    """Find duplicate windows by matching the words to the left and right of each anchor."""
    hashes = WordHashes(batch["passage"])
    block_id, position, left, right = (
        batch[name].to_numpy() for name in ("block", "at", "left", "right")
    )
    anchor = hashes.offsets[:-1] + left
    left_run_ids = _label_common_prefix_runs(
        hashes.words, block_id, anchor - 1, left, direction=-1
    )
    right_run_ids = _label_common_prefix_runs(
        hashes.words, block_id, anchor, right, direction=1
    )

    row_idx, offset = enumerate_parts(left + right - min_words + 1)
    n_before = left[row_idx] - offset
    match_key = np.ravel_multi_index(
        (
            n_before,
            left_run_ids[row_idx, n_before],
            right_run_ids[row_idx, min_words - n_before],
        ),
        (min_words, len(batch), len(batch)),
    )
    _, first_idx, inverse, counts = np.unique(match_key, True, True, True)
    seen_before = first_idx[inverse] != np.arange(len(row_idx))
    is_repeated = counts[inverse] > 1
    needs_cross_block_check = (
        batch["is_split"].to_numpy(zero_copy_only=False)[row_idx] & ~seen_before
    )

    keep_mask = is_repeated | needs_cross_block_check
    row_idx, n_before = row_idx[keep_mask], n_before[keep_mask]
    fingerprints = hashes.fingerprints(
        anchor[row_idx] - n_before, anchor[row_idx] - n_before + min_words
    )
    return [
        *(batch[name].take(row_idx) for name in DOC_KEY_COLUMNS),
        position[row_idx] - n_before,
        position[row_idx] - n_before + min_words,
        seen_before[keep_mask],
        is_repeated[keep_mask],
        pa.array(fingerprints, mask=~needs_cross_block_check[keep_mask]),
    ]


def _label_common_prefix_runs(
    words: np.ndarray,
    block_id: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Sort the word sequences read from each start position and label runs with a common prefix.

    Two rows have the same run ID in column ``n`` if they share a block and their first ``n`` words.
    """
    row_idx, offset = enumerate_parts(length)
    context = np.zeros((len(start), 1 + length.max()), np.uint64)
    context[:, 0] = block_id.view(np.uint64)
    context[row_idx, 1 + offset] = words[start[row_idx] + direction * offset]

    order = np.lexsort(context.T[::-1])
    has_diverged = np.logical_or.accumulate(
        context[order[1:]] != context[order[:-1]], axis=1
    )
    run_ids = np.zeros(context.shape, np.int64)
    run_ids[order[1:]] = np.cumsum(has_diverged, axis=0)
    return run_ids


def _deduplicate_batch(batch: pa.RecordBatch) -> list:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    results = map(_deduplicate_text, texts, batch["marks"].to_pylist())
    return [batch["doc_id"], *map(list, zip(*results))]


def _deduplicate_text(text: bytes, marks: list[dict] | None) -> tuple:
    """Remove the words in spans flagged ``seen_before``, along with their trailing whitespace."""
    is_space = IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    repeated_spans = _merge_spans(marks or [])
    removed_spans = _merge_spans([mark for mark in marks or [] if mark["seen_before"]])
    boundaries = [
        0,
        *(word_starts[word_idx] for span in removed_spans for word_idx in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    word_counts = [
        sum(end - start for start, end in spans)
        for spans in (repeated_spans, removed_spans)
    ]
    return len(word_starts) - 1, *word_counts, repeated_spans, remaining_text


def _merge_spans(marks: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted((mark["start"], mark["end"]) for mark in marks):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
