"""Test sequence packing against a sequential reference, and check that token ids round-trip."""

import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import packing
from loanloom.llm.chunks import load_tokenizer
from loanloom.llm.packing_plan import plan_packing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import make_df


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack items one at a time and return the sorted bin loads."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidates := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    loads = defaultdict(int)
    for placement in plan_packing(Counter(lengths), 30):
        for i in range(placement.end_rank - placement.first_rank):
            bin_offset, slot = divmod(i, placement.per_bin)
            assert (
                loads[placement.first_bin + bin_offset]
                == placement.first_offset + slot * placement.length
            )
            loads[placement.first_bin + bin_offset] += placement.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_for_large_item_counts():
    assert (
        len(plan_packing({n: 10**12 // (n + 99) for n in range(1, 2049)}, 2048))
        < 20_000
    )


def test_token_ids_round_trip_through_packed_sequences(as_if_large):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    capacity = 128
    rows = [*EDGE_CASE_ROWS, (500, "ΟΔΟΣ, It's <|endoftext|>. \u0301a 12.50")]
    rows += [(n, generate_text(n, n)) for n in range(90)]
    tokenizer = load_tokenizer(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, tuple(ids[start : start + capacity])] += 1

    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(rows, "length", "ids"), tokenizer_path, capacity
    )
    packed_df = packing.pack_pieces(
        with_extra_columns(pieces_df, "offset", "number", "per_bin"), capacity
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    def unpack_piece(row):
        ids = struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )
        return row.doc_id, row.piece, row.start, ids

    assert Counter(map(unpack_piece, packed_df.collect())) == expected
    lengths = [len(piece[-1]) for piece in expected.elements()]
    assert sorted(len(ids) // 4 for ids in sequences.values()) == pack_sequentially(
        lengths, capacity
    )


def test_handles_empty_input_and_rejects_invalid_lengths():
    schema = "doc_id long, piece int, length long"
    assert not collect_multiset(packing.pack_pieces(make_df(schema)))
    for length in (None, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            packing.pack_pieces(make_df(schema, [(1, 0, length)]), 8)
