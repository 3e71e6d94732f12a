"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest
from xxhash import xxh64_intdigest

from loanloom.llm import popcount_join, simhash
from loanloom.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

ORIGINAL = generate_text(1, 3000)
VALUES = [
    *EDGE_CASE_ROWS,
    *[(n, f"{ORIGINAL} {generate_text(n, 2)}") for n in range(10, 16)],
    (None, ORIGINAL),
    (20, "Two WORDS"),
    (21, "two\twords\n"),
    (22, "É"),
    (23, "é"),
]


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict[int, frozenset]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return groups(fingerprints, edges)


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in VALUES]
    components = group_by_hamming_distance(
        {doc_hash for _, doc_hash in fingerprints}, 3
    )
    return [
        (
            (
                doc_id,
                doc_hash,
                min(
                    other_id
                    for other_id, other_hash in fingerprints
                    if other_hash in components[doc_hash] and other_id is not None
                ),
            )
            if doc_hash != fingerprint(generate_text(9007, 80))
            else (None, doc_hash, None)
        )
        for doc_id, doc_hash in fingerprints
    ]


def test_groups_match_pairwise_comparison(expected):
    result_df = simhash.find_near_duplicates(
        make_documents_df(VALUES, "fingerprint", "group", "key")
    )
    assert collect_multiset(result_df) == Counter(expected)
    assert len({doc_hash for _, doc_hash, component in expected if component == 10}) > 1


def test_deduplication_keeps_one_row_per_group(expected, as_if_large):
    docs_df = make_documents_df(VALUES, "row", "key", "a.b")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # doc_id 9005 has two unrelated texts, so it labels two separate groups.
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(9005,), *{(component,) for _, _, component in expected}]
    )


def test_empty_input_returns_no_groups():
    assert not collect_multiset(simhash.find_near_duplicates(make_documents_df([])))


@pytest.mark.parametrize(
    "distance, segment_bits, cell_size", [(3, 2, 16), (4, 8, 2048), (0, 2, 8)]
)
def test_spanning_edges_preserve_connectivity_in_dense_cells(
    distance, segment_bits, cell_size
):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample(
                range(0, 64, rng.choice([1, 3])), rng.randint(2, 5)
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = make_df("fingerprint long", [(value,) for value in fingerprints])
    with patch.object(popcount_join, "MAX_GRIDS", 16):
        edges = popcount_join.find_spanning_edges(
            fingerprints_df, distance, segment_bits, cell_size
        ).collect()
    assert groups(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_connected_components_handles_long_chains_and_stars():
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 150)]
        + [(-1, -2)]
    )
    labels = connected_components(make_df("a long, b long", edges)).collect()
    assert sorted(Counter(label for _, label in labels).values()) == [2, 50, 61]
