"""Test sparse suffix array deduplication against a brute-force comparison of all windows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loanloom.llm.suffix_dedup import deduplicate_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


def deduplicate_brute_force(values: list[tuple], window_size: int) -> Counter:
    distinct_rows = sorted(set(values), key=lambda row: (row[0] is None, row[0] or 0))
    words = {
        row: re.findall(r"\S+\s*", row[1] or "", re.ASCII) for row in distinct_rows
    }
    ngram_index = defaultdict(list)
    for row in distinct_rows:
        stripped_words = [word.encode().strip() for word in words[row]]
        for start in range(len(stripped_words) - window_size + 1):
            ngram_index[tuple(stripped_words[start : start + window_size])].append(
                (row, range(start, start + window_size))
            )
    duplicated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for i, (row, window) in enumerate(occurrences):
            duplicated[row].update(window)
            removed[row].update(window if i else ())

    def build_expected_row(row: tuple) -> tuple:
        starts = sorted(
            pos for pos in duplicated[row] if pos - 1 not in duplicated[row]
        )
        ends = sorted(
            pos + 1 for pos in duplicated[row] if pos + 1 not in duplicated[row]
        )
        remaining_words = [
            word for pos, word in enumerate(words[row]) if pos not in removed[row]
        ]
        text = re.match(r"\s*", row[1] or "", re.ASCII)[0] + "".join(remaining_words)
        word_counts = map(len, (words[row], duplicated[row], removed[row]))
        return row[0], *word_counts, tuple(zip(starts, ends)), text

    return Counter(map(build_expected_row, values))


def test_removes_only_duplicate_passages_of_at_least_fifty_words():
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    values = [
        *EDGE_CASE_ROWS,
        (1, f"a {passage} b {short_passage} c"),
        (2, f"d {short_passage} e\n{passage.replace(' ', '  ')}\nf"),
        (3, passage),
        (None, passage),
        (4, "la " * 500),
    ]
    actual = collect_multiset(
        deduplicate_passages(
            make_documents_df(values, "doc", "marks", "head", "n_words")
        )
    )
    assert actual == deduplicate_brute_force(values, 50)
    assert (2, 102, 50, 50, ((51, 101),), f"d {short_passage} e\nf") in actual


@pytest.mark.parametrize("size, block_size", [(9, 4096), (12, 5)])
def test_finds_matches_between_non_adjacent_suffixes(as_if_large, size, block_size):
    rng = random.Random(size)
    values = [
        (n, " ".join(rng.choices("aaabbc", k=rng.randint(0, 70)))) for n in range(60)
    ]
    result_df = deduplicate_passages(make_documents_df(values), size, block_size)
    assert collect_multiset(result_df) == deduplicate_brute_force(values, size)


@pytest.mark.parametrize("values", [[], [(1, None), (2, "too short")]])
def test_corpus_without_a_full_window_is_unchanged(values):
    assert collect_multiset(
        deduplicate_passages(make_documents_df(values))
    ) == deduplicate_brute_force(values, 50)
