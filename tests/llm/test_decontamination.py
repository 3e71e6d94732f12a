"""Test positional-index decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import pytest

from loanloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import make_df

ITEM_SCHEMA = "item_id long, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
QUESTION = "Which of the 13 words, in this made-up École question, comes last?"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def compute_expected_contamination(
    values: list[tuple], items: list[tuple], ngram_size: int
) -> Counter:
    ngrams = [
        (item_id, words[start : start + ngram_size])
        for item_id, words in (
            (item_id, terms(text)) for item_id, text in items if terms(text)
        )
        for start in range(max(1, len(words) - ngram_size + 1))
    ]
    results = Counter()
    for doc_id, text in values:
        words, hit_positions, matched_ids = terms(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        results[
            doc_id,
            len(words),
            len(hit_positions),
            item_ids,
            20 * len(hit_positions) >= max(1, len(words)),
        ] += 1
    return results


def test_finds_all_ngrams_of_frequent_words(as_if_large):
    rng = random.Random(0)
    parts = ["a ", "A,", "b-", "c\n", "é ", "É "]
    values = [(n, "".join(rng.choices(parts, k=3 * n))) for n in range(40)]
    items = [(n, "".join(rng.choices(parts, k=n))) for n in range(12)]
    items += [items[5], (None, "b b"), (13, None), (14, "unseen a")]
    result_df = find_contamination(
        make_documents_df(values), make_df(ITEM_SCHEMA, items), ContaminationRule(4)
    )
    assert collect_multiset(result_df, *COLUMNS) == compute_expected_contamination(
        values, items, 4
    )


def test_exact_matches_contaminate_and_near_matches_are_only_reported():
    values = [
        *EDGE_CASE_ROWS,
        *[(1, f"{generate_text(1, 247)} {QUESTION}")] * 2,
        (1, f"{generate_text(1, 248)} {QUESTION}"),
        (None, QUESTION.replace("Which", "WHICH!")),
        (2, QUESTION.replace("École", "école")),
        (3, QUESTION.replace("this", "this very long")),
        (4, QUESTION.replace("this", "this very very long")),
    ]
    items = [(10, QUESTION), (9, QUESTION)]
    docs_df = make_documents_df(values, "n_hit", "term", "row", "doc")
    benchmark_df = with_extra_columns(make_df(ITEM_SCHEMA, items), "words")
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_multiset(result_df, *COLUMNS) == compute_expected_contamination(
        values, items, 13
    )
    assert collect_multiset(result_df.filter("size(near_item_ids) = 2"), "doc_id") == {
        (3,): 1
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(docs_df, "doc_id") - collect_multiset(
        clean_df, "doc_id"
    ) == {(1,): 2, (None,): 1}


def test_duplicate_rows_do_not_cause_join_explosion():
    duplicates_df = make_documents_df([(None, QUESTION)] * 30_000)
    result_df = find_contamination(duplicates_df, make_df(ITEM_SCHEMA, [(1, QUESTION)]))
    assert collect_multiset(result_df, "n_hit", "contaminated") == {(13, True): 30_000}


@pytest.mark.parametrize(
    "values, items", [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_has_no_contamination(values, items):
    result_df = find_contamination(
        make_documents_df(values), make_df(ITEM_SCHEMA, items)
    )
    assert collect_multiset(result_df, *COLUMNS) == compute_expected_contamination(
        values, items, 13
    )
