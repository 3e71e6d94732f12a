"""Test that corpus queries expressible in SQL match the DuckDB results exactly."""

import pytest

from loanloom.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_matches_sql, make_df

# Synthetic documents with shared passages. Each row appears up to three times.
OVERLAPPING_ROWS = [
    (
        doc_id,
        f"{generate_text(doc_id, 70)}\n{generate_text(100 + doc_id % 2, 65)}  {generate_text(50 + doc_id, 70)}",
    )
    for doc_id in range(6)
    for _ in range(1 + doc_id % 3)
]
BENCHMARK_ITEMS = [
    (9, generate_text(100, 30).upper()),
    (10, generate_text(101, 5)),
    (None, generate_text(3, 13)),
    (11, None),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_folder")
    path = tmp_path_factory.mktemp("corpus")
    sources = ["https://www.a.example/x", "B.example", None]
    rows = [
        (*row, sources[n % 3])
        for n, row in enumerate([*OVERLAPPING_ROWS, *EDGE_CASE_ROWS])
    ]
    rows += [(200 + n, "buy now", "spam.example") for n in range(40)]
    docs_df = make_df("doc_id long, text string, source string", rows)
    docs_df.write.parquet(f"{path}/documents.parquet")
    make_df("item_id long, text string", BENCHMARK_ITEMS).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_document_quality(spark, folder):
    result_df = queries.quality_verdicts(spark, folder)
    assert_matches_sql(result_df, folder, queries.load_duckdb_sql("quality_verdicts"))


def test_repeated_passages(spark, folder):
    result_df = queries.repeated_passages(spark, folder)
    assert_matches_sql(result_df, folder, queries.load_duckdb_sql("repeated_passages"))


def test_exact_contamination(spark, folder):
    result_df = queries.benchmark_contamination(spark, folder).drop("n_near_items")
    assert_matches_sql(
        result_df, folder, queries.load_duckdb_sql("exact_contamination")
    )
