"""Test the end-to-end pipeline and the named queries' hash digests on a synthetic corpus."""

import struct
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

import corpus_pipeline
from loanloom.llm import queries
from loanloom.llm.chunks import load_tokenizer
from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [
    (1, generate_text(1, 200)),
    (1, generate_text(1, 200)),
    (2, generate_text(1, 200).replace(" ", "\t")),
    (3, "too short"),
    (4, None),
    (5, f"{generate_text(5, 100)} {generate_text(99, 20)}"),
    (6, f"jo@example.org 192.0.2.1 {generate_text(6, 100)}"),
    (None, generate_text(7, 100)),
]


def write_corpus(folder, rows) -> str:
    docs_df = make_df(
        SCHEMA, [(doc_id, text, None, None, None) for doc_id, text in rows]
    )
    with_extra_columns(docs_df, "row", "kept", "length").write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = make_df(
        "item_id long, text string",
        [(9, generate_text(99, 20)), (10, generate_text(99, 14))],
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS)


def test_pipeline_applies_all_stages(spark, folder):
    tokenizer = load_tokenizer(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text in [
        TEXTS[0],
        TEXTS[-1],
        (6, f"[EMAIL] [IP] {generate_text(6, 100)}"),
    ]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        expected[doc_id, packed_ids, zlib.crc32(packed_ids)] += 1
    assert (
        collect_multiset(
            corpus_pipeline.run(spark, folder), "doc_id", "ids", "ids_crc32"
        )
        == expected
    )


def test_handles_empty_corpus_and_keeps_only_final_checkpoint(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert not collect_multiset(corpus_pipeline.run(spark, write_corpus(tmp_path, [])))
    remaining_names = " ".join(
        path.name for path in set(checkpoint_dir.iterdir()) - existing_paths
    )
    assert [name for name, _ in corpus_pipeline.STAGES if name in remaining_names] == [
        "best_fit_packing"
    ]


def test_pii_spans_are_serialized_and_hashed(spark, folder):
    actual = collect_multiset(queries.document_pii_spans(spark, folder))
    serialized_spans = "email:0:14,ip:15:24"
    assert (
        6,
        1,
        1,
        0,
        0,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    ) in actual
    assert (4, 0, 0, 0, 0, sha256().hexdigest(), "") in actual


def test_matched_item_ids_are_hashed_in_lexicographic_order(spark, folder):
    actual = collect_multiset(queries.benchmark_contamination(spark, folder))
    assert (5, 120, 20, 2, sha256(b"10,9").hexdigest(), True, 0) in actual
    assert (4, 0, 0, 0, sha256().hexdigest(), False, 0) in actual


def test_fingerprints_have_sixteen_hexadecimal_digits(spark, folder):
    assert (4, "0" * 16, 4) in collect_multiset(
        queries.near_duplicate_groups(spark, folder)
    )
