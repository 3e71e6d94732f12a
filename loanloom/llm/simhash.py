"""Near-duplicate document detection with SimHash (Charikar, 2002).

Clustering reads the text once and never shuffles it. Fingerprints are deduplicated before the
similarity search, so exact duplicates do not add to its cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanloom.llm.batches import map_text_batches
from loanloom.llm.components import connected_components, relabel
from loanloom.llm.documents import (
    DOC_KEY_COLUMNS,
    document_id,
    document_key,
    row_struct,
)
from loanloom.llm.popcount_join import FINGERPRINT_BITS, find_spanning_edges
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize

HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its smallest document ID (null if all its IDs are null).

    Every input row, including duplicates, yields one output row. Text that is null or has no words
    gets fingerprint 0 and is linked normally. Text is not truncated, and other columns are ignored.
    """
    clustered_df = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    component_ids_df = clustered_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(clustered_df, component_ids_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest ID is kept, with nulls last and ties broken by text hash. Duplicate
    rows are kept only once.
    """
    clustered_df = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    canonical_keys_df = (
        clustered_df.groupBy("group").agg(F.min("key").alias("key")).select("key.*")
    )
    keyed_df = docs.select(*document_key(), row_struct())
    return (
        keyed_df.dropDuplicates(DOC_KEY_COLUMNS)
        .join(canonical_keys_df, DOC_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and component label (``group``)."""

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return [
            batch["doc_id"],
            batch["key"],
            [simhash(text, shingle_words) for text in texts],
        ]

    texts_df = docs.select(
        document_id(), F.struct(*document_key()).alias("key"), "text"
    )
    schema = "doc_id long, key struct<doc long, text_hash long>, fingerprint long"
    fingerprints_df = materialize(
        map_text_batches(texts_df, compute_fingerprints, schema), "fingerprints"
    )
    labels = connected_components(find_spanning_edges(fingerprints_df, max_distance))
    return relabel(
        fingerprints_df.withColumn("group", F.col("fingerprint")), "group", labels
    )
