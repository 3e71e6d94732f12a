"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import (
    decontamination,
    html_extraction,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    url_filter,
)
from loanloom.sources.book import read_table
from loanloom.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
SHARD_BYTES = 16 * 2**20
URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_duckdb_sql(name: str) -> str:
    """Load a bundled DuckDB statement, which expects views named after the input tables."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the number of characters within the token limit."""
    counts_df = token_counts.prefix_token_counts(
        read_table(spark, folder, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder),
    )
    prefix_tokens = F.col("prefix_tokens")
    n_tokens = token_counts.total_tokens(prefix_tokens)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_tokens, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards to scratch storage and return their shard assignments."""
    output_path = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_df = sharding.write_shards(
        read_table(spark, folder, "documents"), output_path, SHARD_BYTES
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded_df.select(
        "doc_id",
        "shard",
        (F.length("shard") - 1).alias("depth"),
        n_bytes.alias("n_bytes"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a model trained on labels derived from markup."""
    pages = read_table(spark, folder, "pages")
    model = html_extraction.fit_content_model(html_extraction.label_by_markup(pages))
    texts_df = html_extraction.extract_main_text(pages, model)
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words and its deduplicated text."""
    deduplicated_df = suffix_dedup.deduplicate_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated_df.withColumns(
        {
            "repeated_spans": _format_spans(F.col("repeated_spans"), "start", "end"),
            "has_repeats": F.col("n_repeated_words") > 0,
        }
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    docs = read_table(spark, folder, "documents")
    pieces_df = packing.tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, ``kept`` flag and host evaluation."""
    return quality.evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def document_pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def url_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on keyword labels."""
    pages = read_table(spark, folder, "pages")
    classifier = url_filter.fit_url_classifier(url_filter.label_by_keywords(pages))
    return url_filter.classify_urls(pages, URL_RULES, classifier)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.concat_ws(",", span_strings)
