"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized as Parquet before the
next one starts, so losing an executor recomputes at most one stage. A stage's output is deleted
once the next is written, so at most two stage outputs are stored at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import decontamination, packing, pii, quality, simhash
from loanloom.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, tokenizer_path
from loanloom.sources.book import read_table
from loanloom.sources.scratch import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` from the masked text."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a training sequence and offset."""
    pieces_df = packing.tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchFolder(spark, name)
        docs = scratch.materialize(stage(spark, docs, sf_dir), "rows")
        if previous_scratch:
            previous_scratch.free()
        previous_scratch = scratch
    return docs
