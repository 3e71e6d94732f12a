"""Benchmark contamination detection for training documents, using a positional index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import null_to_zero
from loanloom.llm.arrays import covered_length
from loanloom.llm.documents import (
    DOC_KEY_COLUMNS,
    document_id,
    document_key,
    text_or_empty,
    row_struct,
)
from loanloom.llm.positional_index import (
    build_postings,
    search_phrases,
    term_of,
    extract_words,
)
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that define benchmark contamination."""

    # N-gram size in words. A shorter benchmark item is treated as a single n-gram.
    window_words: int = 13
    # A document is contaminated if matching n-grams cover at least this percentage of its words.
    min_hit_percent: int = 5
    # Maximum word displacement for proximity matches, which are reported but not counted as hits.
    slop: int = 2

    def is_broken(self, n_hit: Column, n_words: Column) -> Column:
        """Check whether ``n_hit`` matched words out of ``n_words`` reach the threshold."""
        return (n_hit > 0) & (100 * n_hit >= self.min_hit_percent * n_words)


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Match documents to benchmark items (``item_id``, ``text``), ignoring case and punctuation.

    Returns each row's ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact n-gram matches),
    ``item_ids`` (items with exact matches, sorted as strings), ``near_item_ids`` (items with only
    proximity matches) and ``contaminated``.

    There is one output row per input row, including duplicates and rows with a null id. Null or
    empty text on either side has no words. Duplicate items count once; an item with a null id
    contributes to ``n_hit`` but is not listed. Long texts are not truncated, and other columns
    are ignored.
    """
    n_hit = null_to_zero("n_hit")
    n_words = F.col("n_words")
    word_counts_df = docs.select(
        document_id(), *document_key(), _count_words("text").alias("n_words")
    )
    return word_counts_df.join(
        _find_benchmark_matches(docs, benchmark_df, rule), DOC_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        n_words,
        n_hit.alias("n_hit"),
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("item_ids", "near_item_ids")
        ],
        rule.is_broken(n_hit, n_words).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    joined_df = docs.select(*document_key(), row_struct()).join(
        _find_benchmark_matches(docs, benchmark_df, rule), DOC_KEY_COLUMNS, "left"
    )
    return joined_df.filter(
        ~rule.is_broken(null_to_zero("n_hit"), _count_words("row.text"))
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document with at least one exact or proximity match."""
    ngrams_df = _build_benchmark_ngrams(benchmark_df, rule.window_words)
    vocabulary_df = materialize(
        ngrams_df.select(F.explode("terms").alias("term")).distinct(), "terms"
    )
    matches_df = search_phrases(
        build_postings(docs, vocabulary_df), ngrams_df, rule.slop
    )

    is_exact = F.col("exact")
    exact_item_ids = F.collect_set(F.when(is_exact, F.col("item_id")))
    hits_df = (
        lookup_join(
            materialize(matches_df, "matches"), ngrams_df.drop("terms"), "phrase_id"
        )
        .withColumn("item_id", F.explode_outer("item_ids"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            covered_length(
                F.collect_set(F.when(is_exact, F.struct("start", "end")))
            ).alias("n_hit"),
            F.sort_array(exact_item_ids).alias("item_ids"),
            F.sort_array(
                F.array_except(F.collect_set("item_id"), exact_item_ids)
            ).alias("near_item_ids"),
        )
    )
    return materialize(hits_df, "hits")


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram's ``phrase_id``, ``terms`` and the ``item_ids`` containing it."""
    words = F.transform(extract_words(text_or_empty()), term_of).alias("words")
    items_df = benchmark_df.select(F.col("item_id").cast("string"), words).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - ngram_size + 1)
    )
    ngrams_df = (
        items_df.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), ngram_size).alias("terms"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return materialize(
        ngrams_df.withColumn("phrase_id", F.monotonically_increasing_id()), "windows"
    )


def _count_words(column: str) -> Column:
    return F.size(extract_words(text_or_empty(column))).cast("long")
