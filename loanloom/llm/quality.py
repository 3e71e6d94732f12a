"""Rule-based quality filtering at the document and host level.

Two failures out of three documents is weaker evidence against a host than two thousand out of
three thousand, so host failure rates are shrunk towards a beta prior fitted across all hosts.
Signals are computed per row, and evaluation shuffles only per-host counts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import covered_length, let
from loanloom.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    document_id,
    document_key,
    text_or_empty,
    row_struct,
)
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Extracts the host from a source given as either a hostname or a URL.
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT = 2.0
MAX_PRIOR_WEIGHT = 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2, 15)
    max_host_failure_rate: float = 0.5
    # Rejection also requires a rate this many posterior standard deviations above the prior mean.
    host_confidence: float = 2.0


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, with an effective sample size of ``weight`` documents."""

    mean: float
    weight: float


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality signals, host evaluation and ``kept`` flag.

    A document is kept if it passes all rules and its host, parsed from ``source``, is not rejected.
    Every input row, including duplicates and null IDs, yields one output row and counts towards
    its host. Null or empty text has no words and fails; thresholds are inclusive. Rows without a
    source are evaluated on text alone. Text is not truncated, and other columns are ignored.
    """
    return _apply_quality_rules(docs, [document_id()], rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    key = [*document_key(), F.xxhash64(text_or_empty("source")).alias("source_hash")]
    rejected_df = _apply_quality_rules(docs, key, rules).filter(~F.col("kept"))
    keyed_df = docs.select(*key, row_struct())
    return keyed_df.join(
        rejected_df, [*DOC_KEY_COLUMNS, "source_hash"], "left_anti"
    ).select("row.*")


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed failure rate and rejection flag from ``host`` and ``failed``.

    Rejection requires a rate credibly above the prior mean, so a uniformly low-quality corpus
    does not lose its good documents as well.
    """
    host_counts = checked_df.filter(F.isnotnull("host")).groupBy("host")
    host_counts = materialize(
        host_counts.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        ),
        "hosts",
    )
    prior = fit_beta_prior(host_counts)
    posterior_weight = F.col("documents") + prior.weight
    rate = (F.col("failures") + prior.mean * prior.weight) / posterior_weight
    margin = rules.host_confidence * F.sqrt(rate * (1 - rate) / (posterior_weight + 1))
    is_rejected = (rate > rules.max_host_failure_rate) & (rate - margin > prior.mean)
    return host_counts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``documents`` and ``failures`` by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. Sampling variance
    is subtracted from the observed variance to estimate the true between-host variance.
    """
    rate = F.col("failures") / F.col("documents")
    moments_df = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, sampling_noise = moments_df.first()
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_WEIGHT)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / max(correlation, 1 / (1 + MAX_PRIOR_WEIGHT)) - 1
    return BetaPrior(mean, max(weight, MIN_PRIOR_WEIGHT))


def compute_quality_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules."""

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words, lambda words: let(lines, lambda lines: build_signals(words, lines))
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_cols: list[Column], rules: QualityRules
) -> DataFrame:
    host = F.nullif(
        F.regexp_extract(F.lower(F.trim(text_or_empty("source"))), HOST_PATTERN, 1),
        F.lit(""),
    )
    signals_df = docs.select(
        *passthrough_cols,
        F.inline(F.array(compute_quality_signals(text_or_empty()))),
        host.alias("host"),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    min_mean_length, max_mean_length = rules.mean_word_length
    failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
        | ~F.col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        )
    )
    checked_df = materialize(signals_df, "signals")
    checked_df = checked_df.withColumns({"base_failed": base_failed, "failed": failed})

    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup_join(
        checked_df, evaluate_hosts(checked_df, rules), "host", "left"
    ).select(
        *checked_df.columns,
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        (~F.col("failed") & ~is_rejected).alias("kept"),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams, prefiltering by a cheap hash before comparing text."""
    low_bits_mask = 2**32 - 1

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def get_text_and_span(packed: Column) -> Column:
        start = packed.bitwiseAND(low_bits_mask).cast("int")
        span = F.struct(start.alias("start"), (start + WINDOW_WORDS).alias("end"))
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), span.alias("span")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = F.transform(
        _find_duplicates_by_key(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        get_text_and_span,
    )
    duplicates = _find_duplicates_by_key(
        candidates, lambda candidate: candidate["text"]
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, covered_length(duplicates["span"])
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements with a duplicate key. Elements must sort primarily by that key."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), find_adjacent_duplicates)
