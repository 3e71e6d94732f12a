"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model is trained on a bounded sample of labelled URLs. Classification uses only the ``url``
column and requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import translate
from loanloom.llm.documents import text_or_empty
from loanloom.llm.url_features import (
    extract_host,
    lexical_features,
    extract_path,
    extract_tld,
)
from loanloom.sources.scratch import materialize

# Hostname keywords typical of gambling, adult, drug, advertising and spam sites.
BLOCKED_WORDS = (
    """ads adserver adult bet bets betting casino escort lottery payday pills poker porn
    slots spam tracker viagra warez xxx""".split()
)

# Prior weight, in URLs, for smoothing each TLD's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 20
# TLDs with fewer URLs are treated as unseen to avoid target leakage.
MIN_SUFFIX_URLS = 5
URLS_PER_TASK = 25_000


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and the per-TLD statistics it uses as features."""

    # None if the training set was empty or contained only one class.
    trees: GBTClassificationModel | None
    block_rate: float
    # Maps each TLD to its block rate and its fraction of the labelled URLs.
    suffixes: Mapping[str, Sequence[float]]

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``url``, ``host`` and ``path`` columns."""
        if self.trees is None:
            return urls_df.withColumn("block_probability", F.lit(self.block_rate))
        scored_df = self.trees.transform(
            urls_df.withColumn("features", self.features())
        )
        block_probability = vector_to_array(F.col("probability"))[1]
        return scored_df.select(
            *urls_df.columns, block_probability.alias("block_probability")
        )

    def features(self) -> Column:
        """Assemble the lexical features and TLD statistics into a feature vector."""
        lexical_cols = lexical_features(
            F.col("url"), F.col("host"), F.col("path")
        ).values()
        known_tld_stats = translate(
            extract_tld(F.col("url")), self.suffixes, "array<double>"
        )
        tld_stats = F.coalesce(known_tld_stats, F.lit([self.block_rate, 0.0]))
        return array_to_vector(F.concat(F.array(*lexical_cols), tld_stats))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the classifier's
    ``block_probability``.

    The longest matching rule applies, with ties going to the first listed. If none matches, a URL
    is blocked when its probability exceeds 0.5. Every input row, including duplicates and null IDs,
    yields one output row. A URL that is null or lacks ``://`` has an empty host and path and falls
    back to the classifier. URLs are not truncated, and other columns are ignored.
    """
    scored_df = classifier.score(_parse_urls(pages, F.col("page_id")))
    matched_rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    prediction = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored_df.withColumn("rule", matched_rule).select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", prediction).alias("verdict"),
        "block_probability",
    )


def fit_url_classifier(
    labelled_df: DataFrame, max_urls: int = 100_000, trees: int = 12, max_depth: int = 4
) -> UrlClassifier:
    """Train on a hash-based sample of at most ``max_urls`` rows of ``url`` and ``blocked``.

    Rows with a null URL or label are dropped, and the rest are deduplicated.
    """
    examples_df = labelled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    )
    sample_df = (
        examples_df.dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "label")
        .limit(max_urls)
    )
    sample_df = _parse_urls(sample_df, F.col("label")).repartition(
        1 + max_urls // URLS_PER_TASK
    )
    sample_df = materialize(sample_df, "labelled-urls")

    tld_counts = (
        sample_df.groupBy(extract_tld(F.col("url")))
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    total_urls = sum(n_urls for _, n_urls, _ in tld_counts)
    block_rate = sum(n_blocked for _, _, n_blocked in tld_counts) / max(total_urls, 1)
    tld_stats = {
        tld: [
            (n_blocked + SUFFIX_PRIOR_URLS * block_rate) / (n_urls + SUFFIX_PRIOR_URLS),
            n_urls / total_urls,
        ]
        for tld, n_urls, n_blocked in tld_counts
        if n_urls >= MIN_SUFFIX_URLS
    }
    baseline = UrlClassifier(None, block_rate, tld_stats)
    if block_rate in (0, 1):
        return baseline
    estimator = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    model = estimator.fit(
        sample_df.select(baseline.features().alias("features"), "label")
    )
    return UrlClassifier(model, block_rate, tld_stats)


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = tuple(BLOCKED_WORDS)
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: blocked if any word in the host is a keyword."""
    host_words = F.split(extract_host(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_words, F.lit(list(keywords))).alias("blocked")
    )


def _parse_urls(df: DataFrame, passthrough_col: Column) -> DataFrame:
    url = text_or_empty("url")
    return df.select(
        passthrough_col,
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Find the longest match by hash lookups on host suffixes, so more rules cost no more per URL."""
    rules_by_host = defaultdict(list)
    for rank, rule in enumerate(
        sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ):
        rules_by_host[rule.host].append({"rank": rank, **rule._asdict()})
    rules_schema = "array<struct<rank int, verdict string, host string, path string>>"
    max_labels = 1 + max((rule.host.count(".") for rule in rules), default=0)
    host_suffixes = F.array(
        *[F.substring_index(host, ".", -n) for n in range(1, max_labels + 1)]
    )
    candidates = F.array_compact(
        F.transform(
            host_suffixes, lambda suffix: translate(suffix, rules_by_host, rules_schema)
        )
    )
    return F.array_min(
        F.filter(F.flatten(candidates), lambda rule: path.startswith(rule["path"]))
    )
