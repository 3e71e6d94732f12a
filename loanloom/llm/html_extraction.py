"""Web page main-text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often each token kind appears in the
content of labelled pages. The content is the contiguous token span with the highest total score.
Training shuffles only counts, and extraction needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import map_text_batches
from loanloom.llm.html_tokens import Token, tokenize

# Prior probability that a token is content, by zone: inside or outside the page's semantic
# content markup, or in a page with no such markup.
PRIOR_SHARES = {"inside": 0.999, "outside": 0.001, "unmarked": 0.6}
PRIOR_TOKENS = 2
# Probability floor for unmarked pages, so no single tag outweighs a sentence, however rare that
# tag is in content.
MIN_UNMARKED_SHARE = 0.1
# Cap the vocabulary because pages can use custom tags. Less frequent kinds fall back to the prior.
MAX_KINDS = 10_000


@dataclass(frozen=True)
class ContentModel:
    """The probability that a token is content, by zone and token kind."""

    shares: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def weight(self, zone: str, kind: str) -> float:
        """Return a token's score: the content probability for a word, or its log for a tag."""
        probability = self.shares.get((zone, kind)) or PRIOR_SHARES[zone]
        if not kind.startswith("<"):
            return probability
        return math.log(
            max(probability, MIN_UNMARKED_SHARE) if zone == "unmarked" else probability
        )

    def main_text(self, html: str) -> str:
        """Return the top-scoring span's text, with block breaks and whitespace as single spaces."""
        tokens = tokenize(html)
        zoned_tokens = zip(_assign_zones(tokens), tokens)
        start, end = max_sum_subarray(
            token.size * self.weight(zone, token.kind) for zone, token in zoned_tokens
        )
        return " ".join("".join(token.text for token in tokens[start:end]).split())


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``.

    Text in scripts, styles, forms and elements marked up as menus, ads, notices or comments is
    excluded. There is one output row per input row, including duplicates and rows with a null id
    or url. A page that is null or has no words yields empty text, malformed markup is parsed on a
    best-effort basis, and ties go to the first span. Long pages are not truncated, and other
    columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts = list(map(model.main_text, batch["html"].to_pylist()))
        return [batch["page_id"], batch["url"], texts]

    input_df = pages_df.select("page_id", "url", "html")
    return map_text_batches(
        input_df, extract_batch, "page_id long, url string, text string", text="html"
    )


def fit_content_model(labelled_df: DataFrame) -> ContentModel:
    """Fit a model on ``html`` rows labelled with the span [``content_start``, ``content_end``).

    Each page is also counted as unmarked, so the model covers pages without content markup. Rows
    with a null label are skipped; if no rows remain, the model keeps its priors.
    """

    def count_tokens(batch: pa.RecordBatch) -> list:
        counts = Counter()
        for html, start, end in zip(*batch.to_pydict().values()):
            tokens = tokenize(html)
            for token_zone, token in zip(_assign_zones(tokens), tokens):
                for zone in {token_zone, "unmarked"}:
                    counts[
                        zone, token.kind, start <= token.position < end
                    ] += token.size
        return [*([key[i] for key in counts] for i in range(3)), list(counts.values())]

    training_df = labelled_df.select("html", "content_start", "content_end").dropna()
    schema = "zone string, kind string, content boolean, n long"
    counts_df = map_text_batches(training_df, count_tokens, schema, text="html")
    totals_df = counts_df.groupBy("zone", "kind").agg(
        F.sum(F.col("n") * F.col("content").cast("int")), F.sum("n").alias("n")
    )
    probabilities = {
        (zone, kind): (n_content + PRIOR_TOKENS * PRIOR_SHARES[zone])
        / (n_total + PRIOR_TOKENS)
        for zone, kind, n_content, n_total in totals_df.orderBy(
            F.desc("n"), "zone", "kind"
        ).take(MAX_KINDS)
    }
    return ContentModel(probabilities)


def label_by_markup(pages_df: DataFrame, sample_size: int = 5000) -> DataFrame:
    """Derive training labels from pages that mark their content with ``<article>`` or ``<main>``.

    Samples approximately ``sample_size`` pages by hashing their id and url.
    """

    def label_batch(batch: pa.RecordBatch) -> list:
        tokenized_pages = map(tokenize, batch["html"].to_pylist())
        marked_offsets = [
            [token.position for token in page if token.marked]
            for page in tokenized_pages
        ]
        starts = [offsets[0] if offsets else None for offsets in marked_offsets]
        return [
            batch["html"],
            starts,
            [offsets[-1] + 1 if offsets else None for offsets in marked_offsets],
        ]

    hash_bucket = F.pmod(F.xxhash64("page_id", "url"), max(pages_df.count(), 1))
    sample_df = pages_df.filter(hash_bucket < sample_size).select("html")
    schema = "html string, content_start long, content_end long"
    return map_text_batches(sample_df, label_batch, schema, text="html").dropna()


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, empty if no score is positive."""
    max_sum = 0.0
    bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, end
        elif current_sum > max_sum:
            max_sum, bounds = current_sum, (start, end)
    return bounds


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    if any(token.marked and token.text.strip() for token in tokens):
        return ["inside" if token.marked else "outside" for token in tokens]
    return ["unmarked"] * len(tokens)
