"""A positional inverted index stored as a table, with join-based phrase and proximity search.

Postings are written from their input partitions without a shuffle, so frequent terms do not cause
skew. A search shuffles only the short posting lists of each phrase's two rarest terms, followed
by the postings of the documents where those terms co-occur.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.documents import DOC_KEY_COLUMNS, document_key, text_or_empty
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize

# A term is a run of ASCII alphanumerics and non-ASCII characters. Java uses a lookup table for
# explicitly listed characters, which is three times as fast as testing ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
TERM_PATTERN = f"[^{SEPARATORS}]+"
# For joins, term positions are encoded as one bitmap per block of this many words.
BLOCK_WORDS = 32


def extract_words(text: Column) -> Column:
    """Extract the words of a text, preserving case."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for all-ASCII words."""
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialize one row of ``term``, document key and ``position`` per word in each document.

    Pass a ``vocabulary`` of distinct terms to index only the terms that will be queried.
    """
    words = docs.select(*document_key(), extract_words(text_or_empty()).alias("words"))
    postings = words.select(
        *DOC_KEY_COLUMNS, F.posexplode_outer("words").alias("position", "word")
    )
    postings = postings.select(
        term_of(F.col("word")).alias("term"), *DOC_KEY_COLUMNS, "position"
    )
    if vocabulary is not None:
        postings = lookup_join(postings, vocabulary, "term", "left_semi")
    return materialize(postings.filter(F.isnotnull("position")), "postings")


def search_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of phrases, each given as a unique ``phrase_id`` and its ``terms``.

    Each occurrence of a phrase's rarest term (ties broken by phrase order) anchors a ``start``.
    It matches if every other term is within ``slop`` words of its expected position, and is
    ``exact`` if all terms are at their expected positions. Returns the document key,
    ``phrase_id``, ``start``, ``end`` and ``exact``.
    """
    ranked_terms = _terms_by_rarity(postings, phrases)
    rarest = F.col("terms")[0]
    second = F.coalesce(F.get("terms", 1), F.col("terms")[0])
    probes = ranked_terms.select(
        "phrase_id", rarest.alias("rarest"), second.alias("second")
    )
    probes = materialize(probes, "probes")

    anchors = probes.select("phrase_id", "rarest.*", "second")
    anchor_hits = lookup_join(postings, anchors, "term").select(
        *DOC_KEY_COLUMNS,
        "phrase_id",
        (F.col("position") - F.col("offset")).alias("start"),
        "second.*",
    )
    second_terms = materialize(probes.select("second.term").distinct(), "terms")
    second_postings = lookup_join(postings, second_terms, "term", "left_semi")
    candidates = _intersect_postings(anchor_hits, second_postings, slop).select(
        *DOC_KEY_COLUMNS, "phrase_id", "start"
    )
    candidates = materialize(candidates.distinct(), "candidates")

    candidate_docs = materialize(
        candidates.select(*DOC_KEY_COLUMNS).distinct(), "documents"
    )
    expected = lookup_join(candidates, ranked_terms, "phrase_id").select(
        *candidates.columns,
        (F.col("start") + F.size("terms")).alias("end"),
        F.inline("terms"),
    )
    exact_offset = F.when(F.col("is_in_place"), F.col("offset"))
    length = F.col("end") - F.col("start")
    return (
        _intersect_postings(
            expected, postings.join(candidate_docs, DOC_KEY_COLUMNS, "left_semi"), slop
        )
        .groupBy(*candidates.columns, "end")
        .agg(
            F.collect_set("offset").alias("near"),
            F.collect_set(exact_offset).alias("in_place"),
        )
        .filter(F.size("near") == length)
        .select(
            *candidates.columns, "end", (F.size("in_place") == length).alias("exact")
        )
    )


def _terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Sort each phrase's (``term``, ``offset``) pairs rarest first; drop it if a term is absent."""
    frequencies = materialize(postings.groupBy("term").count(), "frequencies")
    terms = phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    by_rarity = F.transform(
        F.sort_array(F.collect_list(F.struct("count", "offset", "term"))),
        lambda entry: entry.dropFields("count"),
    )
    ranked_terms = (
        lookup_join(terms, frequencies, "term", "left")
        .groupBy("phrase_id")
        .agg(
            by_rarity.alias("terms"), F.bool_and(F.isnotnull("count")).alias("possible")
        )
    )
    return materialize(ranked_terms.filter("possible").drop("possible"), "phrases")


def _intersect_postings(
    expected: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep rows whose ``term`` occurs within ``slop`` of ``start + offset``; add ``is_in_place``.

    Each row joins to one bitmap per block, so repeated terms and duplicate documents add no rows.
    """
    expected_pos = F.col("start") + F.col("offset")
    position = F.col("position")

    def to_bit(pos: Column) -> Column:
        bit_index = F.least(
            pos - F.col("block") * BLOCK_WORDS, F.lit(BLOCK_WORDS)
        ).cast("int")
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.greatest(bit_index, F.lit(0))
        )

    def occurs_within(distance: int) -> Column:
        return (
            F.col("bitmap").bitwiseAND(
                to_bit(expected_pos + distance + 1) - to_bit(expected_pos - distance)
            )
            != 0
        )

    block_postings = postings.withColumn("block", F.floor(position / BLOCK_WORDS))
    bitmaps = block_postings.groupBy(*DOC_KEY_COLUMNS, "term", "block").agg(
        F.bit_or(to_bit(position)).alias("bitmap")
    )
    blocks = F.sequence(
        *[
            F.floor(bound / BLOCK_WORDS)
            for bound in (expected_pos - slop, expected_pos + slop)
        ]
    )
    joined = expected.withColumn("block", F.explode(blocks)).join(
        bitmaps, [*DOC_KEY_COLUMNS, "term", "block"]
    )
    return joined.filter(occurs_within(slop)).withColumn(
        "is_in_place", occurs_within(0)
    )
