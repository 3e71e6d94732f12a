"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "an ber ché do el fü gi ho in ja ko lu mé no or pa qui re so tu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text. Different seeds rarely share a word sequence."""
    rng = random.Random(seed)
    syllables = (rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


# Null, empty and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, generate_text(9004, 30_000)),
    (9005, generate_text(9005, 80)),
    (9005, generate_text(9005, 80)),
    (9005, generate_text(9006, 80)),
    (None, generate_text(9007, 80)),
    (None, None),
    (-1, "ÉCOLE Straße 日本語\u00a0語 🙂🙂 e\u0301 \ufeffİ"),
]


def make_documents_df(values: Iterable[Sequence], *extra_columns: str) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with the given extra columns."""
    return with_extra_columns(
        make_df("doc_id long, text string", values), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each holding its own name, and repartition into three partitions."""
    return df.select("*", *[F.lit(name).alias(name) for name in names]).repartition(3)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) as a multiset of rows, converting lists to tuples."""
    return Counter(map(_to_hashable, df.select(*columns or "*").collect()))


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
