"""URL parsing and lexical features that do not require fetching the page."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def extract_tld(url: Column) -> Column:
    """Extract the top-level domain (the host's last label), excluding any port."""
    return F.substring_index(F.substring_index(extract_host(url), ".", -1), ":", 1)


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for empty text."""

    def compute_probability(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    probabilities = F.transform(
        F.array_remove(F.array_distinct(F.split(text, "")), ""), compute_probability
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features, keyed by feature name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return F.round(
            count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1)), 2
        )

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": F.round(entropy(url), 2),
        "host_entropy": F.round(entropy(host), 2),
        "parameters": count_matches(
            F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
        "extension_length": F.length(F.regexp_extract(path, r"\.(\w+)\z", 1)),
    }
