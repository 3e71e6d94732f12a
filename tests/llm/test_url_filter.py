"""Test URL rule matching, and the tree classifier on held-out URLs. All URLs are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanloom.llm import url_features, url_filter
from loanloom.llm.queries import URL_RULES
from tests.llm.corpus import collect_multiset, generate_text, with_extra_columns
from tests.support import make_df

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_url(seed: int) -> str:
    """Generate a URL. Odd seeds produce a URL with one of three spam signals."""
    rng = random.Random(seed)
    host = generate_text(seed, 2).replace(" ", "")
    suffix = rng.choice(["com", "org"])
    query = ""
    if seed % 6 == 1:
        host = f"{rng.getrandbits(48):x}"
    elif seed % 6 == 3:
        suffix = "top"
    elif seed % 6 == 5:
        query = "?a=1&b=2&c=3"
    return f"https://{host}.example.{suffix}/{rng.randrange(999)}{query}"


def test_longest_matching_rule_takes_precedence():
    long_path = "/" + "a/" * 50_000
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://É.example.com/de/?u=x://org": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/\n": ("a.org", "/fr/\n", "org/fr/", "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        f"://planet{long_path}": ("planet", long_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_extra_columns(
        make_df(PAGE_SCHEMA, [(None, url) for url in cases] * 2), "host", "rule"
    )
    classified_df = url_filter.classify_urls(
        pages_df, URL_RULES, url_filter.fit_url_classifier(make_df(LABELLED_URL_SCHEMA))
    )
    assert collect_multiset(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter([*cases.values()] * 2)


def test_classifier_generalizes_to_held_out_urls():
    training_rows = [(generate_url(n), n % 2 == 1) for n in range(900)] + [
        (None, True),
        ("x", None),
    ]
    classifier = url_filter.fit_url_classifier(
        make_df(LABELLED_URL_SCHEMA, training_rows), max_urls=600, trees=4
    )
    held_out = [(n, generate_url(n)) for n in range(1000, 1300)] + [(0, None), (0, "")]
    classified_df = url_filter.classify_urls(
        with_extra_columns(make_df(PAGE_SCHEMA, held_out), "features"), [], classifier
    )
    is_correct = [
        (row.verdict == "block") == row.page_id % 2 for row in classified_df.collect()
    ]
    assert len(is_correct) == 302 and sum(is_correct) >= 290
    assert not collect_multiset(
        url_filter.classify_urls(make_df(PAGE_SCHEMA), URL_RULES, classifier)
    )


def test_keyword_labels_match_whole_words_in_host():
    urls = ["http://big-casino.example/", "http://roads.example/casino"]
    labels_df = url_filter.label_by_keywords(make_df(PAGE_SCHEMA, enumerate(urls)))
    assert collect_multiset(labels_df) == Counter(zip(urls, [True, False]))


def test_entropy_is_measured_in_bits():
    texts_df = make_df("text string", [("",), ("aaaa",), ("aabc",)])
    entropies = texts_df.select(url_features.entropy(F.col("text"))).collect()
    assert [bits for (bits,) in entropies] == pytest.approx([0, 0, 1.5])
