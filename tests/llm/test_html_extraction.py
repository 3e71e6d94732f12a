"""Test main-text extraction on hand-written pages and held-out pages without semantic markup."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm import html_extraction as extraction
from tests.llm.corpus import collect_multiset, generate_text, with_extra_columns
from tests.support import make_df

SCHEMA = "page_id long, url string, html string"


def generate_page(seed: int, wrapper_tag: str) -> tuple[str, str]:
    """Return (html, main text) for a synthetic page whose boilerplate has no identifying markup."""
    rng = random.Random(seed)
    paragraphs = [
        generate_text(seed * 10 + n, rng.randint(8, 60))
        for n in range(rng.randint(2, 6))
    ]
    links = "".join(
        f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(6)
    )
    boilerplate = f"<div><span>{generate_text(seed, 4)}</span></div>"
    content = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    body = f"{boilerplate}<ul>{links}</ul><{wrapper_tag}>{content}</{wrapper_tag}><ul>{links}</ul>{boilerplate}"
    return f"<html><body>{body}</body></html>", " ".join(paragraphs)


@pytest.fixture(scope="module")
def model() -> extraction.ContentModel:
    pages_df = make_df(
        SCHEMA, [(n, None, generate_page(n, "article")[0]) for n in range(60)]
    )
    return extraction.fit_content_model(extraction.label_by_markup(pages_df))


def test_trained_model_extracts_content_without_semantic_markup(model):
    held_out = [generate_page(seed, "div") for seed in range(100, 200)]
    assert sum(model.main_text(html) == text for html, text in held_out) >= 98
    assert (
        model.weight("unmarked", "word") > model.weight("unmarked", "linked word") > 0
    )
    assert 0 > model.weight("unmarked", "<p>") > model.weight("unmarked", "<li>")


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><h1>A</h1><p>b<b>c</b> &amp;lt;\n d<br>e</article>x",
            "A bc &lt; d e",
        ),
        (
            '<title>t</title><script>s="</p>"</script><main>a<style>p{}</style> b</main>',
            "a b",
        ),
        (
            '<article>a<div class="ad-slot">buy</div><!-- <p>c -->b<form>f</form></article>',
            "a b",
        ),
        ('<main><p>a</p><div id="comments"><article>c c c</article></div></main>', "a"),
        (
            "<header>site</header><article><header><h1>T</h1>by me</header>a</article>",
            "T a",
        ),
        (
            '<div class="cookie notice">we use cookies</div><div class="has-sidebar">a</div>',
            "a",
        ),
        ('<article><p class="promo">buy<p title="a>b">1 < 2</article>', "1 < 2"),
        ("<form><nav>menu</nav><article>wrapped</article></form>", "wrapped"),
        ("<nav>menu</nav><aside>side</aside><footer>foot</footer>", ""),
        ("plain text", "plain text"),
        ("<p>cut off <a href='x", "cut off"),
        ("<article>" + "<div>" * 20_000 + "deep <<< " + "</b>" * 20_000, "deep <<<"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_only_article_text(model, html, text):
    assert model.main_text(html) == text


@pytest.mark.parametrize(
    "layout, text",
    [
        (
            "<main><article><h1>T</h1>{short}</article><div>{long}</div></main>",
            "T {short}",
        ),
        ("<article>{long}</article><article><h1>T</h1>{short}</article>", "T {short}"),
        (
            "<main><h2>T</h2><article>{long}</article><article>{short}</article></main>",
            "T {long}",
        ),
        (
            "<main><h1>T</h1><article>{short}</article><p>{long}</main>",
            "T {short} {long}",
        ),
        ("<article><h1>T</h1><main>{short}</main></article>", "T {short}"),
    ],
)
def test_excludes_unlabeled_teasers_and_comments(model, layout, text):
    parts = {"short": generate_text(1, 60), "long": generate_text(2, 200)}
    assert model.main_text(layout.format(**parts)) == text.format(**parts)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    indices = range(len(scores) + 1)
    max_sum = max(sum(scores[start:end]) for start in indices for end in indices)
    assert sum(scores[slice(*extraction.max_sum_subarray(scores))]) == max_sum


def test_returns_text_for_every_edge_case_row(model):
    long_text = generate_text(1, 50_000)
    rows = [(1, "u", None), (2, None, ""), *[(None, "u", f"<p>{long_text}</p>")] * 2]
    result_df = extraction.extract_main_text(
        with_extra_columns(make_df(SCHEMA, rows), "text"), model
    )
    assert collect_multiset(result_df) == Counter(
        [(1, "u", ""), (2, None, ""), *[(None, "u", long_text)] * 2]
    )


def test_empty_training_set_falls_back_to_priors():
    untrained_model = extraction.fit_content_model(
        extraction.label_by_markup(make_df(SCHEMA))
    )
    assert not collect_multiset(
        extraction.extract_main_text(make_df(SCHEMA), untrained_model)
    )
    html, text = generate_page(1, "article")
    assert untrained_model.main_text(html) == text
