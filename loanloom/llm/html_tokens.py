"""Lenient, linear-time HTML tokenizer that produces a flat sequence of tag and text tokens."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML elements grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp script small span strike strong style sub sup time tt u var wbr""".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in class names, ids and roles that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the content and do not imply boilerplate.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}


class Token(NamedTuple):
    """An HTML tag or the text between two tags."""

    # A tag such as "<p>" or "</p>", or "word" or "linked word" for text.
    kind: str
    # 1 for a tag, otherwise the word count.
    size: int
    # The token's contribution to the extracted text. Block-level tags contribute a space.
    text: str
    # Whether the page's markup identifies this token as content.
    marked: bool
    # 1-based index of the outermost enclosing article, or 0 outside all articles.
    article: int
    position: int


class _Element(NamedTuple):
    name: str = ""
    is_furniture: bool = False
    marked: bool = False
    # True inside an article header, where headings still count as content.
    awaits_headline: bool = False
    article: int = 0

    @property
    def marks(self) -> tuple[bool, int]:
        return self.marked, self.article


def tokenize(html: str) -> list[Token]:
    """Tokenize a page into tags and text, skipping text in scripts, styles and boilerplate."""
    tokens = _tokenize(html, trust_wrappers=True)
    # Retry if no text is found: some sites wrap everything in a form or never close their menu.
    has_words = any(token.text.strip() for token in tokens)
    return _mark_main_article(
        tokens if has_words else _tokenize(html, trust_wrappers=False)
    )


def _mark_main_article(tokens: list[Token]) -> list[Token]:
    """Clear the ``marked`` flag on teasers and comments outside the page's main article.

    The main article is the longest one with a headline, falling back to the longest overall. If it
    has no headline, its content may start earlier, so tokens in ``<main>`` that are outside all
    articles stay marked.
    """
    word_counts, articles_with_h1 = Counter(), set()
    for token in tokens:
        if token.marked and token.kind == "<h1>":
            articles_with_h1.add(token.article)
        elif token.marked and token.text.strip():
            word_counts[token.article] += token.size
    main_article = max(
        word_counts,
        key=lambda article: (article in articles_with_h1, word_counts[article]),
        default=0,
    )
    if len(word_counts) < 2 or not main_article:
        return tokens
    content_articles = (
        {main_article} if main_article in articles_with_h1 else {main_article, 0}
    )
    return [
        token if token.article in content_articles else token._replace(marked=False)
        for token in tokens
    ]


def _tokenize(html: str, trust_wrappers: bool) -> list[Token]:
    tokens = []
    stack = _OpenElementStack(trust_wrappers)
    position = 0
    while position < len(html):
        markup = MARKUP_PATTERN.search(html, position)
        end = markup.start() if markup else len(html)
        if end > position and not stack.top.is_furniture:
            text = unescape(html[position:end])
            parent = stack.top
            kind = "linked word" if stack.counts["a"] else "word"
            tokens.append(Token(kind, len(text.split()), text, *parent.marks, position))
        if not markup:
            break
        position = markup.end()
        slash, name, attributes = markup.groups()
        if name:
            name = name.lower()
            parent = stack.close(name) if slash else stack.open(name, attributes)
            text = "" if name in INLINE_TAGS else " "
            tokens.append(Token(f"<{slash}{name}>", 1, text, *parent.marks, end))
            if (
                name in RAW_TEXT_END_PATTERNS
                and not slash
                and not attributes.endswith("/")
            ):
                position = RAW_TEXT_END_PATTERNS[name].search(html, position).start()
    return tokens


class _OpenElementStack:
    """Stack of open HTML elements. ``open`` and ``close`` return the tag's enclosing element."""

    def __init__(self, trust_wrappers: bool):
        self.top = _Element()
        self.counts = Counter()
        self._parents: list[_Element] = []
        self._trust_wrappers = trust_wrappers
        self._article_numbers = count(1)

    def open(self, name: str, attributes: str) -> _Element:
        if name in VOID_TAGS or attributes.endswith("/"):
            return self.top
        if name not in INLINE_TAGS:
            self.close("p")
        if name == self.top.name and name in SIBLING_CLOSED_TAGS:
            self.close(name)

        parent = self.top
        role = _classify_element(name, attributes)
        is_boilerplate = parent.is_furniture or role in ("furniture", "header")
        if name == "main" or (role == "content" and not self._trust_wrappers):
            is_boilerplate = False
        if name in HEADING_TAGS and parent.awaits_headline:
            is_boilerplate = False
        marked = parent.marked or (role == "content" and not is_boilerplate)
        in_article_header = role != "furniture" and (
            parent.awaits_headline
            or (role == "header" and marked and not parent.is_furniture)
        )
        article = parent.article or (
            next(self._article_numbers) if name == "article" else 0
        )
        self._parents.append(parent)
        self.top = _Element(name, is_boilerplate, marked, in_article_header, article)
        self.counts[name] += 1
        return parent

    def close(self, name: str) -> _Element:
        """Close the innermost element with this name, if any, and its unclosed descendants."""
        target_count = self.counts.get(name, 0) - 1
        while 0 <= target_count < self.counts[name]:
            self.counts[self.top.name] -= 1
            self.top = self._parents.pop()
        return self.top


@lru_cache(1024)
def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element as "content", "header", "furniture" (boilerplate) or None."""
    if name in ("html", "body"):
        return None
    attrs = {
        key: value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if name == "main" or attrs.get("role") == "main":
        return "content"
    # Ignore heading ids, which are generated from arbitrary heading text.
    keys = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    labels = " ".join(attrs.get(key, "") for key in keys).split()
    relevant_labels = [
        label for label in labels if not label.startswith(DESCRIPTIVE_PREFIXES)
    ]
    boilerplate_hints = BOILERPLATE_NAMES.intersection(
        re.findall("[a-z]+", " ".join(relevant_labels))
    )
    boilerplate_hints |= BOILERPLATE_TAGS & {name}
    if "hidden" in attrs or re.search(r"display:\s*none", attrs.get("style", "")):
        return "furniture"
    if boilerplate_hints:
        return "header" if boilerplate_hints == {"header"} else "furniture"
    return (
        "content"
        if name == "article" or attrs.get("itemprop") == "articlebody"
        else None
    )
