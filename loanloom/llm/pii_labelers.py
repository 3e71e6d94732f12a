"""Candidate PII span extraction and the labeling functions that vote on each span.

All logic uses row-level column expressions. The regexes are possessive and match only at the start
of a run of their characters, so they take linear time and constant stack depth on any input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.llm.arrays import let, prefix_scan

CONTEXT_CHARS = 40

# Gazetteers: common given names, street types, and place and organisation keywords.
GIVEN_NAMES = """Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Fatima Hans Isabel James Jane Jean Jennifer Jessica John José
    Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel Maria Marie Mary Michael Mohammed Nicolas
    Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas William"""
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
PLACE_WORDS = (
    "Airport Bank Church City College Company County Hospital Museum Park University"
)
# Role-based mailboxes, top-level domains, and common access key prefixes.
ROLE_MAILBOXES = (
    "abuse admin contact help info noreply no-reply postmaster sales support webmaster"
)
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn com de edu es eu fr gov in io it jp mx net nl org ru uk us"
)
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-"

# Context keywords that precede each kind of PII, and keywords that indicate a non-PII value.
CUES = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "ssn": "security ssn",
    "iban": "account compte cuenta iban konto",
    "secret": "api_key apikey bearer key passwd password secret token",
    "name": "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
    "address": "address adresse dirección lives resides",
}
NEGATIVE_CUES = (
    "build checksum commit doi invoice isbn md5 order release serial sha256 sku version"
)

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteer patterns by kind, for known PII and known non-PII values.
KNOWN_PII_PATTERNS = {
    "email": rf"(?i)\W{_any_of(TOP_LEVEL_DOMAINS)}$",
    "secret": f"^{_any_of(KEY_PREFIXES)}",
    "name": f"^{_any_of(GIVEN_NAMES)} ",
    "address": f" {_any_of(STREET_WORDS)}$",
}
NON_PII_PATTERNS = {
    "email": f"(?i)^{_any_of(ROLE_MAILBOXES)}@",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
    "card": "^[^2-6]",
    "phone": r"^(?:\+1 ?)?\(?8(?:00|33|44|55|66|77|88)",
    "name": f" {_any_of(f'{STREET_WORDS} {PLACE_WORDS}')}$",
}


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiPattern:
    """A regex and optional validator for one PII format."""

    kind: str
    pattern: str
    # The ``_prefilter_flags`` field that any match requires; the regex is skipped if it is false.
    needs: str | None
    # Validates a match; returns null if the format alone is inconclusive.
    check: Callable[[Column], Column] = lambda value: F.lit(None).cast("boolean")
    # A valid match of a base pattern is always PII, regardless of the classifier's prediction.
    is_base: bool = False


PII_PATTERNS = (
    PiiPattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "at_sign",
        lambda value: F.lit(True),
        is_base=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "digit",
        lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
        is_base=True,
    ),
    PiiPattern("card", "[0-9](?:[ -]?[0-9]){13,}+", "digit", _is_card, is_base=True),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        is_base=True,
    ),
    PiiPattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
        "spelled_at",
    ),
    PiiPattern(
        "phone",
        r"(?<![0-9+])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        "digit",
        lambda value: F.when(
            value.rlike(r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-"), True
        ),
    ),
    PiiPattern(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "digit",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiPattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "digit",
        _is_iban,
    ),
    PiiPattern(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        "digit",
    ),
    PiiPattern("name", rf"{_CAPITALISED} {_CAPITALISED}(?! {_CAPITALISED})", None),
    PiiPattern(
        "address", rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}", "digit"
    ),
)


def _vote(is_pii: Column | bool, is_non_pii: Column | bool) -> Column:
    return F.when(F.lit(is_non_pii), -1).when(F.lit(is_pii), 1).otherwise(0)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    conditions = [
        F.when(span["kind"] == kind, span[field].rlike(regex))
        for kind, regex in patterns.items()
    ]
    return F.coalesce(*conditions)


def _build_cue_pattern(words: str) -> str:
    """Build a regex matching a keyword and up to two short words at the end of the context."""
    return rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?:\W++\p{{L}}{{1,6}}+){{0,2}}\W*+\z"


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_form": lambda span: _vote(span["valid"], ~span["valid"]),
    "regex_fragment": lambda span: _vote(
        False, span["before"].rlike(r"[\w/]\z") | span["after"].rlike(r"^\w")
    ),
    "gazetteer": lambda span: _vote(
        _matches_kind_pattern(span, "value", KNOWN_PII_PATTERNS),
        _matches_kind_pattern(span, "value", NON_PII_PATTERNS),
    ),
    "context_cue": lambda span: _vote(
        _matches_kind_pattern(
            span,
            "before",
            {kind: _build_cue_pattern(words) for kind, words in CUES.items()},
        ),
        False,
    ),
    "context_counter_cue": lambda span: _vote(
        False, span["before"].rlike(_build_cue_pattern(NEGATIVE_CUES))
    ),
}

# Classifier features used in addition to the labeler votes.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "is_assigned": lambda span: span["before"].rlike(r"""[:=]\s*["']?\z"""),
    "starts_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?\n])\s*\z"),
    "is_long": lambda span: F.length(span["value"]) > 24,
}


def find_candidate_spans(text: Column) -> Column:
    """Return all ``PII_PATTERNS`` matches with ``shape`` (pattern index), ``start``, ``end``,
    ``is_base`` and ``evidence`` (the ``LABELERS`` votes followed by the ``SPAN_FEATURES``).
    """

    def featurize(span: Column) -> Column:
        evidence = [
            fn(span).cast("byte")
            for fn in (*LABELERS.values(), *SPAN_FEATURES.values())
        ]
        fields = [
            span[name].alias(name) for name in ("shape", "start", "end", "is_base")
        ]
        return F.struct(*fields, F.array(*evidence).alias("evidence"))

    def match_patterns(flags: Column) -> Column:
        matches = [
            F.when(
                flags[pii_pattern.needs] if pii_pattern.needs else F.lit(True),
                _matches(text, pattern_id),
            )
            for pattern_id, pii_pattern in enumerate(PII_PATTERNS)
        ]
        return F.flatten(F.array_compact(F.array(*matches)))

    return F.transform(let(_prefilter_flags(text), match_patterns), featurize)


def _prefilter_flags(text: Column) -> Column:
    return F.struct(
        text.rlike("[0-9]").alias("digit"),
        text.contains("@").alias("at_sign"),
        (text.contains("at]") | text.contains("at)")).alias("spelled_at"),
    )


def _matches(text: Column, pattern_id: int) -> Column:
    """Return a pattern's leftmost non-overlapping matches with offsets, or null if there are none.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """
    pii_pattern = PII_PATTERNS[pattern_id]

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            valid = pii_pattern.check(values[i])
            return F.struct(
                F.lit(pattern_id).alias("shape"),
                F.lit(pii_pattern.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(1)).alias("after"),
                valid.alias("valid"),
                (valid if pii_pattern.is_base else F.lit(False)).alias("is_base"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta), build_span
        )

    def build_spans_or_null(values: Column) -> Column:
        spans = let(
            F.split(text, pii_pattern.pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans)

    return let(
        F.regexp_extract_all(text, F.lit(pii_pattern.pattern), 0), build_spans_or_null
    )
