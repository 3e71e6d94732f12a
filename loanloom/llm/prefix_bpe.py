"""Compute byte-level BPE token counts for every prefix of a word using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself.
The encoding of a prefix is therefore that of a shorter prefix plus the unique compatible token,
which gives ``count[end] = count[end - len(token)] + 1``.
"""

import json
import re
from functools import lru_cache
from itertools import accumulate, pairwise

from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
ESCAPED_BYTES = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100))

# These pre-tokenize to one piece each, but to two without their last letter.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
WHITESPACE_RUN_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}")
PAIR_CACHE_SIZE = 2**17


class PrefixTokenCounter:
    """Counts the tokens of all prefixes of a chunk (see ``chunks``) in one pass."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        merges = [
            tuple(map(_token_bytes, merge)) for merge in config["model"]["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {bytes([byte]) for byte in range(256)} | set(
            map(b"".join, merges)
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def steps(self, chunk: str) -> list[int]:
        """Return each character's token count delta. Completing a token can make it negative."""
        return [after - before for before, after in pairwise(self.counts(chunk))]

    def counts(self, chunk: str) -> list[int]:
        """Return token counts for prefixes of 0, 1, 2... characters, each encoded independently."""
        counts = [0]
        for match in self._special.finditer(chunk):
            # An incomplete special token is encoded as ordinary text.
            _extend_counts(
                counts, self._ordinary_counts(chunk[len(counts) - 1 : match.end() - 1])
            )
            counts.append(counts[match.start()] + 1)
        _extend_counts(counts, self._ordinary_counts(chunk[len(counts) - 1 :]))
        return counts

    def _ordinary_counts(self, text: str) -> list[int]:
        if PLAIN_WORD_PATTERN.fullmatch(text):
            return self._piece_counts(text)
        counts = [0]
        for _, (start, end) in self._split(text):
            piece = text[start:end]
            _extend_counts(counts, self._piece_counts(piece))
            if piece in LONG_CONTRACTIONS:
                counts[-2] = counts[start] + 2
        # A whitespace run is a single piece unless a word follows it.
        for match in WHITESPACE_RUN_PATTERN.finditer(text):
            start, end = match.span()
            counts[start : end + 1] = [
                counts[start] + n for n in self._piece_counts(match[0])
            ]
        return counts

    def _piece_counts(self, piece: str) -> list[int]:
        data = piece.encode()
        tokens = self._tokens
        can_follow = self._can_follow
        last_token, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = data[start:end]
                if token in tokens and can_follow(last_token[start], token):
                    break
            last_token.append(token)
            counts.append(counts[start] + 1)
        if len(data) == len(piece):
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether ``left + right`` re-encodes to the same tokens. ``left`` may be empty."""
        parts = [bytes([byte]) for byte in left + right]
        ranks = self._ranks
        while merges := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(parts)) if pair in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


def _extend_counts(counts: list[int], next_counts: list[int]) -> None:
    base_count = counts[-1]
    counts += [base_count + count for count in next_counts[1:]]


def _token_bytes(token: str) -> bytes:
    return token.translate(ESCAPED_BYTES).encode("latin-1")


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        != (True, False)
        or any(model.get(option) for option in unsupported_options)
    ):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer without a normalizer"
        )
    for token in config["added_tokens"]:
        text = token["content"]
        if (
            any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            or re.search(r"[\s,.]", text)
            or sum(text in other["content"] for other in config["added_tokens"]) > 1
        ):
            raise ValueError(
                f"The special token {text!r} depends on the text around it"
            )
