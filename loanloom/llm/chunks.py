"""Tokenizer work done once per distinct word instead of once per occurrence.

A *chunk* is a word with the white space before it; a comma or full stop after a letter starts a
new one. Tokenizers that split at words never merge across those places, so a text's tokens are
those of its chunks, back to back.
"""

import os
import sys
from collections.abc import Callable, Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MEMO_BYTES = 48 * 2**20
CHUNKS_PER_CALL = 10_000


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads, and keeps to the one core of its task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(texts: pa.Array) -> pa.LargeListArray:
    """The chunks of each text. They share the memory of the texts."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, content = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _build_chunk_boundary_table()[pairs]
    is_cut[2:] &= ~_build_unicode_space_table()[pairs]
    is_cut[bounds] = True

    cuts = np.flatnonzero(is_cut)
    chunks = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(cuts, bounds), chunks)


class ChunkCache:
    """Applies a costly function from chunks to lists of numbers, and remembers its answers.

    The memory is bounded by ``MEMO_BYTES``. Forgetting costs time and changes no result.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Sequence[int]]], kind: pa.DataType
    ):
        self._compute = compute
        self._chunks = pa.array([], pa.large_string())
        self._answers = pa.array([], pa.large_list(kind))

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts back to back, and the offsets at which the texts meet."""
        chunks = split_chunks(texts)
        encoded = chunks.values.dictionary_encode()
        answers = self._answer(encoded.dictionary).take(encoded.indices)
        return (
            answers.values.to_numpy(),
            answers.offsets.take(chunks.offsets).to_numpy(),
        )

    def _answer(self, distinct: pa.Array) -> pa.LargeListArray:
        asked_as = pc.index_in(self._chunks, distinct).fill_null(-1).to_numpy()
        remembered = np.flatnonzero(asked_as >= 0)
        slots = np.full(len(distinct), -1)
        slots[asked_as[remembered]] = remembered

        new = distinct.filter(slots < 0)
        slots[slots < 0] = len(self._chunks) + np.arange(len(new))
        calls = (
            new.slice(at, CHUNKS_PER_CALL) for at in range(0, len(new), CHUNKS_PER_CALL)
        )
        computed = [
            pa.array(self._compute(call.to_pylist()), self._answers.type)
            for call in calls
        ]
        self._chunks = pa.concat_arrays([self._chunks, new])
        self._answers = pa.concat_arrays([self._answers, *computed])

        answers = self._answers.take(slots)
        if self._chunks.nbytes + self._answers.nbytes > MEMO_BYTES:
            self._chunks, self._answers = distinct, answers
        return answers


@cache
def _build_chunk_boundary_table() -> np.ndarray:
    """For every two bytes, whether a chunk starts at the second."""
    is_space = np.array([bytes([byte]).isspace() for byte in range(256)])
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    is_stop = np.isin(np.arange(256), list(b",."))
    return (np.outer(~is_space, is_space) | np.outer(is_letter, is_stop)).ravel()


@cache
def _build_unicode_space_table() -> np.ndarray:
    """For every two bytes, whether they may end a non-ASCII space, after which nothing is cut."""
    spaces = filter(str.isspace, map(chr, range(128, sys.maxunicode + 1)))
    return np.isin(
        np.arange(2**16), [int.from_bytes(space.encode()[-2:]) for space in spaces]
    )
