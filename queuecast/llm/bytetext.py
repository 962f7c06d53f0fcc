"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A batch of texts is cut into runs of about a megabyte; in each run all word
boundaries and 64-bit word hashes are found without a loop over words.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

#: The C library of this process.
_C = ctypes.CDLL(None) if os.name == "posix" else None

#: Bytes between words when words are separated by white space only.
SPACES = b" \t\n\x0b\x0c\r"

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False

#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def release_unused() -> None:
    """Gives memory of past batches back to the system; else each worker process keeps as much as its largest ones took."""
    _powers.cache_clear()  # as long as the longest run of texts, and soon made again
    pa.default_memory_pool().release_unused()
    if trim := getattr(_C, "malloc_trim", None):  # what NumPy and Python have freed; glibc keeps it otherwise
        trim(0)


@dataclass
class Words:
    """Words of texts ``first`` to ``first + n_texts - 1`` of a batch, in order."""

    first: int
    n_texts: int
    hashes: np.ndarray
    text: np.ndarray  # index of each word's text, from 0 within this run


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that any of their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP), np.full(size, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def runs(texts: pa.Array, lower: bool = True, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Joins neighbouring texts, a line break after each, until ``limit`` bytes are reached.

    Yields the first text's index, the joined bytes and where each text
    starts, with the total length at the end.  ``lower`` lower-cases A-Z only.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):  # one by one: a batch can hold many megabytes
        data = text.as_py() or b""
        if held and size + len(data) > limit:
            yield _joined(first, held, lower)
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield _joined(first, held, lower)


def _joined(first: int, held: list[bytes], lower: bool) -> tuple[int, np.ndarray, np.ndarray]:
    joined = b"\n".join([*held, b""])
    starts = np.cumsum([0, *(len(x) + 1 for x in held)])
    return first, np.frombuffer(joined.lower() if lower else joined, np.uint8), starts


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of word bytes; the last byte is never one."""
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE, limit: int = RUN_BYTES) -> Iterator[Words]:
    """Hashes of the lower-cased words of whole texts; a null text has none."""
    for first, data, offsets in runs(texts, limit=limit):
        starts, ends = word_bounds(data, is_word)
        per_text = np.diff(np.searchsorted(starts, offsets))
        yield Words(first, len(offsets) - 1, hash_spans(data, starts, ends),
                    np.repeat(np.arange(len(offsets) - 1), per_text))


def ngrams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``n`` words inside one text."""
    count = max(0, len(hashes) - n + 1)
    gram = hashes[:count].copy()
    for k in range(1, n):
        gram = mix(gram * _STEP + hashes[k: count + k])
    inside = text[:count] == text[n - 1: count + n - 1]
    return gram[inside], text[:count][inside]
