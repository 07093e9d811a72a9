"""Hashes of the words of many texts at once.

A slice of texts is one run of bytes.  Prefix sums over it give a 64-bit hash
of any stretch between two places, so that words, lines and runs of words are
hashed by whole-array numpy steps and never become Python objects.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
BASE = np.uint64(0x9E3779B97F4A7C13)
"""An odd number, so that it has an inverse modulo 2**64."""
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Texts(NamedTuple):
    """UTF-8 bytes of texts put end to end, and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum over each text of a number given for every byte."""
        kind = np.float64 if per_byte.dtype.kind == "f" else np.int64
        return np.diff(np.append(kind(0), np.cumsum(per_byte, dtype=kind))[self.bounds])


def joined(texts: pa.Array) -> Texts:
    """The texts of an Arrow array; null ones are empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return Texts(np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def simplified(texts: Texts) -> Texts:
    """ASCII letters in lower case, and a space for every other ASCII
    character but digits; characters beyond ASCII stay."""
    table = np.arange(256, dtype=np.uint8)
    ascii_only = [ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128)]
    table[:128] = ascii_only
    return Texts(table[texts.data], texts.bounds)


class Runs(NamedTuple):
    """Stretches of texts, in order: their first byte, the byte after their
    last, the hash of each, and for each text the number up to its end."""

    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    ends: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def runs(texts: Texts, separators: bytes = WHITE_SPACE) -> Runs:
    """The longest stretches without a separator; none is empty."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    here = np.zeros(len(texts.data) + 1, bool)
    here[:-1] = inside[texts.data]
    before = np.append(False, here[:-1])
    before[texts.bounds] = False  # texts are not parted by separators
    first = np.flatnonzero(here & ~before)
    after = here.copy()
    after[texts.bounds] = False
    last = np.flatnonzero(np.append(False, here[:-1]) & ~after)
    powers, inverses = _powers(1 << int(len(here)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[texts.data] * powers[: len(texts.data)]))
    return Runs(first, last, mixed((sums[last] - sums[first]) * inverses[first]), np.searchsorted(first, texts.bounds[1:]))


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base)))

    return of(BASE), of(INVERSE)


def word_windows(words: Runs, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of each window of ``length`` words that
    lies within one text."""
    count = max(0, len(words.hashes) - length + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(length):
        hashes = hashes * BASE + words.hashes[k : k + count]
    text = words.text_of()
    whole = np.flatnonzero(text[:count] == text[length - 1 :]) if count else np.empty(0, np.int64)
    return whole, mixed(hashes[whole])


def within_texts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only if both the hash and the text are."""
    return mixed(hashes ^ mixed(text.astype(np.uint64) + np.uint64(1)))
