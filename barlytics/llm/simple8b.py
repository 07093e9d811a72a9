"""Simple-8b: whole numbers packed into 64-bit words.

The top 4 bits of a word, its selector, say how many numbers it holds; they
share the other 60 bits evenly.  Selector 0 is an escape: the next word holds
one number of over 60 bits as it is.
"""

import numpy as np

COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
"""Numbers in a word, for selectors 1 to 14; each takes 60 // count bits."""


def encode(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``values`` (unsigned) so that each run, up to its place in
    ``ends``, starts with a word of its own.

    Returns the words (little-endian) and for each run the number of words up
    to its end, by which a run can be decoded alone.
    """
    values = values.astype(np.uint64)
    if not len(values):
        return np.empty(0, "<u8"), np.zeros(len(ends), np.int64)
    need = _bits(values)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(values))
    left = np.minimum(left, COUNTS[-1]).astype(np.uint8)
    selector = (need <= 60).astype(np.uint8)
    widest, before = need, 1
    for s, count in enumerate(COUNTS[1:], 2):
        if len(values) < count or widest.min() > 60 // count:
            break
        # The most bits among `count` numbers, from two overlapping shorter spans.
        widest = np.maximum(widest[: len(values) - count + 1], widest[count - before :])
        before = count
        fits = (widest <= 60 // count) & (left[: len(widest)] >= count)
        selector[: len(widest)][fits] = s
    steps = np.array((1, *COUNTS), np.uint8)[selector].tolist()
    starts, at = [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(starts) + int((chosen == 0).sum()), "<u8")
    words[place[chosen == 0] + 1] = values[starts[chosen == 0]]
    for s, count in enumerate(COUNTS, 1):
        here = starts[chosen == s]
        if len(here):
            word = np.full(len(here), s << 60, np.uint64)
            for k in range(count):
                word |= values[here + k] << np.uint64(k * (60 // count))
            words[place[chosen == s]] = word
    first = np.append(place, len(words))
    return words, first[np.searchsorted(starts, ends)]


def decode(words: np.ndarray) -> np.ndarray:
    """All numbers in ``words``, which must begin at the start of a run."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    if (selector == 0).any():
        # A raw word may itself look like an escape, so these are walked in order.
        at = -1
        for k in np.flatnonzero(selector == 0).tolist():
            if k > at:
                at = k + 1
                raw[at] = True
        # An escape holds nothing itself; what follows it is one number.
    held = np.array((0, *COUNTS, 0), np.int64)[selector]
    held[raw] = 1
    place = np.cumsum(held) - held
    out = np.empty(int(held.sum()), np.uint64)
    out[place[raw]] = words[raw]
    for s, count in enumerate(COUNTS, 1):
        mine = (selector == s) & ~raw
        if mine.any():
            word, at = words[mine], place[mine]
            mask = np.uint64((1 << (60 // count)) - 1)
            for k in range(count):
                out[at + k] = (word >> np.uint64(k * (60 // count))) & mask
    return out


def _bits(values: np.ndarray) -> np.ndarray:
    """The number of bits that each value needs, at least 1."""
    need = np.ones(len(values), np.uint8)
    top = int(values.max()).bit_length()
    for bit in range(1, top):
        need += values >= np.uint64(1 << bit)
    return need
