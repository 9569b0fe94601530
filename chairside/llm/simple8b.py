"""Simple-8b: several small integers in each 64-bit word.

The top four bits of a word select how many values it holds and how wide they
are; the other 60 bits hold the values, first value lowest. Words are always
full, and values are coded in blocks that start on a word of their own, so any
block can be decoded alone. A value of more than 60 bits takes an escape word
with its top bits first.
"""

from __future__ import annotations

import numpy as np

# Values per word by selector; each value gets 60 // count bits. Selector 0 is
# unused and selector 15 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
ESCAPE = 15

_SELECTOR = np.zeros(61, np.uint64)
_SELECTOR[COUNTS[1:15]] = np.arange(1, 15)
_TOP = np.uint64(60)
_PAYLOAD = np.uint64((1 << 60) - 1)
_BITS_16 = np.frexp(np.arange(1 << 16))[1].astype(np.uint8)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits each value needs (near 2**53 and above, one more at times)."""
    if values.max() < 1 << 16:
        return _BITS_16[values]
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode(values: np.ndarray, block_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``values`` (unsigned), laid out as consecutive blocks of the given lengths.

    Returns the words and, per block, how many words it takes (none if empty).
    """
    lengths = np.asarray(block_lengths, dtype=np.int64)
    n = len(values)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(lengths), np.int64)
    ends = np.cumsum(lengths)
    left = np.minimum(np.repeat(ends, lengths) - np.arange(n), 60).astype(np.uint8)

    # The most values that fit a word that starts at each position.
    bits = _bits(values)
    count, widest = np.ones(n, np.uint8), bits.copy()
    for k in range(2, min(n, 60) + 1):
        widest = np.maximum(widest[:-1], bits[k - 1:])
        if _SELECTOR[k]:
            fits = (widest <= 60 // k) & (left[:len(widest)] >= k)
            if not fits.any():
                break
            np.putmask(count[:len(widest)], fits, k)

    # A word starts where the one before it ends.
    steps, starts, i = count.tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts)
    held = count[starts]
    words = _SELECTOR[held] << _TOP
    values = np.asarray(values, dtype=np.uint64)
    for count_ in np.unique(held).tolist():
        rows = np.flatnonzero(held == count_)
        packed = words[rows]
        for k in range(count_):
            packed |= (values[starts[rows] + k] & _PAYLOAD) << np.uint64(k * (60 // count_))
        words[rows] = packed
    block_words = np.diff(np.searchsorted(starts, ends), prepend=0)
    high = np.flatnonzero((held == 1) & (values[starts] > _PAYLOAD))
    if len(high):
        top = (np.uint64(ESCAPE) << _TOP) | (values[starts[high]] >> _TOP)
        block_words += np.bincount(np.searchsorted(ends, starts[high], side="right"),
                                   minlength=len(ends))
        words = np.insert(words, high, top)
    return words, block_words


def decode(words: np.ndarray) -> np.ndarray:
    """The values of any whole blocks, in order."""
    words = np.asarray(words, dtype=np.uint64)
    selector = (words >> _TOP).astype(np.int64)
    held = COUNTS[selector]
    first = np.cumsum(held) - held
    out = np.zeros(int(held.sum()), dtype=np.uint64)
    for s in np.unique(selector).tolist():
        rows = np.flatnonzero(selector == s)
        if s == ESCAPE:
            continue
        width = 60 // int(COUNTS[s])
        mask = np.uint64((1 << width) - 1)
        for k in range(COUNTS[s]):
            out[first[rows] + k] = (words[rows] >> np.uint64(k * width)) & mask
    escapes = np.flatnonzero(selector == ESCAPE)
    out[first[escapes]] |= (words[escapes] & _PAYLOAD) << _TOP
    return out
