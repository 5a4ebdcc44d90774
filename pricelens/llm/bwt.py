"""Repeated strings of a fixed length in a set of short texts, from their Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

_PACKED = 7  # symbols of 9 bits that one 64-bit sort key holds


def _suffix_order(symbols: np.ndarray, end: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by sorting on ever longer beginnings; only ties are sorted again."""
    n, at = len(symbols), np.arange(len(symbols))
    order = np.argsort(key)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, at, 0))
    width = _PACKED
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        these = order[tied]
        both = rank[these] * n + rank[np.minimum(these + width, end[these])]
        turn = np.argsort(both)
        these, both = these[turn], both[turn]
        order[tied] = these
        new = np.concatenate(([True], both[1:] != both[:-1]))
        rank[these] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    return order, rank


def repeated_windows(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Mark each position of ``data`` at which a string of ``length`` bytes begins that occurs more than once.

    ``offsets`` bounds the texts; text i stands for ``copies[i]`` equal ones.  Strings
    do not cross texts.  Common prefixes of neighbouring suffixes are derived by
    increasing value: every interval of suffixes that share l bytes is extended by the
    bytes that precede it in the transform, and the right border of an extended interval
    that has no value yet gets the value l.  The search stops at ``length``: borders
    without a value then lie between suffixes that share at least ``length`` bytes.
    """
    size = np.diff(offsets)
    n = len(data) + len(size)
    text = np.repeat(np.arange(len(size)), size + 1)
    end = (offsets[1:] + np.arange(len(size)))[text]
    symbols = np.zeros(n, np.int64)
    inside = np.arange(n) != end
    symbols[inside] = data.astype(np.int64) + 1

    key, alive = symbols.copy(), symbols != 0
    for k in range(1, _PACKED):
        ahead = np.append(symbols[k:], np.zeros(min(k, n), np.int64))[:n]
        alive = alive & (ahead != 0)
        key = (key << 9) | np.where(alive, ahead, 0)
    key[~inside] = np.arange(len(size))
    order, rank = _suffix_order(symbols, end, key)

    sorted_key = key[order]
    common, same = np.zeros(n + 1, np.int16), np.ones(n - 1, bool)
    for k in range(_PACKED):
        here = (sorted_key >> (9 * (_PACKED - 1 - k))) & 511
        same &= (here[1:] == here[:-1]) & (here[1:] != 0) & inside[order[1:]]
        common[1:n] += same
    common[1:n][common[1:n] == _PACKED] = -1

    border = np.maximum.accumulate(np.where(common[:n] >= 0, np.arange(n), 0))
    high = np.flatnonzero(common[1:n] == _PACKED - 1)
    low = border[high]
    before = np.append(symbols, 0)[order - 1]  # the transform; 0 where a text begins
    before[order == 0] = 0
    extended = np.where(before != 0, rank[order - 1], 0)
    first = symbols[order]
    follows = rank[np.minimum(order + 1, n - 1)]
    for value in range(_PACKED, length):
        if not len(high):
            break
        many = high - low + 1
        which = np.repeat(np.arange(len(many)), many)
        row = np.arange(len(which)) - np.repeat(np.cumsum(many) - many - low, many)
        ok = before[row] != 0
        row, which = row[ok], which[ok]
        to = extended[row]
        up, down = np.minimum(to + 1, n - 1), np.maximum(to - 1, 0)
        last = (to + 1 == n) | (first[up] != first[to]) | (follows[up] > high[which])
        lead = (to == 0) | (first[down] != first[to]) | (follows[down] < low[which])
        high, low = np.sort(to[last]), np.sort(to[lead])
        new = common[high + 1] < 0
        high, low = high[new], low[new]
        common[high + 1] = value

    start = np.flatnonzero(common[:n] >= 0)
    total = np.add.reduceat(copies[text[order]], start)
    found = np.empty(n, bool)
    found[order] = np.repeat(total > 1, np.diff(np.append(start, n)))
    found &= np.arange(n) + length <= end
    return found[inside]
