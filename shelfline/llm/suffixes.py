"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np


def common_prefix(values: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, of what the suffixes at ``a`` and at ``b`` have in common, pair by pair.

    The last value must occur nowhere else, which stops every comparison in time.
    """
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(most):
        open_ = open_[values[a[open_] + k] == values[b[open_] + k]]
        if not len(open_):
            break
        length[open_] = k + 1
    return length


def _smaller_than_next(values: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it (S-type); the last one counts as such."""
    step = np.append(np.sign(np.diff(values)), 1)
    # In a run of equal values the step after the run decides.
    decides = np.where(step != 0, np.arange(len(values)), len(values) - 1)
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


def _induce(text: list[int], larger: list[int], smaller: list[int], counts: np.ndarray, leftmost: list[int]) -> list[int]:
    """Order all suffixes, given the leftmost-smaller ones in order, in two passes over the buckets.

    ``larger`` holds for each position the value in front of it if the suffix
    there is larger than this one, else -1; ``smaller`` likewise. Both have a last
    -1 for places that are still empty.
    """
    ends = np.cumsum(counts)
    order = [len(text)] * len(text)
    tail = ends.tolist()
    for j in reversed(leftmost):
        c = text[j]
        tail[c] -= 1
        order[tail[c]] = j
    head = (ends - counts).tolist()
    for j in order:  # meets what it puts further on
        c = larger[j]
        if c >= 0:
            at = head[c]
            order[at] = j - 1
            head[c] = at + 1
    tail = ends.tolist()
    for j in reversed(order):
        c = smaller[j]
        if c >= 0:
            at = tail[c] = tail[c] - 1
            order[at] = j - 1
    return order


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    ``values`` are integers from 0 on; the last must be 0 and the only 0. Suffixes
    smaller than both neighbours cut the text into substrings. These are sorted
    and named, the shorter text of their names is sorted the same way, and the
    order of all other suffixes follows from it in linear time.
    """
    n = len(values)
    if n <= 2:
        return np.arange(n)[::-1]
    small = _smaller_than_next(values)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    text, counts = values.tolist(), np.bincount(values)
    larger = [-1, *np.where(small[:-1], -1, values[:-1]).tolist(), -1]
    smaller = [-1, *np.where(small[:-1], values[:-1], -1).tolist(), -1]
    if len(leftmost) > 1:
        order = np.array(_induce(text, larger, smaller, counts, leftmost.tolist()))
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        found = order[is_leftmost[order]]
        # Substrings reach up to and including the start of the next one.
        length = np.zeros(n, np.int64)
        length[leftmost] = np.diff(np.append(leftmost, n - 1)) + 1
        a, b = found[:-1], found[1:]
        alike = np.flatnonzero(length[a] == length[b])
        differs = np.ones(len(a), bool)
        same = common_prefix(values, a[alike], b[alike], int(length.max())) >= length[a[alike]]
        differs[alike] = ~same
        names = np.zeros(n, np.int64)
        names[found] = np.append(0, np.cumsum(differs))
        reduced = names[leftmost]
        if reduced.max() + 1 < len(reduced):
            found = leftmost[suffix_array(reduced)]
    else:
        found = leftmost
    return np.array(_induce(text, larger, smaller, counts, found.tolist()))


def permuted_common_prefixes(values: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` and how much the two have in common.

    Lengths are exact up to ``most``. Only where the characters in front of the
    two suffixes differ is anything compared; one position further on, a common
    prefix is one character shorter.
    """
    n = len(values)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (before > 0) & (at > 0)
    follows[follows] = values[at[follows] - 1] == values[before[follows] - 1]
    # A position only carries on if the one in front of it was matched with the neighbour's.
    follows[1:] &= before[:-1] + 1 == before[1:]
    fresh = np.flatnonzero(~follows & (before >= 0))
    length = np.zeros(n, np.int64)
    length[fresh] = common_prefix(values, fresh, before[fresh], n)
    start = np.maximum.accumulate(np.where(follows, 0, at))
    return before, np.minimum(np.where(before < 0, 0, length[start] - (at - start)), most)
