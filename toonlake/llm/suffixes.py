"""Suffix arrays by induced sorting, with each step done for a whole bucket at once."""

from __future__ import annotations

import numpy as np

from toonlake.llm import text


def order_by_doubling(ranks: np.ndarray) -> np.ndarray:
    """Suffixes of a number sequence in order; only suffixes still tied are sorted again.

    Suited to sequences of many distinct numbers, such as the names of leftmost-smaller substrings.
    """
    n, width = len(ranks), 1
    order = np.argsort(ranks, kind="stable")
    rank, ranked = np.empty(n + 1, np.int64), ranks[order]
    rank[n] = -1
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    while True:
        head = rank[order]
        tied = np.flatnonzero(np.append(False, head[1:] == head[:-1]) | np.append(head[1:] == head[:-1], False))
        if not len(tied):
            return order
        some = order[tied]
        key = head[tied] * (n + 2) + rank[np.minimum(some + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[tied] = some = some[by_key]
        key = key[by_key]
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        rank[some] = np.repeat(tied[heads], np.diff(np.append(heads, len(key))))
        width *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte sequence, in the order of the suffixes.

    A suffix is smaller (S) or larger (L) than the next one. The leftmost S of each run is sorted
    first: its substrings up to the next such place are put in order by inducing, get names, and
    the sequence of names is sorted in turn. All other suffixes then follow from these by two scans.
    """
    n = len(data)
    if n < 2:
        return np.arange(n)
    steps = np.diff(data.astype(np.int16))
    turns = np.flatnonzero(steps)
    following = np.searchsorted(turns, np.arange(n))
    smaller = np.append(steps[turns] > 0, False)[following]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(data, smaller, leftmost)
    first = _induce(data, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    by_substring = first[is_leftmost[first]]
    ends = np.empty(n, np.int64)
    ends[leftmost] = np.append(leftmost[1:] + 1, n)
    hashes = text.span_hashes(data, by_substring, ends[by_substring])
    # The last substring ends with the sequence, so no other one equals it.
    new = np.append(True, (hashes[1:] != hashes[:-1])) | (by_substring == leftmost[-1])
    new[1:] |= by_substring[:-1] == leftmost[-1]
    if not new.all():
        names = np.empty(n, np.int64)
        names[by_substring] = np.cumsum(new)
        by_substring = leftmost[order_by_doubling(names[leftmost])]
    return _induce(data, smaller, by_substring)


def _induce(data: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost S ones."""
    n, counts = len(data), np.bincount(data, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.zeros(n, np.int64)
    per_byte = np.bincount(data[leftmost], minlength=256)
    tails = ends - per_byte
    order[text.ranges(tails, per_byte)] = leftmost[np.argsort(data[leftmost], kind="stable")]

    heads = starts.copy()
    order[heads[data[-1]]] = n - 1
    heads[data[-1]] += 1
    used = np.flatnonzero(counts)
    for byte in used:
        done = starts[byte]
        while done < heads[byte]:
            wave, done = order[done : heads[byte]], heads[byte]
            _place(order, wave, data, ~smaller, heads, 1)
        _place(order, order[tails[byte] : ends[byte]], data, ~smaller, heads, 1)

    tails = ends.copy()
    for byte in used[::-1]:
        done = ends[byte]
        while done > tails[byte]:
            wave, done = order[tails[byte] : done][::-1], tails[byte]
            _place(order, wave, data, smaller, tails, -1)
        _place(order, order[starts[byte] : heads[byte]][::-1], data, smaller, tails, -1)
    return order


def _place(order, wave, data, wanted, free, direction) -> None:
    """Put the suffixes one before those of ``wave``, if of the wanted type, at the free places of their buckets."""
    before = wave[wave > 0] - 1
    before = before[wanted[before]]
    if not len(before):
        return
    heads = data[before]
    by_byte = np.argsort(heads, kind="stable")
    counts = np.bincount(heads, minlength=256)
    ranked = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = free[heads[by_byte]]
    order[places + ranked if direction > 0 else places - 1 - ranked] = before[by_byte]
    free += direction * counts


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the length that its suffix shares with the suffix before it in ``order``.

    Where both suffixes continue a match of the position before, the length is one less than there,
    so bytes are compared only where such a run starts.
    """
    n = len(data)
    previous = np.empty(n, np.int64)
    previous[order[0]] = n
    previous[order[1:]] = order[:-1]
    padded = np.append(data.astype(np.int16), np.int16(-1))
    starts = np.flatnonzero(
        np.append(True, (previous[1:] != previous[:-1] + 1) | (data[:-1] != padded[previous[:-1]]))
    )
    lengths, active = np.zeros(len(starts), np.int64), np.arange(len(starts))
    # Eight bytes at a time first, then the last ones singly.
    eights = np.ndarray(max(0, n - 7), "<u8", buffer=data.tobytes(), strides=(1,)) if n > 7 else None
    while eights is not None and len(active):
        left, right = starts[active] + lengths[active], previous[starts[active]] + lengths[active]
        inside = np.maximum(left, right) <= n - 8
        active, left, right = active[inside], left[inside], right[inside]
        active = active[eights[left] == eights[right]]
        lengths[active] += 8
    active = np.arange(len(starts))
    while len(active):
        left, right = starts[active] + lengths[active], previous[starts[active]] + lengths[active]
        inside = (left < n) & (right < n)
        same = inside & (padded[np.minimum(left, n)] == padded[np.minimum(right, n)])
        active = active[same]
        lengths[active] += 1
    run = np.diff(np.append(starts, n))
    return np.repeat(lengths + starts, run) - np.arange(n)
