"""Suffix arrays by induced sorting, in array operations.

A suffix is S-type if it is smaller than the one after it, else L-type. Leftmost S-type
suffixes (LMS) are sorted first, by their substrings and recursively where those repeat;
the order of all others follows from them in two linear scans. A scan goes on in stretches:
all suffixes that already have their seat are handled at once.
"""

from __future__ import annotations

import numpy as np

#: Stretches up to this length are handled without arrays.
FEW = 32


def _seat(seats: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray, next_seat: np.ndarray) -> None:
    """Give ``suffixes`` in turn the next free seats of their first ``symbols``, which ``next_seat`` counts on."""
    order = np.argsort(symbols, kind="stable")
    found = symbols[order]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(found)))
    seats[np.repeat(next_seat[found[starts]] - starts, counts) + np.arange(len(found))] = suffixes[order]
    next_seat[found[starts]] += counts


def _induce(text: np.ndarray, induced: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """All ``seeds`` and ``induced`` suffixes in order, given the seeds in order.

    An induced suffix comes after the suffix that follows it in the text; among those
    with the same first symbol, induced ones come before seeds.
    """
    n_induced = np.bincount(text[induced], minlength=size)
    n_seeds = np.bincount(text[seeds], minlength=size)
    first = np.cumsum(n_induced + n_seeds) - n_induced - n_seeds
    seats = np.full(int(n_induced.sum() + n_seeds.sum()), -1, "i4")
    _seat(seats, seeds, text[seeds], first + n_induced)
    # For each suffix the symbol before it; ``size`` if the suffix that starts there is not induced.
    previous = np.full(len(text), size, text.dtype)
    np.copyto(previous[1:], text[:-1], where=induced[:-1])
    next_seat, at, reach = first.copy(), 0, 1024
    while at < len(seats):
        ahead = seats[at : at + reach]
        stop = int((ahead < 0).argmax()) or len(ahead)  # the first seat is always taken
        reach = 2 * reach if stop == reach else 1024
        at += stop
        if stop <= FEW:  # periodic text goes on suffix by suffix
            for suffix in ahead[:stop].tolist():
                symbol = previous[suffix]
                if symbol != size:
                    seats[next_seat[symbol]] = suffix - 1
                    next_seat[symbol] += 1
            continue
        symbols = previous[ahead[:stop]]
        kept = np.flatnonzero(symbols != size)
        if len(kept):
            _seat(seats, ahead[kept] - 1, symbols[kept], next_seat)
    return seats


def _sorted_from(text: np.ndarray, s_type: np.ndarray, lms: np.ndarray, size: int) -> np.ndarray:
    """The suffix array, given the LMS suffixes in order."""
    l_type = ~s_type
    smaller = _induce(text, l_type, lms, size)
    larger_first = np.append(smaller[l_type[smaller]][::-1], len(text) - 1)
    rest = s_type.copy()
    rest[-1] = False
    return _induce((size - 1 - text).astype(text.dtype), rest, larger_first, size)[::-1]


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order.

    ``text`` holds integers from 0 to ``size`` - 1; its last one is 0 and occurs once.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, "i8")
    text = text.astype("u2" if size < 1 << 16 else "i4")  # numpy sorts 16-bit integers in linear time
    # Where two neighbours are equal, the next unequal pair decides.
    unequal = np.flatnonzero(text[:-1] != text[1:])
    decides = unequal[np.searchsorted(unequal, np.arange(n - 1))]
    s_type = np.append(text[decides] < text[decides + 1], True)
    lms = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    if len(lms) > 1:
        roughly = _sorted_from(text, s_type, lms[np.argsort(text[lms], kind="stable")], size)
        number = np.full(n, -1, "i8")
        number[lms] = np.arange(len(lms))
        ordered = roughly[number[roughly] >= 0]
        length = np.diff(np.append(lms, n - 1))[number[ordered]]
        # Name the LMS substrings (up to the next LMS suffix's first symbol) by order; equal ones alike.
        same = length[1:] == length[:-1]
        pairs, step = np.flatnonzero(same), 0
        while len(pairs):
            equal = text[ordered[pairs] + step] == text[ordered[pairs + 1] + step]
            same[pairs[~equal]] = False
            step += 1
            pairs = pairs[equal]
            pairs = pairs[length[pairs] >= step]
        names = np.append(0, np.cumsum(~same))
        if names[-1] + 1 < len(lms):
            reduced = np.empty(len(lms), "i8")
            reduced[number[ordered]] = names
            ordered = lms[suffix_array(reduced, int(names[-1]) + 1)]
        lms = ordered
    return _sorted_from(text, s_type, lms, size)


def common_prefixes(data: np.ndarray, ends: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each start in ``data`` (bytes), how many bytes it shares with the suffix before it in order.

    Prefixes stop at ``ends`` (for each start, where its part of the data ends). In text order
    a prefix is at most one shorter than the one before; only where the bytes to the left differ
    must it be counted.
    """
    n = len(data)
    before = np.full(n, -1, "i8")
    before[suffixes[1:]] = suffixes[:-1]
    counted = np.ones(n, bool)
    counted[1:] = (before[1:] < 1) | (data[:-1] != data[before[1:] - 1]) | (ends[1:] != ends[:-1])
    counted[1:] |= (before[:-1] < 0) | (ends[before[1:]] != ends[before[1:] - 1])
    starts = np.flatnonzero(counted & (before >= 0))
    others = before[starts]
    limit = np.minimum(ends[starts] - starts, ends[others] - others)
    padded = np.concatenate([data, np.zeros(8, "u1")])
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    shared, active, step = np.zeros(len(starts), "i8"), np.flatnonzero(limit > 0), 0
    while len(active):
        differ = words[starts[active] + step] ^ words[others[active] + step]
        low = differ & (~differ + np.uint64(1))
        shared[active] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8).astype("i8")
        step += 8
        active = active[differ == 0]
        active = active[limit[active] > step]
    reach = np.zeros(n, "i8")
    reach[starts] = starts + np.minimum(shared, limit)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
