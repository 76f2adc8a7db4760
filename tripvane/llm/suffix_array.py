"""Suffix arrays by two-stage sorting, on NumPy arrays.

A suffix is *rising* when it is smaller than its successor, the suffix that
begins one byte later. Only rising suffixes are sorted directly. The others
follow from one scan over the buckets of first bytes, smallest first: when the
scan meets a suffix, the one that begins a byte earlier is next in its bucket.
"""

from __future__ import annotations

import numpy as np


def rising(data: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one."""
    steps = np.flatnonzero(data[1:] != data[:-1])
    up = np.append(data[steps] < data[steps + 1], False)
    return up[np.searchsorted(steps, np.arange(len(data)))]


def words_at(data: np.ndarray) -> np.ndarray:
    """A view that gives the eight bytes from any position as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray((len(data) + 1,), dtype=">u8", buffer=padded, strides=(1,))


def sort_directly(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the ``depth`` bytes that follow each.

    Sorted eight bytes at a time; each step touches only suffixes that are still tied.
    """
    last = len(words) - 1
    keys = words[starts].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    out, keys = starts[order], keys[order]
    same = keys[1:] == keys[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    group = np.cumsum(np.append(True, ~same))[tied] if len(starts) else tied
    for at in range(8, depth, 8):
        if not len(tied):
            break
        keys = words[np.minimum(out[tied] + at, last)].astype(np.uint64)
        order = np.lexsort((keys, group))
        out[tied], keys, group = out[tied][order], keys[order], group[order]
        same = (keys[1:] == keys[:-1]) & (group[1:] == group[:-1])
        still = np.append(same, False) | np.append(False, same)
        group = np.cumsum(np.append(True, ~same))[still]
        tied = tied[still]
    return out


def suffix_array(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` suffixes, and those they are induced from, ordered by at least ``depth`` bytes.

    ``data`` ends with its only greatest byte or has one after each text, so
    that every suffix that is not rising has a rising one before the text ends.
    """
    up = rising(data)
    # A suffix that is not rising needs all suffixes up to the next rising one.
    rises = np.flatnonzero(up)
    reach = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(reach, wanted, 1)
    np.add.at(reach, rises[np.searchsorted(rises, wanted)] + 1, -1)
    needed = np.cumsum(reach[:-1]) > 0
    induced = needed & ~up
    direct = sort_directly(words_at(data), np.flatnonzero(needed & up), depth)
    ends = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        found, level = [], np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(level):
            found.append(level)
            level = level[level > 0] - 1
            level = level[induced[level] & (data[level] == byte)]
        bucket = np.concatenate([*found, direct[ends[byte]:ends[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (data[before] > byte)]
        if len(before):
            first = data[before]
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            for part in np.split(before[order], cuts):
                waiting[data[part[0]]].append(part)
    return np.concatenate(out)


def share_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each neighbouring pair in ``order``, whether their first ``length`` bytes are equal."""
    words, last = words_at(data), len(data)
    alive = np.flatnonzero(np.maximum(order[1:], order[:-1]) + length <= last) if len(order) > 1 else order[:0]
    # The last step reaches back, so that it ends exactly at the length.
    for at in [*range(0, length - 8, 8), max(length - 8, 0)]:
        alive = alive[words[order[alive] + at] == words[order[alive + 1] + at]]
    equal = np.zeros(max(len(order) - 1, 0), dtype=bool)
    equal[alive] = True
    return equal
