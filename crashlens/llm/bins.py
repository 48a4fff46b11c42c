"""Vector bin packing by the dot-product rule, for one bounded block of items."""

from __future__ import annotations

import numpy as np


#: Share of the first dimension's load that is kept back to even it out.
LEVELLING = 0.1


def spread(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Place every item in a bin so that all bins fill evenly in every dimension.

    ``items`` is (n, d) and ``room`` (bins, d), the residual capacity of each
    bin; both are measured in shares of the total capacity.  Items go largest
    first to the bin where the dot product of the item with what is left of
    the bin is highest.  The smallest items, with a tenth of the load in the
    first dimension, go where that dimension has most room, so it ends near
    equal even where the dimensions disagree.  ``room`` is reduced in place
    and may fall below zero.
    """
    placed = np.empty(len(items), dtype=np.int64)
    order = np.argsort(-items.max(axis=1, initial=0), kind="stable")
    load = np.cumsum(items[order, 0])
    for i, so_far in zip(order, load):
        by = items[i] if so_far <= (1 - LEVELLING) * load[-1] else np.eye(1, items.shape[1])[0]
        best = int(np.argmax(room @ by))
        room[best] -= items[i]
        placed[i] = best
    return placed


def fill(items: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into as few bins as the dot-product rule finds; no bin exceeds ``limits``.

    ``items`` is an integer (n, d) array in which no item exceeds the limits.
    One bin is open at a time: of the items that still fit, the one with the
    highest dot product with the bin's residual capacity goes in, until none
    fits.  Equal vectors are interchangeable, so the search runs over distinct
    vectors.  Returns each item's bin and its place in the bin, from 0.
    """
    kinds, kind_of = np.unique(items, axis=0, return_inverse=True)
    kind_of = kind_of.reshape(-1)
    order = np.argsort(kind_of, kind="stable")
    left = np.bincount(kind_of, minlength=len(kinds))
    ends = np.cumsum(left)
    shares = kinds / limits
    bins, places = np.empty(len(items), dtype=np.int64), np.empty(len(items), dtype=np.int64)
    done, bin_id = 0, 0
    while done < len(items):
        room, place = limits.copy(), 0
        open_kinds = np.flatnonzero(left)
        while True:
            open_kinds = open_kinds[(left[open_kinds] > 0) & (kinds[open_kinds] <= room).all(axis=1)]
            if not len(open_kinds):
                break
            kind = open_kinds[np.argmax(shares[open_kinds] @ (room / limits))]
            item = order[ends[kind] - left[kind]]
            bins[item], places[item] = bin_id, place
            room -= kinds[kind]
            left[kind] -= 1
            place += 1
            done += 1
        bin_id += 1
    return bins, places
