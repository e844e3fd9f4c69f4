"""Keys under which two similar shingle sets must meet, by partitioning the universe of shingles.

Two sets of sizes a <= b with Jaccard similarity of at least t differ in at most a * (1 - t) / t elements.
The universe is hashed into segments, as many as it takes for that difference not to reach all of them:
by the pigeonhole principle some segment then holds the same elements in both sets. Where sets
are so small that segments would hold next to nothing and meet by chance, some segments also give
keys with one element left out. They tolerate one difference, count twice, and so leave fewer, larger
segments. How many there are of each kind is decided per size band by what they cost: keys written, and
candidates that meet by chance.

Sets of different bands can be similar as well, so a set near a band's lower end also gives keys of the
band below.

Keys of at most ``WEAK`` elements are odd numbers, all others even ones: many unlike sets may meet under the former.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Each band's upper end is so many times its lower end.
BAND = 1.5
#: What a chance meeting in a segment of no elements costs, in keys.
MEETING_COST = 300.0
#: Sets that agree in so few elements of a segment often do so by chance.
WEAK = 2
#: With so many segments for deletions, of ``FILLED`` elements each, similar sets agree in at least one that isn't
#: weak: the chance that they don't is smaller than that of equal hashes (2**-64). Their weak keys are left out.
MANY_SEGMENTS, FILLED = 120, 5
SALT = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def difference(size: int, num: int, den: int) -> int:
    """How many elements a set of ``size`` and a similar one of at least that size can differ in, at similarity num / den."""
    return size * (den - num) // num


@lru_cache(maxsize=4096)
def bands_of(size: int, num: int, den: int) -> tuple[int, ...]:
    """The numbers of the bands whose keys a set gives: its own, and the one below if sets there can be similar."""
    band, low = 0, 1
    while (high := max(low + 1, int(low * BAND))) <= size:
        band, low, below = band + 1, high, low
    if band and size * num <= (low - 1) * den:
        # Bands grow faster than similar sizes differ, so one band down is enough, except for the smallest.
        return (band, band - 1) if below * den < size * num or band == 1 else (band, band - 1, band - 2)
    return (band,)


@lru_cache(maxsize=256)
def allocation(band: int, num: int, den: int) -> tuple[int, int]:
    """How many segments of a band give one-deletion keys, and how many give only their own."""
    low = 1
    for _ in range(band):
        low = max(low + 1, int(low * BAND))
    high = max(low + 1, int(low * BAND)) - 1
    needed = difference(high, num, den) + 1

    def cost(deleting: int) -> float:
        segments = deleting + max(0, needed - 2 * deleting)
        size = low / segments
        return segments + deleting * size + MEETING_COST * segments * np.exp(-size)

    deleting = min(range((needed + 1) // 2 + 1), key=cost)
    return deleting, max(0, needed - 2 * deleting)


def _marked(keys: np.ndarray, elements: np.ndarray) -> np.ndarray:
    return (keys & ~np.uint64(1)) | (elements <= WEAK).astype(np.uint64)


def segment_keys(elements: np.ndarray, num: int, den: int) -> np.ndarray:
    """All keys of a set of distinct hashes."""
    size, keys = len(elements), []
    if not size:
        return np.zeros(0, np.uint64)
    spread, parts = _mix(elements + SALT), _mix(elements ^ SALT)
    for band in bands_of(size, num, den):
        deleting, plain = allocation(band, num, den)
        segment = (parts % np.uint64(deleting + plain)).astype(np.int64)
        # A sum stands for a segment's elements, so leaving one out is a subtraction.
        total = np.zeros(deleting + plain, np.uint64)
        np.add.at(total, segment, spread)
        held = np.bincount(segment, minlength=deleting + plain)
        label = _mix(np.arange(deleting + plain, dtype=np.uint64) + np.uint64(band << 32))
        open_units = difference(size, num, den) + 1  # smaller sets of a band differ in fewer elements and need fewer segments
        deleted = min(deleting, (open_units + 1) // 2)
        used = deleted + min(plain, max(0, open_units - 2 * deleted))
        keys.append(_marked(_mix(total[:used] + label[:used]), held[:used]))
        inside = segment < deleted
        keys.append(_marked(_mix(total[segment[inside]] - spread[inside] + label[segment[inside]]), held[segment[inside]] - 1))
        if deleted >= MANY_SEGMENTS and size >= FILLED * (deleting + plain):
            keys[-2:] = [k[k & np.uint64(1) == 0] for k in keys[-2:]]
    return np.unique(np.concatenate(keys))
