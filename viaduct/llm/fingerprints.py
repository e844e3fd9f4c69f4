"""Document fingerprints: the k smallest hashes of a text's word shingles (a bottom-k sketch).

Two sketches estimate how much two texts share without the texts: their resemblance (common part of
the union), the containment of one in the other, and the number of distinct shingles. Sketches of
parts merge into the sketch of the whole, so a fingerprint of a source or of the corpus needs no
second pass over the texts. With ``k`` hashes the standard error of a resemblance is at most
0.5 / sqrt(k); sketches of texts with fewer than ``k`` distinct shingles are exact.

Words are separated by ASCII white space, A to Z count as lower case, and a text with fewer words than a
shingle has a single one. Defined results: NULL, empty and wordless texts have an empty sketch, which
resembles only other empty ones; NULL sketches give NULL estimates; groups are merged with NULL as a
group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 256
SHINGLE_WORDS = 5
#: Hashes are 48 bits wide; sketches hold them in ascending order.
HASH_BITS = 48
BASE = 0x9E3779B97F4A7C15
FOLDED = np.arange(256, dtype=np.uint64) + 1
FOLDED[65:91] += 32
FOLDED[[9, 10, 11, 12, 13, 32]] = 0  # white space


def _mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class ShingleHasher:
    """Hashes all shingles of a text at once; ``powers`` grow with the longest text seen."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            steps = np.full(2 * size, BASE, np.uint64)
            back = np.full(2 * size, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverse = np.cumprod(steps), np.cumprod(back)

    def __call__(self, text: str | None) -> np.ndarray:
        letters = FOLDED[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
        inside = letters != 0
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if not len(starts):
            return np.zeros(0, np.uint64)
        self._grow(len(letters))
        # A polynomial in each word's letters, whatever its place in the text.
        word = _mix(np.add.reduceat(letters * self.powers[: len(letters)], starts) * self.inverse[starts])
        size = min(self.words, len(word))
        count = len(word) - size + 1
        total = np.full(count, size, np.uint64)
        for i in range(size):
            total = total * np.uint64(BASE) + word[i : i + count]
        return _mix(total) >> np.uint64(64 - HASH_BITS)


def bottom_k(hashes: np.ndarray, k: int = K) -> np.ndarray:
    return np.unique(hashes)[:k]


def fingerprint(text: str | Column, k: int = K, words: int = SHINGLE_WORDS) -> Column:
    """The sketch of each whole text, an array of at most ``k`` ascending hashes."""
    hasher = ShingleHasher(words)

    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        found = [bottom_k(hasher(t.as_py()), k).astype(np.int64) for t in texts]
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found or [np.zeros(0, np.int64)])))

    return sketch(F.col(text) if isinstance(text, str) else text)


def _union(a: Column, b: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: str, b: str, k: int = K) -> Column:
    """The estimated share of common shingles in all shingles of two texts, from their sketches' columns."""
    first, second = F.col(a), F.col(b)
    union = _union(first, second, k)
    shared = F.size(F.array_intersect(F.array_intersect(first, second), union)) / F.size(union)
    return F.when(first == second, 1.0).when(F.size(F.array_union(first, second)) > 0, shared)


def distinct_shingles(a: str | Column, k: int = K) -> Column:
    """The estimated number of distinct shingles; exact below ``k``."""
    sketch = F.col(a) if isinstance(a, str) else a
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) * float(1 << HASH_BITS) / F.element_at(sketch, -1))


def containment(a: str, b: str, k: int = K) -> Column:
    """The estimated share of the first text's shingles that the second one has, too."""
    union = distinct_shingles(_union(F.col(a), F.col(b), k), k)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), resemblance(a, b, k) * union / distinct_shingles(a, k)))


def merge_fingerprints(sketches: DataFrame, group: str, sketch: str = "fingerprint", k: int = K) -> DataFrame:
    """One sketch per ``group``, as if of all its texts together.

    Every batch of rows is merged where it lies, so a group that owns a large part of the table reaches
    its final task as one sketch per batch.
    """
    kind = dict(sketches.dtypes)[group]
    schema = f"`{group}` {kind}, `{sketch}` array<bigint>"

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(group, dropna=False, sort=False)[sketch]
        made = [(key, bottom_k(np.concatenate([np.zeros(0, np.int64), *(s for s in part if s is not None)]), k)) for key, part in groups]
        return pd.DataFrame({group: pd.Series([m[0] for m in made], dtype=rows[group].dtype), sketch: [m[1] for m in made]})

    def partly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (merged(b) for b in batches if len(b))

    return sketches.select(group, sketch).mapInPandas(partly, schema).groupBy(group).applyInPandas(merged, schema)
