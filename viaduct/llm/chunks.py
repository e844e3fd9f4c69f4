"""Cutting texts where no byte-level BPE token can cross, so that chunks can be encoded once each.

The split pattern of byte-level BPE puts a single space in front of the word after it. A text can
therefore be cut at every space that stands between two visible characters: each later chunk is
encoded with its space in front, and the ids of the chunks in order are the ids of the text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

WHITE_RUN = re.compile(r"\s\s")
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def cut(text: str) -> list[str]:
    """The chunks of a text; all but the first lack the space that stood in front of them."""
    return SAFE_SPACE.split(text) if WHITE_RUN.search(text) else text.split(" ")


def lots(texts: list[str | None], letters: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about so many letters: what is made of them at one time stays small."""
    lot: list[str | None] = []
    size = 0
    for text in texts:
        lot.append(text)
        size += len(text or "")
        if size >= letters:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


class ChunkMemo:
    """Encodes texts chunk by chunk and remembers the codes of chunks seen before.

    ``encode`` turns a list of chunks into one ``bytes`` code each. Once more than ``limit`` chunks are
    remembered, only those of the latest lot stay and those that several lots had, so a worker's memory doesn't
    grow with the corpus; results never depend on it. Where the latter fill most of the memory, they have to prove themselves anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.codes: dict[str, bytes] = {}
        self.proven: set[str] = set()

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """One code per text: the joined codes of its chunks (a missing text counts as empty)."""
        return [code for lot in lots(texts) for code in self._encode_lot(lot)]

    def _encode_lot(self, texts: list[str | None]) -> list[bytes]:
        parts = [cut(t or "") for t in texts]
        heads = self.encode([p.pop(0) for p in parts])
        distinct = set(itertools.chain.from_iterable(parts))
        new = list(distinct.difference(self.codes))
        self.proven.update(distinct.difference(new))
        self.codes.update(zip(new, self.encode([" " + c for c in new]), strict=True))
        code = self.codes.__getitem__
        out = [head + b"".join(map(code, p)) for head, p in zip(heads, parts, strict=True)]
        if len(self.codes) > self.limit:
            self.codes = {c: code(c) for c in self.proven | distinct}
            if 4 * len(self.codes) > 3 * self.limit:
                self.proven = set()
                if len(self.codes) > self.limit:
                    self.codes = {c: code(c) for c in distinct}
        return out
