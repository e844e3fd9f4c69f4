"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Instead of merging each text on its own, a batch of the corpus is reduced to its distinct words and
all of their merges are replayed together. An index holds, for every place, the merge that its token pair
allows. Each pass looks up where every word's next merge in rank order stands, applies it at all of these
places at once, and brings the index up to date for the neighbours it touched. Time grows in proportion to the length of a word,
not with its square. Words already encoded are remembered, within a bound, for later batches.

Defined results: a NULL or empty text has no ids and decodes to no bytes; any text decodes to exactly
its UTF-8 bytes; special-token strings in a text are ordinary text. A column that has the name of
an output column is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viaduct.llm.chunks import ChunkMemo
from viaduct.llm.files import read_small_file

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of new words whose merges are replayed together.
REPLAY_BYTES = 1 << 20

#: Rows that are encoded or decoded at a time, and chunks of text that a worker remembers: together they bound its memory.
SLICE, REMEMBERED = 250, 150_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class MergeReplay:
    """Applies the merges of a rank table to many words at once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.size = max(ranks.values()) + 1
        merged: dict[int, int] = {}
        early: set[int] = set()  # tokens that take part in a merge of a lower rank than their own
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merged[left * self.size + right] = rank
                    early.update(part for part in (left, right) if part > rank)
        self.pairs = np.array(sorted(merged))
        self.pair_ranks = np.array([merged[p] for p in self.pairs.tolist()], np.int32)
        self.early = np.isin(np.arange(self.size + 1), list(early))
        self.memo = ChunkMemo(self._encode_chunks, REMEMBERED)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as little-endian 32-bit integers."""
        pieces = [[p.encode("utf-8") for p in self.pieces(c)] for c in chunks]
        known = self.encode_words({w for words in pieces for w in words})
        return [b"".join(map(known.__getitem__, words)) for words in pieces]

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, in the same form."""
        known = {w: self.ranks[w].to_bytes(4, "little") for w in words if w in self.ranks}
        block: list[bytes] = []
        size = 0
        for word in words.difference(known):
            block.append(word)
            size += len(word)
            if size >= REPLAY_BYTES:
                known.update(zip(block, self._replay(block), strict=True))
                block, size = [], 0
        known.update(zip(block, self._replay(block), strict=True))
        return known

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or the number of tokens if there is none."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.size).astype(np.int32)

    def _replay(self, words: list[bytes]) -> list[bytes]:
        """Merges all words side by side: each pass applies every word's next merge wherever its pair stands in the word."""
        if not words:
            return []
        none = self.size
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)].astype(np.int32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ranks = np.append(self._ranks_of(ids[:-1], ids[1:]), np.int32(none))
        ranks[np.cumsum(sizes) - 1] = none  # the last token of a word has no partner
        done_words, done_ids = [], []
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            best = np.minimum.reduceat(ranks, starts)
            if (best == none).any():
                open_ids = np.repeat(best < none, lengths)
                done_words.append(word[~open_ids])
                done_ids.append(ids[~open_ids])
                ids, word, ranks = ids[open_ids], word[open_ids], ranks[open_ids]
                best, lengths = best[best < none], lengths[best < none]
            places = np.flatnonzero(ranks == np.repeat(best, lengths))
            # Where places follow each other, as in 'aaaa', every other pair is merged, from the left.
            run = np.flatnonzero(np.append(True, np.diff(places) > 1)[: len(places)])
            offset = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            first = np.append(True, np.diff(word[places]) > 0)[: len(places)]
            places = places[(offset % 2 == 0) & (first | ~self.early[ranks[places]])]
            ids[places] = ranks[places]
            kept = np.ones(len(ids), bool)
            kept[places + 1] = False
            ids, word, ranks = ids[kept], word[kept], ranks[kept]
            places -= np.arange(len(places))
            touched = np.concatenate((places, places[places > 0] - 1))
            partner = np.minimum(touched + 1, len(ids) - 1)
            ranks[touched] = np.where((partner > touched) & (word[partner] == word[touched]), self._ranks_of(ids[touched], ids[partner]), none)
        word, ids = np.concatenate(done_words), np.concatenate(done_ids)
        order = np.argsort(word, kind="stable")
        codes = ids[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [codes[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_texts(self, texts: list[str | None]) -> pa.Array:
        codes = self.memo.encode_texts(texts)
        offsets = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))


class TokenBytes:
    """Turns token ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each row's tokens, which lie end to end once the tokens are taken in order."""
        taken = self.tokens.take(ids.flatten())
        ends = np.append(0, np.cumsum(pc.binary_length(taken).to_numpy(zero_copy_only=False)))
        rows = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)))
        offsets = ends[rows].astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), taken.buffers()[2]]).cast(pa.binary())


def _in_slices(function: Callable[[pa.Array], pa.Array], column: pa.Array) -> pa.Array:
    """``function`` of a column, applied to few rows at a time, so that what it makes on the way stays small."""
    return pa.concat_arrays([function(column.slice(i, SLICE)) for i in range(0, max(1, len(column)), SLICE)])


@lru_cache(maxsize=2)
def _replay_for(data: bytes, pattern: str) -> MergeReplay:
    """Kept by the worker process, so tasks share the merge table and the words encoded so far."""
    return MergeReplay(parse_ranks(data), pattern)


@lru_cache(maxsize=2)
def _bytes_for(data: bytes) -> TokenBytes:
    return TokenBytes(parse_ranks(data))


def decoder(spark: SparkSession, ranks_path: str):
    """A column function: an array of token ids to the bytes they stand for."""
    data = spark.sparkContext.broadcast(read_small_file(spark, ranks_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _in_slices(_bytes_for(data.value).decode, ids)

    return decode


def encoded_slices(batches: Iterator[pa.RecordBatch], at: int, replay: MergeReplay) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at a time, with ids in place of the texts in column number ``at``."""
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE):
            rows = batch.slice(i, SLICE)
            yield rows.set_column(at, batch.schema.names[at], replay.encode_texts(rows.column(at).to_pylist()))


def encode_documents(docs: DataFrame, ranks_path: str, text: str | Column = "text", ids: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text in the column ``ids``.

    With the same name for both, the ids take the place of the texts. Ids leave the worker a few rows at a time.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_small_file(docs.sparkSession, ranks_path))
    texts = docs.withColumn(ids, F.col(text) if isinstance(text, str) else text)
    at = texts.columns.index(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_slices(batches, at, _replay_for(data.value, pattern))

    fields = [T.StructField(ids, T.ArrayType(T.IntegerType())) if f.name == ids else f for f in texts.schema]
    return texts.mapInArrow(encode, T.StructType(fields))


def decode_documents(docs: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for in the column ``decoded``."""
    return docs.withColumn(decoded, decoder(docs.sparkSession, ranks_path)(F.col(ids)))
