"""What encoders keep in a worker's memory: few rows at a time, and the chunks that texts keep using."""

import pyarrow as pa

from viaduct.llm import bpe
from viaduct.llm.chunks import ChunkMemo


def test_ids_leave_the_worker_a_few_rows_at_a_time():
    replay = bpe.MergeReplay({bytes([b]): b for b in range(256)} | {b"ab": 256})
    texts = [None, "abc", *["ab"] * (2 * bpe.SLICE)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    slices = list(bpe.encoded_slices(iter([batch]), 1, replay))
    assert [b.num_rows for b in slices] == [bpe.SLICE, bpe.SLICE, 2]
    rows = pa.Table.from_batches(slices)
    assert rows["id"].to_pylist() == list(range(len(texts)))
    assert rows["text"].to_pylist() == [[], [256, 99], *[[256]] * (2 * bpe.SLICE)]


def test_chunks_of_several_lots_are_remembered():
    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [c.encode() for c in chunks]

    memo = ChunkMemo(encode, limit=20)
    lots = [["x often " + " ".join(f"w{lot}-{i}" for i in range(8))] for lot in range(6)]
    others = ["x " + " ".join(f"other{i}" for i in range(8))]
    for lot in (*lots[:2], others, *lots[2:]):
        assert memo.encode_texts(lot) == [lot[0].encode()]
        assert len(memo.codes) <= 20
    assert encoded.count(" often") == 1


def test_many_proven_chunks_stay_within_the_limit():
    memo = ChunkMemo(lambda chunks: [c.encode() for c in chunks], limit=20)
    for first in (*range(0, 60, 5), *range(0, 60, 5)):
        text = "x " + " ".join(f"w{i}" for i in range(first, first + 10))
        assert memo.encode_texts([text]) == [text.encode()]
        assert len(memo.codes) <= 20
