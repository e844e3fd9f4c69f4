"""Which sets are compared: those that meet under a key, without chaining unlike ones together."""

import numpy as np

from viaduct.llm.jaccard_join import candidate_clusters
from viaduct.llm.set_keys import WEAK, segment_keys


def test_keys_of_few_shingles_do_not_chain_clusters(spark):
    even = [(10, 1), (10, 2), (12, 3), (12, 4)]
    odd = [(7, 2), (7, 3), (9, 1), (9, 2), (11, 5)]
    found = candidate_clusters(spark.createDataFrame(even + odd, "key long, node long"))
    assert sorted(map(tuple, found.select("cluster", "node").collect())) == [(1, 1), (1, 2), (3, 3), (3, 4), (7, 2), (7, 3)]


def test_similar_sets_of_every_size_still_share_a_key():
    random = np.random.default_rng(3)
    for size in [*range(4, 60), 200, 900, 1500, 4000]:
        elements = random.integers(0, 1 << 48, size, dtype=np.uint64)
        shorter = elements[: -(-size * 8 // 10)]
        assert np.intersect1d(segment_keys(np.unique(elements), 8, 10), segment_keys(np.unique(shorter), 8, 10)).size, size


def test_small_sets_agree_in_few_elements():
    keys = segment_keys(np.arange(WEAK, dtype=np.uint64), 8, 10)
    assert len(keys) and (keys & np.uint64(1) == 1).all()
