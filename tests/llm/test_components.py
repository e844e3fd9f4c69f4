"""Connected components: right on long chains as well as on stars, without following joined edges again."""

import random

from viaduct.llm import components as module


def smallest_reachable(edges):
    parent = {x: x for a, b in edges if a != b for x in (a, b)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_edges_within_a_group_are_not_followed_again(spark, monkeypatch):
    letters = random.Random(5)
    chain = letters.sample(range(1000), 40)
    hubs = [(leaf, hub) for leaf in range(2000, 2060) for hub in (3000, 3001, 3002)]
    edges = [*zip(chain, chain[1:], strict=False), *hubs, (7000, 7000), (-5, 4000), (4000, -5)]
    followed, stored = [], module.stored

    def counting(df, name):
        kept = stored(df, name)
        if name == "graph-edges":
            followed.append(kept.count())
        return kept

    monkeypatch.setattr(module, "stored", counting)
    found = module.components(spark.createDataFrame(edges, "a long, b long")).select("node", "component").collect()
    assert dict(map(tuple, found)) == smallest_reachable(edges)
    assert len(found) == len(smallest_reachable(edges))
    assert followed[0] == len(edges) - 1
    assert followed[1] < followed[0] / 2 and followed[-1] == 0


def test_no_edges_give_no_rows(spark):
    assert module.components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()
