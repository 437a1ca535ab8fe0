"""Connected components against a plain search."""

import random

from chatlake.llm import components as C


def _roots(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [start] if start not in roots else []
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo.extend(near[node])
    return {(node, root) for node, root in roots.items() if node != root}


def test_chains_stars_and_repeated_links(spark, monkeypatch):
    rng = random.Random(5)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5, n) for n in range(6, 60)] + [(7, 7), (3, 2), (2, 3), (-4, 3)]
    links += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    monkeypatch.setattr(C, "HELD", 16)
    rows = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = [(r.node, r.root) for r in C.components(rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _roots([link for link in links if link[0] != link[1]])
    assert C.components(rows.limit(0)).count() == 0
