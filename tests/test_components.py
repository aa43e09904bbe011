"""Connected components against a plain search, on chains, hubs and random graphs."""

import random

from devpulse.operators.components import connected_components


def plain(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        if node not in found:
            reach = [node]
            while reach:
                at = reach.pop()
                if at not in found:
                    found[at] = node
                    reach += near[at]
    return found


def test_components_equal_a_plain_search(spark):
    pick = random.Random(4)
    chain = list(range(1000, 1300))
    pick.shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), *((5, i) for i in range(6, 300)), (7, 7), (400, 400), (401, 402), (402, 401)]
    edges += [(pick.randint(2000, 2400), pick.randint(2000, 2400)) for _ in range(180)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == plain(edges) and len(got) == len(plain(edges))
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []
