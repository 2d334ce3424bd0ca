import random

from examlens.operators.components import connected_components


def labels_of(spark, vertices, edges, kind="string"):
    v = spark.createDataFrame([(x,) for x in vertices], f"v {kind}")
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r.v: r.label for r in connected_components(v, e).collect()}


def test_path_with_least_names_at_its_ends(spark):
    n = 1000
    order = [0, *range(2, n), 1]
    names = [f"V{i:04d}" for i in order]
    got = labels_of(spark, [*names, "LONE"], list(zip(names, names[1:])))
    assert {got[x] for x in names} == {"V0000"}
    assert got["LONE"] == "LONE"


def test_random_graphs_match_union_find(spark):
    rnd = random.Random(5)
    n = 400
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(260)]
    edges += [(7, x) for x in range(300, 340)] + [(3, 3), (5, None), (None, None)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    assert labels_of(spark, range(n), edges, "long") == {x: find(x) for x in range(n)}


def test_no_edges(spark):
    assert labels_of(spark, [4, 2, 2], [], "long") == {4: 4, 2: 2}
