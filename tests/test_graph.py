import random

from tidewater.operators.graph import connected_components


def test_components_of_long_chains_and_isolated_nodes(spark):
    rnd = random.Random(2)
    # Made-up graph: a 600-node path with shuffled ids, a small cycle, isolated nodes.
    ids = [f"n{i:04d}" for i in range(700)]
    rnd.shuffle(ids)
    chain = ids[:600]
    edges = [(chain[i], chain[i + 1]) for i in range(599)]
    cycle = ids[600:610]
    edges += [(cycle[i], cycle[(i + 1) % 10]) for i in range(10)]
    edges.append((chain[5], chain[5]))
    nodes = spark.createDataFrame([(n,) for n in ids], "node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    want = {n: min(chain) for n in chain}
    want.update({n: min(cycle) for n in cycle})
    want.update({n: n for n in ids[610:]})
    assert got == want
