from doorstep.operators.components import connected_components


def test_a_long_chain_numbered_backwards_is_one_component(spark):
    chain = [1, *range(1000, 1, -1)]
    edges = spark.createDataFrame([(min(p), max(p)) for p in zip(chain, chain[1:])], "a long, b long")
    labels = connected_components(edges).collect()
    assert len(labels) == 1000
    assert {r["label"] for r in labels} == {1}


def test_separate_components_and_no_edges(spark):
    edges = spark.createDataFrame([(1, 5), (5, 9), (2, 3), (2, 3)], "a long, b long")
    labels = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert labels == {1: 1, 5: 1, 9: 1, 2: 2, 3: 2}
    assert connected_components(edges.limit(0)).count() == 0
