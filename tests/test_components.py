from lakeshift.operators.components import connected_components


def _labels(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "v long")
    e = spark.createDataFrame(edges, "a long, b long")
    return {r.v: r.label for r in connected_components(v, e).collect()}


def test_chain_of_many_vertices_is_one_component(spark):
    n = 150
    assert set(_labels(spark, range(n), [(i + 1, i) for i in range(n - 1)]).values()) == {0}


def test_star_loop_repeat_and_lone_vertices(spark):
    edges = [(9, i) for i in range(5, 9)] + [(9, 5), (5, 9), (3, 3), (1, 2)]
    got = _labels(spark, range(1, 11), edges)
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 10: 10}


def test_no_edges(spark):
    assert _labels(spark, [4, 7], []) == {4: 4, 7: 7}
