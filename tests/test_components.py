"""Connected components on paths, stars and loops."""

from dockline.operators.components import connected_components


def test_long_path_star_and_loop(spark):
    path = [(i + 1, i) for i in range(10, 1010)]
    star = [(5000, i) for i in range(5001, 5040)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (2, None), (5003, 5000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 10 for i in range(10, 1011)}, **{i: 5000 for i in range(5000, 5040)}, 7: 7}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").collect() == []
