from vitalis.operators.graph import connected_components


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(200, 230)]
    odd = [(None, 3), (4, None), (5, 5), (9, 8), (8, 9), (9, 8)]
    links = spark.createDataFrame(chain + star + odd, "x long, y long")
    got = {r.node: r.component for r in connected_components(links, "x", "y").collect()}
    want = {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 230)]} | {8: 8, 9: 8}
    assert got == want


def test_no_links(spark):
    links = spark.createDataFrame([], "x long, y long")
    assert connected_components(links, "x", "y").count() == 0
