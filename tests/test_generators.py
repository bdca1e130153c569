"""The random graph generator is repeatable and has the promised shape."""

from pyspark.sql import functions as F

from graphweave.sources.generators import lognormal_graph


def test_shape_and_repeatability(spark):
    v, e = lognormal_graph(spark, 100, 4.0, 1.3, seed=7)
    rows = {r.id: r.degree for r in v.collect()}
    assert sorted(rows) == list(range(100))
    assert all(0 <= d < 100 for d in rows.values())
    out = {r.src: r["count"] for r in e.groupBy("src").count().collect()}
    assert out == {k: d for k, d in rows.items() if d > 0}
    assert e.filter((F.col("dst") < 0) | (F.col("dst") >= 100)).count() == 0
    assert set(r.attr for r in e.select("attr").distinct().collect()) == {1}
    _, again = lognormal_graph(spark, 100, 4.0, 1.3, seed=7, num_partitions=7)
    assert sorted(map(tuple, e.collect())) == sorted(map(tuple, again.collect()))
