"""Dimension joins broadcast only under the size limit and give the same rows either way."""

from daylake.operators.joins import estimated_bytes, join_dimension


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_only_under_limit(spark):
    facts = spark.range(1000).selectExpr("id % 10 AS k", "id")
    dim = spark.range(10).selectExpr("id AS k", "id * 2 AS v")
    assert estimated_bytes(dim) > 0
    small = join_dimension(facts, dim, "k")
    large = join_dimension(facts, dim, "k", limit_bytes=0)
    assert "broadcast" in _plan(small).lower() and "broadcast" not in _plan(large).lower()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
