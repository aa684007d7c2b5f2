"""Sketch estimates stay within their promised bounds of the exact answers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from unitflow.operators import sketches
from unitflow.sources.tables import Tables


def test_heavy_hitters_bounds(spark, data_dir):
    cmds = Tables(spark, f"{data_dir}/sf0.01").commands
    got = {(r.product_id, r.warehouse_id): r.est_count for r in sketches.approx_heavy_hitters(cmds).collect()}
    rows = cmds.dropDuplicates(["seq"]).filter(F.col("kind").isin("A", "T", "S") & F.col("product_id").isNotNull()
                                               & F.col("warehouse_id").isNotNull()).collect()
    exact = Counter((r.product_id, r.warehouse_id) for r in rows)
    n = len(rows)
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_distinct_buyers_bounds(spark, data_dir):
    cmds = Tables(spark, f"{data_dir}/sf0.01").commands
    got = {(r.warehouse_id, r.month): r.buyers for r in sketches.approx_distinct_buyers(cmds).collect()}
    exact = {(r.warehouse_id, r.month): r.d for r in cmds.dropDuplicates(["seq"]).filter(
        (F.col("kind") == "S") & F.col("warehouse_id").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        "warehouse_id", F.trunc("ts", "month").alias("month")).agg(F.countDistinct("customer_id").alias("d")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - d) <= max(1, 0.05 * d) for k, d in exact.items())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_cost_quantiles_bounds(spark, data_dir, name):
    t = Tables(spark, f"{data_dir}/{name}")
    got = {r.type_id: r for r in sketches.approx_cost_quantiles(t.units, t.warehouse).collect()}
    u = t.units.distinct().filter(F.col("actual_cost").isNotNull()).join(t.warehouse.select("warehouse_id", "type_id"),
                                                                         "warehouse_id").collect()
    assert set(got) == {x.type_id for x in u}
    for type_id, r in got.items():
        costs = sorted(x.actual_cost for x in u if x.type_id == type_id)
        assert r.n == len(costs)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            assert q in costs
            at = sum(c <= q for c in costs) / len(costs)
            below = sum(c < q for c in costs) / len(costs)
            # Within 0.01 of the target, or the target falls inside q's block of tied costs.
            assert abs(at - p) <= 0.01 or below <= p <= at
