"""Reports over a replay, against brute-force recomputation from the sequential model."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import seqmodel
from pyspark.sql import functions as F

from unitflow.plans import reports
from unitflow.plans.replay import replay_tables
from unitflow.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, replay_tables(spark, base), seqmodel.run(base)


def test_invariants_hold(replayed):
    base, r, _ = replayed
    got = {row.check_name: row.violations
           for row in reports.replay_invariant_check(r, Tables(r.spark, base).units).collect()}
    assert got == {k: 0 for k in ["negative_stock", "stock_vs_units", "units_conserved", "serial_unique",
                                  "ledger_vs_movements", "refund_equals_sale"]}


def test_node_flow(replayed):
    _, r, m = replayed
    want = defaultdict(lambda: [0, 0, 0, Decimal("0.00")])
    for mv in m["moves"]:
        if mv["to_id"] is not None:
            want[mv["to_id"]][0] += 1
            want[mv["to_id"]][3] += mv["amount"] or 0
        if mv["from_id"] is not None:
            want[mv["from_id"]][1 if mv["kind"] == "T" else 2] += 1
    got = {x.warehouse_id: [x.units_in, x.units_out, x.units_sold, x.value_in] for x in reports.node_flow(r).collect()}
    assert got == dict(want)


def test_daily_ledger_totals(replayed):
    _, r, m = replayed
    ts = {x.seq: x.ts for x in r.commands.select("seq", "ts").collect()}
    count = Counter((ts[s].date(), v[0]) for s, v in m["status"].items() if v[1] == "ok")
    got = {(x.day, x.kind): x.transactions for x in reports.daily_ledger_totals(r.ledger()).collect()}
    assert got == dict(count)


def test_unit_history_steps_are_consecutive(replayed):
    _, r, _ = replayed
    t = Tables(r.spark, replayed[0])
    h = reports.unit_history(r, t.assembled, t.sale_order, t.sale_detail)
    bad = h.groupBy("serial").agg(F.count(F.lit(1)).alias("n"), F.max("step").alias("m"), F.min("step").alias("a")) \
        .filter((F.col("n") != F.col("m")) | (F.col("a") != 1))
    assert bad.count() == 0
    moved = r.movements.filter(F.col("serial").isNotNull()).count()
    assert h.filter(F.col("seq").isNotNull()).count() == moved


def test_retail_units_are_the_store_rows(replayed):
    base, r, _ = replayed
    t = Tables(r.spark, base)
    detail = reports.product_detail(r, t.assembled, t.warehouse, t.product)
    retail = reports.retail_units(detail)
    assert retail.count() == detail.filter(F.col("location_type") == "Retail Store").count() > 0
    assert set(x.is_sold for x in detail.select("is_sold").distinct().collect()) <= {"YES", "NO"}


def test_dwell_time_pairs_departures_with_arrivals(replayed):
    base, r, m = replayed
    got = reports.dwell_time_by_tier(r, Tables(r.spark, base).warehouse)
    total = got.agg(F.sum("departures")).first()[0]
    assert total == sum(1 for mv in m["moves"] if mv["kind"] in ("T", "S"))
    # Brute force: a departure has a known arrival when the unit's previous move brought it there.
    last_to, known = {}, 0
    for mv in sorted(m["moves"], key=lambda x: x["seq"]):
        if mv["kind"] in ("T", "S") and last_to.get(mv["serial"]) == mv["from_id"]:
            known += 1
        if mv["kind"] in ("A", "T"):
            last_to[mv["serial"]] = mv["to_id"]
    assert total - got.agg(F.sum("unknown_arrival")).first()[0] == known
    assert got.filter(F.col("mean_days") < 0).count() == 0
