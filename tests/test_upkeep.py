"""Merged customers, unrecorded units, unit costs, the nightly view and the transfer outage.

Customers, units and serials of the small tables are made up for the tests.
"""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
import seqmodel
from pyspark.sql import functions as F

from unitflow import jobs
from unitflow.operators.network import ancestors
from unitflow.plans import reports, upkeep
from unitflow.session import Scratch
from unitflow.sources.tables import SCHEMAS, Tables


def _plain_cost_audit(t):
    """The cost audit unit by unit."""
    first = {}
    for a in sorted(t.assembled.collect(), key=lambda a: a.assembly_id):
        first.setdefault(a.serial, a)
    up = {w.warehouse_id: w.supplier_id for w in t.warehouse.collect()}
    out = Counter()
    for u in t.units.distinct().collect():
        if u.serial not in first:
            continue
        a, at, hops, seen = first[u.serial], u.warehouse_id, 0, set()
        while at in up and at != a.factory_id and at not in seen:
            seen.add(at)
            at, hops = up[at], hops + 1
        if at != a.factory_id or at not in up:
            hops = None
        cost = a.production_cost
        for _ in range(hops or 0):
            cost = cost and (cost * Decimal("1.08")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected = None if hops is None else cost
        problem = ("no_route" if hops is None else "missing_cost" if u.actual_cost is None or cost is None
                   else "wrong_cost" if u.actual_cost != expected else None)
        if problem:
            out[(u.serial, u.product_id, u.warehouse_id, hops, u.actual_cost, expected, problem)] += 1
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_unit_costs_equal_a_walk_of_each_unit(spark, data_dir, name):
    base = f"{data_dir}/{name}"
    assert Counter(map(tuple, jobs.unit_cost_audit(spark, base).collect())) == _plain_cost_audit(Tables(spark, base))


def test_ancestors_of_a_chain_a_loop_and_a_missing_supplier(spark):
    rows = [(1, None), (2, 1), (3, 2), (10, 11), (11, 10), (12, 11), (20, 99)]
    nodes = spark.createDataFrame(rows, "warehouse_id long, supplier_id long")
    assert {tuple(r) for r in ancestors(nodes, Scratch(spark, "test")).collect()} == {
        (1, 1, 0), (2, 2, 0), (2, 1, 1), (3, 3, 0), (3, 2, 1), (3, 1, 2), (10, 10, 0), (10, 11, 1), (11, 11, 0), (11, 10, 1),
        (12, 12, 0), (12, 11, 1), (12, 10, 2), (20, 20, 0)}


def test_customers_of_one_passport_become_one(spark):
    buyers = [(5, "AB1"), (3, " ab1\t"), (9, "Ab1"), (4, None), (6, ""), (7, "  "), (8, "C2"), (1, None)]
    buyer = spark.createDataFrame(buyers, "customer_id long, passport_no string")
    merged = upkeep.merged_customers(buyer)
    assert {tuple(r) for r in merged.collect()} == {(5, 3), (9, 3)}
    sales = spark.createDataFrame([(1, 5), (2, 5), (2, 5), (3, 3), (4, None), (5, 8)], "sale_no long, customer_id long")
    moved = upkeep.with_kept_customers(sales, merged)
    assert moved.columns == sales.columns
    assert Counter(map(tuple, moved.collect())) == {(1, 3): 1, (2, 3): 2, (3, 3): 1, (4, None): 1, (5, 8): 1}
    assert {tuple(r) for r in upkeep.customer_rows(merged, {"orders": sales}).collect()} == {(5, 3, 2), (9, 3, 0)}
    assert upkeep.merged_customers(buyer.join(merged, "customer_id", "left_anti")).count() == 0


def test_merge_job_counts_rows_of_all_tables(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    found = jobs.merge_duplicate_customers(spark, f"{data_dir}/odd").collect()
    assert found
    for column, rows in (("orders", t.sale_order), ("past_lines", t.past_sale), ("log_commands", t.commands)):
        named = Counter(r.customer_id for r in rows.distinct().collect())
        assert all(r[column] == named[r.customer_id] for r in found)


def test_unrecorded_units_enter_once(spark):
    units = spark.createDataFrame([("a", 1, 9, None, None), ("a", 1, 9, None, None), (None, 1, 9, None, True)], SCHEMAS["units"])
    made = [(2, 1, 50, None, Decimal("3.00"), "b", 1), (1, 2, 51, None, None, "b", 1), (3, 1, 50, None, Decimal("4.00"), "c", 1),
            (4, 1, 50, None, Decimal("4.00"), "a", 1), (5, 1, 50, None, Decimal("4.00"), None, 1)]
    assembled = spark.createDataFrame(made, SCHEMAS["assembled"])
    lines = spark.createDataFrame([(1, 1, "c", None), (2, 1, "c", None), (3, 1, None, None)], SCHEMAS["sale_detail"])
    after = upkeep.with_missing_units(units, assembled, lines)
    assert Counter(map(tuple, after.collect())) == Counter([
        ("a", 1, 9, None, None), (None, 1, 9, None, True), ("b", 2, 51, None, False), ("c", 1, 50, Decimal("4.00"), True)])
    assert upkeep.with_missing_units(after, assembled, lines).count() == 4


def test_nightly_view_shows_each_run(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    found = {run: set() for run in (1, 2)}
    for r in jobs.nightly_product_view(spark, base).collect():
        found[r.run].add(tuple(r)[1:])
    early = t.commands.filter(F.col("ts") < F.lit(jobs.MID_YEAR))
    for run, commands in ((1, early), (2, t.commands)):
        detail = reports.product_detail(jobs._replay(spark, base, commands), t.assembled, t.warehouse, t.product)
        assert found[run] == {tuple(r) for r in reports.holdings(detail).collect()}


def test_sales_without_transfers_equal_two_sequential_replays(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    start, end = dt.datetime(2021, 1, 1), jobs.YEAR_END
    commands = seqmodel.load(base, "commands")
    left = [c for c in commands if c["kind"] != "T" or not start <= c["ts"].replace(tzinfo=None) < end]
    product, want = {c["seq"]: c["product_id"] for c in commands}, {}
    for k, log in enumerate((commands, left)):
        for m in seqmodel.run(base, commands=log)["moves"]:
            if m["kind"] == "S":
                totals = want.setdefault((product[m["seq"]], m["from_id"]), [0, 0, Decimal("0.00"), Decimal("0.00")])
                totals[k] += 1
                totals[2 + k] += m["amount"] or 0
    found = {(r.product_id, r.warehouse_id): [r.sold, r.sold_outage, r.revenue, r.revenue_outage]
             for r in jobs.transfer_outage(spark, base, start, end).collect()}
    assert found == want
    assert any(sold != outage for sold, outage, *_ in found.values())
