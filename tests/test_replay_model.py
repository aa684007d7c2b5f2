"""The distributed replay against a plain sequential model, on real tables."""

import pytest
import seqmodel
from pyspark.sql import functions as F

from unitflow.plans.replay import opening_units, replay_tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_equals_sequential_model(spark, data_dir, name):
    base = f"{data_dir}/{name}"
    r = replay_tables(spark, base)
    m = seqmodel.run(base)
    got = {x.seq: (x.kind, x.status, x.reference_no) for x in r.status.collect()}
    assert got == m["status"]
    moves = {(x.seq, x.serial): (x.kind, x.from_id, x.to_id, x.amount) for x in r.movements.collect()}
    assert moves == {(x["seq"], x["serial"]): (x["kind"], x["from_id"], x["to_id"], x["amount"]) for x in m["moves"]}
    stock = {(x.product_id, x.warehouse_id): x.quantity for x in r.stock_balance().collect()}
    assert stock == m["stock"]
    units = {x.serial: (x.warehouse_id, x.actual_cost, x.is_sold) for x in r.unit_state().collect()}
    assert units == {s: (u["warehouse_id"], u["actual_cost"], u["is_sold"]) for s, u in m["units"].items()}
    assert r.status.filter(F.col("kind") == "R").count() > 0


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = {tuple(x) for x in replay_tables(spark, base).status.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {tuple(x) for x in replay_tables(spark, base).status.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


@pytest.mark.parametrize("kind", ["T", "S", "R"])
def test_single_kind_replays_equal_the_model(spark, data_dir, kind):
    base = f"{data_dir}/odd"
    cmds = [c for c in seqmodel.load(base, "commands") if c["kind"] == kind]
    m = seqmodel.run(base, commands=cmds)
    from unitflow.sources.tables import Tables

    r = replay_tables(spark, base, Tables(spark, base).commands.filter(F.col("kind") == kind))
    assert {x.seq: (x.kind, x.status, x.reference_no) for x in r.status.collect()} == m["status"]
    moves = {(x.seq, x.serial): (x.kind, x.from_id, x.to_id, x.amount) for x in r.movements.collect()}
    assert moves == {(x["seq"], x["serial"]): (x["kind"], x["from_id"], x["to_id"], x["amount"]) for x in m["moves"]}


def test_quantities_match_no_unit(spark, data_dir):
    from unitflow.plans import reports

    r = replay_tables(spark, f"{data_dir}/sf0.001")

    def match():
        raise AssertionError("units were matched")

    r.match = match
    assert r.stock_balance().count() > 0
    assert reports.rejection_summary(r).count() > 0
    assert reports.stockout_report(r).count() > 0
    with pytest.raises(AssertionError):
        r.movements.count()


def test_opening_units_are_dealt_once(spark):
    rows = [("a", 1, 1, 5, False), ("a", 1, 1, 5, False), ("b", 1, 1, 5, False), ("b", 1, 2, 5, False), ("c", 2, 1, None, None),
            (None, 1, 1, 5, False), (None, 2, 1, 5, False)]
    units = spark.createDataFrame(rows, "serial string, product_id bigint, warehouse_id bigint, actual_cost int, is_sold boolean")
    kept = opening_units(units)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[4:]], key=str)


def test_flows_need_no_reference_numbers(spark, data_dir):
    from unitflow.plans import reports
    from unitflow.session import list_names

    r = replay_tables(spark, f"{data_dir}/sf0.001")
    assert reports.node_flow(r).count() > 0
    tables = [set(spark.read.parquet(f"{r.scratch.root}/{name}").columns) for name in list_names(spark, r.scratch.root)]
    assert not [t for t in tables if {"from_id", "reference_no"} <= t]


def test_units_are_written_once_and_not_again_for_each_level(spark, data_dir):
    from unitflow.session import list_names

    r = replay_tables(spark, f"{data_dir}/sf0.001")
    assert r.unit_state().count() > 0
    assert "Exchange" not in r.state.units._jdf.queryExecution().executedPlan().toString()
    tables = [set(spark.read.parquet(f"{r.scratch.root}/{name}").columns) for name in list_names(spark, r.scratch.root)]
    assert len([t for t in tables if {"code", "rank", "gone"} <= t]) <= 2  # units on hand, ranked and with what leaves their node
