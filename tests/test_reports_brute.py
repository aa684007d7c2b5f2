"""More reports over a replay, each against a brute-force recomputation in Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import seqmodel

from unitflow.plans import reports
from unitflow.plans.replay import replay_tables
from unitflow.sources.tables import Tables


@pytest.fixture(scope="module")
def replayed(spark, data_dir):
    base = f"{data_dir}/odd"
    r = replay_tables(spark, base)
    cmds = {c["seq"]: c for c in seqmodel.load(base, "commands")}
    wh = {w["warehouse_id"]: w for w in seqmodel.load(base, "warehouse")}
    return base, r, seqmodel.run(base), cmds, wh


def _month(ts):
    return dt.date(ts.year, ts.month, 1)


def test_sales_by_store_month(replayed):
    _, r, m, cmds, _ = replayed
    want = defaultdict(lambda: [set(), 0, Decimal("0.00")])
    for mv in m["moves"]:
        if mv["kind"] == "S":
            k = (mv["from_id"], _month(cmds[mv["seq"]]["ts"]))
            want[k][0].add(m["status"][mv["seq"]][2])
            want[k][1] += 1
            want[k][2] += mv["amount"] or 0
    got = {(x.warehouse_id, x.month): (x.orders, x.units, x.revenue) for x in reports.sales_by_store_month(r).collect()}
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in want.items()}


def test_transfer_volume_by_hop(replayed):
    _, r, m, cmds, wh = replayed
    want = defaultdict(lambda: [0, set(), Decimal("0.00")])
    for mv in m["moves"]:
        if mv["kind"] == "T":
            k = (_month(cmds[mv["seq"]]["ts"]), wh[mv["from_id"]]["type_id"], wh[mv["to_id"]]["type_id"])
            want[k][0] += 1
            want[k][1].add(mv["seq"])
            want[k][2] += mv["amount"] or 0
    got = {(x.month, x.sender_type, x.receiver_type): (x.units, x.orders, x.amount)
           for x in reports.transfer_volume_by_hop(r, Tables(r.spark, replayed[0]).warehouse).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_stockout_and_rejections(replayed):
    _, r, m, cmds, _ = replayed
    want = defaultdict(list)
    for s, (k, st, _) in m["status"].items():
        if k == "S" and st == "insufficient_stock":
            c = cmds[s]
            want[(c["warehouse_id"], c["product_id"])].append(c)
    got = {(x.warehouse_id, x.product_id): x for x in reports.stockout_report(r).collect()}
    assert set(got) == set(want)
    for k, cs in want.items():
        g = got[k]
        assert g.rejected_sales == len(cs) and g.units_requested == sum(c["quantity"] for c in cs)
        assert g.first_ts == min(c["ts"] for c in cs) and g.last_ts == max(c["ts"] for c in cs)
        assert g.on_hand_at_end == m["stock"].get((k[1], k[0]), 0)
    rej = Counter((_month(cmds[s]["ts"]), k, st) for s, (k, st, _) in m["status"].items())
    got_rej = {(x.month, x.kind, x.status): x.commands for x in reports.rejection_summary(r).collect()}
    assert got_rej == dict(rej)


def test_stock_aging(replayed):
    _, r, m, cmds, _ = replayed
    arrived = {}
    for mv in sorted(m["moves"], key=lambda x: x["seq"]):
        if mv["kind"] in ("A", "T"):
            arrived[mv["serial"]] = cmds[mv["seq"]]["ts"]
    want = defaultdict(lambda: [0, Decimal("0.00")])
    end = dt.datetime(2022, 1, 1)
    for s, u in m["units"].items():
        if u["is_sold"] is False:
            a = arrived.get(s)
            if a is None:
                b = "opening"
            else:
                days = (end - a).total_seconds() // 86400
                b = "0-29d" if days < 30 else ("30-89d" if days < 90 else "90d+")
            k = (u["warehouse_id"], u["product_id"], b)
            want[k][0] += 1
            want[k][1] += u["actual_cost"] or 0
    got = {(x.warehouse_id, x.product_id, x.bucket): (x.units, x.value) for x in reports.stock_aging(r).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == v[1] or (got[k][1] is None and v[1] == 0) for k, v in want.items())


def test_unit_lead_time(replayed):
    base, r, m, cmds, _ = replayed
    made = {mv["serial"]: cmds[mv["seq"]]["ts"] for mv in m["moves"] if mv["kind"] == "A"}
    asm = {}
    for a in seqmodel.load(base, "assembled"):
        asm[a["serial"]] = min(asm.get(a["serial"], a["ts"]), a["ts"])
    got = {x.serial: x for x in reports.unit_lead_time(r, Tables(r.spark, base).assembled).collect()}
    sales = [mv for mv in m["moves"] if mv["kind"] == "S"]
    assert len(got) == len(sales)
    for mv in sales:
        g = got[mv["serial"]]
        produced = made.get(mv["serial"], asm.get(mv["serial"]))
        assert g.produced_ts == produced and g.sold_ts == cmds[mv["seq"]]["ts"]
        hops = sum(1 for x in m["moves"] if x["serial"] == mv["serial"] and x["kind"] == "T" and x["seq"] < mv["seq"])
        assert g.transfers == hops
        if produced is not None:
            assert abs(g.lead_days - (g.sold_ts - produced).total_seconds() / 86400) < 1e-9
