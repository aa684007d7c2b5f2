"""A thirteen-command scenario with hand-computed results.

The ids, names and prices are made up for the test.  The chain is factory
3511 -> 6291 -> 6618 -> 7171 -> stores 13770 and 13772.
"""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import write_tables

from unitflow.plans.replay import replay_tables

T0 = dt.datetime(2021, 1, 1)


def _cmd(seq, kind, product=None, qty=None, node=None, customer=None, sale=None):
    ts = T0 + dt.timedelta(minutes=seq)
    return (seq, ts, ts, kind, product, qty, node, customer, sale, None)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = {
        "continent": [(1, "America")],
        "country": [(52, "Mexico", 1, Decimal("0.05"))],
        "product": [(1210, "Widget", 1, Decimal("100.10")), (1216, "Gadget", 1, Decimal("50.00"))],
        "warehouse": [
            (3511, "Mexico Plant", 1, 52, None), (6291, "Mexico Warehouse", 2, 52, 3511),
            (6618, "Mexico Subdistributor", 3, 52, 6291), (7171, "Mexico 7 Channel Partner", 4, 52, 6618),
            (13770, "Mexico 7 Store 1", 5, 52, 7171), (13772, "Mexico 7 Store 2", 5, 52, 7171),
        ],
        "buyer": [(3, "Ana", "Ruiz", None, "P3")],
        # No header names this line's sale, and the log gives its number to another one.
        "sale_detail": [(1, 1210, "OLD-1", Decimal("5.00"))],
        "commands": [
            _cmd(1, "A", 1210, 10, 3511), _cmd(2, "T", 1210, 6, 6291), _cmd(3, "T", 1210, 7, 6291),
            _cmd(4, "T", 1210, 3, 6291), _cmd(5, "T", 1216, 1, 6291), _cmd(6, "T", 1210, 3, 6618),
            _cmd(7, "T", 1210, 3, 7171), _cmd(8, "T", 1210, 2, 13770), _cmd(9, "S", 1210, 1, 13770, customer=3),
            _cmd(10, "S", 1210, 1, 13772, customer=3), _cmd(11, "R", node=13770, sale=1),
            _cmd(12, "R", node=13770, sale=1), _cmd(13, "R", node=13770, sale=8),
        ],
    }
    write_tables(spark, folder, rows)
    return replay_tables(spark, folder)


def test_statuses_and_numbers(golden):
    got = {r.seq: (r.status, r.reference_no) for r in golden.status.collect()}
    assert got == {
        1: ("ok", 1), 2: ("ok", 1), 3: ("insufficient_stock", None), 4: ("ok", 2),
        5: ("invalid_parameters", None), 6: ("ok", 3), 7: ("ok", 4), 8: ("ok", 5), 9: ("ok", 1),
        10: ("insufficient_stock", None), 11: ("ok", 1), 12: ("duplicate_return", None), 13: ("unknown_sale", None),
    }


def test_ledger_amounts(golden):
    got = {r.seq: (r.kind, r.amount, r.transaction_id) for r in golden.ledger().collect()}
    want = {1: "1051.10", 2: "681.12", 4: "340.56", 6: "367.80", 7: "397.23", 8: "286.00", 9: "154.44",
            11: "-154.44"}
    assert {s: v[1] for s, v in got.items()} == {s: Decimal(a) for s, a in want.items()}
    assert sorted(v[2] for v in got.values()) == list(range(1, 9))


def test_stock_and_units(golden):
    stock = {r.warehouse_id: r.quantity for r in golden.stock_balance().collect()}
    assert stock == {3511: 1, 6291: 6, 6618: 0, 7171: 1, 13770: 1}
    units = {r.serial[-1]: (r.warehouse_id, r.actual_cost, r.is_sold) for r in golden.unit_state().collect()}
    assert units["0"] == (13770, Decimal("143.00"), True)
    assert units["1"] == (13770, Decimal("143.00"), False)
    assert units["2"] == (7171, Decimal("132.41"), False)
    assert units["9"] == (3511, Decimal("105.11"), False)
    assert {k for k, v in units.items() if v[0] == 6291} == {"3", "4", "5", "6", "7", "8"}


def test_returns_and_transfer_log(golden):
    ret = golden.returns().collect()
    assert [(r.return_id, r.sale_no, r.refund, r.reason, r.warehouse_id) for r in ret] == [
        (1, 1, Decimal("-154.44"), "Factory Deffect", 13770)]
    log = golden.transfer_log().orderBy("transfer_id").collect()
    assert [r.transfer_id for r in log] == list(range(1, 18))
    assert [r.transfer_order for r in log][:6] == [1] * 6
