"""Admission of a key in pieces against a plain fold.  All events are made up for the test."""

import random

import pytest

from unitflow.operators import allocation as al
from unitflow.session import Scratch


def _plain(events):
    """Statuses and offsets by applying one event after another."""
    out, state = {}, {}
    for product, node, seq, kind, qty in sorted(events, key=lambda e: (e[2], e[3])):
        arrived, departed, held = state.get((product, node), (0, 0, False))
        if kind in (al.OPEN, al.INFLOW):
            out[product, node, seq, kind] = (None, arrived if kind == al.INFLOW else None)
            state[product, node] = (arrived + qty, departed, True)
        elif kind == al.TRANSFER and not held:
            out[product, node, seq, kind] = (al.INVALID, None)
        elif arrived - departed < qty:
            out[product, node, seq, kind] = (al.SHORT, None)
        else:
            out[product, node, seq, kind] = (al.OK, departed)
            state[product, node] = (arrived, departed + qty, True)
    return out


@pytest.mark.parametrize(("plenty", "least_whole"), [(40, 0.9), (4, 0.2), (0.5, 0.0)])
def test_a_busy_key_in_pieces_equals_one_fold(spark, plenty, least_whole):
    draw = random.Random(str(plenty))
    events = []
    for node, count in ((1, 9000), (2, 2500), (3, 40), (4, 1200)):
        if node != 4:
            events.append((7, node, -(2**62), al.OPEN, draw.randint(0, int(9 * plenty))))
        for seq in sorted(draw.sample(range(50_000), count)):
            kind = draw.choice([al.TRANSFER, al.SALE, al.SALE, al.INFLOW])
            if node == 4 and seq < 9000:
                kind = al.TRANSFER  # before the node ever held the product
            events.append((7, node, seq, kind, draw.randint(1, int(6 * plenty) + 1) if kind == al.INFLOW else draw.randint(1, 9)))
    rows = [(p, n, s, k, n, None, False, 0 if k == al.OPEN else q, q if k == al.OPEN else None) for p, n, s, k, q in events]
    table = spark.createDataFrame(rows, al.EVENT_SCHEMA).repartition(5)
    scratch = Scratch(spark, "test")
    busy = al.busy_keys(table, piece=200)
    assert {r.grp for r in busy.collect()} == {1, 2, 4}
    found = al.admit(table, busy, scratch).collect()
    assert {(r.product_id, r.node, r.seq, r.etype): (r.status, r.start) for r in found} == _plain(events)
    assert len(found) == len(events)
    covered = spark.read.parquet(f"{scratch.root}/002-covered")
    pieces = spark.read.parquet(f"{scratch.root}/001-pieces").select("grp", "piece").distinct().count()
    assert covered.count() >= least_whole * pieces


def test_runs_of_units_meet_the_slots_of_their_ranks(spark, monkeypatch):
    monkeypatch.setattr(al, "BLOCK", 7)  # runs cross blocks
    none = "cast(null as bigint)"
    units = spark.createDataFrame([(1, 5, 1, 10, "a"), (1, 5, 11, 3, "b"), (1, 6, 1, 2, "c")], "product_id long, node long, rank long, n long, code string")
    units = units.selectExpr("*", f"{none} work_id", "0L unit_no", "1.00BD cost", f"{none} arr_seq", f"{none} arr_ord", f"{none} made_at", "0 hops")
    slots = spark.createDataFrame([(1, 5, 1, 4, 101), (1, 5, 5, 8, 102), (1, 6, 1, 1, 103)], "product_id long, node long, rank long, n long, seq long")
    slots = slots.selectExpr("*", f"{al.TRANSFER} etype", "9L dest", f"{none} next_rank")
    runs = al.match_units(units, slots).collect()
    assert len(runs) < 13
    found = sorted((r.seq, r.ordinal + i, r.code, r.unit_no + i) for r in runs for i in range(r.n))
    assert found == [*((101, k + 1, "a", k) for k in range(4)), *((102, k + 1, "a", k + 4) for k in range(6)),
                     (102, 7, "b", 0), (102, 8, "b", 1), (103, 1, "c", 0)]
