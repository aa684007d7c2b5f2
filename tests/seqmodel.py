"""A plain sequential model of the replay, one command at a time.

It exists only to check the distributed replay: it keeps every unit in
Python queues and applies commands strictly in seq order, exactly as calling
the procedures one by one would.  Small inputs only.
"""

from __future__ import annotations

from collections import deque
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq

CENT = Decimal("0.01")


def _round(x):
    return None if x is None else Decimal(x).quantize(CENT, rounding=ROUND_HALF_UP)


def _markup(c):
    return None if c is None else _round(Decimal(c) * Decimal("1.08"))


def _nn(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def load(base: str, name: str) -> list[dict]:
    t = pq.read_table(f"{base}/{name}.parquet")
    return [{k: _nn(v) for k, v in r.items()} for r in t.to_pylist()]


def run(base: str, commands: list[dict] | None = None):
    wh = {r["warehouse_id"]: r for r in load(base, "warehouse")}
    prod = {r["product_id"]: r for r in load(base, "product")}
    ctry = {r["country_id"]: r for r in load(base, "country")}
    buyers = {r["customer_id"] for r in load(base, "buyer")}
    units_rows = load(base, "units")
    distinct = {tuple(sorted(r.items())): r for r in units_rows}.values()
    by_serial: dict = {}
    for r in distinct:
        by_serial.setdefault(r["serial"], []).append(r)
    units = {s: dict(rs[0]) for s, rs in by_serial.items() if len(rs) == 1}
    work = max([r["work_id"] for r in load(base, "assembled")] or [0]) + 1
    sale_orders = load(base, "sale_order")
    sale_no = max([r["sale_no"] for r in sale_orders] or [0]) + 1
    known_sales = {r["sale_no"] for r in sale_orders}
    lines: dict = {}
    for r in {tuple(sorted(r.items())): r for r in load(base, "sale_detail")}.values():
        lines.setdefault(r["sale_no"], []).append(
            dict(product_id=r["product_id"], serial=r["serial"], price=_round(r["sale_price"])))
    held = set()
    queues: dict = {}
    for s in sorted(units):
        u = units[s]
        held.add((u["product_id"], u["warehouse_id"]))
        if u["is_sold"] is False:
            queues.setdefault((u["product_id"], u["warehouse_id"]), deque()).append(s)
    if commands is None:
        commands = load(base, "commands")
    cmds = sorted({c["seq"]: c for c in commands}.values(), key=lambda c: c["seq"])
    transfer_order = 1
    returned = set()
    status: dict = {}
    moves: list = []
    for c in cmds:
        k, q, p, w = c["kind"], c["quantity"], c["product_id"], c["warehouse_id"]
        st, ref = "invalid_parameters", None
        if k in ("A", "T", "S") and (q is None or q < 1 or p not in prod):
            pass
        elif k == "A":
            if w in wh and wh[w]["type_id"] == 1:
                st, ref = "ok", work
                work += 1
                f = wh[w]
                tax = ctry.get(f["country_id"], {}).get("tax") if f["country_id"] in ctry else None
                base_c = prod[p]["production_cost"]
                cost = Decimal("0.00") if base_c is None or tax is None else _round(base_c * tax + base_c)
                code = (f["warehouse_name"] or "")[:2].upper()
                for i in range(q):
                    s = f"{code}{ref:012d}{i:07d}"
                    units[s] = dict(serial=s, product_id=p, warehouse_id=w, actual_cost=cost, is_sold=False)
                    queues.setdefault((p, w), deque()).append(s)
                    moves.append(dict(seq=c["seq"], kind="A", serial=s, from_id=None, to_id=w, amount=cost))
                held.add((p, w))
        elif k == "T":
            sup = wh[w]["supplier_id"] if w in wh else None
            if w in wh and sup is not None and sup in wh and (p, sup) in held:
                qu = queues.setdefault((p, sup), deque())
                if len(qu) < q:
                    st = "insufficient_stock"
                else:
                    st, ref = "ok", transfer_order
                    transfer_order += 1
                    for _ in range(q):
                        s = qu.popleft()
                        u = units[s]
                        u["actual_cost"] = _markup(u["actual_cost"])
                        u["warehouse_id"] = w
                        queues.setdefault((p, w), deque()).append(s)
                        moves.append(dict(seq=c["seq"], kind="T", serial=s, from_id=sup, to_id=w,
                                          amount=u["actual_cost"]))
                    held.add((p, w))
        elif k == "S":
            cu = c["customer_id"]
            if w in wh and (cu is None or cu == 0 or cu in buyers):
                qu = queues.setdefault((p, w), deque())
                if len(qu) < q:
                    st = "insufficient_stock"
                else:
                    st, ref = "ok", sale_no
                    sale_no += 1
                    lines[ref] = []
                    for _ in range(q):
                        s = qu.popleft()
                        u = units[s]
                        u["is_sold"] = True
                        price = _markup(u["actual_cost"])
                        lines[ref].append(dict(product_id=p, serial=s, price=price))
                        moves.append(dict(seq=c["seq"], kind="S", serial=s, from_id=w, to_id=None, amount=price))
                    known_sales.add(ref)
        elif k == "R":
            if w is None or w == 0 or w in wh:
                n = c["sale_no"]
                if n is None or n not in known_sales:
                    st = "unknown_sale"
                elif n in returned:
                    st = "duplicate_return"
                else:
                    st, ref = "ok", n
                    returned.add(n)
                    for ln in lines.get(n, []):
                        moves.append(dict(seq=c["seq"], kind="R", serial=ln["serial"], from_id=None,
                                          to_id=None, amount=None if ln["price"] is None else -ln["price"]))
        status[c["seq"]] = (k, st, ref)
    stock: dict = {}
    for key in held:
        stock[key] = len(queues.get(key, ()))
    return dict(status=status, moves=moves, units=units, stock=stock)
