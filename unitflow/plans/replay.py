"""Replay a command log against a state: the four procedures as one table job.

``replay`` applies a log of produce (A), transfer (T), sell (S) and return (R)
commands in ``seq`` order, with the result of calling them one by one, and
derives every output table from one immutable movement table (a row per unit
per accepted command), so stock, unit state, ledger and sales cannot drift
apart.  Units that were made or moved together are kept as one run until rows of
single units are asked for, so the work grows with the commands, not the units.  The state it starts from is either the opening snapshot
(``opening_state``) or the state a previous replay saved
(``ReplayResult.next_state``), so a log can be replayed in pieces.

Status rules:

* ``invalid_parameters``: unknown kind; quantity null or below 1 (A, T, S);
  unknown product; A at a node that is not a factory; T receiver unknown, its
  supplier null or unknown, or the supplier never held the product; S node
  unknown or a customer that is not 0, null or a known buyer; R location
  unknown unless 0 or null.
* ``insufficient_stock``: a T supplier or S node holds fewer units than asked.
* ``unknown_sale`` / ``duplicate_return`` for returns; else ``ok``.

Work orders and sale numbers continue after the state's largest; transfer
orders, ledger, transfer-log and return ids likewise continue the state's.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitflow.functions.columns import (
    anonymous_customer,
    numbered_serial,
    production_cost,
    return_location,
    return_reason,
    work_order_code,
)
from unitflow.operators import allocation as al
from unitflow.operators.ids import number_rows, running_total
from unitflow.operators.network import network_paths
from unitflow.session import Scratch
from unitflow.sources.tables import MONEY_TYPE, Tables

UNKNOWN_SALE = "unknown_sale"
DUPLICATE_RETURN = "duplicate_return"

# Sorts before every real seq: opening stock is there before any command.
_BEFORE_ALL = -(2**62)
_MOVE_COLS = ("seq", "kind", "reference_no", "product_id", "serial", "unit_no", "from_id", "to_id", "amount")
_RUN_MOVE_COLS = ("seq", "kind", "product_id", "work_id", "code", "unit_no", "n", "from_id", "to_id", "amount",
                  "cost", "ordinal", "arr_seq", "arr_ord", "made_at", "step")
_UNIT_COLS = ("work_id", "code", "unit_no", "n", "product_id", "warehouse_id", "actual_cost", "is_sold", "arr_seq", "arr_ord",
              "made_at")


def single_units(runs: DataFrame) -> DataFrame:
    """A row per unit of each run, with its own ``serial``, ``unit_no`` and place ``nth`` in the run (from 0)."""
    rest = [c for c in runs.columns if c not in ("code", "unit_no", "n")]
    return runs.select("code", F.col("unit_no").alias("_first"), *rest, F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("nth")).withColumn(
        "unit_no", F.col("_first") + F.col("nth")).withColumn(
        "serial", numbered_serial(F.col("code"), F.col("unit_no"))).drop("_first")


def total(amount: str = "amount") -> F.Column:
    """Sum of an amount over the units of runs."""
    return F.sum(F.col(amount) * F.col("n"))


@dataclass
class Dims:
    warehouse: DataFrame
    product: DataFrame
    country: DataFrame
    buyer: DataFrame

    @classmethod
    def of(cls, t: Tables) -> "Dims":
        return cls(t.warehouse, t.product, t.country, t.buyer)


@dataclass
class ReplayState:
    """Everything a replay needs to continue where another one stopped.

    units: runs of ``n`` units: work_id, code, unit_no (see ``single_units``),
    product_id, warehouse_id, actual_cost, is_sold, arr_seq, arr_ord (arrival
    order at the current node; null for opening units, which come first, by
    serial), made_at (factory of units made in a log).  stock: units on hand per
    (product_id, warehouse_id) that ever held a unit, zeros kept.  sale_lines:
    lines of every known sale.  sales: known sale numbers with the seq that
    made them (null for opening sales).  returned: sale numbers already
    refunded.  counters: the next number of each numbering.
    """

    units: DataFrame
    stock: DataFrame
    sale_lines: DataFrame
    sales: DataFrame
    returned: DataFrame
    counters: dict = field(default_factory=dict)


def opening_units(units: DataFrame) -> DataFrame:
    """Distinct unit rows, without serials recorded in several distinct rows.

    Rows are dealt by serial once, which serves both steps.
    """
    rows = F.count(F.lit(1)).over(Window.partitionBy("serial"))
    return units.repartition("serial").distinct().withColumn("_rows", rows).filter(
        "_rows = 1 or serial is null").drop("_rows")


def opening_state(units: DataFrame, assembled: DataFrame, sale_order: DataFrame,
                  sale_detail: DataFrame, scratch: Scratch | None = None) -> ReplayState:
    """The state before the log, from the snapshot tables.

    A replay reads the units several times; with ``scratch`` they are worked out once and written there.
    """
    none = F.lit(None).cast("bigint")
    u = opening_units(units).select(
        none.alias("work_id"), F.col("serial").alias("code"), none.alias("unit_no"), F.lit(1).cast("bigint").alias("n"),
        "product_id", "warehouse_id", F.col("actual_cost").cast(MONEY_TYPE).alias("actual_cost"), "is_sold",
        none.alias("arr_seq"), none.alias("arr_ord"), none.alias("made_at"))
    if scratch is not None:
        u = scratch.write(u, "opening_units")
    stock = u.groupBy("product_id", "warehouse_id").agg(
        F.count(F.when(F.col("is_sold") == F.lit(False), 1)).alias("quantity")
    )
    # A line without a header belongs to no sale; its number may be given to a later one.
    lines = sale_detail.distinct().join(sale_order.select("sale_no"), "sale_no", "left_semi").select(
        "sale_no", "product_id", "serial", F.col("sale_price").cast(MONEY_TYPE).alias("sale_price")
    )
    sales = sale_order.select("sale_no").distinct().withColumn("sale_seq", F.lit(None).cast("bigint"))
    returned = sale_order.select("sale_no").limit(0)
    tops = (
        assembled.agg(F.max("work_id").alias("w")).first()["w"],
        sale_order.agg(F.max("sale_no").alias("s")).first()["s"],
    )
    counters = dict(work=(tops[0] or 0) + 1, sale=(tops[1] or 0) + 1, transfer_order=1,
                    transaction=1, transfer_id=1, return_id=1)
    return ReplayState(u, stock, lines, sales, returned, counters)


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command: rows that share a seq are exact copies, so a
    row-level distinct keeps one.  Ranges of ``seq`` keep a log that is roughly in
    order that way, and neighbouring commands take little room.  When a command
    was received is not kept: nothing depends on it once the command is there."""
    return commands.drop("received_ts").repartitionByRange("seq").distinct()


def validate(cmds: DataFrame, dims: Dims) -> DataFrame:
    """Static checks; adds supplier_id (T only) and bad (invalid_parameters)."""
    node = dims.warehouse.select(
        F.col("warehouse_id").alias("_n_id"), F.col("type_id").alias("_n_type"),
        F.col("supplier_id").alias("_n_sup"),
    )
    sup = dims.warehouse.select(F.col("warehouse_id").alias("_s_id"))
    # The product list is bounded (it stops growing at 1,500 rows), so it is broadcast.
    prod = F.broadcast(dims.product.select(F.col("product_id").alias("_p_id")))
    buy = dims.buyer.select(F.col("customer_id").alias("_b_id"))
    # Rows that name no buyer get keys of their own, so they spread over tasks.
    names_buyer = (cmds.kind == "S") & (cmds.customer_id != 0)
    buyer_key = F.when(names_buyer, cmds.customer_id).otherwise(-1 - F.col("seq"))
    c = (
        cmds.join(prod, cmds.product_id == prod._p_id, "left")
        .join(node, cmds.warehouse_id == node._n_id, "left")
        .join(sup, F.col("_n_sup") == sup._s_id, "left")
        .join(buy, (buyer_key == buy._b_id) & names_buyer, "left")
    )
    kind = F.col("kind")
    qty_bad = F.col("quantity").isNull() | (F.col("quantity") < 1)
    no_product = F.col("_p_id").isNull()
    bad = (
        F.when(kind == "A", qty_bad | no_product | F.coalesce(F.col("_n_type") != 1, F.lit(True)))
        .when(kind == "T", qty_bad | no_product | F.col("_n_id").isNull() | F.col("_s_id").isNull())
        .when(kind == "S", qty_bad | no_product | F.col("_n_id").isNull()
              | (F.col("customer_id").isNotNull() & (F.col("customer_id") != 0) & F.col("_b_id").isNull()))
        .when(kind == "R", F.col("warehouse_id").isNotNull() & (F.col("warehouse_id") != 0)
              & F.col("_n_id").isNull())
        .otherwise(F.lit(True))
    )
    return c.select(
        "seq", "ts", "kind", "product_id", "quantity", "warehouse_id", "customer_id", "sale_no",
        "reason", F.when(kind == "T", F.col("_s_id")).alias("supplier_id"), bad.alias("bad"),
    )


def price_orders(orders: DataFrame, dims: Dims) -> DataFrame:
    """Production commands with the factory's name and the unit cost.

    Unit cost = base cost x (1 + the factory country's tax), rounded half up
    to cents; 0.00 when the cost, the country or the tax is missing.
    """
    fac = dims.warehouse.select(
        F.col("warehouse_id"), F.col("warehouse_name").alias("_fname"), F.col("country_id").alias("_fc")
    )
    tax = dims.country.select(F.col("country_id").alias("_fc"), "tax")
    prod = F.broadcast(dims.product.select("product_id", F.col("production_cost").alias("_base")))
    return (
        orders.join(fac, "warehouse_id", "left").join(tax, "_fc", "left").join(prod, "product_id", "left")
        .withColumn("production_cost", production_cost(F.col("_base"), F.col("tax")))
        .drop("_fc", "_base", "tax")
    )


def valid_production(checked: DataFrame) -> DataFrame:
    return checked.filter((F.col("kind") == "A") & ~F.col("bad")).select(
        "seq", "ts", "product_id", "quantity", "warehouse_id")


def work_orders(checked: DataFrame, dims: Dims, next_work: int) -> DataFrame:
    """Valid production commands numbered as work orders and priced.

    Columns: seq, work_id, product_id, factory_id, ts, quantity, production_cost
    (per unit) and code, with which its serials begin.
    """
    orders = number_rows(valid_production(checked), ["seq"], start=next_work, name="work_id")
    return price_orders(orders, dims).select(
        "seq", "work_id", "product_id", F.col("warehouse_id").alias("factory_id"), "ts", "quantity",
        "production_cost", work_order_code(F.col("_fname"), F.col("work_id")).alias("code"))


def explode_units(orders: DataFrame) -> DataFrame:
    """The units of work orders: unit_no 0 .. quantity - 1.

    serial = factory code + 12-digit work order + 7-digit unit number.
    """
    first = orders.withColumn("unit_no", F.lit(0).cast("bigint")).withColumnRenamed("quantity", "n")
    return single_units(first).select(
        "seq", "work_id", "unit_no", "serial", "product_id", "factory_id", "ts", "production_cost")


@dataclass
class ReplayResult:
    spark: SparkSession
    commands: DataFrame          # distinct commands applied, with bad flag
    status: DataFrame            # seq, kind, status, reference_no
    decided: DataFrame           # transfers and sales: product_id, seq, etype, node, dest, qty, status
    produced: DataFrame          # units made: seq, work_id, unit_no, serial, product_id, factory_id, ts, production_cost
    state: ReplayState           # the state the replay started from
    scratch: Scratch
    orders: DataFrame            # priced work orders, one row per production command
    match: Callable[[], tuple[DataFrame, DataFrame]]  # places units in the accepted requests: moves, units that stay

    # Units are matched when an output first asks for them ---------------------

    @cached_property
    def _placed(self) -> tuple[DataFrame, DataFrame]:
        """Transfer and sale moves, and the unsold units where they are at the end."""
        moves, units = self.match()
        # A unit's first movement in the log is its production, if it was made there:
        # the log's work orders are numbered from the state's counter on.
        made_here = F.coalesce((F.col("work_id") >= self.state.counters["work"]).cast("int"), F.lit(0))
        return moves.withColumn("step", (F.col("hops") + made_here + 1).cast("int")).select(*_RUN_MOVE_COLS), units

    @property
    def stock_moves(self) -> DataFrame:
        """The T and S movements, as runs of units without their reference numbers."""
        return self._placed[0]

    def _with_numbers(self, kind: str) -> DataFrame:
        """The moves of one kind with their transfer order or sale number."""
        numbers = self.status.filter((F.col("kind") == kind) & (F.col("status") == al.OK)).select("seq", "reference_no")
        return self.scratch.write(self._placed[0].filter(F.col("kind") == kind).join(numbers, "seq"), f"numbered_{kind}")

    @cached_property
    def _transferred(self) -> DataFrame:
        return self._with_numbers("T")

    @cached_property
    def _sold(self) -> DataFrame:
        return self._with_numbers("S")

    @cached_property
    def _returned(self) -> DataFrame:
        """The R movements.  Only the units of refunded sales are listed."""
        refunded = self.status.filter((F.col("kind") == "R") & (F.col("status") == al.OK)).select("seq", "reference_no")
        old = refunded.join(self.state.sale_lines.withColumnRenamed("sale_no", "reference_no"), "reference_no").select(
            "seq", "reference_no", "product_id", F.lit(None).cast("bigint").alias("work_id"), "serial",
            F.lit(None).cast("bigint").alias("arr_seq"), F.col("sale_price").alias("price"), F.lit(1).alias("step"))
        sold = self._placed[0].filter("kind = 'S'").select(
            F.col("seq").alias("sale_seq"), "product_id", "work_id", "code", "unit_no", "n", F.col("amount").alias("price"), "step")
        new = single_units(refunded.join(self.new_sales().withColumnRenamed("sale_no", "reference_no"), "reference_no").join(
            sold, "sale_seq")).select("seq", "reference_no", "product_id", "work_id", "serial", F.col("sale_seq").alias("arr_seq"),
                                      "price", (F.col("step") + 1).alias("step"))
        return self.scratch.write(old.unionByName(new).select(
            "seq", F.lit("R").alias("kind"), "reference_no", "product_id", "work_id", F.col("serial").alias("code"),
            F.lit(1).cast("bigint").alias("n"), "arr_seq", (-F.col("price")).cast(MONEY_TYPE).alias("amount"), "step"),
            "return_moves")

    @cached_property
    def unit_moves(self) -> DataFrame:
        """The T, S and R movements, as runs of units without their reference numbers."""
        return self._placed[0].unionByName(self._returned.drop("reference_no"), allowMissingColumns=True)

    def _made(self) -> DataFrame:
        return self.orders.select(
            "seq", F.lit("A").alias("kind"), F.col("work_id").alias("reference_no"), "product_id", "work_id", "code",
            F.lit(0).cast("bigint").alias("unit_no"), F.col("quantity").alias("n"), F.col("factory_id").alias("to_id"),
            F.col("production_cost").alias("amount"), F.lit(1).alias("step"))

    @cached_property
    def all_moves(self) -> DataFrame:
        """``unit_moves`` and production: all movements, for reports that need no reference numbers."""
        return self.unit_moves.unionByName(self._made().drop("reference_no"), allowMissingColumns=True)

    @cached_property
    def move_runs(self) -> DataFrame:
        """All movements with their reference numbers, as runs of units: work orders, moves of each level and return lines."""
        return self._transferred.unionByName(self._sold).unionByName(self._returned, allowMissingColumns=True).unionByName(
            self._made(), allowMissingColumns=True)

    @cached_property
    def movements(self) -> DataFrame:
        """A row per unit per accepted command."""
        return single_units(self.move_runs).select(*_MOVE_COLS)

    # Derived output tables -------------------------------------------------

    @cached_property
    def unit_runs(self) -> DataFrame:
        """Every unit after the log, as runs in the form of the state's units.

        A unit is where it stayed, where it was sold, or was sold before.
        """
        moves, stay = self._placed
        stay = stay.withColumnRenamed("node", "warehouse_id").withColumnRenamed("cost", "actual_cost").withColumn(
            "is_sold", F.lit(False))
        sold = moves.filter("kind = 'S'").withColumnRenamed("from_id", "warehouse_id").withColumnRenamed(
            "cost", "actual_cost").withColumn("is_sold", F.lit(True))
        before = self.state.units.filter("is_sold is null or is_sold")
        return self.scratch.write(reduce(DataFrame.unionByName, [u.select(*_UNIT_COLS) for u in (stay, sold, before)]), "unit_runs")

    def changed_units(self) -> DataFrame:
        """The units of each work order of which the log made, moved or sold any, and the opening units it moved or sold."""
        touched = self._placed[0].select("work_id", "code").unionByName(self.orders.select("work_id", "code")).distinct()
        units, same = self.unit_runs.alias("u"), touched.alias("t")
        return units.join(same, F.col("u.work_id").eqNullSafe(F.col("t.work_id")) & F.col("u.code").eqNullSafe(F.col("t.code")),
                          "left_semi")

    def unit_state(self) -> DataFrame:
        """Every unit after the log: node, cost so far and sold flag."""
        return single_units(self.unit_runs).select("serial", "product_id", "warehouse_id", "actual_cost", "is_sold")

    def _stock_changes(self) -> DataFrame:
        # Accepted commands tell all quantities; no unit is looked at.
        ok = self.decided.filter(F.col("status") == al.OK)
        return (
            self.orders.select("product_id", F.col("factory_id").alias("warehouse_id"), "quantity")
            .unionByName(ok.filter(F.col("etype") == al.TRANSFER).select(
                "product_id", F.col("dest").alias("warehouse_id"), F.col("qty").alias("quantity")))
            .unionByName(ok.select("product_id", F.col("node").alias("warehouse_id"), (-F.col("qty")).alias("quantity")))
        )

    def stock_balance(self) -> DataFrame:
        """Units on hand per (product, node) that ever held a unit, zeros kept."""
        return self.state.stock.unionByName(self._stock_changes()).groupBy("product_id", "warehouse_id").agg(
            F.sum("quantity").cast("bigint").alias("quantity")
        )

    def changed_stock(self) -> DataFrame:
        """The stock balance of the products and nodes that the log touched."""
        changes, key = self._stock_changes(), ["product_id", "warehouse_id"]
        return self.state.stock.join(changes.select(*key).distinct(), key, "left_semi").unionByName(changes).groupBy(*key).agg(
            F.sum("quantity").cast("bigint").alias("quantity"))

    def ok_commands(self) -> DataFrame:
        return self.status.filter(F.col("status") == al.OK).join(
            self.commands.drop("kind"), "seq"
        )

    def ledger_rows(self) -> DataFrame:
        """One ledger row per accepted command, not numbered: enough for totals."""
        # All units of a work order share one cost, so its amount is quantity x cost.
        made = self.orders.select(
            "seq", (F.col("quantity") * F.col("production_cost")).cast(MONEY_TYPE).alias("amount"),
            F.col("quantity").alias("_lines"), F.col("product_id").alias("_lp"))
        per_cmd = self.unit_moves.groupBy("seq").agg(
            total().alias("amount"), F.sum("n").alias("_lines"), F.min("product_id").alias("_lp"),
        ).unionByName(made)
        ok = self.ok_commands().join(per_cmd, "seq", "left")
        return ok.select(
            "seq",
            F.when(F.col("kind") == "R", F.col("_lp")).otherwise(F.col("product_id")).alias("product_id"),
            "reference_no", "kind",
            F.when(F.col("kind") == "R", F.coalesce(F.col("_lines"), F.lit(0))).otherwise(F.col("quantity"))
            .cast("bigint").alias("quantity"),
            "ts", F.col("amount").cast(MONEY_TYPE).alias("amount"),
        )

    def ledger(self) -> DataFrame:
        """One row per accepted command, numbered in seq order."""
        numbered = number_rows(self.ledger_rows(), ["seq"], start=self.state.counters["transaction"], name="transaction_id")
        return numbered.select("transaction_id", "seq", "product_id", "reference_no", "kind", "quantity", "ts",
                               "amount")

    def sale_orders(self) -> DataFrame:
        totals = self.stock_moves.filter(F.col("kind") == "S").groupBy("seq").agg(total().alias("total"))
        ok = self.ok_commands().filter(F.col("kind") == "S").join(totals, "seq", "left")
        return ok.select(
            F.col("reference_no").alias("sale_no"), "seq",
            anonymous_customer(F.col("customer_id"), F.col("seq")).alias("customer_id"),
            F.col("total").cast(MONEY_TYPE).alias("total"), "ts",
        )

    def sale_lines(self) -> DataFrame:
        return single_units(self._sold).select(
            F.col("reference_no").alias("sale_no"), "product_id", "serial",
            F.col("amount").alias("sale_price"),
        )

    def return_rows(self) -> DataFrame:
        """One row per returned line, not numbered."""
        r = self._returned.join(
            self.commands.select("seq", F.col("warehouse_id").alias("_loc"), "reason"), "seq"
        )
        return r.select(
            "seq", F.col("reference_no").alias("sale_no"), F.col("code").alias("serial"),
            return_reason(F.col("reason")).alias("reason"),
            return_location(F.col("_loc"), F.col("seq")).alias("warehouse_id"),
            F.col("amount").alias("refund"),
        )

    def returns(self) -> DataFrame:
        """One row per returned line, numbered in seq order."""
        numbered = number_rows(self.return_rows(), [F.col("seq"), F.col("serial").asc_nulls_first()],
                               start=self.state.counters["return_id"], name="return_id")
        return numbered.select("return_id", "seq", "sale_no", "serial", "reason", "warehouse_id", "refund")

    def transfer_log(self) -> DataFrame:
        t = self._transferred.join(self.commands.select("seq", "ts"), "seq")
        numbered = running_total(t, "n", ["seq", "ordinal"], name="_upto").withColumn(
            "_before", F.col("_upto") - F.col("n") + self.state.counters["transfer_id"])
        return single_units(numbered).select(
            (F.col("_before") + F.col("nth")).cast("bigint").alias("transfer_id"), F.col("from_id").alias("sender_id"), F.col("to_id").alias("receiver_id"), "ts",
            "serial", F.col("reference_no").alias("transfer_order"),
        )

    def new_sales(self) -> DataFrame:
        """(sale_no, sale_seq) of the accepted sales."""
        return self.status.filter((F.col("kind") == "S") & (F.col("status") == al.OK)).select(
            F.col("reference_no").alias("sale_no"), F.col("seq").alias("sale_seq"))

    def newly_returned(self) -> DataFrame:
        """Sale numbers that the log refunded."""
        return self.status.filter((F.col("kind") == "R") & (F.col("status") == al.OK)).select(
            F.col("reference_no").alias("sale_no"))

    def next_counters(self) -> dict:
        """The next number of each numbering after the log."""
        tops = self.status.filter(F.col("status") == al.OK).agg(
            F.max(F.when(F.col("kind") == "A", F.col("reference_no"))).alias("work"),
            F.max(F.when(F.col("kind") == "S", F.col("reference_no"))).alias("sale"),
            F.max(F.when(F.col("kind") == "T", F.col("reference_no"))).alias("transfer_order"),
            F.count(F.lit(1)).alias("transaction"),
        ).first()
        moves = self.unit_moves.agg(
            F.coalesce(F.sum(F.when(F.col("kind") == "T", F.col("n"))), F.lit(0)).alias("t"),
            F.count(F.when(F.col("kind") == "R", 1)).alias("r"),
        ).first()
        c = dict(self.state.counters)
        for k in ("work", "sale", "transfer_order"):
            if tops[k] is not None:
                c[k] = tops[k] + 1
        c["transaction"] += tops["transaction"]
        c["transfer_id"] += moves["t"]
        c["return_id"] += moves["r"]
        return c

    def next_state(self, folder: str | None = None) -> ReplayState:
        """The state after the log, written to ``folder`` (readable by
        ``load_state``) or, without one, to the scratch folder."""
        sc = self.scratch

        def put(df: DataFrame, name: str) -> DataFrame:
            if folder is None:
                return sc.write(df, f"next_{name}")
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
            return self.spark.read.parquet(f"{folder}/{name}")

        units = self.unit_runs if folder is None else put(self.unit_runs, "units")
        stock = put(self.stock_balance(), "stock")
        lines = put(self.state.sale_lines.unionByName(self.sale_lines()), "sale_lines")
        sales = put(self.state.sales.unionByName(self.new_sales()), "sales")
        returned = put(self.state.returned.unionByName(self.newly_returned()), "returned")
        c = self.next_counters()
        if folder is not None:
            self.spark.createDataFrame([c]).write.mode("overwrite").parquet(f"{folder}/counters")
        return ReplayState(units, stock, lines, sales, returned, c)


def replay(spark: SparkSession, commands: DataFrame, state: ReplayState, dims: Dims,
           scratch: Scratch | None = None) -> ReplayResult:
    """Apply ``commands`` in seq order to ``state``; see the module docstring."""
    sc = scratch or Scratch(spark, "replay")
    cmds = sc.write(validate(distinct_commands(commands), dims), "commands")
    # Work orders stay at the command level; single units are listed only where needed.
    priced = sc.write(work_orders(cmds, dims, state.counters["work"]), "work_orders")
    produced = explode_units(priced)

    paths = network_paths(dims.warehouse, sc).select(
        F.col("warehouse_id").alias("node"), "level", "grp",
        (F.col("end_kind") == "cycle").alias("on_loop"),
    )
    paths = paths.withColumn("on_loop", F.col("on_loop") & (F.col("level") == 1))

    # Requests: transfers take from the receiver's supplier, sales at their node.
    good = cmds.filter(~F.col("bad"))
    dest_grp = paths.select(F.col("node").alias("dest"), F.col("grp").alias("_dgrp"))
    requests = (
        good.filter(F.col("kind") == "T").select(
            "product_id", F.col("supplier_id").alias("node"), "seq", F.lit(al.TRANSFER).alias("etype"),
            F.col("warehouse_id").alias("dest"), F.col("quantity").alias("qty"))
        .unionByName(good.filter(F.col("kind") == "S").select(
            "product_id", F.col("warehouse_id").alias("node"), "seq", F.lit(al.SALE).alias("etype"),
            F.lit(None).cast("bigint").alias("dest"), F.col("quantity").alias("qty")))
        .join(paths, "node").join(dest_grp, "dest", "left")
        .withColumn("dest_in_grp", F.coalesce(F.col("on_loop") & (F.col("_dgrp") == F.col("grp")), F.lit(False)))
        .withColumn("open_cnt", F.lit(None).cast("bigint"))
    )
    requests = requests.drop("_dgrp")
    opening = (
        state.stock.select("product_id", F.col("warehouse_id").alias("node"), F.col("quantity").alias("open_cnt"))
        .join(paths, "node")
        .select("product_id", "grp", F.lit(_BEFORE_ALL).cast("bigint").alias("seq"),
                F.lit(al.OPEN).alias("etype"), "node", F.lit(None).cast("bigint").alias("dest"),
                F.lit(False).alias("dest_in_grp"), F.lit(0).cast("bigint").alias("qty"), "open_cnt",
                "level", "on_loop")
    )
    made = good.filter(F.col("kind") == "A").select(
        "product_id", F.col("warehouse_id").alias("node"), "seq", F.lit(al.INFLOW).alias("etype"),
        F.lit(None).cast("bigint").alias("dest"), F.lit(False).alias("dest_in_grp"),
        F.col("quantity").alias("qty"), F.lit(None).cast("bigint").alias("open_cnt"),
    ).join(paths, "node")
    # Every event of every level in one table: opening stock, requests, production.
    ev_cols = al.EVENT_COLS
    all_events = sc.write(
        opening.select(*ev_cols, "level", "on_loop")
        .unionByName(requests.select(*ev_cols, "level", "on_loop"))
        .unionByName(made.select(*ev_cols, "level", "on_loop")),
        "events")

    # Keys with very many commands; a transfer is one for its receiver too.
    load = all_events.filter(~F.col("on_loop")).select("product_id", "grp", "seq", "etype").unionByName(
        all_events.filter((F.col("etype") == al.TRANSFER) & ~F.col("dest_in_grp")).select(
            "product_id", F.col("dest").alias("node"), "seq", "etype").join(
            paths.filter(~F.col("on_loop")).select("node", "grp"), "node").select("product_id", "grp", "seq", "etype"))
    busy = sc.write(al.busy_keys(load), "busy")
    busy = None if busy.isEmpty() else busy

    # Levels below the deepest request can move nothing: stop there.
    last_level = all_events.filter(F.col("etype").isin(al.TRANSFER, al.SALE)).agg(F.max("level")).first()[0] or 0
    admitted: list[DataFrame] = []
    for level in range(1, last_level + 1):
        events = all_events.filter(F.col("level") == level).select(*ev_cols)
        if admitted:  # transfers admitted one level up arrive here
            events = events.unionByName(_leaving(admitted[-1]).select(
                "product_id", F.col("dest").alias("node"), "seq", F.lit(al.INFLOW).alias("etype"),
                F.lit(None).cast("bigint").alias("dest"), F.lit(False).alias("dest_in_grp"), "qty",
                F.lit(None).cast("bigint").alias("open_cnt")).join(paths.select("node", "grp"), "node").select(*ev_cols))
        admitted.append(sc.write(al.admit(events, busy, sc), f"admitted{level}"))
    decided_all = _union(admitted, spark, al.FOLD_SCHEMA).filter(F.col("etype").isin(al.TRANSFER, al.SALE)).select(
        "product_id", "seq", "etype", "node", "dest", "qty", "status")

    # Every valid transfer and sale was decided at its node's level, so the
    # statuses of A, T and S lie in separate tables and need no join.
    asked = decided_all.select("seq", F.when(F.col("etype") == al.TRANSFER, "T").otherwise("S").alias("kind"), "status")
    first = F.when(F.col("kind") == "T", F.lit(state.counters["transfer_order"])).otherwise(
        F.lit(state.counters["sale"]))
    accepted = number_rows(asked.filter(F.col("status") == al.OK), ["seq"], by=["kind"], start=first, name="reference_no")
    refused = asked.filter(F.col("status") != al.OK).unionByName(
        cmds.filter(F.col("bad") & (F.col("kind") != "R")).select("seq", "kind", F.lit(al.INVALID).alias("status")))
    ats = sc.write(
        accepted.select("seq", "kind", "status", "reference_no")
        .unionByName(refused.withColumn("reference_no", F.lit(None).cast("bigint")))
        .unionByName(priced.select("seq", F.lit("A").alias("kind"), F.lit(al.OK).alias("status"),
                                   F.col("work_id").alias("reference_no"))), "status")

    # Returns: a sale is known once an earlier accepted sale made it.
    new_sales = ats.filter((F.col("kind") == "S") & (F.col("status") == al.OK)).select(
        F.col("reference_no").alias("sale_no"), F.col("seq").alias("sale_seq"))
    known = state.sales.unionByName(new_sales)
    rets = cmds.filter(F.col("kind") == "R").select("seq", "sale_no", "bad")
    rj = rets.join(known.withColumnRenamed("sale_no", "_ksale"), rets.sale_no == F.col("_ksale"), "left")
    rj = rj.withColumn("_known", F.col("_ksale").isNotNull()
                       & (F.col("sale_seq").isNull() | (F.col("sale_seq") < F.col("seq"))))
    before = state.returned.select(F.col("sale_no").alias("_rsale")).distinct().withColumn("_was", F.lit(True))
    rj = rj.join(before, rj.sale_no == before._rsale, "left")
    firsts = rj.filter(~F.col("bad") & F.col("_known") & F.col("_was").isNull()).groupBy("sale_no").agg(
        F.min("seq").alias("_first"))
    rj = rj.join(firsts, "sale_no", "left")
    r_status = rj.select(
        "seq", F.lit("R").alias("kind"),
        F.when(F.col("bad"), al.INVALID).when(~F.col("_known"), UNKNOWN_SALE)
        .when(F.col("seq") == F.col("_first"), al.OK).otherwise(DUPLICATE_RETURN).alias("status"),
        F.when(~F.col("bad") & F.col("_known") & (F.col("seq") == F.col("_first")), F.col("sale_no"))
        .alias("reference_no"),
    )
    status = ats.unionByName(sc.write(r_status, "return_status"))

    return ReplayResult(spark, cmds, status, decided_all, produced, state, sc, priced,
                        lambda: match_levels(spark, admitted, state, priced, paths, sc))


def _leaving(admitted: DataFrame) -> DataFrame:
    """Accepted transfers to the next level."""
    return admitted.filter((F.col("etype") == al.TRANSFER) & (F.col("status") == al.OK) & ~F.col("dest_in_grp"))


def match_levels(spark: SparkSession, admitted: list[DataFrame], state: ReplayState, orders: DataFrame,
                 paths: DataFrame, sc: Scratch) -> tuple[DataFrame, DataFrame]:
    """The moves of all accepted transfers and sales, matched level by level, and
    the unsold units at the node where they end up; both as runs of units."""
    key, none = ["product_id", "node"], F.lit(None).cast("bigint")
    decided = _union(admitted, spark, al.FOLD_SCHEMA)
    departs = sc.write(decided.filter(F.col("etype").isin(al.TRANSFER, al.SALE) & (F.col("status") == al.OK)).groupBy(*key).agg(
        F.sum("qty").alias("gone")), "departs")
    starts = decided.filter(F.col("etype") == al.INFLOW).select("seq", (F.col("start") + 1).alias("rank"))
    levels = paths.select("node", "level")

    # Units on hand, first in, first out; only where some leave do they need a rank.
    on_hand = state.units.filter(F.col("is_sold") == F.lit(False)).select(
        "product_id", F.col("warehouse_id").alias("node"), "n", "work_id", "code", "unit_no", F.col("actual_cost").alias("cost"),
        "arr_seq", "arr_ord", "made_at", F.lit(0).alias("hops"))
    order = [F.col(c).asc_nulls_first() for c in ("arr_seq", "arr_ord", "code", "unit_no")]
    ranked = running_total(on_hand.join(departs, key), "n", order, by=key, name="_upto", scratch=sc).withColumn(
        "rank", F.col("_upto") - F.col("n") + 1).drop("_upto")
    made = orders.select(
        "product_id", F.col("factory_id").alias("node"), F.col("quantity").alias("n"), "work_id", "code",
        F.lit(0).cast("bigint").alias("unit_no"), F.col("production_cost").alias("cost"), F.col("seq").alias("arr_seq"),
        F.lit(1).cast("bigint").alias("arr_ord"), F.col("factory_id").alias("made_at"), F.lit(0).alias("hops"), "seq").join(
        starts, "seq", "left").drop("seq").join(departs, key, "left")
    there = sc.write(ranked.unionByName(made).join(levels, "node", "left"), "there")

    # Where the units of every transfer go is looked up once per command, not again for the units of each level.
    transfers = [al.slots_of(here).filter(F.col("etype") == al.TRANSFER).withColumn("level", F.lit(level))
                 for level, here in enumerate(admitted, 1)]
    if transfers:
        routes = sc.write(al.with_destinations(reduce(DataFrame.unionByName, transfers), starts, departs), "routes")
    moves: list[DataFrame] = []
    stay = [al.staying(on_hand.join(departs, key, "left_anti").withColumn("rank", none).withColumn("gone", none)),
            al.staying(there)]
    for level, here in enumerate(admitted, 1):
        units = there.filter(F.col("level") == level).drop("level")
        if moves:  # units that the level above sent
            units = units.unionByName(_sent(moves[-1]))
        slots = routes.filter(F.col("level") == level).drop("level").unionByName(
            al.slots_of(here).filter(F.col("etype") == al.SALE), allowMissingColumns=True)
        found, arrived = al.match_in_rounds(units, slots, sc)
        stay += [al.staying(a) for a in [*arrived, _sent(found)]]
        moves.append(found)
    return _union(moves, spark, _MATCH_SCHEMA), reduce(DataFrame.unionByName, stay)


def _sent(moves: DataFrame) -> DataFrame:
    """The units that a level's transfers brought to the next one."""
    return al.arrivals(moves).filter("next_rank is null").withColumn("rank", F.col("to_rank") + F.col("arr_ord") - 1).drop(
        "next_rank", "to_rank")


_MATCH_SCHEMA = (
    "seq bigint, kind string, product_id bigint, work_id bigint, code string, unit_no bigint, n bigint, from_id bigint, "
    "to_id bigint, cost decimal(18,2), amount decimal(18,2), ordinal bigint, next_rank bigint, arr_seq bigint, arr_ord bigint, "
    "made_at bigint, hops int, to_rank bigint, to_gone bigint")


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_tables(spark: SparkSession, base: str, commands: DataFrame | None = None,
                  scratch: Scratch | None = None) -> ReplayResult:
    """Replay the data set at ``base`` (or the given commands) from its opening snapshot."""
    t = Tables(spark, base)
    sc = scratch or Scratch(spark, "replay")
    state = opening_state(t.units, t.assembled, t.sale_order, t.sale_detail, sc)
    return replay(spark, t.commands if commands is None else commands, state, Dims.of(t), sc)


_STATE_TABLES = ("units", "stock", "sale_lines", "sales", "returned")


def save_state(spark: SparkSession, state: ReplayState, folder: str) -> ReplayState:
    """Write a state as Parquet tables under ``folder``; return it read back."""
    for name in _STATE_TABLES:
        getattr(state, name).write.mode("overwrite").parquet(f"{folder}/{name}")
    spark.createDataFrame([state.counters]).write.mode("overwrite").parquet(f"{folder}/counters")
    return load_state(spark, folder)


def load_state(spark: SparkSession, folder: str) -> ReplayState:
    """Read a state that ``save_state`` wrote."""
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in _STATE_TABLES}
    counters = {k: int(v) for k, v in spark.read.parquet(f"{folder}/counters").first().asDict().items()}
    return ReplayState(counters=counters, **tables)
