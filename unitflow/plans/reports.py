"""Views and reports over a replayed log.

All of them read the tables a replay derives (``ReplayResult``): movements,
unit state, stock balance, ledger, sales and returns, joined to the
dimensions.  They are grouped aggregations and joins over runs of units that
were made or moved together; single units are listed last, where asked for.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitflow.functions.columns import moment, month_start, seconds_between, sold_label
from unitflow.operators.ids import running_total
from unitflow.plans.replay import ReplayResult, opening_units, single_units, total
from unitflow.sources.tables import MONEY_TYPE, location_types


def zero() -> F.Column:
    """0.00 as money."""
    return F.lit(Decimal("0.00")).cast(MONEY_TYPE)


# --- views ------------------------------------------------------------------

def product_detail(r: ReplayResult, assembled: DataFrame, warehouse: DataFrame, product: DataFrame) -> DataFrame:
    """One row per unit with product, cost, factory, current node and its type, sold flag.

    Opening units take their factory from every assembly row with their
    serial (no assembly row: the unit drops out); units made in the log take
    the factory of their production command.  Failed lookups drop the row.
    """
    units = r.unit_runs
    made = units.filter(F.col("made_at").isNotNull()).withColumn("_f", F.col("made_at"))
    opening = units.filter(F.col("made_at").isNull()).join(
        assembled.select(F.col("serial").alias("code"), F.col("factory_id").alias("_f")), "code")
    fac = warehouse.select(F.col("warehouse_id").alias("_f"), F.col("warehouse_name").alias("produced_at"))
    cur = warehouse.select("warehouse_id", F.col("warehouse_name").alias("current_location"), "type_id")
    types = F.broadcast(location_types(warehouse.sparkSession))
    names = F.broadcast(product.select("product_id", "product_name"))
    j = (
        made.unionByName(opening).join(fac, "_f").join(cur, "warehouse_id").join(types, "type_id")
        .join(names, "product_id")
    )
    return single_units(j).select(
        "serial", "product_id", "product_name", F.col("actual_cost").cast(MONEY_TYPE).alias("actual_cost"),
        "produced_at", F.col("warehouse_id").alias("current_location_id"), "current_location", "location_type",
        sold_label(F.col("is_sold")).alias("is_sold"),
    )


def holdings(detail: DataFrame) -> DataFrame:
    """How many units the product detail holds per node type and sold flag, and what they cost."""
    return detail.groupBy("location_type", "is_sold").agg(
        F.count("*").alias("units"), F.coalesce(F.sum("actual_cost"), zero()).cast(MONEY_TYPE).alias("value"))


def retail_units(detail: DataFrame) -> DataFrame:
    """Units at retail stores, sold or not: location type starting with R."""
    return detail.filter(F.col("location_type").ilike("R%"))


def unit_history(r: ReplayResult, assembled: DataFrame, sale_order: DataFrame, sale_detail: DataFrame) -> DataFrame:
    """Each unit's dated trail: opening assembly and sales, then the log's moves.

    A movement knows which of its unit's it is in the log, so only trails with
    opening events, or with commands whose times are not in order, are sorted.
    """
    none_l = F.lit(None).cast("bigint")
    a = assembled.filter(F.col("serial").isNotNull()).select(
        "serial", F.lit("A").alias("kind"), "ts", none_l.alias("seq"), none_l.alias("from_id"),
        F.col("factory_id").alias("to_id"), F.col("production_cost").cast(MONEY_TYPE).alias("amount"),
        F.lit(0).alias("_src"))
    s = sale_detail.distinct().filter(F.col("serial").isNotNull()).join(
        sale_order.select("sale_no", "ts"), "sale_no", "left").select(
        "serial", F.lit("S").alias("kind"), "ts", none_l.alias("seq"), none_l.alias("from_id"),
        none_l.alias("to_id"), F.col("sale_price").cast(MONEY_TYPE).alias("amount"), F.lit(0).alias("_src"))
    opening = a.unionByName(s)

    times = r.commands.select("seq", "ts")
    runs = r.all_moves.filter("code is not null").join(times, "seq").join(
        times.select(F.col("seq").alias("arr_seq"), F.col("ts").alias("_before")), "arr_seq", "left")
    made = r.all_moves.filter("kind = 'A' and code is not null").select("work_id", "code")
    named = opening.select(F.expr("left(serial, length(serial) - 7)").alias("code")).distinct()
    mixed = made.join(named, "code", "left_semi").select("work_id").unionByName(
        runs.filter("ts < _before and work_id is not null").select("work_id")).distinct().withColumn("_mixed", F.lit(True))
    runs = runs.join(mixed, "work_id", "left").withColumn("_sort", F.col("work_id").isNull() | F.col("_mixed").isNotNull())
    cols = ["serial", "step", "kind", "ts", "seq", "from_id", "to_id", "amount"]
    in_order = single_units(runs.filter("not _sort").select("code", "unit_no", "n", *cols[1:])).select(*cols)

    m = single_units(runs.filter("_sort")).withColumn("_src", F.lit(1)).select(*opening.columns)
    w = Window.partitionBy("serial").orderBy(
        F.col("ts").asc_nulls_first(), "_src", F.col("seq").asc_nulls_first(), "kind",
        F.col("to_id").asc_nulls_first(), F.col("amount").asc_nulls_first())
    return opening.unionByName(m).withColumn("step", F.row_number().over(w).cast("int")).select(*cols).unionByName(in_order)


# --- command outcomes -------------------------------------------------------

def rejection_summary(r: ReplayResult) -> DataFrame:
    """Commands and units asked for, per month, kind and status."""
    j = r.status.join(r.commands.select("seq", "ts", "quantity"), "seq")
    return j.groupBy(month_start(F.col("ts")).alias("month"), "kind", "status").agg(
        F.count(F.lit(1)).alias("commands"), F.sum("quantity").cast("bigint").alias("units_requested"))


def stockout_report(r: ReplayResult) -> DataFrame:
    """Sales rejected for lack of stock per (node, product), with what was left."""
    s = r.status.filter((F.col("kind") == "S") & (F.col("status") == "insufficient_stock")).join(
        r.commands.select("seq", "ts", "quantity", "warehouse_id", "product_id"), "seq")
    g = s.groupBy("warehouse_id", "product_id").agg(
        F.count(F.lit(1)).alias("rejected_sales"), F.sum("quantity").cast("bigint").alias("units_requested"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    end = r.stock_balance().select("product_id", "warehouse_id", F.col("quantity").alias("_q"))
    return g.join(end, ["warehouse_id", "product_id"], "left").select(
        "warehouse_id", "product_id", "rejected_sales", "units_requested", "first_ts", "last_ts",
        F.coalesce("_q", F.lit(0)).cast("bigint").alias("on_hand_at_end"))


def reason_key(reason: F.Column) -> F.Column:
    """Trim white space, collapse inner runs to one space, lower-case; accents kept."""
    trimmed = F.regexp_replace(reason, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def returns_by_reason(r: ReplayResult) -> DataFrame:
    """Returned lines and refunds per month and normalised reason."""
    ret = r.return_rows().join(r.commands.select("seq", "ts"), "seq")
    return ret.groupBy(month_start(F.col("ts")).alias("month"), reason_key(F.col("reason")).alias("reason_key")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("refund").cast(MONEY_TYPE).alias("refund"))


def return_rate_by_product(r: ReplayResult, sale_detail: DataFrame) -> DataFrame:
    """Share of sold lines that were returned, per product of the line."""
    sold = sale_detail.distinct().select("sale_no", "product_id", "serial").unionByName(
        r.sale_lines().select("sale_no", "product_id", "serial"))
    per_line = sold.groupBy("sale_no", "serial", "product_id").agg(F.count(F.lit(1)).alias("_s"))
    back = r.return_rows().groupBy("sale_no", "serial").agg(F.count(F.lit(1)).alias("_r"))
    j = per_line.join(back, (per_line.sale_no == back.sale_no) & per_line.serial.eqNullSafe(back.serial), "left")
    g = j.groupBy("product_id").agg(
        F.sum("_s").cast("bigint").alias("sold"),
        F.sum(F.least(F.col("_s"), F.coalesce(F.col("_r"), F.lit(0)))).cast("bigint").alias("returned"))
    return g.withColumn("rate", F.col("returned").cast("double") / F.col("sold").cast("double"))


# --- flows --------------------------------------------------------------------

def daily_ledger_totals(ledger: DataFrame) -> DataFrame:
    """Transactions, quantity and amount per day and kind."""
    return ledger.groupBy(F.to_date("ts").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast(MONEY_TYPE).alias("amount"))


def node_flow(r: ReplayResult) -> DataFrame:
    """Units in, out and sold per node during the log, with the value that arrived."""
    m = r.stock_moves
    # Production arrives per work order: quantity units at one shared cost.
    made = r.orders.select(
        F.col("factory_id").alias("warehouse_id"), F.col("quantity").alias("_in"), F.lit(0).alias("_out"),
        F.lit(0).alias("_sold"), (F.col("quantity") * F.col("production_cost")).cast(MONEY_TYPE).alias("_v"))
    ins = m.filter(F.col("to_id").isNotNull()).select(
        F.col("to_id").alias("warehouse_id"), F.col("n").alias("_in"), F.lit(0).alias("_out"),
        F.lit(0).alias("_sold"), (F.col("n") * F.col("amount")).cast(MONEY_TYPE).alias("_v")).unionByName(made)
    outs = m.filter(F.col("from_id").isNotNull()).select(
        F.col("from_id").alias("warehouse_id"), F.lit(0).alias("_in"),
        F.when(F.col("kind") == "T", F.col("n")).otherwise(0).alias("_out"),
        F.when(F.col("kind") == "S", F.col("n")).otherwise(0).alias("_sold"),
        F.lit(None).cast(MONEY_TYPE).alias("_v"))
    return ins.unionByName(outs).groupBy("warehouse_id").agg(
        F.sum("_in").cast("bigint").alias("units_in"), F.sum("_out").cast("bigint").alias("units_out"),
        F.sum("_sold").cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("_v").cast(MONEY_TYPE), zero()).alias("value_in"))


def sales_by_store_month(r: ReplayResult) -> DataFrame:
    """Orders, units and revenue of replayed sales per selling node and month."""
    s = r.stock_moves.filter(F.col("kind") == "S").join(r.commands.select("seq", "ts"), "seq")
    return s.groupBy(F.col("from_id").alias("warehouse_id"), month_start(F.col("ts")).alias("month")).agg(
        F.countDistinct("seq").alias("orders"), F.sum("n").alias("units"),
        F.coalesce(total().cast(MONEY_TYPE), zero()).alias("revenue"))


def transfer_volume_by_hop(r: ReplayResult, warehouse: DataFrame) -> DataFrame:
    """Units, orders and value moved per month between pairs of node types."""
    t = r.stock_moves.filter(F.col("kind") == "T").join(r.commands.select("seq", "ts"), "seq")
    snd = warehouse.select(F.col("warehouse_id").alias("from_id"), F.col("type_id").alias("sender_type"))
    rcv = warehouse.select(F.col("warehouse_id").alias("to_id"), F.col("type_id").alias("receiver_type"))
    j = t.join(snd, "from_id", "left").join(rcv, "to_id", "left")
    return j.groupBy(month_start(F.col("ts")).alias("month"), "sender_type", "receiver_type").agg(
        F.sum("n").alias("units"), F.countDistinct("seq").alias("orders"),
        total().cast(MONEY_TYPE).alias("amount"))


def stock_by_country_tier(r: ReplayResult, warehouse: DataFrame, country: DataFrame,
                          continent: DataFrame) -> DataFrame:
    """On-hand units and book value by continent, country and node type."""
    u = r.unit_runs.filter(F.col("is_sold") == F.lit(False))
    w = warehouse.select("warehouse_id", "type_id", "country_id")
    c = country.select("country_id", "country_name", "continent_id")
    k = continent.select("continent_id", "continent_name")
    j = u.join(w, "warehouse_id", "left").join(c, "country_id", "left").join(k, "continent_id", "left")
    return j.groupBy("continent_name", "country_name", "type_id").agg(
        F.sum("n").alias("units"), total("actual_cost").cast(MONEY_TYPE).alias("value"))


def unit_lead_time(r: ReplayResult, assembled: DataFrame) -> DataFrame:
    """Days from production to sale and logged transfers, per unit sold in the log."""
    made = r.orders.select("work_id", F.col("ts").alias("_made_ts"))
    first_asm = assembled.groupBy("serial").agg(F.min("ts").alias("_asm_ts"))
    sales = r.stock_moves.filter(F.col("kind") == "S").join(r.commands.select("seq", F.col("ts").alias("sold_ts")), "seq").join(
        made, "work_id", "left")
    transfers = F.col("step") - F.when(F.col("_made_ts").isNotNull(), 2).otherwise(1)
    sold = single_units(sales).withColumn("transfers", transfers.cast("bigint"))
    j = sold.join(first_asm, "serial", "left")
    produced = F.coalesce("_made_ts", "_asm_ts")
    return j.select(
        "serial", "product_id", produced.alias("produced_ts"), "sold_ts",
        (seconds_between(F.col("sold_ts"), produced) / F.lit(86400.0)).alias("lead_days"), "transfers")


def stock_aging(r: ReplayResult, at: dt.datetime = dt.datetime(2022, 1, 1)) -> DataFrame:
    """Unsold units by how long they have sat at their node at ``at``."""
    u = r.unit_runs.filter(F.col("is_sold") == F.lit(False))
    j = u.join(r.commands.select(F.col("seq").alias("arr_seq"), F.col("ts").alias("_arrived")), "arr_seq", "left")
    days = F.floor(seconds_between(moment(at), F.col("_arrived")) / F.lit(86400.0))
    bucket = (
        F.when(F.col("_arrived").isNull(), "opening").when(days < 30, "0-29d").when(days < 90, "30-89d")
        .otherwise("90d+"))
    return j.groupBy("warehouse_id", "product_id", bucket.alias("bucket")).agg(
        F.sum("n").alias("units"), total("actual_cost").cast(MONEY_TYPE).alias("value"))


# --- invariants --------------------------------------------------------------

def replay_invariant_check(r: ReplayResult, units: DataFrame) -> DataFrame:
    """Counts of violations of the laws a replayed state keeps; all zero when right."""
    state = r.unit_runs
    # Both are read by several checks, each of which would work them out again.
    stock = r.scratch.write(r.stock_balance(), "balance")
    m = r.scratch.write(r.all_moves.select("seq", "kind", "product_id", "from_id", "to_id", "n", "amount"), "all_moves")

    # Stock never below zero: opening on-hand plus a running sum of per-command deltas.
    deltas = (
        m.filter(F.col("to_id").isNotNull()).select("seq", "product_id", F.col("to_id").alias("node"),
                                                    F.col("n").alias("d"))
        .unionByName(m.filter(F.col("from_id").isNotNull()).select(
            "seq", "product_id", F.col("from_id").alias("node"), (-F.col("n")).alias("d")))
        .groupBy("seq", "product_id", "node").agg(F.sum("d").alias("d"))
    )
    opening = r.state.stock.select("product_id", F.col("warehouse_id").alias("node"), F.col("quantity").alias("_o"))
    # A range-split running sum: a hot (product, node) is spread over tasks.
    run = running_total(deltas, "d", ["seq"], by=["product_id", "node"], name="_run", scratch=r.scratch).join(
        opening, ["product_id", "node"], "left").withColumn("bal", F.coalesce("_o", F.lit(0)) + F.col("_run"))
    negative = run.filter(F.col("bal") < 0).select("product_id", "node").distinct().agg(
        F.count(F.lit(1)).alias("v"))

    unsold = state.filter(F.col("is_sold") == F.lit(False)).groupBy("product_id", "warehouse_id").agg(
        F.sum("n").alias("_u"))
    vs = stock.join(unsold, ["product_id", "warehouse_id"], "left").filter(
        F.col("quantity") != F.coalesce("_u", F.lit(0))).agg(F.count(F.lit(1)).alias("v"))
    # Units on hand somewhere without a stock row also break the law.
    orphan = unsold.join(stock, ["product_id", "warehouse_id"], "left_anti").agg(F.count(F.lit(1)).alias("v"))

    cover = _coverage(opening_units(units), r.orders, state)
    conserved = cover.filter("(wanted > 0) != (held > 0)").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
    doubled = cover.filter("held > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))

    per_cmd = m.groupBy("seq").agg(total().alias("_m"))
    ledger = r.ledger_rows().join(per_cmd, "seq", "left").filter(~F.col("amount").eqNullSafe(F.col("_m"))).agg(
        F.count(F.lit(1)).alias("v"))

    ok_r = r.status.filter((F.col("kind") == "R") & (F.col("status") == "ok")).select("seq", "reference_no")
    refunds = m.filter(F.col("kind") == "R").groupBy("seq").agg(F.sum("amount").alias("_refund"))
    lines = r.state.sale_lines.unionByName(r.sale_lines()).groupBy("sale_no").agg(
        F.sum("sale_price").alias("_price"))
    refund_bad = ok_r.join(refunds, "seq", "left").join(
        lines, ok_r.reference_no == lines.sale_no, "left").filter(
        ~F.col("_refund").eqNullSafe(-F.col("_price"))).agg(F.count(F.lit(1)).alias("v"))

    rows = [
        ("negative_stock", negative), ("stock_vs_units", vs.unionByName(orphan).agg(F.sum("v").alias("v"))),
        ("units_conserved", conserved.select(F.when(F.col("v") > 0, 1).otherwise(0).alias("v"))),
        ("serial_unique", doubled), ("ledger_vs_movements", ledger), ("refund_equals_sale", refund_bad),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
             for name, df in rows]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _coverage(opening: DataFrame, orders: DataFrame, state: DataFrame) -> DataFrame:
    """How often stretches of ``n`` unit numbers should be there (wanted) and are (held), per code of the serials.

    Each run adds one where it begins and takes one off past its end.
    """
    first = F.coalesce("unit_no", F.lit(0))
    runs = opening.select(F.col("serial").alias("code"), F.lit(0).alias("a"), F.lit(1).alias("b"), F.lit(1).alias("w"), F.lit(0).alias("h")) \
        .unionByName(orders.select("code", F.lit(0).alias("a"), F.col("quantity").alias("b"), F.lit(1).alias("w"), F.lit(0).alias("h"))) \
        .unionByName(state.select("code", first.alias("a"), (first + F.col("n")).alias("b"), F.lit(0).alias("w"), F.lit(1).alias("h")))
    ends = runs.filter("code is not null").select("code", F.explode(F.array(
        F.struct(F.col("a").alias("at"), "w", "h"), F.struct(F.col("b").alias("at"), (-F.col("w")).alias("w"), (-F.col("h")).alias("h")),
    )).alias("e")).groupBy("code", "e.at").agg(F.sum("e.w").alias("w"), F.sum("e.h").alias("h"))
    along = Window.partitionBy("code").orderBy("at")
    return ends.select("code", "at", F.sum("w").over(along).alias("wanted"), F.sum("h").over(along).alias("held"),
                       (F.lead("at").over(along) - F.col("at")).alias("n")).filter("n is not null")


def dwell_time_by_tier(r: ReplayResult, warehouse: DataFrame) -> DataFrame:
    """How long units sat at a node before leaving it, per node type and month.

    A departure (transfer out or sale) is paired with the same unit's arrival
    at that node just before it (production or transfer in, both in the log);
    units of the opening snapshot that leave before any logged arrival have no
    known arrival and are counted apart.
    """
    times = r.commands.select("seq", "ts")
    came = times.select(F.col("seq").alias("arr_seq"), F.col("ts").alias("_prev_ts"))
    runs = r.stock_moves.filter(F.col("kind").isin("T", "S")).join(times, "seq").join(came, "arr_seq", "left")
    out = single_units(runs.select("code", "unit_no", "n", "from_id", "ts", "_prev_ts")).withColumn(
        "_known", F.col("_prev_ts").isNotNull())
    types = warehouse.select(F.col("warehouse_id").alias("from_id"), "type_id")
    days = seconds_between(F.col("ts"), F.col("_prev_ts")) / F.lit(86400.0)
    return out.join(types, "from_id", "left").groupBy("type_id", month_start(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(~F.col("_known"), 1)).alias("unknown_arrival"),
        F.avg(F.when(F.col("_known"), days)).alias("mean_days"),
        F.percentile_approx(F.when(F.col("_known"), days), 0.5, 10000).alias("median_days"),
        F.max(F.when(F.col("_known"), days)).alias("max_days"))
