"""Runnable jobs: each takes a SparkSession and a data set folder.

A data set folder holds one Parquet file per table (``{name}.parquet``).
Jobs that write tables write them under a run folder in the session's
checkpoint folder and return the main result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.functions.columns import moment
from unitflow.operators import audit, network, sketches
from unitflow.operators.ids import nth_rows, running_total
from unitflow.plans import reports, snapshot, statements, upkeep
from unitflow.plans.replay import (
    Dims,
    ReplayResult,
    distinct_commands,
    explode_units,
    load_state,
    opening_state,
    price_orders,
    replay,
    single_units,
    total,
    valid_production,
    validate,
    work_orders,
)
from unitflow.session import Scratch, write_units
from unitflow.sources import ingest
from unitflow.sources.tables import Tables, with_defaults

# The moment of the log the as-of reports and the two-run replay split at.
MID_YEAR = dt.datetime(2021, 7, 1)
# The end of the log, before which demand is counted.
YEAR_END = dt.datetime(2022, 1, 1)


def _replay(spark: SparkSession, base: str, commands: DataFrame | None = None,
            label: str = "replay") -> ReplayResult:
    t = Tables(spark, base)
    sc = Scratch(spark, label)
    state = opening_state(t.units, t.assembled, t.sale_order, t.sale_detail, sc)
    return replay(spark, t.commands if commands is None else commands, state, Dims.of(t), sc)


def _kind(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return Tables(spark, base).commands.filter(F.col("kind") == kind)


def write_outputs(r: ReplayResult, folder: str) -> None:
    """Write every output table of a replay, and the commands it applied, under ``folder``.

    ``statements.SavedReplay`` reads them back.

    The movement table is partitioned by kind, so readers of transfers or
    sales skip the production rows; the ledger by month of its timestamp, so
    date filters prune whole folders.  Runs of units are dealt to tasks by
    command or work order before their units are listed, so rows of single units
    are neither moved nor sorted, and lie beside those that they differ least from.
    """
    for name, df in [
        ("command_status", r.status), ("unit_runs", r.unit_runs), ("move_runs", r.move_runs), ("stock", r.stock_balance()),
        ("sale_order", r.sale_orders()), ("sale_line", r.sale_lines()), ("returned_item", r.returns()),
        ("commands", r.commands),
    ]:
        df.write.mode("error").parquet(f"{folder}/{name}")
    write_units(r.unit_state(), f"{folder}/unit_state")
    write_units(r.transfer_log(), f"{folder}/transfer_log")
    for kind in "ATSR":
        write_units(r.movements.filter(F.col("kind") == kind).drop("kind"), f"{folder}/movements/kind={kind}")
    ledger = r.ledger().withColumn("month", F.date_format("ts", "yyyy-MM"))
    ledger.repartitionByRange("month", "ts").write.mode("error").partitionBy("month").parquet(f"{folder}/ledger")


# --- the replay and its tables ---------------------------------------------------

def replay_command_status(spark: SparkSession, base: str) -> DataFrame:
    """Apply the whole log to the opening snapshot; write every output table."""
    r = _replay(spark, base)
    out = f"{r.scratch.root}/outputs"
    write_outputs(r, out)
    return spark.read.parquet(f"{out}/command_status")


def replay_movements(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).movements


def replay_unit_state(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).unit_state()


def replay_stock_balance(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).stock_balance()


def replay_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).ledger()


def replay_sale_orders(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).sale_orders()


def replay_sale_lines(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).sale_lines()


def replay_returns(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).returns()


def replay_transfer_log(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).transfer_log()


def replay_incremental(spark: SparkSession, base: str, cut: dt.datetime = MID_YEAR) -> DataFrame:
    """Replay in two runs split at ``cut``; the second starts from the saved state."""
    t = Tables(spark, base)
    dims = Dims.of(t)
    sc = Scratch(spark, "incremental")
    first = replay(spark, t.commands.filter(F.col("ts") < moment(cut)),
                   opening_state(t.units, t.assembled, t.sale_order, t.sale_detail, sc), dims, sc)
    first.next_state(f"{sc.root}/state-1")
    saved = load_state(spark, f"{sc.root}/state-1")
    second = replay(spark, t.commands.filter(F.col("ts") >= moment(cut)), saved, dims, sc)
    second.next_state(f"{sc.root}/state-2")
    return first.status.unionByName(second.status)


def nightly_product_view(spark: SparkSession, base: str, cut: dt.datetime = MID_YEAR) -> DataFrame:
    """Units and their value by node type and sold flag, from one view read after each of two runs.

    The view is defined once over the saved tables; a run saves them anew, and
    the view then shows them as they stand without replaying a command.
    """
    t = Tables(spark, base)
    dims, sc = Dims.of(t), Scratch(spark, "nightly")
    saved = statements.SavedUnits(spark, sc.path("saved"))
    view, figures = f"nightly_product_detail_{uuid.uuid4().hex[:12]}", []
    state = opening_state(t.units, t.assembled, t.sale_order, t.sale_detail, sc)
    for run, commands in enumerate([t.commands.filter(F.col("ts") < moment(cut)), t.commands.filter(F.col("ts") >= moment(cut))], 1):
        r = replay(spark, commands, state, dims, sc)
        state = r.next_state(f"{sc.root}/state-{run}")
        saved.save(r)
        if run == 1:
            reports.product_detail(saved, t.assembled, t.warehouse, t.product).createOrReplaceTempView(view)
        else:
            spark.catalog.refreshTable(view)
        figures.append(sc.write(reports.holdings(spark.table(view)).select(F.lit(run).alias("run"), "*"), "figures"))
    spark.catalog.dropTempView(view)
    return figures[0].unionByName(figures[1])


def transfer_outage(spark: SparkSession, base: str, start: dt.datetime = dt.datetime(2021, 6, 1),
                    end: dt.datetime = dt.datetime(2021, 7, 1)) -> DataFrame:
    """Sales per product and node as they were, and as they would have been without transfers from start to end."""
    left_out = (F.col("kind") == "T") & (F.col("ts") >= moment(start)) & (F.col("ts") < moment(end))
    outage = Tables(spark, base).commands.filter(~left_out)
    return upkeep.compare_sales(_replay(spark, base), _replay(spark, base, outage, "outage"), "_outage")


def merge_duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers merged into another of the same passport number, and how many rows moved with them.

    Writes the customers that stay, and sales and commands under their ids.
    """
    t = Tables(spark, base)
    sc = Scratch(spark, "customers")
    merged = sc.write(upkeep.merged_customers(t.buyer), "merged")
    t.buyer.join(merged, "customer_id", "left_anti").write.parquet(sc.path("buyer"))
    moved = {"orders": t.sale_order, "past_lines": t.past_sale, "log_commands": t.commands}
    for name, rows in moved.items():
        upkeep.with_kept_customers(rows, merged).write.parquet(sc.path(name))
    return upkeep.customer_rows(merged, moved)


def record_missing_units(spark: SparkSession, base: str) -> DataFrame:
    """The new snapshot of the unit table, with the assembled units that it had never recorded."""
    t = Tables(spark, base)
    return Scratch(spark, "units").write(upkeep.with_missing_units(t.units, t.assembled, t.sale_detail), "units")


def unit_cost_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return upkeep.unit_cost_audit(t.units, t.assembled, t.warehouse, Scratch(spark, "unit-costs"))


def stock_as_of(spark: SparkSession, base: str, as_of: dt.datetime = MID_YEAR) -> DataFrame:
    cmds = Tables(spark, base).commands.filter(F.col("ts") <= moment(as_of))
    return _replay(spark, base, cmds, "as-of").stock_balance()


def unit_location_as_of(spark: SparkSession, base: str, as_of: dt.datetime = MID_YEAR) -> DataFrame:
    cmds = Tables(spark, base).commands.filter(F.col("ts") <= moment(as_of))
    return _replay(spark, base, cmds, "as-of").unit_state()


# --- the four procedures, each over its own commands ----------------------------------

def produce_batch(spark: SparkSession, base: str) -> DataFrame:
    """Every valid production command's units, with work order, serial and cost.

    Production needs no stock, so no allocation runs: the units are exploded
    from the numbered work orders.  The job writes the new snapshot of the
    assembly, unit and stock tables and the production ledger rows.
    """
    t = Tables(spark, base)
    dims = Dims.of(t)
    sc = Scratch(spark, "produce")
    checked = sc.write(validate(distinct_commands(_kind(spark, base, "A")), dims), "commands")
    top = t.assembled.agg(F.max("work_id").alias("w"), F.max("assembly_id").alias("a")).first()
    orders = sc.write(work_orders(checked, dims, (top["w"] or 0) + 1), "work_orders")
    units = explode_units(orders)
    # Assembly ids follow each other within a work order, so only orders are numbered.
    first = running_total(orders.select("seq", "work_id", "code", "product_id", "factory_id", "ts", "production_cost",
                                        F.col("quantity").alias("n")), "n", ["seq"], name="_upto", scratch=sc).withColumn(
        "_id", F.col("_upto") - F.col("n") + (top["a"] or 0) + 1)
    assembly = single_units(first.withColumn("unit_no", F.lit(0).cast("bigint"))).withColumn(
        "assembly_id", (F.col("_id") + F.col("nth")).cast("bigint"))
    write_units(t.assembled.unionByName(assembly.select(*t.assembled.columns)), sc.path("assembled"))
    write_units(t.units.unionByName(with_defaults(units.select(
        "serial", "product_id", F.col("factory_id").alias("warehouse_id"),
        F.col("production_cost").alias("actual_cost")), "units")), sc.path("units"))
    deltas = orders.groupBy("product_id", F.col("factory_id").alias("warehouse_id")).agg(F.sum("quantity").alias("delta"))
    audit.stock_upsert(t.stock, deltas).write.parquet(sc.path("stock"))
    orders.select("seq", "product_id", F.col("work_id").alias("reference_no"), F.lit("A").alias("kind"), "quantity", "ts",
                  (F.col("quantity") * F.col("production_cost")).cast("decimal(18,2)").alias("amount")).write.parquet(sc.path("ledger"))
    return units


def factory_holdings(spark: SparkSession, base: str) -> DataFrame:
    """Units made and their cost per (product, factory): the smallest end-to-end job.

    All units of one work order share one cost, so the totals are taken per
    command (quantity x unit cost) without exploding the units.
    """
    t = Tables(spark, base)
    dims = Dims.of(t)
    checked = validate(distinct_commands(_kind(spark, base, "A")), dims)
    priced = price_orders(valid_production(checked), dims)
    return priced.groupBy("product_id", F.col("warehouse_id").alias("factory_id")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("production_cost")).cast("decimal(18,2)").alias("total_cost"))


def _batch_summary(r: ReplayResult, ref_name: str) -> DataFrame:
    per = r.unit_moves.groupBy("seq").agg(F.sum("n").alias("_n"), total().alias("_amt"))
    j = r.status.join(per, "seq", "left")
    ok = F.col("status") == "ok"
    return j.select(
        "seq", "status", F.col("reference_no").alias(ref_name),
        F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("units"),
        F.when(ok, F.col("_amt")).cast("decimal(18,2)").alias("amount"),
    )


def transfer_batch(spark: SparkSession, base: str) -> DataFrame:
    """The transfer commands alone against the opening snapshot."""
    r = _replay(spark, base, _kind(spark, base, "T"), "transfer")
    write_outputs(r, f"{r.scratch.root}/outputs")
    return _batch_summary(r, "transfer_order")


def sell_batch(spark: SparkSession, base: str) -> DataFrame:
    """The sale commands alone against the opening snapshot."""
    r = _replay(spark, base, _kind(spark, base, "S"), "sell")
    write_outputs(r, f"{r.scratch.root}/outputs")
    return _batch_summary(r, "sale_no").select("seq", "status", "sale_no", "units", "amount")


def return_batch(spark: SparkSession, base: str) -> DataFrame:
    """The return commands alone against the opening sales."""
    r = _replay(spark, base, _kind(spark, base, "R"), "return")
    write_outputs(r, f"{r.scratch.root}/outputs")
    per = r.unit_moves.groupBy("seq").agg(F.sum("n").alias("_n"), total().alias("_amt"))
    j = r.status.join(per, "seq", "left").join(r.commands.select("seq", "sale_no"), "seq")
    ok = F.col("status") == "ok"
    return j.select(
        "seq", "sale_no", "status",
        F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("lines"),
        F.when(ok, F.col("_amt")).cast("decimal(18,2)").alias("refund"))


# --- views and reports over the replay ---------------------------------------------

def product_detail(spark: SparkSession, base: str, view_name: str = "product_detail") -> DataFrame:
    t = Tables(spark, base)
    detail = reports.product_detail(_replay(spark, base), t.assembled, t.warehouse, t.product)
    detail.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def retail_units(spark: SparkSession, base: str) -> DataFrame:
    return reports.retail_units(product_detail(spark, base))


def unit_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.unit_history(_replay(spark, base), t.assembled, t.sale_order, t.sale_detail)


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.rejection_summary(_replay(spark, base))


def stockout_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.stockout_report(_replay(spark, base))


def returns_by_reason(spark: SparkSession, base: str) -> DataFrame:
    return reports.returns_by_reason(_replay(spark, base))


def return_rate_by_product(spark: SparkSession, base: str) -> DataFrame:
    return reports.return_rate_by_product(_replay(spark, base), Tables(spark, base).sale_detail)


def daily_ledger_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_ledger_totals(_replay(spark, base).ledger_rows())


def node_flow(spark: SparkSession, base: str) -> DataFrame:
    return reports.node_flow(_replay(spark, base))


def sales_by_store_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_store_month(_replay(spark, base))


def transfer_volume_by_hop(spark: SparkSession, base: str) -> DataFrame:
    return reports.transfer_volume_by_hop(_replay(spark, base), Tables(spark, base).warehouse)


def stock_by_country_tier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.stock_by_country_tier(_replay(spark, base), t.warehouse, t.country, t.continent)


def unit_lead_time(spark: SparkSession, base: str) -> DataFrame:
    return reports.unit_lead_time(_replay(spark, base), Tables(spark, base).assembled)


def stock_aging(spark: SparkSession, base: str) -> DataFrame:
    return reports.stock_aging(_replay(spark, base))


def dwell_time_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Days units sit at each node type before they move on, per month of the log."""
    return reports.dwell_time_by_tier(_replay(spark, base), Tables(spark, base).warehouse)


def customer_statement(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's sales and refunds in order, with the running balance."""
    t = Tables(spark, base)
    return statements.customer_statement(_replay(spark, base), t.sale_order, t.sale_detail)


def recall_register(spark: SparkSession, base: str) -> DataFrame:
    """The units of each production batch from which one came back with a factory defect."""
    t = Tables(spark, base)
    return statements.recall_register(_replay(spark, base), t.assembled, t.sale_order)


def stock_roll_forward(spark: SparkSession, base: str) -> DataFrame:
    """Monthly stock statement per product and node, from the saved tables of a replay."""
    r = _replay(spark, base)
    folder = f"{r.scratch.root}/outputs"
    write_outputs(r, folder)
    return statements.stock_roll_forward(statements.SavedReplay(spark, folder))


def replenishment_plan(spark: SparkSession, base: str, until: dt.datetime = YEAR_END) -> DataFrame:
    """Units each node must order, and each factory make, to cover four weeks' demand."""
    t = Tables(spark, base)
    r = _replay(spark, base)
    chain = network.supply_chain(t.warehouse, t.country, t.continent, r.scratch)
    return statements.replenishment_plan(t.commands, t.product, chain, r.stock_balance(), until, r.scratch)


def replay_invariant_check(spark: SparkSession, base: str) -> DataFrame:
    return reports.replay_invariant_check(_replay(spark, base), Tables(spark, base).units)


def nth_row(spark: SparkSession, base: str) -> DataFrame:
    """The units at positions 1, 10, 100 and so on, cheapest first."""
    t = Tables(spark, base)
    order = ["actual_cost", "serial", "product_id", "warehouse_id", "is_sold"]
    return nth_rows(t.units.distinct(), order, [10**k for k in range(10)]).select("n", *t.units.columns)


# --- models ---------------------------------------------------------------------------

def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily units asked for per product and retail store, four weeks past the log."""
    from unitflow.plans import models

    t = Tables(spark, base)
    history = Scratch(spark, "demand").write(
        models.sales_history(t.commands, t.sale_order, t.sale_detail, t.units, t.warehouse), "history")
    last = t.commands.agg(F.max(F.to_date("ts"))).first()[0]
    first = history.agg(F.min("day")).first()[0] or last
    return models.demand_forecast(history, first, last)


def return_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each sale request of the log is returned, learned from the opening sales."""
    from unitflow.plans import models

    t = Tables(spark, base)
    return models.return_risk(t.sale_order, t.sale_detail, t.commands, t.units)


# --- the network ---------------------------------------------------------------------

def supply_chain(spark: SparkSession, base: str, view_name: str = "supply_chain") -> DataFrame:
    t = Tables(spark, base)
    view = network.supply_chain(t.warehouse, t.country, t.continent, Scratch(spark, "network"))
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def network_reachability(spark: SparkSession, base: str) -> DataFrame:
    return network.network_reachability(Tables(spark, base).warehouse, Scratch(spark, "network"))


def generate_stores(spark: SparkSession, base: str, per_partner: int = 4) -> DataFrame:
    """New stores under every channel partner; the extended warehouse table is written."""
    t = Tables(spark, base)
    sc = Scratch(spark, "stores")
    stores = sc.write(network.generate_stores(t.warehouse, t.country, per_partner), "new_stores")
    network.append_stores(t.warehouse, stores).write.parquet(sc.path("warehouse"))
    return stores


# --- snapshot reports -----------------------------------------------------------------

def available_quantity(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.available_quantity(Tables(spark, base).units)


def sorted_availability(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.sorted_availability(Tables(spark, base).units)


def unit_count(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.unit_count(Tables(spark, base).units)


def total_stock(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return snapshot.total_stock(t.stock, t.units)


def work_order_cost(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.work_order_cost(Tables(spark, base).assembled)


def production_cost(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return snapshot.production_cost_table(t.commands, t.product, t.warehouse, t.country)


def markup_units(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.markup_units(Tables(spark, base).units)


def serial_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return snapshot.serial_labels(t.commands, t.warehouse)


def assign_country_tax(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return snapshot.assign_country_tax(Tables(spark, base).country, seed)


def command_defaults(spark: SparkSession, base: str) -> DataFrame:
    from unitflow.functions.columns import anonymous_customer, return_location, return_reason

    c = Tables(spark, base).commands.distinct()
    return c.select(
        "seq", "kind",
        F.when(F.col("kind") == "S", anonymous_customer(F.col("customer_id"), F.col("seq")))
        .otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(F.col("kind") == "R", return_location(F.col("warehouse_id"), F.col("seq")))
        .otherwise(F.col("warehouse_id")).alias("warehouse_id"),
        F.when(F.col("kind") == "R", return_reason(F.col("reason"))).alias("reason"),
    )


def customer_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return snapshot.customer_revenue(t.sale_order, t.sale_detail, t.buyer)


def product_margin(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return snapshot.product_margin(t.sale_detail, t.assembled)


def arrival_lag_by_day(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.arrival_lag_by_day(Tables(spark, base).commands)


def hot_key_load(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.hot_key_load(Tables(spark, base).commands)


def approx_distinct_buyers(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_buyers(Tables(spark, base).commands)


def approx_cost_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sketches.approx_cost_quantiles(t.units, t.warehouse)


def approx_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_heavy_hitters(Tables(spark, base).commands)


# --- audits and keyed updates -------------------------------------------------------------

_AUDITED = ["continent", "country", "product", "warehouse", "buyer", "units", "assembled", "stock",
            "sale_order", "sale_detail"]


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {n: getattr(t, n) for n in _AUDITED}


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.key_audit(_tables(spark, base))


def foreign_key_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.foreign_key_audit(_tables(spark, base))


def typed_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the declared lengths; fitting rows, rows that do not fit and violations are written."""
    sc = Scratch(spark, "typed")
    fits, misfits, bad = audit.typed_load(_tables(spark, base))
    for name, df in fits.items():
        df.write.parquet(f"{sc.root}/typed/{name}")
        misfits[name].write.parquet(f"{sc.root}/quarantine/{name}")
    return sc.write(bad, "violations")


def serial_consistency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.serial_consistency(t.units, t.assembled)


def sale_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.sale_total_reconciliation(t.sale_order, t.sale_detail)


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.stock_reconciliation(t.stock, t.units)


def stock_precheck(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.stock_precheck(t.commands, t.warehouse, t.stock)


def stock_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge production deltas into the stock counters; the merged table is written."""
    t = Tables(spark, base)
    merged = audit.stock_upsert(t.stock, audit.production_deltas(t.commands, t.warehouse, t.product))
    return Scratch(spark, "upsert").write(merged, "stock")


def mark_units_sold(spark: SparkSession, base: str) -> DataFrame:
    """Flag units named by sale lines as sold; the new unit table is written."""
    t = Tables(spark, base)
    return Scratch(spark, "sold").write(audit.mark_units_sold(t.units, t.sale_detail), "units")


# --- command log intake --------------------------------------------------------------------

def ingest_commands(spark: SparkSession, base: str) -> DataFrame:
    sc = Scratch(spark, "ingest")
    return ingest.ingest_commands(spark, base, sc.path("valid"), sc.path("quarantine"))


def schema_evolution_read(spark: SparkSession, base: str) -> DataFrame:
    """Write country as old files without tax and new files with it; read them as one."""
    sc = Scratch(spark, "evolution")
    folder = sc.path("country")
    ingest.write_evolved_country(Tables(spark, base).country, folder)
    return ingest.read_merged(spark, folder).select("country_id", "country_name", "continent_id", "tax")
