"""Upkeep of the saved tables: merged customers, unrecorded units, checked unit costs, what-if replays.

Each job reads tables as they are and gives new ones; none changes what it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitflow.functions.columns import markup
from unitflow.operators.network import ancestors
from unitflow.plans.replay import ReplayResult, total
from unitflow.plans.snapshot import zero
from unitflow.session import Scratch
from unitflow.sources.tables import MONEY_TYPE, with_defaults

WHITE_SPACE = " \t\n\r\f\x0b"


def merged_customers(buyer: DataFrame) -> DataFrame:
    """(customer_id, kept_id): customers who share a passport number with one of a smaller id, and the smallest.

    Letter case and outer white space don't matter; customers without a number match nobody.
    """
    people = buyer.select("customer_id", F.lower(F.btrim("passport_no", F.lit(WHITE_SPACE))).alias("passport")).filter("passport <> ''")
    kept = people.groupBy("passport").agg(F.min("customer_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1")
    return people.join(kept, "passport").filter("customer_id <> kept_id").select("customer_id", "kept_id").distinct()


def with_kept_customers(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows, each with the customer that is kept in place of a merged one."""
    return rows.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*rows.columns)


def customer_rows(merged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The merged customers with how many distinct rows of each table named them."""
    out = merged
    for name, rows in tables.items():
        own = rows.join(merged.select("customer_id"), "customer_id", "left_semi").distinct()
        out = out.join(own.groupBy("customer_id").agg(F.count("*").alias(name)), "customer_id", "left")
    return out.fillna(0, list(tables))


def first_assembly(assembled: DataFrame) -> DataFrame:
    """Each serial's assembly of the smallest id."""
    row = F.struct("product_id", "factory_id", "production_cost")
    return assembled.filter("serial is not null").groupBy("serial").agg(F.min_by(row, "assembly_id").alias("a")).select("serial", "a.*")


def with_missing_units(units: DataFrame, assembled: DataFrame, sale_detail: DataFrame) -> DataFrame:
    """The distinct unit rows, and a row at its factory for each assembled serial that none of them holds.

    Units that a sale line names are sold; the others take the table's declared default.
    """
    new = first_assembly(assembled).join(units.select("serial"), "serial", "left_anti").select(
        "serial", "product_id", F.col("factory_id").alias("warehouse_id"), F.col("production_cost").alias("actual_cost"))
    sold = new.join(sale_detail.select("serial"), "serial", "left_semi").withColumn("is_sold", F.lit(True))
    unsold = new.join(sale_detail.select("serial"), "serial", "left_anti")
    return units.distinct().unionByName(with_defaults(sold, "units")).unionByName(with_defaults(unsold, "units"))


def unit_cost_audit(units: DataFrame, assembled: DataFrame, warehouse: DataFrame, scratch: Scratch) -> DataFrame:
    """Units whose cost is not that of their production and one markup for each hop from their factory.

    The first problem that applies is given: ``no_route`` from the factory to
    where the unit is, ``missing_cost``, or ``wrong_cost``.
    """
    made = first_assembly(assembled).select("serial", "factory_id", F.col("production_cost").cast(MONEY_TYPE).alias("made_cost"))
    routes = ancestors(warehouse, scratch).select("warehouse_id", F.col("ancestor_id").alias("factory_id"), "hops")
    expected = F.aggregate(F.array_repeat(F.lit(1), F.col("hops")), F.col("made_cost"), lambda cost, _: markup(cost).cast(MONEY_TYPE))
    rows = units.distinct().join(made, "serial").join(routes, ["warehouse_id", "factory_id"], "left").withColumn(
        "expected_cost", F.when(F.col("hops").isNotNull(), expected))
    problem = F.when(F.col("hops").isNull(), "no_route").when(
        F.col("actual_cost").isNull() | F.col("made_cost").isNull(), "missing_cost").when(
        F.col("actual_cost") != F.col("expected_cost"), "wrong_cost")
    return rows.withColumn("problem", problem).filter("problem is not null").select(
        "serial", "product_id", "warehouse_id", "hops", "actual_cost", "expected_cost", "problem")


def compare_sales(real: ReplayResult, other: ReplayResult, suffix: str) -> DataFrame:
    """Units sold and their revenue per product and selling node in two replays, the other's with ``suffix``."""

    def sales(r: ReplayResult, end: str) -> DataFrame:
        return r.stock_moves.filter("kind = 'S'").groupBy("product_id", F.col("from_id").alias("warehouse_id")).agg(
            F.sum("n").alias(f"sold{end}"), F.coalesce(total(), zero()).cast(MONEY_TYPE).alias(f"revenue{end}"))

    both = sales(real, "").join(sales(other, suffix), ["product_id", "warehouse_id"], "full")
    return both.select("product_id", "warehouse_id", *[
        F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("sold", f"sold{suffix}")], *[
        F.coalesce(c, zero()).alias(c) for c in ("revenue", f"revenue{suffix}")])
