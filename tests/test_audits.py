"""Audits find the faults planted in damaged copies of the tables, and only those."""

from decimal import Decimal

from pyspark.sql import functions as F

from unitflow.operators import audit
from unitflow.sources.tables import Tables


def _tables(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    return {n: getattr(t, n) for n in ["continent", "country", "product", "warehouse", "buyer", "units",
                                      "assembled", "stock", "sale_order", "sale_detail"]}


def test_key_audit_finds_duplicated_products(spark, data_dir):
    tables = _tables(spark, data_dir)
    clean = {(r.table_name, r.key_value) for r in audit.key_audit(tables).collect()}
    planted = tables["product"].filter(F.col("product_id") % 37 == 0)
    tables["product"] = tables["product"].unionByName(planted)
    got = {(r.table_name, r.key_value, r.rows) for r in audit.key_audit(tables).collect()}
    want = {("product", str(r.product_id), 2) for r in planted.collect()}
    assert want and want <= got
    assert {(a, b) for a, b, _ in got} - {("product", v) for _, v, _ in want} == clean


def test_foreign_key_audit_finds_removed_warehouses(spark, data_dir):
    tables = _tables(spark, data_dir)
    before = {(r.table_name, r.column_name, r.value) for r in audit.foreign_key_audit(tables).collect()}
    removed = tables["warehouse"].filter(F.col("warehouse_id") % 11 == 0).select("warehouse_id")
    tables["warehouse"] = tables["warehouse"].filter(F.col("warehouse_id") % 11 != 0)
    got = {(r.table_name, r.column_name, r.value): r.rows for r in audit.foreign_key_audit(tables).collect()}
    stock_orphans = {k[2] for k in got if k[:2] == ("stock", "warehouse_id")}
    gone = {str(r.warehouse_id) for r in removed.collect()}
    held = {str(r.warehouse_id) for r in tables["stock"].select("warehouse_id").distinct().collect()}
    assert stock_orphans >= gone & held and (gone & held)
    n = tables["stock"].filter(F.col("warehouse_id") % 11 == 0).count()
    assert sum(v for k, v in got.items() if k[:2] == ("stock", "warehouse_id") and k[2] in gone) == n
    assert before <= set(got)


def test_typed_load_finds_long_names(spark, data_dir):
    tables = _tables(spark, data_dir)
    long_name = "x" * 51  # made up for the test: one character over the limit
    tables["product"] = tables["product"].withColumn(
        "product_name", F.when(F.col("product_id") % 41 == 0, F.lit(long_name)).otherwise(F.rtrim("product_name")))
    tables["product"] = tables["product"].withColumn(
        "product_name", F.when(F.col("product_id") % 41 == 1, F.lit("y" * 50 + "   ")).otherwise(F.col("product_name")))
    fits, misfits, bad = audit.typed_load(tables)
    rows = {(r.row_key, r.length) for r in bad.filter(F.col("table_name") == "product").collect()}
    want = {(str(r.product_id), 51) for r in tables["product"].filter(F.col("product_id") % 41 == 0).collect()}
    assert want and want <= rows
    trailing = {str(r.product_id) for r in tables["product"].filter(F.col("product_id") % 41 == 1).collect()}
    assert not trailing & {k for k, _ in rows}
    assert {str(r.product_id) for r in misfits["product"].collect()} == {k for k, _ in rows}
    assert fits["product"].count() + misfits["product"].count() == tables["product"].distinct().count()


def test_stock_reconciliation_finds_overwritten_counters(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    unsold = t.units.distinct().filter(F.col("is_sold") == F.lit(False)).groupBy("product_id", "warehouse_id").count()
    stock = unsold.select("product_id", "warehouse_id", F.col("count").alias("quantity"))
    assert audit.stock_reconciliation(stock, t.units).count() == 0
    edited = stock.withColumn("quantity", F.when(F.col("warehouse_id") % 7 == 0, F.lit(200)).otherwise(F.col("quantity")))
    got = {(r.product_id, r.warehouse_id) for r in audit.stock_reconciliation(edited, t.units).collect()}
    want = {(r.product_id, r.warehouse_id) for r in edited.filter((F.col("warehouse_id") % 7 == 0)).join(
        unsold.filter(F.col("count") != 200), ["product_id", "warehouse_id"]).collect()}
    assert want and got == want


def test_sale_reconciliation_statuses(spark):
    # Sales and lines made up for the test, one per status.
    orders = spark.createDataFrame([(1, 1, Decimal("10.00"), None), (2, 1, None, None), (3, 1, Decimal("5.00"), None),
                                    (4, 1, Decimal("7.00"), None), (5, 1, Decimal("3.00"), None)],
                                   "sale_no bigint, customer_id bigint, total decimal(9,2), ts timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, "a", Decimal("10.00")), (2, 1, "b", Decimal("1.00")), (3, 1, "c", None),
                                   (4, 1, "d", Decimal("6.00")), (6, 1, "e", Decimal("1.00"))],
                                  "sale_no bigint, product_id bigint, serial string, sale_price decimal(7,2)")
    got = {r.sale_no: r.status for r in audit.sale_total_reconciliation(orders, lines).collect()}
    assert got == {1: "ok", 2: "null_total", 3: "unpriced_line", 4: "mismatch", 5: "no_lines", 6: "missing_header"}
