"""Production: work orders, serials, costs; the per-command totals equal the per-unit ones."""

from pyspark.sql import functions as F

from unitflow import jobs
from unitflow.sources.tables import Tables


def test_factory_holdings_equals_unit_totals(spark, data_dir):
    for name in ("sf0.001", "odd"):
        base = f"{data_dir}/{name}"
        units = jobs.produce_batch(spark, base)
        want = {tuple(r) for r in units.groupBy("product_id", "factory_id").agg(
            F.count(F.lit(1)).alias("units"), F.sum("production_cost").cast("decimal(18,2)").alias("total_cost"),
        ).collect()}
        assert {tuple(r) for r in jobs.factory_holdings(spark, base).collect()} == want


def test_work_orders_and_serials(spark, data_dir):
    base = f"{data_dir}/odd"
    units = jobs.produce_batch(spark, base)
    top = Tables(spark, base).assembled.agg(F.max("work_id")).first()[0]
    orders = units.select("seq", "work_id").distinct().orderBy("seq").collect()
    assert [r.work_id for r in orders] == list(range(top + 1, top + 1 + len(orders)))
    assert units.select("serial").distinct().count() == units.count()
    bad = units.filter(~F.col("serial").rlike(r"^.{2}\d{12}\d{7}$") & F.col("serial").isNotNull())
    assert bad.count() == 0
    w = units.filter(F.col("unit_no") == 0).select("serial", "work_id").first()
    assert w.serial[2:14] == f"{w.work_id:012d}" and w.serial[14:] == "0000000"
