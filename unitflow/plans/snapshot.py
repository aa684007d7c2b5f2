"""Reports over the opening snapshot: availability, counts, costs, revenue.

Each function takes DataFrames and returns a DataFrame.  Where a report can
be stated in plain SQL, the SQL is kept beside it (``*_SQL``, DuckDB dialect
over the tables registered under their own names) and the tests compare the
two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitflow.functions.columns import markup, production_cost, seconds_between, serial_label
from unitflow.operators.ids import running_total
from unitflow.sources.tables import MONEY_TYPE


def zero() -> F.Column:
    """0.00 as money."""
    return F.lit(Decimal("0.00")).cast(MONEY_TYPE)


# --- availability -----------------------------------------------------------

def available_quantity(units: DataFrame) -> DataFrame:
    """Recorded units per (product, node); sold units count too (this is not the on-hand count)."""
    return units.distinct().groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("available_quantity")
    )


AVAILABLE_QUANTITY_SQL = """
SELECT product_id, warehouse_id, count(*)::BIGINT AS available_quantity
FROM (SELECT DISTINCT * FROM units) GROUP BY product_id, warehouse_id
"""


def sorted_availability(units: DataFrame) -> DataFrame:
    """The availability report ordered by product, then node."""
    return available_quantity(units).orderBy("product_id", "warehouse_id")


SORTED_AVAILABILITY_SQL = AVAILABLE_QUANTITY_SQL + " ORDER BY product_id, warehouse_id"


def unit_count(units: DataFrame) -> DataFrame:
    """Recorded and unsold units per node; a null sold flag is not unsold."""
    return units.distinct().groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(F.col("is_sold") == F.lit(False), 1)).alias("unsold"),
    )


UNIT_COUNT_SQL = """
SELECT warehouse_id, count(*)::BIGINT AS units,
       count(*) FILTER (WHERE is_sold = false)::BIGINT AS unsold
FROM (SELECT DISTINCT * FROM units) GROUP BY warehouse_id
"""


def total_stock(stock: DataFrame, units: DataFrame) -> DataFrame:
    """Sum of the stock counters beside the count of unsold unit rows, in one pass."""
    both = stock.select(F.col("quantity"), F.lit(None).cast("boolean").alias("is_sold")).unionByName(
        units.distinct().select(F.lit(None).cast("bigint").alias("quantity"), "is_sold")
    )
    return both.agg(
        F.sum("quantity").cast("bigint").alias("total_stock"),
        F.count(F.when(F.col("is_sold") == F.lit(False), 1)).alias("unsold_units"),
    )


TOTAL_STOCK_SQL = """
SELECT (SELECT sum(quantity) FROM stock)::BIGINT AS total_stock,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM units) WHERE is_sold = false)::BIGINT AS unsold_units
"""


def work_order_cost(assembled: DataFrame) -> DataFrame:
    """Units and total production cost of each work order."""
    return assembled.groupBy("work_id").agg(
        F.min("product_id").alias("product_id"),
        F.min("factory_id").alias("factory_id"),
        F.count(F.lit(1)).alias("units"),
        F.sum("production_cost").cast(MONEY_TYPE).alias("total"),
        F.min("ts").alias("first_ts"),
    )


WORK_ORDER_COST_SQL = """
SELECT work_id, min(product_id) AS product_id, min(factory_id) AS factory_id,
       count(*)::BIGINT AS units, sum(production_cost)::DECIMAL(18,2) AS total, min(ts) AS first_ts
FROM assembled GROUP BY work_id
"""


# --- pricing ----------------------------------------------------------------

def production_cost_table(commands: DataFrame, product: DataFrame, warehouse: DataFrame,
                          country: DataFrame) -> DataFrame:
    """Unit cost of each product at each factory named by production commands.

    Base cost x (1 + the factory country's tax), rounded half up to cents;
    0.00 when the product, its cost, the factory (a type-1 node), its country
    or the tax is missing.
    """
    pairs = commands.filter(
        (F.col("kind") == "A") & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    ).select("product_id", F.col("warehouse_id").alias("factory_id")).distinct()
    fac = warehouse.filter(F.col("type_id") == 1).select(
        F.col("warehouse_id").alias("factory_id"), "country_id")
    tax = country.select("country_id", "tax")
    base = F.broadcast(product.select("product_id", F.col("production_cost").alias("_base")))
    return (
        pairs.join(fac, "factory_id", "left").join(tax, "country_id", "left").join(base, "product_id", "left")
        .select("product_id", "factory_id", production_cost(F.col("_base"), F.col("tax")).alias("unit_cost"))
    )


PRODUCTION_COST_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, warehouse_id AS factory_id FROM commands
               WHERE kind = 'A' AND product_id IS NOT NULL AND warehouse_id IS NOT NULL)
SELECT p.product_id, p.factory_id,
       coalesce((pr.production_cost * c.tax + pr.production_cost)::DECIMAL(18,2), 0.00)::DECIMAL(18,2) AS unit_cost
FROM pairs p
LEFT JOIN warehouse w ON w.warehouse_id = p.factory_id AND w.type_id = 1
LEFT JOIN country c ON c.country_id = w.country_id
LEFT JOIN product pr ON pr.product_id = p.product_id
"""


def markup_units(units: DataFrame) -> DataFrame:
    """Distinct unit rows with their cost after one markup of 8 percent."""
    return units.distinct().select(
        "serial", "product_id", "warehouse_id", "actual_cost", markup(F.col("actual_cost")).alias("marked_up"))


MARKUP_UNITS_SQL = """
SELECT serial, product_id, warehouse_id, actual_cost,
       (actual_cost * 0.08 + actual_cost)::DECIMAL(18,2) AS marked_up
FROM (SELECT DISTINCT * FROM units)
"""


def serial_labels(commands: DataFrame, warehouse: DataFrame) -> DataFrame:
    """The legacy serial label of every production command."""
    a = commands.distinct().filter(F.col("kind") == "A")
    fac = warehouse.filter(F.col("type_id") == 1).select("warehouse_id", F.col("warehouse_name").alias("_name"))
    return a.join(fac, "warehouse_id", "left").select(
        "seq", F.col("warehouse_id").alias("factory_id"), serial_label(F.col("_name"), F.col("ts")).alias("label")
    )


SERIAL_LABELS_SQL = """
SELECT c.seq, c.warehouse_id AS factory_id,
       upper(substr(w.warehouse_name, 1, 2)) || '131' || '1217' || strftime(c.ts, '%y%m')
       || CAST(day(c.ts) AS VARCHAR) || CAST(hour(c.ts) AS VARCHAR) || CAST(minute(c.ts) AS VARCHAR)
       || CAST(second(c.ts) AS VARCHAR) AS label
FROM (SELECT DISTINCT * FROM commands) c
LEFT JOIN warehouse w ON w.warehouse_id = c.warehouse_id AND w.type_id = 1
WHERE c.kind = 'A'
"""


def assign_country_tax(country: DataFrame, seed: int) -> DataFrame:
    """A repeatable random tax per country: 0.01 to 0.25 in steps of 0.01.

    The rate is a keyed hash of (seed, country_id), so it does not depend on
    row order or partitioning; the old rates play no part.
    """
    step = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col("country_id")), F.lit(25)) + 1
    return country.select(
        "country_id", "country_name", "continent_id",
        (step * F.lit(Decimal("0.01"))).cast("decimal(3,2)").alias("tax"),
    )


# --- sales ------------------------------------------------------------------

def customer_revenue(sale_order: DataFrame, sale_detail: DataFrame, buyer: DataFrame) -> DataFrame:
    """Orders, lines and revenue per customer of the opening sales."""
    orders = sale_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    lines = (
        sale_detail.distinct().join(sale_order.select("sale_no", "customer_id"), "sale_no")
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("sale_price").alias("_rev"))
    )
    names = buyer.select("customer_id", "first_name", "last_name")
    return (
        orders.join(lines, "customer_id", "left").join(names, "customer_id", "left")
        .select("customer_id", "first_name", "last_name", "orders",
                F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                F.coalesce(F.col("_rev").cast(MONEY_TYPE), zero()).alias("revenue"))
    )


CUSTOMER_REVENUE_SQL = """
WITH o AS (SELECT customer_id, count(*) AS orders FROM sale_order GROUP BY customer_id),
     l AS (SELECT so.customer_id, count(*) AS lines, sum(d.sale_price) AS rev
           FROM (SELECT DISTINCT * FROM sale_detail) d JOIN sale_order so ON so.sale_no = d.sale_no
           GROUP BY so.customer_id)
SELECT o.customer_id, b.first_name, b.last_name, o.orders::BIGINT AS orders,
       coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.rev, 0)::DECIMAL(18,2) AS revenue
FROM o LEFT JOIN l USING (customer_id) LEFT JOIN buyer b USING (customer_id)
"""


def product_margin(sale_detail: DataFrame, assembled: DataFrame) -> DataFrame:
    """Units sold, revenue, production cost and margin per product of the sale lines.

    Assembly costs are first summed per serial, so a line joins at most one
    row and its price is never counted twice.
    """
    lines = sale_detail.distinct().filter(F.col("serial").isNotNull())
    cost_by_serial = assembled.groupBy("serial").agg(F.sum("production_cost").alias("_c"))
    per = lines.join(cost_by_serial, "serial", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.coalesce(F.sum("sale_price").cast(MONEY_TYPE), zero()).alias("revenue"),
        F.coalesce(F.sum("_c").cast(MONEY_TYPE), zero()).alias("cost"),
    )
    return per.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY_TYPE))


PRODUCT_MARGIN_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_detail WHERE serial IS NOT NULL),
     c AS (SELECT serial, sum(production_cost) AS c FROM assembled GROUP BY serial)
SELECT l.product_id, count(*)::BIGINT AS units_sold,
       coalesce(sum(l.sale_price), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(c.c), 0)::DECIMAL(18,2) AS cost,
       (coalesce(sum(l.sale_price), 0) - coalesce(sum(c.c), 0))::DECIMAL(18,2) AS margin
FROM l LEFT JOIN c USING (serial) GROUP BY l.product_id
"""


# --- streaming-readiness of the command log ----------------------------------

def arrival_lag_by_day(commands: DataFrame) -> DataFrame:
    """How late commands arrive, per event day.

    rows counts copies too; everything else is over distinct commands.  p99 is
    the exact smallest delay that at least 99 percent of the day's commands
    do not exceed.  Commands are first counted per delay, and the running count
    over a day's delays is split over tasks.
    """
    rows = commands.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    d = commands.distinct().select(
        F.to_date("ts").alias("day"), seconds_between(F.col("received_ts"), F.col("ts")).alias("delay")
    )
    per = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )
    upto = running_total(d.groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n")), "n", ["delay"], by=["day"], name="upto")
    p99 = upto.join(per.select("day", "commands"), "day").filter(F.col("upto") * 100 >= F.col("commands") * 99).groupBy(
        "day").agg(F.min("delay").alias("p99_delay_seconds"))
    return rows.join(per, "day", "left").join(p99, "day", "left").select(
        "day", "rows", F.coalesce("commands", F.lit(0)).alias("commands"),
        F.coalesce("late", F.lit(0)).alias("late"), "max_delay_seconds", "p99_delay_seconds")


ARRIVAL_LAG_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, ts::DATE AS day,
                  (epoch_us(received_ts) - epoch_us(ts)) / 1e6 AS delay FROM commands),
     r AS (SELECT ts::DATE AS day, count(*) AS rows FROM commands GROUP BY 1)
SELECT r.day, r.rows::BIGINT AS rows, count(d.seq)::BIGINT AS commands,
       count(*) FILTER (WHERE d.delay > 3600)::BIGINT AS late,
       max(d.delay)::DOUBLE AS max_delay_seconds,
       quantile_disc(d.delay, 0.99)::DOUBLE AS p99_delay_seconds
FROM r LEFT JOIN d USING (day) GROUP BY r.day, r.rows
"""


def hot_key_load(commands: DataFrame, top: int = 20) -> DataFrame:
    """The busiest (product, node) pairs of the log: a top-k report.

    Counts are aggregated map-side first; the ordered limit keeps the k best
    per partition before merging, so only k rows per partition meet.
    """
    from pyspark.sql import Window

    d = commands.distinct().filter(
        F.col("kind").isin("A", "T", "S") & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
    counts = d.groupBy("product_id", "warehouse_id").agg(F.count(F.lit(1)).alias("commands"))
    order = [F.desc("commands"), F.asc("product_id"), F.asc("warehouse_id")]
    best = counts.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "product_id", "warehouse_id", "commands")


HOT_KEY_LOAD_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY commands DESC, product_id, warehouse_id)::INTEGER AS rank,
         product_id, warehouse_id, commands
  FROM (SELECT product_id, warehouse_id, count(*)::BIGINT AS commands
        FROM (SELECT DISTINCT * FROM commands)
        WHERE kind IN ('A','T','S') AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 20
"""
