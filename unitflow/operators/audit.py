"""Data-quality audits and keyed updates of the snapshot tables.

Parquet tables enforce no keys, references or column lengths, so the rules
of the schema run here as table scans: key violations by grouping, orphans
by anti-joins, length limits by column checks.  Every audit is a union of
small aggregations, so each table is scanned once per rule with map-side
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitflow.functions.columns import trimmed_length
from unitflow.sources.tables import MONEY_TYPE

# Primary keys of the schema.
PRIMARY_KEYS = {
    "continent": ["continent_id"],
    "country": ["country_id"],
    "product": ["product_id"],
    "warehouse": ["warehouse_id"],
    "buyer": ["customer_id"],
    "assembled": ["assembly_id"],
    "sale_order": ["sale_no"],
    "stock": ["product_id", "warehouse_id"],
}

# Unique columns of the schema.
UNIQUE_COLUMNS = {
    "units": ["serial"],
    "assembled": ["serial"],
    "buyer": ["passport_no"],
}

# Declared lengths of text columns, in characters.
COLUMN_LIMITS = {
    "continent": {"continent_name": 50},
    "country": {"country_name": 50},
    "product": {"product_name": 50},
    "warehouse": {"warehouse_name": 50},
    "buyer": {"first_name": 20, "last_name": 20, "phone": 12, "passport_no": 20},
    "units": {"serial": 25},
    "assembled": {"serial": 25},
    "sale_detail": {"serial": 35},
}

# References between tables: (child, column, parent, parent column).
FOREIGN_KEYS = [
    ("country", "continent_id", "continent", "continent_id"),
    ("warehouse", "country_id", "country", "country_id"),
    ("warehouse", "supplier_id", "warehouse", "warehouse_id"),
    ("units", "product_id", "product", "product_id"),
    ("assembled", "product_id", "product", "product_id"),
    ("stock", "product_id", "product", "product_id"),
    ("sale_detail", "product_id", "product", "product_id"),
    ("units", "warehouse_id", "warehouse", "warehouse_id"),
    ("stock", "warehouse_id", "warehouse", "warehouse_id"),
    ("assembled", "factory_id", "warehouse", "warehouse_id"),
    ("sale_order", "customer_id", "buyer", "customer_id"),
    ("sale_detail", "sale_no", "sale_order", "sale_no"),
    ("sale_detail", "serial", "units", "serial"),
]

# Valid node types of the warehouse table.
VALID_TYPE_IDS = [1, 2, 3, 4, 5]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _key_text(cols: Sequence[str]) -> F.Column:
    """Key values as text, comma-joined; null only for a single null key."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and unique-constraint violations, one row per violating value.

    A primary-key value violates when null or held by several rows; a unique
    value when non-null and held by several rows, or null in several rows.
    Exact repeats count as separate rows.
    """
    parts = []
    for name, cols in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        g = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        parts.append(g.filter(any_null | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            _key_text(cols).alias("key_value"), "rows"))
    for name, cols in UNIQUE_COLUMNS.items():
        if name not in tables:
            continue
        g = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(g.filter(F.col("rows") > 1).select(
            F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            _key_text(cols).alias("key_value"), "rows"))
    return _union(parts)


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan references: one row per child table, column and missing value."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        c = tables[child].filter(F.col(col).isNotNull())
        orphans = c.join(keys, c[col] == keys["_k"], "left_anti")
        parts.append(orphans.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), "rows"))
    if "warehouse" in tables:
        w = tables["warehouse"].filter(F.col("type_id").isNotNull() & ~F.col("type_id").isin(VALID_TYPE_IDS))
        parts.append(w.groupBy("type_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("warehouse").alias("table_name"), F.lit("type_id").alias("column_name"),
            F.col("type_id").cast("string").alias("value"), "rows"))
    return _union(parts)


def typed_load(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Split each table into rows that fit the declared lengths and rows that do not, and list violations.

    Length counts characters after dropping trailing spaces; null never
    violates.  Returns (fitting rows per table, other rows per table, one violation row per distinct
    row and column: table_name, row_key, column_name, length, max_length).
    """
    fits: dict[str, DataFrame] = {}
    misfits: dict[str, DataFrame] = {}
    parts = []
    for name, limits in COLUMN_LIMITS.items():
        if name not in tables:
            continue
        df = tables[name].distinct()
        first = df.columns[0]
        too_long = reduce(lambda a, b: a | b, [
            F.coalesce(trimmed_length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()])
        fits[name], misfits[name] = df.filter(~too_long), df.filter(too_long)
        for c, n in limits.items():
            bad = df.filter(trimmed_length(F.col(c)) > n)
            parts.append(bad.select(
                F.lit(name).alias("table_name"), F.col(first).cast("string").alias("row_key"),
                F.lit(c).alias("column_name"), trimmed_length(F.col(c)).cast("int").alias("length"),
                F.lit(n).cast("int").alias("max_length")))
    return fits, misfits, _union(parts)


def serial_consistency(units: DataFrame, assembled: DataFrame) -> DataFrame:
    """Serials that are doubled, never assembled, never recorded or mislabelled."""
    u = units.distinct().groupBy("serial").agg(
        F.count(F.lit(1)).alias("unit_rows"), F.min("product_id").alias("_up"))
    a = assembled.groupBy("serial").agg(
        F.min_by("product_id", "assembly_id").alias("_ap"), F.min("assembly_id").alias("assembly_id"))
    j = u.join(a, "serial", "full")
    problem = (
        F.when(F.col("unit_rows") > 1, "conflicting_units")
        .when(F.col("assembly_id").isNull(), "no_assembly")
        .when(F.col("unit_rows").isNull(), "not_in_units")
        .when(F.col("_up") != F.col("_ap"), "product_mismatch")
    )
    return j.select(
        "serial", problem.alias("problem"), F.coalesce("unit_rows", F.lit(0)).alias("unit_rows"), "assembly_id"
    ).filter(F.col("problem").isNotNull())


SERIAL_CONSISTENCY_SQL = """
WITH u AS (SELECT serial, count(*) AS unit_rows, min(product_id) AS up
           FROM (SELECT DISTINCT * FROM units) GROUP BY serial),
     a AS (SELECT serial, min(assembly_id) AS assembly_id, arg_min(product_id, assembly_id) AS ap
           FROM assembled GROUP BY serial),
     j AS (SELECT coalesce(u.serial, a.serial) AS serial, u.unit_rows, u.up, a.assembly_id, a.ap
           FROM u FULL JOIN a ON u.serial = a.serial)
SELECT serial, problem, coalesce(unit_rows, 0)::BIGINT AS unit_rows, assembly_id FROM (
  SELECT *, CASE WHEN unit_rows > 1 THEN 'conflicting_units'
                 WHEN assembly_id IS NULL THEN 'no_assembly'
                 WHEN unit_rows IS NULL THEN 'not_in_units'
                 WHEN up <> ap THEN 'product_mismatch' END AS problem FROM j)
WHERE problem IS NOT NULL
"""


def sale_total_reconciliation(sale_order: DataFrame, sale_detail: DataFrame) -> DataFrame:
    """Each sale's stored total against the sum of its line prices."""
    lines = sale_detail.distinct().groupBy("sale_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("sale_price").isNull(), 1)).alias("unpriced_lines"),
        F.sum("sale_price").cast(MONEY_TYPE).alias("line_total"))
    heads = sale_order.select("sale_no", F.col("total").alias("header_total"), F.lit(True).alias("_h"))
    j = heads.join(lines, "sale_no", "full")
    status = (
        F.when(F.col("_h").isNull(), "missing_header")
        .when(F.col("lines").isNull(), "no_lines")
        .when(F.col("header_total").isNull(), "null_total")
        .when(F.col("unpriced_lines") > 0, "unpriced_line")
        .when(F.col("line_total").isNull() | (F.col("header_total") != F.col("line_total")), "mismatch")
        .otherwise("ok")
    )
    return j.select(
        "sale_no", "header_total", "line_total", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("unpriced_lines", F.lit(0)).alias("unpriced_lines"), status.alias("status"))


SALE_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT sale_no, count(*) AS lines, count(*) FILTER (WHERE sale_price IS NULL) AS unpriced,
                  sum(sale_price)::DECIMAL(18,2) AS line_total
           FROM (SELECT DISTINCT * FROM sale_detail) GROUP BY sale_no),
     j AS (SELECT coalesce(h.sale_no, l.sale_no) AS sale_no, h.total AS header_total, h.sale_no IS NOT NULL AS has_h,
                  l.lines, l.unpriced, l.line_total
           FROM sale_order h FULL JOIN l ON h.sale_no = l.sale_no)
SELECT sale_no, header_total, line_total, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(unpriced, 0)::BIGINT AS unpriced_lines,
       CASE WHEN NOT has_h THEN 'missing_header' WHEN lines IS NULL THEN 'no_lines'
            WHEN header_total IS NULL THEN 'null_total' WHEN unpriced > 0 THEN 'unpriced_line'
            WHEN line_total IS NULL OR header_total <> line_total THEN 'mismatch' ELSE 'ok' END AS status
FROM j
"""


def stock_reconciliation(stock: DataFrame, units: DataFrame) -> DataFrame:
    """Keys where the hand-kept counter disagrees with the unsold unit count."""
    unsold = units.distinct().filter(F.col("is_sold") == F.lit(False)).groupBy(
        "product_id", "warehouse_id").agg(F.count(F.lit(1)).alias("unsold"))
    counters = stock.select("product_id", "warehouse_id", F.col("quantity").alias("counter"),
                            F.lit(True).alias("_s"))
    j = counters.join(unsold, ["product_id", "warehouse_id"], "full").withColumn(
        "unsold", F.coalesce("unsold", F.lit(0)))
    return j.filter(F.col("counter").isNull() | (F.col("counter") != F.col("unsold"))).select(
        "product_id", "warehouse_id", "counter", "unsold",
        (F.coalesce("counter", F.lit(0)) - F.col("unsold")).alias("difference"))


STOCK_RECONCILIATION_SQL = """
WITH u AS (SELECT product_id, warehouse_id, count(*) AS unsold
           FROM (SELECT DISTINCT * FROM units) WHERE is_sold = false GROUP BY 1, 2),
     j AS (SELECT coalesce(s.product_id, u.product_id) AS product_id,
                  coalesce(s.warehouse_id, u.warehouse_id) AS warehouse_id,
                  s.quantity AS counter, coalesce(u.unsold, 0) AS unsold
           FROM stock s FULL JOIN u ON s.product_id = u.product_id AND s.warehouse_id = u.warehouse_id)
SELECT product_id, warehouse_id, counter, unsold::BIGINT AS unsold,
       (coalesce(counter, 0) - unsold)::BIGINT AS difference
FROM j WHERE counter IS NULL OR counter <> unsold
"""


def stock_precheck(commands: DataFrame, warehouse: DataFrame, stock: DataFrame) -> DataFrame:
    """Each transfer request judged alone against its supplier's stock counter.

    Guards in order: short stock first (a three-valued '<', so a
    null quantity passes it), then a missing counter.
    """
    t = commands.distinct().filter(F.col("kind") == "T")
    sup = warehouse.select(F.col("warehouse_id"), "supplier_id")
    counters = stock.select(F.col("product_id"), F.col("warehouse_id").alias("supplier_id"),
                            F.col("quantity").alias("counter"))
    j = t.join(sup, "warehouse_id", "left").join(counters, ["product_id", "supplier_id"], "left")
    status = (
        F.when(F.col("counter").isNotNull() & F.col("quantity").isNotNull()
               & (F.col("counter") < F.col("quantity")), "insufficient_stock")
        .when(F.col("counter").isNull(), "invalid_parameters")
        .otherwise("ok")
    )
    return j.select("seq", "supplier_id", "counter", status.alias("status"))


STOCK_PRECHECK_SQL = """
SELECT c.seq, w.supplier_id, s.quantity AS counter,
       CASE WHEN s.quantity IS NOT NULL AND c.quantity IS NOT NULL AND s.quantity < c.quantity
            THEN 'insufficient_stock' WHEN s.quantity IS NULL THEN 'invalid_parameters' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM commands) c
LEFT JOIN warehouse w ON w.warehouse_id = c.warehouse_id
LEFT JOIN stock s ON s.product_id = c.product_id AND s.warehouse_id = w.supplier_id
WHERE c.kind = 'T'
"""


def stock_upsert(stock: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge (product_id, warehouse_id, delta) into the counters: insert or add.

    A null counter counts as 0; keys without a delta keep their value.
    """
    s = stock.select("product_id", "warehouse_id", F.coalesce("quantity", F.lit(0)).alias("quantity"))
    d = deltas.select("product_id", "warehouse_id", F.col("delta").alias("quantity"))
    return s.unionByName(d).groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"))


def production_deltas(commands: DataFrame, warehouse: DataFrame, product: DataFrame) -> DataFrame:
    """Stock raised by valid production commands, per (product, factory)."""
    a = commands.distinct().filter((F.col("kind") == "A") & (F.col("quantity") >= 1))
    a = a.join(F.broadcast(product.select("product_id")), "product_id", "left_semi").join(
        warehouse.filter(F.col("type_id") == 1).select("warehouse_id"), "warehouse_id", "left_semi")
    return a.groupBy("product_id", "warehouse_id").agg(F.sum("quantity").alias("delta"))


STOCK_UPSERT_SQL = """
WITH d AS (SELECT c.product_id, c.warehouse_id, sum(c.quantity) AS delta
           FROM (SELECT DISTINCT * FROM commands) c
           JOIN product p ON p.product_id = c.product_id
           JOIN warehouse w ON w.warehouse_id = c.warehouse_id AND w.type_id = 1
           WHERE c.kind = 'A' AND c.quantity >= 1 GROUP BY 1, 2),
     s AS (SELECT product_id, warehouse_id, coalesce(quantity, 0) AS quantity FROM stock
           UNION ALL SELECT product_id, warehouse_id, delta FROM d)
SELECT product_id, warehouse_id, sum(quantity)::BIGINT AS quantity FROM s GROUP BY 1, 2
"""


def mark_units_sold(units: DataFrame, sale_detail: DataFrame) -> DataFrame:
    """Set the sold flag on every unit a sale line names; nothing else changes."""
    sold = sale_detail.filter(F.col("serial").isNotNull()).select("serial").distinct().withColumn(
        "_hit", F.lit(True))
    return units.distinct().join(sold, "serial", "left").select(
        "serial", "product_id", "warehouse_id", "actual_cost",
        F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_sold")).alias("is_sold"))


MARK_UNITS_SOLD_SQL = """
SELECT u.serial, u.product_id, u.warehouse_id, u.actual_cost,
       CASE WHEN u.serial IN (SELECT serial FROM sale_detail WHERE serial IS NOT NULL) THEN true
            ELSE u.is_sold END AS is_sold
FROM (SELECT DISTINCT * FROM units) u
"""


KEY_AUDIT_SQL = """
SELECT 'continent' AS table_name, 'continent_id' AS key_columns, CAST(continent_id AS VARCHAR) AS key_value,
       count(*)::BIGINT AS rows FROM continent GROUP BY continent_id HAVING continent_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'country', 'country_id', CAST(country_id AS VARCHAR), count(*) FROM country
GROUP BY country_id HAVING country_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM product
GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'warehouse', 'warehouse_id', CAST(warehouse_id AS VARCHAR), count(*) FROM warehouse
GROUP BY warehouse_id HAVING warehouse_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'buyer', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM buyer
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'assembled', 'assembly_id', CAST(assembly_id AS VARCHAR), count(*) FROM assembled
GROUP BY assembly_id HAVING assembly_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'sale_order', 'sale_no', CAST(sale_no AS VARCHAR), count(*) FROM sale_order
GROUP BY sale_no HAVING sale_no IS NULL OR count(*) > 1
UNION ALL
SELECT 'stock', 'product_id,warehouse_id',
       coalesce(CAST(product_id AS VARCHAR), 'null') || ',' || coalesce(CAST(warehouse_id AS VARCHAR), 'null'),
       count(*) FROM stock
GROUP BY product_id, warehouse_id HAVING product_id IS NULL OR warehouse_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'units', 'serial', serial, count(*) FROM units GROUP BY serial HAVING count(*) > 1
UNION ALL
SELECT 'assembled', 'serial', serial, count(*) FROM assembled GROUP BY serial HAVING count(*) > 1
UNION ALL
SELECT 'buyer', 'passport_no', passport_no, count(*) FROM buyer GROUP BY passport_no HAVING count(*) > 1
"""


FOREIGN_KEY_AUDIT_SQL = """
SELECT 'country' AS table_name, 'continent_id' AS column_name, CAST(c.continent_id AS VARCHAR) AS value,
       count(*)::BIGINT AS rows
FROM country c WHERE c.continent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM continent p WHERE p.continent_id = c.continent_id) GROUP BY c.continent_id
UNION ALL
SELECT 'warehouse', 'country_id', CAST(c.country_id AS VARCHAR), count(*) FROM warehouse c
WHERE c.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country p WHERE p.country_id = c.country_id)
GROUP BY c.country_id
UNION ALL
SELECT 'warehouse', 'supplier_id', CAST(c.supplier_id AS VARCHAR), count(*) FROM warehouse c
WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse p WHERE p.warehouse_id = c.supplier_id)
GROUP BY c.supplier_id
UNION ALL
SELECT 'warehouse', 'type_id', CAST(type_id AS VARCHAR), count(*) FROM warehouse
WHERE type_id IS NOT NULL AND type_id NOT IN (1, 2, 3, 4, 5) GROUP BY type_id
UNION ALL
SELECT 'units', 'product_id', CAST(c.product_id AS VARCHAR), count(*) FROM units c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'assembled', 'product_id', CAST(c.product_id AS VARCHAR), count(*) FROM assembled c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'stock', 'product_id', CAST(c.product_id AS VARCHAR), count(*) FROM stock c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'sale_detail', 'product_id', CAST(c.product_id AS VARCHAR), count(*) FROM sale_detail c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'units', 'warehouse_id', CAST(c.warehouse_id AS VARCHAR), count(*) FROM units c
WHERE c.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse p WHERE p.warehouse_id = c.warehouse_id)
GROUP BY c.warehouse_id
UNION ALL
SELECT 'stock', 'warehouse_id', CAST(c.warehouse_id AS VARCHAR), count(*) FROM stock c
WHERE c.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse p WHERE p.warehouse_id = c.warehouse_id)
GROUP BY c.warehouse_id
UNION ALL
SELECT 'assembled', 'factory_id', CAST(c.factory_id AS VARCHAR), count(*) FROM assembled c
WHERE c.factory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse p WHERE p.warehouse_id = c.factory_id)
GROUP BY c.factory_id
UNION ALL
SELECT 'sale_order', 'customer_id', CAST(c.customer_id AS VARCHAR), count(*) FROM sale_order c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyer p WHERE p.customer_id = c.customer_id)
GROUP BY c.customer_id
UNION ALL
SELECT 'sale_detail', 'sale_no', CAST(c.sale_no AS VARCHAR), count(*) FROM sale_detail c
WHERE c.sale_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sale_order p WHERE p.sale_no = c.sale_no)
GROUP BY c.sale_no
UNION ALL
SELECT 'sale_detail', 'serial', c.serial, count(*) FROM sale_detail c
WHERE c.serial IS NOT NULL AND NOT EXISTS (SELECT 1 FROM units p WHERE p.serial = c.serial)
GROUP BY c.serial
"""


TYPED_LOAD_AUDIT_SQL = """
WITH limits(table_name, column_name, max_length) AS (VALUES
  ('continent', 'continent_name', 50), ('country', 'country_name', 50), ('product', 'product_name', 50),
  ('warehouse', 'warehouse_name', 50), ('buyer', 'first_name', 20), ('buyer', 'last_name', 20),
  ('buyer', 'phone', 12), ('buyer', 'passport_no', 20), ('units', 'serial', 25), ('assembled', 'serial', 25),
  ('sale_detail', 'serial', 35)),
vals AS (
  SELECT 'continent' AS t, CAST(continent_id AS VARCHAR) AS k, 'continent_name' AS c, continent_name AS v
  FROM (SELECT DISTINCT * FROM continent)
  UNION ALL SELECT 'country', CAST(country_id AS VARCHAR), 'country_name', country_name
  FROM (SELECT DISTINCT * FROM country)
  UNION ALL SELECT 'product', CAST(product_id AS VARCHAR), 'product_name', product_name
  FROM (SELECT DISTINCT * FROM product)
  UNION ALL SELECT 'warehouse', CAST(warehouse_id AS VARCHAR), 'warehouse_name', warehouse_name
  FROM (SELECT DISTINCT * FROM warehouse)
  UNION ALL SELECT 'buyer', CAST(customer_id AS VARCHAR), 'first_name', first_name FROM (SELECT DISTINCT * FROM buyer)
  UNION ALL SELECT 'buyer', CAST(customer_id AS VARCHAR), 'last_name', last_name FROM (SELECT DISTINCT * FROM buyer)
  UNION ALL SELECT 'buyer', CAST(customer_id AS VARCHAR), 'phone', phone FROM (SELECT DISTINCT * FROM buyer)
  UNION ALL SELECT 'buyer', CAST(customer_id AS VARCHAR), 'passport_no', passport_no FROM (SELECT DISTINCT * FROM buyer)
  UNION ALL SELECT 'units', serial, 'serial', serial FROM (SELECT DISTINCT * FROM units)
  UNION ALL SELECT 'assembled', CAST(assembly_id AS VARCHAR), 'serial', serial FROM (SELECT DISTINCT * FROM assembled)
  UNION ALL SELECT 'sale_detail', CAST(sale_no AS VARCHAR), 'serial', serial FROM (SELECT DISTINCT * FROM sale_detail))
SELECT v.t AS table_name, v.k AS row_key, v.c AS column_name, length(rtrim(v.v, ' '))::INTEGER AS length,
       l.max_length::INTEGER AS max_length
FROM vals v JOIN limits l ON l.table_name = v.t AND l.column_name = v.c
WHERE length(rtrim(v.v, ' ')) > l.max_length
"""
