"""Declared schemas of the supply-chain tables and typed readers.

Every table is read with its declared schema, never inferred.  Integer ids are
64-bit, money is decimal with two places and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
STAMP = T.TimestampNTZType()
FLAG = T.BooleanType()

# Money once computed: wide enough that totals never overflow.
MONEY = T.DecimalType(18, 2)
MONEY_TYPE = "decimal(18,2)"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "continent": _schema(("continent_id", LONG), ("continent_name", TEXT)),
    "country": _schema(
        ("country_id", LONG), ("country_name", TEXT), ("continent_id", LONG),
        ("tax", T.DecimalType(3, 2)),
    ),
    "product": _schema(
        ("product_id", LONG), ("product_name", TEXT), ("subcategory_id", LONG),
        ("production_cost", T.DecimalType(7, 2)),
    ),
    "warehouse": _schema(
        ("warehouse_id", LONG), ("warehouse_name", TEXT), ("type_id", LONG),
        ("country_id", LONG), ("supplier_id", LONG),
    ),
    "buyer": _schema(
        ("customer_id", LONG), ("first_name", TEXT), ("last_name", TEXT),
        ("phone", TEXT), ("passport_no", TEXT),
    ),
    "commands": _schema(
        ("seq", LONG), ("ts", STAMP), ("received_ts", STAMP), ("kind", TEXT),
        ("product_id", LONG), ("quantity", LONG), ("warehouse_id", LONG),
        ("customer_id", LONG), ("sale_no", LONG), ("reason", TEXT),
    ),
    "units": _schema(
        ("serial", TEXT), ("product_id", LONG), ("warehouse_id", LONG),
        ("actual_cost", T.DecimalType(7, 2)), ("is_sold", FLAG),
    ),
    "assembled": _schema(
        ("assembly_id", LONG), ("product_id", LONG), ("factory_id", LONG), ("ts", STAMP),
        ("production_cost", T.DecimalType(7, 2)), ("serial", TEXT), ("work_id", LONG),
    ),
    "stock": _schema(("product_id", LONG), ("warehouse_id", LONG), ("quantity", LONG)),
    "sale_order": _schema(
        ("sale_no", LONG), ("customer_id", LONG), ("total", T.DecimalType(9, 2)), ("ts", STAMP),
    ),
    "sale_detail": _schema(
        ("sale_no", LONG), ("product_id", LONG), ("serial", TEXT),
        ("sale_price", T.DecimalType(7, 2)),
    ),
    "past_sale": _schema(
        ("line_id", LONG), ("sold_ts", STAMP), ("product_id", LONG), ("warehouse_id", LONG),
        ("customer_id", LONG), ("sale_price", T.DecimalType(7, 2)), ("returned_ts", STAMP),
    ),
}

# What a column takes where rows come without it.  A null that is given stays null.
DEFAULTS = {"units": {"is_sold": False}}


def with_defaults(rows: DataFrame, name: str) -> DataFrame:
    """The rows in the declared columns and types of a table; absent columns get
    their declared default, or null."""
    values = DEFAULTS.get(name, {})
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(values.get(f.name))).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[name]])


# Node types of the warehouse tree, by type_id.
LOCATION_TYPES = {
    1: "Production Facility",
    2: "Company Warehouse",
    3: "Subdistributor",
    4: "Channel Partner",
    5: "Retail Store",
}

# Ledger kinds: A assembly of product, T transfer between warehouses, S sale,
# R return, D destruction of product (declared, never posted).
TRANSACTION_TYPES = {
    "A": "Assembly of Product",
    "T": "Transfer between Warehouses",
    "S": "Sale",
    "R": "Return",
    "D": "Destruction of Product",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the data set at ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy, typed access to the tables of one data set folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def location_types(spark: SparkSession) -> DataFrame:
    """The node-type lookup as a small DataFrame (type_id, location_type)."""
    return spark.createDataFrame(
        sorted(LOCATION_TYPES.items()), "type_id bigint, location_type string"
    )
