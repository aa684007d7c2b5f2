"""Reading and checking the command log; schema evolution of stored tables.

The log is always read with its declared schema.  Exact repeats (rows that
share a ``seq`` are copies) count once.  Each command is checked field by
field and the log is split into valid commands and a quarantine of faulty
ones, both written as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.functions.columns import REASON_LENGTH
from unitflow.sources.tables import SCHEMAS, table_path

KINDS = ["A", "T", "S", "R"]


def command_problem() -> F.Column:
    """The first failing check of a command, null when it is well formed."""
    kind = F.col("kind")
    stock_kind = kind.isin("A", "T", "S")
    return (
        F.when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), "bad_kind")
        .when(stock_kind & F.col("product_id").isNull(), "missing_product")
        .when(stock_kind & (F.col("quantity").isNull() | (F.col("quantity") <= 0)), "bad_quantity")
        .when(stock_kind & F.col("warehouse_id").isNull(), "missing_warehouse")
        .when((kind == "R") & F.col("sale_no").isNull(), "missing_sale")
    )


def check_commands(commands: DataFrame) -> DataFrame:
    """Distinct commands with the reason cut to 30 characters and a problem column."""
    return commands.distinct().select(
        "seq", "ts", "received_ts", "kind", "product_id", "quantity", "warehouse_id", "customer_id",
        "sale_no", F.substring("reason", 1, REASON_LENGTH).alias("reason"),
        command_problem().alias("problem"),
    )


INGEST_COMMANDS_SQL = """
SELECT seq, ts, received_ts, kind, product_id, quantity, warehouse_id, customer_id, sale_no,
       substr(reason, 1, 30) AS reason,
       CASE WHEN kind IS NULL OR kind NOT IN ('A','T','S','R') THEN 'bad_kind'
            WHEN kind IN ('A','T','S') AND product_id IS NULL THEN 'missing_product'
            WHEN kind IN ('A','T','S') AND (quantity IS NULL OR quantity <= 0) THEN 'bad_quantity'
            WHEN kind IN ('A','T','S') AND warehouse_id IS NULL THEN 'missing_warehouse'
            WHEN kind = 'R' AND sale_no IS NULL THEN 'missing_sale' END AS problem
FROM (SELECT DISTINCT * FROM commands)
"""


def read_commands(spark: SparkSession, base: str) -> DataFrame:
    """The command log of the data set at ``base``, with its declared schema."""
    return spark.read.schema(SCHEMAS["commands"]).parquet(table_path(base, "commands"))


def ingest_commands(spark: SparkSession, base: str, valid_path: str, quarantine_path: str) -> DataFrame:
    """Check the log, write valid commands and the quarantine; return both, checked."""
    checked = check_commands(read_commands(spark, base))
    checked.write.mode("error").parquet(f"{quarantine_path}/.staging")
    staged = spark.read.parquet(f"{quarantine_path}/.staging")
    staged.filter(F.col("problem").isNull()).drop("problem").write.mode("error").parquet(valid_path)
    staged.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{quarantine_path}/rows")
    return staged


def write_evolved_country(country: DataFrame, folder: str, first_new_id: int = 91) -> None:
    """Write country rows as two file sets in one folder: older files without
    the tax column (ids below ``first_new_id``) and newer files with it, as a
    table looks after ALTER TABLE ... ADD."""
    country.filter(F.col("country_id") < first_new_id).drop("tax").write.mode("error").parquet(
        f"{folder}/part=old")
    country.filter(~(F.col("country_id") < first_new_id) | F.col("country_id").isNull()).write.mode(
        "error").parquet(f"{folder}/part=new")


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder whose files have different column sets as one table;
    columns missing from older files read null."""
    return spark.read.option("mergeSchema", "true").parquet(folder).drop("part")


SCHEMA_EVOLUTION_READ_SQL = """
SELECT country_id, country_name, continent_id, CASE WHEN country_id < 91 THEN NULL ELSE tax END AS tax
FROM country
"""
