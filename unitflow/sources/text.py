"""Loading delimited text into declared types, with faulty records set aside.

Every record is kept as the text it came in until all checks are done, so a
record that does not fit can be written to the quarantine as received.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from unitflow.functions.columns import trimmed_length
from unitflow.session import Scratch
from unitflow.sources.tables import SCHEMAS, with_defaults

MISSING, BAD_TYPE, TOO_LONG = "missing_field", "bad_type", "too_long"
#: What the parser gives for an empty field, to tell it from an empty text; no record holds it.
NO_VALUE = "\ue000no value\ue000"
#: Characters that the reason of a command may have.
COMMAND_LENGTHS = {"reason": 35}


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def typed_records(lines: DataFrame, schema: StructType, lengths: dict[str, int]) -> DataFrame:
    """Parse ``value`` of each row as a comma-separated record of ``schema``.

    Adds ``problem``, the first that applies: a missing field, a value that its
    column's type does not take, a text over its length (trailing spaces not
    counted).  An empty field is null, a quoted empty one an empty text.  Rows
    with a problem keep the first column only.
    """
    parts = StructType([*[StructField(f.name, StringType()) for f in schema], StructField("_broken", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "escape": '"', "multiLine": "true",
               "nullValue": NO_VALUE}
    names = ", ".join(f"`{f.name}` string" for f in parts)
    parsed = lines.select("value", F.from_csv("value", names, options).alias("r"))
    typed = {f.name: F.col(f"r.{f.name}").try_cast(f.dataType) for f in schema}
    problem = (
        F.when(F.col("r._broken").isNotNull(), MISSING)
        .when(_any([F.col(f"r.{c}").isNotNull() & t.isNull() for c, t in typed.items()]), BAD_TYPE)
        .when(_any([F.coalesce(trimmed_length(F.col(f"r.{c}")) > n, F.lit(False)) for c, n in lengths.items()]), TOO_LONG)
    )
    first = schema[0].name
    return parsed.select("value", problem.alias("problem"), *[t.alias(c) for c, t in typed.items()]).select(
        "value", *[F.col(c) if c == first else F.when(F.col("problem").isNull(), F.col(c)).alias(c) for c in typed], "problem")


def load_commands(spark: SparkSession, source: str, table: str, quarantine: str, record_end: str = "\n") -> DataFrame:
    """Load command records from the text files in ``source``.

    Rows that fit are written to ``table``; other records to ``quarantine`` as
    received, with their problem.  Returns a row per record.  Records are parsed
    once; all three results are read from the parsed rows.
    """
    lines = spark.read.option("lineSep", record_end).text(source)
    parsed = typed_records(lines, SCHEMAS["commands"], COMMAND_LENGTHS)
    rows = Scratch(spark, "parsed").write(parsed.withColumn("value", F.when(F.col("problem").isNotNull(), F.col("value"))), "rows")
    with_defaults(rows.filter(F.col("problem").isNull()).drop("value", "problem"), "commands").write.parquet(table)
    rows.filter(F.col("problem").isNotNull()).select(F.col("value").alias("record"), "problem").write.parquet(quarantine)
    return rows.drop("value")
