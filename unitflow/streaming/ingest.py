"""Continuous intake of the command log: validation, quarantine, late arrivals.

Each micro-batch drops the repeats inside it and those already written by
earlier batches (an anti-join against the sinks, so state lives in the
tables, not in memory), checks every command and appends valid commands and
quarantined ones to separate sinks.  Restarting from the checkpoint neither
loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.functions.columns import seconds_between
from unitflow.session import Scratch
from unitflow.sources.ingest import check_commands
from unitflow.streaming.source import (
    batch_path,
    command_stream,
    is_late,
    keep_seen,
    read_sink,
    run_to_end,
    unseen,
)

CHECKED_SCHEMA = (
    "seq bigint, ts timestamp_ntz, received_ts timestamp_ntz, kind string, product_id bigint, "
    "quantity bigint, warehouse_id bigint, customer_id bigint, sale_no bigint, reason string, problem string"
)
LATE_SCHEMA = "seq bigint, kind string, ts timestamp_ntz, received_ts timestamp_ntz, delay_seconds double"


def _new_rows(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The distinct rows that no earlier batch brought; their keys are remembered in ``seen``."""
    rows = unseen(batch.distinct(), seen, batch_id).persist()
    keep_seen(rows, seen, batch_id)
    return rows


def ingest_handler(valid_sink: str, quarantine_sink: str, seen: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _new_rows(batch, batch_id, seen)
        checked = check_commands(rows)
        checked.filter(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(
            batch_path(valid_sink, batch_id))
        checked.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(
            batch_path(quarantine_sink, batch_id))
        rows.unpersist()
    return handle


def run_command_ingest(spark: SparkSession, folder: str, out: str, pattern: str = "commands.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the intake stream over ``folder``; results under ``out``."""
    valid, quarantine = f"{out}/valid", f"{out}/quarantine"
    run_to_end(command_stream(spark, folder, pattern, max_files_per_trigger),
               ingest_handler(valid, quarantine, f"{out}/seen"), f"{out}/_checkpoint")
    v = read_sink(spark, valid, CHECKED_SCHEMA.rsplit(", problem", 1)[0]).withColumn(
        "problem", F.lit(None).cast("string"))
    return v.unionByName(read_sink(spark, quarantine, CHECKED_SCHEMA))


def stream_command_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Validate and quarantine the command log of ``base`` as a stream."""
    return run_command_ingest(spark, base, Scratch(spark, "stream-ingest").root)


def late_handler(sink: str, seen: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        late = _new_rows(batch.filter(is_late()), batch_id, seen)
        late.select("seq", "kind", "ts", "received_ts",
                    seconds_between(F.col("received_ts"), F.col("ts")).alias("delay_seconds")).write.mode(
            "overwrite").parquet(batch_path(sink, batch_id))
        late.unpersist()
    return handle


def run_late_commands(spark: SparkSession, folder: str, out: str, pattern: str = "commands.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    sink = f"{out}/late"
    run_to_end(command_stream(spark, folder, pattern, max_files_per_trigger), late_handler(sink, f"{out}/seen"),
               f"{out}/_checkpoint")
    return read_sink(spark, sink, LATE_SCHEMA)


def stream_late_commands(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of commands that arrive more than an hour after their event time."""
    return run_late_commands(spark, base, Scratch(spark, "stream-late").root)
