"""Streams split over several files and a restart equal the batch results."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from unitflow import jobs
from unitflow.plans.replay import replay_tables
from unitflow.sources.ingest import read_commands
from unitflow.streaming.ingest import run_late_commands


def _split(data_dir: str, folder: str, parts: int = 3) -> list[str]:
    """Write the command log as files in received_ts order; the first row of
    each part is repeated in the next part, as a copy arriving later."""
    t = pq.read_table(f"{data_dir}/sf0.001/commands.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("received_ts", "ascending"), ("seq", "ascending")]))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    names = []
    for i in range(parts):
        chunk = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0:
            chunk = pa.concat_tables([chunk, t.slice(bounds[i - 1], 1)])
        name = f"{folder}/commands-{i}.parquet"
        pq.write_table(chunk, name)
        # Files arrive in received_ts order: give them increasing times.
        os.utime(name, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
        names.append(name)
    return names


def test_a_log_in_part_files_is_read_whole(spark, data_dir, tmp_path):
    log = read_commands(spark, f"{data_dir}/sf0.001")
    log.repartition(3).write.parquet(str(tmp_path / "commands.parquet"))
    one = run_late_commands(spark, f"{data_dir}/sf0.001", str(tmp_path / "one"))
    parts = run_late_commands(spark, str(tmp_path), str(tmp_path / "parts"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, parts.collect())) != []


def test_two_runs_equal_one(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    two = {tuple(r) for r in jobs.replay_incremental(spark, base).collect()}
    one = {tuple(r) for r in replay_tables(spark, base).status.collect()}
    assert two == one
