"""Text records into declared types.  All records and rows are made up for the test."""

import datetime as dt

from unitflow.operators.ids import nth_rows
from unitflow.sources.tables import SCHEMAS, with_defaults
from unitflow.sources.text import load_commands

STAMP = "2021-03-09 14:05:00.000123"
GOOD = f'1,{STAMP},{STAMP},S,5,2,7,0,,"Ünder, ""half"" \nprice "'
RECORDS = {
    GOOD: None,
    f'2,{STAMP},{STAMP},R,,,,,9,""': None,
    f'3,{STAMP},{STAMP},"S",5,ten,7,0,,': "bad_type",
    f"4,{STAMP},{STAMP},S,5,2,7,0": "missing_field",
    f"5,2021-13-09 14:05:00,{STAMP},S,5,2,7,0,,": "bad_type",
    f'6,{STAMP},{STAMP},R,,,,,9,"{"é" * 36}"': "too_long",
    f'7,{STAMP},{STAMP},R,,,,,9,"{"é" * 35}   "': None,
    f'8,{STAMP},{STAMP},R,,ten,,': "missing_field",
}


def test_records_are_typed_or_set_aside(spark, tmp_folder):
    spark.createDataFrame([(r,) for r in RECORDS], "value string").repartition(2).write.option("lineSep", "\x1e\n").text(f"{tmp_folder}/in")
    rows = {r.seq: r for r in load_commands(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/bad", "\x1e\n").collect()}
    assert {k: r.problem for k, r in rows.items()} == dict(enumerate(RECORDS.values(), 1))
    stamp = dt.datetime(2021, 3, 9, 14, 5, 0, 123)
    assert tuple(rows[1]) == (1, stamp, stamp, "S", 5, 2, 7, 0, None, 'Ünder, "half" \nprice ', None)
    assert rows[2].reason == "" and rows[1].sale_no is None
    assert all(set(rows[k][1:-1]) == {None} for k in (3, 4, 5, 6, 8))
    bad = {r.record: r.problem for r in spark.read.parquet(f"{tmp_folder}/bad").collect()}
    assert bad == {r: p for r, p in RECORDS.items() if p}
    assert spark.read.schema(SCHEMAS["commands"]).parquet(f"{tmp_folder}/out").count() == 3


def test_defaults_fill_absent_columns_only(spark):
    rows = spark.createDataFrame([("a", 1)], "serial string, product_id long")
    assert with_defaults(rows, "units").first().is_sold is False
    assert with_defaults(rows.selectExpr("*", "cast(null as boolean) as is_sold"), "units").first().is_sold is None


def test_rows_at_positions_equal_a_full_sort(spark):
    rows = [(None if i % 11 == 0 else i * 7 % 13, f"{'aÄBb'[i % 4]}{i // 3}") for i in range(900)]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    found = nth_rows(spark.createDataFrame(rows, "cost long, name string"), ["cost", "name"], [1, 2, 90, 450, 900, 901, 5000])
    assert {r.n: (r.cost, r.name) for r in found.collect()} == {n: want[n - 1] for n in (1, 2, 90, 450, 900)}
    assert nth_rows(spark.createDataFrame([], "cost long"), ["cost"], [1]).count() == 0
