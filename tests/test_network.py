"""Walking the supplier links: roots, missing parents, loops; generated stores."""

from conftest import write_tables

from unitflow.operators import network
from unitflow.session import Scratch
from unitflow.sources.tables import Tables


def _wh(spark, tmp_path):
    # A made-up network: a tree under factory 1, a node whose parent is
    # missing, a two-node loop with a child hanging off it, and a root that
    # is not a factory.
    rows = {"warehouse": [
        (1, "Alpha Plant", 1, 10, None), (2, "Alpha Warehouse", 2, 10, 1), (3, "Alpha Sub", 3, 10, 2),
        (4, "Peru Channel Partner", 4, 10, 3), (5, "Peru Store 1", 5, 10, 4),
        (6, "Orphan", 3, 10, 999), (7, "Loop A", 3, 10, 8), (8, "Loop B", 3, 10, 7), (9, "Below loop", 4, 10, 7),
        (11, "Stray root", 2, 10, None), (12, "Short CP", 4, 10, 3), (13, "No country Channel Partner", 4, None, 3),
    ], "country": [(10, "Peru", 1, None)], "continent": [(1, "America")]}
    return Tables(spark, write_tables(spark, str(tmp_path), rows))


def test_paths(spark, tmp_path):
    t = _wh(spark, tmp_path)
    p = {r.warehouse_id: (r.end_kind, r.end_node, r.level, r.grp)
         for r in network.network_paths(t.warehouse, Scratch(spark)).collect()}
    assert p[5] == ("root", 1, 5, 5)
    assert p[6] == ("missing", 999, 1, 6)
    assert p[7][:3] == ("cycle", 7, 1) and p[8][:3] == ("cycle", 8, 1) and p[7][3] == p[8][3] == 7
    assert p[9] == ("cycle", 7, 2, 9)
    assert p[11] == ("root", 11, 1, 11)


def test_supply_chain_and_reachability(spark, tmp_path):
    t = _wh(spark, tmp_path)
    sc = {r.warehouse_id: (r.root_factory_id, r.depth, r.location_type, r.country_name, r.continent_name)
          for r in network.supply_chain(t.warehouse, t.country, t.continent, Scratch(spark)).collect()}
    assert sc[5] == (1, 5, "Retail Store", "Peru", "America")
    assert sc[1][:2] == (1, 1)
    assert sc[6][:2] == (None, None) and sc[9][:2] == (None, None) and sc[11][:2] == (None, None)
    bad = {r.warehouse_id: (r.problem, r.bad_node)
           for r in network.network_reachability(t.warehouse, Scratch(spark)).collect()}
    assert bad == {6: ("missing_parent", 999), 7: ("cycle", 7), 8: ("cycle", 8), 9: ("cycle", 7),
                   11: ("no_root", 11)}


def test_generate_stores(spark, tmp_path):
    t = _wh(spark, tmp_path)
    got = {(r.supplier_id, r.store_no): r for r in network.generate_stores(t.warehouse, t.country).collect()}
    assert sorted(got) == [(p, i) for p in (4, 9, 12) for i in range(1, 5)]
    assert [got[(4, i)].warehouse_name for i in range(1, 5)] == [f"Peru Store {i}" for i in range(1, 5)]
    assert got[(12, 1)].warehouse_name is None and got[(9, 1)].warehouse_name is None
    ids = {r.warehouse_id for r in got.values()}
    assert len(ids) == 12 and min(ids) > 13
    assert all(r.type_id == 5 and r.country_id == 10 for r in got.values())


def test_reused_walk_follows_changed_files(spark, tmp_path):
    from unitflow.sources.tables import SCHEMAS

    # Two made-up versions of one warehouse table, written to the same folder.
    folder = str(tmp_path / "w")
    first = [(1, "Alpha Plant", 1, 10, None), (2, "Alpha Warehouse", 2, 10, 1)]
    second = first + [(3, "Alpha Sub", 3, 10, 2)]
    spark.createDataFrame(first, SCHEMAS["warehouse"]).write.parquet(f"{folder}/warehouse.parquet")
    a = {r.warehouse_id: r.level for r in network.network_paths(Tables(spark, folder).warehouse, Scratch(spark)).collect()}
    again = {r.warehouse_id: r.level
             for r in network.network_paths(Tables(spark, folder).warehouse, Scratch(spark)).collect()}
    spark.createDataFrame(second, SCHEMAS["warehouse"]).write.mode("overwrite").parquet(f"{folder}/warehouse.parquet")
    b = {r.warehouse_id: r.level for r in network.network_paths(Tables(spark, folder).warehouse, Scratch(spark)).collect()}
    assert a == again == {1: 1, 2: 2}
    assert b == {1: 1, 2: 2, 3: 3}
