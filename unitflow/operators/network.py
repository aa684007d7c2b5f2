"""The warehouse tree: levels, roots, loops and generated stores.

Each node names one parent (``supplier_id``).  Walking the parent pointers
from a node ends in one of three ways: at a node without a parent (a root),
at a parent id that does not exist, or in a loop.  ``network_paths`` labels
every node with how its walk ends and with its level, the number of nodes
from the end of the walk down to it.  The walk is computed top-down, one
join per tree level (driver-side loops run over depth only, never over rows);
loops are found by pointer jumping, which needs only log2(n) joins.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitflow.operators.ids import number_rows
from unitflow.session import Scratch
from unitflow.sources.tables import LOCATION_TYPES

# The suffix a channel partner's name carries, whose length is dropped when
# naming its stores.
PARTNER_SUFFIX = " Channel Partner"

_PATH_COLS = ["warehouse_id", "end_kind", "end_node", "level", "grp"]


def _edges(warehouse: DataFrame, scratch: Scratch) -> DataFrame:
    nodes = warehouse.select("warehouse_id", "supplier_id", "type_id").dropDuplicates(
        ["warehouse_id"]
    )
    ids = nodes.select(F.col("warehouse_id").alias("_pid"))
    edges = nodes.join(ids, nodes.supplier_id == ids._pid, "left").select(
        "warehouse_id", "supplier_id", "type_id", F.col("_pid").alias("parent")
    )
    return scratch.write(edges, "edges")


def _propagate(edges: DataFrame, seed: DataFrame, scratch: Scratch) -> DataFrame:
    """Extend labelled nodes to their children, level by level, until none is new."""
    parts = [seed]
    frontier = seed
    while True:
        parent_side = frontier.select(
            F.col("warehouse_id").alias("parent"), "end_kind", "end_node",
            F.col("level").alias("_plevel"),
        )
        children = edges.join(parent_side, "parent").select(
            "warehouse_id", "end_kind", "end_node",
            (F.col("_plevel") + 1).alias("level"), F.col("warehouse_id").alias("grp"),
        )
        frontier = scratch.write(children, "level")
        if frontier.isEmpty():
            break
        parts.append(frontier)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Written path tables of this process, by the identity of the warehouse files.
_PATHS_WRITTEN: dict[tuple, str] = {}


def _files_key(df: DataFrame) -> tuple | None:
    """The input files of a file-backed DataFrame with size and modification
    time, or None when it is not read from files (then nothing is reused)."""
    spark = df.sparkSession
    try:
        files = sorted(df.inputFiles())
    except Exception:
        return None
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        stamp.append((f, int(st.getLen()), int(st.getModificationTime())))
    return (spark.sparkContext.applicationId, str(df.schema), tuple(stamp))


def network_paths(warehouse: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node (see ``walk_network``); the written result is reused by
    later jobs of the same session while the warehouse files are unchanged."""
    key = _files_key(warehouse.select("warehouse_id", "supplier_id", "type_id"))
    spark = warehouse.sparkSession
    if key is not None and key in _PATHS_WRITTEN:
        try:
            return spark.read.parquet(_PATHS_WRITTEN[key])
        except Exception:
            _PATHS_WRITTEN.pop(key, None)
    paths = walk_network(warehouse, scratch)
    written = paths.inputFiles()
    if key is not None and written:
        _PATHS_WRITTEN[key] = written[0].rsplit("/", 1)[0]
    return paths


def walk_network(warehouse: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node: warehouse_id, end_kind, end_node, level, grp.

    end_kind is 'root' (walk ends at a node without parent, end_node is that
    node), 'missing' (it reaches a parent id not in the table, end_node is the
    missing id) or 'cycle' (end_node is the first node the walk revisits).
    Level 1 holds the nodes without a usable parent and the nodes on loops;
    every other node is one level below its parent.  grp is the node itself,
    except on a loop, where every node of the loop shares the loop's smallest
    id, because stock moves around a loop in both directions.
    """
    edges = _edges(warehouse, scratch)
    seed = edges.filter(F.col("parent").isNull()).select(
        "warehouse_id",
        F.when(F.col("supplier_id").isNull(), "root").otherwise("missing").alias("end_kind"),
        F.coalesce("supplier_id", "warehouse_id").alias("end_node"),
        F.lit(1).alias("level"),
        F.col("warehouse_id").alias("grp"),
    )
    seed = scratch.write(seed, "roots")
    reached = _propagate(edges, seed, scratch)
    rest = edges.join(reached.select("warehouse_id"), "warehouse_id", "left_anti")
    rest = scratch.write(rest, "unreached")
    n_rest = rest.count()
    if n_rest == 0:
        return scratch.write(reached, "paths")

    # Pointer jumping: after 2^k >= n steps every walk stands on its loop.
    rounds = max(1, math.ceil(math.log2(n_rest + 1)) + 1)
    anc = rest.select("warehouse_id", F.col("parent").alias("anc"))
    for _ in range(rounds):
        step = anc.select(F.col("warehouse_id").alias("_a"), F.col("anc").alias("_a2"))
        anc = scratch.write(
            anc.join(step, anc.anc == step._a).select("warehouse_id", F.col("_a2").alias("anc")),
            "jump",
        )
    on_loop = anc.select(F.col("anc").alias("warehouse_id")).distinct()
    # Smallest id of each loop, by pointer jumping with a running minimum.
    loop = on_loop.join(rest.select("warehouse_id", "parent"), "warehouse_id").select(
        "warehouse_id", F.col("parent").alias("p"), F.col("warehouse_id").alias("m")
    )
    for _ in range(rounds):
        other = loop.select(F.col("warehouse_id").alias("_w"), F.col("p").alias("_p"), F.col("m").alias("_m"))
        loop = scratch.write(
            loop.join(other, loop.p == other._w).select(
                "warehouse_id", F.col("_p").alias("p"), F.least("m", "_m").alias("m")
            ),
            "loopmin",
        )
    loop_seed = scratch.write(
        loop.select(
            "warehouse_id", F.lit("cycle").alias("end_kind"), F.col("warehouse_id").alias("end_node"),
            F.lit(1).alias("level"), F.col("m").alias("grp"),
        ),
        "loops",
    )
    below = rest.join(loop_seed.select("warehouse_id"), "warehouse_id", "left_anti")
    hanging = _propagate(below, loop_seed, scratch)
    return scratch.write(reached.unionByName(hanging).select(*_PATH_COLS), "paths")


def ancestors(warehouse: DataFrame, scratch: Scratch) -> DataFrame:
    """(warehouse_id, ancestor_id, hops): every node with itself and all nodes up its supplier links.

    A walk ends at a node without a supplier in the table, or where it would
    enter a node again, so each ancestor comes once with its fewest hops.
    """
    links = warehouse.select(F.col("warehouse_id").alias("at"), F.col("supplier_id").alias("up")).filter("up is not null")
    links = links.join(warehouse.select(F.col("warehouse_id").alias("up")), "up", "left_semi")
    walks = scratch.write(warehouse.filter("warehouse_id is not null").select(
        "warehouse_id", F.col("warehouse_id").alias("at"), F.array("warehouse_id").alias("path")), "walks")
    found = []
    while not walks.isEmpty():
        found.append(walks.select("warehouse_id", F.col("at").alias("ancestor_id"), (F.size("path") - 1).alias("hops")))
        walks = scratch.write(walks.join(links, "at").filter(~F.array_contains("path", F.col("up"))).select(
            "warehouse_id", F.col("up").alias("at"), F.concat("path", F.array("up")).alias("path")), "walks")
    return functools.reduce(DataFrame.unionByName, found, walks.select(
        "warehouse_id", F.col("at").alias("ancestor_id"), F.size("path").alias("hops")))


def supply_chain(
    warehouse: DataFrame, country: DataFrame, continent: DataFrame, scratch: Scratch
) -> DataFrame:
    """Each node with type name, country, continent, supplier, root factory and depth.

    The root factory and depth are given only when the walk up the supplier
    links ends at a type-1 node without a parent; depth counts the nodes of
    that walk, both ends included.
    """
    paths = network_paths(warehouse, scratch)
    types = warehouse.sparkSession.createDataFrame(
        sorted(LOCATION_TYPES.items()), "type_id bigint, location_type string"
    )
    ends = warehouse.select(F.col("warehouse_id").alias("end_node"), F.col("type_id").alias("_end_type"))
    ctry = country.select("country_id", "country_name", F.col("continent_id").alias("_cont"))
    cont = continent.select(F.col("continent_id").alias("_cont"), "continent_name")
    w = (
        warehouse.join(paths, "warehouse_id", "left")
        .join(ends, "end_node", "left")
        .join(F.broadcast(types), "type_id", "left")
        .join(ctry, "country_id", "left")
        .join(cont, "_cont", "left")
    )
    is_rooted = (F.col("end_kind") == "root") & (F.col("_end_type") == 1)
    return w.select(
        "warehouse_id", "warehouse_name", "type_id", "location_type", "country_name",
        "continent_name", "supplier_id",
        F.when(is_rooted, F.col("end_node")).alias("root_factory_id"),
        F.when(is_rooted, F.col("level")).cast("int").alias("depth"),
    )


def network_reachability(warehouse: DataFrame, scratch: Scratch) -> DataFrame:
    """Nodes that no factory reaches: missing parents, loops and foreign roots."""
    paths = network_paths(warehouse, scratch)
    ends = warehouse.select(F.col("warehouse_id").alias("end_node"), F.col("type_id").alias("_end_type"))
    p = paths.join(ends, "end_node", "left")
    problem = (
        F.when(F.col("end_kind") == "missing", "missing_parent")
        .when(F.col("end_kind") == "cycle", "cycle")
        .when(F.col("_end_type").isNull() | (F.col("_end_type") != 1), "no_root")
    )
    return p.select("warehouse_id", problem.alias("problem"), F.col("end_node").alias("bad_node")).filter(
        F.col("problem").isNotNull()
    )


def generate_stores(warehouse: DataFrame, country: DataFrame, per_partner: int = 4) -> DataFrame:
    """New retail stores under every channel partner with a valid country.

    Store names take the partner's name without trailing spaces, drop the
    length of ' Channel Partner' from its end and add ' Store n'; a name
    shorter than that suffix gives no name.  New ids follow the largest
    existing id.
    """
    partners = warehouse.filter(F.col("type_id") == 4).join(
        country.select("country_id").distinct(), "country_id", "left_semi"
    )
    top = warehouse.agg(F.max("warehouse_id").alias("m")).first()["m"] or 0
    numbered = number_rows(partners, ["warehouse_id"], start=0, name="_pn")
    base = F.rtrim(F.col("warehouse_name"))
    keep = F.length(base) - F.lit(len(PARTNER_SUFFIX))
    stores = numbered.withColumn("store_no", F.explode(F.sequence(F.lit(1), F.lit(per_partner))))
    name = F.when(
        keep >= 0,
        F.concat(F.substring(base, F.lit(1), keep), F.lit(" Store "), F.col("store_no").cast("string")),
    )
    return stores.select(
        F.col("warehouse_id").alias("supplier_id"),
        F.col("store_no").cast("int"),
        (F.lit(top) + F.col("_pn") * per_partner + F.col("store_no")).cast("bigint").alias("warehouse_id"),
        name.alias("warehouse_name"),
        F.lit(5).cast("bigint").alias("type_id"),
        "country_id",
    )


def append_stores(warehouse: DataFrame, stores: DataFrame) -> DataFrame:
    """The warehouse table with generated stores appended."""
    return warehouse.unionByName(
        stores.select("warehouse_id", "warehouse_name", "type_id", "country_id", "supplier_id")
    )


# The supplier walk of every node as a recursive query: each step follows the
# supplier link unless it is null, unknown or already on the path.
_WALK_SQL = """
WITH RECURSIVE e AS (
  SELECT a.warehouse_id AS id, a.supplier_id AS sup, b.warehouse_id IS NOT NULL AS sup_known, a.type_id
  FROM warehouse a LEFT JOIN warehouse b ON b.warehouse_id = a.supplier_id),
walk(start, node, depth, path) AS (
  SELECT id, id, 1, [id] FROM e
  UNION ALL
  SELECT w.start, e.sup, w.depth + 1, list_append(w.path, e.sup)
  FROM walk w JOIN e ON e.id = w.node
  WHERE e.sup IS NOT NULL AND e.sup_known AND NOT list_contains(w.path, e.sup)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1),
ends AS (
  SELECT l.start AS warehouse_id, l.node, l.depth,
         CASE WHEN e.sup IS NULL AND e.type_id = 1 THEN 'rooted'
              WHEN e.sup IS NULL THEN 'no_root'
              WHEN NOT e.sup_known THEN 'missing_parent'
              ELSE 'cycle' END AS problem,
         CASE WHEN e.sup IS NULL THEN l.node ELSE e.sup END AS bad_node
  FROM last l JOIN e ON e.id = l.node)
"""

NETWORK_REACHABILITY_SQL = _WALK_SQL + """
SELECT warehouse_id, problem, bad_node FROM ends WHERE problem <> 'rooted'
"""

SUPPLY_CHAIN_SQL = _WALK_SQL + """
SELECT w.warehouse_id, w.warehouse_name, w.type_id,
       CASE w.type_id WHEN 1 THEN 'Production Facility' WHEN 2 THEN 'Company Warehouse'
                      WHEN 3 THEN 'Subdistributor' WHEN 4 THEN 'Channel Partner' WHEN 5 THEN 'Retail Store' END
         AS location_type,
       c.country_name, k.continent_name, w.supplier_id,
       CASE WHEN d.problem = 'rooted' THEN d.node END AS root_factory_id,
       CASE WHEN d.problem = 'rooted' THEN d.depth END::INTEGER AS depth
FROM warehouse w JOIN ends d USING (warehouse_id)
LEFT JOIN country c ON c.country_id = w.country_id
LEFT JOIN continent k ON k.continent_id = c.continent_id
"""
