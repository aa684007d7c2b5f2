"""Order-dependent stock allocation, one tree level at a time.

A transfer pulls units from the receiver's supplier and a sale takes units at
its node; a request is admitted only if the node then holds enough units, and
a rejected request uses nothing.  A running sum cannot decide this (stock 10,
requests 6, 7, 3: the third passes), so each (product, node) folds its events
in ``seq`` order.  Units only move from a parent to a child, so a node's
inflow is settled once its parent's level is; levels are processed from the
roots down.

The work splits in two phases, and the second is skipped where only quantities
are asked for:

* **Admission** (command level): events are hash-partitioned by
  (product, node), sorted within partitions and folded by a small
  Arrow-batched Python pass that keeps a few counters per node and streams the
  partition, never holding a whole group.  It yields each request's status
  and where its units start in the node's first-in, first-out order.
* **Matching** (runs of units): units at a node are ranked first in, first out
  and departure slots are ranked in request order; the k-th unit moves into the
  k-th slot.  Units that were made or moved together follow each other in rank
  and share their cost, so whole runs are matched, and the work grows with the
  number of commands, not of units.  Hot keys spread over tasks by blocks of ranks.

A key with very many commands is cut into pieces of ``seq`` (``admit_in_pieces``).
Most pieces have more stock than they need, and those are accepted whole by
running sums in any number of tasks; only the others are folded row by row.

Nodes on a supplier loop exchange units in both directions, so a loop is one
group of the fold, with counters for each of its nodes.  Its units are matched in
rounds: what one round moves within the loop can move on in the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitflow.functions.columns import markup
from unitflow.session import Scratch

OPEN, INFLOW, TRANSFER, SALE, WHOLE = 0, 1, 2, 3, 4

OK = "ok"
INVALID = "invalid_parameters"
SHORT = "insufficient_stock"

EVENT_SCHEMA = (
    "product_id bigint, grp bigint, seq bigint, etype int, node bigint, dest bigint, "
    "dest_in_grp boolean, qty bigint, open_cnt bigint"
)
FOLD_SCHEMA = EVENT_SCHEMA + ", status string, start bigint, arrive bigint"

EVENT_COLS = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
FOLD_COLS = [c.split()[0] for c in FOLD_SCHEMA.split(", ")]

#: Commands of one (product, node) that one task folds before they are cut into pieces.
PIECE = 50_000

#: Ranks of one node that are matched together.
BLOCK = 20_000

#: What a run of units has besides its product, node, rank and length ``n``: its work order (null for
#: opening units), the serials' common part, its first unit's number and place in the order of arrival
#: (null for opening units), the cost of each unit, the factory and the number of transfers in the log.
UNIT_COLS = ("work_id", "code", "unit_no", "cost", "arr_seq", "arr_ord", "made_at", "hops")


def _fold(batches):
    """Decide sorted events.  Each node of a group has counters of the units that
    arrived (opening ones included) and departed, and whether it ever held any."""
    key, nodes = None, {}
    for pdf in batches:
        statuses, starts, arrives = [], [], []
        cols = [pdf[c].tolist() for c in ("product_id", "grp", "node", "etype", "qty", "open_cnt", "dest", "dest_in_grp")]
        for product, grp, node, etype, qty, open_cnt, dest, inner in zip(*cols):
            if (product, grp) != key:
                key, nodes = (product, grp), {}
            here = nodes.setdefault(node, [0, 0, False])
            status = start = arrive = None
            if etype == OPEN:
                here[0] += int(open_cnt)
                here[2] = True
            elif etype == INFLOW:
                # Arriving units rank after the node's opening units and
                # after every earlier arrival.
                start = here[0]
                here[0] += qty
                here[2] = True
            elif etype == WHOLE:
                start, arrive = here[1], here[0]
                here[0] += int(open_cnt)
                here[1] += qty
                here[2] = True
            elif etype == TRANSFER and not here[2]:
                status = INVALID
            elif here[0] - here[1] < qty:
                status = SHORT
            else:
                status, start = OK, here[1]
                here[1] += qty
                if inner:
                    there = nodes.setdefault(int(dest), [0, 0, False])
                    arrive = there[0]
                    there[0] += qty
                    there[2] = True
            statuses.append(status)
            starts.append(start)
            arrives.append(arrive)
        out = pdf.copy()
        for c in ("product_id", "grp", "seq", "node", "dest", "qty", "open_cnt"):
            out[c] = out[c].astype("Int64")
        out["status"] = statuses
        out["start"] = pd.array(starts, dtype="Int64")
        out["arrive"] = pd.array(arrives, dtype="Int64")
        yield out


def fold(events: DataFrame) -> DataFrame:
    """Statuses and first-in, first-out offsets, each group in one task."""
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.select(*EVENT_COLS).repartition(n, "product_id", "grp").sortWithinPartitions(
        "product_id", "grp", "seq", "etype"
    )
    return ordered.mapInPandas(_fold, FOLD_SCHEMA)


def busy_keys(events: DataFrame, piece: int = PIECE) -> DataFrame:
    """(product_id, grp, first, width): keys with more commands than a piece, and
    how far apart in ``seq`` their pieces begin.

    Only the few nodes that have so many commands over all products can have such a key."""
    asked = events.filter(F.col("etype") != OPEN)
    crowded = asked.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > piece).select("grp")
    busy = asked.join(F.broadcast(crowded), "grp", "left_semi").groupBy("product_id", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")).filter(F.col("n") > piece)
    return busy.select("product_id", "grp", "first",
                       F.ceil((F.col("last") - F.col("first") + 1) * piece / F.col("n")).alias("width"))


def admit(events: DataFrame, busy: DataFrame | None, scratch: Scratch) -> DataFrame:
    """Decide all events of a level; ``busy`` keys in pieces."""
    if busy is None:
        return fold(events)
    rest = events.join(busy, ["product_id", "grp"], "left_anti")
    return fold(rest).unionByName(admit_in_pieces(events.join(busy, ["product_id", "grp"]), scratch))


def admit_in_pieces(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Decide the events of single nodes (with ``first`` and ``width``) piece by piece.

    A piece is accepted whole if the stock on its entry covers the most that its
    requests ever lack.  That stock is at least what would be left if every
    request took what it asked for, or all there is: a bound that each piece adds
    to by its net change and by what is left in it after its lowest point, so
    that sums over pieces are enough to find it.
    """
    request = F.col("etype").isin(TRANSFER, SALE)
    came = F.when(F.col("etype") == OPEN, F.col("open_cnt")).when(F.col("etype") == INFLOW, F.col("qty")).otherwise(0)
    went = F.when(request, F.col("qty")).otherwise(0)
    key = ["product_id", "grp"]
    upto = Window.partitionBy(*key, "piece").orderBy("seq", "etype").rowsBetween(Window.unboundedPreceding, 0)
    rows = events.withColumn("piece", F.when(F.col("etype") == OPEN, 0).otherwise(
        F.floor((F.col("seq") - F.col("first")) / F.col("width")))).withColumn(
        "came", F.sum(came).over(upto)).withColumn("went", F.sum(went).over(upto))
    rows = scratch.write(rows.select(*EVENT_COLS, "piece", "came", "went"), "pieces")
    left = F.col("came") - F.col("went")
    pieces = rows.groupBy(*key, "piece").agg(
        F.min("seq").alias("seq"), F.min("node").alias("node"), F.max("came").alias("came"), F.max("went").alias("went"),
        F.greatest(F.max(F.when(request, -left)), F.lit(0)).alias("need"), F.min(left).alias("lowest"))
    before = Window.partitionBy(*key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.col("net") + F.greatest(F.lit(0), F.max(-F.col("lowest") - F.col("net")).over(before))
    covered = pieces.withColumn("net", F.coalesce(F.sum(left).over(before), F.lit(0))).withColumn("entry", entry).filter(
        F.col("entry") >= F.col("need"))
    covered = scratch.write(covered.select(*key, "piece", "seq", "node", "came", "went"), "covered")
    single = rows.join(covered.select(*key, "piece"), [*key, "piece"], "left_anti").select(*EVENT_COLS)
    whole = covered.select(*key, "seq", F.lit(WHOLE).alias("etype"), "node", F.col("piece").cast("bigint").alias("dest"),
                           F.lit(False).alias("dest_in_grp"), F.col("went").alias("qty"), F.col("came").alias("open_cnt"))
    decided = scratch.write(fold(single.unionByName(whole)), "folded")
    offsets = decided.filter(F.col("etype") == WHOLE).select(
        *key, F.col("dest").alias("piece"), F.col("start").alias("_departed"), F.col("arrive").alias("_arrived"))
    accepted = rows.join(offsets, [*key, "piece"]).select(
        *EVENT_COLS, F.when(request, OK).alias("status"),
        F.when(request, F.col("_departed") + F.col("went") - F.col("qty"))
        .when(F.col("etype") == INFLOW, F.col("_arrived") + F.col("came") - F.col("qty")).alias("start"),
        F.lit(None).cast("bigint").alias("arrive"))
    return decided.filter(F.col("etype") != WHOLE).unionByName(accepted)


def slots_of(admitted: DataFrame) -> DataFrame:
    """The ranks that every admitted request takes at its node: ``n`` from ``rank`` on.

    ``next_rank`` is the first unit's rank at its new node, if that is on the same loop.
    """
    ok = admitted.filter((F.col("status") == OK) & F.col("etype").isin(TRANSFER, SALE))
    return ok.select(
        "product_id", "node", (F.col("start") + 1).alias("rank"), F.col("qty").alias("n"), "seq", "etype", "dest",
        (F.col("arrive") + 1).alias("next_rank"))


def with_destinations(slots: DataFrame, starts: DataFrame, departs: DataFrame) -> DataFrame:
    """Slots of transfers with what their units meet at the new node: ``to_rank``, the first
    one's rank there (``starts``: seq, rank), and ``to_gone``, how many units leave it (``departs``)."""
    came = starts.select("seq", F.col("rank").alias("to_rank"))
    gone = departs.select("product_id", F.col("node").alias("dest"), F.col("gone").alias("to_gone"))
    return slots.join(came, "seq", "left").join(gone, ["product_id", "dest"], "left")


def _in_blocks(runs: DataFrame, side: str) -> DataFrame:
    """Runs cut where a block of ranks ends, each in a column named ``side`` with its last rank."""
    block = F.sequence(F.floor((F.col("rank") - 1) / BLOCK), F.floor((F.col("rank") + F.col("n") - 2) / BLOCK))
    payload = F.struct(*[c for c in runs.columns if c not in ("product_id", "node")])
    return runs.filter("n > 0").select("product_id", "node", payload.alias(side), F.explode(block).alias("block")).select(
        "product_id", "node", "block", F.greatest(F.col(f"{side}.rank"), F.col("block") * BLOCK + 1).alias("at"), side)


def match_units(units: DataFrame, slots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Move the k-th unit at a node into the k-th departure slot, a run of units at a time.

    units: product_id, node, rank, n and the columns of ``UNIT_COLS``.
    slots: product_id, node, rank, n, seq, etype, dest, next_rank and the columns to ``keep``.
    Neither side's runs overlap, so wherever a run of one side begins, the latest
    run of the other tells what it meets.
    """
    mine, theirs = _in_blocks(units, "unit"), _in_blocks(slots, "slot")
    upto = Window.partitionBy("product_id", "node", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    met = mine.unionByName(theirs, allowMissingColumns=True).select(
        "product_id", "node", "block", "at", F.last("unit", ignorenulls=True).over(upto).alias("unit"),
        F.last("slot", ignorenulls=True).over(upto).alias("slot")).filter("unit is not null and slot is not null")
    end = F.least(F.col("unit.rank") + F.col("unit.n"), F.col("slot.rank") + F.col("slot.n"), (F.col("block") + 1) * BLOCK + 1)
    skipped, ordinal = F.col("at") - F.col("unit.rank"), F.col("at") - F.col("slot.rank")
    moved = F.col("slot.etype") == TRANSFER
    return met.withColumn("n", end - F.col("at")).filter("n > 0").select(
        "slot.seq", F.when(moved, "T").otherwise("S").alias("kind"), "product_id", "unit.work_id", "unit.code",
        (F.col("unit.unit_no") + skipped).alias("unit_no"), "n", F.col("node").alias("from_id"),
        F.when(moved, F.col("slot.dest")).alias("to_id"), "unit.cost", markup(F.col("unit.cost")).alias("amount"),
        (ordinal + 1).alias("ordinal"), (F.col("slot.next_rank") + ordinal).alias("next_rank"), "unit.arr_seq",
        (F.col("unit.arr_ord") + skipped).alias("arr_ord"), "unit.made_at", "unit.hops", *[f"slot.{c}" for c in keep])


def arrivals(moves: DataFrame) -> DataFrame:
    """Transferred runs as units at their new node.  ``next_rank`` is their rank on the same
    loop; elsewhere it is null, and ``to_rank`` that of the command's first unit."""
    return moves.filter("kind = 'T'").select(
        "product_id", F.col("to_id").alias("node"), "n", "work_id", "code", "unit_no", F.col("amount").alias("cost"),
        F.col("seq").alias("arr_seq"), F.col("ordinal").alias("arr_ord"), "made_at", (F.col("hops") + 1).alias("hops"),
        "next_rank", "to_rank", F.col("to_gone").alias("gone"))


def leaving(units: DataFrame) -> DataFrame:
    """The part of each run ranked within ``gone``, the number of units that leave its node."""
    return units.filter("rank <= gone").withColumn("n", F.least("n", F.col("gone") - F.col("rank") + 1)).drop("gone")


def staying(units: DataFrame) -> DataFrame:
    """The rest of each run; all of it where nothing leaves (no ``gone``) or is asked for (no ``rank``)."""
    cut = F.least("n", F.greatest(F.coalesce(F.col("gone") - F.col("rank") + 1, F.lit(0)), F.lit(0)))
    return units.withColumn("_cut", cut).filter("_cut < n").select(
        "product_id", "node", (F.col("n") - F.col("_cut")).alias("n"), "work_id", "code",
        (F.col("unit_no") + F.col("_cut")).alias("unit_no"), "cost", "arr_seq", (F.col("arr_ord") + F.col("_cut")).alias("arr_ord"),
        "made_at", "hops")


def match_in_rounds(units: DataFrame, slots: DataFrame, scratch: Scratch) -> tuple[DataFrame, list[DataFrame]]:
    """Match units, then those that moved within a loop again at their new node,
    until none moves on.  The slots know their destinations (``with_destinations``).

    Returns the moves, and the units that arrived within a loop, with rank and gone.
    """
    known = ("to_rank", "to_gone")
    found = scratch.write(match_units(leaving(units), slots, known), "moves")
    parts, arrived = [found], []
    while True:
        inner = arrivals(found).filter("next_rank is not null").drop("to_rank").withColumnRenamed("next_rank", "rank")
        if inner.isEmpty():
            break
        arrived.append(inner)
        found = scratch.write(match_units(leaving(inner), slots, known), "moves")
        parts.append(found)
    return reduce(DataFrame.unionByName, parts), arrived
