"""Approximate summaries with bounded memory: distinct counts, quantiles,
heavy hitters.

Distinct counts use HyperLogLog sketches and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``, both built-in mergeable aggregates.  Heavy
hitters use the Misra-Gries summary: each partition keeps at most ``k``
counters, partition summaries are merged, and every estimate undercounts by
at most N / (k + 1).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitflow.functions.columns import month_start
from unitflow.session import Scratch


def approx_distinct_buyers(commands: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per selling node and month of the sale commands.

    A sketch of few customers holds just those, so many small groups need little
    memory; one of many has 2^lg_k registers and a standard error of under 1 %.
    """
    s = commands.distinct().filter(
        (F.col("kind") == "S") & F.col("warehouse_id").isNotNull() & F.col("customer_id").isNotNull())
    return s.groupBy("warehouse_id", month_start(F.col("ts")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(lg_k))).cast("bigint").alias("buyers"))


def approx_cost_quantiles(units: DataFrame, warehouse: DataFrame, accuracy: int = 10000,
                          tolerance: float = 0.01) -> DataFrame:
    """Approximate median and 90th percentile of unit cost per node type.

    With many tied costs the first value reaching a rank can overshoot it, so
    the sketch proposes values just below and at each target rank, one more
    aggregation pass counts the exact share of rows at or below each
    candidate, and the candidate whose share is closest to the target wins.
    """
    u = units.distinct().filter(F.col("actual_cost").isNotNull()).join(
        warehouse.select("warehouse_id", "type_id"), "warehouse_id").select("type_id", "actual_cost")
    targets = [0.5, 0.9]
    probes = []
    for t in targets:
        probes += [t - tolerance * 0.95, t]
    sketch = u.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("actual_cost", probes, accuracy).alias("_q"))
    cands = sketch.select("type_id", "n", F.posexplode("_q").alias("_i", "cand")).withColumn(
        "target", F.when(F.col("_i") < 2, F.lit(targets[0])).otherwise(F.lit(targets[1])))
    # One row per (type, candidate): a handful per node type, so broadcasting it is bounded.
    # Nodes without a type are a group too.
    probe = cands.select(F.col("type_id").alias("_type"), F.col("cand").alias("_cand")).distinct()
    share = u.join(F.broadcast(probe), F.col("type_id").eqNullSafe(F.col("_type"))).groupBy("_type", "_cand").agg(
        F.count(F.when(F.col("actual_cost") <= F.col("_cand"), 1)).alias("_at"))
    scored = cands.join(share, F.col("type_id").eqNullSafe(F.col("_type")) & (F.col("cand") == F.col("_cand"))).withColumn(
        "_err", F.abs(F.col("_at") / F.col("n") - F.col("target")))
    best = scored.groupBy("type_id", "n").agg(
        F.min_by("cand", F.struct(F.col("target") != targets[0], "_err", "cand")).alias("_p50"),
        F.min_by("cand", F.struct(F.col("target") != targets[1], "_err", "cand")).alias("_p90"))
    return best.select("type_id", "n", F.col("_p50").cast("decimal(7,2)").alias("p50"),
                       F.col("_p90").cast("decimal(7,2)").alias("p90"))


def _misra_gries(k: int):
    def summarise(batches):
        counts, rows = pd.Series(dtype="int64"), 0
        for pdf in batches:
            rows += len(pdf)
            key = list(zip(pdf["product_id"].tolist(), pdf["warehouse_id"].tolist()))
            add = pd.Series(1, index=pd.MultiIndex.from_tuples(key) if key else None, dtype="int64")
            if add.empty:
                continue
            add = add.groupby(level=[0, 1]).sum()
            counts = add if counts.empty else counts.add(add, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"product_id": [None], "warehouse_id": [None], "c": [rows]})
        if not counts.empty:
            yield pd.DataFrame({
                "product_id": [i[0] for i in counts.index],
                "warehouse_id": [i[1] for i in counts.index],
                "c": counts.values.astype("int64"),
            })
    return summarise


def approx_heavy_hitters(commands: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """(product, node) pairs carrying at least ``share`` of the stock commands.

    One pass: each partition summarises its rows in at most k counters, beside
    a row without keys for their number.  Only the summaries are kept; the
    merged summary undercounts any pair by at most N / (k + 1), so pairs are
    reported when their estimate reaches share x N - N / (k + 1).
    """
    rows = commands.distinct().filter(
        F.col("kind").isin("A", "T", "S") & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    ).select("product_id", "warehouse_id")
    summaries = rows.mapInPandas(_misra_gries(k), "product_id bigint, warehouse_id bigint, c bigint")
    merged = Scratch(commands.sparkSession, "hitters").write(
        summaries.groupBy("product_id", "warehouse_id").agg(F.sum("c").alias("c")), "counters")
    n = merged.filter("product_id is null").agg(F.sum("c")).first()[0] or 0
    # Merging summaries: subtract the (k+1)-th largest counter, so at most k stay above 0.
    counters = merged.filter("product_id is not null")
    top = counters.select("c").orderBy(F.desc("c")).limit(k + 1)
    least = top.agg(F.count("*").alias("n"), F.min("c").alias("c")).first()
    cut = least["c"] if least["n"] > k else 0
    threshold = max(n * share - n / (k + 1), 1)
    return counters.select(
        "product_id", "warehouse_id", (F.col("c") - F.lit(cut)).cast("bigint").alias("est_count")
    ).filter(F.col("est_count") >= F.lit(threshold))
