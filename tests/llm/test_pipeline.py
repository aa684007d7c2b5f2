"""The whole corpus pipeline, stage by stage, over documents with odd rows and columns named like internal ones.

The extra columns are made up for the test.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from unitflow.llm import decontamination
from unitflow.session import Scratch

CLASHING = ("score", "doc_key", "_key", "_row", "row", "size", "copies")


@pytest.fixture(scope="module")
def kept(spark, data_dir):
    """What each stage returned, the input first."""
    base, scratch = f"{data_dir}/odd", Scratch(spark, "test")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = {"documents": docs.select("*", *[F.lit(c).alias(c) for c in CLASHING])}
    for name, stage in corpus_pipeline.STAGES:
        out[name] = scratch.write(stage(spark, list(out.values())[-1], base), name.replace(" ", "-"))
    return out


def test_stages_keep_rows_and_columns_whole(kept):
    *stages, (last, index) = kept.items()
    before = None
    for name, docs in stages:
        assert docs.columns == stages[0][1].columns
        rows = Counter(docs.collect())
        assert set(rows) <= set(before or rows) and rows, name
        before = rows
    assert index.count() == sum(before.values()), last


def test_what_each_stage_removes(spark, data_dir, kept):
    labels = spark.read.parquet(f"{data_dir}/odd/labels.parquet")
    toxic = {r.doc_id for r in labels.filter("toxic = 1").collect()}
    clean = {r.doc_id for r in labels.filter("toxic = 0").collect()}
    first, second = ({r.doc_id for r in kept[n].select("doc_id").collect()} for n in ("documents", "toxicity"))
    assert len((toxic & first) - second) >= 0.6 * len(toxic & first)  # there are only 50 to learn from
    assert len(clean & second) >= 0.98 * len(clean & first)
    texts = [r.text for r in kept["near duplicates"].select("text").collect() if r.text and r.text.strip()]
    assert len(texts) == len(set(texts))
    benchmark = spark.read.parquet(f"{data_dir}/odd/benchmark.parquet")
    assert decontamination.contamination(kept["decontamination"], benchmark).filter("n_hit > 0").count() == 0
    assert kept["near duplicates"].count() > kept["decontamination"].count()
