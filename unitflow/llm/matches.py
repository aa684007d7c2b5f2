"""All matches of a pattern in a text, with their places, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


def pieces(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches, and the text around them: one piece more than matches."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ends(sizes: Column, before: Column) -> Column:
    """Running sums of a short list of numbers, from ``before`` on."""
    start = F.struct(before.alias("at"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(sizes, start, lambda done, n: F.struct(
        (done["at"] + n).alias("at"), F.concat(done["ends"], F.array(done["at"] + n)).alias("ends")), lambda done: done["ends"])


def running_sums(sizes: Column, piece: int = 128) -> Column:
    """Running sums of a list of numbers, which should be a stored value.

    Adding to a list copies it, so sums are built for pieces of the list, each
    starting from the sum of the pieces before it.
    """
    starts = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / piece).cast("int"))

    def part(k: Column) -> Column:
        return F.slice(sizes, k * piece + 1, piece)

    totals = _ends(F.transform(starts, lambda k: F.aggregate(part(k), F.lit(0), lambda a, n: a + n)), F.lit(0))
    befores = given(totals, lambda t: F.arrays_zip(starts.alias("k"), F.concat(
        F.array(F.lit(0)), F.slice(t, 1, F.size(t) - 1)).alias("before")))
    return F.when(F.size(sizes) > 0, F.flatten(F.transform(befores, lambda p: _ends(part(p["k"]), p["before"])))).otherwise(
        F.array().cast("array<int>"))


def spans(text: Column, pattern: str, group: int = 0, least: int = 0, guard: Column | None = None) -> Column:
    """Leftmost matches that do not overlap, as (start, end, value) in code points.

    ``value`` is the given group; matches with a shorter one than ``least`` are
    dropped after matching.  Texts that fail the cheaper ``guard`` have none.
    """
    hits, around = pieces(text, pattern)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(F.slice(around, 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))

    def placed(rows: Column) -> Column:
        sizes = F.transform(rows, lambda r: F.length(r["gap"]) + F.length(r["hit"]))
        return F.zip_with(rows, given(sizes, lambda s: running_sums(s)), lambda r, end: F.struct(
            (end - F.length(r["hit"])).alias("start"), end.alias("end"), r["value"].alias("value")))

    found = given(rows, placed)
    found = F.filter(found, lambda s: F.length(s["value"]) >= least) if least else found
    return F.when(text.rlike(pattern) if guard is None else guard & text.rlike(pattern), found).otherwise(F.array().cast(SPAN))
